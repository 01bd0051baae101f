"""Column expressions shared by the jobs: strict parsing of source text,
elapsed-time arithmetic, calendar attributes and address normalisation."""

from starloom.functions.text import (
    NULL_TOKENS,
    decimal_text,
    null_tokens_to_null,
    score_1_to_5,
    zip5,
)
from starloom.functions.timestamps import (
    TIMESTAMP_TEXT_PATTERN,
    hours_between,
    is_malformed_timestamp,
    month_start,
    parse_timestamp,
    whole_days_between,
)

__all__ = [
    "NULL_TOKENS",
    "TIMESTAMP_TEXT_PATTERN",
    "decimal_text",
    "hours_between",
    "is_malformed_timestamp",
    "month_start",
    "null_tokens_to_null",
    "parse_timestamp",
    "score_1_to_5",
    "whole_days_between",
    "zip5",
]
