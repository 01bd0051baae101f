"""Text cleaning for an all-text source layer."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Values that the source system's CSV export means as "no value" (the default
# NA tokens of the pandas CSV reader the extracts were written for).
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Exact review-score texts that carry a score.
VALID_SCORES = ["1", "2", "3", "4", "5"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens_to_null(c: Column | str) -> Column:
    """The value, or NULL when it is exactly one of the NA tokens."""
    v = _col(c)
    return F.when(~v.isin(NULL_TOKENS), v)


def decimal_text(c: Column | str, precision: int = 20, scale: int = 2) -> Column:
    """Decimal text as an exact DECIMAL; a comma is read as the decimal point."""
    return F.regexp_replace(_col(c), ",", ".").try_cast(f"decimal({precision},{scale})")


def score_1_to_5(c: Column | str) -> Column:
    """The review score as INT when the text is exactly '1' to '5', else NULL."""
    v = _col(c)
    return F.when(v.isin(VALID_SCORES), v.cast("int"))


def zip5(c: Column | str) -> Column:
    """Zip prefix text with a lost leading zero restored (four digits become five)."""
    v = _col(c)
    return F.when(v.rlike(r"^[0-9]{4}\z"), F.concat(F.lit("0"), v)).otherwise(v)


def _normal_city_one(s: str | None) -> str | None:
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFD", s)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.lower().split())


@F.pandas_udf(T.StringType())
def normal_city(cities: pd.Series) -> pd.Series:
    """Decompose, drop combining marks, lower-case, trim and collapse blanks.

    Spark has no Unicode decomposition function, so this runs as an
    Arrow-batched pandas UDF; callers apply it to distinct spellings only.
    """
    return cities.map(_normal_city_one)
