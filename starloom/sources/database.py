"""Parallel extracts of operational database tables.

A whole table is read as several ranges of its key, one Spark partition
each; the ranges cover every row exactly once (NULL keys included), so
repeated rows stay repeated and nothing is read twice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

# Boundaries that split lower-case hexadecimal text keys into sixteen ranges.
HEX_BOUNDARIES = list("123456789abcdef")


def range_predicates(column: str, boundaries: Sequence[str]) -> list[str]:
    """SQL predicates on a text key that partition all rows: NULL, and each range.

    With boundaries b1 < b2 < ... the ranges are key < b1, b1 <= key < b2,
    ..., key >= bn; together with ``key IS NULL`` every row matches exactly
    one predicate.
    """
    quoted = ["'" + b.replace("'", "''") + "'" for b in boundaries]
    preds = [f"{column} IS NULL"]
    lower = None
    for q in quoted:
        preds.append(f"{column} < {q}" if lower is None else f"{column} >= {lower} AND {column} < {q}")
        lower = q
    preds.append(f"{column} >= {lower}" if lower is not None else f"{column} IS NOT NULL")
    return preds


def extract_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    boundaries: Sequence[str] = HEX_BOUNDARIES,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a whole database table in parallel key ranges (one partition per range)."""
    return spark.read.jdbc(
        url, table, predicates=range_predicates(key, boundaries), properties=dict(properties or {})
    )


def extract_in_ranges(read_range: Callable[[str], DataFrame], predicates: Sequence[str]) -> DataFrame:
    """Union of one read per predicate, for sources without native partitioned reads."""
    return reduce(lambda a, b: a.unionByName(b), [read_range(p) for p in predicates])
