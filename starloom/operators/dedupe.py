"""Pick one row per key.

Both helpers use ``row_number() == 1`` over a window, which Spark turns into a
partial per-partition top-1 before the shuffle (WindowGroupLimit), so a hot
key is cut down to one row per input partition before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _asc(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_first()


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Keep the first row of each key under ``order`` (strings ascend with NULL first).

    Rows that tie under ``order`` must be copies of each other, or
    ``tie_break`` must name columns that separate them.  Only the columns
    named here enter the window, so Spark still prunes every column the
    caller does not use down to the scan.
    """
    ordering = [c if isinstance(c, Column) else _asc(c) for c in order] + [_asc(c) for c in tie_break]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], ts_col: str = "extracted_at", tie_break: Sequence[str] = ()
) -> DataFrame:
    """Keep each key's row with the greatest ``ts_col`` (the newest extract).

    Extract tables deliver a key at most once per extract time (rows equal
    in key and extract time are copies), so the extract time alone decides.
    """
    return first_per_key(df, keys, [F.col(ts_col).desc_nulls_last()], tie_break)
