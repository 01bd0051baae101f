"""Surrogate keys that do not depend on partitioning.

A global ``row_number()`` runs in a single task, and
``monotonically_increasing_id()`` alone leaves gaps that depend on how the
data happens to be split.  Here rows are range-partitioned by the requested
order (or left where they are when any order will do), each row records its
partition and position, and the result is checkpointed so those positions
are fixed.  The per-partition row counts -- one small row per partition --
give each partition its starting offset, and key = start + offset + position.
Keys are gap-free, start at ``start + 1`` and equal a plain row_number over
the same total order whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import materialize


def _asc(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_first()


def assign_surrogate_keys(
    df: DataFrame,
    key_col: str,
    order_by: Sequence[Column | str] | None = None,
    start: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key_col`` numbering the rows ``start + 1`` .. ``start + n``.

    With ``order_by`` (which should be a total order) keys follow that order;
    without it the order is arbitrary but each key is still used once.
    """
    spark = df.sparkSession
    if order_by:
        ordering = [_asc(c) for c in order_by]
        parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        laid_out = df.repartitionByRange(parts, *ordering).sortWithinPartitions(*ordering)
    else:
        laid_out = df
    pid = F.spark_partition_id()
    laid_out = laid_out.withColumn("_sk_part", pid).withColumn(
        "_sk_pos", F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    )
    laid_out = materialize(laid_out)
    counts = dict(
        laid_out.groupBy("_sk_part").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets = []
    running = 0
    for part in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(part, 0)
    offset_of = F.element_at(
        F.array(*[F.lit(o).cast("long") for o in offsets or [0]]), F.col("_sk_part") + 1
    )
    keyed = laid_out.withColumn(
        key_col, F.lit(start).cast("long") + offset_of + F.col("_sk_pos") + F.lit(1)
    )
    return keyed.drop("_sk_part", "_sk_pos")
