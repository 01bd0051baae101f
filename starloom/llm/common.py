"""Pieces shared by the corpus operators: tables, words, lineage cuts, numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.session import scratch_path

# The blanks that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps start from files that outlive any executor, and every reader
    sees the same rows in the same partitions.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def numbered(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps within each group, however large a group is.

    Each group is split into blocks by a hash of the order columns. Rows are
    numbered inside their block, and the block's offset is the row count of
    the group's earlier blocks, so no task sorts a whole group. The numbers
    are a pure function of the rows (rows that tie on ``order`` may swap).
    ``df`` is read twice and should be a stored table.
    """
    blocks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        cut.groupBy(*group, "_block")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(*group, "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy(*group, "_block").orderBy(*order)
    return (
        cut.withColumn("_row", F.row_number().over(within))
        .join(offsets, [*group, "_block"])
        .withColumn(name, F.col("_offset") + F.col("_row") - 1)
        .drop("_block", "_row", "_offset")
    )
