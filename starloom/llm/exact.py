"""Exact copies of documents, found by content hash and confirmed byte by byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import stored, text_or_empty


def content_hash(text: Column) -> Column:
    """The 128-bit hash that groups equal texts, as 16 bytes."""
    return F.unhex(F.md5(text))


def exact_copies(
    docs: DataFrame,
    keep: Callable[[str], Column] = F.max,
    hashed: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """For every row of ``docs`` (doc_id, text), which document of its equal texts stays.

    Texts are grouped by hash together with their bytes, so a hash collision
    never joins two different texts. Copies collapse inside each task before
    the shuffle, so a text that a third of the rows share costs one row a task.
    ``keep`` picks the id that stays (``F.max`` or ``F.min``).

    Returns doc_id, keep_id, group_size, kept, text_sha256, one row per input
    row. A null text counts as empty. A row without id stays only in a group
    in which no row has one. Rows that repeat id and text are all marked alike.
    Other columns of ``docs`` are not read; an empty table gives an empty result.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn("hash", hashed(F.col("text")))
    groups = texts.groupBy("hash", "text").agg(keep("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    by_hash = stored(
        groups.groupBy("hash").agg(
            F.count(F.lit(1)).alias("texts"),
            F.max("keep_id").alias("keep_id"),
            F.max("group_size").alias("group_size"),
        ),
        "copies",
    )
    rows = texts.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256"))
    marked = rows.join(by_hash.filter("texts = 1").drop("texts"), "hash")
    collided = by_hash.filter("texts > 1").select("hash")
    if not collided.isEmpty():
        # Different texts share a hash: these few rows are matched by their bytes.
        apart = texts.join(collided, "hash", "left_semi")
        marked = marked.unionByName(
            apart.join(groups.join(collided, "hash", "left_semi"), ["hash", "text"]).select(
                "hash", "doc_id", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"
            )
        )
    return marked.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts; columns unchanged.

    Rows that repeat both id and text leave one row.
    """
    same = ["id", "no_id", "text_sha256"]
    identity = {"id": F.coalesce("doc_id", F.lit(0)), "no_id": F.isnull("doc_id")}
    stays = exact_copies(docs).filter("kept").withColumns(identity).select(*same)
    packed = docs.select(F.struct("*").alias("doc"), "doc_id", F.sha2(text_or_empty(), 256).alias("text_sha256"))
    return packed.withColumns(identity).join(stays, same, "left_semi").dropDuplicates(same).select("doc.*")
