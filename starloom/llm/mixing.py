"""Mixing sources to target weights by repeating whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import WORD, text_or_empty

WEIGHTS = (5, 2, 1)


def source_targets(totals: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """How many words each source gives to the mix.

    ``totals`` has one row per source: source, source_size. In order of their
    names (null last) sources take the weights in turn, and share the sum of all
    sizes by weight; none gives more than ``most`` times its size, and what it
    cannot give goes to the others by weight.

    With sources in order of capacity per weight, let each assume that all
    before it are full: the level ``rest / remaining weight`` rises while sources
    fill up and falls afterwards, so its maximum is the level at which the
    whole sum is given. One row per source passes here, never documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("_room", F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")
    )
    everything = Window.partitionBy()
    size = F.col("source_size").cast("double")
    full_before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        totals.withColumn("_weight", weight)
        .withColumn("_most", size * most)
        .withColumn("_room", F.col("_most") / F.col("_weight"))
    )
    levels = ranked.withColumn(
        "_level",
        (F.sum(size).over(everything) - F.coalesce(F.sum("_most").over(full_before), F.lit(0.0)))
        / F.sum("_weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)),
    )
    share = F.max("_level").over(everything) * F.col("_weight")
    return levels.withColumn("target", F.least(F.col("_most"), share)).select("source", "source_size", "target")


def uniform(key: Column, seed: int) -> Column:
    """A number in [0, 1) that depends on key and seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11).cast("double") / float(2**53)


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = 3.0, seed: int = 17) -> DataFrame:
    """Add to ``docs`` how often each document enters the mix.

    A source's rate is its target over its size. Each of its documents enters
    floor(rate) times, and once more with the remaining fraction as
    probability, drawn from a hash of its id: reruns agree, and no task needs
    to see a whole source. Sizes are numbers of words; a null text has none.

    Returns doc (the row of ``docs``), doc_id, size, source_size, target and
    copies. Sources without words get target 0 and enter no time. Null is a
    source of its own. Rows that repeat an id share a draw. An empty table gives
    an empty mix.
    """
    sized = docs.select(
        F.struct("*").alias("doc"),
        "doc_id",
        "source",
        F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size"),
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, most).withColumnRenamed("source", "name")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    extra = (uniform(F.col("doc_id"), seed) < rate - F.floor(rate)).cast("long")
    return (
        sized.join(targets, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("copies", F.floor(rate) + extra)
        .select("doc", "doc_id", "size", "source_size", "target", "copies")
    )


def mixture_plan(docs: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target and taken (words that the mix takes) of every document."""
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it enters, with the columns of ``docs``."""
    mixed = mix_sources(docs).filter("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
