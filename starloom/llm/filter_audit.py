"""How a chain of text filters interacts: what each filter removes in every order of the chain."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import BLANKS, stored, text_or_empty

FILTERS = "ABCDE"
# Cells of the duplicate sketch for each document, and how many of them one text fills.
CELLS_A_TEXT = 16
# The sketch is counted in blocks of so many cells, so that no task holds all of it.
BLOCK_BITS = 20
# Largest sketch, as a power of two: every task then holds 64 MB. A fuller one clears fewer
# texts, so more of them are compared in full; the result is the same.
MOST_BITS = 29


def text_failures(text: Column) -> Column:
    """Bits 0 to 3: too few words, too repetitive, too many capitals, markup symbols."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANKS))
    n_words = F.size(words)
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    failures = [
        n_words < 200,
        100 * F.size(F.array_distinct(words)) < 50 * n_words,
        100 * capitals > 2 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    mask = F.lit(0)
    for bit, failed in enumerate(failures):
        mask = mask + F.when(failed, 1 << bit).otherwise(0)
    return mask


def sketch_cells(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two cells of each 64-bit text hash, taken from its two halves."""
    values, low = hashes.view(np.uint64), np.uint64(2**32 - 1)
    return tuple((half & np.uint64(2**bits - 1)).astype(np.int64) for half in (values & low, values >> np.uint64(32)))


def repeated_cells(hashes: DataFrame, bits: int) -> np.ndarray:
    """A bit for each cell that two or more documents fill, over the whole table ``hashes`` (hash).

    Every batch of documents names the cells it fills (twice at most), block by
    block; the blocks' counts are then added up apart from each other. So what
    moves is a few bytes a document, and only the finished bits meet on the driver.
    """
    size = 1 << min(BLOCK_BITS, bits)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.sort(np.concatenate(sketch_cells(batch["hash"].to_numpy(), bits)))
            cells = cells[np.r_[True, True, cells[2:] != cells[:-2]][: len(cells)]]
            starts = np.flatnonzero(np.r_[True, cells[1:] // size != cells[:-1] // size][: len(cells)])
            offsets = pa.array(np.r_[starts, len(cells)].astype(np.int32))
            inside = pa.ListArray.from_arrays(offsets, pa.array((cells % size).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([pa.array((cells[starts] // size).astype(np.int32)), inside], ["block", "cells"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells in zip(batch["block"].to_pylist(), batch["cells"], strict=True):
                cells = cells.values.to_numpy()
                seen = once.setdefault(block, np.zeros(size, bool))
                again = twice.setdefault(block, np.zeros(size, bool))
                again[cells[seen[cells]]] = True
                again[cells[1:][cells[1:] == cells[:-1]]] = True
                seen[cells] = True
        packed = [np.packbits(again).tobytes() for again in twice.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(twice), pa.int32()), pa.array(packed, pa.binary())], ["block", "bits"])

    blocks = hashes.select("hash").mapInArrow(fill, "block int, cells array<int>").repartition("block")
    found = np.zeros((1 << bits) // 8, np.uint8)
    for block, packed in blocks.mapInArrow(add, "block int, bits binary").toLocalIterator():
        found[block * size // 8 : (block + 1) * size // 8] = np.frombuffer(packed, np.uint8)
    return found


def may_repeat(hashes: Column, repeated: Broadcast, bits: int) -> Column:
    """Whether a text of that hash may occur again; where not, the text is certainly the only one."""

    @F.pandas_udf("boolean")
    def both_filled(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for values in batches:
            filled = [repeated.value[cell // 8] >> (7 - cell % 8) & 1 for cell in sketch_cells(values.to_numpy(np.int64), bits)]
            yield pd.Series((filled[0] & filled[1]).astype(bool))

    return both_filled(hashes)


def failure_masks(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, part (its source) and mask, the bits of the filters it fails."""
    text = text_or_empty()
    judged = stored(
        docs.select(
            "doc_id",
            F.coalesce("source", F.lit("")).alias("part"),
            text_failures(text).alias("mask"),
            F.xxhash64(text).alias("hash"),
        ),
        "judged",
    )
    bits = min(max(BLOCK_BITS, (CELLS_A_TEXT * judged.count()).bit_length()), MOST_BITS)
    repeated = docs.sparkSession.sparkContext.broadcast(repeated_cells(judged, bits))
    texts = docs.select("doc_id", text.alias("text")).withColumn("hash", F.xxhash64("text"))
    # Only possible repeats travel, and of each text one row a task.
    firsts = (
        texts.filter(may_repeat(F.col("hash"), repeated, bits))
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", F.xxhash64("text").alias("hash"), F.lit(True).alias("is_first"))
    )
    copied = may_repeat(F.col("hash"), repeated, bits) & F.col("doc_id").isNotNull()
    return (
        judged.withColumn("copied", copied)
        .join(firsts, ["doc_id", "hash"], "left")
        .select(
            "doc_id",
            "part",
            (F.col("mask") + F.when(F.col("copied") & F.col("is_first").isNull(), 16).otherwise(0)).alias("mask"),
        )
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters removes from ``docs`` (doc_id, text, source), in all 120 orders of the chain.

    The filters, by letter: A under 200 words, B less than half of the words
    distinct, C more than 2% capitals, D markup symbols, E a text that a smaller
    doc_id has too. Every document is judged once; counts by source and set of
    failed filters (32 at most) then give every order.

    ``labels`` (doc_id, quality, toxic) may cover any part of the documents.
    Returns one row per part (source), filter_order and step: kept, removed,
    redundant, unique_fails, good_lost, toxic_lost and shapley, all document
    counts. A null text is empty, a null source the part "". Rows without an id
    never fail E; rows that repeat id and text fail alike. An empty table gives
    an empty result.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    counts = (
        failure_masks(docs)
        .join(marks, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(F.count(F.lit(1)).alias("n"), *[F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in ("good", "toxic")])
    )
    # A step depends only on its filter and on which filters came before, not on their order.
    own, before, mask = F.col("own"), F.col("before"), F.col("mask")
    fails, gone = mask.bitwiseAND(own) != 0, mask.bitwiseAND(before) != 0

    def total(of: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    steps = (
        counts.withColumn("own", F.explode(F.array(*[F.lit(1 << bit) for bit in range(len(FILTERS))])))
        .withColumn("before", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(FILTERS) - 1))))
        .filter(before.bitwiseAND(own) == 0)
        .groupBy("part", "own", "before")
        .agg(
            total("n", ~fails & ~gone).alias("kept"),
            total("n", fails & ~gone).alias("removed"),
            total("n", fails & gone).alias("redundant"),
            total("n", mask == own).alias("unique_fails"),
            total("good", fails & ~gone).alias("good_lost"),
            total("toxic", fails & ~gone).alias("toxic_lost"),
            # Each of a document's failing filters meets it first in an equal share of the 120 orders.
            F.sum(F.when(fails, F.col("n") * F.expr("120 div bit_count(mask)")).otherwise(0)).alias("shapley"),
        )
    )
    orders = docs.sparkSession.createDataFrame(
        [
            ("".join(order), step, 1 << FILTERS.index(letter), sum(1 << FILTERS.index(x) for x in order[: step - 1]))
            for order in permutations(FILTERS)
            for step, letter in enumerate(order, 1)
        ],
        "filter_order string, step int, own int, before int",
    )
    return steps.join(F.broadcast(orders), ["own", "before"]).select(
        "part",
        "filter_order",
        "step",
        *["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"],
    )
