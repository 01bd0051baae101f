"""Dealing documents to shards by jump consistent hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import numbered, stored, text_or_empty


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard 0 to ``shards`` - 1 of each 64-bit key (Lamping and Veach, 2014).

    Every key jumps ahead through the shard counts at which it would move; the
    last jump below ``shards`` is its shard. With one more shard a key either
    stays or moves to the new one. There is no table, and at most ``shards`` jumps.
    """
    state = keys.astype(np.uint64)
    at = np.zeros(len(keys), np.int64)
    following = np.zeros(len(keys), np.int64)
    moving = following < shards
    while moving.any():
        at = np.where(moving, following, at)
        state = np.where(moving, state * np.uint64(2862933555777941757) + np.uint64(1), state)
        draw = (state >> np.uint64(33)).astype(np.float64) + 1.0
        following = np.where(moving, ((at + 1) * (2.0**31 / draw)).astype(np.int64), following)
        moving = following < shards
    return at.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any type; null keys share one shard."""

    @F.pandas_udf("int")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for keys in batches:
            yield pd.Series(jump_hash(keys.to_numpy(np.int64), shards))

    return place(F.xxhash64(key))


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Place every row of ``docs`` (doc_id, text) in one of ``shards`` shards.

    Only doc_id and the number of shards decide. Returns doc_id, size (UTF-8
    bytes plus 1), text_crc32, law, shard, slot (0, 1, ... within the shard)
    and grown_shard, the shard after one more is appended. A null text has size
    1; rows without an id share a shard; repeated rows each get a slot of their
    own. An empty table gives an empty result.
    """
    text = text_or_empty()
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    out = numbered(stored(placed, "shards"), ["shard"], ["doc_id", "text_crc32"], "slot")
    return out.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
