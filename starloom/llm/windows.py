"""Hashes of sliding windows, and finding which windows of a corpus came earlier.

Elements (a hash and where it was found) travel as arrays, one row for each
bucket of hashes, so that Spark shuffles and partitions them while numpy sorts
them. Before the shuffle every batch of documents keeps one element of each
hash: a passage that a third of the corpus shares costs one element a batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

STEP = np.uint64(0x9E3779B97F4A7C15)
OTHER_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
NO_ID = np.iinfo(np.int64).max
# Words whose hashes a task remembers.
REMEMBERED = 500_000


class WordHashes(dict[bytes, int]):
    """64-bit hashes of words, remembered while a task runs."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_hashes(values: np.ndarray, length: int, step: np.uint64 = STEP) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive values; equal windows have equal hashes.

    Hashes of 1, 2, 4, ... values are built from halves and joined to the wanted length.
    """
    count = len(values) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    block, width, factor = values.astype(np.uint64), 1, step
    joined, done = np.zeros(count, np.uint64), 0
    while True:
        if length & width:
            joined = joined * factor + block[done : done + count]
            done += width
        if done == length:
            break
        block = block[:-width] * factor + block[width:]
        width, factor = 2 * width, np.uint64(int(factor) ** 2 % 2**64)
    joined ^= joined >> np.uint64(31)
    joined *= OTHER_STEP
    return joined ^ (joined >> np.uint64(29))


def buckets_of(spark: SparkSession) -> int:
    """Buckets that hashes are dealt to: some for each partition of a shuffle."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def dealt(keys: np.ndarray, buckets: int, sent: Mapping[str, np.ndarray], found: Mapping[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket with its elements, and an even share of what is already ``found``."""
    bucket = ((keys >> np.uint64(33)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    names, first = np.unique(bucket[order], return_index=True)
    offsets = pa.array(np.append(first, len(order)).astype(np.int32))
    columns = [pa.array(names)]
    columns += [pa.ListArray.from_arrays(offsets, pa.array(x[order])) for x in sent.values()]
    size = len(next(iter(found.values()), ()))
    shares = pa.array(np.linspace(0, size, len(names) + 1).astype(np.int32))
    columns += [pa.ListArray.from_arrays(shares, pa.array(x)) for x in found.values()]
    return pa.RecordBatch.from_arrays(columns, ["bucket", *sent, *(f"found_{x}" for x in found)])


def gathered(batches: Iterator[pa.RecordBatch], names: Sequence[str]) -> list[np.ndarray]:
    """The arrays of all rows of a partition, end to end."""
    parts: list[list[np.ndarray]] = [[] for _ in names]
    for batch in batches:
        for part, name in zip(parts, names, strict=True):
            part.append(batch[name].flatten().to_numpy(zero_copy_only=False))
    return [np.concatenate(part) if part else np.empty(0, np.int64) for part in parts]


def group_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether a row of sorted columns differs from the row before."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([x[1:] != x[:-1] for x in columns])
    return new


def to_documents(doc: np.ndarray, buckets: int, **columns: np.ndarray) -> pa.RecordBatch:
    """What a partition found, one row for each bucket of documents."""
    sent = {"doc": doc.astype(np.int64)} | {name: x.astype(np.int32) for name, x in columns.items()}
    return dealt(doc.astype(np.uint64) * STEP, buckets, sent, {})


def by_document(found: DataFrame, *names: str) -> DataFrame:
    """One row for each document, with arrays of what all partitions found in it."""

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc, *columns = gathered(batches, ["doc", *names])
        order = np.argsort(doc, kind="stable")
        first = np.flatnonzero(group_starts(doc[order]))
        offsets = pa.array(np.append(first, len(order)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x[order].astype(np.int32))) for x in columns]
        yield pa.RecordBatch.from_arrays([pa.array(doc[order][first].astype(np.int64)), *lists], ["doc", *names])

    return found.repartition("bucket").mapInArrow(group, "doc long" + "".join(f", {x} array<int>" for x in names))


def earlier_windows(windows: DataFrame, buckets: int, within: bool) -> DataFrame:
    """Documents' windows that also start earlier: doc and starts.

    ``windows`` has rows of doc, start, key and proof arrays (two hashes of each
    window). Earlier means in a smaller document, or with ``within`` also before
    it in the same document.
    """

    def later(key: np.ndarray, proof: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order by window and place; which of these have an earlier one."""
        order = np.lexsort((start, doc, proof, key))
        key, proof, doc = key[order], proof[order], doc[order]
        new = group_starts(key, proof)
        return order, ~new if within else doc != doc[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, proof, start = gathered(iter([batch]), ["key", "proof", "start"])
            doc = np.repeat(batch["doc"].to_numpy(), batch["start"].value_lengths().to_numpy())
            if not len(key):
                continue
            order, repeated = later(key, proof, doc, start)
            key, proof, doc, start = key[order], proof[order], doc[order], start[order]
            # The others have an earlier one right here, and are no earlier one to anybody else.
            keep = ~repeated
            sent = {"key": key[keep], "proof": proof[keep], "doc": doc[keep], "start": start[keep]}
            yield dealt(key[keep].view(np.uint64), buckets, sent, {"doc": doc[repeated], "start": start[repeated]})

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "proof", "doc", "start", "found_doc", "found_start"]
        key, proof, doc, start, found_doc, found_start = gathered(batches, names)
        order, repeated = later(key, proof, doc, start)
        hit = order[repeated]
        yield to_documents(np.concatenate([found_doc, doc[hit]]), buckets, starts=np.concatenate([found_start, start[hit]]))

    elements = "key array<long>, proof array<int>, doc array<long>, start array<int>"
    moved = windows.mapInArrow(send, f"bucket int, {elements}, found_doc array<long>, found_start array<int>")
    found = moved.repartition("bucket").mapInArrow(receive, "bucket int, doc array<long>, starts array<int>")
    return by_document(found, "starts")


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in a span."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change[:size]) > 0
