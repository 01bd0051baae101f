"""Removing bytes of long strings that the corpus held before."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import stored, text_or_empty
from starloom.llm.windows import (
    NO_ID,
    OTHER_STEP,
    buckets_of,
    by_document,
    covered,
    dealt,
    earlier_windows,
    gathered,
    group_starts,
    to_documents,
    window_hashes,
)

# Bytes of the short strings whose smallest hash cuts a text.
SEED = 32
# Places in a text that are worked on at once; their number fits the low bits of a hash.
SEGMENT = 1 << 20
LOW = np.uint64(SEGMENT - 1)


def stretches(text: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut a text's windows into stretches that share their smallest seed.

    Returns first and last window of every stretch, and the seed's hash. The cut
    depends only on the bytes nearby, so equal passages are cut alike wherever
    they stand, and equal windows always lie in stretches with equal seeds.
    """
    firsts, lasts, seeds = [], [], []
    for begin in range(0, len(text) - window + 1, SEGMENT // 2):
        part = text[begin : begin + SEGMENT // 2 + window - 1]
        hashes = window_hashes(part.astype(np.uint64) + np.uint64(1), SEED)
        least = (hashes & ~LOW) | np.arange(len(hashes), dtype=np.uint64)
        width, wanted = 1, window - SEED + 1
        while width < wanted:
            ahead = min(width, wanted - width)
            least = np.minimum(least[:-ahead], least[ahead:])
            width += ahead
        first = np.flatnonzero(group_starts(least))
        firsts.append(first + begin)
        lasts.append(np.append(first[1:], len(least)) - 1 + begin)
        seeds.append(hashes[(least[first] & LOW).astype(np.int64)])
    if not firsts:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(firsts), np.concatenate(lasts), np.concatenate(seeds)


def stretch_hashes(text: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of text[first:end] for each stretch, from sums of blocks of four bytes."""
    values = window_hashes(text.astype(np.uint64) + np.uint64(1), 4)
    powers = np.cumprod(np.full(int((end - first).max(initial=1)) + 1, OTHER_STEP, np.uint64))
    length = end - first - 3
    # Stretches are short: add them up side by side.
    offsets = np.repeat(np.cumsum(length) - length, length)
    within = np.arange(int(length.sum())) - offsets
    terms = values[np.repeat(first, length) + within] * powers[within]
    return np.add.reduceat(terms, np.cumsum(length) - length) if len(first) else np.empty(0, np.uint64)


def sorted_stretches(texts: DataFrame, window: int, buckets: int) -> DataFrame:
    """What the stretches alone tell: spans to remove, and spans whose windows must be compared.

    If all stretches with a seed are the same string, its first place stays and
    the others go. If several strings share a seed, parts of them may be equal.
    Returns doc, start, end and part arrays; part is 1 for spans to compare.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[], [], [], []]
            sizes = []
            for text in batch["text"].to_pylist():
                values = np.frombuffer(text, np.uint8)
                first, last, seed = stretches(values, window)
                end = last + window
                string = stretch_hashes(values, first, end) if len(first) else seed
                for column, x in zip(columns, (seed, string, first, end), strict=True):
                    column.append(x)
                sizes.append(len(first))
            seed, string, start, end = map(np.concatenate, columns)
            if not len(seed):
                continue
            doc = np.repeat(batch["doc"].to_numpy(), sizes)
            order = np.lexsort((start, doc, string, seed))
            seed, string, doc, start, end = seed[order], string[order], doc[order], start[order], end[order]
            new_seed, new_string = group_starts(seed), group_starts(seed, string)
            group = np.cumsum(new_seed) - 1
            several = (np.bincount(group, new_string) > 1)[group]
            # One element speaks for a seed; copies of a string within the batch are known to be late.
            found = several | ~new_string
            sent = {
                "key": seed[new_seed].view(np.int64),
                "string": string[new_seed].view(np.int64),
                "doc": doc[new_seed],
                "start": start[new_seed].astype(np.int32),
                "end": end[new_seed].astype(np.int32),
                "known": several[new_seed].astype(np.int32),
            }
            known = {
                "doc": doc[found],
                "start": start[found].astype(np.int32),
                "end": end[found].astype(np.int32),
                "part": new_string[found].astype(np.int32),
            }
            yield dealt(seed[new_seed], buckets, sent, known)

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "string", "doc", "start", "end", "known"]
        found = ["found_doc", "found_start", "found_end", "found_part"]
        *elements, found_doc, found_start, found_end, found_part = gathered(batches, names + found)
        key, string, doc, start, end, known = elements
        order = np.lexsort((start, doc, string, key))
        key, string, doc, start, end, known = (x[order] for x in (key, string, doc, start, end, known))
        new_string = group_starts(key, string)
        group = np.cumsum(group_starts(key)) - 1
        several = ((np.bincount(group, new_string) > 1) | (np.bincount(group, known) > 0))[group] if len(key) else new_string
        hit = (several | ~new_string) & (known == 0)
        yield to_documents(
            np.concatenate([found_doc, doc[hit]]),
            buckets,
            start=np.concatenate([found_start, start[hit]]),
            end=np.concatenate([found_end, end[hit]]),
            part=np.concatenate([found_part, new_string[hit].astype(np.int32)]),
        )

    elements = "key array<long>, string array<long>, doc array<long>, start array<int>, end array<int>, known array<int>"
    known = "found_doc array<long>, found_start array<int>, found_end array<int>, found_part array<int>"
    moved = texts.mapInArrow(send, f"bucket int, {elements}, {known}")
    spans = "bucket int, doc array<long>, start array<int>, end array<int>, part array<int>"
    return by_document(moved.repartition("bucket").mapInArrow(receive, spans), "start", "end", "part")


def remove_repeats(docs: DataFrame, window: int = 100) -> DataFrame:
    """Remove from every row of ``docs`` (doc_id, text) the bytes of strings that came before.

    Texts are UTF-8 bytes. A byte goes if it lies in a string of ``window``
    bytes (over 35) that also starts earlier: in a document with a smaller id, or
    before in the same one. Texts are first cut into short stretches that
    depend only on their bytes; repeated stretches are settled as a whole, and
    only where different stretches meet are single windows compared.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and
    kept, the other bytes. Null texts are empty. Rows without id count as one
    document after all others; rows that repeat an id should repeat its text,
    and are treated alike. An empty table gives an empty result.
    """
    buckets = buckets_of(docs.sparkSession)
    texts = docs.select(
        F.coalesce("doc_id", F.lit(int(NO_ID))).cast("long").alias("doc"), text_or_empty().cast("binary").alias("text")
    )
    spans = stored(sorted_stretches(texts, window, buckets), "stretches")

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, keys, proofs = [], [], []
            for text, first, end, part in zip(*(batch[x] for x in ("text", "start", "end", "part")), strict=True):
                values = np.frombuffer(text.as_buffer(), np.uint8).astype(np.uint64) + np.uint64(1)
                compared = part.values.to_numpy() == 1
                first, end = first.values.to_numpy()[compared], end.values.to_numpy()[compared]
                start = np.flatnonzero(covered(max(0, len(values) - window + 1), first, end - window + 1)).astype(np.int32)
                starts.append(start)
                keys.append(window_hashes(values, window)[start].view(np.int64))
                proofs.append((window_hashes(values, window, OTHER_STEP)[start] >> np.uint64(32)).astype(np.uint32).view(np.int32))
            offsets = pa.array(np.cumsum([0, *map(len, starts)]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x))) for x in (starts, keys, proofs)]
            yield pa.RecordBatch.from_arrays([batch["doc"], *lists], ["doc", "start", "key", "proof"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, first, end, part, windows in zip(
                *(batch[x] for x in ("doc", "text", "start", "end", "part", "starts")), strict=True
            ):
                values = np.frombuffer(text.as_buffer(), np.uint8)
                begin = finish = np.empty(0, np.int64)
                if first.is_valid:
                    late = part.values.to_numpy() == 0
                    begin, finish = first.values.to_numpy()[late], end.values.to_numpy()[late]
                if windows.is_valid:
                    start = windows.values.to_numpy()
                    begin, finish = np.concatenate([begin, start]), np.concatenate([finish, start + window])
                gone = covered(len(values), begin, finish)
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                doc = doc.as_py()
                rows.append((None if doc == NO_ID else doc, len(values), int(gone.sum()), runs, values[~gone].tobytes()))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(columns, types, strict=True)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    compared = spans.filter(F.array_contains("part", 1))
    near = texts.join(compared, "doc").select("doc", "text", "start", "end", "part")
    windows = near.mapInArrow(candidates, "doc long, start array<int>, key array<long>, proof array<int>")
    repeated = earlier_windows(windows, buckets, within=True)
    known = texts.join(spans, "doc", "left").join(repeated, "doc", "left")
    return known.select("doc", "text", "start", "end", "part", "starts").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
