"""Removing passages that an earlier document already holds, found by difference-cover anchors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import text_or_empty
from starloom.llm.windows import (
    NO_ID,
    OTHER_STEP,
    WordHashes,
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

# Every difference modulo 31 is one of two of these numbers: whatever the places of two equal
# passages, some shift below 31 brings both to places whose remainder is in the cover.
PERIOD = 31
COVER = np.array([1, 5, 11, 24, 25, 27])


def anchor_places(n_words: int, anchor: int) -> np.ndarray:
    """Places of the cover at which an anchor of that many words fits."""
    places = (np.arange(0, n_words + PERIOD, PERIOD)[:, None] + COVER).ravel()
    return places[: np.searchsorted(places, n_words - anchor + 1)]


def shared_anchors(texts: DataFrame, anchor: int, buckets: int) -> DataFrame:
    """Where anchors start that two documents hold: doc and places."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            keys, places, sizes = [], [], []
            for text in batch["text"].to_pylist():
                values = hashes.of(text.split())
                place = anchor_places(len(values), anchor)
                keys.append(window_hashes(values, anchor)[place])
                places.append(place)
                sizes.append(len(place))
            key, start = np.concatenate(keys), np.concatenate(places).astype(np.int32)
            if not len(key):
                continue
            doc = np.repeat(batch["doc"].to_numpy(), sizes)
            order = np.lexsort((start, doc, key))
            key, doc, start = key[order], doc[order], start[order]
            new = group_starts(key)
            group = np.cumsum(new) - 1
            several = (np.bincount(group, group_starts(key, doc)) > 1)[group]
            # One element speaks for all of a hash that several documents of this batch hold.
            keep = new | ~several
            sent = {"key": key[keep].view(np.int64), "doc": doc[keep], "start": start[keep], "known": several[keep].astype(np.int32)}
            yield dealt(key[keep], buckets, sent, {"doc": doc[several], "start": start[several]})

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "doc", "start", "known", "found_doc", "found_start"]
        key, doc, start, known, found_doc, found_start = gathered(batches, names)
        order = np.lexsort((doc, key))
        key, doc, start, known = key[order], doc[order], start[order], known[order]
        group = np.cumsum(group_starts(key)) - 1
        several = (np.bincount(group, group_starts(key, doc)) > 1) | (np.bincount(group, known) > 0)
        hit = several[group] & (known == 0) if len(key) else np.zeros(0, bool)
        yield to_documents(np.concatenate([found_doc, doc[hit]]), buckets, places=np.concatenate([found_start, start[hit]]))

    elements = "key array<long>, doc array<long>, start array<int>, known array<int>"
    moved = texts.mapInArrow(send, f"bucket int, {elements}, found_doc array<long>, found_start array<int>")
    found = moved.repartition("bucket").mapInArrow(receive, "bucket int, doc array<long>, places array<int>")
    return by_document(found, "places")


def remove_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from every row of ``docs`` (doc_id, text) what an earlier document already says.

    A word goes if ``window`` (over 31) consecutive words around it also stand in
    a document with a smaller id. Only anchors at places of a difference cover are hashed at first:
    two equal windows always share one. Around shared anchors every window is
    then compared by two hashes, 96 bits together.

    Returns doc_id, n_words, n_removed and kept_text, the kept words joined by
    one blank. Null texts have no words. Rows without id count as
    one document after all others; rows that repeat an id should repeat its
    text, and are treated alike. An empty table gives an empty result.
    """
    buckets = buckets_of(docs.sparkSession)
    anchor = window - PERIOD + 1
    texts = docs.select(
        F.coalesce("doc_id", F.lit(int(NO_ID))).cast("long").alias("doc"), text_or_empty().cast("binary").alias("text")
    )

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            starts, keys, proofs = [], [], []
            for text, places in zip(batch["text"].to_pylist(), batch["places"], strict=True):
                values = hashes.of(text.split())
                place = places.values.to_numpy()
                count = max(0, len(values) - window + 1)
                # The windows that hold a shared anchor.
                near = covered(count, np.clip(place - PERIOD + 1, 0, count), np.minimum(place + 1, count))
                start = np.flatnonzero(near).astype(np.int32)
                starts.append(start)
                keys.append(window_hashes(values, window)[start].view(np.int64))
                proofs.append((window_hashes(values, window, OTHER_STEP)[start] >> np.uint64(32)).astype(np.uint32).view(np.int32))
            offsets = pa.array(np.cumsum([0, *map(len, starts)]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x))) for x in (starts, keys, proofs)]
            yield pa.RecordBatch.from_arrays([batch["doc"], *lists], ["doc", "start", "key", "proof"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, starts in zip(batch["doc"].to_pylist(), batch["text"].to_pylist(), batch["starts"], strict=True):
                words = text.split()
                size = len(words)
                if starts.is_valid:
                    start = starts.values.to_numpy()
                    gone = covered(size, start, start + window)
                    words = [word for word, out in zip(words, gone.tolist(), strict=True) if not out]
                kept = b" ".join(words)
                rows.append((None if doc == NO_ID else doc, size, size - len(words), kept.decode(errors="replace")))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(columns, types, strict=True)],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    near = texts.join(shared_anchors(texts, anchor, buckets), "doc").select("doc", "text", "places")
    windows = near.mapInArrow(candidates, "doc long, start array<int>, key array<long>, proof array<int>")
    repeated = earlier_windows(windows, buckets, within=False)
    return texts.join(repeated, "doc", "left").select("doc", "text", "starts").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string"
    )
