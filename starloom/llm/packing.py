"""Packing documents into fixed-length training sequences by the histogram of their lengths."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import numbered, stored, text_or_empty
from starloom.llm.tokens import piece_memory, plain_words, shared_tokenizer

PIECES = pa.schema(
    [("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64())]
)


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, end: int, longest: int) -> DataFrame:
    """The token ids of every document followed by ``end``, cut after every ``longest`` ids.

    One row a piece: doc_id, start, length, ids_crc32 and doc_tokens.
    """
    tokenizer = shared_tokenizer(docs.sparkSession, tokenizer_file)
    last = np.array([end], "<u4").tobytes()

    def packed(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = piece_memory(tokenizer, "ids", packed)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            rows, of = [], []
            for first in range(0, len(texts), 200):
                some = texts[first : first + 200]
                cut = [[] if memory.names_special(text.lower()) else plain_words(text) for text in some]
                memory.learn(set(chain.from_iterable(cut)))
                for at, (text, words) in enumerate(zip(some, cut, strict=True), first):
                    ids = (b"".join(map(memory.__getitem__, words)) if words else memory.whole(text.decode())) + last
                    for start in range(0, len(ids), 4 * longest):
                        piece = ids[start : start + 4 * longest]
                        rows.append((start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                        of.append(at)
                memory.trim()
            columns = [pa.array(x, pa.int64()) for x in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 4
            ids_column = batch.column("doc_id").take(pa.array(of, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids_column, *columns], ["doc_id", *PIECES.names])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, " + ", ".join(f"{name} long" for name in PIECES.names)
    return docs.select("doc_id", text_or_empty().cast("binary").alias("text")).mapInArrow(encode, schema)


def shortest_pack_first(histogram: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """How often to use which combination of lengths so that every length is placed (Krell et al., 2021).

    Lengths come longest first. Each goes to the packs that have the most room
    left, as many at once as the histogram allows, and opens new packs only
    where none has room. Work and result depend on ``size``, not on the number
    of documents. Returns (count, lengths) pairs.
    """
    packs: dict[int, list[list]] = {}  # room left -> [count, lengths]
    done: list[tuple[int, tuple[int, ...]]] = []

    def put(count: int, lengths: tuple[int, ...]) -> None:
        room = size - sum(lengths)
        if room:
            packs.setdefault(room, []).append([count, lengths])
        else:
            done.append((count, lengths))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max(packs, default=0)
            if room < length:
                fill = max(1, size // length)
                if left >= fill:
                    put(left // fill, (length,) * fill)
                    left %= fill
                else:
                    put(1, (length,) * left)
                    left = 0
                continue
            count, lengths = packs[room][-1]
            used = min(count, left)
            packs[room][-1][0] -= used
            if used == count:
                packs[room].pop()
                if not packs[room]:
                    del packs[room]
            put(used, (*lengths, length))
            left -= used
    return done + [(count, lengths) for same in packs.values() for count, lengths in same]


def slots(patterns: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, last rank, first sequence, offset).

    Sequences are numbered pattern by pattern; a slot of a pattern takes as
    many consecutive pieces of its length as there are sequences of the pattern.
    """
    found, given, sequence = [], dict.fromkeys(chain.from_iterable(x[1] for x in patterns), 0), 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            found.append((length, given[length], given[length] + count - 1, sequence, offset))
            given[length] += count
            offset += length
        sequence += count
    return found


def pack_documents(docs: DataFrame, tokenizer_file: str, end: int = 2, size: int = 4096) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of at most ``size`` tokens.

    Documents longer than a sequence are cut into full sequences and a rest.
    The histogram of lengths (``size`` numbers at most) decides which lengths
    share a sequence; pieces then find their place by their rank among those
    of equal length.

    Returns one row a piece: doc_id, start (ids of the document before it),
    length, ids_crc32, doc_tokens, sequence_id and offset. A null or empty text
    is one piece with only the end token. Repeated rows are packed each on
    their own. An empty table gives an empty result.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer_file, end, size), "pieces")
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = docs.sparkSession.createDataFrame(
        slots(shortest_pack_first(histogram, size)),
        "length long, first_rank long, last_rank long, first_sequence long, offset long",
    )
    ranked = numbered(pieces, ["length"], ["doc_id", "start"], "rank")
    # One row for each slot of each pattern: their number is bounded by the sequence length.
    return ranked.join(
        F.broadcast(places.withColumnRenamed("length", "slot_length")),
        (F.col("length") == F.col("slot_length")) & F.col("rank").between(F.col("first_rank"), F.col("last_rank")),
    ).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
        "offset",
    )
