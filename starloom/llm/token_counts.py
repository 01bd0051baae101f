"""Token counts of documents without encoding every word again."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import text_or_empty
from starloom.llm.tokens import PIECE, piece_memory, shared_tokenizer

# Pieces in the table that every task gets; at some 20 bytes each it stays near 1 MB.
FREQUENT = 50_000
# Different pieces that a task counts before it keeps only the more frequent half.
COUNTED = 400_000


def frequent_pieces(docs: DataFrame, most: int = FREQUENT) -> list[str]:
    """The ``most`` most frequent pieces of all texts.

    Each task reduces its texts to its own most frequent pieces; only these
    short lists, never the corpus's pieces, move and are added up. A piece that
    is missed costs time, not correctness.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(PIECE.findall(text))
                if len(counts) > COUNTED:
                    counts = Counter(dict(counts.most_common(COUNTED // 2)))
        top = [x for x in counts.most_common(most) if x[1] > 1]
        yield pa.RecordBatch.from_pydict({"piece": [x[0] for x in top], "n": [x[1] for x in top]}, OWN)

    own = docs.select(text_or_empty().alias("text")).mapInArrow(count, "piece string, n long")
    top = own.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(most)
    return [row.piece for row in top.select("piece").collect()]


OWN = pa.schema([("piece", pa.string()), ("n", pa.int64())])


def frequent_lengths(docs: DataFrame, tokenizer: Broadcast[str]) -> Broadcast[dict[str, int]]:
    """Tokens in each frequent piece, as a table for all tasks that holds ``FREQUENT`` entries at most."""
    memory = piece_memory(tokenizer, "length", len)
    pieces = frequent_pieces(docs)
    memory.learn(set(pieces))
    return docs.sparkSession.sparkContext.broadcast({piece: memory[piece] for piece in pieces})


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every row of ``docs`` (doc_id, text).

    Texts are cut into pieces that the tokenizer encodes on their own. The
    lengths of frequent pieces come from a small table that every task holds,
    the others from the worker's memory, which encodes what it has not seen.
    Special tokens are not added; those that a text names count as one, the
    tokenizer's default. A null text has no tokens. Repeated rows are counted
    alike; an empty table gives an empty result.
    """
    tokenizer = shared_tokenizer(docs.sparkSession, tokenizer_file)
    frequent = frequent_lengths(docs, tokenizer)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, memory = frequent.value, piece_memory(tokenizer, "length", len)
        for batch in batches:
            totals = []
            texts = batch.column("text").to_pylist()
            for start in range(0, len(texts), 200):
                some = texts[start : start + 200]
                cut = [[] if memory.names_special(text) else PIECE.findall(text) for text in some]
                memory.learn(set(chain.from_iterable(cut)).difference(known))
                for text, pieces in zip(some, cut, strict=True):
                    if pieces or not text:
                        totals.append(sum(known[x] if x in known else memory[x] for x in pieces))
                    else:
                        totals.append(memory.whole(text))
                memory.trim()
            columns = [batch.column(0), batch.column(1), pa.array(totals, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    text = text_or_empty()
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(measure, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
