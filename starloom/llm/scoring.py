"""Scoring documents with a unigram language model over words and their subwords."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import stored, text_or_empty
from starloom.llm.lattice import Lattice
from starloom.llm.tokens import scored_pieces

# The token after a text's last word. No word holds a line feed.
END = b"\n"
# Words whose counts every task holds, some 30 MB with five languages.
FREQUENT = 100_000
# Texts that are scored at once, and other words whose spelling a task remembers meanwhile.
TOGETHER = 500
REMEMBERED = 300_000
# Different words that a task adds up before it hands their counts on.
COUNTED = 300_000
# Taken from each seen word's count and given to unseen words.
DISCOUNT = 0.7
STEPS = 2


@dataclass
class Totals:
    """Tokens and different tokens of the training texts, over all and by language."""

    tokens: int
    types: int
    language_tokens: list[int]
    language_types: list[int]

    def base(self, count: np.ndarray) -> np.ndarray:
        return np.log10((count + 0.5) / (self.tokens + 0.5 * (self.types + 1)))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: crc32 of its id as text, modulo 5, is 1. A null id is trained on."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 1


def word_counts(texts: DataFrame, languages: int) -> DataFrame:
    """Counts of every token in ``texts`` (language, text): word, n and by_language.

    Tasks add up their own counts first, so a word costs a few rows a task however frequent it is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: list[Counter[bytes]] = [Counter() for _ in range(languages)]

        def counted() -> Iterator[pa.RecordBatch]:
            for language, own in enumerate(counts):
                columns = [pa.array([language] * len(own), pa.int32()), pa.array(own, pa.binary()), pa.array(own.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["language", "word", "n"])
                own.clear()

        for batch in batches:
            for language, text in zip(batch["language"].to_pylist(), batch["text"], strict=True):
                counts[language].update(text.as_py().lower().split())
                counts[language][END] += 1
                if len(counts[language]) > COUNTED:
                    yield from counted()
        yield from counted()

    own = texts.mapInArrow(count, "language int, word binary, n long")
    sums = [F.sum(F.when(F.col("language") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(languages)]
    return own.groupBy("word").agg(F.sum("n").alias("n"), *sums).select(
        "word", "n", F.array(*[f"n{i}" for i in range(languages)]).alias("by_language")
    )


def totals_of(words: DataFrame, languages: int) -> Totals:
    row = words.agg(
        F.sum("n"),
        F.count("word"),
        *[F.sum(F.col("by_language")[i]) for i in range(languages)],
        *[F.sum((F.col("by_language")[i] > 0).cast("long")) for i in range(languages)],
    ).first()
    values = [int(x or 0) for x in row]
    return Totals(values[0], values[1], values[2 : 2 + languages], values[2 + languages :])


def most_frequent(words: DataFrame, most: int) -> dict[bytes, tuple[int, ...]]:
    """The counts of the commonest words: ``most`` of them, less those that tie with the first one left out."""
    # Different counts are few: their number grows with the square root of the tokens.
    above = F.sum("count").over(Window.orderBy(F.desc("n")))
    least = words.groupBy("n").count().withColumn("above", above).filter(F.col("above") <= most).agg(F.min("n")).first()[0]
    rows = words.filter(F.col("n") >= least).collect() if least else []
    return {bytes(row.word): (row.n, *row.by_language) for row in rows}


def fit_pieces(words: DataFrame, pieces: Sequence[bytes], scores: np.ndarray, languages: int) -> np.ndarray:
    """Natural log-probabilities of the vocabulary's pieces in each language, fitted to the training words.

    Every step weighs all segmentations of all words by the current scores and
    adds up how often each piece is used. The driver only sees one number a
    piece and language.
    """
    scores = np.tile(scores, (languages, 1))
    for _ in range(STEPS):
        current = words.sparkSession.sparkContext.broadcast(scores)

        def expect(batches: Iterator[pa.RecordBatch], current=current) -> Iterator[pa.RecordBatch]:
            lattice, used = Lattice(pieces, current.value[0]), np.zeros((languages, len(pieces)))
            for batch in batches:
                texts = batch["word"].to_pylist()
                counts = batch["by_language"].flatten().to_numpy().reshape(len(texts), languages).astype(float)
                for language in range(languages):
                    own = np.flatnonzero(counts[:, language])
                    if len(own):
                        lattice.rescore(current.value[language])
                        used[language] += lattice.expected_counts([texts[i] for i in own], counts[own, language])
            language, piece = np.nonzero(used)
            columns = [language.astype(np.int32), piece.astype(np.int32), used[language, piece]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["language", "piece", "n"])

        seen = words.filter(F.col("word") != F.lit(END)).select("word", "by_language")
        sums = seen.mapInArrow(expect, "language int, piece int, n double").groupBy("language", "piece").agg(F.sum("n"))
        counts = np.full((languages, len(pieces)), 0.01)
        for language, piece, n in sums.collect():
            counts[language, piece] += n
        scores = np.log(counts / counts.sum(axis=1, keepdims=True))
    return scores


def seen_and_spelled(totals: Totals, language: int, count, own_count, spelled):
    """log10 probability of tokens in a language from their counts and the lattice's log-probability.

    A token is drawn from the language's words, from those of all languages, or spelled from
    pieces; the discount of each level is what the next one shares out.
    """
    every, own = max(totals.tokens, 1), max(totals.language_tokens[language], 1)
    to_spelled = max(DISCOUNT * totals.types / every, 1e-9) if totals.tokens else 1.0
    to_every = max(DISCOUNT * totals.language_types[language] / own, 1e-9) if totals.language_tokens[language] else 1.0
    seen = np.maximum(own_count - DISCOUNT, 0) / own + to_every * np.maximum(count - DISCOUNT, 0) / every
    unseen = math.log(to_every * to_spelled) + spelled
    with np.errstate(divide="ignore"):
        return np.logaddexp(np.log(seen), unseen) / math.log(10)


def score_documents(docs: DataFrame, vocabulary_file: str, most_languages: int = 16) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, lang); about a fifth of the ids is held out from training.

    Tokens are the words of a text, A-Z in lower case, and one end. The model
    gives a word the probability of all its segmentations into the pieces of an
    existing subword vocabulary, mixed with how often training texts use it. The
    ``most_languages`` commonest languages have word counts of their own; the
    others share one more table.

    Frequent words are scored where the text is, from a table of fixed size.
    Only the others travel, once a document, to meet their counts.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (smoothed word counts) and score, both log10
    probabilities of the text, and lattice_score, that of its words by the
    lattice of pieces alone, without word counts or the end. A null text is empty and has only its end. Null
    and rare languages share their statistics. Repeated rows are scored each on
    their own; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    top = docs.groupBy("lang").count().filter("lang IS NOT NULL").orderBy(F.desc("count"), "lang").limit(most_languages)
    names = [row["lang"] for row in top.collect()]
    languages = len(names) + 1
    place = F.coalesce(F.array_position(F.array(*map(F.lit, names)), F.col("lang")), F.lit(0)) if names else F.lit(0)
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        place.cast("int").alias("language"),
        text_or_empty().cast("binary").alias("text"),
    )
    words = stored(word_counts(texts.filter(~is_held_out()).select("language", "text"), languages), "words")
    totals = totals_of(words, languages)
    vocabulary = scored_pieces(vocabulary_file)
    pieces = list(vocabulary)
    scores = spark.sparkContext.broadcast(fit_pieces(words, pieces, np.array(list(vocabulary.values())), languages))
    frequent = spark.sparkContext.broadcast(most_frequent(words, FREQUENT))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, counts = Lattice(pieces, scores.value[0]), frequent.value
        # (score, base, lattice) of frequent words by language, filled as they occur.
        known: list[dict[bytes, tuple[float, float, float]]] = [{} for _ in range(languages)]
        # Spelling of other words by language.
        spelled: list[dict[bytes, float]] = [{} for _ in range(languages)]

        def look_up(language: int, words: list[bytes], spelled: dict[bytes, float]) -> None:
            n = np.array([counts[word] for word in words], float).reshape(len(words), 1 + languages)
            own = np.array([spelled[word] for word in words])
            # The end is not built from pieces.
            p = seen_and_spelled(totals, language, n[:, 0], n[:, 1 + language], np.where([word == END for word in words], -np.inf, own))
            known[language].update(zip(words, zip(p.tolist(), totals.base(n[:, 0]).tolist(), own.tolist(), strict=True), strict=True))

        for batch in batches:
            for start in range(0, len(batch), TOGETHER):
                some = batch.slice(start, TOGETHER)
                tokens = [Counter(text.lower().split()) for text in some["text"].to_pylist()]
                of = some["language"].to_pylist()
                for language in set(of):
                    words = set(chain.from_iterable(text for text, own in zip(tokens, of, strict=True) if own == language))
                    new = list(words - known[language].keys() - spelled[language].keys())
                    lattice.rescore(scores.value[language])
                    found = dict(zip(new, lattice.log_probability(new).tolist(), strict=True)) | {END: 0.0}
                    look_up(language, [word for word in found if word in counts], found)
                    spelled[language].update((word, own) for word, own in found.items() if word not in counts)
                rows: list[tuple] = []
                at: list[int] = []
                missed: list[bytes] = []
                times: list[int] = []
                spelling: list[float] = []
                for place, (language, text) in enumerate(zip(of, tokens, strict=True)):
                    table, others = known[language], spelled[language]
                    n_known, model, base, pieced = 0, 0.0, 0.0, 0.0
                    text[END] += 1
                    before = len(missed)
                    for word, n in text.items():
                        if word in table:
                            p, q, own = table[word]
                            n_known, model, base, pieced = n_known + n, model + n * p, base + n * q, pieced + n * own
                        else:
                            missed.append(word)
                            times.append(n)
                            spelling.append(others[word])
                    at += [place] * (len(missed) - before)
                    rows.append((text.total(), pieced, n_known, model, base))
                row = some["row"]
                # No word holds a line feed, so a text's own row meets no count; its number spreads such keys.
                ends = pa.array([END + str(x).encode() for x in row.to_pylist()], pa.binary())
                sums = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), parts.types[5:], strict=True)]
                whole = [row, some["doc_id"], some["language"], pa.repeat(True, len(some)), ends, *sums]
                yield pa.RecordBatch.from_arrays(whole, schema=parts)
                some = some.select(["row", "language"]).take(pa.array(at, pa.int64()))
                words = [pa.repeat(False, len(some)), pa.array(missed, pa.binary()), pa.array(times, pa.int64()), pa.array(spelling, pa.float64())]
                nothing = [pa.nulls(len(some), t) for t in parts.types[7:]]
                yield pa.RecordBatch.from_arrays(
                    [some["row"], pa.nulls(len(some), parts.types[1]), some["language"], *words, *nothing], schema=parts
                )
                if sum(map(len, spelled)) > REMEMBERED:
                    for others in spelled:
                        others.clear()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    parts = pa.schema(
        [
            ("row", pa.int64()),
            ("doc_id", texts.limit(0).select("doc_id").toArrow().schema.field(0).type),
            ("language", pa.int32()),
            ("is_text", pa.bool_()),
            ("word", pa.binary()),
            ("times", pa.int64()),
            ("spelled", pa.float64()),
            ("n_known", pa.int64()),
            ("score", pa.float64()),
            ("base_score", pa.float64()),
        ]
    )
    found = texts.mapInArrow(
        score,
        f"row long, doc_id {id_type}, language int, is_text boolean, word binary, times long, spelled double, "
        "n_known long, score double, base_score double",
    )
    return totalled(found, words, totals)


def totalled(found: DataFrame, words: DataFrame, totals: Totals) -> DataFrame:
    """Look up the counts of the words that tasks did not know, and add up each document."""
    every = max(totals.tokens, 1)
    own_tokens = F.array(*[F.lit(float(max(n, 1))) for n in totals.language_tokens])[F.col("language")]
    to_every = F.array(
        *[
            F.lit(max(DISCOUNT * types / tokens, 1e-9) if tokens else 1.0)
            for types, tokens in zip(totals.language_types, totals.language_tokens, strict=True)
        ]
    )[F.col("language")]
    to_spelled = max(DISCOUNT * totals.types / every, 1e-9) if totals.tokens else 1.0
    count = F.coalesce("n", F.lit(0))
    own_count = F.coalesce(F.col("by_language")[F.col("language")], F.lit(0))
    seen = F.greatest(own_count - DISCOUNT, F.lit(0.0)) / own_tokens + to_every * F.greatest(count - DISCOUNT, F.lit(0.0)) / every
    unseen = F.log(to_every * to_spelled) + F.col("spelled")
    # Where a word was never seen the sum is kept in logarithms: long words would round to zero.
    model = F.when(seen > 0, F.log10(seen + F.exp(unseen))).otherwise(unseen / math.log(10))
    base = F.log10((count + 0.5) / (totals.tokens + 0.5 * (totals.types + 1)))
    met = found.join(words, "word", "left").select(
        "row",
        "doc_id",
        F.col("times"),
        F.when(F.col("is_text"), F.col("n_known")).when(count > 0, F.col("times")).otherwise(0).alias("n_known"),
        F.when(F.col("is_text"), F.col("times")).otherwise(0).alias("n_tokens"),
        F.when(F.col("is_text"), F.col("base_score")).otherwise(F.col("times") * base).alias("base_score"),
        F.when(F.col("is_text"), F.col("score")).otherwise(F.col("times") * model).alias("score"),
        (F.when(F.col("is_text"), F.col("spelled")).otherwise(F.col("times") * F.col("spelled")) / math.log(10)).alias("lattice_score"),
    )
    summed = met.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        *[F.sum(x).alias(x) for x in ("n_tokens", "n_known", "base_score", "score", "lattice_score")],
    )
    return summed.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(totals.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "lattice_score",
    )
