"""Linking documents whose word n-grams overlap, by adaptive multi-match prefixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import stored, text_or_empty
from starloom.llm.components import connected
from starloom.llm.windows import WordHashes, window_hashes

# Cells of the table that estimates how often an n-gram occurs: 4 MB whatever the corpus.
CELLS = 1 << 20
BLOCKS = 64
# Most prefix n-grams that two documents may have to share, and what checking a pair costs
# against reading an entry of an n-gram's list.
MOST_MATCHES = 8
CHECK_COST = 20.0
# Texts that are split into words at once.
TOGETHER = 200
# Up to so many ids (some 30 MB) go to every task to pick out their texts; for more, texts are shuffled.
FEW_IDS = 500_000


def all_shingles(texts: pa.Array, words: int, hashes: WordHashes) -> Iterator[np.ndarray]:
    """Hashes of all runs of ``words`` words of each text, repeats included; a shorter text is one run.

    Only the words of ``TOGETHER`` texts are held at once.
    """
    for start in range(0, len(texts), TOGETHER):
        yield from some_shingles(texts.slice(start, TOGETHER).to_pylist(), words, hashes)


def some_shingles(texts: list[bytes], words: int, hashes: WordHashes) -> list[np.ndarray]:
    """The texts' words are hashed end to end, and runs that cross from one text to the next left out."""
    split = [text.lower().split() for text in texts]
    values = hashes.of([word for part in split for word in part])
    runs = window_hashes(values, words)
    ends = np.cumsum([len(part) for part in split], dtype=np.int64).tolist()
    return [
        runs[end - len(part) : end - words + 1] if len(part) >= words else window_hashes(values[end - len(part) : end], len(part) or 1)
        for part, end in zip(split, ends, strict=True)
    ]


def cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def frequencies(texts: DataFrame, words: int) -> np.ndarray:
    """About how often the n-grams of each cell occur, counted over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = WordHashes(), np.zeros(CELLS, np.int32)
        for batch in batches:
            found = [cells(grams).astype(np.int32) for grams in all_shingles(batch["text"], words, hashes)]
            if found:
                counts += np.bincount(np.concatenate(found), minlength=CELLS).astype(np.int32)
        offsets = pa.array(np.arange(0, CELLS + 1, CELLS // BLOCKS, np.int32))
        yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.ListArray.from_arrays(offsets, pa.array(counts))], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"], strict=True):
                sums[block] = sums.get(block, 0) + counts.values.to_numpy().astype(np.int64)
        yield pa.RecordBatch.from_pydict({"block": pa.array(sums, pa.int32()), "counts": pa.array(sums.values(), pa.list_(pa.int64()))})

    total = np.zeros((BLOCKS, CELLS // BLOCKS), np.int32)
    own = texts.select("text").mapInArrow(count, "block int, counts array<int>").repartition("block")
    for block, counts in own.mapInArrow(add, "block int, counts array<long>").collect():
        total[block] = np.minimum(counts, np.iinfo(np.int32).max)
    return total.ravel()


def prefix(grams: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """A document's prefix, rarest n-grams first, and how many of it a partner has to share.

    Two documents of the wanted similarity share ``percent`` of the larger set. So
    if each leaves out the last of them but ``m - 1``, what remains shares ``m``.
    A longer prefix is read more often but leaves fewer pairs to check: the
    cheapest length is taken.
    """
    frequency = counts[cells(grams)]
    order = np.argsort(frequency, kind="stable")  # equally frequent ones stay in order of their hashes
    shortest = len(grams) - (percent * len(grams) + 99) // 100 + 1
    longest = min(len(grams), shortest + MOST_MATCHES - 1)
    read = np.cumsum(frequency[order[:longest]], dtype=np.float64)[shortest - 1 :]
    matches = 1 + int(np.argmin(read * (1 + CHECK_COST / np.arange(1, len(read) + 1))))
    return grams[order[: shortest + matches - 1]], matches


def signatures(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """n_shingles, a 128-bit hash of the n-gram set, its prefix and matches of every document."""
    counts = texts.sparkSession.sparkContext.broadcast(frequencies(texts, words))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for grams in map(np.unique, all_shingles(batch["text"], words, hashes)):
                if len(grams):
                    chosen, matches = prefix(grams, counts.value, percent)
                    rows.append((len(grams), xxhash.xxh3_128_digest(grams.tobytes()), chosen.view(np.int64), matches))
                else:
                    rows.append((0, None, None, 0))
            types = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.int32()]
            columns = [pa.array(x, t) for x, t in zip(list(zip(*rows, strict=True)) or [[]] * 4, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", "n", "same", "prefix", "matches"])

    return texts.mapInArrow(sign, "id long, n long, same binary, prefix array<long>, matches int")


def few(ids: DataFrame) -> DataFrame:
    """A stored list of ids, sent to every task if it is short."""
    return F.broadcast(ids) if ids.count() <= FEW_IDS else ids


def both_sides(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs (a, b) with the columns of both rows of ``rows`` (id, ...), named like n_a and n_b.

    Only rows that occur in a pair are moved, and rows that are equal count once.
    """
    pairs = stored(pairs, "candidates")
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "involved")
    involved = rows.join(few(ids), "id", "left_semi").repartition("id").distinct()
    for x in "ab":
        pairs = pairs.join(involved.select([F.col(name).alias(x if name == "id" else f"{name}_{x}") for name in rows.columns]), x)
    return pairs


def sharing_enough(pairs: DataFrame, chosen: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that can still be similar, judged by their prefixes.

    All prefixes follow one order of n-grams. So the set whose prefix ends first
    shares with the other what the prefixes share, and at most all of its own rest.
    """
    rest = F.greatest(*[F.col(f"n_{x}") - F.size(f"prefix_{x}") for x in "ab"])
    most = F.size(F.array_intersect("prefix_a", "prefix_b")) + rest
    met = both_sides(pairs, chosen.select("id", "n", "prefix"))
    return met.filter((100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole n-gram sets are similar enough.

    Texts are moved and split again where they meet, since they take half the room of their sets.
    """

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            left, right = (map(np.unique, all_shingles(batch[name], words, hashes)) for name in ("text_a", "text_b"))
            enough = []
            for one, other in zip(left, right, strict=True):
                common = len(np.intersect1d(one, other, assume_unique=True))
                enough.append(100 * common >= percent * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(enough, pa.bool_()))

    return both_sides(pairs, texts).mapInArrow(similar, "a long, b long")


def may_match(percent: int, x: str, y: str) -> Column:
    """Whether two sets can be similar if the n-gram they share here is the first that they share."""
    n_x, n_y = F.col(f"{x}.n"), F.col(f"{y}.n")
    left = F.least(n_x - F.col(f"{x}.place"), n_y - F.col(f"{y}.place"))
    return (100 * F.least(n_x, n_y) >= percent * F.greatest(n_x, n_y)) & ((100 + percent) * left >= percent * (n_x + n_y))


def may_be_shorter(percent: int, x: str) -> Column:
    """Whether the n-gram can be the first that this set shares with a similar one of its size or larger."""
    n = F.col(f"{x}.n")
    return (100 + percent) * (n - F.col(f"{x}.place")) >= 2 * percent * n


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose n-gram sets have that Jaccard similarity.

    Words are compared with A-Z in lower case. Documents with equal sets count
    as one. Of the others, only those that share enough of their rarest n-grams
    can be similar. Each n-gram's documents are first checked against the one
    with the fewest rarer n-grams, mostly their common origin; what this links needs no
    more checks among itself. Then all remaining pairs of different groups are
    checked that can still match. So a large group of near copies costs one check
    a member, and no link between groups is missed.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that a row's
    links reach. A text of fewer words is one n-gram. Texts without words link
    with nothing. Rows without id are grouped by their own text alone; rows that
    repeat an id should repeat its text. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), text_or_empty().cast("binary").alias("text"))
    signed = stored(signatures(texts, words, percent).withColumn("row", F.monotonically_increasing_id()), "signatures")
    usable = signed.filter("n > 0 AND id IS NOT NULL")
    sets = usable.groupBy("same").agg(F.min(F.struct("id", "row")).alias("first")).select("same", "first.*")
    # Rows whose set has been seen are mostly few: leaving them out moves no prefixes.
    repeats = stored(usable.select("row").join(sets.select("row"), "row", "left_anti"), "repeats")
    chosen = usable.join(few(repeats), "row", "left_anti")
    # Each n-gram's list is shuffled once: its origin, its length and its entries come from the same files.
    entries = chosen.select("id", "n", "matches", F.posexplode("prefix").alias("place", "gram")).repartition("gram")
    origins = entries.groupBy("gram").agg(F.min(F.struct("place", "id", "n", "matches")).alias("first"), F.count("gram").alias("entries"))
    shared = stored(entries.join(origins.filter("entries > 1").drop("entries"), "gram"), "shared")

    near_origin = (
        shared.withColumn("own", F.struct("place", "n"))
        .filter((F.col("id") != F.col("first.id")) & may_match(percent, "own", "first"))
        .select(F.least("id", "first.id").alias("a"), F.greatest("id", "first.id").alias("b"))
        .distinct()
    )
    links = stored(verified(sharing_enough(near_origin, chosen, percent), texts, words, percent), "links")
    joined = connected(links)

    group = F.coalesce("component", "id")
    labelled = shared.join(joined, "id", "left").select(
        "gram", F.struct("id", "n", "matches", "place", group.alias("group")).alias("x"), F.col("first.id").alias("origin")
    )
    origins = joined.select(F.col("id").alias("origin"), F.col("component").alias("origin_group"))
    labelled = stored(
        labelled.join(origins, "origin", "left").select("gram", "x", F.coalesce("origin_group", "origin").alias("main")), "members"
    )
    # Pairs within the main group of a list are linked already: at least one side is outside.
    outside = labelled.filter("x.group <> main")
    in_main = labelled.filter("x.group = main")

    def meet(larger: DataFrame, smaller: DataFrame) -> DataFrame:
        # The smaller of two similar sets meets the other among its few rarest n-grams. So texts
        # made from one template, which share all but these, are not compared with each other.
        smaller = smaller.filter(may_be_shorter(percent, "x")).select("gram", F.col("x").alias("y"))
        return larger.join(smaller, "gram").filter((F.col("y.n") <= F.col("x.n")) & (F.col("x.group") != F.col("y.group"))).select("x", "y")

    matches = F.least("x.matches", "y.matches")

    def level(side: str) -> Column:
        shortest = F.col(f"{side}.n") - F.ceil(percent * F.col(f"{side}.n") / 100) + 1
        return F.greatest(F.col(f"{side}.place") - shortest + 2, F.lit(1))

    # A pair that can be similar shows it at the first n-gram it shares, so it is found there alone.
    met = (
        meet(outside, labelled)
        .unionByName(meet(in_main, outside))
        .filter((F.greatest(level("x"), level("y")) <= matches) & may_match(percent, "x", "y"))
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
        .distinct()
    )
    open_pairs = sharing_enough(met, chosen, percent)
    final = connected(links.unionByName(verified(open_pairs, texts, words, percent)))
    classes = sets.join(final, "id", "left").select("same", F.coalesce("component", "id").alias("component_id"))
    return signed.join(classes, "same", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
