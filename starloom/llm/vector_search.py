"""Exact nearest vectors by inner product, block by block."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import stored

# Vectors of one block, and blocks that a task orders and searches together.
BLOCK = 512
TOGETHER = 32
# Queries searched in one pass over the blocks. With 1,000 components they take 130 MB a task.
QUERIES = 16_384
# Queries whose scores against one block are held at once.
SLICE = 4096


def whole_components(vector: Column) -> Column:
    """floor(256 x) of every component; null where the vector is null or has a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * 256)))


def blocks_of(vectors: DataFrame, width: int) -> DataFrame:
    """Ranges of ``vectors`` (id, v) as stored: ids, their components row by row, and each component's extremes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                some = batch.slice(start, BLOCK)
                matrix = padded(some["v"], width)
                columns = [some["id"].to_numpy(), matrix, matrix.max(axis=0), matrix.min(axis=0)]
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in columns], ["ids", "rows", "top", "low"])

    return vectors.mapInArrow(pack, "ids binary, rows binary, top binary, low binary")


def padded(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows of one matrix; missing components are zero."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


class Best:
    """The ``k`` best (score, id) of each query so far; of equal scores the smaller id counts more."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def kth(self) -> np.ndarray:
        return self.scores[:, -1]

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in a matrix of scores, one row for each of ``queries`` and one column for each of ``ids``."""
        least = self.scores[queries, -1]
        if len(ids) > self.k and np.isneginf(least).any():
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero(scores >= least[:, None])
        held = np.unique(row)
        of = np.concatenate([np.repeat(held, self.k), row])
        values = np.concatenate([self.scores[queries[held]].ravel(), scores[row, column]])
        names = np.concatenate([self.ids[queries[held]].ravel(), ids[column]])
        order = np.lexsort([names, -values, of])
        first = np.searchsorted(of[order], held)
        best = order[first[:, None] + np.arange(self.k)]
        self.scores[queries[held]], self.ids[queries[held]] = values[best], names[best]


def search(blocks: list[dict[str, bytes]], own: np.ndarray, queries: np.ndarray, best: Best) -> None:
    """Score the blocks that can still hold one of a query's best, the most promising of each query first."""
    width = queries.shape[1]
    top, low = (np.stack([np.frombuffer(block[x]) for block in blocks]) for x in ("top", "low"))
    bounds = np.maximum(queries, 0) @ top.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    for turn in range(len(blocks)):
        chosen = order[:, turn]
        open_queries = np.flatnonzero(bounds[np.arange(len(queries)), chosen] >= best.kth())
        if not len(open_queries):
            return
        for block in np.unique(chosen[open_queries]):
            ids = np.frombuffer(blocks[block]["ids"], np.int64)
            rows = np.frombuffer(blocks[block]["rows"]).reshape(-1, width)
            some = open_queries[chosen[open_queries] == block]
            for start in range(0, len(some), SLICE):
                part = some[start : start + SLICE]
                scores = queries[part] @ rows.T
                scores[own[part][:, None] == ids] = -np.inf
                best.add(part, scores, ids)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every query row of ``vectors`` (vec_id, embedding) with all other rows.

    Components count as floor(256 x). Vectors are stored in blocks with the
    largest and smallest value of each component; together with a query these
    bound every score of the block. A task orders its blocks by that bound for
    each query and stops where no block can reach the k-th best score. Queries
    are taken in groups of a fixed number, so what a task holds is bounded, and
    each task hands on k rows a query at most.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id. Vectors that are null or hold null or non-finite components take no
    part, nor do rows without an id. Shorter vectors count as ending in zeros.
    Rows that repeat a query's id are not its neighbours; otherwise repeated
    rows count each. Scores are exact below 2^53. An empty table gives an empty
    result.
    """
    spark = vectors.sparkSession
    valid = vectors.select(
        F.col("vec_id").cast("long").alias("id"), whole_components(F.col("embedding")).cast("array<double>").alias("v"), is_query.alias("is_query")
    ).filter("id IS NOT NULL AND v IS NOT NULL")
    width = max(valid.agg(F.max(F.size("v"))).first()[0] or 0, 1)
    blocks = stored(blocks_of(valid.select("id", "v"), width), "blocks")
    asked = stored(valid.filter("is_query").select("id", "v").dropDuplicates(["id"]), "queries")
    groups = max(1, -(-asked.count() // QUERIES))
    found = []
    for group in range(groups):
        own = asked.filter(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).toArrow().combine_chunks()
        ids = own["id"].to_numpy()
        matrix = padded(own["v"].combine_chunks(), width) if len(own) else np.zeros((0, width))
        shared = spark.sparkContext.broadcast((ids, matrix))

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, queries = shared.value
            best, held = Best(len(ids), k), []
            for batch in batches:
                for block in batch.to_pylist():
                    held.append(block)
                    if len(held) == TOGETHER:
                        search(held, ids, queries, best)
                        held = []
            if held:
                search(held, ids, queries, best)
            query, place = np.nonzero(np.isfinite(best.scores))
            columns = [ids[query], best.ids[query, place], best.scores[query, place].astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["query_id", "vec_id", "score"])

        found.append(stored(blocks.mapInArrow(find, "query_id long, vec_id long, score long"), "nearest"))
        shared.unpersist()
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        reduce(DataFrame.unionByName, found)
        .withColumn("rank", F.row_number().over(best_first))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
