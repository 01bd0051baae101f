"""Vector search and the filter audit against brute force, on small invented rows."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from starloom.llm import filter_audit, vector_search


def test_nearest_vectors_are_exact(spark, monkeypatch):
    draw = np.random.default_rng(3)
    vectors = [[float(x) for x in v] for v in draw.normal(size=(300, 5)).round(1)]
    # Ties, short and empty vectors, and vectors that take no part.
    vectors += vectors[:40] + [[1.0, 2.0], [], None, [1.0, None], [float("nan")], [float("inf"), 0.0]]
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(None, [9.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string").repartition(3)
    whole = {
        i: np.floor(256 * np.array((*v, *[0.0] * (5 - len(v))), np.float32).astype(float))
        for i, v in enumerate(vectors)
        if v is not None and all(x is not None and np.isfinite(x) for x in v)
    }
    expected = {}
    for i in whole:
        if i % 7 == 0:
            best = sorted((-int(whole[i] @ v), j) for j, v in whole.items() if j != i)[:4]
            expected |= {(i, rank): (j, -score) for rank, (score, j) in enumerate(best, 1)}
    monkeypatch.setattr(vector_search, "QUERIES", 20)
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 7 == 0, 4)
    assert {(row.query_id, row.rank): (row.vec_id, row.score) for row in found.collect()} == expected
    few = vector_search.nearest_vectors(table.filter("vec_id < 3"), F.col("vec_id") == 0, 4)
    assert few.count() == 2 and vector_search.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_blocks_below_the_kth_score_are_not_read():
    best = vector_search.Best(1, 1)
    best.add(np.array([0]), np.array([[50.0]]), np.array([7]))
    far = {"top": np.ones(2).tobytes(), "low": np.full(2, -1.0).tobytes()}  # no rows: reading them would fail
    vector_search.search([far], np.array([1]), np.array([[3.0, 4.0]]), best)
    assert best.ids.tolist() == [[7]]


def made_up_documents() -> list[tuple]:
    draw = random.Random(6)
    texts = [None, "", " \n", "Loud WORDS", "a # b"] + [
        " ".join(draw.choice(["one", "Two", "three", "4"]) + str(draw.randrange(draw.choice([3, 900]))) for _ in range(n))
        for n in (5, 199, 200, 201, 400, 600)
    ]
    return [(i, draw.choice(texts), draw.choice(["a", "b", "", None]), 1) for i in range(120)]


def test_filter_audit_equals_running_every_order(spark):
    docs = made_up_documents()
    labels = [(i, [1, 0, None][i % 3], [0, 1][i % 2]) for i in range(0, 110, 2)]
    marks, seen, masks = {i: (q == 1, t == 1) for i, q, t in labels}, set(), []
    for i, text, source, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in seen,
        }
        seen.add(text)
        masks.append((source or "", {name for name, failed in fails.items() if failed}, *marks.get(i, (False, False))))
    expected = {}
    for part in {x[0] for x in masks}:
        own, shares = [x for x in masks if x[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                removed = [x for x in left if name in x[1]]
                redundant = sum(name in x[1] for x in own) - len(removed)
                left = [x for x in left if name not in x[1]]
                shares[name] += len(removed)
                expected[part, "".join(order), step] = [
                    len(left),
                    len(removed),
                    redundant,
                    sum(x[1] == {name} for x in own),
                    sum(x[2] for x in removed),
                    sum(x[3] for x in removed),
                ]
        for (of, order, step), row in expected.items():
            if of == part:
                row.append(shares[order[step - 1]])
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, mask int").repartition(3)
    marked = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(table, marked)
    assert {tuple(row[:3]): list(row[3:]) for row in found.collect()} == expected
    assert filter_audit.audit_filters(table.limit(0), marked).count() == 0
