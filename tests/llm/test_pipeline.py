"""The corpus pipeline end to end, on invented texts of one source."""

from __future__ import annotations

import random

import corpus_pipeline
from starloom.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, hash int, size string"


def run(spark, rows: list[tuple]) -> list:
    folder = scratch_path(spark, "corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, folder).collect()


def test_each_stage_takes_out_what_it_should(spark):
    draw = random.Random(8)
    clean = [" ".join(draw.choice(["sol", "luna", "mar", "tierra"]) + str(draw.randrange(90)) for _ in range(90)) for _ in range(40)]
    rows = [(i, text, "es", "s", 1, "x") for i, text in enumerate(clean)]
    rows += [(100 + i, clean[i], "es", "s", 1, "x") for i in range(5)]  # copies: the larger id stays
    rows += [(200 + i, f"{clean[i]} nuevo", "es", "s", 1, "x") for i in range(10, 15)]  # near copies: the smaller id stays
    rows += [(300, clean[20].replace("a", "a%%##"), "es", "s", 1, "x"), (301, None, "es", "s", 1, "x"), (302, "corto", None, "s", 1, "x")]
    pieces = run(spark, rows + rows[-3:])
    assert sorted(row.doc_id for row in pieces) == [*range(5, 40), *range(100, 105)]


def test_no_documents_give_no_sequences(spark):
    assert run(spark, []) == []
