"""From raw documents to packed training sequences, one stored table a stage.

``STAGES`` lists the stages in order. Each takes (spark, docs, folder), works on
all documents that the stage before kept, and returns documents with unchanged
columns; the last returns where each piece of text lies in the training
sequences. ``run`` applies them to a folder's ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.common import documents, stored
from starloom.llm.exact import without_copies
from starloom.llm.mixing import mixed_documents
from starloom.llm.outliers import judge_quality
from starloom.llm.packing import pack_documents
from starloom.llm.similar import similar_groups
from starloom.llm.tokens import tokenizer_path


def only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is among ``ids``; null counts as an id."""
    kept = ids.select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return only(docs, judge_quality(docs).filter("kept"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return without_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, four fifths in common."""
    return only(docs, similar_groups(docs).filter("doc_id <=> component_id"))


def weighted_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixed_documents(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document in sequences of 4,096 tokens."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("exact_copies", distinct_documents),
    ("near_copies", dissimilar_documents),
    ("mixture", weighted_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
