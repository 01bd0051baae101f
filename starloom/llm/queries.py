"""The corpus operators applied to a folder's ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.common import documents
from starloom.llm.exact import exact_copies
from starloom.llm.filter_audit import audit_filters
from starloom.llm.mixing import mixture_plan
from starloom.llm.outliers import judge_quality
from starloom.llm.packing import pack_documents
from starloom.llm.passages import remove_passages
from starloom.llm.repeats import remove_repeats
from starloom.llm.scoring import score_documents
from starloom.llm.shards import shard_documents
from starloom.llm.similar import similar_groups
from starloom.llm.token_counts import count_tokens
from starloom.llm.tokens import tokenizer_path
from starloom.llm.vector_search import nearest_vectors


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_copies(documents(spark, folder))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document enter the mix of sources."""
    return mixture_plan(documents(spark, folder))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under the 50k byte-level vocabulary."""
    return count_tokens(documents(spark, folder), tokenizer_path("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 4,096."""
    return pack_documents(documents(spark, folder), tokenizer_path("word_bpe_49k.json"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the quality verdict of each document."""
    return judge_quality(documents(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, of 16 and after one more is added."""
    return shard_documents(documents(spark, folder), 16)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model and word-count probability of each document."""
    return score_documents(documents(spark, folder), tokenizer_path("piece_bpe_32k.model"))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages that earlier documents hold."""
    cleaned = remove_passages(documents(spark, folder))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without long strings that the corpus held before."""
    cleaned = remove_repeats(documents(spark, folder))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word shingles."""
    return similar_groups(documents(spark, folder), words=3, percent=90)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0, 5)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each text filter removes from each source, in every order of the filters."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return audit_filters(documents(spark, folder), labels)
