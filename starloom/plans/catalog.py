"""Type 1 product and seller dimensions, the review dimension, catalog checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.text import score_1_to_5
from starloom.functions.timestamps import parse_timestamp, ntz
from starloom.operators.dedupe import first_per_key, latest_per_key
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.scd1 import scd1_upsert
from starloom.session import materialize, scratch_path
from starloom.sources.tables import read_source, write_table

# Extracts before this instant form the first load of the Type 1 dimensions.
FIRST_LOAD_CUTOFF = dt.datetime(2018, 1, 1)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_sk", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_category_name", T.StringType()),
        T.StructField("product_weight_g", T.DoubleType()),
    ]
)
SELLER_SCHEMA = T.StructType(
    [
        T.StructField("seller_sk", T.LongType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("seller_zip_code", T.StringType()),
        T.StructField("seller_city", T.StringType()),
        T.StructField("seller_state", T.StringType()),
    ]
)


def product_attributes() -> dict:
    return {
        "product_category_name": F.col("product_category_name"),
        "product_weight_g": F.col("product_weight_g").try_cast("double"),
    }


def seller_attributes() -> dict:
    return {
        "seller_zip_code": F.col("seller_zip_code_prefix"),
        "seller_city": F.col("seller_city"),
        "seller_state": F.col("seller_state"),
    }


def upsert_products(dim: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """Type 1 upsert of catalog rows: newest extract wins, keys stay."""
    return scd1_upsert(dim, catalog_rows, "product_id", "product_sk", product_attributes())


def upsert_sellers(dim: DataFrame, registry_rows: DataFrame) -> DataFrame:
    """Type 1 upsert of seller rows: newest address wins, keys stay."""
    return scd1_upsert(dim, registry_rows, "seller_id", "seller_sk", seller_attributes())


def product_dimension(catalog: DataFrame, cutoff: dt.datetime = FIRST_LOAD_CUTOFF) -> DataFrame:
    """First load from extracts before ``cutoff``, then every extract applied."""
    spark = catalog.sparkSession
    first = materialize(
        upsert_products(
            spark.createDataFrame([], PRODUCT_SCHEMA), catalog.where(F.col("extracted_at") < ntz(cutoff))
        )
    )
    return upsert_products(first, catalog)


def seller_dimension(registry: DataFrame, cutoff: dt.datetime = FIRST_LOAD_CUTOFF) -> DataFrame:
    """First load from extracts before ``cutoff``, then every extract applied."""
    spark = registry.sparkSession
    first = materialize(
        upsert_sellers(
            spark.createDataFrame([], SELLER_SCHEMA), registry.where(F.col("extracted_at") < ntz(cutoff))
        )
    )
    return upsert_sellers(first, registry)


def typed_reviews(reviews: DataFrame) -> DataFrame:
    """One typed row per review_id, from its smallest order_id."""
    return first_per_key(reviews, ["review_id"], ["order_id"]).select(
        "review_id",
        score_1_to_5("review_score").alias("review_score"),
        "review_comment_title",
        parse_timestamp("review_creation_date").alias("review_creation_date"),
    )


def review_dimension(reviews: DataFrame) -> DataFrame:
    """The reviews of ``typed_reviews``, keyed in review_id order."""
    keyed = assign_surrogate_keys(typed_reviews(reviews), "review_sk", order_by=["review_id"])
    return keyed.select("review_sk", "review_id", "review_score", "review_comment_title", "review_creation_date")


# ---------------------------------------------------------------- jobs


def product_dim_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension after its first load and a full upsert, written as a table."""
    dim = product_dimension(read_source(spark, source_dir, "product_catalog"))
    return write_table(dim, scratch_path(spark, "dim_products"))


PRODUCT_DIM_UPSERT_SQL = """
WITH firsts AS (
  SELECT product_id, min(extracted_at) < TIMESTAMP '2018-01-01 00:00:00' AS early
  FROM product_catalog GROUP BY product_id
), newest AS (
  SELECT * FROM product_catalog
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY extracted_at DESC) = 1
)
SELECT CAST(row_number() OVER (ORDER BY NOT f.early, n.product_id) AS BIGINT) AS product_sk,
       n.product_id, n.product_category_name, TRY_CAST(n.product_weight_g AS DOUBLE) AS product_weight_g
FROM newest n JOIN firsts f USING (product_id)
"""


def seller_dim_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seller dimension after its first load and a full upsert, written as a table."""
    dim = seller_dimension(read_source(spark, source_dir, "seller_registry"))
    return write_table(dim, scratch_path(spark, "dim_sellers"))


SELLER_DIM_UPSERT_SQL = """
WITH firsts AS (
  SELECT seller_id, min(extracted_at) < TIMESTAMP '2018-01-01 00:00:00' AS early
  FROM seller_registry GROUP BY seller_id
), newest AS (
  SELECT * FROM seller_registry
  QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY extracted_at DESC) = 1
)
SELECT CAST(row_number() OVER (ORDER BY NOT f.early, n.seller_id) AS BIGINT) AS seller_sk,
       n.seller_id, n.seller_zip_code_prefix AS seller_zip_code, n.seller_city, n.seller_state
FROM newest n JOIN firsts f USING (seller_id)
"""


def review_dim_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The review dimension, written as a table."""
    dim = review_dimension(read_source(spark, source_dir, "order_reviews"))
    return write_table(dim, scratch_path(spark, "dim_reviews"))


REVIEW_DIM_BUILD_SQL = """
WITH one AS (
  SELECT * FROM order_reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY order_id) = 1
)
SELECT CAST(row_number() OVER (ORDER BY review_id) AS BIGINT) AS review_sk, review_id,
       CASE WHEN review_score IN ('1','2','3','4','5') THEN CAST(review_score AS INTEGER) END AS review_score,
       review_comment_title,
       CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN CAST(try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END
         AS review_creation_date
FROM one
"""


def category_translation_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories in use (newest catalog rows) that have no English name."""
    catalog = latest_per_key(read_source(spark, source_dir, "product_catalog"), ["product_id"])
    names = read_source(spark, source_dir, "category_names").select("product_category_name")
    used = catalog.where(F.col("product_category_name").isNotNull())
    return (
        used.join(names, "product_category_name", "left_anti")
        .groupBy("product_category_name")
        .agg(F.count_distinct("product_id").alias("n_products"))
    )


CATEGORY_TRANSLATION_GAPS_SQL = """
WITH newest AS (
  SELECT * FROM product_catalog
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY extracted_at DESC) = 1
)
SELECT product_category_name, count(DISTINCT product_id) AS n_products
FROM newest
WHERE product_category_name IS NOT NULL
  AND product_category_name NOT IN (SELECT product_category_name FROM category_names)
GROUP BY product_category_name
"""


def duplicate_review_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review ids attached to more than one distinct order."""
    reviews = read_source(spark, source_dir, "order_reviews")
    return (
        reviews.groupBy("review_id")
        .agg(F.count_distinct("order_id").alias("n_orders"))
        .where("n_orders > 1")
    )


DUPLICATE_REVIEW_IDS_SQL = """
SELECT review_id, count(DISTINCT order_id) AS n_orders
FROM order_reviews GROUP BY review_id HAVING count(DISTINCT order_id) > 1
"""
