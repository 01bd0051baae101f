"""The star schema's typed tables and their creation.

Surrogate keys are 64-bit; amounts are doubles; times carry no zone.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from starloom.sources.tables import read_if_exists

STAR_SCHEMA: dict[str, T.StructType] = {
    "dim_customers": T.StructType(
        [
            T.StructField("customer_sk", T.LongType()),
            T.StructField("customer_id", T.StringType()),
            T.StructField("customer_unique_id", T.StringType()),
            T.StructField("customer_zip_code_prefix", T.StringType()),
            T.StructField("customer_city", T.StringType()),
            T.StructField("customer_state", T.StringType()),
            T.StructField("effective_date", T.TimestampNTZType()),
            T.StructField("expiry_date", T.TimestampNTZType()),
            T.StructField("is_current", T.BooleanType()),
        ]
    ),
    "dim_products": T.StructType(
        [
            T.StructField("product_sk", T.LongType()),
            T.StructField("product_id", T.StringType()),
            T.StructField("product_category_name", T.StringType()),
            T.StructField("product_weight_g", T.DoubleType()),
        ]
    ),
    "dim_sellers": T.StructType(
        [
            T.StructField("seller_sk", T.LongType()),
            T.StructField("seller_id", T.StringType()),
            T.StructField("seller_zip_code", T.StringType()),
            T.StructField("seller_city", T.StringType()),
            T.StructField("seller_state", T.StringType()),
        ]
    ),
    "dim_reviews": T.StructType(
        [
            T.StructField("review_sk", T.LongType()),
            T.StructField("review_id", T.StringType()),
            T.StructField("review_score", T.IntegerType()),
            T.StructField("review_comment_title", T.StringType()),
            T.StructField("review_creation_date", T.TimestampNTZType()),
        ]
    ),
    "dim_date": T.StructType(
        [
            T.StructField("date_actual", T.DateType()),
            T.StructField("day_name", T.StringType()),
            T.StructField("month_name", T.StringType()),
            T.StructField("year_actual", T.IntegerType()),
            T.StructField("quarter_actual", T.IntegerType()),
            T.StructField("is_weekend", T.BooleanType()),
        ]
    ),
    "fact_sales": T.StructType(
        [
            T.StructField("sales_pk", T.LongType()),
            T.StructField("order_id", T.StringType()),
            T.StructField("order_item_id", T.StringType()),
            T.StructField("customer_sk", T.LongType()),
            T.StructField("product_sk", T.LongType()),
            T.StructField("seller_sk", T.LongType()),
            T.StructField("price", T.DoubleType()),
            T.StructField("freight_value", T.DoubleType()),
            T.StructField("order_purchase_timestamp", T.TimestampNTZType()),
        ]
    ),
    "fact_fulfillment": T.StructType(
        [
            T.StructField("fulfillment_pk", T.LongType()),
            T.StructField("order_id", T.StringType()),
            T.StructField("customer_sk", T.LongType()),
            T.StructField("order_purchase_date", T.DateType()),
            T.StructField("shipping_limit_date", T.TimestampNTZType()),
            T.StructField("order_delivered_customer_date", T.TimestampNTZType()),
            T.StructField("delivery_actual_days", T.IntegerType()),
        ]
    ),
}


def create_layer(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a catalog namespace (database) if it does not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def init_star_schema(spark: SparkSession, warehouse_dir: str, reset: bool = False) -> list[str]:
    """Create the seven typed star-schema tables as empty Parquet tables.

    Existing tables are kept (history is never dropped implicitly) unless
    ``reset=True``, which replaces them with empty ones.  Returns the names
    of the tables that were created.
    """
    created = []
    for name, schema in STAR_SCHEMA.items():
        path = f"{warehouse_dir.rstrip('/')}/{name}"
        if not reset and read_if_exists(spark, path) is not None:
            continue
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
        created.append(name)
    return created
