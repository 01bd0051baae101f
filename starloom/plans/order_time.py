"""The customer address history by when orders were placed.

Extracts can arrive long after the order that created a customer row. A history
built by arrival then moves the address change to the extract's day, and orders
placed in between link to the address before it. Here a row counts from the
purchase that brought it about, so a late extract corrects the past.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.timestamps import parse_timestamp
from starloom.operators.scd2 import empty_dimension, scd2_replay
from starloom.plans.customers import CUSTOMER_DIM
from starloom.plans.staging import staged_orders
from starloom.session import scratch_path
from starloom.sources.tables import read_source, write_table


def address_sightings(customer_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """The distinct feed rows with ``seen_at``, the instant at which each shows the person's address.

    That is the extract time, but for a customer_id's first extract the purchase
    of its earliest order, where that came before. Orders whose purchase text is
    malformed do not count.
    """
    purchases = (
        staged_orders(order_feed)
        .select("customer_id", parse_timestamp("order_purchase_timestamp").alias("purchase_ts"))
        .groupBy("customer_id")
        .agg(F.min("purchase_ts").alias("purchase_ts"))
    )
    first_extracts = customer_feed.groupBy("customer_id").agg(F.min("extracted_at").alias("extracted_at"))
    rows = customer_feed.distinct().join(
        first_extracts.join(purchases, "customer_id"), ["customer_id", "extracted_at"], "left"
    )
    return rows.withColumn("seen_at", F.least("extracted_at", "purchase_ts")).drop("purchase_ts")


def history_by_order_time(customer_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """The Type 2 address dimension over ``address_sightings``.

    Of a person's rows at one instant the one with the smallest customer_id
    counts. A version closes when a later row shows another city or state; NULL
    on either side is no difference.
    """
    return scd2_replay(
        empty_dimension(customer_feed.sparkSession, CUSTOMER_DIM),
        address_sightings(customer_feed, order_feed),
        CUSTOMER_DIM,
        batch_col="seen_at",
        dedupe_first=True,
    )


def customer_history_by_order_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the address history by order time and write the dimension table."""
    dim = history_by_order_time(
        read_source(spark, source_dir, "customer_feed"), read_source(spark, source_dir, "order_feed")
    )
    return write_table(dim, scratch_path(spark, "dim_customers_by_order_time"))
