"""Staged current state of the order and customer feeds, and feed-level checks.

The order feed is a change log: an order is extracted when first seen and
again when it is delivered or cancelled.  The staged order is the newest row
of each order_id; the staged customer the newest row of each customer_id.
Timestamp text is parsed strictly; rows whose text is malformed are
quarantined instead of loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.timestamps import (
    is_malformed_timestamp,
    parse_timestamp,
    whole_days_between,
)
from starloom.operators.dedupe import latest_per_key
from starloom.session import scratch_path
from starloom.sources.tables import read_source, snapshot_sources, write_table

# Timestamp-text columns of the order feed.
ORDER_TIMESTAMP_COLUMNS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]


def staged_orders(order_feed: DataFrame) -> DataFrame:
    """The newest row of each order_id, all columns as extracted."""
    return latest_per_key(order_feed, ["order_id"])


def staged_customers(customer_feed: DataFrame) -> DataFrame:
    """The newest row of each customer_id, all columns as extracted."""
    return latest_per_key(customer_feed, ["customer_id"])


def valid_orders(order_feed: DataFrame) -> DataFrame:
    """Staged orders whose purchase text is a valid instant, with parsed instants.

    Adds purchase_ts, approved_ts, carrier_ts, delivered_ts and estimated_ts
    (NULL when absent or malformed), ``is_delivered`` (valid delivery text)
    and ``delivery_days`` (whole 24-hour periods, for delivered orders).
    """
    o = staged_orders(order_feed)
    o = o.select(
        "*",
        parse_timestamp("order_purchase_timestamp").alias("purchase_ts"),
        parse_timestamp("order_approved_at").alias("approved_ts"),
        parse_timestamp("order_delivered_carrier_date").alias("carrier_ts"),
        parse_timestamp("order_delivered_customer_date").alias("delivered_ts"),
        parse_timestamp("order_estimated_delivery_date").alias("estimated_ts"),
    ).where(F.col("purchase_ts").isNotNull())
    return o.withColumn("is_delivered", F.col("delivered_ts").isNotNull()).withColumn(
        "delivery_days", whole_days_between("purchase_ts", "delivered_ts")
    )


def order_persons(orders: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Attach each order's person (and staged address); orders without one drop out."""
    cust = staged_customers(customer_feed).select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    )
    return orders.join(cust, "customer_id", "inner")


def order_states(orders: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Attach the staged customer's state, NULL when the customer_id has no row."""
    cust = staged_customers(customer_feed).select("customer_id", "customer_state")
    return orders.join(cust, "customer_id", "left")


# ---------------------------------------------------------------- jobs


def order_feed_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-state order table: the newest row of each order, written and read back."""
    latest = staged_orders(read_source(spark, source_dir, "order_feed"))
    return write_table(latest, scratch_path(spark, "orders_current"))


def upsert_latest(current: DataFrame | None, batch: DataFrame, key: str = "order_id") -> DataFrame:
    """Merge a batch of change rows into a current-state table, newer extract wins.

    Applying the feed in any split of batches gives the same table as
    staging the whole feed at once.
    """
    combined = batch if current is None else current.unionByName(batch)
    return latest_per_key(combined, [key])


ORDER_FEED_LATEST_SQL = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date,
       order_estimated_delivery_date, extracted_at
FROM order_feed
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1
"""


def malformed_rows(order_feed: DataFrame) -> DataFrame:
    """The distinct feed rows that hold malformed timestamp text, whole, with ``malformed_columns``.

    NULL is not malformed, the empty string is. A row kept whole can be mended
    and loaded again.
    """
    faults = F.array_compact(
        F.array(*[F.when(is_malformed_timestamp(c), F.lit(c)) for c in ORDER_TIMESTAMP_COLUMNS])
    )
    return order_feed.withColumn("malformed_columns", faults).where(F.size("malformed_columns") > 0).distinct()


def order_feed_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the order feed's malformed rows to a quarantine table and list each malformed value.

    One row per distinct (order_id, extracted_at, column_name).
    """
    feed = read_source(spark, source_dir, "order_feed")
    held = write_table(malformed_rows(feed), scratch_path(spark, "order_feed_quarantine"))
    values = F.create_map(*[x for c in ORDER_TIMESTAMP_COLUMNS for x in (F.lit(c), F.col(c))])
    return (
        held.select("order_id", "extracted_at", F.explode("malformed_columns").alias("column_name"), values.alias("text"))
        .select("order_id", "extracted_at", "column_name", F.col("text")[F.col("column_name")].alias("value"))
        .dropDuplicates(["order_id", "extracted_at", "column_name"])
    )


ORDER_FEED_VALIDATION_SQL = """
WITH cells AS (
  SELECT order_id, extracted_at, 'order_purchase_timestamp' AS column_name, order_purchase_timestamp AS value FROM order_feed
  UNION ALL SELECT order_id, extracted_at, 'order_approved_at', order_approved_at FROM order_feed
  UNION ALL SELECT order_id, extracted_at, 'order_delivered_carrier_date', order_delivered_carrier_date FROM order_feed
  UNION ALL SELECT order_id, extracted_at, 'order_delivered_customer_date', order_delivered_customer_date FROM order_feed
  UNION ALL SELECT order_id, extracted_at, 'order_estimated_delivery_date', order_estimated_delivery_date FROM order_feed
)
SELECT DISTINCT order_id, extracted_at, column_name, value
FROM cells
WHERE value IS NOT NULL
  AND NOT (regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           AND try_strptime(value, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
"""


def customer_id_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer_id: its person (from the newest row), rows and distinct addresses."""
    feed = read_source(spark, source_dir, "customer_feed")
    newest = F.max_by("customer_unique_id", F.struct("extracted_at", "customer_unique_id"))
    address = F.struct("customer_zip_code_prefix", "customer_city", "customer_state")
    return feed.groupBy("customer_id").agg(
        newest.alias("customer_unique_id"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(address).alias("n_addresses"),
    )


CUSTOMER_ID_BRIDGE_SQL = """
SELECT customer_id,
       arg_max(customer_unique_id, extracted_at) AS customer_unique_id,
       count(*) AS n_rows,
       count(DISTINCT (customer_zip_code_prefix, customer_city, customer_state)) AS n_addresses
FROM customer_feed
GROUP BY customer_id
"""


def orphan_order_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders whose customer_id has no customer row: the fact load drops them."""
    orders = staged_orders(read_source(spark, source_dir, "order_feed"))
    customers = read_source(spark, source_dir, "customer_feed").select("customer_id")
    return orders.join(customers, "customer_id", "left_anti").select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp"
    )


ORPHAN_ORDER_AUDIT_SQL = """
WITH o AS (
  SELECT * FROM order_feed
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp
FROM o WHERE customer_id NOT IN (SELECT customer_id FROM customer_feed)
"""


def late_arrivals(spark: SparkSession, source_dir: str, min_days: int = 2) -> DataFrame:
    """Orders first extracted more than ``min_days`` after purchase, with the lag in days."""
    feed = read_source(spark, source_dir, "order_feed")
    first = feed.groupBy("order_id").agg(
        F.min_by(
            F.struct("extracted_at", "order_purchase_timestamp"),
            F.struct("extracted_at", "order_purchase_timestamp"),
        ).alias("f")
    )
    rows = first.select(
        "order_id",
        parse_timestamp("f.order_purchase_timestamp").alias("purchase_ts"),
        F.col("f.extracted_at").alias("first_extracted_at"),
    ).where(F.col("purchase_ts").isNotNull())
    late = rows.where(
        F.col("first_extracted_at") > F.col("purchase_ts") + F.make_dt_interval(F.lit(min_days))
    )
    return late.select(
        "order_id",
        "purchase_ts",
        "first_extracted_at",
        whole_days_between("purchase_ts", "first_extracted_at").alias("lag_days"),
    )


VALID_TS = (
    "(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
)

LATE_ARRIVALS_SQL = """
WITH f AS (
  SELECT order_id, min(extracted_at) AS first_extracted_at,
         arg_min(order_purchase_timestamp, (extracted_at, order_purchase_timestamp)) AS txt
  FROM order_feed GROUP BY order_id
), p AS (
  SELECT order_id, CAST(strptime(txt, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS purchase_ts, first_extracted_at
  FROM f WHERE regexp_full_match(txt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           AND try_strptime(txt, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT order_id, purchase_ts, first_extracted_at,
       CAST(date_sub('day', purchase_ts, first_extracted_at) AS INTEGER) AS lag_days
FROM p WHERE first_extracted_at > purchase_ts + INTERVAL 2 DAY
"""


def stage_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verbatim staging copies of the customer, product, order and review extracts.

    Each run writes fresh copies (replacing earlier ones) and reports the
    source row counts.
    """
    return snapshot_sources(spark, source_dir, scratch_path(spark, "staging"))


STAGE_SNAPSHOTS_SQL = """
SELECT 'stg_customer_feed' AS table_name, count(*) AS n_rows FROM customer_feed
UNION ALL SELECT 'stg_product_catalog', count(*) FROM product_catalog
UNION ALL SELECT 'stg_order_feed', count(*) FROM order_feed
UNION ALL SELECT 'stg_order_reviews', count(*) FROM order_reviews
"""
