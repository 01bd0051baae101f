"""Delivery and sales facts, and the checks run on the finished warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import decimal_text
from starloom.functions.timestamps import is_malformed_timestamp, parse_timestamp, whole_days_between, ntz
from starloom.operators.audits import foreign_key_violations, orphan_audit, primary_key_violations
from starloom.operators.calendar import date_dimension
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.scd2 import current_versions, lookup_as_of
from starloom.plans.catalog import product_dimension, review_dimension, seller_dimension
from starloom.plans.customers import CUSTOMER_DIM, INITIAL_LOAD_TS, history_dimension, initial_load
from starloom.plans.staging import staged_customers, staged_orders
from starloom.session import materialize, scratch_path
from starloom.sources.tables import read_source, union_all, write_table

FULFILLMENT_COLUMNS = [
    "fulfillment_pk",
    "order_id",
    "customer_sk",
    "order_purchase_date",
    "shipping_limit_date",
    "order_delivered_customer_date",
    "delivery_actual_days",
]

# The calendar the warehouse is built with.
CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2019, 12, 31)


def delivered_candidates(order_feed: DataFrame, customer_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staged delivered orders with their person, split into (valid, quarantined).

    An order counts when its newest row has a delivery date; an order whose
    customer_id has no staged customer is dropped.  Rows whose purchase or
    delivery text is malformed go to the quarantine side.
    """
    orders = staged_orders(order_feed).where(F.col("order_delivered_customer_date").isNotNull())
    malformed = is_malformed_timestamp("order_purchase_timestamp") | is_malformed_timestamp(
        "order_delivered_customer_date"
    )
    quarantine = orders.where(malformed)
    cust = staged_customers(customer_feed).select("customer_id", "customer_unique_id")
    good = (
        orders.where(~malformed)
        .join(cust, "customer_id", "inner")
        .select(
            "order_id",
            "customer_unique_id",
            parse_timestamp("order_purchase_timestamp").alias("purchase_ts"),
            parse_timestamp("order_delivered_customer_date").alias("delivered_ts"),
        )
    )
    return good, quarantine


def fulfillment_rows(candidates: DataFrame) -> DataFrame:
    """Typed fact columns (without the fact key) from candidates carrying customer_sk."""
    return candidates.select(
        "order_id",
        "customer_sk",
        F.to_date("purchase_ts").alias("order_purchase_date"),
        F.col("purchase_ts").alias("shipping_limit_date"),
        F.col("delivered_ts").alias("order_delivered_customer_date"),
        whole_days_between("purchase_ts", "delivered_ts").alias("delivery_actual_days"),
    )


def linked_deliveries(
    order_feed: DataFrame, customer_feed: DataFrame, dim: DataFrame, as_of: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Build (fact rows without the fact's own key, quarantine).

    ``as_of=False`` links each order to the person's current version, as a
    nightly rebuild does; ``as_of=True`` links it to the version valid when
    the order was placed, so later moves never rewrite earlier orders.
    """
    good, quarantine = delivered_candidates(order_feed, customer_feed)
    if as_of:
        linked = lookup_as_of(good, dim, CUSTOMER_DIM, "customer_unique_id", "purchase_ts")
    else:
        cur = current_versions(dim, CUSTOMER_DIM).select("customer_unique_id", "customer_sk")
        linked = good.join(cur, "customer_unique_id", "inner")
    return fulfillment_rows(linked), quarantine


def fulfillment_fact(
    order_feed: DataFrame, customer_feed: DataFrame, dim: DataFrame, as_of: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Build (fact, quarantine): ``linked_deliveries`` numbered from 1, in any order."""
    rows, quarantine = linked_deliveries(order_feed, customer_feed, dim, as_of)
    return assign_surrogate_keys(rows, "fulfillment_pk").select(*FULFILLMENT_COLUMNS), quarantine


def publish_fact(spark: SparkSession, fact: DataFrame, quarantine: DataFrame, name: str) -> DataFrame:
    """Replace the fact table's rows and write the quarantined feed rows beside it."""
    base = scratch_path(spark, name)
    write_table(quarantine, f"{base}/quarantine")
    return write_table(fact, f"{base}/fact")


# ---------------------------------------------------------------- jobs


def fulfillment_fact_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders with the customer's current surrogate key, typed dates and days."""
    orders = read_source(spark, source_dir, "order_feed")
    customers = read_source(spark, source_dir, "customer_feed")
    dim = materialize(initial_load(customers, INITIAL_LOAD_TS))
    fact, quarantine = fulfillment_fact(orders, customers, dim)
    return publish_fact(spark, fact, quarantine, "fact_fulfillment")


_VALID = (
    "(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
)

# The fact without fulfillment_pk, whose order is open.
FULFILLMENT_FACT_BUILD_SQL = f"""
WITH o AS (
  SELECT * FROM order_feed
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1
), c AS (
  SELECT * FROM customer_feed
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) = 1
), v AS (
  SELECT o.order_id, c.customer_unique_id,
         CAST(strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS p,
         CAST(strptime(o.order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS d
  FROM o JOIN c USING (customer_id)
  WHERE o.order_delivered_customer_date IS NOT NULL
    AND {_VALID.format(c="o.order_purchase_timestamp")}
    AND {_VALID.format(c="o.order_delivered_customer_date")}
), dim AS (
  SELECT customer_unique_id, CAST(row_number() OVER (ORDER BY customer_unique_id) AS BIGINT) AS customer_sk
  FROM (SELECT DISTINCT customer_unique_id FROM customer_feed) t
)
SELECT v.order_id, dim.customer_sk, CAST(v.p AS DATE) AS order_purchase_date,
       v.p AS shipping_limit_date, v.d AS order_delivered_customer_date,
       CAST(date_sub('day', v.p, v.d) AS INTEGER) AS delivery_actual_days
FROM v JOIN dim USING (customer_unique_id)
"""


def fulfillment_fact_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders linked to the address version valid when each was placed."""
    orders = read_source(spark, source_dir, "order_feed")
    customers = read_source(spark, source_dir, "customer_feed")
    dim = history_dimension(spark, source_dir)
    fact, quarantine = fulfillment_fact(orders, customers, dim, as_of=True)
    return publish_fact(spark, fact, quarantine, "fact_fulfillment_as_of")


def merge_fact_by_order(
    fact: DataFrame,
    order_increment: DataFrame,
    customer_increment: DataFrame,
    order_feed: DataFrame,
    customer_feed: DataFrame,
    dim: DataFrame,
) -> DataFrame:
    """Merge newly extracted order changes into an existing fact by order_id.

    Orders touched by the increment (a new order row, or a new customer row
    for the order's customer) are restaged from the feeds; their fact rows
    are replaced (keeping fulfillment_pk), added (keys above the current
    maximum) or removed when the order no longer qualifies.  Every other
    fact row is left exactly as it was.
    """
    touched_customers = customer_increment.select("customer_id").distinct()
    touched = union_all(
        [
            order_increment.select("order_id"),
            order_feed.join(touched_customers, "customer_id", "left_semi").select("order_id"),
        ]
    ).distinct()
    affected_orders = order_feed.join(touched, "order_id", "left_semi")
    good, _ = delivered_candidates(affected_orders, customer_feed)
    cur = current_versions(dim, CUSTOMER_DIM).select("customer_unique_id", "customer_sk")
    fresh = fulfillment_rows(good.join(cur, "customer_unique_id", "inner"))
    old_keys = fact.select("order_id", "fulfillment_pk")
    replaced = materialize(fresh.join(old_keys, "order_id", "left"))
    max_pk = fact.agg(F.max("fulfillment_pk")).first()[0] or 0
    added = assign_surrogate_keys(
        replaced.where(F.col("fulfillment_pk").isNull()).drop("fulfillment_pk"),
        "fulfillment_pk",
        start=max_pk,
    )
    untouched = fact.join(touched, "order_id", "left_anti")
    return union_all(
        [
            untouched.select(*FULFILLMENT_COLUMNS),
            replaced.where(F.col("fulfillment_pk").isNotNull()).select(*FULFILLMENT_COLUMNS),
            added.select(*FULFILLMENT_COLUMNS),
        ]
    )


UPSERT_CUTOFF = dt.datetime(2018, 7, 1)


def fulfillment_fact_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact from extracts before the cutoff, then merge the later ones by order_id."""
    orders = read_source(spark, source_dir, "order_feed")
    customers = read_source(spark, source_dir, "customer_feed")
    dim = materialize(initial_load(customers, INITIAL_LOAD_TS))
    before = F.col("extracted_at") < ntz(UPSERT_CUTOFF)
    base, _ = fulfillment_fact(orders.where(before), customers.where(before), dim)
    base = write_table(base, scratch_path(spark, "fact_fulfillment_base"))
    merged = merge_fact_by_order(
        base, orders.where(~before), customers.where(~before), orders, customers, dim
    )
    return write_table(merged, scratch_path(spark, "fact_fulfillment_merged"))


SALES_COLUMNS = [
    "sales_pk",
    "order_id",
    "order_item_id",
    "customer_sk",
    "product_sk",
    "seller_sk",
    "price",
    "freight_value",
    "order_purchase_timestamp",
]


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """One row per (order_id, order_item_id); exact repeats count once."""
    return order_lines.dropDuplicates(["order_id", "order_item_id"])


def sales_rows(
    order_lines: DataFrame,
    order_feed: DataFrame,
    customer_feed: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    dim_sellers: DataFrame,
) -> DataFrame:
    """One row per order item with the three surrogate keys and typed measures, without the fact's own key.

    The customer key is the version valid at purchase, looked up once per
    order. A line whose order, customer, product or seller is unknown, or whose
    purchase text is malformed, is dropped.
    """
    orders = staged_orders(order_feed).select(
        "order_id", "customer_id", parse_timestamp("order_purchase_timestamp").alias("purchase_ts")
    ).where(F.col("purchase_ts").isNotNull())
    cust = staged_customers(customer_feed).select("customer_id", "customer_unique_id")
    buyers = lookup_as_of(
        orders.join(cust, "customer_id", "inner"), dim_customers, CUSTOMER_DIM, "customer_unique_id", "purchase_ts"
    ).select("order_id", "customer_sk", "purchase_ts")
    # Lines meet their order first: repeats are then already in one place and need not move again.
    linked = distinct_lines(order_lines.join(buyers, "order_id", "inner"))
    linked = linked.join(dim_products.select("product_id", "product_sk"), "product_id", "inner")
    linked = linked.join(dim_sellers.select("seller_id", "seller_sk"), "seller_id", "inner")
    return linked.select(
        "order_id",
        "order_item_id",
        "customer_sk",
        "product_sk",
        "seller_sk",
        decimal_text("price").cast("double").alias("price"),
        decimal_text("freight_value").cast("double").alias("freight_value"),
        F.col("purchase_ts").alias("order_purchase_timestamp"),
    )


def sales_fact(
    order_lines: DataFrame,
    order_feed: DataFrame,
    customer_feed: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    dim_sellers: DataFrame,
) -> DataFrame:
    """The sales fact: ``sales_rows`` numbered from 1, in any order."""
    rows = sales_rows(order_lines, order_feed, customer_feed, dim_customers, dim_products, dim_sellers)
    return assign_surrogate_keys(rows, "sales_pk").select(*SALES_COLUMNS)


def warehouse_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Build all seven warehouse tables from the extracts and write them."""
    base = scratch_path(spark, "warehouse")
    customers = read_source(spark, source_dir, "customer_feed")
    orders = read_source(spark, source_dir, "order_feed")
    dim_customers = history_dimension(spark, source_dir)
    dim_products = write_table(
        product_dimension(read_source(spark, source_dir, "product_catalog")), f"{base}/dim_products"
    )
    dim_sellers = write_table(
        seller_dimension(read_source(spark, source_dir, "seller_registry")), f"{base}/dim_sellers"
    )
    dim_reviews = write_table(
        review_dimension(read_source(spark, source_dir, "order_reviews")), f"{base}/dim_reviews"
    )
    dim_date = write_table(date_dimension(spark, CALENDAR_START, CALENDAR_END), f"{base}/dim_date")
    fact_fulfillment, _ = fulfillment_fact(orders, customers, dim_customers, as_of=True)
    fact_fulfillment = write_table(fact_fulfillment, f"{base}/fact_fulfillment")
    fact_sales = write_table(
        sales_fact(
            read_source(spark, source_dir, "order_lines"),
            orders,
            customers,
            dim_customers,
            dim_products,
            dim_sellers,
        ),
        f"{base}/fact_sales",
    )
    return {
        "dim_customers": dim_customers,
        "dim_products": dim_products,
        "dim_sellers": dim_sellers,
        "dim_reviews": dim_reviews,
        "dim_date": dim_date,
        "fact_fulfillment": fact_fulfillment,
        "fact_sales": fact_sales,
    }


def sales_fact_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact, written as a table."""
    customers = read_source(spark, source_dir, "customer_feed")
    orders = read_source(spark, source_dir, "order_feed")
    base = scratch_path(spark, "fact_sales")
    dim_products = write_table(
        product_dimension(read_source(spark, source_dir, "product_catalog")), f"{base}/dim_products"
    )
    dim_sellers = write_table(
        seller_dimension(read_source(spark, source_dir, "seller_registry")), f"{base}/dim_sellers"
    )
    fact = sales_fact(
        read_source(spark, source_dir, "order_lines"),
        orders,
        customers,
        history_dimension(spark, source_dir),
        dim_products,
        dim_sellers,
    )
    return write_table(fact, f"{base}/fact")


# Primary key of each warehouse table.
PRIMARY_KEYS = {
    "dim_customers": "customer_sk",
    "dim_products": "product_sk",
    "dim_sellers": "seller_sk",
    "dim_reviews": "review_sk",
    "dim_date": "date_actual",
    "fact_fulfillment": "fulfillment_pk",
    "fact_sales": "sales_pk",
}

# Foreign keys of the facts: (child table, column, parent table, parent key).
FOREIGN_KEYS = [
    ("fact_fulfillment", "customer_sk", "dim_customers", "customer_sk"),
    ("fact_fulfillment", "order_purchase_date", "dim_date", "date_actual"),
    ("fact_sales", "customer_sk", "dim_customers", "customer_sk"),
    ("fact_sales", "product_sk", "dim_products", "product_sk"),
    ("fact_sales", "seller_sk", "dim_sellers", "seller_sk"),
]


def primary_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL or repeated primary keys across the warehouse tables."""
    return union_all(
        primary_key_violations(tables[t], t, k) for t, k in PRIMARY_KEYS.items() if t in tables
    )


def foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL fact keys without a parent row."""
    return union_all(
        foreign_key_violations(tables[c], fk, tables[p], pk, f"{c}.{fk}")
        for c, fk, p, pk in FOREIGN_KEYS
    )


def primary_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary-key violations of the seven warehouse tables (none when clean)."""
    return primary_key_report(warehouse_tables(spark, source_dir))


def foreign_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign-key violations of both facts, purchase dates outside the calendar included."""
    return foreign_key_report(warehouse_tables(spark, source_dir))


def fact_orphan_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan audit of the rebuilt delivery fact against the initial-load dimension."""
    customers = read_source(spark, source_dir, "customer_feed")
    orders = read_source(spark, source_dir, "order_feed")
    dim = materialize(initial_load(customers, INITIAL_LOAD_TS))
    fact, _ = linked_deliveries(orders, customers, dim)
    return orphan_audit(fact, dim, "customer_sk")


def fulfillment_report_rows(fact: DataFrame, dim: DataFrame, n: int = 12) -> DataFrame:
    """First ``n`` delivered orders with the customer profile, by person and newest purchase."""
    d = dim.select("customer_sk", "customer_unique_id", "customer_city", "is_current")
    return (
        fact.join(d, "customer_sk", "inner")
        .orderBy(
            F.col("customer_unique_id").asc_nulls_last(),
            F.col("order_purchase_date").desc_nulls_first(),
            F.col("order_id").asc_nulls_last(),
        )
        .limit(n)
        .select("order_id", "customer_unique_id", "customer_city", "delivery_actual_days", "is_current")
    )


def fulfillment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivery report over the rebuilt fact and the initial-load dimension."""
    customers = read_source(spark, source_dir, "customer_feed")
    orders = read_source(spark, source_dir, "order_feed")
    dim = materialize(initial_load(customers, INITIAL_LOAD_TS))
    fact, _ = linked_deliveries(orders, customers, dim)
    return fulfillment_report_rows(fact, dim)


FULFILLMENT_REPORT_SQL = f"""
WITH o AS (
  SELECT * FROM order_feed
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1
), c AS (
  SELECT * FROM customer_feed
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) = 1
), d AS (
  SELECT * FROM customer_feed
  QUALIFY row_number() OVER (
    PARTITION BY customer_unique_id
    ORDER BY customer_id ASC NULLS FIRST, customer_zip_code_prefix ASC NULLS FIRST,
             customer_city ASC NULLS FIRST, customer_state ASC NULLS FIRST,
             extracted_at ASC NULLS FIRST) = 1
), v AS (
  SELECT o.order_id, c.customer_unique_id,
         CAST(strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS p,
         CAST(strptime(o.order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS dl
  FROM o JOIN c USING (customer_id)
  WHERE o.order_delivered_customer_date IS NOT NULL
    AND {_VALID.format(c="o.order_purchase_timestamp")}
    AND {_VALID.format(c="o.order_delivered_customer_date")}
)
SELECT v.order_id, d.customer_unique_id, d.customer_city,
       CAST(date_sub('day', v.p, v.dl) AS INTEGER) AS delivery_actual_days, TRUE AS is_current
FROM v JOIN d USING (customer_unique_id)
ORDER BY d.customer_unique_id, CAST(v.p AS DATE) DESC, v.order_id
LIMIT 12
"""

FACT_ORPHAN_AUDIT_SQL = f"""
WITH o AS (
  SELECT * FROM order_feed
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1
), c AS (
  SELECT * FROM customer_feed
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) = 1
)
SELECT count(o.order_id) AS total_transaksi, count(o.order_id) AS transaksi_valid,
       CAST(CASE WHEN count(*) = 0 THEN NULL ELSE 0 END AS BIGINT) AS data_error_null
FROM o JOIN c USING (customer_id)
WHERE o.order_delivered_customer_date IS NOT NULL
  AND {_VALID.format(c="o.order_purchase_timestamp")}
  AND {_VALID.format(c="o.order_delivered_customer_date")}
"""


def star_schema_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write all seven warehouse tables; report each table's row count."""
    tables = warehouse_tables(spark, source_dir)
    return union_all(
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in tables.items()
    )


# On clean extracts only purchase dates outside the calendar break a foreign key.
FOREIGN_KEY_CHECK_SQL = f"""
WITH f AS ({FULFILLMENT_FACT_BUILD_SQL})
SELECT 'fact_fulfillment.order_purchase_date' AS constraint,
       CAST(order_purchase_date AS VARCHAR) AS key_value, count(*) AS n_rows
FROM f
WHERE order_purchase_date < DATE '2016-01-01' OR order_purchase_date > DATE '2019-12-31'
GROUP BY order_purchase_date
"""
