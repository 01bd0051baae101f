"""Audits of the order book: daily backlog, drifting promises, and what the fact load leaves out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import decimal_text
from starloom.functions.timestamps import hours_between, is_malformed_timestamp, month_start, parse_timestamp
from starloom.operators.calendar import date_dimension
from starloom.plans.facts import CALENDAR_END, CALENDAR_START, distinct_lines
from starloom.plans.sqltext import LINES_CTE, STAGED_CUSTOMERS_CTE, VALID_ORDERS_CTE, ts
from starloom.plans.staging import staged_customers, staged_orders
from starloom.sources.tables import read_source

# Order states that close an order without a delivery.
ABANDONED = ["canceled", "unavailable"]


def daily_backlog(order_feed: DataFrame, days: DataFrame) -> DataFrame:
    """Orders placed, open and overdue at the end of each of ``days`` (date_actual).

    Every order raises the number of open ones on its purchase day and lowers it
    on its last; a running sum over the days' changes gives the backlog. So an
    order costs at most three rows however long it stays open, and only one row
    a day is ever sorted.
    """
    delivered = F.col("order_delivered_customer_date")
    orders = (
        staged_orders(order_feed)
        .where(parse_timestamp("order_purchase_timestamp").isNotNull() & ~is_malformed_timestamp(delivered))
        .select(
            F.to_date(parse_timestamp("order_purchase_timestamp")).alias("placed"),
            F.to_date(parse_timestamp("order_estimated_delivery_date")).alias("promised"),
            F.coalesce(
                F.to_date(parse_timestamp(delivered)),
                F.when(F.col("order_status").isin(ABANDONED), F.to_date("extracted_at")),
            ).alias("ended"),
        )
    )

    def change(day: Column, placed: int = 0, opened: int = 0, overdue: int = 0) -> Column:
        counts = {"n_placed": placed, "n_open": opened, "n_overdue": overdue}
        return F.struct(day.alias("day"), *[F.lit(n).cast("long").alias(name) for name, n in counts.items()])

    late_from = F.greatest("placed", "promised")
    closes = F.col("ended") > F.col("placed")
    stays = F.col("ended").isNull()
    is_late = F.col("promised").isNotNull() & (stays | (F.col("ended") > late_from))
    changes = F.array(
        change(F.col("placed"), placed=1),
        F.when(stays | closes, change(F.col("placed"), opened=1)),
        F.when(closes, change(F.col("ended"), opened=-1)),
        F.when(is_late, change(late_from, overdue=1)),
        F.when(is_late & ~stays, change(F.col("ended"), overdue=-1)),
    )
    first = days.agg(F.min("date_actual")).first()[0]
    daily = (
        orders.select(F.inline(F.filter(changes, lambda c: c.isNotNull())))
        # What happened before the first day is already there when it begins.
        .withColumn("n_placed", F.when(F.col("day") >= F.lit(first), F.col("n_placed")).otherwise(0))
        .groupBy(F.greatest("day", F.lit(first)).alias("date_actual"))
        .agg(*[F.sum(x).alias(x) for x in ("n_placed", "n_open", "n_overdue")])
    )
    so_far = Window.orderBy("date_actual").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("date_actual").join(daily, "date_actual", "left").select(
        "date_actual",
        F.coalesce("n_placed", F.lit(0)).alias("n_placed"),
        *[F.coalesce(F.sum(x).over(so_far), F.lit(0)).alias(x) for x in ("n_open", "n_overdue")],
    )


def promise_drift(order_feed: DataFrame, promise_changes: DataFrame) -> DataFrame:
    """Per purchase month: orders late against their first and against their last promise.

    A revision counts if it was made before the delivery; the latest one is the
    final promise.
    """
    orders = (
        staged_orders(order_feed)
        .select(
            "order_id",
            parse_timestamp("order_purchase_timestamp").alias("purchased"),
            parse_timestamp("order_delivered_customer_date").alias("delivered"),
            parse_timestamp("order_estimated_delivery_date").alias("promised"),
        )
        .dropna(subset=["purchased", "delivered", "promised"])
    )
    revisions = promise_changes.select(
        F.col("order_id").alias("revised_id"),
        F.struct(parse_timestamp("changed_at").alias("at"), parse_timestamp("promised_delivery_date").alias("promised")).alias("revision"),
    ).where("revision.at IS NOT NULL AND revision.promised IS NOT NULL")
    before = (F.col("order_id") == F.col("revised_id")) & (F.col("revision.at") < F.col("delivered"))
    final = (
        orders.join(revisions, before, "left")
        .groupBy("order_id", "purchased", "delivered", "promised")
        .agg(F.max("revision").alias("revision"))
        .withColumn("final", F.coalesce("revision.promised", "promised"))
    )
    revised = F.col("revision").isNotNull()
    late_first, late_final = F.col("delivered") > F.col("promised"), F.col("delivered") > F.col("final")
    return final.groupBy(month_start("purchased").alias("month")).agg(
        F.count(F.lit(1)).alias("n_delivered"),
        F.count_if(revised).alias("n_revised"),
        F.count_if(late_first).alias("n_late_first"),
        F.count_if(late_final).alias("n_late_final"),
        F.count_if(late_first & ~late_final).alias("n_hidden"),
        F.avg(F.when(revised, hours_between("promised", "final") / 24)).alias("avg_shift_days"),
    )


def load_outcomes(
    order_feed: DataFrame, customer_feed: DataFrame, order_lines: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """What became of every source order and item in the two fact loads, with the money concerned.

    Each row gets the first reason that keeps it out, or ``loaded``; so the
    counts of a fact add up to the distinct keys of its source.
    """

    def known(rows: DataFrame, key: str, flag: str) -> DataFrame:
        return rows.select(key).distinct().withColumn(flag, F.lit(True))

    delivered = F.col("order_delivered_customer_date")
    orders = (
        staged_orders(order_feed)
        .join(known(staged_customers(customer_feed), "customer_id", "has_customer"), "customer_id", "left")
        .select(
            "order_id",
            F.lit(True).alias("has_order"),
            "has_customer",
            delivered.isNotNull().alias("is_delivered"),
            parse_timestamp("order_purchase_timestamp").isNotNull().alias("purchase_valid"),
            parse_timestamp(delivered).isNotNull().alias("delivery_valid"),
        )
    )
    lines = distinct_lines(order_lines).select("order_id", "product_id", "seller_id", decimal_text("price").alias("price"))

    def outcome(*reasons: tuple[Column, str]) -> Column:
        out = F.lit("loaded")
        for fails, reason in reversed(reasons):
            out = F.when(fails, reason).otherwise(out)
        return out.alias("outcome")

    no_customer = (F.col("has_customer").isNull(), "no_customer")
    value = F.coalesce(F.sum("price").cast("double"), F.lit(0.0)).alias("item_value")
    of_orders = (
        orders.join(lines.groupBy("order_id").agg(F.sum("price").alias("price")), "order_id", "left")
        .select(
            F.lit("fact_fulfillment").alias("fact_table"),
            outcome(
                (~F.col("is_delivered"), "not_delivered"),
                no_customer,
                (~(F.col("purchase_valid") & F.col("delivery_valid")), "malformed_time"),
            ),
            "price",
        )
        .groupBy("fact_table", "outcome")
        .agg(F.count(F.lit(1)).alias("n_rows"), value)
    )
    of_items = (
        lines.join(orders, "order_id", "left")
        .join(known(products, "product_id", "has_product"), "product_id", "left")
        .join(known(sellers, "seller_id", "has_seller"), "seller_id", "left")
        .select(
            F.lit("fact_sales").alias("fact_table"),
            outcome(
                (F.col("has_order").isNull(), "no_order"),
                no_customer,
                (~F.col("purchase_valid"), "malformed_time"),
                (F.col("has_product").isNull(), "no_product"),
                (F.col("has_seller").isNull(), "no_seller"),
            ),
            "price",
        )
        .groupBy("fact_table", "outcome")
        .agg(F.count(F.lit(1)).alias("n_rows"), value)
    )
    return of_orders.unionByName(of_items)


# ---------------------------------------------------------------- jobs


def open_orders_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The backlog at the end of every calendar day, for logistics."""
    return daily_backlog(read_source(spark, source_dir, "order_feed"), date_dimension(spark, CALENDAR_START, CALENDAR_END))


OPEN_ORDERS_DAILY_SQL = f"""
WITH newest AS (
  SELECT *, {ts('order_purchase_timestamp')} AS p, {ts('order_delivered_customer_date')} AS d,
         CAST({ts('order_estimated_delivery_date')} AS DATE) AS promised
  FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1
), spans AS (
  SELECT CAST(p AS DATE) AS placed, promised,
         coalesce(CAST(d AS DATE), CASE WHEN order_status IN ('canceled', 'unavailable') THEN CAST(extracted_at AS DATE) END) AS ended
  FROM newest WHERE p IS NOT NULL AND (order_delivered_customer_date IS NULL OR d IS NOT NULL)
), days AS (
  SELECT CAST(day AS DATE) AS date_actual FROM generate_series(DATE '2016-01-01', DATE '2019-12-31', INTERVAL 1 DAY) AS t(day)
)
SELECT date_actual, count(*) FILTER (placed = date_actual) AS n_placed,
       count(placed) FILTER (ended IS NULL OR ended > date_actual) AS n_open,
       count(*) FILTER ((ended IS NULL OR ended > date_actual) AND promised <= date_actual) AS n_overdue
FROM days LEFT JOIN spans ON placed <= date_actual GROUP BY date_actual
"""


def delivery_promise_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far promised dates drift after purchase, and how many late deliveries that hides."""
    return promise_drift(read_source(spark, source_dir, "order_feed"), read_source(spark, source_dir, "promise_changes"))


DELIVERY_PROMISE_DRIFT_SQL = f"""
WITH {VALID_ORDERS_CTE}, changes AS (
  SELECT DISTINCT order_id, {ts('changed_at')} AS changed, {ts('promised_delivery_date')} AS promised FROM promise_changes
), final AS (
  SELECT o.month, o.delivered_ts AS d, o.estimated_ts AS first_promise,
         (SELECT max_by(c.promised, c.changed) FROM changes c
          WHERE c.order_id = o.order_id AND c.changed < o.delivered_ts AND c.promised IS NOT NULL) AS revised
  FROM orders_v o WHERE o.delivered_ts IS NOT NULL AND o.estimated_ts IS NOT NULL
)
SELECT month, count(*) AS n_delivered, count(revised) AS n_revised,
       count(*) FILTER (d > first_promise) AS n_late_first,
       count(*) FILTER (d > coalesce(revised, first_promise)) AS n_late_final,
       count(*) FILTER (d > first_promise AND d <= revised) AS n_hidden,
       avg((epoch(revised) - epoch(first_promise)) / 86400.0) AS avg_shift_days
FROM final GROUP BY month
"""


def order_load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source order and item: loaded into its fact, or the first reason why not."""
    tables = ["order_feed", "customer_feed", "order_lines", "product_catalog", "seller_registry"]
    return load_outcomes(*[read_source(spark, source_dir, name) for name in tables])


ORDER_LOAD_RECONCILIATION_SQL = f"""
WITH {VALID_ORDERS_CTE}, {STAGED_CUSTOMERS_CTE.strip()}, {LINES_CTE.strip()}, judged AS (
  SELECT o.*, customer_id IN (SELECT customer_id FROM customers_v) AS has_customer FROM parsed_orders o
), outcomes AS (
  SELECT 'fact_fulfillment' AS fact_table,
         CASE WHEN order_delivered_customer_date IS NULL THEN 'not_delivered' WHEN NOT has_customer THEN 'no_customer'
              WHEN purchase_ts IS NULL OR delivered_ts IS NULL THEN 'malformed_time' ELSE 'loaded' END AS outcome,
         (SELECT sum(price) FROM lines_v l WHERE l.order_id = j.order_id) AS price
  FROM judged j
  UNION ALL
  SELECT 'fact_sales',
         CASE WHEN j.order_id IS NULL THEN 'no_order' WHEN NOT has_customer THEN 'no_customer'
              WHEN purchase_ts IS NULL THEN 'malformed_time'
              WHEN product_id NOT IN (SELECT product_id FROM product_catalog) THEN 'no_product'
              WHEN seller_id NOT IN (SELECT seller_id FROM seller_registry) THEN 'no_seller' ELSE 'loaded' END,
         price
  FROM lines_v LEFT JOIN judged j USING (order_id)
)
SELECT fact_table, outcome, count(*) AS n_rows, CAST(coalesce(sum(price), 0) AS DOUBLE) AS item_value
FROM outcomes GROUP BY ALL
"""
