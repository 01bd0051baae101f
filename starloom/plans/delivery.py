"""Delivery-time analytics: per state, month, address version and calendar.

Delivery days are complete 24-hour periods from purchase to delivery,
truncated toward zero, so an order bought at 23:00 and delivered at 01:00
two days later took one day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import score_1_to_5
from starloom.functions.timestamps import hours_between, month_start, parse_timestamp, whole_days_between
from starloom.operators.calendar import date_dimension
from starloom.operators.ranking import lower_median
from starloom.plans.facts import CALENDAR_END, CALENDAR_START, linked_deliveries
from starloom.plans.customers import history_dimension
from starloom.plans.sqltext import STAGED_CUSTOMERS_CTE, VALID_ORDERS_CTE, ts
from starloom.plans.staging import order_states, valid_orders
from starloom.sources.tables import read_source


def delivered_orders(order_feed: DataFrame) -> DataFrame:
    """Valid staged orders with valid delivery text, with month and delivery days."""
    return (
        valid_orders(order_feed)
        .where("is_delivered")
        .withColumn("month", month_start("purchase_ts"))
    )


# ---------------------------------------------------------------- jobs


def delivery_days_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, lower median, minimum and maximum delivery days per customer state."""
    orders = order_states(
        delivered_orders(read_source(spark, source_dir, "order_feed")),
        read_source(spark, source_dir, "customer_feed"),
    ).select("customer_state", "delivery_days")
    stats = orders.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.avg("delivery_days").alias("avg_days"),
        F.min("delivery_days").alias("min_days"),
        F.max("delivery_days").alias("max_days"),
    )
    median = lower_median(orders, ["customer_state"], "delivery_days", "median_days")
    joined = stats.join(
        median.withColumnRenamed("customer_state", "_s"),
        stats["customer_state"].eqNullSafe(F.col("_s")),
        "left",
    )
    return joined.select(
        "customer_state",
        "n_orders",
        "avg_days",
        F.col("median_days").cast("int"),
        F.col("min_days").cast("int"),
        F.col("max_days").cast("int"),
    )


DELIVERY_DAYS_BY_STATE_SQL = f"""
WITH {VALID_ORDERS_CTE}, {STAGED_CUSTOMERS_CTE},
d AS (
  SELECT c.customer_state, o.delivery_days FROM orders_v o
  LEFT JOIN customers_v c USING (customer_id) WHERE o.is_delivered
)
SELECT customer_state, count(*) AS n_orders, avg(delivery_days) AS avg_days,
       CAST(quantile_disc(delivery_days, 0.5) AS INTEGER) AS median_days,
       CAST(min(delivery_days) AS INTEGER) AS min_days, CAST(max(delivery_days) AS INTEGER) AS max_days
FROM d GROUP BY customer_state
"""


def late_delivery_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of delivered orders that arrived after the promised date, per month and state."""
    orders = order_states(
        delivered_orders(read_source(spark, source_dir, "order_feed")),
        read_source(spark, source_dir, "customer_feed"),
    )
    late = F.coalesce(F.col("delivered_ts") > F.col("estimated_ts"), F.lit(False))
    return (
        orders.groupBy("month", "customer_state")
        .agg(F.count(F.lit(1)).alias("n_delivered"), F.count_if(late).alias("n_late"))
        .withColumn("late_share", (F.col("n_late") / F.col("n_delivered")).cast("double"))
    )


LATE_DELIVERY_RATE_SQL = f"""
WITH {VALID_ORDERS_CTE}, {STAGED_CUSTOMERS_CTE}
SELECT o.month, c.customer_state, count(*) AS n_delivered,
       count(*) FILTER (WHERE coalesce(o.delivered_ts > o.estimated_ts, FALSE)) AS n_late,
       CAST(count(*) FILTER (WHERE coalesce(o.delivered_ts > o.estimated_ts, FALSE)) AS DOUBLE) / count(*) AS late_share
FROM orders_v o LEFT JOIN customers_v c USING (customer_id)
WHERE o.is_delivered
GROUP BY o.month, c.customer_state
"""


def approx_delivery_quantiles(
    spark: SparkSession, source_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Delivery-day percentiles per purchase month from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per month and merges
    partial summaries across partitions; with ``accuracy`` 10,000 the rank
    error is at most n / 10,000, well inside 1% of the month's orders.
    """
    orders = delivered_orders(read_source(spark, source_dir, "order_feed"))
    q = F.percentile_approx("delivery_days", [0.5, 0.9, 0.99], accuracy)
    return (
        orders.groupBy("month")
        .agg(F.count(F.lit(1)).alias("n_orders"), q.alias("q"))
        .select(
            "month",
            "n_orders",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def order_stage_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average hours in approval, handover to carrier and carrier to customer, per month."""
    orders = valid_orders(read_source(spark, source_dir, "order_feed")).withColumn(
        "month", month_start("purchase_ts")
    )
    return orders.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.avg(hours_between("purchase_ts", "approved_ts")).alias("avg_approval_hours"),
        F.avg(hours_between("approved_ts", "carrier_ts")).alias("avg_carrier_hours"),
        F.avg(hours_between("carrier_ts", "delivered_ts")).alias("avg_delivery_hours"),
    )


ORDER_STAGE_DURATIONS_SQL = f"""
WITH {VALID_ORDERS_CTE}
SELECT month, count(*) AS n_orders,
       avg(date_sub('microsecond', purchase_ts, approved_ts) / 3600000000.0) AS avg_approval_hours,
       avg(date_sub('microsecond', approved_ts, carrier_ts) / 3600000000.0) AS avg_carrier_hours,
       avg(date_sub('microsecond', carrier_ts, delivered_ts) / 3600000000.0) AS avg_delivery_hours
FROM orders_v GROUP BY month
"""


def as_of_fact_and_history(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """The delivery fact linked to versions valid at purchase, and that history dimension."""
    dim = history_dimension(spark, source_dir)
    fact, _ = linked_deliveries(
        read_source(spark, source_dir, "order_feed"),
        read_source(spark, source_dir, "customer_feed"),
        dim,
        as_of=True,
    )
    return fact, dim


def annual_report(fact: DataFrame, dim: DataFrame, calendar: DataFrame) -> DataFrame:
    """Orders and mean delivery days per calendar year and the state valid at purchase."""
    days = calendar.select("date_actual", "year_actual")
    rows = fact.join(F.broadcast(days), fact["order_purchase_date"] == days["date_actual"], "inner")
    rows = rows.join(dim.select("customer_sk", "customer_state"), "customer_sk", "inner")
    return rows.groupBy("year_actual", "customer_state").agg(
        F.count(F.lit(1)).alias("n_orders"), F.avg("delivery_actual_days").alias("avg_delivery_days")
    )


def annual_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders and mean delivery days per calendar year and state at order time."""
    fact, dim = as_of_fact_and_history(spark, source_dir)
    return annual_report(fact, dim, date_dimension(spark, CALENDAR_START, CALENDAR_END))


def version_deliveries(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per address version with orders: count, mean delivery days, and the previous version's mean."""
    per_version = fact.groupBy("customer_sk").agg(
        F.count(F.lit(1)).alias("n_orders"), F.avg("delivery_actual_days").alias("avg_delivery_days")
    )
    versions = dim.join(per_version, "customer_sk", "left")
    w = Window.partitionBy("customer_unique_id").orderBy("effective_date", "customer_sk")
    return (
        versions.withColumn("prev_avg_delivery_days", F.lag("avg_delivery_days").over(w))
        .where(F.col("n_orders") > 0)
        .select(
            "customer_sk",
            "customer_unique_id",
            "customer_city",
            "customer_state",
            "n_orders",
            "avg_delivery_days",
            "prev_avg_delivery_days",
        )
    )


def delivery_by_address_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean delivery days per address version next to the previous version's mean."""
    fact, dim = as_of_fact_and_history(spark, source_dir)
    return version_deliveries(fact, dim)


def weekend_purchase_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders placed at weekends per calendar year and quarter."""
    orders = valid_orders(read_source(spark, source_dir, "order_feed")).select(
        F.to_date("purchase_ts").alias("d")
    )
    calendar = date_dimension(spark, CALENDAR_START, CALENDAR_END)
    rows = orders.join(F.broadcast(calendar), F.col("d") == F.col("date_actual"), "inner")
    return rows.groupBy("year_actual", "quarter_actual").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if("is_weekend").alias("n_weekend"),
        (F.count_if("is_weekend") / F.count(F.lit(1))).cast("double").alias("weekend_share"),
    )


WEEKEND_PURCHASE_SHARE_SQL = f"""
WITH {VALID_ORDERS_CTE}
SELECT CAST(year(purchase_ts) AS INTEGER) AS year_actual, CAST(quarter(purchase_ts) AS INTEGER) AS quarter_actual,
       count(*) AS n_orders, count(*) FILTER (WHERE isodow(purchase_ts) IN (6, 7)) AS n_weekend,
       CAST(count(*) FILTER (WHERE isodow(purchase_ts) IN (6, 7)) AS DOUBLE) / count(*) AS weekend_share
FROM orders_v
WHERE CAST(purchase_ts AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2019-12-31'
GROUP BY 1, 2
"""


def review_score_by_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean review score by days early (negative) or late against the promised date."""
    orders = valid_orders(read_source(spark, source_dir, "order_feed")).where(
        F.col("is_delivered") & F.col("estimated_ts").isNotNull()
    )
    delays = orders.select(
        "order_id", whole_days_between("estimated_ts", "delivered_ts").alias("delay_days")
    )
    reviews = (
        read_source(spark, source_dir, "order_reviews")
        .dropDuplicates(["review_id", "order_id"])
        .select("order_id", score_1_to_5("review_score").alias("score"))
        .where(F.col("score").isNotNull())
    )
    return (
        reviews.join(delays, "order_id", "inner")
        .groupBy("delay_days")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("score").alias("avg_score"))
    )


REVIEW_SCORE_BY_DELAY_SQL = f"""
WITH {VALID_ORDERS_CTE},
d AS (
  SELECT order_id, CAST(date_sub('day', estimated_ts, delivered_ts) AS INTEGER) AS delay_days
  FROM orders_v WHERE is_delivered AND estimated_ts IS NOT NULL
), r AS (
  SELECT DISTINCT ON (review_id, order_id) order_id, review_score FROM order_reviews
)
SELECT d.delay_days, count(*) AS n_reviews, avg(CAST(r.review_score AS INTEGER)) AS avg_score
FROM r JOIN d USING (order_id)
WHERE r.review_score IN ('1','2','3','4','5')
GROUP BY d.delay_days
"""


def review_answer_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean hours from review creation to answer, per review-score text."""
    reviews = read_source(spark, source_dir, "order_reviews").dropDuplicates(["review_id", "order_id"])
    timed = reviews.select(
        "review_score",
        parse_timestamp("review_creation_date").alias("c"),
        parse_timestamp("review_answer_timestamp").alias("a"),
    ).where(F.col("c").isNotNull() & F.col("a").isNotNull())
    return timed.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg(hours_between("c", "a")).alias("avg_answer_hours")
    )


REVIEW_ANSWER_LATENCY_SQL = f"""
WITH r AS (
  SELECT review_score, {ts('review_creation_date')} AS c, {ts('review_answer_timestamp')} AS a
  FROM (SELECT DISTINCT ON (review_id, order_id) * FROM order_reviews) t
)
SELECT review_score, count(*) AS n_reviews,
       avg(date_sub('microsecond', c, a) / 3600000000.0) AS avg_answer_hours
FROM r WHERE c IS NOT NULL AND a IS NOT NULL GROUP BY review_score
"""
