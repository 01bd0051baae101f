"""Streams reach the batch results, survive restarts and never apply a batch twice."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F

from starloom.plans.customers import replay_history
from starloom.plans.staging import staged_orders
from starloom.functions.timestamps import parse_timestamp
from starloom.sources.tables import read_source
from starloom.streaming.customer_history import _apply_micro_batch, latest_version, run_customer_history_stream
from starloom.streaming.orders import run_daily_order_counts, run_order_status_stream


def write_days(df, folder, days):
    """Add one Parquet file per extract day in one write, with file times in day order."""
    seen = set(os.listdir(folder)) if os.path.exists(folder) else set()
    (
        df.where(F.to_date("extracted_at").isin(days))
        .withColumn("day", F.date_format("extracted_at", "yyyy-MM-dd"))
        .repartitionByRange(4, "day")
        .sortWithinPartitions("day")
        .write.mode("append")
        .partitionBy("day")
        .parquet(folder)
    )
    fresh = sorted(d for d in os.listdir(folder) if d.startswith("day=") and d not in seen)
    for i, d in enumerate(fresh):
        stamp = 1_500_000_000 + len(seen) + i
        for name in os.listdir(os.path.join(folder, d)):
            os.utime(os.path.join(folder, d, name), (stamp, stamp))


def days_of(df):
    return [r[0] for r in df.select(F.to_date("extracted_at").alias("d")).distinct().orderBy("d").collect()]


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_customer_stream_equals_replay_and_resumes(spark, sf0001):
    feed = read_source(spark, sf0001, "customer_feed")
    days = days_of(feed)
    base = tempfile.mkdtemp(prefix="stream-")
    src, store, ckpt = f"{base}/feed", f"{base}/store", f"{base}/ckpt"
    half = len(days) // 2
    write_days(feed, src, days[:half])
    run_customer_history_stream(spark, src, store, ckpt, files_per_trigger=60)
    write_days(feed, src, days[half:])
    final = run_customer_history_stream(spark, src, store, ckpt, files_per_trigger=60)
    expected = replay_history(feed)
    assert rows(final, expected.columns) == rows(expected, expected.columns)


def test_redelivered_micro_batch_is_not_applied_twice(spark, sf0001):
    feed = read_source(spark, sf0001, "customer_feed")
    store = tempfile.mkdtemp(prefix="store-")
    first_days = days_of(feed)[:5]
    batch = feed.where(F.to_date("extracted_at").isin(first_days))
    apply = _apply_micro_batch(store)
    apply(batch, 0)
    once = rows(latest_version(spark, store), ["customer_sk", "customer_unique_id", "effective_date"])
    apply(batch, 0)
    assert rows(latest_version(spark, store), ["customer_sk", "customer_unique_id", "effective_date"]) == once


def test_order_status_stream_equals_latest_rows(spark, sf0001):
    feed = read_source(spark, sf0001, "order_feed")
    days = days_of(feed)
    base = tempfile.mkdtemp(prefix="orders-")
    src = f"{base}/feed"
    write_days(feed, src, days[: len(days) // 3])
    run_order_status_stream(spark, src, f"{base}/changes", f"{base}/ckpt", files_per_trigger=50)
    write_days(feed, src, days[len(days) // 3 :])
    got = run_order_status_stream(spark, src, f"{base}/changes", f"{base}/ckpt", files_per_trigger=50)
    expected = staged_orders(feed).select("order_id", "order_status", "extracted_at")
    assert rows(got, expected.columns) == rows(expected, expected.columns)


def test_a_day_in_several_files_is_one_batch(spark, sf0001):
    feed = read_source(spark, sf0001, "customer_feed")
    feed = feed.where(F.to_date("extracted_at").isin(days_of(feed)[:6])).persist()
    store = tempfile.mkdtemp(prefix="split-")
    apply = _apply_micro_batch(store)
    for epoch, day in enumerate(days_of(feed)):
        part = feed.where(F.to_date("extracted_at") == F.lit(day))
        odd = F.pmod(F.xxhash64("customer_id"), F.lit(2)) == 1
        apply(part.where(odd), 2 * epoch)
        apply(part.where(~odd), 2 * epoch + 1)
    expected = replay_history(feed)
    assert rows(latest_version(spark, store), expected.columns) == rows(expected, expected.columns)


def test_daily_counts_do_not_depend_on_other_rows_or_on_batches(spark):
    # Orders made up for the test: o2 claims a purchase in 2030, o4 arrives ten days late.
    orders = [
        ("o1", "2018-01-01 10:00:00", "2018-01-02"),
        ("o2", "2030-01-01 10:00:00", "2018-01-03"),
        ("o3", "2018-01-03 10:00:00", "2018-01-04"),
        ("o4", "2017-12-26 10:00:00", "2018-01-05"),
        ("o1", "2018-01-01 10:00:00", "2018-01-03"),
        ("o5", "2018-01-05 10:00:00", "2018-01-06"),
    ]
    feed = spark.createDataFrame(orders, "order_id string, order_purchase_timestamp string, day string").select(
        "order_id", "order_purchase_timestamp", F.col("day").cast("timestamp_ntz").alias("extracted_at")
    )
    base = tempfile.mkdtemp(prefix="counts-")
    write_days(feed, f"{base}/feed", days_of(feed))
    for files in (1, 2, 128):
        got = run_daily_order_counts(spark, f"{base}/feed", f"{base}/a{files}", f"{base}/k{files}", files_per_trigger=files)
        assert [(str(day), n) for day, n in rows(got, ["purchase_day", "n_orders"])] == [
            ("2018-01-01", 1),
            ("2018-01-03", 1),
            ("2018-01-05", 1),
        ]


def test_daily_counts_equal_the_feed_within_the_limit(spark, sf0001):
    feed = read_source(spark, sf0001, "order_feed")
    base = tempfile.mkdtemp(prefix="counts-")
    write_days(feed, f"{base}/feed", days_of(feed))
    got = run_daily_order_counts(spark, f"{base}/feed", f"{base}/a", f"{base}/k", files_per_trigger=100)
    first: dict = {}
    for order, seen, bought in feed.select("order_id", "extracted_at", parse_timestamp("order_purchase_timestamp")).collect():
        if bought is not None and timedelta(0) <= seen - bought <= timedelta(days=3):
            first[order] = min(first.get(order, (seen, bought.date())), (seen, bought.date()))
    assert {day: n for day, n in rows(got, ["purchase_day", "n_orders"])} == Counter(day for _, day in first.values())
    assert first
