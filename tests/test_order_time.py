"""The address history by order time equals a plain loop, and late extracts do not change it."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starloom.plans.order_time import customer_history_by_order_time, history_by_order_time
from starloom.sources.tables import read_source

ADDRESS = ["customer_zip_code_prefix", "customer_city", "customer_state"]
FEED = "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string, extracted_at timestamp_ntz"
ORDERS = "order_id string, customer_id string, order_purchase_timestamp string, extracted_at timestamp_ntz"


def instant(text):
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text or ""):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def by_hand(feed, orders):
    newest = {}
    for o in orders:
        if o.order_id not in newest or o.extracted_at > newest[o.order_id].extracted_at:
            newest[o.order_id] = o
    purchase, first = {}, {}
    for o in newest.values():
        t = instant(o.order_purchase_timestamp)
        if t is not None:
            purchase[o.customer_id] = min(t, purchase.get(o.customer_id, t))
    for r in feed:
        first[r.customer_id] = min(r.extracted_at, first.get(r.customer_id, r.extracted_at))
    seen = defaultdict(dict)
    for r in set(feed):
        t = r.extracted_at
        if t == first[r.customer_id]:
            t = min(t, purchase.get(r.customer_id, t))
        held = seen[r.customer_unique_id].get(t)
        if held is None or r.customer_id < held.customer_id:
            seen[r.customer_unique_id][t] = r
    versions = []
    for person, rows in seen.items():
        opened = None
        for t in sorted(rows):
            row = rows[t]
            if opened is not None and not any(
                None not in (opened[1][c], row[c]) and opened[1][c] != row[c] for c in ("customer_city", "customer_state")
            ):
                continue
            if opened is not None:
                versions.append((*opened, t))
            opened = (t, row)
        versions.append((*opened, None))
    versions.sort(key=lambda v: (v[0], v[1].customer_unique_id))
    return [
        (i, r.customer_id, r.customer_unique_id, *[r[c] for c in ADDRESS], start, end, end is None)
        for i, (start, r, end) in enumerate(versions, 1)
    ]


def rows_of(dim):
    return [tuple(r) for r in dim.orderBy("customer_sk").collect()]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_equals_a_plain_loop(spark, data_dir, dataset):
    source = os.path.join(data_dir, dataset)
    feed = read_source(spark, source, "customer_feed").select(*[c.split()[0] for c in FEED.split(", ")]).collect()
    orders = read_source(spark, source, "order_feed").select(*[c.split()[0] for c in ORDERS.split(", ")]).collect()
    assert rows_of(customer_history_by_order_time(spark, source)) == by_hand(feed, orders)


def test_a_late_first_extract_gives_the_history_of_a_punctual_one(spark):
    day = lambda n: dt.datetime(2018, 1, 1) + dt.timedelta(days=n)
    orders = spark.createDataFrame(
        [("o1", "a", "2018-01-02 08:00:00", day(2)), ("o2", "b", "2018-01-11 08:00:00", day(11)), ("o3", "c", "2018-01-21 08:00:00", day(21)), ("o4", "d", "soon", day(30))],
        ORDERS,
    )
    feed = spark.createDataFrame(
        [
            ("a", "p", "1", "lima", "X", day(2)),
            ("b", "p", "2", "oslo", "X", day(11)),
            ("c", "p", "3", None, "X", day(21)),
            ("c", "p", "3", None, "X", day(21)),
            ("d", "p", "4", "lima", "X", day(30)),
        ],
        FEED,
    )
    punctual = rows_of(history_by_order_time(feed, orders))
    delayed = feed.withColumn("extracted_at", F.when(F.col("customer_id") == "b", F.lit(day(25))).otherwise(F.col("extracted_at")))
    assert rows_of(history_by_order_time(delayed, orders)) == punctual
    assert [(r[1], r[6]) for r in punctual] == [("a", dt.datetime(2018, 1, 2, 8)), ("b", dt.datetime(2018, 1, 11, 8)), ("d", day(30))]


def test_empty_feeds_give_an_empty_history(spark):
    assert rows_of(history_by_order_time(spark.createDataFrame([], FEED), spark.createDataFrame([], ORDERS))) == []
