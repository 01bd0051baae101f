"""Reports over the address history, the star schema's row counts, profiles and quarantined rows."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from starloom.plans import customers, facts, staging
from starloom.sources.tables import read_source


def histories(spark, source):
    """Each person's versions in time order, from the replayed dimension."""
    people = defaultdict(list)
    dim = customers.replay_history(read_source(spark, source, "customer_feed"))
    for row in sorted(dim.collect(), key=lambda r: (r.customer_unique_id, r.effective_date, r.customer_sk)):
        people[row.customer_unique_id].append(row)
    return people


def test_history_reports_list_the_right_persons_in_order(spark, odd):
    people = histories(spark, odd)
    moved = [
        (r.customer_unique_id, r.customer_city, r.is_current, r.effective_date)
        for rows in people.values()
        if len({r.customer_city for r in rows} - {None}) > 1
        for r in rows
    ]
    assert moved and [tuple(r) for r in customers.city_change_history(spark, odd).collect()] == moved
    several = [
        (r.customer_unique_id, r.customer_city, r.effective_date, r.expiry_date, r.is_current)
        for rows in people.values()
        if len(rows) > 1
        for r in rows
    ]
    assert [tuple(r) for r in customers.multi_version_audit(spark, odd).collect()] == several[:12]


def test_star_schema_holds_each_table_once_and_whole(spark, sf0001):
    counts = {r.table_name: r.n_rows for r in facts.star_schema_build(spark, sf0001).collect()}
    keys = {
        "dim_products": ("product_catalog", "product_id"),
        "dim_sellers": ("seller_registry", "seller_id"),
    }
    for table, (source, key) in keys.items():
        assert counts[table] == read_source(spark, sf0001, source).select(key).distinct().count()
    assert counts["dim_date"] == 1461
    assert counts["dim_customers"] == sum(map(len, histories(spark, sf0001).values()))
    assert counts["fact_fulfillment"] == facts.fulfillment_fact_build(spark, sf0001).count()
    assert counts["fact_sales"] == facts.sales_fact_build(spark, sf0001).count()
    assert len(counts) == 7


def test_malformed_feed_rows_are_kept_whole(spark, odd):
    feed = read_source(spark, odd, "order_feed")
    held = staging.malformed_rows(feed)
    assert held.count() > 0
    assert held.drop("malformed_columns").exceptAll(feed.distinct()).count() == 0
    mended = held.withColumn("order_purchase_timestamp", F.lit("2018-01-01 00:00:00"))
    still = staging.malformed_rows(mended.drop("malformed_columns"))
    assert still.where(F.array_contains("malformed_columns", "order_purchase_timestamp")).count() == 0
