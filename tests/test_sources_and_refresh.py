"""CSV extracts, manifests, range-split extracts, staging and the restartable refresh."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starloom.plans import customers, facts
from starloom.plans.refresh import (
    RefreshCheckFailed,
    bootstrap_warehouse,
    key_violations,
    new_warehouse,
    published_dimension,
    published_run,
    StaleRun,
    refresh,
)
from starloom.functions.text import NULL_TOKENS
from starloom.sources.csv import ingest_manifest, scan_text_csv
from starloom.sources.database import HEX_BOUNDARIES, extract_in_ranges, range_predicates
from starloom.sources.tables import read_if_exists, read_source

# A made-up review extract with awkward but legal CSV: a quoted comma, a
# doubled quote, a quoted line break, a blank line, a short record, NA
# tokens, a leading zero, accents and an emoji.
RAW_CSV = (
    'review_id,order_id,review_score,review_comment_message\r\n'
    'r1,o1,5,"fast, well packed"\r\n'
    'r2,o2,NA,"she said ""great"""\r\n'
    'r3,o3,,"line one\nline two"\r\n'
    '\r\n'
    'r4,o4,01310,entregue rápido 🚚\r\n'
    'r5,o5\r\n'
    'r6,o6,null,#N/A\r\n'
)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="starloom-test-")


def test_csv_text_scan_keeps_quoting_and_tokens(spark, scratch):
    path = os.path.join(scratch, "reviews.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(RAW_CSV)
    df = scan_text_csv(spark, path)
    assert df.columns == ["review_id", "order_id", "review_score", "review_comment_message"]
    assert all(t.simpleString() == "string" for t in [f.dataType for f in df.schema.fields])
    rows = {r.review_id: r for r in df.collect()}
    assert len(rows) == 6
    assert rows["r1"].review_comment_message == "fast, well packed"
    assert rows["r2"].review_score is None and rows["r2"].review_comment_message == 'she said "great"'
    assert rows["r3"].review_score is None and rows["r3"].review_comment_message == "line one\nline two"
    assert rows["r4"].review_score == "01310" and rows["r4"].review_comment_message == "entregue rápido 🚚"
    assert rows["r5"].review_score is None and rows["r5"].review_comment_message is None
    assert rows["r6"].review_score is None and rows["r6"].review_comment_message is None


def test_csv_round_trip_of_a_whole_table(spark, odd, scratch):
    reviews = read_source(spark, odd, "order_reviews")
    out = os.path.join(scratch, "order_reviews.csv")
    reviews.coalesce(1).write.csv(
        out, header=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    back = scan_text_csv(spark, out)
    expected = reviews.select(*[F.when(~F.col(c).isin(NULL_TOKENS), F.col(c)).alias(c) for c in reviews.columns])
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_manifest_reports_and_keeps_old_table_for_missing_file(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.csv"), "w") as f:
        f.write("x,y\n1,2\n3,\n")
    target = os.path.join(scratch, "tables")
    spark.createDataFrame([("old",)], "v string").write.parquet(os.path.join(target, "gone"))
    report = ingest_manifest(spark, src, {"a.csv": "a", "gone.csv": "gone"}, target)
    assert sorted(tuple(r) for r in report.collect()) == [("a", "loaded", 2), ("gone", "missing", None)]
    assert spark.read.parquet(os.path.join(target, "gone")).first().v == "old"
    again = ingest_manifest(spark, src, {"a.csv": "a", "gone.csv": "gone"}, target)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in report.collect())


def test_range_predicates_cover_every_row_once(spark, odd):
    catalog = read_source(spark, odd, "product_catalog")
    with_null = catalog.unionByName(catalog.limit(3).withColumn("product_id", F.lit(None).cast("string")))
    parts = extract_in_ranges(lambda p: with_null.where(F.expr(p)), range_predicates("product_id", HEX_BOUNDARIES))
    assert parts.count() == with_null.count()
    assert parts.exceptAll(with_null).count() == 0 and with_null.exceptAll(parts).count() == 0


def test_refresh_publishes_merge_and_fact(spark, sf0001):
    warehouse = new_warehouse(spark, sf0001)
    fact = refresh(spark, sf0001, warehouse, customers.INITIAL_LOAD_TS)
    dim = published_dimension(spark, warehouse)
    merged = customers.customer_scd2_merge(spark, sf0001)
    cols = merged.columns
    assert sorted(map(tuple, dim.select(cols).collect())) == sorted(map(tuple, merged.collect()))
    rebuilt = facts.fulfillment_fact_build(spark, sf0001)
    assert fact.count() == rebuilt.count()
    assert key_violations(dim, fact).count() == 0
    current = dim.where("is_current").select("customer_sk")
    assert fact.join(current, "customer_sk", "left_anti").count() == 0


@pytest.mark.parametrize("stop_after", ["stage", "dimension", "fact"])
def test_restart_finishes_without_duplicates(spark, sf0001, stop_after):
    straight = new_warehouse(spark, sf0001)
    expected = refresh(spark, sf0001, straight, customers.INITIAL_LOAD_TS).drop("fulfillment_pk")
    warehouse = new_warehouse(spark, sf0001)
    before = published_run(spark, warehouse)
    assert refresh(spark, sf0001, warehouse, customers.INITIAL_LOAD_TS, until=stop_after) is None
    assert published_run(spark, warehouse).run_id == before.run_id
    got = refresh(spark, sf0001, warehouse, customers.INITIAL_LOAD_TS).drop("fulfillment_pk")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    dims = [published_dimension(spark, w) for w in (warehouse, straight)]
    assert sorted(map(tuple, dims[0].collect())) == sorted(map(tuple, dims[1].collect()))
    seq = published_run(spark, warehouse).published_seq
    refresh(spark, sf0001, warehouse, customers.INITIAL_LOAD_TS)
    assert published_run(spark, warehouse).published_seq == seq


def test_refresh_refuses_overlapping_folders(spark, sf0001):
    with pytest.raises(ValueError):
        refresh(spark, sf0001, sf0001 + "/warehouse", customers.INITIAL_LOAD_TS)


def test_failed_key_check_publishes_nothing(spark, sf0001, scratch):
    feed = read_source(spark, sf0001, "customer_feed")
    broken = customers.previous_dimension(feed)
    broken = broken.unionByName(broken.limit(1))
    warehouse = os.path.join(scratch, "wh")
    bootstrap_warehouse(spark, warehouse, broken, customers.HISTORY_CUTOFF_TS)
    before = published_run(spark, warehouse)
    with pytest.raises(RefreshCheckFailed):
        refresh(spark, sf0001, warehouse, customers.INITIAL_LOAD_TS)
    assert published_run(spark, warehouse).run_id == before.run_id


def test_stale_refresh_is_rejected(spark, sf0001):
    warehouse = new_warehouse(spark, sf0001)
    with pytest.raises(ValueError):
        refresh(spark, sf0001, warehouse, dt.datetime(2017, 1, 1))


def test_restarting_an_older_run_keeps_what_followed(spark, sf0001):
    warehouse = new_warehouse(spark, sf0001)
    later = customers.INITIAL_LOAD_TS + dt.timedelta(days=30)
    refresh(spark, sf0001, warehouse, customers.INITIAL_LOAD_TS)
    refresh(spark, sf0001, warehouse, later)
    newest = published_run(spark, warehouse)
    fact = refresh(spark, sf0001, warehouse, customers.INITIAL_LOAD_TS)
    assert published_run(spark, warehouse) == newest
    assert fact.count() == spark.read.parquet(newest.fact_path).count()


def test_unreadable_table_is_not_a_missing_one(spark, scratch):
    assert read_if_exists(spark, os.path.join(scratch, "nothing")) is None
    broken = os.path.join(scratch, "broken")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "w") as file:
        file.write("no table")
    with pytest.raises(Exception, match=".+"):
        read_if_exists(spark, broken)


def test_a_half_done_run_never_replaces_a_later_one(spark, sf0001):
    warehouse = new_warehouse(spark, sf0001)
    later = customers.INITIAL_LOAD_TS + dt.timedelta(days=1)
    refresh(spark, sf0001, warehouse, customers.INITIAL_LOAD_TS, until="dimension")
    refresh(spark, sf0001, warehouse, later)
    before = published_run(spark, warehouse)
    with pytest.raises(StaleRun):
        refresh(spark, sf0001, warehouse, customers.INITIAL_LOAD_TS)
    assert published_run(spark, warehouse) == before
