"""Type 2 customer dimension: edge cases, whole-table replay, laws."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starloom.operators.scd2 import empty_dimension, scd2_fold, scd2_merge, scd2_replay
from starloom.plans.customers import CUSTOMER_DIM, replay_history, with_daily_batches
from tests import scd2_by_hand as ref

T1 = dt.datetime(2018, 1, 1)
T2 = dt.datetime(2018, 6, 1)
FEED_SCHEMA = (
    "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
    "customer_city string, customer_state string, extracted_at timestamp_ntz"
)
COLS = CUSTOMER_DIM.columns


def feed(spark, rows):
    ts = dt.datetime(2017, 12, 1, 3, 0)
    return spark.createDataFrame([(*r, ts) for r in rows], FEED_SCHEMA)


def as_rows(df):
    return sorted(tuple(r) for r in df.select(*COLS).collect())


def dim_rows(df):
    return sorted(df.select(*COLS).collect(), key=lambda r: r["customer_sk"])


def load_then_merge(spark, first, second, **opts):
    dim = scd2_merge(empty_dimension(spark, CUSTOMER_DIM), feed(spark, first), CUSTOMER_DIM, T1)
    return dim_rows(scd2_merge(dim, feed(spark, second), CUSTOMER_DIM, T2, **opts))


def test_unchanged_and_zip_only_change_nothing(spark):
    rows = load_then_merge(spark, [("c1", "k", "01000", "A", "X")], [("c2", "k", "02000", "A", "X")])
    assert len(rows) == 1
    assert rows[0]["customer_zip_code_prefix"] == "01000" and rows[0]["is_current"]


def test_city_move_closes_and_opens_at_batch_time(spark):
    rows = load_then_merge(spark, [("c1", "k", "01000", "A", "X")], [("c2", "k", "01000", "B", "X")])
    assert [(r["customer_city"], r["is_current"], r["expiry_date"]) for r in rows] == [
        ("A", False, T2),
        ("B", True, None),
    ]
    assert rows[1]["effective_date"] == T2 and rows[1]["customer_sk"] == 2


def test_null_is_no_change_unless_null_safe(spark):
    first = [("c1", "k", "01000", "A", "X"), ("c3", "m", "01000", None, "X")]
    second = [("c2", "k", "01000", None, "X"), ("c4", "m", "01000", "A", "X")]
    assert len(load_then_merge(spark, first, second)) == 2
    strict = load_then_merge(spark, first, second, null_safe=True, dedupe_first=True)
    assert len(strict) == 4


def test_null_with_real_change_expires(spark):
    rows = load_then_merge(spark, [("c1", "k", "01000", "A", "X")], [("c2", "k", "01000", None, "Y")])
    assert [(r["customer_city"], r["customer_state"], r["is_current"]) for r in rows] == [
        ("A", "X", False),
        (None, "Y", True),
    ]


def test_conflicting_rows_reopen_same_address_every_run(spark):
    first = [("c1", "k", "01000", "A", "X")]
    conflict = [("c1", "k", "01000", "A", "X"), ("c2", "k", "01000", "B", "X")]
    rows = load_then_merge(spark, first, conflict)
    assert [(r["customer_city"], r["is_current"]) for r in rows] == [("A", False), ("A", True)]
    strict = load_then_merge(spark, first, conflict, null_safe=True, dedupe_first=True)
    assert len(strict) == 1


def test_null_safe_compares_every_staged_row(spark):
    first = [("c1", "k", "01000", "A", "X")]
    for other in ("B", None):
        conflict = [("c1", "k", "01000", "A", "X"), ("c2", "k", "01000", other, "X")]
        rows = load_then_merge(spark, first, conflict, null_safe=True)
        assert [(r["customer_city"], r["is_current"]) for r in rows] == [("A", False), ("A", True)]
    assert len(load_then_merge(spark, first, first, null_safe=True)) == 1


def test_absent_key_stays_current_and_new_key_opens(spark):
    rows = load_then_merge(spark, [("c1", "k", "01000", "A", "X")], [("c9", "n", "09000", "Q", "Z")])
    assert [(r["customer_unique_id"], r["is_current"]) for r in rows] == [("k", True), ("n", True)]


def test_null_key_adds_a_row_per_run(spark):
    rows = load_then_merge(
        spark, [("c1", None, "01000", "A", "X")], [("c2", None, "01000", "A", "X"), ("c3", None, "01000", "B", "X")]
    )
    assert len(rows) == 2 and all(r["is_current"] for r in rows)


def test_stale_batch_is_rejected(spark):
    dim = scd2_merge(empty_dimension(spark, CUSTOMER_DIM), feed(spark, [("c1", "k", "1", "A", "X")]), CUSTOMER_DIM, T2)
    with pytest.raises(ValueError):
        scd2_merge(dim, feed(spark, [("c1", "k", "1", "B", "X")]), CUSTOMER_DIM, T1)


def _by_hand_rows(pdf, **opts):
    records = pdf.astype(object).where(pdf.notna(), None).to_dict("records")
    for r in records:
        r["extracted_at"] = r["extracted_at"].to_pydatetime()
    dim = ref.replay(
        records,
        lambda r: dt.datetime.combine(r["extracted_at"].date(), dt.time()),
        **opts,
    )
    return sorted(tuple(d[c] for c in COLS) for d in dim)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_replay_equals_batch_by_batch_statement(spark, data_dir, dataset):
    raw = spark.read.parquet(os.path.join(data_dir, dataset, "customer_feed.parquet"))
    got = as_rows(replay_history(raw))
    assert got == _by_hand_rows(raw.toPandas())


@pytest.mark.parametrize("dedupe_first", [False, True])
def test_strict_replay_equals_batch_by_batch_statement(spark, sf0001, dedupe_first):
    raw = spark.read.parquet(os.path.join(sf0001, "customer_feed.parquet"))
    staged = with_daily_batches(raw)
    got = as_rows(
        scd2_replay(empty_dimension(spark, CUSTOMER_DIM), staged, CUSTOMER_DIM, null_safe=True, dedupe_first=dedupe_first)
    )
    assert got == _by_hand_rows(raw.toPandas(), null_safe=True, dedupe_first=dedupe_first)


def test_replay_equals_fold_of_merges(spark, sf0001):
    raw = spark.read.parquet(os.path.join(sf0001, "customer_feed.parquet"))
    days = [r[0] for r in raw.select(F.to_date("extracted_at")).distinct().orderBy(1).limit(6).collect()]
    few = with_daily_batches(raw.where(F.to_date("extracted_at").isin(days)))
    empty = empty_dimension(spark, CUSTOMER_DIM)
    assert as_rows(scd2_replay(empty, few, CUSTOMER_DIM)) == as_rows(scd2_fold(empty, few, CUSTOMER_DIM))


def test_replay_continues_an_existing_dimension(spark, sf0001):
    raw = spark.read.parquet(os.path.join(sf0001, "customer_feed.parquet"))
    cut = F.col("extracted_at") < F.lit(dt.datetime(2017, 9, 1))
    first = replay_history(raw.where(cut))
    assert as_rows(replay_history(raw.where(~cut), first)) == as_rows(replay_history(raw))


def test_replayed_history_has_sound_periods(spark, odd):
    from starloom.operators.audits import scd2_integrity

    raw = spark.read.parquet(os.path.join(odd, "customer_feed.parquet"))
    assert scd2_integrity(replay_history(raw), "customer_unique_id").count() == 0


def test_strict_merge_twice_changes_nothing(spark, sf0001):
    raw = spark.read.parquet(os.path.join(sf0001, "customer_feed.parquet"))
    from starloom.plans.customers import merge_snapshot, previous_dimension

    once = merge_snapshot(previous_dimension(raw), raw, dt.datetime(2019, 4, 1), strict=True)
    twice = merge_snapshot(once, raw, dt.datetime(2019, 5, 1), strict=True)
    assert as_rows(twice) == as_rows(once)
