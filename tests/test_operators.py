"""Generic operators on small hand-built rows, checked against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from starloom.functions.text import decimal_text, normal_city, null_tokens_to_null, score_1_to_5, zip5
from starloom.functions.timestamps import hours_between, is_malformed_timestamp, parse_timestamp, whole_days_between
from starloom.operators.audits import (
    conflict_count,
    foreign_key_violations,
    orphan_audit,
    primary_key_violations,
    scd2_integrity,
)
from starloom.operators.calendar import date_dimension
from starloom.operators.dedupe import first_per_key, latest_per_key
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.scd1 import scd1_upsert
from starloom.plans.customers import unify_city


def test_timestamp_text_is_parsed_strictly(spark):
    texts = [
        "2017-02-28 10:00:00",
        "2016-02-29 23:59:59",
        "2017-02-30 10:00:00",
        "0000-00-00 00:00:00",
        "",
        "NaT",
        "11/05/2018 11:18",
        "2017-1-01 10:00:00",
        "2017-01-01 10:00:00 ",
        "2017-01-01 24:00:00",
        None,
    ]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", parse_timestamp("t").alias("ts"), is_malformed_timestamp("t").alias("bad")
    ).collect()
    parsed = {r.t: r.ts for r in rows}
    assert parsed["2017-02-28 10:00:00"] == dt.datetime(2017, 2, 28, 10)
    assert parsed["2016-02-29 23:59:59"] == dt.datetime(2016, 2, 29, 23, 59, 59)
    assert all(parsed[t] is None for t in texts[2:])
    assert [r.bad for r in rows] == [False, False] + [True] * 8 + [False]


@pytest.mark.parametrize(
    "start,end,days",
    [
        ("2018-01-01 23:00:00", "2018-01-03 01:00:00", 1),
        ("2018-01-03 01:00:00", "2018-01-01 13:00:00", -1),
        ("2018-01-02 01:00:00", "2018-01-01 23:00:00", 0),
        ("2018-01-01 00:00:00", "2018-03-15 00:00:00", 73),
    ],
)
def test_whole_days_truncate_toward_zero(spark, start, end, days):
    row = spark.createDataFrame([(start, end)], "a string, b string").select(
        whole_days_between(parse_timestamp("a"), parse_timestamp("b")).alias("d"),
        hours_between(parse_timestamp("a"), parse_timestamp("b")).alias("h"),
    ).first()
    assert row.d == days
    expected_h = (dt.datetime.fromisoformat(end) - dt.datetime.fromisoformat(start)).total_seconds() / 3600
    assert math.isclose(row.h, expected_h)


def test_text_helpers(spark):
    df = spark.createDataFrame(
        [("12,90", "1", "1234", "NA"), ("7.5", "cinco", "01310", "x"), (None, "6", "123", "")],
        "p string, s string, z string, t string",
    )
    rows = df.select(
        decimal_text("p").cast("double").alias("p"),
        score_1_to_5("s").alias("s"),
        zip5("z").alias("z"),
        null_tokens_to_null("t").alias("t"),
    ).collect()
    assert [r.p for r in rows] == [12.9, 7.5, None]
    assert [r.s for r in rows] == [1, None, None]
    assert [r.z for r in rows] == ["01234", "01310", "123"]
    assert [r.t for r in rows] == [None, "x", None]


def test_city_normal_form(spark):
    # Made-up spellings of one place name.
    df = spark.createDataFrame([(" São  Paulo ",), ("sao paulo",), ("SÃO PAULO",), (None,)], "c string")
    got = [r.n for r in df.select(normal_city("c").alias("n")).collect()]
    assert got == ["sao paulo", "sao paulo", "sao paulo", None]


def test_calendar_has_every_day_and_iso_weekends(spark):
    cal = date_dimension(spark, "2016-01-01", "2019-12-31")
    assert cal.count() == 1461
    assert cal.where("is_weekend").count() == 418
    first = cal.orderBy("date_actual").first()
    assert tuple(first) == (dt.date(2016, 1, 1), "Friday", "January", 2016, 1, False)


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_surrogate_keys_do_not_depend_on_partitioning(spark, parts):
    random.seed(parts)
    keys = [f"k{random.randint(0, 10_000):05d}" for _ in range(500)]
    keys = sorted(set(keys))
    df = spark.createDataFrame([(k,) for k in reversed(keys)], "k string").repartition(parts)
    got = assign_surrogate_keys(df, "sk", order_by=["k"], start=100, num_partitions=parts)
    assert sorted((r.k, r.sk) for r in got.collect()) == [(k, 101 + i) for i, k in enumerate(keys)]


def test_unordered_keys_are_unique_and_gap_free(spark):
    df = spark.range(0, 1000, 1, 7).withColumnRenamed("id", "v")
    keys = sorted(r.sk for r in assign_surrogate_keys(df, "sk").collect())
    assert keys == list(range(1, 1001))


def test_newest_and_first_row_per_key(spark):
    t = dt.datetime
    df = spark.createDataFrame(
        [("a", 1, t(2018, 1, 1)), ("a", 2, t(2018, 1, 3)), ("a", 2, t(2018, 1, 3)), ("b", 3, None), ("b", 4, t(2017, 1, 1))],
        "k string, v int, extracted_at timestamp_ntz",
    )
    assert sorted((r.k, r.v) for r in latest_per_key(df, ["k"]).collect()) == [("a", 2), ("b", 4)]
    assert sorted((r.k, r.v) for r in first_per_key(df, ["k"], ["extracted_at"]).collect()) == [("a", 1), ("b", 3)]


def test_key_audits_find_injected_faults(spark):
    dim = spark.createDataFrame([(1,), (2,), (2,), (None,)], "sk long")
    pk = {(r.key_value, r.n_rows) for r in primary_key_violations(dim, "d", "sk").collect()}
    assert pk == {("2", 2), (None, 1)}
    fact = spark.createDataFrame([("o1", 1), ("o2", 9), ("o3", None), ("o4", 9)], "order_id string, sk long")
    fk = [(r.key_value, r.n_rows) for r in foreign_key_violations(fact, "sk", dim, "sk", "f.sk").collect()]
    assert fk == [("9", 2)]


@pytest.mark.parametrize(
    "rows,expected",
    [
        ([("o1", 1), ("o2", 2)], (2, 2, 0)),
        ([("o1", 1), ("o2", 9), ("o3", None)], (3, 1, 2)),
        ([(None, 1)], (0, 1, 0)),
        ([], (0, 0, None)),
    ],
)
def test_orphan_audit_counts(spark, rows, expected):
    dim = spark.createDataFrame([(1,), (2,)], "customer_sk long")
    fact = spark.createDataFrame(rows, "order_id string, customer_sk long")
    assert tuple(orphan_audit(fact, dim, "customer_sk").first()) == expected


def test_history_audit_flags_each_fault(spark):
    t = dt.datetime
    rows = [
        (1, "ok", t(2018, 1, 1), t(2018, 2, 1), False),
        (2, "ok", t(2018, 2, 1), None, True),
        (3, "two_current", t(2018, 1, 1), None, True),
        (4, "two_current", t(2018, 2, 1), None, True),
        (5, "flag", t(2018, 1, 1), t(2018, 2, 1), True),
        (6, "gap", t(2018, 1, 1), t(2018, 2, 1), False),
        (7, "gap", t(2018, 3, 1), None, True),
        (8, "period", t(2018, 1, 1), t(2018, 1, 1), False),
        (9, "period", t(2018, 1, 1), None, True),
    ]
    dim = spark.createDataFrame(
        rows, "customer_sk long, customer_unique_id string, effective_date timestamp_ntz, expiry_date timestamp_ntz, is_current boolean"
    )
    got = {(r.customer_unique_id, r.check) for r in scd2_integrity(dim, "customer_unique_id").collect()}
    assert ("ok", "current_count") not in got and not any(k == "ok" for k, _ in got)
    assert ("two_current", "current_count") in got
    assert ("flag", "flag_mismatch") in got and ("flag", "current_count") not in got
    assert ("gap", "overlap_or_gap") in got
    assert ("period", "bad_period") in got


def test_unify_city_rules(spark):
    t = dt.datetime(2018, 1, 1)
    rows = [
        ("c1", "k1", "z", "b", "X", t),
        ("c2", "k1", "z", "a", "X", t),
        ("c3", "k1", "z", None, "X", t),
        ("c4", "k2", "z", "a", "X", t),
        ("c5", "k2", "z", None, "X", t),
        ("c6", "k3", "z", "b", "X", t),
        ("c7", "k3", "z", "a", "Y", t),
        ("c8", None, "z", "b", "X", t),
        ("c9", None, "z", "a", "X", t),
    ]
    df = spark.createDataFrame(
        rows,
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string, extracted_at timestamp",
    )
    out = {r.customer_id: (r.customer_city, r.customer_state) for r in unify_city(df).collect()}
    assert out["c1"] == out["c2"] == out["c3"] == ("a", "X")
    assert out["c5"] == (None, "X")
    assert out["c6"] == ("a", "X") and out["c7"] == ("a", "Y")
    assert out["c8"] == ("b", "X")
    assert conflict_count(unify_city(df), "customer_unique_id", "customer_city").first()[0] == 0


def test_type1_upsert_keeps_keys_and_adds_new(spark):
    t = dt.datetime
    dim = spark.createDataFrame([(1, "p1", "old"), (2, "p2", "keep")], "sk long, id string, cat string")
    staged = spark.createDataFrame(
        [("p1", "new", t(2018, 1, 2)), ("p1", "older", t(2018, 1, 1)), ("p0", "fresh", t(2018, 1, 1))],
        "id string, cat string, extracted_at timestamp_ntz",
    )
    got = scd1_upsert(dim, staged, "id", "sk", {"cat": F.col("cat")})
    assert sorted(tuple(r) for r in got.collect()) == [(1, "p1", "new"), (2, "p2", "keep"), (3, "p0", "fresh")]
    again = scd1_upsert(got, staged, "id", "sk", {"cat": F.col("cat")})
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in got.collect())


def test_star_schema_is_created_once_and_reset_only_on_request(spark):
    import tempfile

    from starloom.plans.schema import STAR_SCHEMA, init_star_schema

    folder = tempfile.mkdtemp(prefix="star-")
    assert sorted(init_star_schema(spark, folder)) == sorted(STAR_SCHEMA)
    spark.createDataFrame([(1,)], "date_actual int").write.mode("append").parquet(f"{folder}/marker")
    assert init_star_schema(spark, folder) == []
    assert sorted(init_star_schema(spark, folder, reset=True)) == sorted(STAR_SCHEMA)
    for name, schema in STAR_SCHEMA.items():
        table = spark.read.parquet(f"{folder}/{name}")
        assert table.count() == 0 and [f.name for f in table.schema] == [f.name for f in schema]
