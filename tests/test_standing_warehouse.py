"""Loads into standing tables, and faulty extracts taken back out of the history."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.plans import customers, facts, standing, withdrawal
from starloom.plans.schema import STAR_SCHEMA
from starloom.session import scratch_path
from starloom.sources.tables import read_source, write_table


def rows_of(df) -> list:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def loaded(spark, sf0001):
    """A warehouse after two loads of the same extracts, with its tables' rows after each."""
    folder = scratch_path(spark, "standing")
    warehouse = standing.Warehouse(spark, f"test_{folder.rsplit('-', 1)[-1]}", folder)
    warehouse.create(sf0001)
    states, reports = [], []
    for day in (1, 2):
        reports.append({row.table_name: (row.n_rows, row.n_new) for row in standing.load(warehouse, dt.datetime(2019, 4, day)).collect()})
        states.append({table: rows_of(warehouse.read("warehouse", table)) for table in STAR_SCHEMA})
    return warehouse, states, reports


def test_the_same_extracts_again_change_no_table(loaded):
    _, (first, second), reports = loaded
    assert first == second and all(first.values())
    assert reports[1] == {table: (len(rows), 0) for table, rows in first.items()}


def test_standing_tables_are_typed_and_linked(spark, sf0001, loaded):
    warehouse, (tables, _), _ = loaded
    for table, schema in STAR_SCHEMA.items():
        stored = warehouse.read("warehouse", table).schema
        assert [(x.name, x.dataType) for x in stored] == [(x.name, x.dataType) for x in schema]
    fact = warehouse.read("warehouse", "fact_fulfillment")
    rebuilt = facts.fulfillment_fact_build(spark, sf0001)
    measures = [name for name in fact.columns if name not in ("fulfillment_pk", "customer_sk")]
    assert rows_of(fact.select(measures)) == rows_of(rebuilt.select(measures))
    assert fact.join(warehouse.read("warehouse", "dim_customers").where("is_current"), "customer_sk").count() == fact.count()


def test_creating_again_drops_nothing_and_readers_keep_their_rows(sf0001, loaded):
    warehouse, (tables, _), _ = loaded
    warehouse.create(sf0001)
    reader = warehouse.read("warehouse", "dim_sellers")
    warehouse.replace("warehouse", "dim_sellers", reader.limit(1))
    assert len(tables["dim_sellers"]) > 1 and rows_of(reader) == tables["dim_sellers"]
    assert warehouse.read("warehouse", "dim_sellers").count() == 1
    warehouse.replace("warehouse", "dim_sellers", reader)


def test_order_lines_move_once_to_meet_their_order(spark, sf0001, loaded, capsys):
    warehouse, _, _ = loaded
    sources = [read_source(spark, sf0001, name) for name in ("order_lines", "order_feed", "customer_feed")]
    dims = [warehouse.read("warehouse", name) for name in ("dim_customers", "dim_products", "dim_sellers")]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = facts.sales_rows(sources[0].unionByName(sources[0]), *sources[1:], *dims)
        rows.explain()
        plan = capsys.readouterr().out
        assert rows.count() == facts.sales_rows(*sources, *dims).count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "hashpartitioning(order_id" in plan
    assert not [line for line in plan.splitlines() if "hashpartitioning(" in line and "order_item_id" in line.split("hashpartitioning(")[1].split(")")[0]]


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def withdrawn(request, spark):
    """(feed, faulty rows, history before, corrected history, withdrawn keys)"""
    source = request.getfixturevalue(request.param)
    feed = read_source(spark, source, "customer_feed")
    faulty = F.to_date("extracted_at").between("2018-03-01", "2018-03-31")
    before = customers.history_dimension(spark, source)
    corrected, keys = withdrawal.withdraw_extracts(before, feed, faulty)
    return feed, faulty, before, write_table(corrected, scratch_path(spark, "corrected")), keys


def test_withdrawal_equals_a_history_without_the_extracts(withdrawn):
    feed, faulty, before, corrected, _ = withdrawn
    expected = customers.replay_history(feed.where(~faulty))
    columns = [name for name in corrected.columns if name != "customer_sk"]
    assert not feed.where(faulty).isEmpty()
    assert rows_of(corrected.select(columns)) == rows_of(expected.select(columns))


def test_withdrawal_keeps_keys_and_gives_none_out_twice(withdrawn):
    _, _, before, corrected, withdrawn_keys = withdrawn
    old = {(row.customer_unique_id, row.effective_date): row.customer_sk for row in before.collect()}
    new = {(row.customer_unique_id, row.effective_date): row.customer_sk for row in corrected.collect()}
    assert all(new[version] == key for version, key in old.items() if version in new)
    added = sorted((effective, person) for person, effective in new.keys() - old.keys())
    assert [new[person, effective] for effective, person in added] == list(range(max(old.values()) + 1, max(old.values()) + 1 + len(added)))
    assert {row.customer_sk for row in withdrawn_keys.collect()} == {key for version, key in old.items() if version not in new}


def test_withdrawing_again_changes_nothing(withdrawn):
    feed, faulty, _, corrected, _ = withdrawn
    again, keys = withdrawal.withdraw_extracts(corrected, feed, faulty)
    assert rows_of(again) == rows_of(corrected) and keys.isEmpty()
    untouched, keys = withdrawal.withdraw_extracts(corrected, feed, F.lit(False))
    assert rows_of(untouched) == rows_of(corrected) and keys.isEmpty()
