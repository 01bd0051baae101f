"""Each job equals its SQL statement of the same result, on clean and odd data."""

from __future__ import annotations

import os

import pytest

from starloom.plans import catalog, facts, refresh
from tests.oracle import assert_same_rows, duckdb_result


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (facts.fulfillment_fact_build, facts.FULFILLMENT_FACT_BUILD_SQL),
        (refresh.warehouse_refresh, refresh.WAREHOUSE_REFRESH_SQL),
    ],
    ids=["fulfillment_fact_build", "warehouse_refresh"],
)
def test_delivery_fact_matches_sql_and_is_numbered_without_gaps(spark, data_dir, dataset, job, sql):
    source = os.path.join(data_dir, dataset)
    fact = job(spark, source)
    assert_same_rows(fact.drop("fulfillment_pk"), duckdb_result(source, sql))
    numbers = sorted(r[0] for r in fact.select("fulfillment_pk").collect())
    assert numbers == list(range(1, len(numbers) + 1))
