"""Results do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from starloom.functions.timestamps import hours_between, is_malformed_timestamp, ntz, whole_days_between
from starloom.plans import  models


@pytest.fixture()
def far_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_elapsed_time_crosses_a_clock_change(far_zone):
    # Clocks in Sao Paulo went forward at midnight of 15 October 2017.
    row = far_zone.range(1).select(
        whole_days_between(ntz(dt.datetime(2017, 10, 15, 0, 30)), ntz(dt.datetime(2017, 10, 16, 0, 45))),
        hours_between(ntz(dt.datetime(2017, 10, 14, 23, 0)), ntz(dt.datetime(2017, 10, 15, 2, 30))),
    )
    assert tuple(row.first()) == (1, 3.5)


def test_low_review_probabilities_can_be_collected(spark, data_dir):
    observed = Observation()
    spark.range(3).observe(observed, F.count(F.lit(1)).alias("n")).collect()
    scores = models.low_review_model(spark, os.path.join(data_dir, "sf0.001")).select("p_low").collect()
    assert scores and all(0 < row.p_low < 1 for row in scores)


def test_timestamp_text_ends_with_its_seconds(spark):
    assert spark.range(1).select(is_malformed_timestamp(F.lit("2018-01-01 10:00:00\n"))).first()[0]
