"""The calendar dimension: one row per day with its names and parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def date_dimension(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Days from ``start`` to ``end`` inclusive with English day and month names.

    ``is_weekend`` is true on ISO weekdays 6 and 7 (Saturday and Sunday).
    The row count is fixed by the two dates, so the table is always small
    enough to broadcast.
    """
    days = spark.range(1).select(
        F.explode(
            F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))
        ).alias("date_actual")
    )
    d = F.col("date_actual")
    return days.select(
        d,
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.year(d).alias("year_actual"),
        F.quarter(d).alias("quarter_actual"),
        (F.weekday(d) + 1).isin(6, 7).alias("is_weekend"),
    )
