"""Taking faulty extracts back out of the customer address history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.keys import assign_surrogate_keys
from starloom.plans.customers import CUSTOMER_DIM, history_dimension, replay_history
from starloom.session import materialize, scratch_path
from starloom.sources.tables import read_source, union_all, write_table

FAULTY_FROM, FAULTY_TO = dt.date(2018, 3, 1), dt.date(2018, 3, 31)


def withdraw_extracts(
    dim: DataFrame, customer_feed: DataFrame, faulty: Column, last_key: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """The history as if the ``faulty`` rows of the feed had never arrived: (dimension, withdrawn keys).

    Only persons named in faulty rows are replayed. A version that stays, told
    by person and effective date, keeps its key. New versions are numbered after
    ``last_key``, the largest key ever given out (by default the dimension's
    largest), so the key of a vanished version never comes back. Withdrawing
    the same rows again changes nothing.
    """
    spec = CUSTOMER_DIM
    touched = customer_feed.where(faulty).select(F.col(spec.key).alias("touched")).distinct()
    is_touched = F.col(spec.key).eqNullSafe(F.col("touched"))
    others = dim.join(touched, is_touched, "left_anti")
    before = dim.join(touched, is_touched, "left_semi").select(
        F.col(spec.key).alias("old_key"), F.col(spec.effective).alias("old_effective"), F.col(spec.sk)
    )
    rest = customer_feed.where(~faulty).join(touched, is_touched, "left_semi")
    same = F.col(spec.key).eqNullSafe(F.col("old_key")) & (F.col(spec.effective) == F.col("old_effective"))
    replayed = materialize(replay_history(rest).drop(spec.sk).join(before, same, "left").drop("old_key", "old_effective"))
    start = dim.agg(F.max(spec.sk)).first()[0] or 0
    fresh = assign_surrogate_keys(
        replayed.where(F.col(spec.sk).isNull()).drop(spec.sk),
        spec.sk,
        order_by=[spec.effective, spec.key],
        start=max(start, last_key or 0),
    )
    kept = replayed.where(F.col(spec.sk).isNotNull())
    corrected = union_all([part.select(*spec.columns) for part in (others, kept, fresh)])
    return corrected, before.select(spec.sk).join(kept.select(spec.sk), spec.sk, "left_anti")


def faulty_extract_withdrawal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Withdraw one faulty month of extracts; the earlier dimension stays as it is.

    The corrected dimension is written beside it, with the keys whose versions
    vanished, so that facts can be linked anew.
    """
    feed = read_source(spark, source_dir, "customer_feed")
    faulty = F.to_date("extracted_at").between(F.lit(FAULTY_FROM), F.lit(FAULTY_TO))
    corrected, withdrawn = withdraw_extracts(history_dimension(spark, source_dir), feed, faulty)
    base = scratch_path(spark, "customer_withdrawal")
    write_table(withdrawn, f"{base}/withdrawn_keys")
    return write_table(corrected, f"{base}/dim_customers")
