"""Type 1 dimensions: overwrite attributes in place, keep surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.dedupe import latest_per_key
from starloom.operators.keys import assign_surrogate_keys
from starloom.session import materialize


def scd1_upsert(
    dim: DataFrame,
    staged: DataFrame,
    key: str,
    sk: str,
    attributes: Mapping[str, Column],
    ts_col: str = "extracted_at",
) -> DataFrame:
    """Upsert the newest staged row of each key into a Type 1 dimension.

    ``attributes`` maps each dimension column to its expression over the
    staged row.  Matched keys take the staged values and keep their
    surrogate key; unmatched dimension rows stay; new keys are numbered after
    the largest existing key in key order.  Re-applying the same rows is a
    no-op.
    """
    names: Sequence[str] = list(attributes)
    newest = latest_per_key(staged, [key], ts_col).select(
        F.col(key).alias("_skey"), *[e.alias(f"_new_{n}") for n, e in attributes.items()]
    ).withColumn("_has_new", F.lit(True))
    max_sk = dim.agg(F.max(sk)).first()[0] or 0
    joined = dim.join(newest, dim[key] == newest["_skey"], "full_outer")
    has_new = F.coalesce(F.col("_has_new"), F.lit(False))
    merged = materialize(
        joined.select(
            F.col(sk),
            F.coalesce(F.col(key), F.col("_skey")).alias(key),
            *[
                F.when(has_new, F.col(f"_new_{n}")).otherwise(F.col(n)).alias(n)
                for n in names
            ],
        )
    )
    columns = [sk, key, *names]
    fresh = assign_surrogate_keys(
        merged.where(F.col(sk).isNull()).drop(sk), sk, order_by=[key], start=max_sk
    )
    return merged.where(F.col(sk).isNotNull()).select(*columns).unionByName(fresh.select(*columns))
