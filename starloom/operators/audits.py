"""Checks a warehouse runs on itself: keys, orphans, history and conflicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def primary_key_violations(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values that are NULL or repeated: (table_name, key_value, n_rows)."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.where(F.col(key).isNull() | (F.col("n_rows") > 1)).select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("string").alias("key_value"),
        F.col("n_rows"),
    )


def foreign_key_violations(
    child: DataFrame, fk: str, parent: DataFrame, pk: str, constraint: str
) -> DataFrame:
    """Non-NULL child keys absent from the parent: (constraint, key_value, n_rows).

    NULL child keys pass, as with a database foreign key.
    """
    parent_keys = parent.select(F.col(pk).alias("_pk"))
    missing = child.where(F.col(fk).isNotNull()).join(
        parent_keys, F.col(fk) == F.col("_pk"), "left_anti"
    )
    return missing.groupBy(fk).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(constraint).alias("constraint"),
        F.col(fk).cast("string").alias("key_value"),
        F.col("n_rows"),
    )


def orphan_audit(fact: DataFrame, dim: DataFrame, sk: str, id_col: str = "order_id") -> DataFrame:
    """Fact rows left-matched to the dimension on ``sk``, counted three ways.

    total_transaksi counts non-NULL ids, transaksi_valid rows that found a
    dimension row and data_error_null rows that found none (a NULL key
    included).  An empty fact gives 0, 0 and NULL.
    """
    d = dim.select(F.col(sk).alias("_dsk"))
    joined = fact.join(d, fact[sk] == d["_dsk"], "left")
    return joined.agg(
        F.count(id_col).alias("total_transaksi"),
        F.count("_dsk").alias("transaksi_valid"),
        F.sum(F.when(F.col("_dsk").isNull(), 1).otherwise(0)).cast("long").alias("data_error_null"),
    )


def keys_with_several_values(df: DataFrame, key: str, col: str) -> DataFrame:
    """Non-NULL keys whose rows carry more than one distinct non-NULL ``col``."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count_distinct(col).alias("_n"))
        .where("_n > 1")
        .select(key)
    )


def conflict_count(df: DataFrame, key: str, col: str) -> DataFrame:
    """One row: how many keys carry more than one distinct non-NULL value."""
    return keys_with_several_values(df, key, col).agg(F.count(F.lit(1)).alias("n_conflicts"))


def scd2_integrity(
    dim: DataFrame,
    key: str,
    sk: str = "customer_sk",
    effective: str = "effective_date",
    expiry: str = "expiry_date",
    current: str = "is_current",
) -> DataFrame:
    """Broken history per (key, check) over non-NULL keys.

    Checks: current_count (not exactly one current row), flag_mismatch (a
    current row with an expiry or a closed row without one), bad_period
    (expiry not after effective) and overlap_or_gap (a row's expiry differs
    from the next row's effective time).  A clean dimension gives no rows.
    A key's rows are bounded by its number of versions, so the window holds
    little even for a hot key.
    """
    rows = dim.where(F.col(key).isNotNull())
    w = Window.partitionBy(key).orderBy(F.col(effective).asc_nulls_first(), F.col(sk).asc_nulls_first())
    nxt = F.lead(effective).over(w)
    has_next = F.lead(F.lit(1)).over(w).isNotNull()
    flagged = rows.select(
        key,
        F.when(F.col(current), 1).otherwise(0).alias("_cur"),
        (
            (F.col(current) & F.col(expiry).isNotNull())
            | (~F.col(current) & F.col(expiry).isNull())
            | F.col(current).isNull()
        ).alias("_flag"),
        (F.col(expiry) <= F.col(effective)).alias("_period"),
        (has_next & ~F.col(expiry).eqNullSafe(nxt)).alias("_gap"),
    )
    per_key = flagged.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("_cur").alias("_ncur"),
        F.max(F.coalesce(F.col("_flag"), F.lit(False)).cast("int")).alias("_f"),
        F.max(F.coalesce(F.col("_period"), F.lit(False)).cast("int")).alias("_p"),
        F.max(F.coalesce(F.col("_gap"), F.lit(False)).cast("int")).alias("_g"),
    )
    checks = F.array(
        F.when(F.col("_ncur") != 1, F.lit("current_count")),
        F.when(F.col("_f") == 1, F.lit("flag_mismatch")),
        F.when(F.col("_p") == 1, F.lit("bad_period")),
        F.when(F.col("_g") == 1, F.lit("overlap_or_gap")),
    )
    return per_key.select(
        key, F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("check"), "n_rows"
    )


def rows_of_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose key is in ``keys`` (an uncorrelated IN subquery)."""
    return df.join(keys.select(key), key, "left_semi")


def keys_with_several_rows(df: DataFrame, key: str) -> DataFrame:
    """Keys that occur on more than one row."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key)


def sort_asc(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ascending sort with NULLs last, the way the warehouse database sorts."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in cols])
