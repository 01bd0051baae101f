"""The Type 2 customer address dimension and the reports read from it.

A person (customer_unique_id) gets a new customer_id with every order, and
the feed re-extracts customer rows with the person's address of the time.
The dimension keeps one version per address period of a person; only city
and state are tracked, so a zip-only change opens no version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.timestamps import ntz
from starloom.functions.text import normal_city
from starloom.operators.audits import (
    conflict_count,
    keys_with_several_rows,
    keys_with_several_values,
    rows_of_keys,
    scd2_integrity,
)
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.scd2 import (
    Scd2Spec,
    empty_dimension,
    scd2_merge,
    scd2_replay,
    versions_as_of,
)
from starloom.session import materialize, scratch_path
from starloom.sources.tables import read_source, write_table

CUSTOMER_DIM = Scd2Spec(
    key="customer_unique_id",
    attributes=[
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ],
    tracked=["customer_city", "customer_state"],
    pick_order=[
        "customer_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "extracted_at",
    ],
    sk="customer_sk",
)

# Load times used by the standard builds of the dimension.
INITIAL_LOAD_TS = dt.datetime(2019, 4, 1)
HISTORY_CUTOFF_TS = dt.datetime(2018, 1, 1)
AS_OF_TS = dt.datetime(2018, 1, 1)


def initial_load(customer_feed: DataFrame, batch_ts: dt.datetime) -> DataFrame:
    """First load of the dimension from a full snapshot: one current version per person."""
    spark = customer_feed.sparkSession
    return scd2_merge(empty_dimension(spark, CUSTOMER_DIM), customer_feed, CUSTOMER_DIM, batch_ts)


def merge_snapshot(
    dim: DataFrame, customer_feed: DataFrame, batch_ts: dt.datetime, strict: bool = False
) -> DataFrame:
    """Apply one staged snapshot to the dimension.

    ``strict=False`` keeps the classic comparison rules (any differing row
    expires, NULL is no change); ``strict=True`` picks one row per person
    first and compares NULL as a value, so a repeated snapshot is a no-op.
    """
    return scd2_merge(
        dim, customer_feed, CUSTOMER_DIM, batch_ts, null_safe=strict, dedupe_first=strict
    )


def with_daily_batches(customer_feed: DataFrame) -> DataFrame:
    """Tag each feed row with its batch: midnight of its extract date."""
    return customer_feed.withColumn(
        "batch_ts", F.to_date("extracted_at").cast("timestamp_ntz")
    )


def replay_history(customer_feed: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Apply every daily extract batch in date order to the dimension (empty by default)."""
    spark = customer_feed.sparkSession
    start = dim if dim is not None else empty_dimension(spark, CUSTOMER_DIM)
    return scd2_replay(start, with_daily_batches(customer_feed), CUSTOMER_DIM)


def previous_dimension(customer_feed: DataFrame) -> DataFrame:
    """The dimension as first loaded from rows extracted before the history cutoff."""
    early = customer_feed.where(F.col("extracted_at") < ntz(HISTORY_CUTOFF_TS))
    return initial_load(early, HISTORY_CUTOFF_TS)


def history_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The replayed history dimension, materialised once for the jobs that read it."""
    feed = read_source(spark, source_dir, "customer_feed")
    return write_table(replay_history(feed), scratch_path(spark, "dim_customers_history"))


# ---------------------------------------------------------------- jobs


def customer_scd2_initial_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Initial load of the customer dimension from the whole feed, written as a table."""
    feed = read_source(spark, source_dir, "customer_feed")
    dim = initial_load(feed, INITIAL_LOAD_TS)
    return write_table(dim, scratch_path(spark, "dim_customers"))


CUSTOMER_SCD2_INITIAL_LOAD_SQL = """
WITH pick AS (
  SELECT * FROM customer_feed
  QUALIFY row_number() OVER (
    PARTITION BY customer_unique_id
    ORDER BY customer_id ASC NULLS FIRST, customer_zip_code_prefix ASC NULLS FIRST,
             customer_city ASC NULLS FIRST, customer_state ASC NULLS FIRST,
             extracted_at ASC NULLS FIRST) = 1
)
SELECT CAST(row_number() OVER (ORDER BY customer_unique_id) AS BIGINT) AS customer_sk,
       customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       TIMESTAMP '2019-04-01 00:00:00' AS effective_date,
       CAST(NULL AS TIMESTAMP) AS expiry_date,
       TRUE AS is_current
FROM pick
"""


def customer_scd2_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the whole feed into the dimension first loaded before the cutoff (classic rules)."""
    feed = read_source(spark, source_dir, "customer_feed")
    dim = merge_snapshot(previous_dimension(feed), feed, INITIAL_LOAD_TS)
    return write_table(dim, scratch_path(spark, "dim_customers_merged"))


def customer_scd2_merge_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same merge with one row per person picked first and NULL-aware comparison."""
    feed = read_source(spark, source_dir, "customer_feed")
    dim = merge_snapshot(previous_dimension(feed), feed, INITIAL_LOAD_TS, strict=True)
    return write_table(dim, scratch_path(spark, "dim_customers_merged_strict"))


_PICK_ORDER_SQL = (
    "customer_id ASC NULLS FIRST, customer_zip_code_prefix ASC NULLS FIRST, "
    "customer_city ASC NULLS FIRST, customer_state ASC NULLS FIRST, extracted_at ASC NULLS FIRST"
)

CUSTOMER_SCD2_MERGE_SQL = f"""
WITH early_pick AS (
  SELECT * FROM customer_feed WHERE extracted_at < TIMESTAMP '2018-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY {_PICK_ORDER_SQL}) = 1
), d AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_unique_id) AS BIGINT) AS customer_sk,
         customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
         TIMESTAMP '2018-01-01 00:00:00' AS effective_date, CAST(NULL AS TIMESTAMP) AS expiry_date,
         TRUE AS is_current
  FROM early_pick
), expired AS (
  SELECT d.customer_sk FROM d
  WHERE EXISTS (SELECT 1 FROM customer_feed s
                WHERE s.customer_unique_id = d.customer_unique_id
                  AND (d.customer_city <> s.customer_city OR d.customer_state <> s.customer_state))
), d2 AS (
  SELECT customer_sk, customer_id, customer_unique_id, customer_zip_code_prefix, customer_city,
         customer_state, effective_date,
         CASE WHEN customer_sk IN (SELECT customer_sk FROM expired)
              THEN TIMESTAMP '2019-04-01 00:00:00' END AS expiry_date,
         customer_sk NOT IN (SELECT customer_sk FROM expired) AS is_current
  FROM d
), pick AS (
  SELECT * FROM customer_feed
  QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY {_PICK_ORDER_SQL}) = 1
), ins AS (
  SELECT p.* FROM pick p
  WHERE NOT EXISTS (SELECT 1 FROM d2 WHERE d2.customer_unique_id = p.customer_unique_id AND d2.is_current)
)
SELECT * FROM d2
UNION ALL
SELECT CAST((SELECT max(customer_sk) FROM d) + row_number() OVER (ORDER BY customer_unique_id) AS BIGINT),
       customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       TIMESTAMP '2019-04-01 00:00:00', CAST(NULL AS TIMESTAMP), TRUE
FROM ins
"""

CUSTOMER_SCD2_MERGE_STRICT_SQL = f"""
WITH early_pick AS (
  SELECT * FROM customer_feed WHERE extracted_at < TIMESTAMP '2018-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY {_PICK_ORDER_SQL}) = 1
), d AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_unique_id) AS BIGINT) AS customer_sk,
         customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
         TIMESTAMP '2018-01-01 00:00:00' AS effective_date, CAST(NULL AS TIMESTAMP) AS expiry_date,
         TRUE AS is_current
  FROM early_pick
), pick AS (
  SELECT * FROM customer_feed
  QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY {_PICK_ORDER_SQL}) = 1
), expired AS (
  SELECT d.customer_sk FROM d JOIN pick p USING (customer_unique_id)
  WHERE d.customer_city IS DISTINCT FROM p.customer_city
     OR d.customer_state IS DISTINCT FROM p.customer_state
), d2 AS (
  SELECT customer_sk, customer_id, customer_unique_id, customer_zip_code_prefix, customer_city,
         customer_state, effective_date,
         CASE WHEN customer_sk IN (SELECT customer_sk FROM expired)
              THEN TIMESTAMP '2019-04-01 00:00:00' END AS expiry_date,
         customer_sk NOT IN (SELECT customer_sk FROM expired) AS is_current
  FROM d
), ins AS (
  SELECT p.* FROM pick p
  WHERE NOT EXISTS (SELECT 1 FROM d2 WHERE d2.customer_unique_id = p.customer_unique_id AND d2.is_current)
)
SELECT * FROM d2
UNION ALL
SELECT CAST((SELECT max(customer_sk) FROM d) + row_number() OVER (ORDER BY customer_unique_id) AS BIGINT),
       customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       TIMESTAMP '2019-04-01 00:00:00', CAST(NULL AS TIMESTAMP), TRUE
FROM ins
"""


def customer_history_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dimension after applying every daily extract batch in order, written as a table."""
    return history_dimension(spark, source_dir)


def surrogate_key_assignment(
    spark: SparkSession, source_dir: str, cutoff: dt.datetime = HISTORY_CUTOFF_TS
) -> DataFrame:
    """Stable person keys: persons seen before ``cutoff`` hold 1..m, newcomers follow.

    Both groups are numbered in ascending customer_unique_id order.
    """
    feed = read_source(spark, source_dir, "customer_feed")
    persons = feed.groupBy("customer_unique_id").agg(
        (F.min("extracted_at") >= ntz(cutoff)).alias("_newcomer")
    )
    keyed = assign_surrogate_keys(
        persons, "customer_sk", order_by=["_newcomer", "customer_unique_id"]
    )
    return keyed.select("customer_unique_id", "customer_sk")


SURROGATE_KEY_ASSIGNMENT_SQL = """
WITH p AS (
  SELECT customer_unique_id, min(extracted_at) >= TIMESTAMP '2018-01-01 00:00:00' AS newcomer
  FROM customer_feed GROUP BY customer_unique_id
)
SELECT customer_unique_id,
       CAST(row_number() OVER (ORDER BY newcomer, customer_unique_id) AS BIGINT) AS customer_sk
FROM p
"""


def dimension_as_of(
    spark: SparkSession, source_dir: str, instant: dt.datetime = AS_OF_TS
) -> DataFrame:
    """The history dimension as it stood at ``instant``: at most one version per person."""
    return versions_as_of(history_dimension(spark, source_dir), CUSTOMER_DIM, instant)


def unify_city(customer_feed: DataFrame) -> DataFrame:
    """Give every row of a person with several distinct cities the smallest of them.

    Rows whose city is NULL are overwritten too; state and zip are left
    alone and the row count is unchanged.  The per-person range is a
    pre-aggregated join input, so a hot person costs one row in the shuffle.
    """
    ranges = (
        customer_feed.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.min("customer_city").alias("_lo"), F.max("customer_city").alias("_hi"))
        .where(F.col("_lo") != F.col("_hi"))
    )
    joined = customer_feed.join(ranges, "customer_unique_id", "left")
    return joined.select(
        *[
            (F.coalesce(F.col("_lo"), F.col(c)) if c == "customer_city" else F.col(c)).alias(c)
            for c in customer_feed.columns
        ]
    )


def unify_source_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Overwrite the source customer table at ``table_path`` with unified cities.

    The unified rows are checkpointed first, so the overwrite never deletes
    files the plan is still reading; the table read back is returned.
    """
    unified = materialize(unify_city(spark.read.parquet(table_path)))
    unified.write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


def unify_customer_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the customer feed into a source-layer table, then unify its cities in place."""
    table = scratch_path(spark, "src_customers")
    write_table(read_source(spark, source_dir, "customer_feed"), table)
    return unify_source_table(spark, table)


UNIFY_CUSTOMER_CITY_SQL = """
WITH r AS (
  SELECT customer_unique_id, min(customer_city) AS lo
  FROM customer_feed WHERE customer_unique_id IS NOT NULL
  GROUP BY customer_unique_id HAVING count(DISTINCT customer_city) > 1
)
SELECT f.customer_id, f.customer_unique_id, f.customer_zip_code_prefix,
       coalesce(r.lo, f.customer_city) AS customer_city, f.customer_state, f.extracted_at
FROM customer_feed f LEFT JOIN r USING (customer_unique_id)
"""


def city_conflict_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many persons' source rows give more than one city (0 after unification)."""
    feed = read_source(spark, source_dir, "customer_feed")
    return conflict_count(feed, "customer_unique_id", "customer_city")


CITY_CONFLICT_COUNT_SQL = """
SELECT count(*) AS n_conflicts FROM (
  SELECT customer_unique_id FROM customer_feed WHERE customer_unique_id IS NOT NULL
  GROUP BY 1 HAVING count(DISTINCT customer_city) > 1
) t
"""


def city_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of persons whose city really changed, in time order."""
    dim = history_dimension(spark, source_dir)
    movers = keys_with_several_values(dim, "customer_unique_id", "customer_city")
    rows = rows_of_keys(dim, movers, "customer_unique_id")
    return rows.orderBy("customer_unique_id", "effective_date", "customer_sk").select(
        "customer_unique_id", "customer_city", "is_current", "effective_date"
    )


def multi_version_audit(spark: SparkSession, source_dir: str, n: int = 12) -> DataFrame:
    """The first ``n`` history rows of persons with several versions, to eyeball the mechanics."""
    dim = history_dimension(spark, source_dir)
    several = keys_with_several_rows(dim, "customer_unique_id")
    rows = rows_of_keys(dim, several, "customer_unique_id")
    return (
        rows.orderBy("customer_unique_id", "effective_date", "customer_sk")
        .limit(n)
        .select("customer_unique_id", "customer_city", "effective_date", "expiry_date", "is_current")
    )


def scd2_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Broken-history checks over the replayed dimension (empty when it is sound)."""
    return scd2_integrity(history_dimension(spark, source_dir), "customer_unique_id")


def moves_per_year(dim: DataFrame) -> DataFrame:
    """Per year: versions with a predecessor, and how many changed city or state."""
    w = Window.partitionBy("customer_unique_id").orderBy("effective_date", "customer_sk")
    with_prev = dim.where(F.col("customer_unique_id").isNotNull()).select(
        "effective_date",
        "customer_city",
        "customer_state",
        F.lag("customer_city").over(w).alias("_pcity"),
        F.lag("customer_state").over(w).alias("_pstate"),
        F.lag(F.lit(1)).over(w).isNotNull().alias("_has_prev"),
    )
    moved = with_prev.where("_has_prev")
    return moved.groupBy(F.year("effective_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_new_versions"),
        F.count_if(~F.col("customer_city").eqNullSafe(F.col("_pcity"))).alias("n_city_changes"),
        F.count_if(~F.col("customer_state").eqNullSafe(F.col("_pstate"))).alias("n_state_changes"),
    )


def customer_moves_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Address changes per year from the customer history."""
    return moves_per_year(history_dimension(spark, source_dir))


def city_variants(customer_feed: DataFrame) -> DataFrame:
    """City spellings that normalise to the same form (case, accents, blanks).

    Rows are first counted per raw spelling, so the normalising UDF sees
    each distinct spelling once, however many rows carry it.
    """
    spellings = (
        customer_feed.where(F.col("customer_city").isNotNull())
        .groupBy("customer_city")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("normal_city", normal_city("customer_city"))
    )
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("customer_city").alias("city")))
    return (
        spellings.groupBy("normal_city")
        .agg(
            F.count(F.lit(1)).alias("n_variants"),
            F.sum("n").alias("n_rows"),
            best.alias("_best"),
        )
        .where("n_variants > 1")
        .select("normal_city", "n_variants", F.col("n_rows").cast("long"), F.col("_best.city").alias("canonical"))
    )


def city_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer city names that differ only in case, accents or blanks."""
    return city_variants(read_source(spark, source_dir, "customer_feed"))


CITY_NAME_VARIANTS_SQL = r"""
WITH s AS (
  SELECT customer_city AS c, count(*) AS n FROM customer_feed
  WHERE customer_city IS NOT NULL GROUP BY customer_city
), m AS (
  SELECT *, regexp_replace(regexp_replace(lower(strip_accents(c)), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS nc
  FROM s
)
SELECT nc AS normal_city, count(*) AS n_variants, sum(n) AS n_rows, arg_min(c, (-n, c)) AS canonical
FROM m GROUP BY nc HAVING count(*) > 1
"""
