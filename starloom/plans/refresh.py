"""The daily refresh, end to end, safe to restart.

Layout of a warehouse folder::

    runs/<run_id>/staging/stg_<table>   verbatim staging copies
    runs/<run_id>/dim_customers         the merged Type 2 dimension
    runs/<run_id>/built_on              the published run that dimension continues
    runs/<run_id>/fact_fulfillment      the rebuilt delivery fact
    runs/<run_id>/quarantine            order rows with malformed timestamps
    _steps/                             one row per completed step of a run
    _published/                         one row per published run

A run is named by its batch time.  Every step writes into the run's own
folder and then appends a row to ``_steps``; a restarted run skips the steps
already logged.  Readers only look at the newest row of ``_published``,
which is appended after the key checks pass, so a run that stops part-way
never changes what is published and the earlier warehouse stays intact.
Parquet appends commit whole files, so a log row is either there or not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starloom.operators.audits import foreign_key_violations, primary_key_violations
from starloom.operators.scd2 import empty_dimension
from starloom.plans.customers import (
    CUSTOMER_DIM,
    CUSTOMER_SCD2_MERGE_SQL,
    HISTORY_CUTOFF_TS,
    INITIAL_LOAD_TS,
    merge_snapshot,
    previous_dimension,
)
from starloom.plans.facts import fulfillment_fact
from starloom.plans.sqltext import STAGED_CUSTOMERS_CTE, ts
from starloom.session import scratch_path
from starloom.sources.tables import (
    STAGED_TABLES,
    read_if_exists,
    write_counted,
    read_source,
    snapshot_sources,
    union_all,
    write_table,
)

STEPS = ["stage", "dimension", "fact"]


class RefreshCheckFailed(RuntimeError):
    """The key checks found violations; nothing was published."""


class StaleRun(RuntimeError):
    """The run's dimension was built on a history that later runs have replaced."""


def _norm(path: str) -> str:
    p = path.rstrip("/")
    return p[len("file:") :] if p.startswith("file:") else p


def _overlaps(a: str, b: str) -> bool:
    a, b = _norm(a) + "/", _norm(b) + "/"
    return a.startswith(b) or b.startswith(a)


def run_id_of(batch_ts: dt.datetime) -> str:
    return batch_ts.strftime("%Y%m%dT%H%M%S")


def completed_steps(spark: SparkSession, warehouse_dir: str, run_id: str) -> set[str]:
    log = read_if_exists(spark, f"{warehouse_dir}/_steps")
    if log is None:
        return set()
    return {r.step for r in log.where(F.col("run_id") == run_id).select("step").distinct().collect()}


def _log_step(spark: SparkSession, warehouse_dir: str, run_id: str, step: str) -> None:
    spark.createDataFrame([Row(run_id=run_id, step=step)]).write.mode("append").parquet(
        f"{warehouse_dir}/_steps"
    )


def _require_newest_base(spark: SparkSession, warehouse_dir: str, run_dir: str) -> None:
    """Refuse to go on from a dimension that lacks what later runs have published."""
    base = spark.read.parquet(f"{run_dir}/built_on").first()
    current = published_run(spark, warehouse_dir)
    if base.run_id != (current.run_id if current is not None else None):
        raise StaleRun(f"{run_dir} was built on {base.run_id}, but {current.run_id} is published; start a new run")


def published_run(spark: SparkSession, warehouse_dir: str) -> Row | None:
    """The newest published run (run_id, dimension and fact paths), or None."""
    log = read_if_exists(spark, f"{warehouse_dir}/_published")
    if log is None:
        return None
    return log.orderBy(F.col("published_seq").desc()).first()


def was_published(spark: SparkSession, warehouse_dir: str, run_id: str) -> bool:
    """Whether a run was ever published, also before later ones."""
    log = read_if_exists(spark, f"{warehouse_dir}/_published")
    return log is not None and not log.where(F.col("run_id") == run_id).isEmpty()


def _publish(spark: SparkSession, warehouse_dir: str, run_id: str, dim_path: str, fact_path: str) -> None:
    current = published_run(spark, warehouse_dir)
    seq = (current.published_seq + 1) if current is not None else 1
    spark.createDataFrame(
        [Row(run_id=run_id, dim_path=dim_path, fact_path=fact_path, published_seq=seq)]
    ).write.mode("append").parquet(f"{warehouse_dir}/_published")


def key_violations(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Primary keys of both tables and the fact's customer key against the dimension."""
    return union_all(
        [
            primary_key_violations(dim, "dim_customers", "customer_sk").select(
                F.concat(F.lit("pk "), "table_name").alias("check"), "key_value", "n_rows"
            ),
            primary_key_violations(fact, "fact_fulfillment", "fulfillment_pk").select(
                F.concat(F.lit("pk "), "table_name").alias("check"), "key_value", "n_rows"
            ),
            foreign_key_violations(
                fact, "customer_sk", dim, "customer_sk", "fact_fulfillment.customer_sk"
            ).select(F.concat(F.lit("fk "), "constraint").alias("check"), "key_value", "n_rows"),
            fact.where(F.col("customer_sk").isNull()).agg(F.count(F.lit(1)).alias("n_rows")).where(
                "n_rows > 0"
            ).select(F.lit("null fact_fulfillment.customer_sk").alias("check"), F.lit(None).cast("string").alias("key_value"), "n_rows"),
        ]
    )


def bootstrap_warehouse(
    spark: SparkSession, warehouse_dir: str, dim: DataFrame, batch_ts: dt.datetime
) -> None:
    """Publish an existing dimension (with an empty fact) as a warehouse's first state."""
    run_dir = f"{warehouse_dir}/runs/{run_id_of(batch_ts)}"
    write_table(dim.select(*CUSTOMER_DIM.columns), f"{run_dir}/dim_customers")
    empty_fact = spark.createDataFrame(
        [],
        "fulfillment_pk bigint, order_id string, customer_sk bigint, order_purchase_date date, "
        "shipping_limit_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "delivery_actual_days int",
    )
    write_table(empty_fact, f"{run_dir}/fact_fulfillment")
    _publish(spark, warehouse_dir, run_id_of(batch_ts), f"{run_dir}/dim_customers", f"{run_dir}/fact_fulfillment")


def refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    batch_ts: dt.datetime,
    until: str | None = None,
) -> DataFrame | None:
    """Run (or resume) the refresh for ``batch_ts`` and return the published fact.

    Steps: stage the source tables, merge the customer snapshot into the
    published dimension (history is never reset), rebuild the delivery fact
    against the merged dimension's current rows, check keys, publish.
    ``until`` stops after the named step, leaving the published warehouse
    untouched; calling again with the same arguments finishes the run.
    A run that was published before, even if others followed, changes nothing.
    A half-done run cannot be finished once a later one is published: it raises
    StaleRun, since its dimension lacks the later history.
    Raises RefreshCheckFailed, publishing nothing, when a key check fails; all
    violations are then in the run's ``violations`` table.
    """
    if _overlaps(source_dir, warehouse_dir):
        raise ValueError("the warehouse folder must not be, contain or lie inside the source folder")
    if until is not None and until not in STEPS:
        raise ValueError(f"until must be one of {STEPS}")
    run_id = run_id_of(batch_ts)
    run_dir = f"{warehouse_dir}/runs/{run_id}"
    current = published_run(spark, warehouse_dir)
    if was_published(spark, warehouse_dir, run_id):
        return spark.read.parquet(current.fact_path)
    done = completed_steps(spark, warehouse_dir, run_id)

    if "stage" not in done:
        snapshot_sources(spark, source_dir, f"{run_dir}/staging", STAGED_TABLES)
        _log_step(spark, warehouse_dir, run_id, "stage")
    if until == "stage":
        return None
    stg_customers = spark.read.parquet(f"{run_dir}/staging/stg_customer_feed")
    stg_orders = spark.read.parquet(f"{run_dir}/staging/stg_order_feed")

    if "dimension" not in done:
        previous = (
            spark.read.parquet(current.dim_path)
            if current is not None
            else empty_dimension(spark, CUSTOMER_DIM)
        )
        base = spark.createDataFrame([(current.run_id if current is not None else None,)], "run_id string")
        write_table(base, f"{run_dir}/built_on")
        write_table(merge_snapshot(previous, stg_customers, batch_ts), f"{run_dir}/dim_customers")
        _log_step(spark, warehouse_dir, run_id, "dimension")
    if until == "dimension":
        return None
    _require_newest_base(spark, warehouse_dir, run_dir)
    dim = spark.read.parquet(f"{run_dir}/dim_customers")

    if "fact" not in done:
        fact, quarantine = fulfillment_fact(stg_orders, stg_customers, dim)
        write_table(quarantine, f"{run_dir}/quarantine")
        write_table(fact, f"{run_dir}/fact_fulfillment")
        _log_step(spark, warehouse_dir, run_id, "fact")
    if until == "fact":
        return None
    fact = spark.read.parquet(f"{run_dir}/fact_fulfillment")

    violations = write_counted(key_violations(dim, fact), f"{run_dir}/violations")
    if violations:
        raise RefreshCheckFailed(f"{violations} keys failed their checks: see {run_dir}/violations")
    _require_newest_base(spark, warehouse_dir, run_dir)
    _publish(spark, warehouse_dir, run_id, f"{run_dir}/dim_customers", f"{run_dir}/fact_fulfillment")
    return spark.read.parquet(f"{run_dir}/fact_fulfillment")


def published_dimension(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    current = published_run(spark, warehouse_dir)
    if current is None:
        raise ValueError("nothing has been published in this warehouse")
    return spark.read.parquet(current.dim_path)


def new_warehouse(spark: SparkSession, source_dir: str) -> str:
    """A fresh warehouse whose published state is the dimension first loaded before the cutoff."""
    warehouse_dir = scratch_path(spark, "warehouse")
    first = previous_dimension(read_source(spark, source_dir, "customer_feed"))
    bootstrap_warehouse(spark, warehouse_dir, first, HISTORY_CUTOFF_TS)
    return warehouse_dir


# ---------------------------------------------------------------- jobs


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The refresh of a warehouse first loaded before the cutoff, at the standard batch time."""
    warehouse_dir = new_warehouse(spark, source_dir)
    return refresh(spark, source_dir, warehouse_dir, INITIAL_LOAD_TS)


def _refresh_sql() -> str:
    return f"""
WITH merged AS ({CUSTOMER_SCD2_MERGE_SQL}),
latest_orders AS (
  SELECT * FROM order_feed
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1
), {STAGED_CUSTOMERS_CTE.strip()},
v AS (
  SELECT o.order_id, c.customer_unique_id,
         {ts('o.order_purchase_timestamp')} AS p, {ts('o.order_delivered_customer_date')} AS d
  FROM latest_orders o JOIN customers_v c USING (customer_id)
  WHERE o.order_delivered_customer_date IS NOT NULL
)
SELECT v.order_id, m.customer_sk,
       CAST(v.p AS DATE) AS order_purchase_date, v.p AS shipping_limit_date, v.d AS order_delivered_customer_date,
       CAST(date_sub('day', v.p, v.d) AS INTEGER) AS delivery_actual_days
FROM v JOIN merged m ON m.customer_unique_id = v.customer_unique_id AND m.is_current
WHERE v.p IS NOT NULL AND v.d IS NOT NULL
"""


# The refreshed fact without fulfillment_pk, whose order is open: the rebuilt
# delivery fact keyed to the merged dimension's current rows.
WAREHOUSE_REFRESH_SQL = _refresh_sql()
