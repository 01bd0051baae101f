"""Type 2 slowly changing dimensions: expire, insert, merge, replay, as-of.

A Type 2 dimension keeps one row per version of a business key, with a
surrogate key, a validity period ``[effective, expiry)`` (NULL expiry is
open) and a current flag.  Parquet tables cannot be updated in place, so
every operator here computes the next dimension as a DataFrame.

Default comparison rules follow the classic SQL form of the merge:

* a current row closes when *any* staged row of its key differs from it in a
  tracked column, where a comparison with NULL on either side is no change;
* each staged key left without a current row then gets one new version: the
  staged row that sorts first under the spec's pick order;
* a key missing from the batch stays as it is; a NULL key never matches, so
  it gains a new current row per batch.

``null_safe=True`` compares NULL as a value, and ``dedupe_first=True`` picks
the one staged row per key *before* comparing, which makes re-applying the
same snapshot a no-op.

``scd2_merge`` applies one batch with joins and aggregates only.
``scd2_replay`` applies many batches at once: staged rows are first reduced
to one summary per (key, batch) -- bounded by the number of batches however
hot a key is -- and each key's short sequence of summaries is then walked in
batch order by a small per-partition state machine (the next version depends
on the previous one, which no window expression can state).  Both give the
same result as folding ``scd2_merge`` batch by batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.timestamps import ntz
from starloom.operators.keys import assign_surrogate_keys
from starloom.session import materialize


@dataclass(frozen=True)
class Scd2Spec:
    """Names of a Type 2 dimension's columns and its merge rules."""

    key: str
    attributes: Sequence[str]
    tracked: Sequence[str]
    pick_order: Sequence[str]
    sk: str = "sk"
    effective: str = "effective_date"
    expiry: str = "expiry_date"
    current: str = "is_current"
    attribute_types: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [self.sk, *self.attributes, self.effective, self.expiry, self.current]

    def schema(self) -> T.StructType:
        fields = [T.StructField(self.sk, T.LongType())]
        fields += [
            T.StructField(a, self.attribute_types.get(a, T.StringType())) for a in self.attributes
        ]
        fields += [
            T.StructField(self.effective, T.TimestampNTZType()),
            T.StructField(self.expiry, T.TimestampNTZType()),
            T.StructField(self.current, T.BooleanType()),
        ]
        return T.StructType(fields)

    @property
    def pick_fields(self) -> list[str]:
        extra = [a for a in self.attributes if a not in self.pick_order and a != self.key]
        return [*self.pick_order, *extra]


def empty_dimension(spark: SparkSession, spec: Scd2Spec) -> DataFrame:
    """A dimension with no versions, the start of an initial load."""
    return spark.createDataFrame([], spec.schema())


def _check_batch_time(dim: DataFrame, spec: Scd2Spec, earliest_batch: dt.datetime | None):
    """Return (largest surrogate key, newest effective time) and reject stale batches."""
    row = dim.agg(F.max(spec.sk).alias("sk"), F.max(spec.effective).alias("eff")).first()
    max_sk = row["sk"] or 0
    newest = row["eff"]
    if earliest_batch is not None and newest is not None and earliest_batch < newest:
        raise ValueError(
            f"batch time {earliest_batch} is older than the newest version ({newest}); "
            "batches must be applied in time order"
        )
    return max_sk, newest


def _staged_summary(staged: DataFrame, spec: Scd2Spec, group: Sequence[str]) -> DataFrame:
    """One row per group: the picked staged row, and the range of each tracked value and whether it has NULLs."""
    pick = F.min(F.struct(*[F.col(c) for c in spec.pick_fields])).alias("_pick")
    ranges = []
    for c in spec.tracked:
        ranges += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.max(F.col(c).isNull()).alias(f"_null_{c}")]
    return staged.groupBy(*group).agg(pick, *ranges)


def _changed(cur: dict, spec: Scd2Spec, null_safe: bool, dedupe_first: bool) -> Column:
    """Column expression: does the staged summary contradict the current row?"""
    tests = []
    for c in spec.tracked:
        old = cur[c]
        if dedupe_first:
            new = F.col(f"_pick.{c}")
            tests.append(~old.eqNullSafe(new) if null_safe else old != new)
        elif null_safe:
            same = old.eqNullSafe(F.col(f"_min_{c}")) & old.eqNullSafe(F.col(f"_max_{c}"))
            tests.append(~same | (old.isNotNull() & F.col(f"_null_{c}")))
        else:
            tests.append((old != F.col(f"_min_{c}")) | (old != F.col(f"_max_{c}")))
    cond = tests[0]
    for t in tests[1:]:
        cond = cond | t
    return F.coalesce(cond, F.lit(False))


def scd2_merge(
    dim: DataFrame,
    staged: DataFrame,
    spec: Scd2Spec,
    batch_ts: dt.datetime,
    null_safe: bool = False,
    dedupe_first: bool = False,
) -> DataFrame:
    """Apply one staged snapshot: expire contradicted current rows, then open new versions.

    On an empty dimension this is the initial load.  Closed history passes
    through untouched and existing surrogate keys never change; new versions
    are numbered after the largest key in business-key order.
    """
    max_sk, _ = _check_batch_time(dim, spec, batch_ts)
    ts = ntz(batch_ts)
    history = dim.where(~F.coalesce(F.col(spec.current), F.lit(False)))
    current = dim.where(F.coalesce(F.col(spec.current), F.lit(False))).withColumn(
        "_has_cur", F.lit(True)
    )
    summary = _staged_summary(staged, spec, [spec.key]).withColumnRenamed(
        spec.key, "_skey"
    ).withColumn("_has_new", F.lit(True))
    joined = current.join(summary, current[spec.key] == summary["_skey"], "full_outer")

    cur_cols = {c: F.col(c) for c in spec.tracked}
    has_cur = F.coalesce(F.col("_has_cur"), F.lit(False))
    has_new = F.coalesce(F.col("_has_new"), F.lit(False))
    expired = has_cur & has_new & _changed(cur_cols, spec, null_safe, dedupe_first)
    insert = has_new & (~has_cur | expired)

    old_row = F.struct(
        F.col(spec.sk).alias(spec.sk),
        *[F.col(a).alias(a) for a in spec.attributes],
        F.col(spec.effective).alias(spec.effective),
        F.when(expired, ts).otherwise(F.col(spec.expiry)).alias(spec.expiry),
        F.when(expired, F.lit(False)).otherwise(F.col(spec.current)).alias(spec.current),
    )
    new_row = F.struct(
        F.lit(None).cast("long").alias(spec.sk),
        *[
            (F.col("_skey") if a == spec.key else F.col(f"_pick.{a}")).alias(a)
            for a in spec.attributes
        ],
        ts.alias(spec.effective),
        F.lit(None).cast("timestamp_ntz").alias(spec.expiry),
        F.lit(True).alias(spec.current),
    )
    rows = F.filter(
        F.array(F.when(has_cur, old_row), F.when(insert, new_row)), lambda r: r.isNotNull()
    )
    merged = materialize(joined.select(F.explode(rows).alias("r")).select("r.*"))
    kept = merged.where(F.col(spec.sk).isNotNull())
    fresh = assign_surrogate_keys(
        merged.where(F.col(spec.sk).isNull()).drop(spec.sk),
        spec.sk,
        order_by=[spec.key],
        start=max_sk,
    )
    return history.select(*spec.columns).unionByName(kept.select(*spec.columns)).unionByName(
        fresh.select(*spec.columns)
    )


def _replay_partition(spec: Scd2Spec, null_safe: bool, dedupe_first: bool):
    """Build the per-partition state machine used by ``scd2_replay``.

    Input rows arrive sorted by (key, kind, batch): kind 0 is a key's existing
    current row, kind 1 a staged summary of one batch.  Output rows are the
    key's versions that are new or whose period changed.
    """
    attrs = list(spec.attributes)
    tracked = list(spec.tracked)
    out_cols = [spec.sk, *attrs, spec.effective, spec.expiry, spec.current]

    def differs(cur: dict, row: dict) -> bool:
        for c in tracked:
            old = cur[c]
            if dedupe_first:
                new = row["_pick_" + c]
                if null_safe:
                    if old != new:
                        return True
                elif old is not None and new is not None and old != new:
                    return True
            elif null_safe:
                if old != row["_min_" + c] or old != row["_max_" + c] or (old is not None and row["_null_" + c]):
                    return True
            elif old is not None:
                lo, hi = row["_min_" + c], row["_max_" + c]
                if (lo is not None and lo != old) or (hi is not None and hi != old):
                    return True
        return False

    def fresh(row: dict, key) -> dict:
        v = {a: row["_pick_" + a] for a in attrs if a != spec.key}
        v[spec.key] = key
        v[spec.sk] = None
        v[spec.effective] = row["_batch"]
        v[spec.expiry] = None
        v[spec.current] = True
        return v

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[dict] = []
        key = object()
        cur: dict | None = None
        for pdf in batches:
            pdf = pdf.astype(object).where(pdf.notna(), None)
            for row in pdf.to_dict("records"):
                k = row[spec.key]
                if k != key or (k is None and key is not None):
                    if cur is not None:
                        out.append(cur)
                    key, cur = k, None
                if row["_kind"] == 0:
                    if cur is not None:
                        out.append(cur)
                    cur = {c: row[c] for c in out_cols}
                    continue
                if k is None:
                    # A NULL key never matches an existing row: one more version per batch.
                    out.append(fresh(row, k))
                    continue
                if cur is None:
                    cur = fresh(row, k)
                elif differs(cur, row):
                    cur[spec.expiry] = row["_batch"]
                    cur[spec.current] = False
                    out.append(cur)
                    cur = fresh(row, k)
            if len(out) >= 10_000:
                yield _to_frame(out, out_cols, spec)
                out = []
        if cur is not None:
            out.append(cur)
        if out:
            yield _to_frame(out, out_cols, spec)

    return run


def _to_frame(rows: list[dict], cols: list[str], spec: Scd2Spec) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=cols)
    frame[spec.sk] = pd.array(frame[spec.sk].tolist(), dtype="Int64")
    frame[spec.current] = frame[spec.current].astype(bool)
    for c in (spec.effective, spec.expiry):
        frame[c] = pd.to_datetime(frame[c])
    return frame


def scd2_replay(
    dim: DataFrame,
    staged: DataFrame,
    spec: Scd2Spec,
    batch_col: str = "batch_ts",
    null_safe: bool = False,
    dedupe_first: bool = False,
) -> DataFrame:
    """Apply every batch of ``staged`` (rows tagged with their batch time) in time order.

    Equivalent to calling ``scd2_merge`` once per distinct ``batch_col`` value,
    ascending, but done in one distributed pass.
    """
    spark = dim.sparkSession
    first_batch = staged.agg(F.min(batch_col)).first()[0]
    max_sk, _ = _check_batch_time(dim, spec, first_batch)

    summary = _staged_summary(staged, spec, [spec.key, batch_col])
    flat = summary.select(
        F.col(spec.key),
        F.lit(1).alias("_kind"),
        F.col(batch_col).cast("timestamp_ntz").alias("_batch"),
        *[F.col(f"_pick.{c}").alias(f"_pick_{c}") for c in spec.pick_fields],
        *[F.col(f"_{m}_{c}") for c in spec.tracked for m in ("min", "max", "null")],
    )
    is_cur = F.coalesce(F.col(spec.current), F.lit(False))
    history = dim.where(~is_cur)
    current = dim.where(is_cur)
    staged_keys = summary.select(spec.key).distinct()
    untouched = current.join(staged_keys, spec.key, "left_anti")
    touched = current.join(staged_keys, spec.key, "left_semi").select(
        *spec.columns, F.lit(0).alias("_kind"), F.col(spec.effective).alias("_batch")
    )
    combined = touched.unionByName(flat, allowMissingColumns=True)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = combined.repartition(parts, spec.key).sortWithinPartitions(
        F.col(spec.key).asc_nulls_first(), "_kind", "_batch"
    )
    versions = materialize(
        laid_out.mapInPandas(_replay_partition(spec, null_safe, dedupe_first), spec.schema())
    )
    kept = versions.where(F.col(spec.sk).isNotNull())
    fresh = assign_surrogate_keys(
        versions.where(F.col(spec.sk).isNull()).drop(spec.sk),
        spec.sk,
        order_by=[spec.effective, spec.key],
        start=max_sk,
    )
    return (
        history.select(*spec.columns)
        .unionByName(untouched.select(*spec.columns))
        .unionByName(kept.select(*spec.columns))
        .unionByName(fresh.select(*spec.columns))
    )


def scd2_fold(
    dim: DataFrame,
    staged: DataFrame,
    spec: Scd2Spec,
    batch_col: str = "batch_ts",
    null_safe: bool = False,
    dedupe_first: bool = False,
) -> DataFrame:
    """Apply batches one ``scd2_merge`` at a time, materialising between batches.

    This is the plain, slow form of ``scd2_replay`` (one job per batch); it
    suits a handful of batches and serves as its executable specification.
    """
    batches = [r[0] for r in staged.select(batch_col).distinct().orderBy(batch_col).collect()]
    for b in batches:
        dim = materialize(
            scd2_merge(dim, staged.where(F.col(batch_col) == ntz(b)), spec, b, null_safe, dedupe_first)
        )
    return dim


def current_versions(dim: DataFrame, spec: Scd2Spec) -> DataFrame:
    """The active version of each key."""
    return dim.where(F.col(spec.current))


def versions_as_of(dim: DataFrame, spec: Scd2Spec, instant: dt.datetime) -> DataFrame:
    """The version of each key that was valid at ``instant``: effective <= T < expiry."""
    t = ntz(instant)
    return dim.where(
        (F.col(spec.effective) <= t) & (F.col(spec.expiry).isNull() | (t < F.col(spec.expiry)))
    )


def lookup_as_of(
    facts: DataFrame,
    dim: DataFrame,
    spec: Scd2Spec,
    fact_key: str,
    fact_ts: str,
    how: str = "inner",
) -> DataFrame:
    """Attach to each fact row the surrogate key of the version valid at ``fact_ts``.

    Each key's earliest version counts as valid from the beginning of time,
    so facts older than the first load still find their version.

    The range join runs in two equi-joins so that a key with a huge share of
    the facts never meets all of its versions in one task: the distinct
    (key, day) pairs of the facts -- at most one per key and day -- are
    matched to the versions overlapping that day, and the facts are then
    joined on (key, day), where at most a few candidate versions remain and
    the exact ``effective <= ts < expiry`` test picks one.
    """
    first = F.min(spec.effective).over(Window.partitionBy(spec.key))
    versions = dim.select(
        F.col(spec.key),
        F.col(spec.sk),
        F.when(F.col(spec.effective) == first, F.lit(None)).otherwise(F.col(spec.effective)).alias("_from"),
        F.col(spec.expiry).alias("_until"),
    ).alias("_v")
    days = (
        facts.select(F.col(fact_key).alias("_dkey"), F.to_date(fact_ts).alias("_day"))
        .where(F.col("_dkey").isNotNull() & F.col("_day").isNotNull())
        .distinct()
        .alias("_d")
    )
    day_start = F.col("_d._day").cast("timestamp_ntz")
    day_end = F.date_add(F.col("_d._day"), 1).cast("timestamp_ntz")
    overlaps = (
        (F.col("_d._dkey") == F.col(f"_v.{spec.key}"))
        & (F.col("_v._from").isNull() | (F.col("_v._from") < day_end))
        & (F.col("_v._until").isNull() | (F.col("_v._until") > day_start))
    )
    candidates = days.join(versions, overlaps, "inner").select(
        F.col("_d._dkey").alias("_ckey"),
        F.col("_d._day").alias("_cday"),
        F.col(f"_v.{spec.sk}").alias("_csk"),
        F.col("_v._from").alias("_cfrom"),
        F.col("_v._until").alias("_cuntil"),
    ).alias("_c")
    ts = F.col(f"_f.{fact_ts}")
    cond = (
        (F.col(f"_f.{fact_key}") == F.col("_c._ckey"))
        & (F.to_date(ts) == F.col("_c._cday"))
        & (F.col("_c._cfrom").isNull() | (F.col("_c._cfrom") <= ts))
        & (F.col("_c._cuntil").isNull() | (ts < F.col("_c._cuntil")))
    )
    joined = facts.alias("_f").join(candidates, cond, how)
    return joined.select(*[F.col(f"_f.{c}") for c in facts.columns], F.col("_c._csk").alias(spec.sk))
