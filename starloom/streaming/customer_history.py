"""Keep the Type 2 customer dimension current from the customer feed as a stream.

Each daily extract arrives as one or more new files in a folder.  Every
extract date is its own batch, stamped at midnight, with the same rules as the
batch replay.  More files of the newest date may still come, so its rows wait
beside the stored dimension until a later date shows that it is complete;
readers see them applied.  A new version is written before a micro-batch counts
as done:

    <store>/versions/epoch=<n>/dimension    the dimension after all complete dates
    <store>/versions/epoch=<n>/newest_day   the rows of the newest date
    <store>/_log                            one row per written version

The stream's checkpoint records which files were consumed; the version log
makes a re-delivered micro-batch (same epoch after a crash) a no-op, so no
batch is applied twice and a restart continues where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.scd2 import empty_dimension, scd2_replay
from starloom.plans.customers import CUSTOMER_DIM, with_daily_batches
from starloom.sources.tables import read_if_exists

CUSTOMER_FEED_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_unique_id", T.StringType()),
        T.StructField("customer_zip_code_prefix", T.StringType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
    ]
)


def _newest_state(spark: SparkSession, store_dir: str) -> tuple[DataFrame, DataFrame] | None:
    """The dimension after all complete days and the rows of the newest day, or None before the first batch."""
    log = read_if_exists(spark, f"{store_dir}/_log")
    if log is None:
        return None
    path = log.orderBy(F.col("epoch").desc()).first().path
    return spark.read.parquet(f"{path}/dimension"), spark.read.parquet(f"{path}/newest_day")


def latest_version(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """The dimension after every row consumed so far, or None before the first batch."""
    state = _newest_state(spark, store_dir)
    if state is None:
        return None
    complete, newest_day = state
    return scd2_replay(complete, with_daily_batches(newest_day), CUSTOMER_DIM)


def _apply_micro_batch(store_dir: str):
    def apply(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        log = read_if_exists(spark, f"{store_dir}/_log")
        if log is not None and log.where(F.col("epoch") == epoch_id).limit(1).count() > 0:
            return
        rows = batch.select(*[f.name for f in CUSTOMER_FEED_SCHEMA.fields])
        complete = empty_dimension(spark, CUSTOMER_DIM)
        state = _newest_state(spark, store_dir)
        if state is not None:
            complete, waiting = state
            rows = rows.unionByName(waiting)
        rows = rows.persist()
        try:
            if rows.isEmpty():
                return
            day = F.to_date("extracted_at")
            is_newest = day.eqNullSafe(F.lit(rows.agg(F.max(day)).first()[0]))
            path = f"{store_dir}/versions/epoch={epoch_id}"
            merged = scd2_replay(complete, with_daily_batches(rows.where(~is_newest)), CUSTOMER_DIM)
            merged.write.mode("overwrite").parquet(f"{path}/dimension")
            rows.where(is_newest).write.mode("overwrite").parquet(f"{path}/newest_day")
        finally:
            rows.unpersist()
        spark.createDataFrame([Row(epoch=epoch_id, path=path)]).write.mode("append").parquet(
            f"{store_dir}/_log"
        )

    return apply


def run_customer_history_stream(
    spark: SparkSession,
    feed_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Consume every extract file now in ``feed_dir`` and return the resulting dimension.

    Files should come in the order of their extract dates; a date may span
    several.  A larger ``files_per_trigger`` catches up on a backlog faster and
    still applies each extract date as its own batch, in date order.
    """
    stream = (
        spark.readStream.schema(CUSTOMER_FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(feed_dir)
    )
    query = (
        stream.writeStream.foreachBatch(_apply_micro_batch(store_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    result = latest_version(spark, store_dir)
    return result if result is not None else empty_dimension(spark, CUSTOMER_DIM)
