"""Order-feed streams: current status per order, and purchases per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.timestamps import parse_timestamp
from starloom.operators.dedupe import latest_per_key
from starloom.sources.tables import read_if_exists

ORDER_FEED_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_purchase_timestamp", T.StringType()),
        T.StructField("order_approved_at", T.StringType()),
        T.StructField("order_delivered_carrier_date", T.StringType()),
        T.StructField("order_delivered_customer_date", T.StringType()),
        T.StructField("order_estimated_delivery_date", T.StringType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
    ]
)


def _order_stream(spark: SparkSession, feed_dir: str, files_per_trigger: int) -> DataFrame:
    return (
        spark.readStream.schema(ORDER_FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(feed_dir)
    )


def _append_changes(changes_dir: str):
    def append(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("_epoch", F.lit(epoch_id)).write.mode("append").parquet(changes_dir)

    return append


def current_order_status(spark: SparkSession, changes_dir: str) -> DataFrame:
    """The newest status of each order from the stream's change table."""
    changes = read_if_exists(spark, changes_dir)
    if changes is None:
        return spark.createDataFrame([], "order_id string, order_status string, extracted_at timestamp_ntz")
    return latest_per_key(changes.drop("_epoch"), ["order_id"]).select(
        "order_id", "order_status", "extracted_at"
    )


def run_order_status_stream(
    spark: SparkSession,
    feed_dir: str,
    changes_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Track each order's newest status from the order feed read as a stream.

    The stream keeps, in its checkpointed state store, the newest
    (extracted_at, status) of every order; each micro-batch appends the
    orders it changed to ``changes_dir``.  A re-delivered micro-batch
    appends identical rows, which the read-side dedup absorbs, so a restart
    from the checkpoint gives the same table.
    """
    newest = F.max(F.struct("extracted_at", "order_status")).alias("s")
    status = (
        _order_stream(spark, feed_dir, files_per_trigger)
        .groupBy("order_id")
        .agg(newest)
        .select("order_id", F.col("s.order_status").alias("order_status"), F.col("s.extracted_at").alias("extracted_at"))
    )
    query = (
        status.writeStream.outputMode("update")
        .foreachBatch(_append_changes(changes_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_order_status(spark, changes_dir)


def _append_first_arrivals(arrivals_dir: str):
    def append(batch: DataFrame, epoch_id: int) -> None:
        first = F.min(F.struct("extracted_at", "purchase_day")).alias("first")
        batch.groupBy("order_id").agg(first).select("order_id", "first.*").write.mode("append").parquet(arrivals_dir)

    return append


def run_daily_order_counts(
    spark: SparkSession,
    feed_dir: str,
    arrivals_dir: str,
    checkpoint_dir: str,
    lateness: str = "3 days",
    files_per_trigger: int = 1,
) -> DataFrame:
    """Orders per purchase day from the feed as a stream, dropping rows that arrive too late.

    A row is too late if it was extracted more than ``lateness`` after its
    purchase.  Rows extracted before their own purchase carry a wrong date and
    are set aside too.  Both are decided by the row alone, so no other
    row's date and no grouping of files into micro-batches changes the result.
    Each order counts once, on the day that its first row in time names.
    A re-delivered micro-batch appends rows that are there already.
    """
    arrivals = (
        _order_stream(spark, feed_dir, files_per_trigger)
        .withColumn("purchase", parse_timestamp("order_purchase_timestamp"))
        .where(F.col("extracted_at").between(F.col("purchase"), F.col("purchase") + F.expr(f"INTERVAL {lateness}")))
        .select("order_id", "extracted_at", F.to_date("purchase").alias("purchase_day"))
    )
    query = (
        arrivals.writeStream.foreachBatch(_append_first_arrivals(arrivals_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    seen = read_if_exists(spark, arrivals_dir)
    if seen is None:
        return spark.createDataFrame([], "purchase_day date, n_orders bigint")
    first = seen.groupBy("order_id").agg(F.min(F.struct("extracted_at", "purchase_day")).alias("first"))
    return first.groupBy(F.col("first.purchase_day").alias("purchase_day")).agg(F.count(F.lit(1)).alias("n_orders"))
