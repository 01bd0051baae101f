"""Source tables, staging snapshots and table writes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# The raw extract tables a daily batch delivers.
SOURCE_TABLES = [
    "customer_feed",
    "order_feed",
    "order_lines",
    "order_payments",
    "order_reviews",
    "product_catalog",
    "seller_registry",
    "zip_geolocation",
    "category_names",
]

# Source tables copied to staging for one refresh.
STAGED_TABLES = ["customer_feed", "product_catalog", "order_feed", "order_reviews"]


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw extract table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(source_path(source_dir, name))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when there is no such path.

    A table that exists but cannot be read raises: it must not pass for an empty one.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_counted(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write ``df`` and return how many rows were written, counted during the write."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode(mode).parquet(path)
    return int(obs.get["n"])


def snapshot_sources(
    spark: SparkSession,
    source_dir: str,
    staging_dir: str,
    tables: Sequence[str] = STAGED_TABLES,
) -> DataFrame:
    """Copy each source table verbatim to ``<staging_dir>/stg_<name>``, replacing old copies.

    The copies are independent, so they run as concurrent Spark jobs; each
    source row count is taken while its copy is written, so every source is
    read once.  Returns one row per staged table.
    """

    def copy(name: str) -> tuple[str, int]:
        src = read_source(spark, source_dir, name)
        return f"stg_{name}", write_counted(src, f"{staging_dir.rstrip('/')}/stg_{name}")

    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        rows = list(pool.map(copy, tables))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
