"""A warehouse that stays: named layers and typed tables that every load goes into.

A table is replaced by writing its next rows to a folder of their own and then
pointing the catalog's table there. Readers see either the old rows or the
new ones, and a load that stops part-way leaves the old ones in place.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.timestamps import ntz
from starloom.operators.calendar import date_dimension
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.scd2 import current_versions
from starloom.plans.catalog import typed_reviews, upsert_products, upsert_sellers
from starloom.plans.customers import CUSTOMER_DIM, merge_snapshot
from starloom.plans.facts import CALENDAR_END, CALENDAR_START, delivered_candidates, fulfillment_rows, sales_rows
from starloom.plans.schema import STAR_SCHEMA, create_layer
from starloom.session import materialize, scratch_path
from starloom.sources.tables import source_path

LAYERS = ["source", "staging", "warehouse"]
LOADED_TABLES = ["customer_feed", "order_feed", "order_lines", "order_reviews", "product_catalog", "seller_registry"]


@dataclass(frozen=True)
class Warehouse:
    """Where a warehouse lives: the prefix of its catalog namespaces and a folder all executors reach."""

    spark: SparkSession
    name: str
    folder: str

    def full_name(self, layer: str, table: str) -> str:
        return f"`{self.name}_{layer}`.`{table}`"

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.full_name(layer, table))

    def replace(self, layer: str, table: str, rows: DataFrame) -> None:
        """Give a table new rows; it is created if missing. Its columns may only change in the staging layer."""
        name = self.full_name(layer, table)
        exists = self.spark.catalog.tableExists(name)
        if exists and layer != "staging":
            rows = rows.select(*[F.col(field.name).cast(field.dataType) for field in self.read(layer, table).schema])
        path = f"{self.folder}/{layer}/{table}/{uuid.uuid4().hex}"
        # Ids fill most of the tables; this codec halves them where the default hardly shortens them.
        rows.write.parquet(path, compression="zstd")
        if exists and rows.schema.names == self.read(layer, table).schema.names:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(name)
            return
        if exists:
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.catalog.createTable(name, path, "parquet", rows.schema)

    def create(self, source_dir: str) -> None:
        """Create what is missing: the layers, names for the raw extracts, and the seven typed tables."""
        for layer in LAYERS:
            create_layer(self.spark, f"{self.name}_{layer}", f"{self.folder}/{layer}")
        for table in LOADED_TABLES:
            if not self.spark.catalog.tableExists(self.full_name("source", table)):
                self.spark.catalog.createTable(self.full_name("source", table), source_path(source_dir, table), "parquet")
        for table, schema in STAR_SCHEMA.items():
            if not self.spark.catalog.tableExists(self.full_name("warehouse", table)):
                self.replace("warehouse", table, self.spark.createDataFrame([], schema))


def keep_keys(rows: DataFrame, table: DataFrame, sk: str, natural_key: Sequence[str]) -> DataFrame:
    """``rows`` with the surrogate keys that ``table`` gave them, and new keys after its largest for the rest."""
    known = table.select(*natural_key, sk)
    met = materialize(rows.join(known, list(natural_key), "left"))
    last = table.agg(F.max(sk)).first()[0] or 0
    fresh = assign_surrogate_keys(met.where(F.col(sk).isNull()).drop(sk), sk, start=last)
    return met.where(F.col(sk).isNotNull()).unionByName(fresh)


def load(warehouse: Warehouse, batch_ts: dt.datetime, before: dt.datetime | None = None) -> DataFrame:
    """Stage the extracts (those taken ``before`` an instant, if given) and load them into the seven tables.

    Rows keep their primary keys from load to load. Returns n_rows and n_new
    per table; the same extracts again change no table.
    """
    for table in LOADED_TABLES:
        rows = warehouse.read("source", table)
        if before is not None and "extracted_at" in rows.columns:
            rows = rows.where(F.col("extracted_at") < ntz(before))
        warehouse.replace("staging", f"stg_{table}", rows)

    def staged(table: str) -> DataFrame:
        return warehouse.read("staging", f"stg_{table}")

    def standing(table: str) -> DataFrame:
        return warehouse.read("warehouse", table)

    def fulfillment(fact: DataFrame) -> DataFrame:
        delivered, _ = delivered_candidates(staged("order_feed"), staged("customer_feed"))
        current = current_versions(standing("dim_customers"), CUSTOMER_DIM).select("customer_unique_id", "customer_sk")
        return keep_keys(fulfillment_rows(delivered.join(current, "customer_unique_id")), fact, "fulfillment_pk", ["order_id"])

    def sales(fact: DataFrame) -> DataFrame:
        dims = [standing(name) for name in ("dim_customers", "dim_products", "dim_sellers")]
        rows = sales_rows(staged("order_lines"), staged("order_feed"), staged("customer_feed"), *dims)
        return keep_keys(rows, fact, "sales_pk", ["order_id", "order_item_id"])

    # Dimensions first: facts look their keys up in the tables just loaded.
    steps: dict[str, Callable[[DataFrame], DataFrame]] = {
        "dim_customers": lambda dim: merge_snapshot(dim, staged("customer_feed"), batch_ts, strict=True),
        "dim_products": lambda dim: upsert_products(dim, staged("product_catalog")),
        "dim_sellers": lambda dim: upsert_sellers(dim, staged("seller_registry")),
        "dim_reviews": lambda dim: keep_keys(typed_reviews(staged("order_reviews")), dim, "review_sk", ["review_id"]),
        "dim_date": lambda dim: date_dimension(warehouse.spark, CALENDAR_START, CALENDAR_END),
        "fact_fulfillment": fulfillment,
        "fact_sales": sales,
    }
    report = []
    for table, step in steps.items():
        before_load = standing(table)
        key = before_load.columns[0]
        # Keys only grow, so new rows are those above the largest one so far.
        last = before_load.agg(F.max(key)).first()[0]
        warehouse.replace("warehouse", table, step(before_load))
        is_new = F.lit(True) if last is None else F.col(key) > F.lit(last)
        report.append((table, *standing(table).agg(F.count(F.lit(1)), F.count_if(is_new)).first()))
    return warehouse.spark.createDataFrame(report, "table_name string, n_rows long, n_new long")


def standing_warehouse_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three loads into one new warehouse: early extracts, all extracts, and the same again."""
    folder = scratch_path(spark, "standing_warehouse")
    warehouse = Warehouse(spark, f"market_{folder.rsplit('-', 1)[-1]}", folder)
    warehouse.create(source_dir)
    loads = [
        load(warehouse, dt.datetime(2018, 1, 1), before=dt.datetime(2018, 1, 1)),
        load(warehouse, dt.datetime(2019, 4, 1)),
        load(warehouse, dt.datetime(2019, 4, 2)),
    ]
    first, second, third = (report.select(F.lit(n).alias("load_no"), "*") for n, report in enumerate(loads, 1))
    return first.unionByName(second).unionByName(third)
