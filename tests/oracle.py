"""Compare a Spark job's result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "customer_feed",
    "order_feed",
    "order_lines",
    "order_payments",
    "order_reviews",
    "product_catalog",
    "seller_registry",
    "zip_geolocation",
    "category_names",
    "promise_changes",
]


def duckdb_result(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat"):
        if hasattr(v, "hour"):
            # DuckDB hands DATE columns to pandas as midnight timestamps.
            return v.date().isoformat() if v.time() == v.min.time() else v.isoformat(sep=" ")
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    frame = frame[columns].astype(object).where(frame[columns].notna(), None)
    rows = [tuple(_norm(v) for v in r) for r in frame.itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x)) for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got.astype(object).where(got.notna(), None).itertuples(index=False, name=None)]
        e = [tuple(_norm(v) for v in r) for r in expected.astype(object).where(expected.notna(), None).itertuples(index=False, name=None)]
    else:
        g, e = rows_of(got, cols), rows_of(expected, cols)
    assert len(g) == len(e), (len(g), len(e))
    for a, b in zip(g, e):
        assert len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)), (a, b)
