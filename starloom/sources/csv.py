"""All-text CSV extracts: exact quoting, the source system's NA tokens, manifests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starloom.functions.text import null_tokens_to_null
from starloom.sources.tables import write_counted


def scan_text_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a CSV extract with a header row, every column as text.

    Quoting follows RFC 4180 (a doubled quote inside a quoted field is one
    quote, and a quoted line break stays in its record); blank lines are
    skipped, short records are padded with NULL, and values that are exactly
    one of the NA tokens become NULL.  Nothing is trimmed or re-encoded.
    ``multi_line`` must stay on for files whose values hold line breaks;
    such a file is read by one task, so large extracts should arrive as many
    files.
    """
    raw = spark.read.csv(
        path,
        header=True,
        inferSchema=False,
        multiLine=multi_line,
        quote='"',
        escape='"',
        mode="PERMISSIVE",
        encoding="UTF-8",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return raw.select(*[null_tokens_to_null(raw[c]).alias(c) for c in raw.columns])


def ingest_manifest(
    spark: SparkSession,
    folder: str,
    manifest: Mapping[str, str],
    target_dir: str,
    multi_line: Mapping[str, bool] | None = None,
) -> DataFrame:
    """Load each manifest file into an all-text table ``<target_dir>/<table>``.

    Returns one row per entry: (table_name, status, n_rows) with status
    'loaded' or 'missing'.  A missing file leaves any earlier table of that
    name untouched; a loaded one replaces it.  Rows are counted while the
    table is written, so each file is read once.
    """
    report = []
    for file_name, table in manifest.items():
        path = f"{folder.rstrip('/')}/{file_name}"
        try:
            df = scan_text_csv(spark, path, (multi_line or {}).get(file_name, True))
            columns = df.columns
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            report.append((table, "missing", None))
            continue
        if not columns:
            report.append((table, "missing", None))
            continue
        n = write_counted(df, f"{target_dir.rstrip('/')}/{table}")
        report.append((table, "loaded", n))
    return spark.createDataFrame(report, "table_name string, status string, n_rows bigint")
