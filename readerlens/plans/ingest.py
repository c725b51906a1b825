"""Ingest of the raw semicolon-separated Latin-1 exports.

Each export is read with its declared schema; malformed lines (wrong field
count, or a value that does not parse as its declared type) are skipped and
counted, and the NULL and N/A tokens become null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerlens.sources.csv_io import read_lenient_export
from readerlens.sources.tables import SCHEMAS

EXPORT_TABLES = ["books_raw", "ratings_raw", "users_raw"]


def ingest_exports(spark: SparkSession, paths: dict[str, str]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Read each ``{table: path}`` export; return the tables and one stats row per table."""
    tables, stats = {}, None
    for name, path in paths.items():
        rows, st = read_lenient_export(spark, path, SCHEMAS[name])
        tables[name] = rows
        st = st.select(F.lit(name).alias("table_name"), "rows_read", "rows_skipped")
        stats = st if stats is None else stats.unionByName(st)
    return tables, stats
