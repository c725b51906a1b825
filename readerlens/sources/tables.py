"""Readers for the raw tables of a rating-community export.

Each raw table is one Parquet file or folder named ``<table>.parquet`` inside
a data folder. Readers select the declared columns with declared types, so
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "books_raw": [("isbn", "string"), ("title", "string"), ("author", "string"),
                  ("pub_year", "string"), ("publisher", "string"), ("image_url_s", "string"),
                  ("image_url_m", "string"), ("image_url_l", "string")],
    "users_raw": [("user_id", "bigint"), ("location", "string"), ("age", "int")],
    "ratings_raw": [("user_id", "bigint"), ("isbn", "string"), ("rating", "int")],
    "rating_feed": [("event_id", "bigint"), ("user_id", "bigint"), ("isbn", "string"),
                    ("rating", "int"), ("action", "string"), ("rated_at", "timestamp"),
                    ("received_at", "timestamp"), ("source", "string")],
    "score_pairs": [("pair_id", "bigint"), ("user_id", "bigint"), ("isbn", "string")],
    "book_fixes": [("isbn", "string"), ("author", "string"), ("pub_year", "string"),
                   ("publisher", "string")],
}

RAW_TABLES = ["books_raw", "users_raw", "ratings_raw", "rating_feed", "score_pairs", "book_fixes"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def ddl(name: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in SCHEMAS[name])


def typed(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` with their declared types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in SCHEMAS[name]])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return typed(spark.read.parquet(table_path(data_dir, name)), name)


class RawTables:
    """The raw tables of one export folder, read lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
