"""Intermediate tables shared by the steps of one job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readerlens.session import new_folder
from readerlens.sources.tables import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, read only the
    columns they need, and let the planner see the table's size.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Keys whose bitmap may be sent to every executor: at most about 200 MB.
BITMAP_KEYS = 20_000_000
# Bits for each key; one in so many other rows is taken for a row with such a key.
_BITS = 16


def split_by_keys(df: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` that certainly have none of ``keys``, and all the others.

    ``key`` is a bigint, not null, and ``keys`` holds such numbers in its only column. When few rows have a
    counterpart in a second table, only those need a shuffle to meet it. A bitmap of hashed keys
    tells them apart where the rows lie; with more than ``BITMAP_KEYS`` keys, all rows count as others.
    """
    name = keys.columns[0]
    n = keys.count()
    if n > BITMAP_KEYS:
        return df.limit(0), df
    words = 1 + n * _BITS // 64

    def word(k: Column) -> Column:
        return F.pmod(F.xxhash64(k), F.lit(words))

    def bit(k: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(1), k), F.lit(64)).cast("int")

    marks = keys.select(word(F.col(name)).alias("_word"), bit(F.col(name)).alias("_place")).groupBy("_word").agg(
        F.expr("bit_or(shiftleft(1L, _place))").alias("_mask"))
    row = df.select(F.struct(*df.columns).alias("_row"), word(key).alias("_word"), bit(key).alias("_place"))
    marked = row.join(F.broadcast(marks), "_word", "left").withColumn(
        "_other", F.coalesce(F.expr("shiftrightunsigned(_mask, _place) & 1"), F.lit(0)) == 1)
    columns = [F.col(f"_row.`{c}`").alias(c) for c in df.columns]
    return marked.where("not _other").select(*columns), marked.where("_other").select(*columns)
