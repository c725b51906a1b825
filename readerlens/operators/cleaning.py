"""Joining and repairing the raw export into cleaned explicit ratings.

The pipeline, in order:
  1. full outer join ratings -> books on isbn, then -> users on user_id
  2. apply catalog corrections by isbn (non-null fix values win)
  3. parse pub_year strictly; drop rows with year 0 or > 2023
  4. fill null years with the truncated mean of the remaining rows
  5. drop rows with age 0 or > 105; fill null ages with the truncated mean
  6. split location at the first two commas into city, state, country
  7. keep rows with a user, a title and a rating 1..10
  8. item_id = smallest isbn among kept rows with the same exact title
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerlens.functions.columns import location_part, strict_int
from readerlens.operators.common import broadcast_if_small, full_outer_by_parts

JOINED_COLUMNS = ["isbn", "title", "author", "pub_year", "publisher",
                  "user_id", "rating", "location", "age"]

CLEAN_COLUMNS = ["user_id", "isbn", "item_id", "rating", "title", "author", "pub_year",
                 "publisher", "age", "city", "state", "country"]

MAX_YEAR = 2023
MAX_AGE = 105


def join_raw(ratings: DataFrame, books: DataFrame, users: DataFrame) -> DataFrame:
    """The joined, unrepaired wide table (image link columns left out).

    Readers are joined first, so that the long catalog texts are attached last and
    are never shuffled with a rating. The result lies in isbn order, in which they
    are stored, and shuffled later, in little space.
    """
    ru = full_outer_by_parts(ratings.select("user_id", "isbn", "rating"), users.select("user_id", "location", "age"),
                             "user_id")
    books = books.select("isbn", "title", "author", "pub_year", "publisher")
    return full_outer_by_parts(ru, books, "isbn", left_keys=ratings).select(*JOINED_COLUMNS)


def apply_fixes(joined: DataFrame, fixes: DataFrame) -> DataFrame:
    """Replace author, pub_year and publisher by the non-null fix values."""
    f = fixes.select("isbn", *[F.col(c).alias(f"fix_{c}") for c in ("author", "pub_year", "publisher")])
    out = joined.join(broadcast_if_small(f), "isbn", "left")
    for c in ("author", "pub_year", "publisher"):
        out = out.withColumn(c, F.coalesce(F.col(f"fix_{c}"), F.col(c)))
    return out.select(*JOINED_COLUMNS)


def _year_ok(df: DataFrame) -> DataFrame:
    y = F.col("pub_year")
    return df.where(~F.coalesce((y == 0) | (y > MAX_YEAR), F.lit(False)))


def _age_ok(df: DataFrame) -> DataFrame:
    a = F.col("age")
    return df.where(~F.coalesce((a == 0) | (a > MAX_AGE), F.lit(False)))


@dataclass(frozen=True)
class RepairStats:
    """Truncated means used to fill missing years and ages."""
    year_mean: int | None
    age_mean: int | None


def parse_years(fixed: DataFrame) -> DataFrame:
    return fixed.withColumn("pub_year", strict_int(F.col("pub_year")))


def repair_totals(fixed: DataFrame) -> DataFrame:
    """Sums and counts behind both means, in one row; totals of disjoint parts add up."""
    a = F.col("age")
    age = F.when(~F.coalesce((a == 0) | (a > MAX_AGE), F.lit(False)), a)
    return _year_ok(parse_years(fixed)).agg(*[f(c).cast("bigint").alias(name) for name, f, c in [
        ("year_sum", F.sum, F.col("pub_year")), ("years", F.count, F.col("pub_year")),
        ("age_sum", F.sum, age), ("ages", F.count, age)]]).na.fill(0)


def repair_means(totals: dict[str, int]) -> RepairStats:
    return RepairStats(*[int(totals[s] / totals[n]) if totals[n] else None
                         for s, n in [("year_sum", "years"), ("age_sum", "ages")]])


def repair_stats(fixed: DataFrame) -> RepairStats:
    """One aggregation pass for both means; only four totals reach the driver."""
    return repair_means(repair_totals(fixed).first().asDict())


def repair(fixed: DataFrame, stats: RepairStats) -> DataFrame:
    """Rows after the year and age drops and fills, with the location split."""
    df = _year_ok(parse_years(fixed))
    df = df.withColumn("pub_year", F.coalesce(F.col("pub_year"), F.lit(stats.year_mean).cast("int")))
    df = _age_ok(df)
    df = df.withColumn("age", F.coalesce(F.col("age"), F.lit(stats.age_mean).cast("int")))
    loc = F.col("location")
    return df.select("user_id", "isbn", "rating", "title", "author", "pub_year", "publisher", "age",
                     location_part(loc, 0).alias("city"), location_part(loc, 1).alias("state"),
                     location_part(loc, 2).alias("country"))


def keep_explicit(repaired: DataFrame) -> DataFrame:
    return repaired.where(F.col("user_id").isNotNull() & F.col("title").isNotNull()
                          & F.col("rating").between(1, 10))


def canonical_item_id(kept: DataFrame, key: str = "title") -> DataFrame:
    """Give every row the smallest isbn among rows sharing ``key``.

    A grouped min (combined map-side) joined back on the key; a hot title is
    split by adaptive skew handling instead of landing in one window task.
    """
    ids = kept.groupBy(key).agg(F.min("isbn").alias("item_id"))
    return kept.join(ids, key, "inner")


def clean(repaired: DataFrame) -> DataFrame:
    return canonical_item_id(keep_explicit(repaired)).select(*CLEAN_COLUMNS)


def null_counts(joined: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Nulls per column in one aggregation, unpivoted to one row per column."""
    cols = columns or list(joined.columns)
    agg = joined.agg(F.count(F.lit(1)).alias("__rows"),
                     *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = agg.unpivot("__rows", cols, "column_name", "nulls")
    return long.select("column_name", F.col("nulls").cast("bigint").alias("nulls"),
                       F.col("__rows").cast("bigint").alias("rows"))
