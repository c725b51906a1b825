"""Validation of raw rating lines and of pairs to score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerlens.functions.columns import isbn10_valid


def _flags(df: DataFrame, books: DataFrame, users: DataFrame) -> DataFrame:
    known_books = books.select("isbn").distinct().withColumn("_book", F.lit(True))
    known_users = users.select("user_id").distinct().withColumn("_user", F.lit(True))
    return df.join(known_books, "isbn", "left").join(known_users, "user_id", "left")


# Most copies of a line that one row stands for while copies are spread over tasks.
COPIES_PER_ROW = 10_000


def quarantine_lines(ratings: DataFrame, books: DataFrame, users: DataFrame) -> DataFrame:
    """Every rating line with ``reason``: null when accepted, else why it is quarantined.

    Reasons, first that applies: null_rating, bad_rating, bad_isbn,
    unknown_book, unknown_user, conflict, repeated. Of k identical otherwise
    accepted lines one is accepted and k - 1 are 'repeated'. Identical lines are
    counted first and judged once; a line with very many copies is written by many tasks.
    """
    keys = ["user_id", "isbn", "rating"]
    lines = ratings.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
    conflicts = (lines.where(F.col("rating").isNotNull()).groupBy("user_id", "isbn")
                 .agg((F.count(F.lit(1)) > 1).alias("_conflict")))
    flagged = _flags(lines, books, users).join(conflicts, ["user_id", "isbn"], "left")
    rating = F.col("rating")
    reason = (F.when(rating.isNull(), "null_rating")
              .when(~rating.between(0, 10), "bad_rating")
              .when(~isbn10_valid(F.col("isbn")), "bad_isbn")
              .when(F.col("_book").isNull(), "unknown_book")
              .when(F.col("_user").isNull(), "unknown_user")
              .when(F.coalesce(F.col("_conflict"), F.lit(False)), "conflict"))
    judged = flagged.select(*keys, reason.alias("reason"), "_copies")
    once = judged.select(*keys, "reason")
    more = judged.where("_copies > 1").select(
        *keys, F.coalesce("reason", F.lit("repeated")).alias("reason"), (F.col("_copies") - 1).alias("_more"))
    chunks = more.withColumn("_from", F.explode(F.expr(f"sequence(0, _more - 1, {COPIES_PER_ROW})"))).withColumn(
        "_n", F.least(F.lit(COPIES_PER_ROW), F.col("_more") - F.col("_from")).cast("int")).repartition(*keys, "_from")
    copies = chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    return once.unionByName(copies.select(*keys, "reason"))


def validate_pairs(pairs: DataFrame, users: DataFrame, books: DataFrame) -> DataFrame:
    """Status per pair_id: bad_isbn, unknown_user, unknown_book, duplicate_pair or ok."""
    first = pairs.groupBy("user_id", "isbn").agg(F.min("pair_id").alias("_first"))
    flagged = _flags(pairs, books, users).join(first, ["user_id", "isbn"], "left")
    status = (F.when(~isbn10_valid(F.col("isbn")), "bad_isbn")
              .when(F.col("_user").isNull(), "unknown_user")
              .when(F.col("_book").isNull(), "unknown_book")
              .when(F.col("pair_id") > F.col("_first"), "duplicate_pair")
              .otherwise("ok"))
    return flagged.select("pair_id", status.alias("status"))
