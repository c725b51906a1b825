"""The reader-by-item matrix in long form, and the transforms around it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerlens.functions.columns import trunc_round9
from readerlens.operators.ranking import dense_index

MIN_ITEM_RATINGS = 100


def popular_rows(rows: DataFrame, min_item_ratings: int = MIN_ITEM_RATINGS,
                 item: str = "item_id") -> DataFrame:
    """Rows of items with more than ``min_item_ratings`` rows (repeats counted)."""
    counts = rows.groupBy(item).count().where(F.col("count") > min_item_ratings).select(item)
    return rows.join(counts, item, "left_semi")


def cells(rows: DataFrame, user: str = "user_id", item: str = "item_id") -> DataFrame:
    """One row per present (user, item): mean rating and row count."""
    return rows.groupBy(user, item).agg(F.avg("rating").alias("rating"),
                                        F.count(F.lit(1)).alias("n"))


def center_by_item(cell_df: DataFrame) -> DataFrame:
    """Cell minus its item's mean cell, rounded to 9 places, truncated toward zero."""
    means = cell_df.groupBy("item_id").agg(F.avg("rating").alias("item_mean"))
    c = cell_df.join(means, "item_id")
    return c.select("user_id", "item_id", "rating", "item_mean",
                    trunc_round9(F.col("rating") - F.col("item_mean")).alias("centered"))


def dedupe_per_cell(rows: DataFrame) -> DataFrame:
    """One row per (user, item): smallest isbn, then smallest rating.

    A grouped min over a struct keeps map-side combining, so a reader with
    very many repeated lines does not become one sorted window.
    """
    best = rows.groupBy("user_id", "item_id").agg(
        F.min(F.struct("isbn", "rating")).alias("_best"))
    return best.select("user_id", "item_id", F.col("_best.isbn").alias("isbn"),
                       F.col("_best.rating").alias("rating"))


def with_dense_ids(model_rows: DataFrame) -> DataFrame:
    """Model ratings with dense 0-based user_idx and item_idx."""
    users = dense_index(model_rows, "user_id", "user_idx")
    items = dense_index(model_rows, "item_id", "item_idx")
    return (model_rows.join(users, "user_id").join(items, "item_id")
            .select("user_id", "item_id", "rating", "user_idx", "item_idx"))


def pivot_items(cell_df: DataFrame, users: DataFrame, items: list[str]) -> DataFrame:
    """Wide matrix with one column per item in ``items`` (a bounded list); absent cells 0."""
    wide = (cell_df.where(F.col("item_id").isin(items)).groupBy("user_id")
            .pivot("item_id", items).agg(F.first("rating")))
    out = users.select("user_id").distinct().join(wide, "user_id", "left")
    return out.na.fill(0.0, subset=items)
