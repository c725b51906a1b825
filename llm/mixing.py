"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.tables import documents, stored


def poisson_steps(rate: float) -> list[float]:
    """Where the cumulative Poisson distribution of mean ``rate`` passes 0, 1, 2 and so on."""
    if rate <= 0:
        return []
    counts = np.arange(int(rate + 12 * rate ** 0.5 + 40))
    return np.minimum(np.cumsum(np.exp([k * log(rate) - rate - lgamma(k + 1) for k in counts])), 1.0).tolist()


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None, temperature: float, epochs: float) -> DataFrame:
    """``source, characters, rate, steps``: how often a document of each source is repeated on average."""
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("characters"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("characters", F.lit(temperature)))
    else:
        given = docs.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items()], "source string, weight double")
        weighted = sizes.join(given, "source", "left").fillna(0.0, ["weight"])
    total = weighted.agg(F.sum("characters").alias("all_characters"), F.sum("weight").alias("all_weights"))
    rated = weighted.join(F.broadcast(total)).withColumn("rate", F.coalesce(
        F.try_divide(F.lit(epochs) * F.col("weight") * F.col("all_characters"), F.col("all_weights") * F.col("characters")),
        F.lit(0.0)))

    def add_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(steps=[poisson_steps(r) for r in b["rate"]])

    return rated.select("source", "characters", "rate").mapInPandas(
        add_steps, "source string, characters bigint, rate double, steps array<double>")


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.7,
                epochs: float = 1.0, seed: int = 7, copy_column: str | None = "copy") -> DataFrame:
    """Repeat and drop documents so that sources reach their target share of the text.

    A source's mean repetition rate is its target share of ``epochs`` times all
    characters, divided by its own characters. ``weights`` names the shares in any
    unit; a source it leaves out gets none. Without it, a source's share follows
    its characters to the power ``temperature``, which lifts small sources.

    Each document draws its number of copies by inverting the Poisson distribution
    of that mean at a point hashed from ``seed`` and its doc_id (its text, where the
    id is null), so a repeated run gives the same mixture. The copies are then
    shuffled over all partitions. Null is a source of its own, which only
    ``temperature`` can weigh. Sources without any text are dropped.

    Returns the columns of ``docs`` and the number of the copy, from 1, as
    ``copy_column`` (which takes the place of a column of that name), or without it if None.
    """
    rates = stored(repetition_rates(docs, weights, temperature, epochs), "rates")
    # The document travels as one struct, so that its columns may have any name.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce("doc_id", F.xxhash64("text")).alias("name"),
                       F.col("source").alias("of"))
    point = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "name"), 11) * F.lit(2.0 ** -53)
    drawn = (rows.withColumn("point", point).join(rates, F.col("of").eqNullSafe(F.col("source")))
             .withColumn("copies", F.size(F.filter("steps", lambda s: s <= F.col("point")))).where("copies > 0"))
    copies = drawn.select("row", "name", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    mixed = (copies.withColumn("place", F.xxhash64(F.lit(seed + 1), "name", "copy"))
             .repartition(F.col("place")).sortWithinPartitions("place"))
    columns = [F.col(f"row.{c}") for c in docs.columns if c != copy_column]
    return mixed.select(*columns, *([F.col("copy").alias(copy_column)] if copy_column else []))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One epoch of all documents, with small sources lifted."""
    return mix_sources(documents(spark, data_dir))
