"""Global and per-group numbering that does not funnel a group into one task.

``row_number()`` over a window needs every row of a partition key in one
task; a reader holding a tenth of all rows would make that task the whole
job. Here rows are range-partitioned by the full order (so a hot group spans
many partitions), numbered by position inside each partition, and shifted by
the row counts of the preceding partitions. The partition counts are the
only thing that reaches the driver (one number per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_POS_BITS = 33


def global_row_number(df: DataFrame, order: list[Column], name: str = "rn") -> DataFrame:
    """Add ``name``: 1-based position of each row in the total ``order``.

    The sorted, position-tagged rows are checkpointed (reliably, to the
    session's checkpoint folder) so recomputation cannot reshuffle positions.
    """
    spark = df.sparkSession
    from readerlens.session import checkpoint_root
    checkpoint_root(spark)
    tagged = (df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_pid", F.shiftright(F.col("_mid"), _POS_BITS).cast("int"))).checkpoint()
    counts = sorted((r["_pid"], r["n"]) for r in tagged.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for pid, n in counts:
        offsets.append((pid, total))
        total += n
    off = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _off bigint")
    pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _POS_BITS)
    return (tagged.join(F.broadcast(off), "_pid")
            .withColumn(name, F.col("_off") + pos + F.lit(1))
            .drop("_mid", "_pid", "_off"))


def rank_within(df: DataFrame, group: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: 1-based row number inside each ``group`` by ``order``.

    Equivalent to ``row_number() over (partition by group order by order)``
    but computed from one global numbering, so hot groups are spread out.
    """
    numbered = global_row_number(df, [F.col(g) for g in group] + order, "_grn")
    first = numbered.groupBy(*group).agg(F.min("_grn").alias("_gfirst")).select(
        *[F.col(g).alias(f"_k_{g}") for g in group], "_gfirst")
    same = [F.col(g).eqNullSafe(F.col(f"_k_{g}")) for g in group]
    return (numbered.join(first, same)
            .withColumn(name, F.col("_grn") - F.col("_gfirst") + 1)
            .drop("_grn", "_gfirst", *[f"_k_{g}" for g in group]))


def top_k_within(df: DataFrame, group: list[str], order: list[Column], k: int,
                 name: str = "rank") -> DataFrame:
    """Keep ranks 1..k per group.

    ``row_number() <= k`` lets Spark insert a partial window group limit
    before the shuffle, so each map task forwards at most k rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def dense_index(df: DataFrame, col: str, name: str) -> DataFrame:
    """Map each distinct ``col`` value to a dense 0-based index in ascending order."""
    ids = df.select(col).where(F.col(col).isNotNull()).distinct()
    return global_row_number(ids, [F.col(col)], "_rn").select(
        col, (F.col("_rn") - 1).cast("int").alias(name))
