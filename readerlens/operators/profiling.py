"""Profiles of tables and columns: counts, shapes, quantiles, histograms,
correlations and activity curves. Each is one or two aggregation passes;
only bounded results (a row per column, bin or percentage) are produced."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from readerlens.operators.common import scalar_row
from readerlens.operators.ranking import top_k_within
from readerlens.operators.selection import group_sizes, values_at


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(c) for c in cols])
    long = agg.unpivot("__rows", cols, "column_name", "non_null")
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    type_col = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(types[c]))])
    pos_col = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i + 1))])
    return long.select(F.lit(table_name).alias("table_name"), "column_name",
                       type_col[F.col("column_name")].alias("data_type"),
                       pos_col[F.col("column_name")].cast("int").alias("position"),
                       F.col("non_null").cast("bigint"), F.col("__rows").cast("bigint").alias("rows"))


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> dict[str, list[float | None]]:
    """Linear-interpolated quantiles at positions p * (n - 1) of each column's sorted values.

    The values at those positions are found by counting, all columns at once; nothing is sorted.
    """
    values = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, "g", "v").where(F.col("v").isNotNull())
    sizes = group_sizes(values, "g")
    spots = {c: [p * (sizes[c] - 1) for p in probs] for c in cols if c in sizes}
    places = values_at(values, {c: [f(h) + 1 for h in spots[c] for f in (math.floor, math.ceil)] for c in spots})

    def between(c: str, h: float) -> float:
        low, high = places[c, math.floor(h) + 1].value, places[c, math.ceil(h) + 1].value
        return low + (h - math.floor(h)) * (high - low)

    return {c: [between(c, h) for h in spots[c]] if c in spots else [None] * len(probs) for c in cols}


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample std, min, exact linear quartiles and max, bround to 2."""
    spark = df.sparkSession
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    row = df.agg(*aggs).first()
    rows, quartiles = [], exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    for c in cols:
        q = quartiles[c]
        rows.append((c, int(row[f"{c}__count"]), row[f"{c}__mean"], row[f"{c}__std"], row[f"{c}__min"],
                     q[0], q[1], q[2], row[f"{c}__max"]))
    stats = spark.createDataFrame(rows, "column_name string, count bigint, mean double, std double, "
                                        "min double, q25 double, q50 double, q75 double, max double")
    return stats.select("column_name", "count", *[F.bround(n, 2).alias(n) for n in
                                                   ("mean", "std", "min", "q25", "q50", "q75", "max")])


def distinct_values(df: DataFrame, column: str, label: str) -> DataFrame:
    return df.select(F.lit(label).alias("column_name"),
                     F.col(column).cast("string").alias("value")).distinct()


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Frequency of each non-null value of each column, in one shuffle."""
    stacked = df.select(*[F.col(c).cast("string").alias(c) for c in cols]) \
        .unpivot([], cols, "column_name", "value")
    return (stacked.where(F.col("value").isNotNull()).groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def top_values(df: DataFrame, cols: list[str], k: int = 25) -> DataFrame:
    counts = value_counts(df, cols)
    ranked = top_k_within(counts, ["column_name"], [F.col("n").desc(), F.col("value").asc()], k)
    return ranked.select("column_name", "value", "n", F.col("rank").cast("int"))


def equal_width_histogram(values: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Bins 1..bins over [min, max] (last bin closed); [min-0.5, min+0.5] when min == max."""
    spark = values.sparkSession
    mm = scalar_row(values.agg(F.min(col).alias("lo"), F.max(col).alias("hi")))
    lo, hi = mm.get("lo"), mm.get("hi")
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, n bigint")
    lo, hi = float(lo), float(hi)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    span = hi - lo
    b = F.least(F.floor((F.col(col).cast("double") - F.lit(lo)) * F.lit(float(bins)) / F.lit(span))
                + 1, F.lit(bins)).cast("int")
    counts = values.where(F.col(col).isNotNull()).groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(span) / F.lit(float(bins))).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(span) / F.lit(float(bins))).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair over rows where both are non-null."""
    aggs, names = [], []
    for a in cols:
        for b in cols:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
            tag = f"{a}__{b}"
            names.append((a, b, tag))
            aggs += [F.count_if(both).alias(f"{tag}__n"), F.covar_pop(xa, xb).alias(f"{tag}__cv"),
                     F.var_pop(xa).alias(f"{tag}__va"), F.var_pop(xb).alias(f"{tag}__vb")]
    row = df.agg(*aggs)
    parts = []
    for a, b, tag in names:
        n, cv, va, vb = (F.col(f"{tag}__{s}") for s in ("n", "cv", "va", "vb"))
        ok = (n >= 2) & (va > 0) & (vb > 0)
        val = F.lit(1.0) if a == b else F.greatest(F.lit(-1.0), F.least(
            F.lit(1.0), F.try_divide(cv, F.sqrt(va * vb))))
        parts.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                              F.when(ok, val).cast("double").alias("corr")))
    return row.select(F.inline(F.array(*parts)))


def activity_curve(counts: DataFrame, count_col: str, step: int = 10,
                   group_label: str = "users") -> DataFrame:
    """Smallest count among the top ceil(pct * N / 100) entities, pct = step .. 100.

    Entities are first reduced to a histogram (entities per count value),
    whose size is bounded by the number of distinct counts; a running sum
    over it, then one conditional max per percentage, gives the curve.
    """
    spark = counts.sparkSession
    from pyspark.sql.window import Window
    hist = counts.groupBy(count_col).agg(F.count(F.lit(1)).alias("k"))
    total = scalar_row(hist.agg(F.sum("k").alias("t"))).get("t") or 0
    pcts = list(range(step, 101, step))
    if total == 0:
        return spark.createDataFrame([], f"pct int, {group_label} bigint, min_interactions bigint")
    w = Window.orderBy(F.col(count_col).desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("cum", F.sum("k").over(w))
    need = {p: math.ceil(p * total / 100) for p in pcts}
    row = cum.agg(*[F.max(F.when(F.col("cum") >= need[p], F.col(count_col))).alias(f"p{p}")
                    for p in pcts]).first()
    return spark.createDataFrame([(p, need[p], row[f"p{p}"]) for p in pcts],
                                 f"pct int, {group_label} bigint, min_interactions bigint")


def data_quality(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls, exact distinct counts and text lengths per column."""
    cols = df.columns
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in cols:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
                 F.count_distinct(F.col(c)).alias(f"{c}__distinct")]
        if c in text:
            aggs += [F.min(F.length(c)).alias(f"{c}__minl"), F.max(F.length(c)).alias(f"{c}__maxl")]
    stats = df.agg(*aggs)
    distinct_rows = df.distinct().count()
    # One aggregate row, unpivoted into one row per column.
    per_column = [F.struct(
        F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
        F.col("__rows").cast("bigint").alias("rows"), F.col(f"{c}__nulls").cast("bigint").alias("nulls"),
        F.col(f"{c}__distinct").cast("bigint").alias("distinct"),
        (F.col(f"{c}__minl") if c in text else F.lit(None)).cast("int").alias("min_length"),
        (F.col(f"{c}__maxl") if c in text else F.lit(None)).cast("int").alias("max_length"),
        (F.col("__rows") - F.lit(distinct_rows)).cast("bigint").alias("duplicate_rows")) for c in cols]
    return stats.select(F.inline(F.array(*per_column)))
