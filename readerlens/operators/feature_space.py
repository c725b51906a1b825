"""Nearest rows, and regression from them, in a space of any numeric features.

A sample of the rows is halved again and again at the median of its widest feature. The
boxes left over hold all rows, a few thousand each, and a query meets the rows of its own
box first. Its k-th distance there tells which other boxes can hold a closer row, so
most boxes are never compared with it, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerlens.operators.ranking import top_k_within
from readerlens.session import checkpoint_root

SAMPLE_ROWS = 20_000
MAX_BOXES = 1024
# Rows that a box holds on average, as far as MAX_BOXES allows.
BOX_ROWS = 4000
# Rows, and queries, that one task compares at a time.
BLOCK_ROWS = 20_000
# Distances are compared after rounding to this many decimals.
DECIMALS = 9

_FOUND = "qid bigint, id bigint, distance double"


class Boxes:
    """A tree of median splits, and the extent and size of the rows in each of its boxes."""

    def __init__(self, sample: np.ndarray, boxes: int):
        self.splits: list[tuple[int, float, int, int]] = []  # feature, bound, and the nodes on both sides
        self.root, self.count = self._grow(sample, boxes), 0

    def _grow(self, rows: np.ndarray, boxes: int) -> int:
        """The number of a new split, or -1 for a box."""
        if boxes < 2 or len(rows) < 2:
            return -1
        feature = int(np.argmax(rows.max(axis=0) - rows.min(axis=0)))
        bound = float(np.median(rows[:, feature]))
        below = rows[:, feature] < bound
        if not below.any():  # the median is the smallest value
            below = rows[:, feature] <= bound
            bound = float(np.nextafter(bound, np.inf))
        if below.all():
            return -1
        self.splits.append(())
        node = len(self.splits) - 1
        self.splits[node] = (feature, bound, self._grow(rows[below], boxes // 2), self._grow(rows[~below], boxes - boxes // 2))
        return node

    def of(self, x: np.ndarray) -> np.ndarray:
        """The box of each row: twice its last split, plus one for the upper side."""
        box = np.zeros(len(x), np.int64)
        waiting = [(self.root, np.arange(len(x)))]
        while waiting:
            node, rows = waiting.pop()
            if node < 0 or not len(rows):
                continue
            feature, bound, low, high = self.splits[node]
            upper = x[rows, feature] >= bound
            box[rows] = 2 * node + upper
            waiting += [(low, rows[~upper]), (high, rows[upper])]
        return box

    def measure(self, summary: list) -> None:
        """Take over each box's number, row count, and smallest and largest value of each feature."""
        self.ids = np.array([r["box"] for r in summary], np.int64)
        self.rows = np.array([r["n"] for r in summary], np.int64)
        self.low, self.high = (np.array([r[side] for r in summary], float) for side in ("low", "high"))

    def reached(self, x: np.ndarray, k: int, radius: float | None) -> np.ndarray:
        """The nearest boxes that hold ``k`` rows together or, given a ``radius``, all others within it."""
        distance = np.linalg.norm(np.maximum(0, np.maximum(self.low - x, x - self.high)), axis=1)
        order = np.argsort(distance, kind="stable")
        first = int(np.searchsorted(np.cumsum(self.rows[order]), k)) + 1
        if radius is None:
            return self.ids[order[:first]]
        return self.ids[order[first:][distance[order[first:]] <= radius + 10.0 ** -DECIMALS]]


def _solver(k: int):
    def solve(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            x, ids = np.stack(rows["x"].to_numpy()), rows["id"].to_numpy()
            for qid, q in zip(queries["qid"], queries["x"]):
                distance = np.round(np.sqrt(((x - q) ** 2).sum(axis=1)), DECIMALS)
                at = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1]) if len(x) > k else np.arange(len(x))
                at = at[np.lexsort((ids[at], distance[at]))][:k]
                out.append(pd.DataFrame({"qid": qid, "id": ids[at], "distance": distance[at]}))
        return pd.concat(out) if out else pd.DataFrame({"qid": [], "id": [], "distance": []}).astype({"qid": "int64", "id": "int64"})

    return solve


def _compared(boxes: Boxes, rows: DataFrame, queries: DataFrame, k: int, first: bool) -> DataFrame:
    """The ``k`` nearest rows of each query in every block of rows that it is sent to."""
    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            to = [boxes.reached(np.asarray(x), k, None if first else r).tolist() for x, r in zip(b["x"], b["radius"])]
            yield b[["qid", "x"]].assign(box=to)

    checkpoint_root(rows.sparkSession)
    sent = (queries.mapInPandas(route, "qid bigint, x array<double>, box array<bigint>")
            .select("qid", "x", F.explode("box").alias("box"))).checkpoint()
    sizes = dict(zip(boxes.ids.tolist(), boxes.rows.tolist()))
    cuts = [(box, 1 + sizes[box] // BLOCK_ROWS, 1 + n // BLOCK_ROWS) for box, n in sent.groupBy("box").count().collect()]
    table = F.broadcast(rows.sparkSession.createDataFrame(cuts, "box bigint, blocks int, parts int"))

    def share(key: str, count: str) -> Column:
        return F.pmod(F.xxhash64(key), F.col(count)).cast("int")

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    key = ["box", "block", "part"]
    # toDF names the columns anew, so that the two sides of the join can be told apart.
    asking = sent.join(table, "box").select("box", each("blocks"), share("qid", "parts"), "qid", "x").toDF(*key, "qid", "x")
    held = rows.join(table, "box").select("box", share("id", "blocks"), each("parts"), "id", "x").toDF(*key, "id", "x")
    return asking.groupBy(*key).cogroup(held.groupBy(*key)).applyInPandas(_solver(k), _FOUND)


def nearest_rows(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest ``rows`` (``id, x``) of each of the ``queries`` (``qid, x``) by Euclidean distance.

    ``x`` is an array of doubles, of one length and without nulls; ids are bigint and tell rows apart.
    Returns ``qid, rank, id, distance``; ties go to the smaller id, and with fewer rows all are returned.
    """
    checkpoint_root(rows.sparkSession)
    total = rows.count()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("x").collect()
    width = len(sample[0]["x"]) if sample else 1
    boxes = Boxes(np.array([r["x"] for r in sample], float).reshape(-1, width), min(MAX_BOXES, 1 + total // BOX_ROWS))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(box=boxes.of(np.stack(b["x"].to_numpy())) if len(b) else [])

    placed = rows.select("id", "x").mapInPandas(assign, "id bigint, x array<double>, box bigint").checkpoint()
    ends = [F.array(*[f(F.col("x")[i]) for i in range(width)]).alias(side) for side, f in (("low", F.min), ("high", F.max))]
    summary = placed.groupBy("box").agg(F.count(F.lit(1)).alias("n"), *ends).collect()
    if not summary:
        return queries.select("qid", F.lit(1).alias("rank"), F.col("qid").alias("id"), F.lit(0.0).alias("distance")).limit(0)
    boxes.measure(summary)
    order = [F.col("distance").asc(), F.col("id").asc()]
    own = top_k_within(_compared(boxes, placed, queries.select("qid", "x", F.lit(0.0).alias("radius")), k, True), ["qid"], order, k).checkpoint()
    radius = own.where(F.col("rank") == k).select("qid", F.col("distance").alias("radius"))
    again = queries.select("qid", "x").join(radius, "qid", "left").fillna(float("inf"), ["radius"])
    return top_k_within(own.drop("rank").unionByName(_compared(boxes, placed, again, k, False)), ["qid"], order, k).select(
        "qid", "rank", "id", "distance")


def standard_features(train: DataFrame, rows: DataFrame, features: list[str], name: str = "x") -> DataFrame:
    """Add ``name``: the ``features`` of ``rows`` in units of their deviation over ``train``, from its mean.

    A null becomes the mean; a feature that is constant or wholly null in ``train`` is 0 everywhere.
    """
    value = {f: F.col(f).cast("double") for f in features}
    stats = train.agg(F.count(F.lit(1)).alias("rows"), *[g(value[f]).alias(f"{g.__name__}_{i}") for i, f in enumerate(features)
                                                        for g in (F.count, F.avg, F.var_pop, F.min, F.max)]).first()
    scaled = []
    for i, f in enumerate(features):
        known, mean, variance, low, high = (stats[f"{g}_{i}"] for g in ("count", "avg", "var_pop", "min", "max"))
        # Nulls at the mean add rows but no deviation.
        deviation = (variance * known / stats["rows"]) ** 0.5 if known else 0.0
        scaled.append(F.coalesce((value[f] - mean) / deviation, F.lit(0.0)) if low != high and deviation else F.lit(0.0))
    return rows.withColumn(name, F.array(*scaled))


def predict_from_nearest(train: DataFrame, test: DataFrame, features: list[str], k: int = 5, key: str = "id", label: str = "rating") -> DataFrame:
    """``test`` with ``predicted``, the mean ``label`` of its ``k`` nearest rows of ``train``.

    Both have ``key`` (bigint, no value twice in a table) and the numeric ``features``, which are standardized over ``train``.
    Ties go to the smaller key. Without train rows, ``predicted`` is null.
    """
    near = nearest_rows(standard_features(train, train, features).select(F.col(key).alias("id"), "x"),
                        standard_features(train, test, features).select(F.col(key).alias("qid"), "x"), k)
    means = near.join(train.select(F.col(key).alias("id"), F.col(label).alias("_label")), "id").groupBy(F.col("qid").alias(key)).agg(
        F.avg("_label").alias("predicted"))
    return test.join(means, key, "left")
