"""Exact k-nearest-neighbor regression over two integer features.

Rows are points of the plane (user_id, item_key). A tree of median splits deals
them into boxes of a few thousand rows. A query is compared with the rows of its own
box, and its k-th distance there tells which other boxes can hold a closer row: mostly
none. So a query meets a few boxes, however many rows and far outliers there are.

Squared distances are compared as whole numbers, so that ties are decided exactly;
they go to the smaller user_id, then item_key, then rating.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerlens.operators.feature_space import Boxes
from readerlens.operators.ranking import top_k_within
from readerlens.session import new_folder

# Rows that a box holds on average, as far as MAX_BOXES allows, and sampled rows for each box.
BOX_ROWS = 4000
MAX_BOXES = 8192
SAMPLED = 16
# Distances that a task holds at a time.
COMPARED_AT_ONCE = 2_000_000
# More than the rounding errors of a squared distance.
_SLACK = 1 + 1e-9

_NEAR = "near array<struct<high: bigint, low: bigint, user_id: bigint, item_key: bigint, rating: int>>"
_NEAR_TYPE = pa.list_(pa.struct([("high", pa.int64()), ("low", pa.int64()), ("user_id", pa.int64()),
                                 ("item_key", pa.int64()), ("rating", pa.int32())]))


def _squared(dx: np.ndarray, dy: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``dx * dx + dy * dy``, which may exceed 64 bits: how often 2**62 goes into it, and the rest."""
    high = low = 0
    for d in (np.abs(dx), np.abs(dy)):
        a, b = d >> 31, d & (1 << 31) - 1
        middle = 2 * a * b
        rest = ((middle & (1 << 31) - 1) << 31) + b * b
        high = high + a * a + (middle >> 31) + (rest >> 62)
        low = low + (rest & (1 << 62) - 1)
    return high + (low >> 62), low & (1 << 62) - 1


def _nearest_held(asked: pa.Table, held: pa.Table, k: int, within: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The ``k`` nearest held rows of each query, none beyond the squared distance ``within``, and the squared
    distance of the k-th, infinite if there are fewer."""
    qx, qy, q_fold = (asked[c].to_numpy() for c in ("q_user", "q_key", "q_fold"))
    x, y, rating, fold = (held[c].to_numpy() for c in ("user_id", "item_key", "rating", "fold"))
    at_once, columns, sizes, last = max(1, COMPARED_AT_ONCE // max(1, len(x))), [], [], np.full(len(qx), np.inf)
    for a in range(0, len(qx), at_once) if len(x) else ():
        q = slice(a, a + at_once)
        d = (x - qx[q, None]).astype(float) ** 2 + (y - qy[q, None]).astype(float) ** 2
        d[fold == q_fold[q, None]] = np.inf
        if len(x) >= k:
            last[q] = np.partition(d, k - 1, axis=1)[:, k - 1]
        of, row = np.nonzero((d <= np.minimum(last[q], within[q])[:, None] * _SLACK) & np.isfinite(d))
        high, low = _squared(x[row] - qx[q][of], y[row] - qy[q][of])
        order = np.lexsort((rating[row], y[row], x[row], low, high, of))
        n = np.bincount(of, minlength=len(d))
        order = order[np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n) < k]
        row = row[order]
        columns.append((high[order], low[order], x[row], y[row], rating[row]))
        sizes.append(np.minimum(n, k))
    if not columns:
        return pa.array([[]] * len(qx), _NEAR_TYPE), last
    fields = list(_NEAR_TYPE.value_type)
    values = pa.StructArray.from_arrays([pa.array(np.concatenate(c), f.type) for c, f in zip(zip(*columns), fields)], fields=fields)
    ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, values), last


class _Plane(Boxes):
    """Boxes of training rows; ``spare`` counts the rows of each that any query may use, whatever its fold."""

    def others(self, points: np.ndarray, own: int, k: int, last: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """The boxes besides ``own`` that may hold a row among the ``k`` nearest of each point, and the squared
        distance that such a row cannot exceed. ``last`` is that of the k-th row in the own box."""
        to, within = [], last.copy()
        for i, p in enumerate(points):
            if np.isinf(last[i]):  # Boxes that lie wholly within some distance hold k rows together.
                farthest = (np.maximum(np.abs(self.low - p), np.abs(self.high - p)) ** 2).sum(axis=1)
                order = np.argsort(farthest)
                enough = np.searchsorted(np.cumsum(self.spare[order]), k)
                within[i] = farthest[order[enough]] if enough < len(order) else np.inf
            gap = (np.maximum(0, np.maximum(self.low - p, p - self.high)) ** 2).sum(axis=1)
            to.append(self.ids[(gap <= within[i] * _SLACK) & (self.ids != own)])
        return to, within


def _dealt(train: DataFrame, k: int) -> tuple[DataFrame, _Plane]:
    """The rows that can be among the ``k`` nearest of any query, with their ``box``, and the boxes."""
    boxes = min(MAX_BOXES, 1 + train.count() // BOX_ROWS)
    sample = (train.orderBy(F.xxhash64("user_id", "item_key", "rating")).limit(SAMPLED * boxes)
              .select("user_id", "item_key").collect())
    plane = _Plane(np.array(sample, float).reshape(-1, 2), boxes)
    # Of equal points, k rows suffice.
    rows = top_k_within(train, ["user_id", "item_key", "fold"], [F.col("rating").asc()], k, "_r").drop("_r")
    path = new_folder(train.sparkSession, "boxes")
    _boxed(rows, plane, "user_id", "item_key").write.parquet(path)
    rows = train.sparkSession.read.parquet(path)
    counts = rows.groupBy("box", "fold").agg(F.count(F.lit(1)).alias("n"), *[
        F.array(*[f(c).cast("double") for c in ("user_id", "item_key")]).alias(side) for side, f in (("low", F.min), ("high", F.max))])
    summary = counts.groupBy("box").agg(F.sum("n").alias("n"), F.max(F.when(F.col("fold") >= 0, F.col("n"))).alias("fold"), *[
        F.array(*[f(F.col(side)[i]) for i in (0, 1)]).alias(side) for side, f in (("low", F.min), ("high", F.max))]).collect()
    plane.measure(summary)
    plane.low, plane.high = plane.low.reshape(-1, 2), plane.high.reshape(-1, 2)
    plane.spare = np.array([r["n"] - (r["fold"] or 0) for r in summary], np.int64)
    return rows, plane


def _boxed(df: DataFrame, plane: _Plane, x: str, y: str) -> DataFrame:
    def place(batches):
        for b in batches:
            points = np.stack([b.column(c).to_numpy(zero_copy_only=False) for c in (x, y)], axis=1).astype(float)
            yield b.append_column("box", pa.array(plane.of(points)))

    return df.mapInArrow(place, df.withColumn("box", F.lit(0).cast("bigint")).schema)


def nearest_lists(train: DataFrame, queries: DataFrame, k: int, fold: str | None = None) -> DataFrame:
    """``queries`` (qid, q_user, q_key and any other columns) with ``near``: the ``k`` nearest ``train`` rows
    (user_id, item_key, rating), nearest first. Each also has its squared distance, as ``high`` * 2**62 + ``low``.

    With ``fold``, both tables carry that column (int, not null, from 0), and a query is only compared with rows of
    other folds. Rows and queries without an item_key, and queries without any row, are left out.
    """
    rows = train.where("user_id is not null and item_key is not null").select(
        F.col("user_id").cast("bigint"), F.col("item_key").cast("bigint"), F.col("rating").cast("int"),
        (F.col(fold).cast("int") if fold else F.lit(-1)).alias("fold"))
    rows, plane = _dealt(rows, k)
    asked = queries.where("q_user is not null and q_key is not null").withColumn("q_fold", F.col(fold).cast("int") if fold else F.lit(-2))
    asked = _boxed(asked, plane, "q_user", "q_key")

    def own_box(asked: pa.Table, held: pa.Table) -> pa.Table:
        near, last = _nearest_held(asked, held, k, np.full(len(asked), np.inf))
        points = np.stack([asked[c].to_numpy() for c in ("q_user", "q_key")], axis=1).astype(float)
        to, within = plane.others(points, asked["box"][0].as_py() if len(asked) else -1, k, last)
        return (asked.append_column("near", near).append_column("others", pa.array(to, pa.list_(pa.int64())))
                .append_column("within", pa.array(within)))

    def other_box(asked: pa.Table, held: pa.Table) -> pa.Table:
        near, _ = _nearest_held(asked, held, k, asked["within"].to_numpy())
        return asked.select(["qid"]).append_column("more", near)

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in asked.schema)
    path = new_folder(train.sparkSession, "nearest")
    (asked.groupBy("box").cogroup(rows.groupBy("box"))
     .applyInArrow(own_box, f"{columns}, {_NEAR}, others array<bigint>, within double").write.parquet(path))
    first = train.sparkSession.read.parquet(path)
    sent = first.where("size(others) > 0").select(F.col("qid").cast("bigint"), "q_user", "q_key", "q_fold", "within", F.explode("others").alias("box"))
    more = (sent.groupBy("box").cogroup(rows.groupBy("box")).applyInArrow(other_box, f"qid bigint, {_NEAR.replace('near', 'more', 1)}")
            .where("size(more) > 0").groupBy("qid").agg(F.flatten(F.collect_list("more")).alias("more")))
    # Fields of ``near`` stand in the order in which neighbors are sorted.
    merged = (first.where("size(others) > 0").join(more, "qid", "left")
              .withColumn("near", F.when(F.col("more").isNull(), F.col("near")).otherwise(
                  F.slice(F.sort_array(F.concat("near", "more")), 1, k))))
    found = [*queries.columns, "near"]
    return first.where("size(others) = 0").select(*found).unionByName(merged.select(*found)).where("size(near) > 0")


def predict(train: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``queries`` with ``predicted``: the mean rating of the k nearest training rows."""
    total = F.aggregate("near", F.lit(0).cast("bigint"), lambda s, r: s + r["rating"])
    return nearest_lists(train, queries, k).withColumn("predicted", total / F.size("near")).drop("near")
