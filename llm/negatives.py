"""Hard negatives for contrastive training, found with an inverted multi-index.

Each half of the vectors has a codebook of its own, and a pair of codes, one for each
half, is a cell. The score of an anchor with any row of a cell is at most the sum of
two half scores: that of the anchor with the code, plus its length times the
code's radius. A heap walks the cells from the highest sum on, and an anchor's
search ends where no cell left can change the rows it has found.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.nearest import best_rows, inner_products
from llm.tables import stored
from readerlens.operators.ranking import top_k_within

# Rows that the codebooks are fitted on. All rows are indexed.
SAMPLE_ROWS = 8192
MAX_CODES = 64
# Rows that a cell holds on average, as far as MAX_CODES allows.
CELL_ROWS = 1000
# Rows that an anchor meets before its other cells are judged by their bounds.
FIRST_ROWS = 2000
# Rows, and anchors, that one task compares at a time.
BLOCK_ROWS = 20_000

_ROW = "vec_id bigint, v array<bigint>, label int"
_FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"


def fit_codebook(half: np.ndarray, codes: int, passes: int = 12) -> np.ndarray:
    """At most ``codes`` centres of the rows of ``half``, by k-means from evenly spaced rows."""
    centres = np.unique(half, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(codes, len(centres))).astype(int)].astype(float)
    for _ in range(passes):
        nearest = ((centres ** 2).sum(axis=1) - 2 * half @ centres.T).argmin(axis=1)
        for i in np.unique(nearest):
            centres[i] = half[nearest == i].mean(axis=0)
    return centres


def halves(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return x[..., :x.shape[-1] // 2], x[..., x.shape[-1] // 2:]


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """Every pair of codes with the sum of its two half bounds, the highest sum first."""
    a, b = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    heap = [(-(first[a[0]] + second[b[0]]), 0, 0)]
    while heap:
        bound, i, j = heappop(heap)
        yield -bound, int(a[i]), int(b[j])
        if j + 1 < len(b):
            heappush(heap, (-(first[a[i]] + second[b[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heappush(heap, (-(first[a[i + 1]] + second[b[0]]), i + 1, 0))


class Cells:
    """The codebooks of both halves with their radii, and the number of rows in each cell.

    ``sample`` holds the vectors that the codebooks are fitted on.
    """

    def __init__(self, sample: list[list[int]], codes: int):
        lengths: dict[int, list] = {}
        for v in sample:
            lengths.setdefault(len(v), []).append(v)
        self.books = {d: tuple(fit_codebook(h, codes) for h in halves(np.array(rows, float))) for d, rows in lengths.items()}
        self.sizes: dict[str, int] = {}
        self.radii: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def add(self, cell: str, size: int, *off: float) -> None:
        """Count a cell, whose rows lie at most ``off`` from its two codes."""
        self.sizes[cell] = size
        d, *pair = map(int, cell.split(" "))
        radii = self.radii.setdefault(d, tuple(np.full(len(c), -np.inf) for c in self._books(d)))
        for half in (0, 1):
            radii[half][pair[half]] = max(radii[half][pair[half]], off[half])

    def _books(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The codebooks for vectors of ``length``; one code at zero where the sample had none."""
        return self.books.get(length) or tuple(np.zeros((1, h.shape[-1])) for h in halves(np.zeros(length)))

    def assign(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            lengths, cell, off = b["v"].map(len).to_numpy(), np.empty(len(b), object), np.zeros((2, len(b)))
            for d in np.unique(lengths):
                at = np.flatnonzero(lengths == d)
                codes = []
                for half, (x, centres) in enumerate(zip(halves(np.stack(b["v"].to_numpy()[at]).astype(float)), self._books(int(d)))):
                    codes.append(((centres ** 2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1))
                    off[half, at] = np.linalg.norm(x - centres[codes[-1]], axis=1)
                cell[at] = [f"{d} {i} {j}" for i, j in zip(*codes)]
            yield b.assign(cell=cell, first_off=off[0], second_off=off[1])

    def walk(self, v: np.ndarray, least: float) -> Iterator[tuple[str, bool]]:
        """The cells that can hold a score of ``least`` or more with ``v``, from the highest
        bound on, and whether each is among the first that together hold ``FIRST_ROWS`` rows."""
        if len(v) not in self.radii:
            return
        bounds = []
        for x, centres, radius in zip(halves(np.asarray(v, float)), self._books(len(v)), self.radii[len(v)]):
            norm = np.linalg.norm(x)
            bounds.append(centres @ x + norm * radius * (1 + 1e-9) + 1e-6)
        met = 0
        for bound, i, j in cells_by_bound(*bounds):
            if bound < least:
                return
            size = self.sizes.get(f"{len(v)} {i} {j}", 0)
            if size:
                yield f"{len(v)} {i} {j}", met < FIRST_ROWS
                met += size


def _indexed(vectors: DataFrame) -> tuple[Cells, DataFrame]:
    """The cells of ``vectors``, and all rows stored with their cell."""
    codes = int(min(MAX_CODES, max(2, (vectors.count() / CELL_ROWS) ** 0.5)))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("v").collect()
    cells = Cells([v for (v,) in sample], codes)
    rows = stored(vectors.mapInPandas(cells.assign, _ROW + ", cell string, first_off double, second_off double"), "cells")
    for summary in rows.groupBy("cell").agg(F.count("*"), F.max("first_off"), F.max("second_off")).collect():
        cells.add(*summary)
    return cells, rows


def _visit(cells: Cells, rows: DataFrame, anchors: DataFrame, first: bool, solve) -> DataFrame:
    """Apply ``solve`` to anchors and rows that meet in a cell.

    ``rows`` are all rows with their cell; ``anchors`` have the columns of a row, ``wanted`` and ``least``. They go to their first cells,
    or to all others that reach ``least``. Crowded cells are cut into blocks of rows and of anchors.
    """
    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            sent = [(i, cell) for i, v, least in zip(b["vec_id"], b["v"], b["least"])
                    for cell, early in cells.walk(v, least) if early == first]
            yield pd.DataFrame(sent, columns=["vec_id", "cell"]).astype({"vec_id": "int64", "cell": object})

    spark = anchors.sparkSession
    routes = stored(anchors.select("vec_id", "v", "least").mapInPandas(route, "vec_id bigint, cell string"), "routes")
    cuts = [(cell, 1 + cells.sizes[cell] // BLOCK_ROWS, 1 + n // BLOCK_ROWS) for cell, n in routes.groupBy("cell").count().collect()]
    table = F.broadcast(spark.createDataFrame(cuts, "cell string, blocks int, parts int"))

    def share(count: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    key = ["cell", "block", "part"]
    # toDF names the columns anew, so that the two sides of the join can be told apart.
    asking = (routes.join(table, "cell").join(anchors, "vec_id")
              .select("cell", each("blocks"), share("parts"), "vec_id", "v", "label", "wanted").toDF(*key, "vec_id", "v", "label", "wanted"))
    held = rows.join(table, "cell").select("cell", share("blocks"), each("parts"), "vec_id", "v", "label").toDF(*key, "vec_id", "v", "label")
    return asking.groupBy(*key).cogroup(held.groupBy(*key)).applyInPandas(solve, _FOUND).distinct()


def _solver(accept, k: int):
    """For each anchor and each of its ``wanted`` rows, the ``k`` best scores among the rows that ``accept`` lets pass."""
    def solve(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(anchors) and len(rows):
            x, ids, labels = np.stack(rows["v"].to_numpy()), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            for start in range(0, len(anchors), 256):
                part = anchors.iloc[start:start + 256]
                for scores, anchor, label, wanted in zip(inner_products(np.stack(part["v"].to_numpy()), x), part["vec_id"], part["label"], part["wanted"]):
                    for w in wanted:
                        at = np.flatnonzero(accept(scores, labels == label, w["score"]) & (ids != anchor))
                        at = at[best_rows(scores[at], ids[at], k)]
                        out += zip([anchor] * len(at), [w["vec_id"]] * len(at), [w["score"]] * len(at), ids[at], scores[at])
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "vec_id", "score"]).astype("int64")

    return solve


def _complete(index: tuple[Cells, DataFrame], anchors: DataFrame, accept, k: int, floor: Column) -> DataFrame:
    """The ``k`` best accepted rows for each wanted row of each anchor, with their ``rank``.

    After its first cells, an anchor needs only those that reach the lowest of its k-th scores, or ``floor``
    where it has found fewer.
    """
    group, order = ["anchor_id", "positive_id"], [F.desc("score"), F.asc("vec_id")]
    solve = _solver(accept, k)
    found = stored(top_k_within(_visit(*index, anchors, True, solve), group, order, k), "found")
    reached = found.where(F.col("rank") == k).select("anchor_id", "positive_id", "score")
    asked = anchors.select(F.col("vec_id").alias("anchor_id"), F.explode("wanted").alias("w"), floor.alias("floor"))
    least = (asked.select("anchor_id", F.col("w.vec_id").alias("positive_id"), "floor").join(reached, group, "left")
             .groupBy("anchor_id").agg(F.min(F.coalesce("score", "floor")).cast("double").alias("least")))
    again = anchors.drop("least").join(least.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    return top_k_within(found.drop("rank").unionByName(_visit(*index, stored(again, "anchors"), False, solve)), group, order, k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90)) -> DataFrame:
    """Rows of another label that score high with an anchor, but clearly lower than its positives.

    ``vectors`` has ``vec_id`` (bigint), ``v`` (array of bigint) and ``label`` (int); rows with a null in any of
    them take no part, other columns are not read, and vectors of different lengths are never
    compared. A score is the inner product with the anchor. An anchor's positives are its ``positives`` best
    other rows of the same label. For each of them, the result holds the ``negatives`` best rows of other labels that
    score between the two percentages ``window`` of the positive's score; ties go to the smaller vec_id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. An anchor without
    positives, and a positive without rows in its window (always so if its score is below 0), has no rows. Equal
    rows count once; where rows with one vec_id differ, the first by label and vector is the anchor, and all can be found.
    """
    low, high = window
    rows = vectors.select("vec_id", "v", F.col("label").cast("int").alias("label"), is_anchor.alias("is_anchor")).where(
        "vec_id is not null and v is not null and label is not null")
    index = _indexed(rows.drop("is_anchor"))
    none = F.array(F.struct(F.lit(-1).cast("bigint").alias("vec_id"), F.lit(0).cast("bigint").alias("score")))
    anchors = stored(rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("a"))
                     .select("vec_id", "a.v", "a.label", none.alias("wanted"), F.lit(float("-inf")).alias("least")), "anchors")
    best = _complete(index, anchors, lambda scores, same, _: same, positives, F.lit(float("-inf")))

    # Scores in a window are at least its lower end, so no cell below the lowest window is needed.
    wanted = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("wanted"))
    lowest = F.array_min("wanted.score") * (low / 100) - 1
    paired = stored(anchors.drop("wanted", "least").join(wanted, "vec_id").withColumn("least", lowest), "anchors")
    found = _complete(index, paired, lambda scores, same, positive: ~same & (100 * scores >= low * positive) & (100 * scores <= high * positive),
                      negatives, F.col("least"))
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
