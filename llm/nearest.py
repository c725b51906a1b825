"""Exact top-k inner-product search by a join of Voronoi groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.tables import stored
from readerlens.operators.ranking import top_k_within

MAX_PIVOTS = 256
# Candidates that one task compares with its queries at a time.
BLOCK_ROWS = 20_000
# Queries that one task holds at a time.
BLOCK_QUERIES = 20_000

_RESULT = "query_id bigint, vec_id bigint, score bigint"


def whole_components(embedding: Column, factor: int) -> Column:
    """Each component times ``factor``, rounded down; null for a vector with a null or non-finite one."""
    x = F.transform(embedding, lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    return F.when(finite & (F.size(x) > 0), F.transform(x, lambda v: F.floor(v * factor).cast("bigint")))


def inner_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; in floating point only where that is exact."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * queries.shape[1]
    if largest < 2 ** 53:
        return (queries.astype(float) @ rows.astype(float).T).astype(np.int64)
    return queries @ rows.T


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def needed_groups(pivots: np.ndarray, query_radius: np.ndarray, radius: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Which data groups can hold one of the k best rows of any query of each query group.

    All points of a group lie within its radius of its pivot, which bounds every
    inner product between two groups from both sides. The lower bounds show a
    score that k rows are sure to reach; a group whose upper bound is below it
    is not needed.
    """
    norm = np.linalg.norm(pivots, axis=1)
    middle = pivots @ pivots.T
    spread = np.outer(query_radius, norm) + np.outer(norm, radius) + np.outer(query_radius, radius)
    spread += 1e-9 * (np.outer(norm, norm) + spread) + 1e-6
    needed = np.zeros(middle.shape, bool)
    for i in range(len(pivots)):
        low = middle[i] - spread[i]
        order = np.argsort(-low)
        enough = np.flatnonzero(np.cumsum(rows[order]) > k)  # one more than k: a query's own row does not count
        needed[i] = middle[i] + spread[i] >= (low[order[enough[0]]] if len(enough) else -np.inf)
    return needed & (rows > 0)


def blocks_of(rows: DataFrame, sent: list[tuple[int, int, int]], held: dict[tuple[int, int], int],
              asking: dict[tuple[int, int], int]) -> tuple[DataFrame, DataFrame]:
    """The queries and the candidates of each block pair, under ``length, to, block, part``.

    ``sent`` lists which group's queries go to which group, as ``(length, group, to)``;
    ``held`` and ``asking`` count the rows and queries of each ``(length, group)``. The
    candidates of a group are cut into blocks and the queries sent there into parts,
    both by a hash of the id, and every block meets every part.
    """
    arriving: dict[tuple[int, int], int] = {}
    for length, group, to in sent:
        arriving[length, to] = arriving.get((length, to), 0) + asking[length, group]
    cuts = {g: (1 + held[g] // BLOCK_ROWS, 1 + n // BLOCK_QUERIES) for g, n in arriving.items()}
    spark = rows.sparkSession
    route = spark.createDataFrame([(length, group, to, *cuts[length, to]) for length, group, to in sent],
                                  "length int, group bigint, to bigint, blocks int, parts int")
    targets = spark.createDataFrame([(*g, *cut) for g, cut in cuts.items()], "length int, group bigint, blocks int, parts int")

    def share_of(count: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    # toDF names the columns anew, so that the two sides of the join can be told apart.
    names = ["length", "to", "block", "part", "vec_id", "v"]
    queries = (rows.where("is_query").join(F.broadcast(route), ["length", "group"])
               .select("length", "to", each("blocks"), share_of("parts"), "vec_id", "v").toDF(*names))
    data = (rows.join(F.broadcast(targets), ["length", "group"])
            .select("length", "group", share_of("blocks"), each("parts"), "vec_id", "v").toDF(*names))
    return queries, data


def nearest_rows(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query vector with all other rows.

    ``vectors`` has ``vec_id`` (bigint) and ``v`` (array of bigint). Rows with a null
    in either take no part, and vectors of different lengths are never compared.

    Rows are grouped by their nearest pivot, drawn from the rows. Group radii bound
    the scores between groups, and a query is sent only to the groups that can hold
    one of its results. Rows and queries of a group are cut into blocks of bounded size,
    so that a crowded group is solved by many tasks. Returns ``query_id, rank, vec_id, score``;
    ties go to the smaller vec_id, and a query with fewer candidates has fewer rows.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "v", is_query.alias("is_query")).where("vec_id is not null and v is not null")
    total = vectors.count()
    drawn = (vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(1, min(MAX_PIVOTS, int(total ** 0.5) // 4)))
             .select("v").collect())
    pivots: dict[int, np.ndarray] = {}
    for (v,) in drawn:
        pivots.setdefault(len(v), []).append(v)
    pivots = {d: np.unique(np.array(p, float), axis=0) for d, p in pivots.items()}

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            length = b["v"].map(len).to_numpy()
            group, distance = np.zeros(len(b), np.int64), np.zeros(len(b))
            for d in np.unique(length):
                rows = np.flatnonzero(length == d)
                x, p = np.stack(b["v"].to_numpy()[rows]).astype(float), pivots.get(int(d), np.zeros((1, d)))
                group[rows] = ((p ** 2).sum(axis=1) - 2 * x @ p.T).argmin(axis=1)
                distance[rows] = np.linalg.norm(x - p[group[rows]], axis=1)
            yield b.assign(length=length, group=group, distance=distance)

    rows = stored(vectors.mapInPandas(assign, "vec_id bigint, v array<bigint>, is_query boolean, length int, "
                                              "group bigint, distance double"), "vectors")
    summary = rows.groupBy("length", "group").agg(
        F.count("*").alias("rows"), F.count_if("is_query").alias("queries"), F.max("distance").alias("radius"),
        F.max(F.when(F.col("is_query"), F.col("distance"))).alias("query_radius")).toPandas()
    sent = []
    for d, own in summary.groupby("length"):
        p = pivots.get(int(d), np.zeros((1, int(d))))
        s = own.set_index("group").reindex(range(len(p)))
        needed = needed_groups(p, s["query_radius"].fillna(0).to_numpy(), s["radius"].fillna(0).to_numpy(),
                               s["rows"].fillna(0).to_numpy(), k)
        for i in np.flatnonzero(s["query_radius"].notna()):
            sent += [(int(d), int(i), int(j)) for j in np.flatnonzero(needed[i])]
    groups = [(int(r.length), int(r.group)) for r in summary.itertuples()]
    queries, data = blocks_of(rows, sent, dict(zip(groups, map(int, summary["rows"]))), dict(zip(groups, map(int, summary["queries"]))))

    def solve(wanted: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(wanted) and len(held):
            x, ids = np.stack(held["v"].to_numpy()), held["vec_id"].to_numpy()
            for a in range(0, len(wanted), 256):
                part = wanted.iloc[a:a + 256]
                for q, scores in zip(part["vec_id"], inner_products(np.stack(part["v"].to_numpy()), x)):
                    others = np.flatnonzero(ids != q)
                    best = others[best_rows(scores[others], ids[others], k)]
                    out += zip([q] * len(best), ids[best], scores[best])
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")

    key = ["length", "to", "block", "part"]
    found = queries.groupBy(*key).cogroup(data.groupBy(*key)).applyInPandas(solve, _RESULT)
    return top_k_within(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner product, in steps of 1/256."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = table.select("vec_id", whole_components(F.col("embedding"), 256).alias("v"))
    return nearest_rows(vectors, F.col("vec_id") % 50 == 0)
