"""Jobs over the rating matrix: cells, centering, dense ids, reader
similarities, neighbor lists and neighbor-based recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerlens.operators import matrix, neighbors, similarity
from readerlens.operators.ranking import top_k_within
from readerlens.plans.cleaning import REPAIRED_ROWS_CTE
from readerlens.plans.prepared import materialized, prepared
from readerlens.sources.tables import read_table


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(spark, data_dir).cleaned


def popular(spark: SparkSession, data_dir: str,
            min_item_ratings: int = matrix.MIN_ITEM_RATINGS) -> DataFrame:
    """Cleaned rows of items with more than ``min_item_ratings`` rows, stored once."""
    return materialized(spark, data_dir, f"popular_{min_item_ratings}",
                        lambda: matrix.popular_rows(_cleaned(spark, data_dir), min_item_ratings))


def centered(spark: SparkSession, data_dir: str,
             min_item_ratings: int = matrix.MIN_ITEM_RATINGS) -> DataFrame:
    return materialized(spark, data_dir, f"centered_{min_item_ratings}",
                        lambda: matrix.center_by_item(matrix.cells(
                            popular(spark, data_dir, min_item_ratings))))


def recommend_from_neighbors(spark: SparkSession, data_dir: str, targets: DataFrame | None = None,
                             min_item_ratings: int = matrix.MIN_ITEM_RATINGS, k: int = 5
                             ) -> DataFrame:
    """For each target reader, the items its k nearest readers rated that it has not."""
    return neighbors.recommend_from_neighbors(popular(spark, data_dir, min_item_ratings), targets, k)


def dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix.dedupe_per_cell(_cleaned(spark, data_dir))


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix.cells(_cleaned(spark, data_dir))


def center_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return centered(spark, data_dir)


def dense_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model ratings (popular items) with dense reader and item indexes, stored once."""
    return materialized(spark, data_dir, "dense_ids", lambda: matrix.with_dense_ids(
        popular(spark, data_dir).select("user_id", "item_id", "rating")))


def user_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.cosine(centered(spark, data_dir), "centered")


def capped_pair_similarity(spark: SparkSession, data_dir: str, max_raters_per_task: int = 64
                           ) -> DataFrame:
    """Centered cosine where no task compares more than ``max_raters_per_task``
    raters of one item with as many others; raters beyond the cap go to
    further chunk pairs, so the result stays exact."""
    return similarity.cosine(centered(spark, data_dir), "centered", max_group=max_raters_per_task)


def similar_users(spark: SparkSession, data_dir: str, k: int = 5, min_sim: float = 0.0
                  ) -> DataFrame:
    return neighbors.similar_users(centered(spark, data_dir), k, min_sim)


def user_history(spark: SparkSession, data_dir: str, targets: DataFrame | None = None
                 ) -> DataFrame:
    return neighbors.user_history(popular(spark, data_dir), targets)


def knn_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """North American rows of popular items, one per (user, item) as in dedupe."""
    country = F.col("country")
    na = _cleaned(spark, data_dir).where(
        F.coalesce(country.contains("usa") | country.contains("canada"), F.lit(False)))
    pop = popular(spark, data_dir).select("item_id").distinct()
    return matrix.dedupe_per_cell(na.join(pop, "item_id", "left_semi")).select(
        "user_id", "item_id", "rating")


def knn_users(spark: SparkSession, data_dir: str, targets: DataFrame | None = None, k: int = 5
              ) -> DataFrame:
    return neighbors.knn_users(knn_rows(spark, data_dir), targets, k)


def user_jaccard(spark: SparkSession, data_dir: str, targets: DataFrame | None = None) -> DataFrame:
    return similarity.jaccard(_cleaned(spark, data_dir), targets)


def user_pearson(spark: SparkSession, data_dir: str, targets: DataFrame | None = None,
                 min_overlap: int = 2) -> DataFrame:
    return similarity.pearson(matrix.cells(_cleaned(spark, data_dir)), targets, min_overlap)


def recommend_top_items(spark: SparkSession, data_dir: str, k: int = 10, n: int = 10) -> DataFrame:
    nbrs = neighbors.similar_users(centered(spark, data_dir), k)
    return neighbors.recommend_top_items(popular(spark, data_dir), nbrs, n)


def cold_start_recommendations(spark: SparkSession, data_dir: str, damping: float = 10.0,
                               min_history: int = 5, n: int = 10) -> DataFrame:
    return neighbors.cold_start(_cleaned(spark, data_dir), read_table(spark, data_dir, "users_raw"),
                                damping, min_history, n)


def one_source_each(cleaned: DataFrame, users: DataFrame, pooled: DataFrame, popular_items: DataFrame,
                    min_history: int = 5) -> DataFrame:
    """The pooled items of registered readers with history, and the popular items of the rest.

    ``popular_items`` holds no reader with ``min_history`` ratings or more."""
    columns = ["user_id", "rank", "item_id", "score"]
    hist = cleaned.groupBy("user_id").count().where(F.col("count") >= min_history).select("user_id")
    warm = users.select("user_id").join(hist, "user_id", "left_semi")
    return (pooled.join(warm, "user_id", "left_semi").select(*columns, F.lit("neighbors").alias("source"))
            .unionByName(popular_items.select(*columns, F.lit("popular").alias("source"))))


def hybrid_recommendations(spark: SparkSession, data_dir: str, min_history: int = 5, n: int = 10
                           ) -> DataFrame:
    """Neighbor-pooled items for readers with history, popular items for the rest."""
    return one_source_each(_cleaned(spark, data_dir), read_table(spark, data_dir, "users_raw"),
                           recommend_top_items(spark, data_dir, 10, n),
                           cold_start_recommendations(spark, data_dir, 10.0, min_history, n), min_history)


def rating_pivot(spark: SparkSession, data_dir: str, items: list[str] | None = None,
                 n_items: int = 10) -> DataFrame:
    """Wide matrix of the chosen items (default: the ``n_items`` most-rated)."""
    c = _cleaned(spark, data_dir)
    if items is None:
        top = (c.groupBy("item_id").count().orderBy(F.col("count").desc(), F.col("item_id"))
               .limit(n_items).collect())
        items = [r["item_id"] for r in top]
    return matrix.pivot_items(matrix.cells(c), c, items)


def nth_rated_item(spark: SparkSession, data_dir: str, n: int = 0) -> DataFrame:
    r = top_k_within(_cleaned(spark, data_dir), ["user_id"],
                     [F.col("rating").desc(), F.col("item_id").asc(), F.col("isbn").asc()], n + 1)
    return r.where(F.col("rank") == n + 1).select("user_id", "item_id", "rating")


def top_rater(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, the reader with the highest rating (smaller id on ties).

    A grouped max over (rating, -user_id) combines map-side, so a hot item
    needs no sorted window.
    """
    c = _cleaned(spark, data_dir)
    best = c.groupBy("item_id").agg(F.max(F.struct("rating", (-F.col("user_id")).alias("nu")))
                                    .alias("b"))
    return best.select("item_id", (-F.col("b.nu")).alias("user_id"), F.col("b.rating").alias("rating"))


# ---------------------------------------------------------------------------
# SQL statements of the same results.

POPULAR_CTE = REPAIRED_ROWS_CTE + """,
pop AS (SELECT * FROM cleaned WHERE item_id IN
         (SELECT item_id FROM cleaned GROUP BY item_id HAVING count(*) > 100)),
cells AS (SELECT user_id, item_id, avg(rating) AS rating, count(*) AS n FROM pop
          GROUP BY user_id, item_id),
cen AS (SELECT c.user_id, c.item_id, c.rating, m.item_mean,
               CAST(trunc(round(c.rating - m.item_mean, 9)) AS BIGINT) AS v
        FROM cells c JOIN (SELECT item_id, avg(rating) AS item_mean FROM cells GROUP BY item_id) m
        ON c.item_id = m.item_id),
norms AS (SELECT user_id, sqrt(sum(v * v)) AS nrm FROM cen GROUP BY user_id),
cos AS (
  SELECT a.user_id AS user_a, b.user_id AS user_b,
         round(sum(a.v * b.v) / (max(na.nrm) * max(nb.nrm)), 9) AS sim
  FROM cen a JOIN cen b ON a.item_id = b.item_id AND a.user_id < b.user_id
  JOIN norms na ON na.user_id = a.user_id JOIN norms nb ON nb.user_id = b.user_id
  WHERE a.v <> 0 AND b.v <> 0
  GROUP BY a.user_id, b.user_id
),
cos2 AS (SELECT user_a AS user_id, user_b AS other_id, sim FROM cos WHERE sim <> 0
         UNION ALL SELECT user_b, user_a, sim FROM cos WHERE sim <> 0)"""

RECOMMEND_FROM_NEIGHBORS_SQL = f"""WITH {POPULAR_CTE},
target AS (SELECT user_id FROM pop GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1),
users AS (SELECT DISTINCT user_id FROM pop),
sims AS (
  SELECT t.user_id AS t, u.user_id AS o, coalesce(c.sim, 0.0) AS sim
  FROM target t CROSS JOIN users u
  LEFT JOIN cos2 c ON c.user_id = t.user_id AND c.other_id = u.user_id
  WHERE u.user_id <> t.user_id
),
nb AS (SELECT t, o, sim, row_number() OVER (PARTITION BY t ORDER BY sim DESC, o) AS nr
       FROM sims QUALIFY nr <= 5),
cand AS (
  SELECT n.t AS user_id, n.nr AS neighbor_rank, n.o AS neighbor_id, n.sim, k.item_id, k.rating,
         k.isbn
  FROM nb n JOIN pop k ON k.user_id = n.o
  WHERE k.item_id NOT IN (SELECT item_id FROM pop k2 WHERE k2.user_id = n.t)
)
SELECT user_id, neighbor_rank, neighbor_id, sim,
       row_number() OVER (PARTITION BY user_id, neighbor_rank
                          ORDER BY rating DESC, item_id, isbn) AS item_rank, item_id, rating
FROM cand"""

DEDUPE_SQL = f"""WITH {REPAIRED_ROWS_CTE}
SELECT user_id, item_id, isbn, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY isbn, rating) AS k
  FROM cleaned) WHERE k = 1"""

RATING_MATRIX_SQL = f"""WITH {REPAIRED_ROWS_CTE}
SELECT user_id, item_id, avg(rating) AS rating, count(*) AS n FROM cleaned GROUP BY user_id, item_id"""

CENTER_SQL = f"""WITH {POPULAR_CTE}
SELECT user_id, item_id, rating, item_mean, v AS centered FROM cen"""

DENSE_IDS_SQL = f"""WITH {POPULAR_CTE}
SELECT k.user_id, k.item_id, k.rating,
       CAST(u.idx AS INTEGER) AS user_idx, CAST(i.idx AS INTEGER) AS item_idx
FROM pop k
JOIN (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS idx
      FROM (SELECT DISTINCT user_id FROM pop)) u ON u.user_id = k.user_id
JOIN (SELECT item_id, row_number() OVER (ORDER BY item_id) - 1 AS idx
      FROM (SELECT DISTINCT item_id FROM pop)) i ON i.item_id = k.item_id"""

USER_COSINE_SQL = f"""WITH {POPULAR_CTE}
SELECT user_a, user_b, sim FROM cos WHERE sim <> 0"""

SIMILAR_USERS_SQL = f"""WITH {POPULAR_CTE}
SELECT user_id, rank, other_id AS neighbor_id, sim FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY sim DESC, other_id) AS rank
  FROM cos2 WHERE sim > 0) WHERE rank <= 5"""

USER_HISTORY_SQL = f"""WITH {POPULAR_CTE}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id, isbn) AS rank,
       item_id, rating FROM pop"""

KNN_USERS_SQL = f"""WITH {POPULAR_CTE},
na AS (SELECT * FROM pop WHERE coalesce(strpos(country, 'usa') > 0
                                      OR strpos(country, 'canada') > 0, false)),
rows AS (SELECT user_id, item_id, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY isbn, rating) AS k FROM na)
  WHERE k = 1),
nrm AS (SELECT user_id, sqrt(sum(rating * rating)) AS nrm FROM rows GROUP BY user_id),
dots AS (SELECT a.user_id AS u, b.user_id AS o, sum(a.rating * b.rating) AS dot
         FROM rows a JOIN rows b ON a.item_id = b.item_id AND a.user_id <> b.user_id
         GROUP BY a.user_id, b.user_id),
users AS (SELECT DISTINCT user_id FROM rows),
allp AS (
  SELECT t.user_id AS u, o.user_id AS o,
         round(1 - coalesce(round(d.dot / (n1.nrm * n2.nrm), 9), 0), 9) AS distance
  FROM users t JOIN users o ON t.user_id <> o.user_id
  LEFT JOIN dots d ON d.u = t.user_id AND d.o = o.user_id
  LEFT JOIN nrm n1 ON n1.user_id = t.user_id LEFT JOIN nrm n2 ON n2.user_id = o.user_id
)
SELECT u AS user_id, rank, o AS neighbor_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY u ORDER BY distance, o) AS rank FROM allp)
WHERE rank <= 5"""

USER_JACCARD_SQL = f"""WITH {REPAIRED_ROWS_CTE},
s AS (SELECT DISTINCT user_id, item_id FROM cleaned),
n AS (SELECT user_id, count(*) AS n FROM s GROUP BY user_id),
sh AS (SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared
       FROM s a JOIN s b ON a.item_id = b.item_id AND a.user_id < b.user_id GROUP BY ALL)
SELECT user_a, user_b, shared, shared / (na.n + nb.n - shared) AS jaccard
FROM sh JOIN n na ON na.user_id = user_a JOIN n nb ON nb.user_id = user_b"""

USER_PEARSON_SQL = f"""WITH {REPAIRED_ROWS_CTE},
c AS (SELECT user_id, item_id, avg(rating) AS r FROM cleaned GROUP BY user_id, item_id),
p AS (SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_shared,
             corr(a.r, b.r) AS pr, var_pop(a.r) AS va, var_pop(b.r) AS vb
      FROM c a JOIN c b ON a.item_id = b.item_id AND a.user_id < b.user_id GROUP BY ALL)
SELECT user_a, user_b, n_shared,
       CASE WHEN va > 0 AND vb > 0 THEN greatest(-1.0, least(1.0, pr)) END AS pearson
FROM p WHERE n_shared >= 2"""

RECOMMEND_TOP_ITEMS_SQL = f"""WITH {POPULAR_CTE},
nb AS (SELECT user_id, other_id AS neighbor_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY sim DESC, other_id) AS rank
  FROM cos2 WHERE sim > 0) WHERE rank <= 10),
pool AS (SELECT n.user_id, k.item_id, avg(k.rating) AS score,
                count(DISTINCT n.neighbor_id) AS n_neighbors
         FROM nb n JOIN pop k ON k.user_id = n.neighbor_id GROUP BY n.user_id, k.item_id),
unseen AS (SELECT * FROM pool p WHERE NOT EXISTS
           (SELECT 1 FROM pop k WHERE k.user_id = p.user_id AND k.item_id = p.item_id))
SELECT user_id, rank, item_id, score, n_neighbors FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY round(score, 9) DESC, n_neighbors DESC, item_id) AS rank
  FROM unseen) WHERE rank <= 10"""

COLD_START_SQL = f"""WITH {REPAIRED_ROWS_CTE},
mu AS (SELECT avg(rating) AS mu FROM cleaned),
sc AS (SELECT item_id, (sum(rating) + 10 * (SELECT mu FROM mu)) / (count(*) + 10) AS score
       FROM cleaned GROUP BY item_id),
cold AS (SELECT u.user_id FROM users_raw u
         WHERE (SELECT count(*) FROM cleaned c WHERE c.user_id = u.user_id) < 5),
cand AS (SELECT c.user_id, s.item_id, s.score FROM cold c CROSS JOIN sc s
         WHERE NOT EXISTS (SELECT 1 FROM cleaned r WHERE r.user_id = c.user_id
                           AND r.item_id = s.item_id))
SELECT user_id, rank, item_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank
  FROM cand) WHERE rank <= 10"""

NTH_RATED_SQL = f"""WITH {REPAIRED_ROWS_CTE}
SELECT user_id, item_id, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id, isbn) AS k
  FROM cleaned) WHERE k = 1"""

TOP_RATER_SQL = f"""WITH {REPAIRED_ROWS_CTE}
SELECT item_id, user_id, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY rating DESC, user_id) AS k
  FROM cleaned) WHERE k = 1"""


def similar_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every popular item, the k items with the highest cosine over
    readers' cell ratings (absent cells 0), positive similarities only, ties
    by smaller item_id: the "readers of this also rated" list.

    The reader-pair machinery is reused with the roles swapped, so a reader
    who rated very many items is split into chunks like a popular item.
    """
    c = matrix.cells(popular(spark, data_dir)).select(
        F.col("item_id").alias("user_id"), F.col("user_id").cast("string").alias("item_id"), "rating")
    sims = similarity.both_directions(similarity.cosine(c, "rating")).where(F.col("sim") > 0)
    ranked = top_k_within(sims, ["user_id"], [F.col("sim").desc(), F.col("other_id").asc()], k)
    return ranked.select(F.col("user_id").alias("item_id"), F.col("rank").cast("int"),
                         F.col("other_id").alias("similar_item_id"), "sim")


SIMILAR_ITEMS_SQL = f"""WITH {POPULAR_CTE},
ic AS (SELECT item_id, user_id, rating FROM cells),
inrm AS (SELECT item_id, sqrt(sum(rating * rating)) AS n FROM ic GROUP BY item_id),
isim AS (SELECT a.item_id AS a, b.item_id AS b,
                round(sum(a.rating * b.rating) / (max(na.n) * max(nb.n)), 9) AS sim
         FROM ic a JOIN ic b ON a.user_id = b.user_id AND a.item_id <> b.item_id
         JOIN inrm na ON na.item_id = a.item_id JOIN inrm nb ON nb.item_id = b.item_id
         GROUP BY a.item_id, b.item_id)
SELECT a AS item_id, CAST(rank AS INTEGER) AS rank, b AS similar_item_id, sim FROM (
  SELECT *, row_number() OVER (PARTITION BY a ORDER BY sim DESC, b) AS rank FROM isim WHERE sim > 0)
WHERE rank <= 10"""

HYBRID_SQL = f"""WITH warm AS (
  SELECT user_id FROM (WITH {REPAIRED_ROWS_CTE} SELECT user_id FROM cleaned)
  WHERE user_id IN (SELECT user_id FROM users_raw)
  GROUP BY user_id HAVING count(*) >= 5)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score, 'neighbors' AS source
FROM ({RECOMMEND_TOP_ITEMS_SQL}) r WHERE user_id IN (SELECT user_id FROM warm)
UNION ALL
SELECT user_id, CAST(rank AS INTEGER), item_id, score, 'popular'
FROM ({COLD_START_SQL}) c"""
