"""Model jobs: fitting, storing, scoring, splitting and evaluating the bias,
neighborhood and factor rating models on the model ratings (cleaned rows of
items with more than 100 rows)."""

from __future__ import annotations

import os
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerlens.functions.columns import numeric_key
from readerlens.operators import evaluation, models, scoring
from readerlens.operators.common import scalar_row
from readerlens.operators.matrix import cells, popular_rows
from readerlens.operators.models import RatingModel, errors, estimate, rounded
from readerlens.operators.ranking import top_k_within
from readerlens.plans.neighbors import POPULAR_CTE, popular
from readerlens.plans.prepared import input_state, materialized, prepared, run_prepare
from readerlens.session import new_folder
from readerlens.sources.csv_io import write_csv
from readerlens.sources.tables import read_table

SEED = 42
MODEL_COLS = ["user_id", "item_id", "rating"]


def model_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return popular(spark, data_dir).select(*MODEL_COLS)


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.map_pairs_to_items(read_table(spark, data_dir, "score_pairs"),
                                      prepared(spark, data_dir).cleaned)


def bias_model_fit(spark: SparkSession, data_dir: str, damping: float = 10.0) -> DataFrame:
    return models.fit_biases(model_ratings(spark, data_dir), damping).bias_table()


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models.fit_biases(model_ratings(spark, data_dir))
    return estimate(m, _pairs(spark, data_dir)).select(
        "pair_id", "user_id", "item_id", "estimate", rounded().alias("predicted"))


def rating_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    r = model_ratings(spark, data_dir)
    return errors(estimate(models.fit_biases(r), r))


def tolerance_accuracy(spark: SparkSession, data_dir: str, tolerance: int = 1) -> DataFrame:
    r = model_ratings(spark, data_dir)
    s = estimate(models.fit_biases(r), r).withColumn("predicted", rounded())
    ok = F.abs(F.col("predicted") - F.col("rating")) <= tolerance
    return s.agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.count_if(ok).cast("bigint").alias("within")) \
        .withColumn("accuracy", F.col("within") / F.col("n"))


def top_n_per_user(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    r = model_ratings(spark, data_dir)
    s = estimate(models.fit_biases(r), r.select("user_id", "item_id").distinct())
    t = top_k_within(s, ["user_id"], [F.col("estimate").desc(), F.col("item_id").asc()], n)
    return t.select("user_id", F.col("rank").cast("int"), "item_id", "estimate")


def train_test_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.2,
                     seed: int = SEED) -> DataFrame:
    return evaluation.train_test_split(model_ratings(spark, data_dir), MODEL_COLS, test_fraction, seed)


def kfold_assign(spark: SparkSession, data_dir: str, k: int = 3, seed: int = SEED) -> DataFrame:
    return evaluation.kfold(model_ratings(spark, data_dir), MODEL_COLS, k, seed)


def stratified_split(spark: SparkSession, data_dir: str, fraction: float = 0.9, seed: int = SEED
                     ) -> DataFrame:
    r = read_table(spark, data_dir, "ratings_raw")
    return evaluation.stratified_split(r, "rating", ["user_id", "isbn", "rating"], fraction, seed)


def cross_validate(spark: SparkSession, data_dir: str, k: int = 3, seed: int = SEED) -> DataFrame:
    folds = materialized(spark, data_dir, f"folds_{k}_{seed}", lambda: kfold_assign(spark, data_dir, k, seed))
    out = None
    for f in range(k):
        m = models.fit_biases(folds.where(F.col("fold") != f))
        e = errors(estimate(m, folds.where(F.col("fold") == f))).select(
            F.lit(f).alias("fold"), F.col("n").alias("n_test"), "rmse", "mae")
        out = e if out is None else out.unionByName(e)
    return out


def regularized_biases(spark: SparkSession, data_dir: str, lam: float = 10.0) -> DataFrame:
    return models.fit_regularized_biases(model_ratings(spark, data_dir), lam).bias_table()


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    r = model_ratings(spark, data_dir).withColumn("item_key", numeric_key(F.col("item_id")))
    cols = {"z_user": "user_id", "z_item": "item_key", "z_rating": "rating"}
    st = scalar_row(r.agg(*[x for c in cols.values() for x in
                            (F.avg(c).alias(f"{c}_m"), F.stddev_pop(c).alias(f"{c}_s"))]))
    zs = []
    for z, c in cols.items():
        m, s = st[f"{c}_m"], st[f"{c}_s"]
        zs.append((F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s)).cast("double").alias(z))
    return r.select("user_id", "item_id", "rating", *zs)


# ---------------------------------------------------------------------------
# The factor model: split, fit, store, then score from the stored tables.

@dataclass
class FactorRun:
    model_path: str
    train_path: str
    test_path: str


_LOCK = threading.Lock()
_RUNS: dict[tuple, FactorRun] = {}


def fit_and_store(spark: SparkSession, rows: DataFrame, n_factors: int = 80, reg: float = 0.04,
                  seed: int = SEED, path: str | None = None) -> str:
    """Fit a model and save it at ``path``, a new folder; returns the path."""
    path = path or new_folder(spark, "factor_model")
    models.fit_factor_model(rows, n_factors, reg, seed=seed).save(path)
    return path


def stored_run(store_dir: str) -> FactorRun:
    """The model and split that :func:`train_factor_model` keeps in ``store_dir``."""
    return FactorRun(f"{store_dir}/model", f"{store_dir}/parts/part=train", f"{store_dir}/parts/part=test")


def _split_and_fit(spark: SparkSession, data_dir: str, seed: int, store_dir: str) -> FactorRun:
    run = stored_run(store_dir)
    split = evaluation.train_test_split(model_ratings(spark, data_dir), MODEL_COLS, 0.2, seed)
    split.write.partitionBy("part").parquet(f"{store_dir}/parts")
    fit_and_store(spark, spark.read.parquet(run.train_path), seed=seed, path=run.model_path)
    return run


def factor_run(spark: SparkSession, data_dir: str, seed: int = SEED) -> FactorRun:
    """Split the model ratings 80/20, fit on train, store model and both parts (once)."""
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir), input_state(spark, data_dir), seed)
    with _LOCK:
        if key in _RUNS:
            return _RUNS[key]
    run = _split_and_fit(spark, data_dir, seed, new_folder(spark, "factor_run"))
    with _LOCK:
        _RUNS[key] = run
    return run


def train_factor_model(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Errors of a model fitted on 80% of the ratings and tested on the rest.

    ``store_dir``, a new folder, keeps the model and both parts for later runs.
    """
    run = _split_and_fit(spark, data_dir, SEED, store_dir) if store_dir else factor_run(spark, data_dir)
    train, test = spark.read.parquet(run.train_path), spark.read.parquet(run.test_path)
    m = RatingModel.load(spark, run.model_path)
    mu_train = scalar_row(train.agg(F.avg("rating").alias("m")))["m"]
    ev = errors(estimate(m, test)).first()
    base = errors(test.withColumn("estimate", F.lit(float(mu_train)))).first()
    return spark.createDataFrame(
        [(train.count(), ev["n"], ev["rmse"], ev["mae"], base["rmse"])],
        "n_train bigint, n_test bigint, rmse double, mae double, baseline_rmse double")


def score_requested_pairs(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Score every requested pair with the stored model; export a CSV of the predictions.

    ``store_dir`` names the folder of a model trained or tuned earlier, also by another run.
    """
    m = RatingModel.load(spark, (stored_run(store_dir) if store_dir else factor_run(spark, data_dir)).model_path)
    scored = estimate(m, _pairs(spark, data_dir)).select(
        "pair_id", "user_id", "isbn", "item_id", "estimate", rounded().alias("predicted"))
    out = new_folder(spark, "scored_pairs")
    scored.write.parquet(out)
    scored = spark.read.parquet(out)
    write_csv(scored.select("pair_id", "user_id", "isbn", "predicted"), f"{out}_csv")
    return scored


def reading_list(spark: SparkSession, data_dir: str, users: DataFrame | None = None, n: int = 10
                 ) -> DataFrame:
    run = factor_run(spark, data_dir)
    test = spark.read.parquet(run.test_path)
    if users is not None:
        test = test.join(users.select("user_id"), "user_id", "left_semi")
    s = estimate(RatingModel.load(spark, run.model_path), test)
    top = top_k_within(s, ["user_id"], [F.col("estimate").desc(), F.col("item_id").asc()], n)
    titles = prepared(spark, data_dir).cleaned.groupBy("item_id").agg(F.min("title").alias("title"))
    return (top.join(titles, "item_id").groupBy("user_id", "title")
            .agg(F.min("estimate").alias("estimate")))


# Grid of the factor-model search: factors, learning rate, regularization.
N_FACTORS_GRID = [80, 100, 120]
LR_GRID = [0.001, 0.005, 0.01]
REG_GRID = [0.01, 0.02, 0.04]


def tune_factor_model(spark: SparkSession, data_dir: str, seed: int = SEED, parallelism: int = 4,
                      store_dir: str | None = None) -> DataFrame:
    """3-fold cross-validated RMSE for each setting; refit and store the best.

    ``store_dir``, a new folder, keeps the best model where
    :func:`score_requested_pairs` finds it.

    The factors are fitted by alternating least squares, which has no
    learning rate: settings that differ only in it share one fit and report
    the same errors. Independent (setting, fold) fits are submitted from
    ``parallelism`` threads, so their Spark jobs share the cluster.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.sql.window import Window
    from readerlens.plans.neighbors import dense_id_index
    folds = materialized(spark, data_dir, f"indexed_folds_3_{seed}",
                         lambda: evaluation.kfold(dense_id_index(spark, data_dir), MODEL_COLS, 3, seed))

    def score(task):
        nf, reg, f = task
        m = models.fit_factor_model(folds.where(F.col("fold") != f), nf, reg, seed=seed)
        e = errors(estimate(m, folds.where(F.col("fold") == f))).first()
        return task, e["rmse"], e["mae"]

    tasks = [(nf, reg, f) for nf in N_FACTORS_GRID for reg in REG_GRID for f in range(3)]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        done = list(pool.map(score, tasks))
    results = []
    for nf in N_FACTORS_GRID:
        for reg in REG_GRID:
            mine = [(r, a) for (t, r, a) in done if t[0] == nf and t[1] == reg]
            rm = sum(r for r, _ in mine) / len(mine)
            ma = sum(a for _, a in mine) / len(mine)
            for lr in LR_GRID:
                results.append((nf, lr, reg, rm, ma))
    grid = spark.createDataFrame(results, "n_factors int, lr double, reg double, "
                                          "mean_rmse double, mean_mae double")
    w = Window.orderBy(F.col("mean_rmse").asc(), F.col("n_factors").asc(), F.col("reg").asc(),
                       F.col("lr").asc())
    ranked = grid.withColumn("rank", F.row_number().over(w).cast("int"))
    best = ranked.where(F.col("rank") == 1).first()
    fit_and_store(spark, folds.drop("fold"), best["n_factors"], best["reg"], seed,
                  stored_run(store_dir).model_path if store_dir else None)
    return ranked


def factor_top_n_unseen(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top-n unrated model items per user by the factor model fitted on all
    model ratings, scored block by block (see operators.topn)."""
    from readerlens.operators.topn import top_n_unseen
    rows = model_ratings(spark, data_dir)
    m = RatingModel.load(spark, fit_and_store(spark, rows))
    return top_n_unseen(m, rows, n)


def compare_models(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    run = factor_run(spark, data_dir, seed)
    train, test = spark.read.parquet(run.train_path), spark.read.parquet(run.test_path)
    mu = scalar_row(train.agg(F.avg("rating").alias("m")))["m"]
    var = scalar_row(test.agg(F.var_pop("rating").alias("v")))["v"]
    keyed = test.withColumn("pair_id", F.monotonically_increasing_id())
    scored = {
        "global_mean": test.withColumn("estimate", F.lit(float(min(10.0, max(1.0, mu))))),
        "bias": estimate(models.fit_biases(train), test),
        "knn_basic": keyed.join(scoring.knn_basic(cells(train), keyed.select("pair_id", "user_id", "item_id")),
                                "pair_id"),
        "factor": estimate(RatingModel.load(spark, run.model_path), test),
    }
    out = None
    for name, s in scored.items():
        e = s.agg(F.count(F.lit(1)).cast("bigint").alias("n_test"),
                  F.sqrt(F.avg((F.col("estimate") - F.col("rating")) ** 2)).alias("rmse"),
                  F.avg(F.abs(F.col("estimate") - F.col("rating"))).alias("mae"),
                  F.avg((F.abs(F.bround("estimate") - F.col("rating")) <= 1).cast("double"))
                  .alias("accuracy_1"),
                  F.avg((F.col("estimate") - F.col("rating")) ** 2).alias("_mse"))
        e = e.select(F.lit(name).alias("model"), "n_test", "rmse", "mae",
                     (F.lit(1.0) - F.try_divide(F.col("_mse"), F.lit(var))).alias("r2"), "accuracy_1")
        out = e if out is None else out.unionByName(e)
    return out


def evaluate_holdout_accuracy(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Train on 90% of rating lines (stratified), grade held-back explicit ratings."""
    split = materialized(spark, data_dir, f"strat_{seed}", lambda: stratified_split(spark, data_dir, 0.9, seed))
    train_lines = split.where(F.col("part") == "train").select("user_id", "isbn", "rating")
    prep = run_prepare(spark, data_dir, new_folder(spark, "holdout_prepared"), ratings=train_lines)
    rows = popular_rows(prep.cleaned).select(*MODEL_COLS)
    m = models.fit_factor_model(rows, seed=seed)
    test = split.where((F.col("part") == "test") & F.col("rating").between(1, 10)) \
        .withColumn("pair_id", F.monotonically_increasing_id())
    mapped = scoring.map_pairs_to_items(test.select("pair_id", "user_id", "isbn"), prep.cleaned)
    s = estimate(m, mapped).join(test.select("pair_id", "rating"), "pair_id")
    base = int(round(scalar_row(rows.agg(F.avg("rating").alias("m")))["m"]))
    return s.agg(F.count(F.lit(1)).cast("bigint").alias("n_test"),
                 F.avg((F.abs(rounded() - F.col("rating")) <= 1).cast("double")).alias("accuracy_1"),
                 F.sqrt(F.avg((F.col("estimate") - F.col("rating")) ** 2)).alias("rmse"),
                 F.avg((F.abs(F.lit(base) - F.col("rating")) <= 1).cast("double")).alias("baseline_accuracy_1"))


def predict_user_based(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return scoring.user_based(cells(model_ratings(spark, data_dir)).select(*MODEL_COLS),
                              _pairs(spark, data_dir), k)


def predict_knn_basic(spark: SparkSession, data_dir: str, k: int = 40) -> DataFrame:
    return scoring.knn_basic(cells(model_ratings(spark, data_dir)).select(*MODEL_COLS),
                             _pairs(spark, data_dir), k)


# ---------------------------------------------------------------------------
# SQL statements of the same results.

def hash_sql(seed: int, cols: list[str]) -> str:
    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in cols)
    return f"CAST(('0x' || substr(md5(concat_ws(':', '{seed}', {parts})), 1, 15)) AS BIGINT)"


BIAS_CTE = POPULAR_CTE + """,
mr AS (SELECT user_id, item_id, rating FROM pop),
mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM mr),
bi AS (SELECT item_id, sum(rating - (SELECT mu FROM mu)) / (count(*) + 10) AS bias, count(*) AS n
       FROM mr GROUP BY item_id),
bu AS (SELECT m.user_id, sum(m.rating - (SELECT mu FROM mu) - b.bias) / (count(*) + 10) AS bias,
              count(*) AS n FROM mr m JOIN bi b ON b.item_id = m.item_id GROUP BY m.user_id),
imap AS (SELECT DISTINCT isbn, item_id FROM cleaned),
pairs AS (SELECT p.pair_id, p.user_id, p.isbn, coalesce(m.item_id, p.isbn) AS item_id
          FROM score_pairs p LEFT JOIN imap m ON m.isbn = p.isbn)"""

_EST = ("least(10.0, greatest(1.0, (SELECT mu FROM mu) + coalesce(bu.bias, 0) + coalesce(bi.bias, 0)))")

BIAS_MODEL_SQL = f"""WITH {BIAS_CTE}
SELECT 'global' AS kind, 'all' AS id, mu AS bias, n FROM mu
UNION ALL SELECT 'item', item_id, bias, n FROM bi
UNION ALL SELECT 'user', CAST(user_id AS VARCHAR), bias, n FROM bu"""

PREDICT_RATINGS_SQL = f"""WITH {BIAS_CTE}
SELECT p.pair_id, p.user_id, p.item_id, {_EST} AS estimate, CAST(round_even({_EST}, 0) AS INTEGER) AS predicted
FROM pairs p LEFT JOIN bu ON bu.user_id = p.user_id LEFT JOIN bi ON bi.item_id = p.item_id"""

RATING_ERRORS_SQL = f"""WITH {BIAS_CTE},
s AS (SELECT m.rating, {_EST} AS e FROM mr m LEFT JOIN bu ON bu.user_id = m.user_id
      LEFT JOIN bi ON bi.item_id = m.item_id)
SELECT count(*) AS n, sqrt(avg((e - rating) ^ 2)) AS rmse, avg(abs(e - rating)) AS mae FROM s"""

TOLERANCE_SQL = f"""WITH {BIAS_CTE},
s AS (SELECT m.rating, round_even({_EST}, 0) AS p FROM mr m LEFT JOIN bu ON bu.user_id = m.user_id
      LEFT JOIN bi ON bi.item_id = m.item_id)
SELECT count(*) AS n, count(*) FILTER (WHERE abs(p - rating) <= 1) AS within,
       count(*) FILTER (WHERE abs(p - rating) <= 1) / count(*) AS accuracy FROM s"""

TOP_N_PER_USER_SQL = f"""WITH {BIAS_CTE},
s AS (SELECT d.user_id, d.item_id, {_EST} AS estimate FROM (SELECT DISTINCT user_id, item_id FROM mr) d
      LEFT JOIN bu ON bu.user_id = d.user_id LEFT JOIN bi ON bi.item_id = d.item_id)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, estimate FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY estimate DESC, item_id) AS rank FROM s)
WHERE rank <= 10"""

_POS = f"row_number() OVER (ORDER BY {hash_sql(SEED, MODEL_COLS)}, user_id, item_id, rating)"

TRAIN_TEST_SPLIT_SQL = f"""WITH {BIAS_CTE}
SELECT user_id, item_id, rating,
       CASE WHEN {_POS} <= floor(0.2 * (SELECT count(*) FROM mr) + 0.5) THEN 'test' ELSE 'train' END AS part
FROM mr"""

KFOLD_SQL = f"""WITH {BIAS_CTE}
SELECT user_id, item_id, rating,
       CAST(floor(({_POS} - 1) * 3 / (SELECT count(*) FROM mr)) AS INTEGER) AS fold
FROM mr"""

CROSS_VALIDATE_SQL = f"""WITH {BIAS_CTE},
f AS (SELECT user_id, item_id, rating,
             CAST(floor(({_POS} - 1) * 3 / (SELECT count(*) FROM mr)) AS INTEGER) AS fold FROM mr),
folds AS (SELECT DISTINCT fold AS k FROM f),
tr AS (SELECT k, f.* FROM folds JOIN f ON f.fold <> folds.k),
tmu AS (SELECT k, avg(rating) AS mu FROM tr GROUP BY k),
tbi AS (SELECT tr.k, item_id, sum(rating - tmu.mu) / (count(*) + 10) AS bias FROM tr
        JOIN tmu ON tmu.k = tr.k GROUP BY tr.k, item_id),
tbu AS (SELECT tr.k, tr.user_id, sum(tr.rating - tmu.mu - tbi.bias) / (count(*) + 10) AS bias FROM tr
        JOIN tmu ON tmu.k = tr.k JOIN tbi ON tbi.k = tr.k AND tbi.item_id = tr.item_id
        GROUP BY tr.k, tr.user_id),
s AS (SELECT f.fold, f.rating,
             least(10.0, greatest(1.0, tmu.mu + coalesce(tbu.bias, 0) + coalesce(tbi.bias, 0))) AS e
      FROM f JOIN tmu ON tmu.k = f.fold
      LEFT JOIN tbu ON tbu.k = f.fold AND tbu.user_id = f.user_id
      LEFT JOIN tbi ON tbi.k = f.fold AND tbi.item_id = f.item_id)
SELECT fold, count(*) AS n_test, sqrt(avg((e - rating) ^ 2)) AS rmse, avg(abs(e - rating)) AS mae
FROM s GROUP BY fold"""

STRATIFIED_SPLIT_SQL = f"""SELECT user_id, isbn, rating,
  CASE WHEN row_number() OVER (PARTITION BY rating ORDER BY {hash_sql(SEED, ['user_id', 'isbn', 'rating'])},
                                user_id, isbn, rating)
            <= ceil(0.9 * count(*) OVER (PARTITION BY rating) - 1e-9) THEN 'train' ELSE 'test' END AS part
FROM ratings_raw"""

STANDARDIZE_SQL = f"""WITH {BIAS_CTE},
k AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(item_id, '[A-Za-z]', '', 'g'), '[0-9]+')
                THEN TRY_CAST(regexp_replace(item_id, '[A-Za-z]', '', 'g') AS BIGINT) END AS item_key FROM mr)
SELECT user_id, item_id, rating,
  coalesce((user_id - avg(user_id) OVER ()) / nullif(stddev_pop(user_id) OVER (), 0), 0) AS z_user,
  coalesce((item_key - avg(item_key) OVER ()) / nullif(stddev_pop(item_key) OVER (), 0), 0) AS z_item,
  coalesce((rating - avg(rating) OVER ()) / nullif(stddev_pop(rating) OVER (), 0), 0) AS z_rating
FROM k"""

PREDICT_KNN_BASIC_SQL = f"""WITH {BIAS_CTE},
c AS (SELECT user_id, item_id, avg(rating) AS r FROM mr GROUP BY user_id, item_id),
g AS (SELECT avg(r) AS g FROM c),
sim AS (SELECT a.user_id AS u, b.user_id AS v, 1.0 / (1.0 + avg((a.r - b.r) ^ 2)) AS sim
        FROM c a JOIN c b ON a.item_id = b.item_id AND a.user_id <> b.user_id
        WHERE a.user_id IN (SELECT user_id FROM pairs) GROUP BY a.user_id, b.user_id),
cand AS (SELECT p.pair_id, s.sim, c.r,
                row_number() OVER (PARTITION BY p.pair_id ORDER BY s.sim DESC, s.v) AS k
         FROM pairs p JOIN sim s ON s.u = p.user_id JOIN c ON c.user_id = s.v AND c.item_id = p.item_id),
agg AS (SELECT pair_id, sum(sim * r) / sum(sim) AS e FROM cand WHERE k <= 40 AND sim > 0 GROUP BY pair_id)
SELECT p.pair_id, least(10.0, greatest(1.0, coalesce(agg.e, (SELECT g FROM g)))) AS estimate
FROM pairs p LEFT JOIN agg ON agg.pair_id = p.pair_id"""

PREDICT_USER_BASED_SQL = f"""WITH {BIAS_CTE},
c AS (SELECT user_id, item_id, avg(rating) AS r FROM mr GROUP BY user_id, item_id),
g AS (SELECT avg(r) AS g FROM c),
mean AS (SELECT user_id, avg(r) AS m FROM c GROUP BY user_id),
nrm AS (SELECT user_id, sqrt(sum(r * r)) AS n FROM c GROUP BY user_id),
sim AS (SELECT a.user_id AS u, b.user_id AS v, round(sum(a.r * b.r) / (max(na.n) * max(nb.n)), 9) AS sim
        FROM c a JOIN c b ON a.item_id = b.item_id AND a.user_id <> b.user_id
        JOIN nrm na ON na.user_id = a.user_id JOIN nrm nb ON nb.user_id = b.user_id
        WHERE a.user_id IN (SELECT user_id FROM pairs) GROUP BY a.user_id, b.user_id),
cand AS (SELECT p.pair_id, s.sim, c.r, mv.m AS mv,
                row_number() OVER (PARTITION BY p.pair_id ORDER BY s.sim DESC, s.v) AS k
         FROM pairs p JOIN sim s ON s.u = p.user_id JOIN c ON c.user_id = s.v AND c.item_id = p.item_id
         JOIN mean mv ON mv.user_id = s.v),
agg AS (SELECT pair_id, sum(sim * (r - mv)) AS num, sum(abs(sim)) AS den FROM cand WHERE k <= 5
        GROUP BY pair_id),
e AS (SELECT p.pair_id, CASE WHEN mu.m IS NULL THEN (SELECT g FROM g)
                             WHEN coalesce(agg.den, 0) = 0 THEN mu.m
                             ELSE mu.m + agg.num / agg.den END AS estimate
      FROM pairs p LEFT JOIN agg ON agg.pair_id = p.pair_id LEFT JOIN mean mu ON mu.user_id = p.user_id)
SELECT pair_id, estimate, CAST(least(10, greatest(1, round_even(estimate, 0))) AS INTEGER) AS predicted FROM e"""


# ---------------------------------------------------------------------------
# k-nearest regression over (user_id, numeric item key).

def _keyed(rows: DataFrame) -> DataFrame:
    return rows.withColumn("item_key", numeric_key(F.col("item_id")))


def _queries(rows: DataFrame) -> DataFrame:
    return rows.withColumn("qid", F.monotonically_increasing_id()).select(
        "qid", "user_id", "item_id", "rating", F.col("user_id").alias("q_user"),
        F.col("item_key").alias("q_key"))


def _split_keyed(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    return materialized(spark, data_dir, f"knn_split_{seed}", lambda: _keyed(
        evaluation.train_test_split(model_ratings(spark, data_dir), MODEL_COLS, 0.2, seed)))


def knn_regression(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    from readerlens.operators import knn
    split = _split_keyed(spark, data_dir, seed)
    train = split.where(F.col("part") == "train")
    q = materialized(spark, data_dir, f"knn_test_queries_{seed}",
                     lambda: _queries(split.where(F.col("part") == "test")))
    return knn.predict(train, q, k).select("user_id", "item_id", "rating", "predicted")


def regression_scores(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    from readerlens.operators import knn
    split = _split_keyed(spark, data_dir, seed)
    train = split.where(F.col("part") == "train")
    out = None
    for part in ("train", "test"):
        q = materialized(spark, data_dir, f"knn_{part}_queries_{seed}",
                         lambda p=part: _queries(split.where(F.col("part") == p)))
        e = knn.predict(train, q, k).agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.avg((F.col("predicted") - F.col("rating")) ** 2).alias("mse"), F.var_pop("rating").alias("_v"))
        e = e.select(F.lit(part).alias("part"), "n", "mse",
                     F.when(F.col("_v") > 0, F.lit(1.0) - F.col("mse") / F.col("_v")).alias("r2"))
        out = e if out is None else out.unionByName(e)
    return out


def knn_grid_search(spark: SparkSession, data_dir: str, k_min: int = 5, k_max: int = 29,
                    n_folds: int = 5, seed: int = SEED) -> DataFrame:
    """Mean 5-fold R^2 for every k; the k_max nearest of each row are found once and
    every smaller k reads a prefix of them."""
    from pyspark.sql.window import Window
    from readerlens.operators import knn
    train = _split_keyed(spark, data_dir, seed).where(F.col("part") == "train").drop("part")
    folds = materialized(spark, data_dir, f"knn_folds_{seed}",
                         lambda: evaluation.kfold(train, MODEL_COLS, n_folds, seed))
    q = folds.withColumn("qid", F.monotonically_increasing_id()).select(
        "qid", "fold", "rating", F.col("user_id").alias("q_user"), F.col("item_key").alias("q_key"))
    near = knn.nearest_lists(folds, q, k_max, fold="fold").where(F.size("near") >= k_min)

    def squared_error(k):
        total = F.aggregate(F.slice("near", 1, k), F.lit(0).cast("bigint"), lambda s, r: s + r["rating"])
        return F.struct(k.alias("k"), ((total / k - F.col("rating")) ** 2).alias("error"))

    s = near.select("fold", F.inline(F.transform(F.sequence(F.lit(k_min), F.size("near")), squared_error)))
    var = folds.groupBy("fold").agg(F.var_pop("rating").alias("v"))
    per_fold = (s.groupBy("fold", "k").agg(F.avg("error").alias("mse"))
                .join(var, "fold")
                .select("k", "fold", (F.lit(1.0) - F.try_divide(F.col("mse"), F.col("v"))).alias("r2")))
    g = per_fold.groupBy("k").agg(F.avg("r2").alias("mean_r2"))
    w = Window.orderBy(F.col("mean_r2").desc(), F.col("k").asc())
    return g.select(F.col("k").cast("int"), "mean_r2", F.row_number().over(w).cast("int").alias("rank"))


KNN_SPLIT_CTE = BIAS_CTE + f""",
sp AS (SELECT user_id, item_id, rating,
              CASE WHEN regexp_full_match(regexp_replace(item_id, '[A-Za-z]', '', 'g'), '[0-9]+')
                   THEN TRY_CAST(regexp_replace(item_id, '[A-Za-z]', '', 'g') AS BIGINT) END AS item_key,
              CASE WHEN {_POS} <= floor(0.2 * (SELECT count(*) FROM mr) + 0.5) THEN 'test' ELSE 'train' END
                AS part FROM mr),
tr AS (SELECT * FROM sp WHERE part = 'train'),
te AS (SELECT *, row_number() OVER () AS qid FROM sp WHERE part = 'test')"""

KNN_REGRESSION_SQL = f"""WITH {KNN_SPLIT_CTE},
nb AS (SELECT te.qid, tr.rating AS r, row_number() OVER (
         PARTITION BY te.qid ORDER BY CAST(te.user_id - tr.user_id AS HUGEINT) * CAST(te.user_id - tr.user_id AS HUGEINT)
         + CAST(te.item_key - tr.item_key AS HUGEINT) * CAST(te.item_key - tr.item_key AS HUGEINT),
         tr.user_id, tr.item_key, tr.rating) AS nbr
       FROM te CROSS JOIN tr)
SELECT te.user_id, te.item_id, te.rating, avg(nb.r) AS predicted FROM te JOIN nb ON nb.qid = te.qid
WHERE nb.nbr <= 5 GROUP BY te.qid, te.user_id, te.item_id, te.rating"""

REGRESSION_SCORES_SQL = f"""WITH {KNN_SPLIT_CTE},
q AS (SELECT 'test' AS part, * FROM te
      UNION ALL SELECT 'train', *, row_number() OVER () + 1000000000 AS qid FROM tr),
nb AS (SELECT q.part, q.qid, q.rating AS truth, t.rating AS r, row_number() OVER (
         PARTITION BY q.part, q.qid ORDER BY
           CAST(q.user_id - t.user_id AS HUGEINT) * CAST(q.user_id - t.user_id AS HUGEINT)
           + CAST(q.item_key - t.item_key AS HUGEINT) * CAST(q.item_key - t.item_key AS HUGEINT),
           t.user_id, t.item_key, t.rating) AS nbr
       FROM q CROSS JOIN tr t),
p AS (SELECT part, qid, any_value(truth) AS truth, avg(r) AS pred FROM nb WHERE nbr <= 5 GROUP BY part, qid)
SELECT part, count(*) AS n, avg((pred - truth) * (pred - truth)) AS mse,
       CASE WHEN var_pop(truth) > 0 THEN 1 - avg((pred - truth) * (pred - truth)) / var_pop(truth) END AS r2
FROM p GROUP BY part"""

KNN_GRID_SQL = f"""WITH {KNN_SPLIT_CTE},
f AS (SELECT *, CAST(floor((row_number() OVER (ORDER BY {hash_sql(SEED, MODEL_COLS)}, user_id, item_id, rating)
                  - 1) * 5 / (SELECT count(*) FROM tr)) AS INTEGER) AS fold FROM tr),
q AS (SELECT *, row_number() OVER () AS qid FROM f),
nb AS (SELECT q.qid, q.fold, q.rating AS truth, t.rating AS r, row_number() OVER (
         PARTITION BY q.qid ORDER BY
           CAST(q.user_id - t.user_id AS HUGEINT) * CAST(q.user_id - t.user_id AS HUGEINT)
           + CAST(q.item_key - t.item_key AS HUGEINT) * CAST(q.item_key - t.item_key AS HUGEINT),
           t.user_id, t.item_key, t.rating) AS nbr
       FROM q JOIN f t ON t.fold <> q.fold),
run AS (SELECT qid, fold, truth, nbr AS k,
               avg(r) OVER (PARTITION BY qid ORDER BY nbr ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
        FROM nb WHERE nbr <= 29),
v AS (SELECT fold, var_pop(rating) AS v FROM f GROUP BY fold),
m AS (SELECT run.fold, k, 1 - avg((p - truth) * (p - truth)) / any_value(v.v) AS r2
      FROM run JOIN v ON v.fold = run.fold WHERE k >= 5 GROUP BY run.fold, k),
g AS (SELECT k, avg(r2) AS mean_r2 FROM m GROUP BY k)
SELECT CAST(k AS INTEGER) AS k, mean_r2, CAST(row_number() OVER (ORDER BY mean_r2 DESC, k) AS INTEGER) AS rank
FROM g"""
