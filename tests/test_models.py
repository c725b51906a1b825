import random
import subprocess
import sys
import tempfile

import pytest
from conftest import assert_same_rows, duck, rows_of_spark, sf_dir
from pyspark.sql import functions as F

from readerlens.plans import models as jobs

CASES = [
    ("bias_model_fit", jobs.BIAS_MODEL_SQL),
    ("predict_ratings", jobs.PREDICT_RATINGS_SQL),
    ("rating_errors", jobs.RATING_ERRORS_SQL),
    ("tolerance_accuracy", jobs.TOLERANCE_SQL),
    ("top_n_per_user", jobs.TOP_N_PER_USER_SQL),
    ("train_test_split", jobs.TRAIN_TEST_SPLIT_SQL),
    ("kfold_assign", jobs.KFOLD_SQL),
    ("cross_validate", jobs.CROSS_VALIDATE_SQL),
    ("stratified_split", jobs.STRATIFIED_SPLIT_SQL),
    ("standardize", jobs.STANDARDIZE_SQL),
    ("predict_knn_basic", jobs.PREDICT_KNN_BASIC_SQL),
    ("predict_user_based", jobs.PREDICT_USER_BASED_SQL),
]


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, name, sql):
    d = sf_dir(sf)
    assert_same_rows(getattr(jobs, name)(spark, d), duck(d), sql)


def test_split_sizes_are_exact_and_seeded(spark):
    d = sf_dir("sf0.1")
    s = jobs.train_test_split(spark, d, 0.2, seed=1)
    n = s.count()
    t = s.where(F.col("part") == "test").count()
    assert abs(t - 0.2 * n) <= 1
    other = jobs.train_test_split(spark, d, 0.2, seed=2)
    assert s.exceptAll(other).count() > 0
    folds = {r["fold"]: r["count"] for r in jobs.kfold_assign(spark, d, 3, 1).groupBy("fold").count().collect()}
    assert sorted(folds) == [0, 1, 2] and max(folds.values()) - min(folds.values()) <= 1


def test_stratified_counts_exact(spark):
    import math
    d = sf_dir("odd")
    s = jobs.stratified_split(spark, d)
    for r in s.groupBy("rating").agg(F.count("*").alias("n"),
                                     F.count_if(F.col("part") == "train").alias("tr")).collect():
        assert r["tr"] == math.ceil(0.9 * r["n"] - 1e-9)


def test_regularized_biases_are_stationary(spark):
    d = sf_dir("sf0.01")
    b = jobs.regularized_biases(spark, d)
    rows = jobs.model_ratings(spark, d)
    mu = b.where("kind = 'global'").first()["bias"]
    bu = b.where("kind = 'user'").select(F.col("id").cast("bigint").alias("user_id"), F.col("bias").alias("bu"))
    bi = b.where("kind = 'item'").select(F.col("id").alias("item_id"), F.col("bias").alias("bi"))
    j = rows.join(bu, "user_id").join(bi, "item_id")
    chk = j.groupBy("item_id").agg(((F.sum(F.col("rating") - F.lit(mu) - F.col("bu"))) /
                                    (F.count("*") + 10) - F.first("bi")).alias("d"))
    assert chk.agg(F.max(F.abs("d"))).first()[0] < 1e-6
    chk = j.groupBy("user_id").agg(((F.sum(F.col("rating") - F.lit(mu) - F.col("bi"))) /
                                    (F.count("*") + 10) - F.first("bu")).alias("d"))
    assert chk.agg(F.max(F.abs("d"))).first()[0] < 1e-6


def test_factor_model_laws(spark):
    d = sf_dir("sf0.1")
    r = jobs.train_factor_model(spark, d).first()
    n = jobs.model_ratings(spark, d).count()
    assert r["n_train"] + r["n_test"] == n
    assert abs(r["n_test"] - 0.2 * n) <= 0.02 * 0.2 * n
    assert r["rmse"] < 0.95 * r["baseline_rmse"]
    assert r["mae"] <= r["rmse"]


def test_compare_models_laws(spark):
    rows = {r["model"]: r for r in jobs.compare_models(spark, sf_dir("sf0.1")).collect()}
    assert len({r["n_test"] for r in rows.values()}) == 1
    assert rows["bias"]["rmse"] < 0.95 * rows["global_mean"]["rmse"]
    assert rows["factor"]["rmse"] <= 1.02 * rows["bias"]["rmse"]
    assert rows["global_mean"]["r2"] <= 1e-12


def test_scored_pairs_laws(spark):
    d = sf_dir("sf0.01")
    s = jobs.score_requested_pairs(spark, d)
    assert s.count() == spark.read.parquet(f"{d}/score_pairs.parquet").count()
    assert s.where((F.col("estimate") < 1) | (F.col("estimate") > 10)).count() == 0
    assert s.where(F.bround("estimate").cast("int") != F.col("predicted")).count() == 0
    again = jobs.score_requested_pairs(spark, d)
    assert s.exceptAll(again).count() == 0


def test_reading_list_and_top_unseen(spark):
    d = sf_dir("sf0.01")
    rl = jobs.reading_list(spark, d)
    assert rl.groupBy("user_id").count().agg(F.max("count")).first()[0] <= 10
    top = jobs.factor_top_n_unseen(spark, d)
    seen = jobs.model_ratings(spark, d).select("user_id", "item_id")
    assert top.join(seen, ["user_id", "item_id"]).count() == 0


def test_holdout_accuracy_beats_baseline(spark):
    r = jobs.evaluate_holdout_accuracy(spark, sf_dir("sf0.01")).first()
    assert 0 <= r["accuracy_1"] <= 1 and r["accuracy_1"] >= r["baseline_accuracy_1"]


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_knn_regression_matches_brute_force(spark, sf):
    d = sf_dir(sf)
    assert_same_rows(jobs.knn_regression(spark, d), duck(d), jobs.KNN_REGRESSION_SQL)
    assert_same_rows(jobs.regression_scores(spark, d), duck(d), jobs.REGRESSION_SCORES_SQL)


def test_knn_grid_search_matches_brute_force(spark):
    d = sf_dir("sf0.01")
    assert_same_rows(jobs.knn_grid_search(spark, d), duck(d), jobs.KNN_GRID_SQL)


def test_nearest_rows_are_exact(spark, monkeypatch):
    """One reader's id is far from all others, and squared distances exceed 64 bits."""
    from readerlens.operators import knn
    monkeypatch.setattr(knn, "BOX_ROWS", 50)
    draw = random.Random(3)
    rows = [(draw.choice([draw.randrange(4000), 999_999_937]), draw.randrange(500) * 20_000_003, draw.randrange(1, 11), i % 3)
            for i in range(1500)]
    train = spark.createDataFrame(rows, "user_id bigint, item_key bigint, rating int, fold int")
    queries = train.selectExpr("row_number() over (order by user_id, item_key, rating, fold) as qid", "user_id as q_user",
                               "item_key as q_key", "fold")
    found = knn.nearest_lists(train, queries, 4, fold="fold").collect()
    assert len(found) == len(rows)
    for q in found:
        nearest = sorted(((u - q["q_user"]) ** 2 + (i - q["q_key"]) ** 2, u, i, r) for u, i, r, f in rows if f != q["fold"])[:4]
        assert [(n["high"] * 2 ** 62 + n["low"], n["user_id"], n["item_key"], n["rating"]) for n in q["near"]] == nearest


def test_knn_grid_search_shape(spark):
    g = jobs.knn_grid_search(spark, sf_dir("sf0.01")).orderBy("rank").collect()
    assert [r["rank"] for r in g] == list(range(1, 26))
    assert sorted(r["k"] for r in g) == list(range(5, 30))
    assert all(g[i]["mean_r2"] >= g[i + 1]["mean_r2"] for i in range(24))


def test_block_top_n_equals_row_scoring(spark):
    from readerlens.operators.models import RatingModel, estimate
    from readerlens.operators.ranking import top_k_within
    from readerlens.operators.topn import top_n_unseen

    d = sf_dir("sf0.01")
    rows = jobs.model_ratings(spark, d)
    m = RatingModel.load(spark, jobs.fit_and_store(spark, rows))
    got = top_n_unseen(m, rows, 10, user_blocks=3, item_blocks=2)
    cand = m.users.select("user_id").crossJoin(m.items.select("item_id")).join(
        rows.select("user_id", "item_id").distinct(), ["user_id", "item_id"], "left_anti")
    want = top_k_within(estimate(m, cand), ["user_id"], [F.col("estimate").desc(), F.col("item_id").asc()], 10)
    assert rows_of_spark(got, 6) == rows_of_spark(
        want.select("user_id", F.col("rank").cast("int"), "item_id", "estimate"), 6)


def test_tune_factor_model_laws(spark):
    store = f"{tempfile.mkdtemp(prefix='tuned-')}/best"
    g = jobs.tune_factor_model(spark, sf_dir("odd"), store_dir=store).collect()
    scored = jobs.score_requested_pairs(spark, sf_dir("odd"), store_dir=store)
    assert scored.count() == spark.read.parquet(f"{sf_dir('odd')}/score_pairs.parquet").count()
    assert scored.where("estimate is null").count() == 0
    assert len(g) == 27 and sorted(r["rank"] for r in g) == list(range(1, 28))
    assert all(r["mean_mae"] <= r["mean_rmse"] for r in g)
    assert {(r["n_factors"], r["lr"], r["reg"]) for r in g} == {
        (f, lr, reg) for f in jobs.N_FACTORS_GRID for lr in jobs.LR_GRID for reg in jobs.REG_GRID}
    best = min(g, key=lambda r: r["rank"])
    assert best["mean_rmse"] == min(r["mean_rmse"] for r in g)


def test_another_process_scores_with_a_stored_model(spark):
    d, store = sf_dir("sf0.01"), f"{tempfile.mkdtemp(prefix='model-')}/run"
    jobs.train_factor_model(spark, d, store_dir=store)
    code = ("import sys; from readerlens.session import build_session; from readerlens.plans import models; "
            "spark = build_session('local[2]', extra={'spark.ui.enabled': 'false'}); "
            "models.score_requested_pairs(spark, sys.argv[1], store_dir=sys.argv[2]).write.parquet(sys.argv[3])")
    subprocess.run([sys.executable, "-c", code, d, store, f"{store}-scored"], check=True)
    here = jobs.score_requested_pairs(spark, d, store_dir=store)
    assert rows_of_spark(spark.read.parquet(f"{store}-scored")) == rows_of_spark(here)
