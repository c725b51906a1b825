"""Nearest rows in feature space against a comparison of all pairs, on made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from readerlens.operators import feature_space
from readerlens.operators.feature_space import nearest_rows, predict_from_nearest


def made_up(seed, n, width):
    rng = random.Random(seed)
    rows = [(i, [rng.choice([rng.gauss(0, 1), rng.gauss(50, 9), 7.0]) for _ in range(width)]) for i in range(n)]
    return rows + [(n + i, [7.0] * width) for i in range(n // 3)]  # a third as many equal points


def brute_force(rows, queries, k):
    out = []
    for q, x in queries:
        near = sorted((round(sum((a - b) ** 2 for a, b in zip(x, y)) ** 0.5, 9), i) for i, y in rows)[:k]
        out += [(q, rank, i, d) for rank, (d, i) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("width", [1, 3])
def test_equals_a_comparison_of_all_pairs(spark, monkeypatch, width):
    monkeypatch.setattr(feature_space, "BOX_ROWS", 20)
    monkeypatch.setattr(feature_space, "BLOCK_ROWS", 30)
    rows, queries = made_up(1, 300, width), made_up(2, 60, width)
    got = nearest_rows(spark.createDataFrame(rows, "id bigint, x array<double>"), spark.createDataFrame(queries, "qid bigint, x array<double>"), 4)
    assert sorted((r["qid"], r["rank"], r["id"], round(r["distance"], 9)) for r in got.collect()) == brute_force(rows, queries, 4)


def test_regression_on_chosen_features(spark):
    rng = random.Random(3)
    schema = "id bigint, rating int, age int, mean double, n bigint, blank int, same int"
    rows = [(i, rng.randint(1, 10), rng.choice([None, 20, 40, 41]), rng.random() * 10, rng.randrange(5), None, 3) for i in range(80)]
    train, test = spark.createDataFrame(rows[:60], schema), spark.createDataFrame(rows[60:], schema)

    def predicted(features, frame=train, target=test):
        return {r["id"]: r["predicted"] for r in predict_from_nearest(frame, target, features, 3).collect()}

    columns = {f: i for i, f in enumerate(["id", "rating", "age", "mean", "n", "blank", "same"])}
    scaled = {r[0]: [] for r in rows}
    for f in ["age", "mean", "n"]:
        known = [r[columns[f]] for r in rows[:60] if r[columns[f]] is not None]
        mean = sum(known) / len(known)
        deviation = (sum((v - mean) ** 2 for v in known) / 60) ** 0.5  # nulls stand at the mean
        for r in rows:
            v = r[columns[f]]
            scaled[r[0]].append(0.0 if v is None else (v - mean) / deviation)
    near = brute_force([(r[0], scaled[r[0]]) for r in rows[:60]], [(r[0], scaled[r[0]]) for r in rows[60:]], 3)
    want = {q: sum(rows[i][1] for p, _, i, _ in near if p == q) / 3 for q, *_ in near}
    assert predicted(["age", "mean", "n"]) == pytest.approx(want)
    assert predicted(["n", "blank", "mean", "same", "age"]) == pytest.approx(want)
    assert set(predicted(["age"], train.limit(0)).values()) == {None}
    assert predicted(["mean"], train, test.where(F.lit(False))) == {}
