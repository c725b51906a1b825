"""Hard negatives against a comparison of every anchor with every row."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm import negatives as module
from llm.negatives import cells_by_bound, hard_negatives

SCHEMA = "vec_id bigint, v array<bigint>, label int, score string"


def brute_force(rows, is_anchor, positives, negatives, low=30, high=90):
    rows = sorted({(i, tuple(v), lab) for i, v, lab, *_ in rows if None not in (i, v, lab)}, key=lambda r: (r[0], r[2], r[1]))
    out, seen = [], set()
    for a, v, label in rows:
        if not is_anchor(a) or a in seen:
            continue
        seen.add(a)
        scored = sorted({(-sum(x * y for x, y in zip(v, w)), i, lab == label) for i, w, lab in rows if i != a and len(w) == len(v)})
        for s, p, _ in [r for r in scored if r[2]][:positives]:
            window = [(n, i) for n, i, same in scored if not same and low * -s <= 100 * -n <= high * -s]
            out += [(a, p, rank, i, -s, -n) for rank, (n, i) in enumerate(window[:negatives], 1)]
    return sorted(out)


def mined(spark, rows, every, **options):
    return sorted(tuple(r) for r in hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0, **options).collect())


def clustered(seed, n, d=6, labels=4):
    rng = random.Random(seed)
    centres = [[rng.randint(-40, 40) for _ in range(d)] for _ in range(8)]
    return [(i, [x + rng.randint(-6, 6) for x in rng.choice(centres)], rng.randrange(labels), "x") for i in range(n)]


def test_equals_a_comparison_with_every_row(spark, monkeypatch):
    # Small cells and short first walks, so that bounds decide what is visited.
    monkeypatch.setattr(module, "CELL_ROWS", 10)
    monkeypatch.setattr(module, "FIRST_ROWS", 20)
    rows = clustered(1, 600)
    assert mined(spark, rows, 20) == brute_force(rows, lambda i: i % 20 == 0, 5, 10)


def test_crowded_cells_are_cut(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_ROWS", 16)
    rows = clustered(2, 150) + [(1000 + i, [9, 9, 9, 9, 9, 9], i % 2, "copy") for i in range(90)]
    assert mined(spark, rows, 4, positives=2, negatives=3) == brute_force(rows, lambda i: i % 4 == 0, 2, 3)


def test_odd_rows(spark):
    rows = [(0, [3, 4], 1, "x"), (0, [3, 4], 1, "y"), (0, [1, 0], 2, "x"), (1, [3, 3], 1, "x"), (2, [2, 1], 2, "x"), (3, None, 1, "x"), (None, [1, 1], 1, "x"),
            (4, [1, 1], None, "x"), (5, [7], 1, "x"), (6, [1, 2, 3], 1, "x"), (7, [-3, -4], 1, "x"), (8, [2, 1], 3, "x"), (9, [2, 1], 3, "x"), (9, [2, 1], 3, "x")]
    assert mined(spark, rows, 2) == brute_force(rows, lambda i: i % 2 == 0, 5, 10)
    assert mined(spark, [], 2) == mined(spark, rows[:1], 2) == []


@pytest.mark.parametrize("shape", [(1, 1), (1, 5), (7, 4)])
def test_the_heap_visits_every_cell_once_in_order(shape):
    rng = np.random.default_rng(0)
    first, second = rng.integers(0, 9, shape[0]).astype(float), rng.integers(0, 9, shape[1]).astype(float)
    visited = list(cells_by_bound(first, second))
    assert sorted((i, j) for _, i, j in visited) == [(i, j) for i in range(shape[0]) for j in range(shape[1])]
    assert [b for b, _, _ in visited] == sorted((a + b for a in first for b in second), reverse=True)
