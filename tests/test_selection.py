"""Selection by counting against sorted lists, on made-up rows."""

import random

import pytest

from readerlens.operators import selection
from readerlens.operators.selection import values_at


@pytest.fixture(autouse=True)
def several_passes(monkeypatch):
    monkeypatch.setattr(selection, "RANGES", 8)
    monkeypatch.setattr(selection, "COUNTED_SINGLY", 3)
    monkeypatch.setattr(selection, "COPIES", 4)


def test_values_at_positions_of_skewed_groups(spark):
    rng = random.Random(1)
    groups = {"a": [rng.choice([0, 1, 7]) for _ in range(90)], "b": [int(10 ** rng.uniform(0, 18)) for _ in range(120)],
              None: [5], "near": [(1 << 60) + i for i in range(40)]}
    rows = [(g, v) for g, values in groups.items() for v in values]
    found = values_at(spark.createDataFrame(rows, "g string, v bigint"), {g: range(-1, len(v) + 2) for g, v in groups.items()})
    for g, values in groups.items():
        for i, v in enumerate(sorted(values), 1):
            assert tuple(found[g, i]) == (v, sum(x < v for x in values))
    assert len(found) == len(rows)


def made_up_ratings(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(30), f"b{rng.randrange(9)}", rng.choice([0, 0, 5, None])) for _ in range(200)]
    return rows + [(1, "same", 5)] * 150, "user_id bigint, isbn string, rating int"
