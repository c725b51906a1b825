"""Deleted line runs against a plain search of all earlier lines, on made-up texts."""

import random

import pytest

from llm import tables
from llm.line_runs import drop_repeated_runs

SCHEMA = "doc_id bigint, text string, runs string, row int"


def brute_force(texts, min_words):
    """Deletes a line where it lies in a run of enough words that some earlier place holds too."""
    lines = [(d, i, line.strip()) for d, t in texts for i, line in enumerate(t.split("\n")) if line.strip()]
    gone = set()
    for b in range(len(lines)):
        for a in range(b):
            n = words = 0
            while b + n < len(lines) and lines[b + n][0] == lines[b][0] and lines[a + n][0] == lines[a][0] and lines[a + n][2] == lines[b + n][2]:
                words += len(lines[b + n][2].split())
                n += 1
            if words >= min_words:
                gone |= {lines[b + i][:2] for i in range(n)}
    return {d: [line for i, line in enumerate(t.split("\n")) if (d, i) not in gone and line.strip()] for d, t in texts}


def made_up(seed):
    rng = random.Random(seed)
    pool = [" ".join(f"{w}{i}" for w in "abcdefg"[:rng.randint(1, 7)]) for i in range(30)]
    passage = [f"shared line {i} of a long passage" for i in range(6)]
    texts = []
    for d in range(25):
        lines = rng.choices(pool, k=rng.randint(1, 12))
        if d % 3 == 0:
            at = rng.randint(0, len(lines))
            lines[at:at] = passage[rng.randint(0, 2):]
        texts.append((d, "\n".join(lines)))
    return texts + [(30, texts[3][1]), (31, "only here")]


@pytest.mark.parametrize("bitmap_keys", [0, 1000])
def test_equals_a_search_of_all_lines(spark, monkeypatch, bitmap_keys):
    monkeypatch.setattr(tables, "BITMAP_KEYS", bitmap_keys)
    texts = made_up(5)
    df = spark.createDataFrame([(d, t, "x", 1) for d, t in texts], SCHEMA)
    want = brute_force(texts, 20)
    got = {r["doc_id"]: r for r in drop_repeated_runs(df, min_words=20).collect()}
    assert {d: [line for line in r["text"].split("\n") if line.strip()] for d, r in got.items()} == want
    assert want[30] == [] and any(0 < len(want[d]) < len(t.split("\n")) for d, t in texts)
    assert {r["deleted_lines"] for r in got.values()} > {0}
    left = {r["doc_id"] for r in drop_repeated_runs(df, min_words=20, keep_emptied=False).collect()}
    assert left == {d for d, lines in want.items() if lines}
