"""Near-duplicate groups against a comparison of all pairs, on made-up texts."""

import random

import pytest

from llm import tables
from llm.near_duplicates import keep_one_per_group, near_duplicates


def brute_force(texts, size, percent):
    sets = {}
    for d, t in texts:
        w = t.lower().split()
        sets[d] = {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    group = {d: d for d in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {d: (len(sets[d]), root(d)) for d in sets}


@pytest.mark.parametrize("bitmap_keys", [0, 1000])
def test_equals_a_comparison_of_all_pairs(spark, monkeypatch, bitmap_keys):
    monkeypatch.setattr(tables, "BITMAP_KEYS", bitmap_keys)
    rng, texts = random.Random(8), []
    for base in range(12):
        words = [f"b{base}w{i}" for i in range(rng.choice([2, 6, 40, 120]))]
        for _ in range(rng.choice([1, 4, 9])):
            changed = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                changed[rng.randrange(len(changed))] = f"x{rng.random()}"
            texts.append((len(texts), " ".join(changed)))
    texts += [(900, ""), (901, " ")]
    df = spark.createDataFrame(texts, "doc_id bigint, text string")
    want = brute_force(texts, 4, 80)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(df, shingle_words=4).collect()} == want
    assert sorted(r["doc_id"] for r in keep_one_per_group(df, shingle_words=4).collect()) == sorted(d for d, (_, c) in want.items() if d == c)
