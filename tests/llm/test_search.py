"""Lexical search against a plain scan of every document."""

import math
import random
import re
from collections import Counter

from llm import search as module
from llm.search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id bigint, text string, item_id string", "item_id bigint, text string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def brute_force(docs, items, k):
    held = [(d, Counter(terms(t))) for d, t, *_ in docs if d is not None]
    held = [(d, c) for d, c in held if c]
    n, length, df = len(held), sum(sum(c.values()) for _, c in held), Counter(t for _, c in held for t in c)
    rows = []
    for item, text in items:
        scored = []
        for d, c in held:
            m = 10 + 90 * sum(c.values()) * n // length
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 8 * m))
                    for t in set(terms(text)) if t in c)
            if s > 0:
                scored.append((-s, d))
        rows += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


def made_up_docs(seed, n):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["Ünder", "a-b", "ÉTÉ", "x9"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.choice([1, 3, 8, 8, 8, 40, 400]))), "x") for i in range(n)]
    copies = [(n + i, docs[7][1], "x") for i in range(40)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 20])))) for i in range(25)]
    return docs + copies, items


def found(spark, docs, items, k):
    return sorted(tuple(r) for r in search(spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(items, ITEMS), k).collect())


def test_equals_a_scan_of_every_document(spark, monkeypatch):
    docs, items = made_up_docs(3, 400)
    # Few first visits, so that the later ones and their bounds matter.
    monkeypatch.setattr(module, "FIRST_VISITS", 1)
    for k in (1, 10):
        assert found(spark, docs, items, k) == brute_force(docs, items, k)


def test_queries_in_several_batches(spark, monkeypatch):
    docs, items = made_up_docs(4, 60)
    monkeypatch.setattr(module, "BATCH_TERMS", 40)
    assert found(spark, docs, items, 3) == brute_force(docs, items, 3)


def test_odd_rows(spark):
    docs = [(5, None, None), (None, "a b", None), (2, "", None), (3, "A! b\n\tc", None), (1, "a b c", None), (1, "a b c", None), (9, "é" * 5000 + " a", None)]
    items = [(1, "a B"), (2, None), (3, "..."), (4, "unknown"), (5, "a a a")]
    assert found(spark, docs, items, 2) == brute_force(docs, items, 2)
    assert found(spark, [], items, 2) == found(spark, docs, [], 2) == found(spark, [(1, None, None)], items, 2) == []
