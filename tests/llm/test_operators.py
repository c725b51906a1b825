"""Each operator on small made-up rows: odd rows, empty tables, and brute-force results."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from llm.graph import components
from llm.languages import fit_language_model, identify_languages
from llm.license_wordings import common_wordings
from llm.licenses import find_licenses
from llm.line_runs import drop_repeated_runs
from llm.mixing import mix_sources
from llm.near_duplicates import keep_one_per_group, near_duplicates
from llm.nearest import nearest_rows, whole_components
from llm.packing import pack
from llm.quality import LineModel, rate_quality
from llm.token_files import count_tokens
from llm.tokens import BatchTokenizer, tokenizer_json
from llm.toxicity import FuzzyLexicon, drop_toxic, fit_toxicity_model, score_toxicity

# Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id bigint, text string, lang string, source string, node int, copy int, runs string"
WORDS = [f"w{i}" for i in range(400)]
PASSAGE = " ".join(WORDS[:60])


def rows(spark, texts, **columns):
    """Made-up documents; a text may come with its own doc_id."""
    made = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, columns.get("lang", ["en"] * len(made))[k], columns.get("source", ["a"] * len(made))[k],
                                   1, 2, "x") for k, (i, t) in enumerate(made)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return rows(spark, [None, "", " \n\t", "one", PASSAGE, PASSAGE, (5, PASSAGE), (None, PASSAGE), "é ß 日本 " * 40, "x" * 50_000],
                source=["a", None, "a", "b", "b", "b", "b", None, "a", "a"])


def test_near_duplicates(spark, odd):
    near = " ".join([*WORDS[:199], "other"])
    far = " ".join([*WORDS[:100], *reversed(WORDS[:100])])
    found = {r.doc_id: r.component_id for r in near_duplicates(rows(spark, [far, " ".join(WORDS[:200]), near])).collect()}
    assert found == {0: 0, 1: 1, 2: 1}
    result = near_duplicates(odd).collect()
    assert len(result) == odd.count()
    assert {r.component_id for r in result if r.n_shingles == 56} == {4}
    assert keep_one_per_group(odd).where(F.col("text") == PASSAGE).select("doc_id").distinct().count() == 2  # 4 and null
    assert near_duplicates(odd.limit(0)).count() == 0


def test_components(spark):
    draw = np.random.default_rng(3)
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(200, i) for i in range(201, 230)]
    scattered = [tuple(map(int, pair)) for pair in draw.integers(300, 400, (60, 2))]
    links = chain + star + scattered + star[:3] + [(7, 7)]
    lowest = {n: n for pair in links for n in pair}
    for _ in lowest:
        for u, v in links:
            lowest[u] = lowest[v] = min(lowest[u], lowest[v])
    linked = {n for u, v in links if u != v for n in (u, v)}
    found = components(spark.createDataFrame(links, "u bigint, v bigint")).collect()
    assert sorted(map(tuple, found)) == sorted((n, lowest[n]) for n in linked)
    assert components(spark.createDataFrame([], "u bigint, v bigint")).count() == 0


def test_line_runs(spark, odd):
    docs = rows(spark, [f"first\n{PASSAGE}\nlast", f"own\n{PASSAGE}\n\nlast\nend", "last\nend"])
    assert [r.text for r in drop_repeated_runs(docs).orderBy("doc_id").collect()] == [
        f"first\n{PASSAGE}\nlast", "own\nend", "last\nend"]
    result = drop_repeated_runs(odd)
    assert result.count() == odd.count() and result.where("text is null").count() == 1
    assert result.where(F.col("text") == PASSAGE).count() == 1
    assert drop_repeated_runs(odd.limit(0)).count() == 0


def test_mixing(spark, odd):
    docs = rows(spark, ["some text"] * 4000, source=["a"] * 3000 + ["b"] * 1000)
    counts = {r.source: r["count"] for r in mix_sources(docs, {"a": 1, "b": 1}).groupBy("source").count().collect()}
    assert abs(counts["a"] - 2000) < 200 and abs(counts["b"] - 2000) < 200
    assert mix_sources(odd, copy_column=None).columns == odd.columns
    assert mix_sources(odd.limit(0)).count() == 0


def test_packing_is_a_round_trip(spark, odd):
    exact = Tokenizer.from_str(tokenizer_json())
    pieces = pack(odd, tokenizer_json(), length=64).orderBy("sequence_id", "offset").collect()
    used, texts = {}, {}
    for p in pieces:
        assert p.offset == used.get(p.sequence_id, 0) and p.offset + p.length <= 64
        used[p.sequence_id] = p.offset + p.length
        texts.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, np.frombuffer(p.token_ids, "<u4").tolist()))
    for r in odd.where("doc_id != 5").collect():
        ids = exact.encode(r.text or "", add_special_tokens=False).ids + [2]
        if r.doc_id is not None:
            assert any(i == r.doc_id and sum((part for _, part in sorted(t)), [])[:len(ids)] == ids for (i, _), t in texts.items())
    assert pack(odd.limit(0), tokenizer_json()).count() == 0


def test_token_files(spark, tmp_path):
    ids = [[], [1, 3], [4] * 40, [], [5, 6, 7], [9]]
    np.array([i for d in ids for i in [*d, 2]] + [8], "<u2").tofile(tmp_path / "a.bin")  # ends in an unfinished document
    (tmp_path / "b.bin").write_bytes(b"")
    for size in (2, 10, 1 << 20):
        found = count_tokens(spark, str(tmp_path), 2, block_bytes=size).orderBy("document").collect()
        assert [r.tokens for r in found] == [len(d) for d in ids]


def test_licenses(spark, odd):
    docs = rows(spark, [f"{PASSAGE}. RELEASED under the\nMIT license! {PASSAGE}", "the license of MIT", "All rights reserved"])
    assert {(r.doc_id, r.license, r.word) for r in find_licenses(docs).collect()} == {(0, "MIT", 60), (2, "proprietary", 0)}
    assert find_licenses(odd).count() == 0 and find_licenses(odd.limit(0)).count() == 0


def test_license_versions_and_texts(spark):
    """Made-up notices, and known texts with some words changed."""
    texts = {name: text for name, text, _ in common_wordings() if len(text) > 900}
    changed = {name: " ".join(w if i % 40 != 7 else "changed" for i, w in enumerate(texts[name].split()))
               for name in ["GPL-3.0", "LGPL-2.1", "MPL-2.0", "BSD-3-Clause", "BSD-2-Clause", "MIT"]}
    header = ("# This program is free software; you can redistribute it and/or\n# modify it under the terms of the GNU {}General "
              "Public License as\n# published by the Free Software Foundation; either version {} of the\n# License, or any later version.")
    cases = [
        ("This work is licensed under the GNU General Public License, version 2", {"GPL-2.0"}),
        ("This work is licensed under the GNU Lesser General Public License, version 3", {"LGPL-3.0"}),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", {"CC-BY-NC-SA-4.0"}),
        ("Licensed under CC BY 4.0. Code is under the MIT license.", {"CC-BY-4.0", "MIT"}),
        (header.format("", 3), {"GPL-3.0"}), (header.format("", 2), {"GPL-2.0"}), (header.format("Lesser ", 2.1), {"LGPL-2.1"}),
        (header.format("Affero ", 3), {"AGPL-3.0"}),
        ("subject to the terms of the Mozilla Public License, v. 2.0. If a copy", {"MPL-2.0"}),
        ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided "
         "that the above copyright notice and this permission notice appear in all copies.", {"ISC"}),
        ("The general public may license version 3 of the work", set()),
        *((f"{PASSAGE} {text} {PASSAGE}", {name}) for name, text in [*texts.items(), *changed.items()]),
    ]
    found = {i: set() for i in range(len(cases))}
    for r in find_licenses(rows(spark, [text for text, _ in cases])).collect():
        found[r.doc_id].add(r.license)
    assert [(text[:80], found[i]) for i, (text, _) in enumerate(cases)] == [(text[:80], names) for text, names in cases]


def test_fuzzy_lexicon_equals_edit_distance():
    lexicon = FuzzyLexicon(["idiot", "worthless", "bad", "moron", "stem*"])
    cases = {"idiot": ("idiot", 0), "id1ot": ("idiot", 1), "idot": ("idiot", 1), "iidiot": ("idiot", 1), "idoit": None,
             "worthles": ("worthless", 1), "wrthles": ("worthless", 2), "bat": None, "bad": ("bad", 0), "stemming": ("stem*", 0)}
    for word, expected in cases.items():
        hit = lexicon.match(word)
        assert (hit and (lexicon.terms[hit[0]], hit[1])) == expected, word


def test_toxicity(spark, odd):
    # Made-up training texts: one term stands only in those labelled toxic.
    texts = [f"{' '.join(WORDS[i % 300:i % 300 + 20])} {'you blockhead' if i % 4 == 0 else 'you friend'} n{i} m{i}" for i in range(400)]
    labelled = rows(spark, texts).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    model = fit_toxicity_model(labelled)
    scores = [r.score for r in score_toxicity(rows(spark, ["you blokhead", "you friend", None]), model).orderBy("doc_id").collect()]
    assert scores[0] > 0.3 > scores[1] == scores[2]
    assert drop_toxic(odd, model).count() == odd.count()
    assert drop_toxic(odd.limit(0), fit_toxicity_model(labelled.limit(0))).count() == 0


def test_languages(spark, odd):
    texts = ["the cat and the dog were there"] * 30 + ["der hund und die katze waren da"] * 30
    docs = rows(spark, [f"{t} {i}" for i, t in enumerate(texts)], lang=["en"] * 30 + ["de"] * 30)
    model = fit_language_model(docs)
    found = identify_languages(rows(spark, ["the dog", "und der hund", None, "12 !"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["en", "de", "und", "und"]
    assert identify_languages(odd, fit_language_model(docs.limit(0))).where("lang_pred != 'und'").count() == 0


def test_quality_counts(spark, odd):
    model = LineModel(np.zeros((9, 2)) + [[0, 1]], np.zeros((2, 2)))
    r = rate_quality(rows(spark, ["a b c d\né #b\n\na b c d\na b c d"]), model).first()
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.kept) == (14, 15, 1, 2, 12, False)
    found = rate_quality(odd, model).collect()
    assert len(found) == odd.count() and sum(r.kept for r in found) == 4
    assert rate_quality(odd.limit(0), model).count() == 0


def test_nearest_rows(spark):
    rng = np.random.default_rng(1)
    made = [(i, rng.normal(size=4).tolist()) for i in range(300)] + [(i, [1.0] * 4) for i in range(300, 400)]
    made += [(400, None), (401, [1.0, None, 1.0, 1.0]), (402, [float("nan")] * 4), (403, []), (450, [1.0, 2.0])]
    vectors = spark.createDataFrame(made, "vec_id bigint, e array<float>").select("vec_id", whole_components(F.col("e"), 256).alias("v"))
    found = [tuple(r) for r in nearest_rows(vectors, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()]
    v = np.floor(256 * np.array([e for _, e in made[:400]], np.float32).astype(float)).astype(int)
    expected = []
    for q in range(0, 400, 50):
        best = sorted((-int(s), i) for i, s in enumerate(v @ v[q]) if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert found == expected


def test_tokenizer_forgets_words_before_they_fill_a_worker():
    tokenizer, exact = BatchTokenizer(tokenizer_json()), Tokenizer.from_str(tokenizer_json())
    for part in range(6):
        # Made-up numbers, all different.
        text = " ".join(f"{part}{i:06}" for i in range(100_000))
        data = np.frombuffer(text.encode(), np.uint8)
        ids, _ = tokenizer.encode(data, np.array([0, len(data)]))
        assert len(tokenizer._keys) <= 500_000
    assert ids.tolist() == exact.encode(text, add_special_tokens=False).ids
