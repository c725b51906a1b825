"""The corpus pipeline, stage by stage, on made-up documents whose fate is known."""

import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from llm.tokens import tokenizer_json

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(seed, n):
    r = random.Random(seed)
    return [f"{r.choice('bcdfgklmnprst')}{r.choice('aeiou')}{r.choice('bdgklmnrst')}{r.randrange(500)}" for _ in range(n)]


PASSAGE = " ".join(words("passage", 70))
PLAIN = {i: " ".join(words(i, 90)) for i in range(300)}
TOXIC = {i: " ".join(words(i, 40) + ["you", "blockhead"] + words(-i, 40)) for i in range(1000, 1100)}
NEAR = " ".join([*PLAIN[2].split()[:-1], "changed"])
OTHERS = {2000: PLAIN[1], 2001: NEAR, 2002: f"{PLAIN[3][::-1]}\n{PASSAGE}", 2003: f"{PASSAGE}\n{PLAIN[4][::-1]}", 2004: None, 2005: ""}


@pytest.fixture(scope="module")
def folder(spark):
    d = tempfile.mkdtemp(prefix="corpus-")
    docs = [(i, t, "en", "ab"[i % 3 == 0], len(t or "")) for i, t in {**PLAIN, **TOXIC, **OTHERS}.items()]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{d}/documents.parquet")
    labels = [(i, 1, int(i in TOXIC)) for i in {**PLAIN, **TOXIC}]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{d}/labels.parquet")
    return d


def test_each_stage_takes_effect(spark, folder):
    docs, after = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        after[name] = docs
        assert name == "packing" or docs.columns == columns
    texts = {name: {r.doc_id: r.text for r in d.collect()} for name, d in after.items() if name != "packing"}
    assert set(texts["toxicity"]) == set(PLAIN) | set(OTHERS)
    # The copy of document 1 has no line of its own, and the passage stays where it stood first.
    lines = texts["line dedup"]
    assert set(PLAIN) | {2001, 2002, 2003} <= set(lines) and 2000 not in lines
    assert lines[2002] == OTHERS[2002] and lines[2003].strip() == PLAIN[4][::-1]
    assert all(lines[i] == t for i, t in PLAIN.items())
    assert set(texts["near duplicates"]) == set(lines) - {2001}
    mixed = after["mixing"].select("doc_id", "text").collect()
    assert {r.doc_id for r in mixed} <= set(texts["near duplicates"])
    # Every token of every copy lies in one piece.
    tokenizer = Tokenizer.from_str(tokenizer_json())
    expected = sorted(i for r in mixed for i in [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2])
    pieces = after["packing"].select("token_ids", "length").collect()
    assert sorted(int(i) for p in pieces for i in np.frombuffer(p.token_ids, "<u4")) == expected
    assert all(p.length <= 4096 for p in pieces)


def test_no_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.count() == 0
