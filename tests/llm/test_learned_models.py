"""Learned models on texts they did not see, and text counts against plain Python."""

import re
from collections import Counter

from conftest import sf_dir
from pyspark.sql import functions as F

from llm.languages import document_languages
from llm.quality import document_quality
from llm.toxicity import toxic_documents


def test_languages_of_unseen_texts(spark):
    d = sf_dir("sf0.01")
    known = spark.read.parquet(f"{d}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    right = F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    assert document_languages(spark, d).where("held_out").join(known, "doc_id").agg(right).first()[0] > 0.97


def test_toxicity_of_unseen_texts(spark):
    d = sf_dir("sf0.1")
    labels = spark.read.parquet(f"{d}/labels.parquet").select("doc_id", "toxic")
    found = toxic_documents(spark, d).where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    n = {(r.toxic, r.predicted): r["count"] for r in found}
    assert n[1, 1] > 0.8 * (n[1, 1] + n.get((1, 0), 0))
    assert n[1, 1] > 0.9 * (n[1, 1] + n.get((0, 1), 0))


def plain_counts(text):
    """The counts of one text by the definitions, without any sharing of work."""
    split = re.compile(r"[^\x20\x09-\x0D]+").findall
    ws = split(text or "")
    windows = [tuple(ws[i:i + 3]) for i in range(len(ws) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if split(line)]
    failed = len(ws) < 50 or 100 * len(repeated) > 50 * len(ws)
    return (len(ws), sum(map(len, ws)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated), failed)


def test_quality_of_unseen_texts(spark):
    d = sf_dir("sf0.01")
    docs = spark.read.parquet(f"{d}/documents.parquet")
    rated = {r.doc_id: r for r in document_quality(spark, d).collect()}
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    for r in docs.select("doc_id", "text").collect():
        assert tuple(rated[r.doc_id][c] for c in names) == plain_counts(r.text), r.doc_id
    labels = spark.read.parquet(f"{d}/labels.parquet").where("crc32(cast(cast(doc_id as string) as binary)) % 4 = 2").collect()
    judged = Counter((r.quality, rated[r.doc_id].kept) for r in labels if not rated[r.doc_id].base_failed)
    assert judged[1, True] > 0.95 * (judged[1, True] + judged[1, False])
    assert judged[0, False] >= 0.9 * (judged[0, True] + judged[0, False])
