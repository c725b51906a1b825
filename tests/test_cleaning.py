import re
import tempfile

import pytest
from conftest import  rows_of_spark, sf_dir


def test_added_rows_and_earlier_output_are_noticed(spark):
    from readerlens.plans.prepared import INPUT_TABLES, prepared, run_prepare, use_prepared
    root = tempfile.mkdtemp(prefix="changing-")
    for t in INPUT_TABLES:
        spark.read.parquet(f"{sf_dir('sf0.001')}/{t}.parquet").write.parquet(f"{root}/{t}.parquet")
    before = prepared(spark, root).joined.count()
    (spark.read.parquet(f"{sf_dir('sf0.001')}/ratings_raw.parquet").limit(7)
     .write.mode("append").parquet(f"{root}/ratings_raw.parquet"))
    assert prepared(spark, root).joined.count() == before + 7
    run_prepare(spark, root, f"{root}/out")
    use_prepared(spark, root, f"{root}/out")
    assert prepared(spark, root).output_dir == f"{root}/out"


def test_every_copy_of_a_line_is_kept_or_quarantined(spark, monkeypatch):
    from readerlens.operators import quality
    monkeypatch.setattr(quality, "COPIES_PER_ROW", 3)
    # Made-up lines: 11 copies of a good one and 8 of one without a rating.
    lines = spark.createDataFrame([(1, "0195153448", 5)] * 11 + [(1, "0195153448", None)] * 8 + [(2, "0195153448", 5)],
                                  "user_id bigint, isbn string, rating int")
    judged = quality.quarantine_lines(lines, spark.createDataFrame([("0195153448",)], "isbn string"),
                                      spark.createDataFrame([(1,)], "user_id bigint"))
    assert {r["reason"]: r["count"] for r in judged.groupBy("reason").count().collect()} == {
        None: 1, "repeated": 10, "null_rating": 8, "unknown_user": 1}


def test_ratings_are_not_shuffled_with_catalog_texts(spark, monkeypatch, capsys):
    from readerlens.operators.cleaning import join_raw
    # Made-up tables with unknown books and readers, missing keys and a repeated book.
    ratings = spark.createDataFrame([(1, "A", 5), (1, "X", 6), (9, "A", 7), (None, "B", 8), (2, None, 9)],
                                    "user_id bigint, isbn string, rating int")
    books = spark.createDataFrame([(i, t, "a", "2001", "p") for i, t in [("A", "one"), ("A", "two"), ("C", "three"), (None, "four")]],
                                  "isbn string, title string, author string, pub_year string, publisher string")
    users = spark.createDataFrame([(1, "x", 30), (3, "y", 40), (None, "z", 50)], "user_id bigint, location string, age int")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_raw(ratings, books, users)
        joined.explain("formatted")
        got = rows_of_spark(joined.select("user_id", "isbn", "rating", "title", "location"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert any("title#" in c for c in shuffled) and not any("title#" in c and "rating#" in c for c in shuffled)
    assert got == sorted([
        (1, "A", 5, "one", "x"), (1, "A", 5, "two", "x"), (1, "X", 6, None, "x"), (9, "A", 7, "one", None), (9, "A", 7, "two", None),
        (None, "B", 8, None, None), (2, None, 9, None, None), (None, "C", None, "three", None), (None, None, None, "four", None),
        (3, None, None, None, "y"), (None, None, None, None, "z")], key=repr)
