"""Made-up vectors in one crowded group."""

from pyspark.sql import functions as F

from llm import nearest


def test_queries_of_a_crowded_group_are_split(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 200)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 50)
    vectors = spark.range(600).select(F.col("id").alias("vec_id"), F.array(F.col("id") + 1, F.lit(1).cast("bigint")).alias("v"))
    rows = vectors.select("*", (F.col("vec_id") % 2 == 0).alias("is_query"), F.lit(2).alias("length"), F.lit(0).cast("bigint").alias("group"))
    queries, data = nearest.blocks_of(rows, [(2, 0, 0)], {(2, 0): 600}, {(2, 0): 300})
    key = ["length", "to", "block", "part"]
    assert queries.groupBy(*key).count().agg(F.max("count")).first()[0] < 100
    assert data.groupBy(*key).count().agg(F.max("count")).first()[0] < 300
    pairs = queries.withColumnRenamed("vec_id", "query_id").drop("v").join(data, key).select("query_id", "vec_id")
    assert pairs.count() == pairs.distinct().count() == 300 * 600
    found = nearest.nearest_rows(vectors, F.col("vec_id") % 2 == 0, k=1).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(q, 599) for q in range(0, 600, 2)}
