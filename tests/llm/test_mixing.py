"""Copies per document against a plain inversion of the Poisson distribution."""

from collections import Counter
from math import exp

from pyspark.sql import functions as F

from llm.mixing import mix_sources


def inverted(rate, point):
    """The smallest count whose cumulative probability exceeds ``point``."""
    count, term = 0, exp(-rate)
    total = term
    while total <= point:
        count += 1
        term *= rate / count
        total += term
    return count


def test_copies_equal_a_plain_inversion(spark):
    docs = spark.range(600).selectExpr("id as doc_id", "repeat('x', 10) as text", "if(id % 3 = 0, 'a', 'b') as source")
    found = Counter(r.doc_id for r in mix_sources(docs, {"a": 3, "b": 1}, epochs=2.0, seed=5).collect())
    hashes = docs.select("doc_id", "source", F.xxhash64(F.lit(5), "doc_id").alias("h")).collect()
    # Of 12,000 characters in two epochs, a gets 9,000 and has 2,000; b gets 3,000 and has 4,000.
    rates = {"a": 4.5, "b": 0.75}
    assert found == Counter({r.doc_id: n for r in hashes if (n := inverted(rates[r.source], (r.h % 2 ** 64 >> 11) / 2 ** 53))})
