import duckdb
from pyspark.sql import functions as F

from readerlens.functions import columns as C
from readerlens.plans.models import hash_sql


def test_isbn_check(spark):
    # Made-up isbns: valid ones, a wrong check digit, lower-case x, padding, 13 digits.
    rows = [("0306406152", True), ("080442957X", True), ("0306406153", False), ("080442957x", False),
            (" 0306406152", False), ("9780306406157", False), ("030640615", False), (None, False)]
    df = spark.createDataFrame(rows, "isbn string, ok boolean")
    got = [r[0] for r in df.select(C.isbn10_valid(F.col("isbn"))).collect()]
    assert got == [r[1] for r in rows]


def test_location_parts(spark):
    rows = ["city, state, country", "city", "a,,c", "a, b, c, d", "", "n/a, n/a, n/a", None]
    df = spark.createDataFrame([(r,) for r in rows], "loc string")
    got = [tuple(r) for r in df.select(*[C.location_part(F.col("loc"), i) for i in range(3)]).collect()]
    assert got == [("city", " state", " country"), ("city", None, None), ("a", "", "c"),
                   ("a", " b", " c, d"), ("", None, None), ("n/a", " n/a", " n/a"), (None, None, None)]


def test_strict_int_and_numeric_key(spark):
    df = spark.createDataFrame([("1999",), ("-5",), (" 1999",), ("19.5",), ("DK Publishing",), ("",)], "t string")
    assert [r[0] for r in df.select(C.strict_int(F.col("t"))).collect()] == [1999, -5, None, None, None, None]
    keys = spark.createDataFrame([("078946697X",), ("0078946697",), ("ABC",), ("12-3",)], "t string")
    assert [r[0] for r in keys.select(C.numeric_key(F.col("t"))).collect()] == [78946697, 78946697, None, None]


def test_seeded_hash_matches_sql(spark):
    rows = [(1, "0306406152", 7), (2, "x", None), (12345678901, "", 0)]
    df = spark.createDataFrame(rows, "u bigint, i string, r int")
    got = [r[0] for r in df.select(C.seeded_hash(42, "u", "i", "r")).collect()]
    con = duckdb.connect()
    con.execute("CREATE TABLE t (u BIGINT, i VARCHAR, r INTEGER)")
    con.executemany("INSERT INTO t VALUES (?, ?, ?)", rows)
    want = [r[0] for r in con.execute(f"SELECT {hash_sql(42, ['u', 'i', 'r'])} FROM t").fetchall()]
    assert got == want
    assert all(0 <= h < 2 ** 60 for h in got)
