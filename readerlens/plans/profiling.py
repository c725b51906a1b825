"""Profiling jobs: the tables behind the exploration plots and the checks
made before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerlens.operators import profiling
from readerlens.operators.ranking import global_row_number
from readerlens.functions.columns import seeded_hash
from readerlens.plans.cleaning import REPAIRED_ROWS_CTE
from readerlens.plans.prepared import prepared
from readerlens.sources.tables import RAW_TABLES, read_table

NUMERIC_COLUMNS = ["user_id", "rating", "pub_year", "age"]


def _cleaned(spark, data_dir):
    return prepared(spark, data_dir).cleaned


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([profiling.table_shape(read_table(spark, data_dir, t), t)
                   for t in ("books_raw", "users_raw", "ratings_raw")])


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_numeric(_cleaned(spark, data_dir), NUMERIC_COLUMNS)


def distinct_values(spark: SparkSession, data_dir: str,
                    columns: list[tuple[str, str]] | None = None) -> DataFrame:
    """Distinct values (as text, null included) of (table, column) pairs."""
    cols = columns or [("books_raw", "pub_year"), ("users_raw", "age")]
    return _union([profiling.distinct_values(read_table(spark, data_dir, t), c, c) for t, c in cols])


def value_counts(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return profiling.value_counts(_cleaned(spark, data_dir), columns or ["user_id", "age", "rating"])


def _user_counts(repaired: DataFrame) -> DataFrame:
    return (repaired.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count("isbn").alias("n")))


def _title_counts(repaired: DataFrame) -> DataFrame:
    return (repaired.where(F.col("title").isNotNull()).groupBy("title")
            .agg(F.count("rating").alias("n")))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with an isbn per reader after the repair, ranked by count (globally)."""
    counts = _user_counts(prepared(spark, data_dir).repaired).where(F.col("n") > 0)
    ranked = global_row_number(counts, [F.col("n").desc(), F.col("user_id").asc()], "rank")
    return ranked.select("user_id", F.col("n").cast("bigint"), F.col("rank").cast("int"))


def title_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = _title_counts(prepared(spark, data_dir).repaired)
    mean_nonzero = counts.where(F.col("n") > 0).agg(F.avg("n").alias("m")).first()["m"]
    return counts.select("title", F.when(F.col("n") == 0, F.lit(mean_nonzero))
                         .otherwise(F.col("n")).cast("double").alias("n_ratings"))


def activity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    rep = prepared(spark, data_dir).repaired
    bands = [("eq_0", F.col("n") == 0), ("gt_1000", F.col("n") > 1000),
             ("gt_200", F.col("n") > 200), ("lt_10", F.col("n") < 10)]
    parts = []
    for entity, counts in (("user", _user_counts(rep)), ("title", _title_counts(rep))):
        row = counts.agg(*[F.count_if(c).alias(b) for b, c in bands])
        parts.append(row.unpivot([], [b for b, _ in bands], "band", "n")
                     .select(F.lit(entity).alias("entity"), "band", F.col("n").cast("bigint")))
    return _union(parts)


def editions_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = _cleaned(spark, data_dir).select("title", "isbn").distinct()
    return (pairs.groupBy("title").agg(F.count(F.lit(1)).cast("bigint").alias("n_isbns"))
            .where(F.col("n_isbns") > 1))


def rating_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    per_item = _cleaned(spark, data_dir).groupBy("item_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return profiling.equal_width_histogram(per_item, "n_rows", bins)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.correlation_matrix(_cleaned(spark, data_dir), NUMERIC_COLUMNS)


def top_values(spark: SparkSession, data_dir: str, columns: list[str] | None = None, k: int = 25
               ) -> DataFrame:
    return profiling.top_values(_cleaned(spark, data_dir), columns or ["user_id", "title"], k)


def sorted_slice(spark: SparkSession, data_dir: str, offset: int = 0, n: int = 15) -> DataFrame:
    """Rows at positions offset+1 .. offset+n by rating desc, user_id, isbn.

    A distributed top-(offset+n) selection; only that bounded head is numbered.
    """
    from pyspark.sql.window import Window
    order = [F.col("rating").desc(), F.col("user_id").asc(), F.col("isbn").asc()]
    head = _cleaned(spark, data_dir).select("user_id", "isbn", "item_id", "rating") \
        .orderBy(*order).limit(offset + n)
    numbered = head.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return numbered.where(F.col("pos") > offset).select("pos", "user_id", "isbn", "item_id", "rating")


def sample_rows(spark: SparkSession, data_dir: str, n: int = 50, seed: int = 42) -> DataFrame:
    """min(n, rows) rows with the smallest seeded hash of the row's values."""
    c = _cleaned(spark, data_dir)
    key = seeded_hash(seed, *c.columns)
    return (c.withColumn("_h", key).orderBy("_h", "user_id", "isbn", "rating").limit(n)
            .select("user_id", "isbn", "item_id", "rating"))


def user_activity_curve(spark: SparkSession, data_dir: str, step: int = 10) -> DataFrame:
    r = read_table(spark, data_dir, "ratings_raw")
    counts = r.select("user_id", "isbn").distinct().groupBy("user_id").agg(
        F.count(F.lit(1)).alias("c"))
    return profiling.activity_curve(counts, "c", step, "users")


def item_activity_curve(spark: SparkSession, data_dir: str, step: int = 10) -> DataFrame:
    r = read_table(spark, data_dir, "ratings_raw")
    counts = r.select("isbn", "user_id").distinct().groupBy("isbn").agg(
        F.count(F.lit(1)).alias("c"))
    return profiling.activity_curve(counts, "c", step, "items")


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([profiling.data_quality(read_table(spark, data_dir, t), t) for t in RAW_TABLES])


# ---------------------------------------------------------------------------
# SQL statements of the same results.

TABLE_SHAPE_SQL = """
SELECT 'books_raw' AS table_name, column_name, data_type, position, non_null,
       (SELECT count(*) FROM books_raw) AS rows FROM (
  SELECT 'isbn' AS column_name, 'string' AS data_type, 1 AS position, count(isbn) AS non_null FROM books_raw
  UNION ALL SELECT 'title', 'string', 2, count(title) FROM books_raw
  UNION ALL SELECT 'author', 'string', 3, count(author) FROM books_raw
  UNION ALL SELECT 'pub_year', 'string', 4, count(pub_year) FROM books_raw
  UNION ALL SELECT 'publisher', 'string', 5, count(publisher) FROM books_raw
  UNION ALL SELECT 'image_url_s', 'string', 6, count(image_url_s) FROM books_raw
  UNION ALL SELECT 'image_url_m', 'string', 7, count(image_url_m) FROM books_raw
  UNION ALL SELECT 'image_url_l', 'string', 8, count(image_url_l) FROM books_raw)
UNION ALL
SELECT 'users_raw', column_name, data_type, position, non_null, (SELECT count(*) FROM users_raw) FROM (
  SELECT 'user_id' AS column_name, 'bigint' AS data_type, 1 AS position, count(user_id) AS non_null FROM users_raw
  UNION ALL SELECT 'location', 'string', 2, count(location) FROM users_raw
  UNION ALL SELECT 'age', 'int', 3, count(age) FROM users_raw)
UNION ALL
SELECT 'ratings_raw', column_name, data_type, position, non_null, (SELECT count(*) FROM ratings_raw) FROM (
  SELECT 'user_id' AS column_name, 'bigint' AS data_type, 1 AS position, count(user_id) AS non_null FROM ratings_raw
  UNION ALL SELECT 'isbn', 'string', 2, count(isbn) FROM ratings_raw
  UNION ALL SELECT 'rating', 'int', 3, count(rating) FROM ratings_raw)"""

_DESCRIBE_ONE = """SELECT '{c}' AS column_name, count({c}) AS count,
  round_even(avg({c}), 2) AS mean, round_even(stddev_samp({c}), 2) AS std,
  round_even(CAST(min({c}) AS DOUBLE), 2) AS min,
  round_even(quantile_cont({c}, 0.25), 2) AS q25, round_even(quantile_cont({c}, 0.5), 2) AS q50,
  round_even(quantile_cont({c}, 0.75), 2) AS q75, round_even(CAST(max({c}) AS DOUBLE), 2) AS max
FROM cleaned"""

DESCRIBE_NUMERIC_SQL = f"WITH {REPAIRED_ROWS_CTE}\n" + "\nUNION ALL\n".join(
    _DESCRIBE_ONE.format(c=c) for c in NUMERIC_COLUMNS)

DISTINCT_VALUES_SQL = """SELECT DISTINCT 'pub_year' AS column_name, pub_year AS value FROM books_raw
UNION ALL SELECT DISTINCT 'age', CAST(age AS VARCHAR) FROM users_raw"""

VALUE_COUNTS_SQL = f"""WITH {REPAIRED_ROWS_CTE}
SELECT 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS value, count(*) AS n FROM cleaned
  WHERE user_id IS NOT NULL GROUP BY user_id
UNION ALL SELECT 'age', CAST(age AS VARCHAR), count(*) FROM cleaned WHERE age IS NOT NULL GROUP BY age
UNION ALL SELECT 'rating', CAST(rating AS VARCHAR), count(*) FROM cleaned
  WHERE rating IS NOT NULL GROUP BY rating"""

USER_ACTIVITY_SQL = f"""WITH {REPAIRED_ROWS_CTE}
SELECT user_id, n, CAST(row_number() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS rank FROM (
  SELECT user_id, count(isbn) AS n FROM repaired WHERE user_id IS NOT NULL GROUP BY user_id)
WHERE n > 0"""

TITLE_POPULARITY_SQL = f"""WITH {REPAIRED_ROWS_CTE},
t AS (SELECT title, count(rating) AS n FROM repaired WHERE title IS NOT NULL GROUP BY title)
SELECT title, CAST(CASE WHEN n = 0 THEN (SELECT avg(n) FROM t WHERE n > 0) ELSE n END AS DOUBLE)
  AS n_ratings FROM t"""

ACTIVITY_BANDS_SQL = f"""WITH {REPAIRED_ROWS_CTE},
u AS (SELECT user_id, count(isbn) AS n FROM repaired WHERE user_id IS NOT NULL GROUP BY user_id),
t AS (SELECT title, count(rating) AS n FROM repaired WHERE title IS NOT NULL GROUP BY title)
SELECT 'user' AS entity, 'eq_0' AS band, count(*) FILTER (WHERE n = 0) AS n FROM u
UNION ALL SELECT 'user', 'gt_1000', count(*) FILTER (WHERE n > 1000) FROM u
UNION ALL SELECT 'user', 'gt_200', count(*) FILTER (WHERE n > 200) FROM u
UNION ALL SELECT 'user', 'lt_10', count(*) FILTER (WHERE n < 10) FROM u
UNION ALL SELECT 'title', 'eq_0', count(*) FILTER (WHERE n = 0) FROM t
UNION ALL SELECT 'title', 'gt_1000', count(*) FILTER (WHERE n > 1000) FROM t
UNION ALL SELECT 'title', 'gt_200', count(*) FILTER (WHERE n > 200) FROM t
UNION ALL SELECT 'title', 'lt_10', count(*) FILTER (WHERE n < 10) FROM t"""

EDITIONS_PER_TITLE_SQL = f"""WITH {REPAIRED_ROWS_CTE}
SELECT title, count(DISTINCT isbn) AS n_isbns FROM cleaned GROUP BY title
HAVING count(DISTINCT isbn) > 1"""

RATING_HISTOGRAM_SQL = f"""WITH {REPAIRED_ROWS_CTE},
v AS (SELECT item_id, count(*) AS c FROM cleaned GROUP BY item_id),
mm AS (SELECT CASE WHEN min(c) = max(c) THEN min(c) - 0.5 ELSE min(c) END AS lo,
              CASE WHEN min(c) = max(c) THEN max(c) + 0.5 ELSE max(c) END AS hi FROM v),
b AS (SELECT CAST(least(floor((c - lo) * 30.0 / (hi - lo)) + 1, 30) AS INTEGER) AS bin, count(*) AS n
      FROM v, mm GROUP BY 1),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31))
SELECT g.bin, lo + (g.bin - 1) * (hi - lo) / 30.0 AS lower, lo + g.bin * (hi - lo) / 30.0 AS upper,
       coalesce(b.n, 0) AS n
FROM g CROSS JOIN mm LEFT JOIN b ON b.bin = g.bin"""

_CORR_ONE = """SELECT '{a}' AS col_a, '{b}' AS col_b,
  CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
        AND var_pop({a}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) > 0
        AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) > 0
       THEN {val} END AS corr FROM cleaned"""

CORRELATION_MATRIX_SQL = f"WITH {REPAIRED_ROWS_CTE}\n" + "\nUNION ALL\n".join(
    _CORR_ONE.format(a=a, b=b, val="1.0" if a == b else
                     f"greatest(-1.0, least(1.0, corr({a}, {b})))")
    for a in NUMERIC_COLUMNS for b in NUMERIC_COLUMNS)

TOP_VALUES_SQL = f"""WITH {REPAIRED_ROWS_CTE},
v AS (SELECT 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS value, count(*) AS n FROM cleaned
        GROUP BY user_id
      UNION ALL SELECT 'title', title, count(*) FROM cleaned GROUP BY title)
SELECT column_name, value, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rank FROM v)
WHERE rank <= 25"""

SORTED_SLICE_SQL = f"""WITH {REPAIRED_ROWS_CTE}
SELECT row_number() OVER (ORDER BY rating DESC, user_id, isbn) AS pos, user_id, isbn, item_id, rating
FROM cleaned ORDER BY pos LIMIT 15"""

_CURVE = """WITH c AS (SELECT {key}, count(DISTINCT {other}) AS c FROM ratings_raw GROUP BY {key}),
r AS (SELECT c, row_number() OVER (ORDER BY c DESC) AS pos FROM c),
p AS (SELECT CAST(range AS INTEGER) AS pct, CAST(ceil(range * (SELECT count(*) FROM c) / 100.0) AS BIGINT)
        AS {label} FROM range(10, 101, 10))
SELECT p.pct, p.{label}, r.c AS min_interactions FROM p JOIN r ON r.pos = p.{label}"""

USER_ACTIVITY_CURVE_SQL = _CURVE.format(key="user_id", other="isbn", label="users")
ITEM_ACTIVITY_CURVE_SQL = _CURVE.format(key="isbn", other="user_id", label="items")


def _quality_sql() -> str:
    from readerlens.sources.tables import SCHEMAS
    parts = []
    for t in RAW_TABLES:
        for c, typ in SCHEMAS[t]:
            lengths = (f"min(length({c})) AS min_length, max(length({c})) AS max_length" if typ == "string"
                       else "CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length")
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(DISTINCT {c}) AS distinct, "
                         f"{lengths}, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
                         f"AS duplicate_rows FROM {t}")
    return "\nUNION ALL\n".join(parts)


DATA_QUALITY_SQL = _quality_sql()
