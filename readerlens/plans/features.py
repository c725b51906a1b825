"""Training features of feed ratings, and predictions from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from readerlens.operators.feature_space import predict_from_nearest
from readerlens.operators.selection import parts_by_position
from readerlens.plans.feed import VALID_EVENTS_CTE
from readerlens.session import new_folder
from readerlens.sources.tables import read_table
from readerlens.streaming.feed import action_norm, invalid_reason

PAIR = ["user_id", "isbn"]


def _explicit(rating: Column) -> Column:
    return F.when(rating.between(1, 10), rating)


def _changes(feed: DataFrame, base: DataFrame) -> DataFrame:
    """Each valid event with the pair's rating before its instant (``previous``), and by how much it changes
    the number and the sum of known ratings (``dn``, ``ds``)."""
    events = (feed.where(invalid_reason().isNull()).dropDuplicates(["event_id"])
              .select("event_id", *PAIR, "rated_at", F.unix_micros("rated_at").alias("at"), F.when(action_norm() == "rate", F.col("rating")).alias("rating"))
              .withColumn("state", _explicit(F.col("rating"))).join(base.select(*PAIR, F.col("rating").alias("start")), PAIR, "left"))
    in_order = Window.partitionBy(*PAIR).orderBy("at", "event_id")
    earlier = Window.partitionBy(*PAIR).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    # The structs keep an event without a known rating apart from no event.
    last = F.lag(F.struct("state")).over(in_order)
    known = F.max(F.struct("at", "event_id", "state")).over(earlier)
    old = F.when(last.isNull(), F.col("start")).otherwise(last["state"])
    return events.select("event_id", *PAIR, "rated_at", "at", "rating", "state", old.alias("old"),
                         F.when(known.isNull(), F.col("start")).otherwise(known["state"]).alias("previous")).select(
        "*", (F.col("state").isNotNull().cast("int") - F.col("old").isNotNull().cast("int")).alias("dn"),
        (F.coalesce("state", F.lit(0)) - F.coalesce("old", F.lit(0))).alias("ds"))


def _with_history(events: DataFrame, base: DataFrame, key: str, name: str) -> DataFrame:
    """Add the number and mean of the ratings known for ``key`` before each event.

    Days are summed up first, so the events of a busy reader or book are spread over tasks by day.
    """
    day = F.floor(F.col("at") / 86_400_000_000).alias("day")
    events = events.withColumn("day", day)
    start = base.groupBy(key).agg(F.count(F.lit(1)).alias("n0"), F.sum("rating").alias("s0"))
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(key, "day").agg(F.sum("dn").alias("dn"), F.sum("ds").alias("ds")).join(start, key, "left").select(
        key, "day", *[(F.coalesce(first, F.lit(0)) + F.coalesce(F.sum(change).over(before), F.lit(0))).alias(to)
                      for first, change, to in (("n0", "dn", "n"), ("s0", "ds", "s"))])
    same_day = Window.partitionBy(key, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    today = events.withColumn("_n", F.coalesce(F.sum("dn").over(same_day), F.lit(0))).withColumn("_s", F.coalesce(F.sum("ds").over(same_day), F.lit(0)))
    count = F.col("n") + F.col("_n")
    return today.join(days, [key, "day"]).select(
        *[c for c in events.columns if c != "day"], count.alias(f"{name}_ratings"), F.try_divide(F.col("s") + F.col("_s"), count).alias(f"{name}_mean"))


def point_in_time_features(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """For each explicit rating of the feed, what was known about its reader and book just before it.

    Known are the batch ratings as the feed's events of earlier instants have changed them, so nothing from the same
    instant or later enters a row. The rows are written to the new folder ``store_dir``, from which training jobs can read them.
    """
    base = (read_table(spark, data_dir, "ratings_raw").where(F.col("rating").isNotNull()).groupBy(*PAIR)
            .agg(F.max("rating").alias("rating")).where(F.col("rating").between(1, 10)))
    events = _changes(read_table(spark, data_dir, "rating_feed"), base)
    full = _with_history(_with_history(events, base, "user_id", "reader"), base, "isbn", "book")
    path = store_dir or new_folder(spark, "features")
    (full.where(F.col("state").isNotNull())
     .select("event_id", *PAIR, "rating", "rated_at", "reader_ratings", "reader_mean", "book_ratings", "book_mean", F.col("previous").alias("previous_rating"))
     .write.parquet(path))
    return spark.read.parquet(path)


def predict_from_features(spark: SparkSession, data_dir: str, features: tuple[str, ...] = ("reader_mean", "book_mean", "book_ratings"),
                          k: int = 5) -> DataFrame:
    """Predict the last fifth of the feed's ratings from the ``k`` nearest earlier ones.

    ``features`` names any numeric columns of :func:`point_in_time_features`; each is standardized over the earlier ratings.
    """
    rows = point_in_time_features(spark, data_dir)
    parts = parts_by_position(rows, F.unix_micros("rated_at"), ["event_id"], {None: [4 * rows.count() // 5]}, name="_later").select(
        "event_id", "rating", *features, "_later")
    train, test = (parts.where(F.col("_later") == later).drop("_later") for later in (0, 1))
    return predict_from_nearest(train, test, list(features), k, "event_id").select("event_id", "rating", "predicted")


POINT_IN_TIME_SQL = f"""WITH {VALID_EVENTS_CTE},
base AS (SELECT user_id, isbn, max(rating) AS rating FROM ratings_raw WHERE rating IS NOT NULL GROUP BY user_id, isbn),
pairs AS (SELECT user_id, isbn FROM base UNION SELECT user_id, isbn FROM valid),
ends AS (SELECT user_id, isbn, rated_at, arg_max(CASE WHEN act = 'rate' THEN rating ELSE -1 END, event_id) AS state
         FROM valid GROUP BY user_id, isbn, rated_at),
targets AS (SELECT event_id, user_id, isbn, rating, rated_at FROM valid WHERE act = 'rate' AND rating BETWEEN 1 AND 10),
asked AS (SELECT t.event_id, t.rated_at, p.user_id, p.isbn, p.user_id = t.user_id AS same_reader, p.isbn = t.isbn AS same_book
          FROM targets t JOIN pairs p ON p.user_id = t.user_id
          UNION ALL SELECT t.event_id, t.rated_at, p.user_id, p.isbn, false, true
          FROM targets t JOIN pairs p ON p.isbn = t.isbn AND p.user_id <> t.user_id),
known AS (SELECT a.*, coalesce(e.state, b.rating) AS rating FROM asked a
          ASOF LEFT JOIN ends e ON a.user_id = e.user_id AND a.isbn = e.isbn AND a.rated_at > e.rated_at
          LEFT JOIN base b ON b.user_id = a.user_id AND b.isbn = a.isbn),
h AS (SELECT event_id, count(*) FILTER (same_reader) AS rn, avg(rating) FILTER (same_reader) AS rm, count(*) FILTER (same_book) AS bn,
             avg(rating) FILTER (same_book) AS bm, max(rating) FILTER (same_reader AND same_book) AS prev
      FROM known WHERE rating BETWEEN 1 AND 10 GROUP BY event_id)
SELECT t.event_id, t.user_id, t.isbn, t.rating, t.rated_at, coalesce(rn, 0), rm, coalesce(bn, 0), bm, prev
FROM targets t LEFT JOIN h USING (event_id)"""

PREDICT_FROM_FEATURES_SQL = f"""WITH f AS (SELECT * FROM ({POINT_IN_TIME_SQL})
  AS p(event_id, user_id, isbn, rating, rated_at, reader_ratings, reader_mean, book_ratings, book_mean, previous_rating)),
o AS (SELECT *, row_number() OVER (ORDER BY rated_at, event_id) <= floor(4 * (SELECT count(*) FROM f) / 5) AS early FROM f),
s AS (SELECT avg(reader_mean) AS m1, stddev_pop(reader_mean) AS d1, avg(book_mean) AS m2, stddev_pop(book_mean) AS d2,
             avg(book_ratings) AS m3, stddev_pop(book_ratings) AS d3 FROM o WHERE early),
filled AS (SELECT o.*, coalesce(reader_mean, m1) AS v1, coalesce(book_mean, m2) AS v2 FROM o, s),
t AS (SELECT stddev_pop(v1) AS e1, stddev_pop(v2) AS e2 FROM filled WHERE early),
x AS (SELECT event_id, rating, early, (v1 - m1) / e1 AS x1, (v2 - m2) / e2 AS x2, (book_ratings - m3) / d3 AS x3 FROM filled, s, t),
n AS (SELECT a.event_id, b.rating AS r, row_number() OVER (PARTITION BY a.event_id ORDER BY
        round(sqrt((a.x1 - b.x1) ^ 2 + (a.x2 - b.x2) ^ 2 + (a.x3 - b.x3) ^ 2), 9), b.event_id) AS k
      FROM x a JOIN x b ON NOT a.early AND b.early)
SELECT x.event_id, x.rating, p.predicted FROM x LEFT JOIN (SELECT event_id, avg(r) AS predicted FROM n WHERE k <= 5 GROUP BY event_id) p
USING (event_id) WHERE NOT early"""
