"""Removal of line runs that an earlier document, or the same one, already holds.

Winnowing over line hashes: a window is the fewest lines, from some line on,
that hold ``min_words`` words. The line with the window's smallest hash is its
fingerprint, so any two texts that share a run of that many words share a
fingerprint at the same place of the run. Each fingerprint is joined with the
first place where its window occurs, and the match is extended line by line both
ways. Everything runs as DataFrame expressions; only hashes are shuffled until
the text is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from llm.tables import documents, split_by_keys, stored

_ROW = ["doc_id", "text_hash"]


def _hashed_lines(docs: DataFrame) -> DataFrame:
    """Lines with a word: their number, hash, words, and words of the document before them."""
    lines = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                         F.posexplode(F.split("text", "\n")).alias("line", "_content"))
             .select(*_ROW, "line", F.regexp_replace("_content", r"^\s+|\s+$", "").alias("_content"))
             .where("_content != ''")
             .select(*_ROW, "line", F.xxhash64("_content").alias("hash"),
                     F.size(F.split("_content", r"\s+")).alias("words")))
    # A repeated row has every line twice; one of each is enough.
    once = lines.repartition(*_ROW).dropDuplicates([*_ROW, "line"])
    before = Window.partitionBy(*_ROW).orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    return once.withColumn("begin", F.coalesce(F.sum("words").over(before), F.lit(0)))


def _with_windows(lines: DataFrame, min_words: int) -> DataFrame:
    """Each line with its window and the lines around it that a match may extend to."""
    by_words = Window.partitionBy(*_ROW).orderBy("begin")
    ahead, behind = by_words.rangeBetween(0, min_words - 1), by_words.rangeBetween(1 - min_words, 0)
    own = F.struct("hash", "line")
    return (lines.withColumn("_ahead", F.collect_list(own).over(ahead))
            .withColumn("_behind", F.collect_list(own).over(behind))
            .withColumn("_words", F.sum("words").over(ahead))
            .select(*_ROW, "line", "hash",
                    F.when(F.col("_words") >= min_words, F.xxhash64("_ahead.hash")).alias("window"),
                    F.array_min("_ahead").getField("line").alias("fingerprint"),
                    F.coalesce(F.lead("_ahead").over(by_words), F.array()).alias("after"),
                    F.coalesce(F.reverse(F.lag("_behind").over(by_words)), F.array()).alias("before")))


def _common(a: str, b: str) -> Column:
    """How many leading lines of two lists are equal."""
    same = F.zip_with(f"{a}.hash", f"{b}.hash", lambda x, y: F.coalesce(x == y, F.lit(False)))
    end = F.array_position(same, F.lit(False))
    return F.when(end == 0, F.size(same)).otherwise(end - 1).cast("int")


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Line runs of ``min_words`` or more words that occurred before.

    Order is by doc_id (null first), then by line. Returns ``doc_id, text_hash``
    and ``runs``, the sorted array of ``first`` and ``last`` line numbers (from 0)
    to delete, for each text that has any.
    """
    lines = stored(_with_windows(_hashed_lines(docs), min_words), "lines")
    windows = lines.where("window is not null").select("window", F.struct(
        *_ROW, F.col("fingerprint").alias("line"), F.col("line").alias("from")).alias("place"))
    first = windows.groupBy("window").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    matches = (windows.join(first, "window").where("place != first")
               .select(*[F.col(f"place.{c}").alias(c) for c in [*_ROW, "line"]],
                       *[F.col(f"first.{c}").alias(f"first_{c}") for c in [*_ROW, "line"]]).distinct())
    context = lines.select(*_ROW, "line", "after", "before")
    earlier = context.select(*[F.col(c).alias(f"_{c}") for c in context.columns])
    places = [*_ROW, "line"]

    def at(left: str, right: str) -> Column:
        same = F.lit(True)
        for c in places:
            same &= F.col(left + c).eqNullSafe(F.col(right + c))
        return same

    extended = (matches.join(earlier, at("first_", "_")).drop(*[f"_{c}" for c in places])
                .alias("m").join(context.alias("c"), at("m.", "c."))
                .select(*[F.col(f"m.{c}").alias(c) for c in places], "after", "before",
                        _common("after", "_after").alias("down"), _common("before", "_before").alias("up"))
                .select(*_ROW, F.coalesce(F.get(F.col("before.line"), F.col("up") - 1), "line").alias("first"),
                        F.coalesce(F.get(F.col("after.line"), F.col("down") - 1), "line").alias("last")))
    in_order = Window.partitionBy(*_ROW).orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (extended.distinct().withColumn("_new", F.coalesce((F.col("first") > reached + 1).cast("int"), F.lit(1)))
            .withColumn("_run", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*_ROW, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .groupBy(*_ROW).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs")))


def drop_repeated_runs(docs: DataFrame, min_words: int = 50, count_column: str | None = "deleted_lines",
                       keep_emptied: bool = True) -> DataFrame:
    """Delete later repeats of line runs from the texts of ``docs``.

    A run is a stretch of consecutive equal lines (surrounding white space aside,
    blank lines ignored) of ``min_words`` or more words in all. Its first occurrence,
    by doc_id and line, stays whole. Every row and column is kept; a text that
    loses all its lines becomes empty, or its row is dropped without ``keep_emptied``.
    Null texts, and those that were empty before, stay as they are. Equal rows are one document. ``count_column``, unless None, tells the lines deleted, in place of any
    column of that name.
    """
    runs = stored(repeated_runs(docs, min_words), "runs")
    # Few texts hold a repeated run; only those are shuffled to meet their runs.
    whole, cut = split_by_keys(docs, F.xxhash64("doc_id", F.xxhash64("text")), runs.select(F.xxhash64("doc_id", "text_hash").alias("key")))
    # The document travels as one struct, so that its columns may have any name.
    found = cut.select(F.struct(*docs.columns).alias("row")).join(
        runs, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash")), "left")
    lines = F.split("row.text", "\n")

    def stretch(i: Column) -> Column:
        start = F.coalesce(F.get("runs", i - 1).getField("last") + 2, F.lit(1))
        end = F.coalesce(F.get("runs", i).getField("first"), F.size(lines))
        return F.slice(lines, start, end - start + 1)

    kept = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size("runs")), stretch)), "\n")
    text = F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(kept).alias("text")
    if not keep_emptied:
        found = found.where(F.col("runs").isNull() | kept.rlike(r"\S"))
    deleted = F.coalesce(F.aggregate("runs", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1), F.lit(0))

    def counted(rows: DataFrame, of: str, text: Column, deleted: Column) -> DataFrame:
        columns = [text if c == "text" else F.col(f"{of}`{c}`") for c in docs.columns if c != count_column]
        return rows.select(*columns, *([deleted.alias(count_column)] if count_column else []))

    return counted(whole, "", F.col("text"), F.lit(0)).unionByName(counted(found, "row.", text, deleted))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the line runs that an earlier document holds."""
    return drop_repeated_runs(documents(spark, data_dir))
