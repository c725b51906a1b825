"""The history of every reader's rating of every book, kept by a stream.

Each valid event opens a period that ends with the next valid event of the same reader
and book. An event that arrives late splits the period it falls into, so a micro-batch
rewrites only the periods that its events open or shorten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readerlens.streaming.feed import PAIR_KEYS, action_norm, invalid_reason, read_feed
from readerlens.streaming.keyed_table import KeyedTable

COLUMNS = ["event_id", "user_id", "isbn", "rating", "valid_from", "valid_to"]


def history_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/periods", ["event_id"], "event_id bigint, user_id bigint, isbn string, "
                      "action string, rating int, valid_from timestamp, valid_to timestamp")


def rating_periods(table: KeyedTable) -> DataFrame:
    """The periods of all ratings; ``valid_to`` is null while a rating holds."""
    return table.current().where(F.col("action") == "rate").select(*COLUMNS)


def _split_periods(table: KeyedTable, events: DataFrame, batch_id: int) -> None:
    """Add the periods of new events, and end earlier ones where a new event follows."""
    new = events.withColumn("valid_to", F.lit(None).cast("timestamp")).persist()
    known = table.current(before=batch_id, keys=new.select(*PAIR_KEYS))
    both = known.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    following = F.lead("valid_from").over(Window.partitionBy(*PAIR_KEYS).orderBy("valid_from", "event_id"))
    ended = both.withColumn("_next", following).where(F.col("_new") | ~F.col("_next").eqNullSafe(F.col("valid_to")))
    table.write_batch(ended.drop("valid_to").withColumnRenamed("_next", "valid_to"), batch_id)
    new.unpersist()


def keep_history(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the history stream to the end of the available feed."""
    table = history_table(spark, out_dir)
    events = (read_feed(spark, source, max_files_per_trigger).where(invalid_reason().isNull()).dropDuplicates(["event_id"])
              .select("event_id", *PAIR_KEYS, action_norm().alias("action"), "rating", F.col("rated_at").alias("valid_from")))
    query = (events.writeStream.foreachBatch(lambda df, batch_id: _split_periods(table, df, batch_id))
             .option("checkpointLocation", f"{out_dir}/_checkpoints/periods").start())
    query.processAllAvailable()
    query.stop()
    return rating_periods(table)
