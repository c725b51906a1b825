"""The batch preparation job and access to the tables it writes.

``run_prepare(spark, input_dir, output_dir)`` is the batch entry point: it
writes the joined unrepaired table, its null counts, the repair means and the
cleaned ratings as Parquet folders under ``output_dir``. Downstream jobs read
those folders instead of recomputing the joins; :func:`prepared` runs the job
once per session and input folder, into a fresh folder under the session's
checkpoint root.
"""

from __future__ import annotations

import os
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerlens.operators import cleaning
from readerlens.session import new_folder
from readerlens.sources.tables import RawTables, read_table, table_path

# Tables that the preparation reads.
INPUT_TABLES = ["books_raw", "users_raw", "ratings_raw", "book_fixes"]


@dataclass
class Prepared:
    spark: SparkSession
    input_dir: str
    output_dir: str

    def path(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    @property
    def joined(self) -> DataFrame:
        return self.spark.read.parquet(self.path("joined"))

    @property
    def cleaned(self) -> DataFrame:
        return self.spark.read.parquet(self.path("cleaned"))

    @property
    def null_counts(self) -> DataFrame:
        return self.spark.read.parquet(self.path("null_counts"))

    @property
    def stats(self) -> cleaning.RepairStats:
        row = self.spark.read.parquet(self.path("repair_stats")).first()
        return cleaning.RepairStats(row["year_mean"], row["age_mean"])

    @property
    def repaired(self) -> DataFrame:
        """Rows just before the final keep step (0 and null ratings present)."""
        fixed = cleaning.apply_fixes(self.joined, read_table(self.spark, self.input_dir, "book_fixes"))
        return cleaning.repair(fixed, self.stats)


def run_prepare(spark: SparkSession, input_dir: str, output_dir: str,
                ratings: DataFrame | None = None) -> Prepared:
    """Join, profile, repair and clean the raw export; write every stage.

    ``ratings`` replaces the folder's ratings_raw, e.g. with a training part.
    """
    raw = RawTables(spark, input_dir)
    out = Prepared(spark, input_dir, output_dir)
    rating_lines = raw.ratings_raw if ratings is None else ratings
    cleaning.join_raw(rating_lines, raw.books_raw, raw.users_raw).write.parquet(out.path("joined"))
    joined = out.joined
    cleaning.null_counts(joined).coalesce(1).write.parquet(out.path("null_counts"))
    fixed = cleaning.apply_fixes(joined, raw.book_fixes)
    stats = cleaning.repair_stats(fixed)
    spark.createDataFrame([(stats.year_mean, stats.age_mean)], "year_mean int, age_mean int") \
        .write.parquet(out.path("repair_stats"))
    cleaning.clean(cleaning.repair(fixed, stats)).write.parquet(out.path("cleaned"))
    return out


_LOCK = threading.Lock()
_PREPARED: dict[tuple, Prepared] = {}


def input_state(spark: SparkSession, input_dir: str) -> tuple:
    """Count, size, newest change and names of the raw tables' files, to notice changed input."""
    files = spark.read.format("binaryFile").load([table_path(input_dir, t) for t in INPUT_TABLES])
    return tuple(files.agg(F.count("path"), F.sum("length"), F.max("modificationTime"),
                           F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def _key(spark: SparkSession, input_dir: str) -> tuple:
    return spark.sparkContext.applicationId, os.path.abspath(input_dir), input_state(spark, input_dir)


def use_prepared(spark: SparkSession, input_dir: str, output_dir: str) -> Prepared:
    """Let this session's jobs on ``input_dir`` read the tables that an earlier
    :func:`run_prepare` wrote to ``output_dir``."""
    key = _key(spark, input_dir)
    with _LOCK:
        _PREPARED[key] = Prepared(spark, input_dir, output_dir)
        return _PREPARED[key]


def prepared(spark: SparkSession, input_dir: str) -> Prepared:
    """The prepared tables of ``input_dir``, written once per session and state of the input."""
    key = _key(spark, input_dir)
    with _LOCK:
        if key not in _PREPARED:
            _PREPARED[key] = run_prepare(spark, input_dir, new_folder(spark, "prepared"))
        return _PREPARED[key]


_DERIVED: dict[tuple, str] = {}


def materialized(spark: SparkSession, input_dir: str, name: str, build) -> DataFrame:
    """Write ``build()`` once per session, input folder and ``name``; read it back.

    Writing cuts the lineage, so later stages and retries start from stored
    files instead of recomputing the whole chain.
    """
    key = (*_key(spark, input_dir), name)
    with _LOCK:
        path = _DERIVED.get(key)
    if path is None:
        path = new_folder(spark, name)
        build().write.parquet(path)
        with _LOCK:
            _DERIVED[key] = path
    return spark.read.parquet(path)



def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m readerlens.plans.prepared INPUT_DIR OUTPUT_DIR``."""
    import argparse

    from readerlens.session import build_session
    ap = argparse.ArgumentParser(description="Join, repair and clean a rating export.")
    ap.add_argument("input_dir", help="folder holding books_raw, ratings_raw, users_raw, book_fixes")
    ap.add_argument("output_dir", help="new folder for joined, null_counts, repair_stats, cleaned")
    ap.add_argument("--master", default=None, help="Spark master; omit to use the launcher's")
    args = ap.parse_args(argv)
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    out = run_prepare(spark, args.input_dir, args.output_dir)
    out.null_counts.show(truncate=False)


if __name__ == "__main__":
    main()
