"""A training corpus from raw documents: filtered, deduplicated, mixed and packed.

Each stage takes the documents that the stage before it kept, and its result is
stored before the next one reads it. Documents with a null or empty text, source or
doc_id pass the filters; only packing and mixing leave out what holds no text to repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from llm.line_runs import drop_repeated_runs
from llm.mixing import mix_sources
from llm.near_duplicates import keep_one_per_group
from llm.packing import pack
from llm.tables import documents, stored
from llm.tokens import tokenizer_json
from llm.toxicity import drop_toxic, labelled_model


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    return drop_toxic(docs, labelled_model(spark, sf_dir))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete line runs that an earlier document holds; ``n_chars`` follows the text.

    A document with nothing else in it is dropped, as a copy would be."""
    return with_lengths(drop_repeated_runs(docs, count_column=None, keep_emptied=False))


def with_lengths(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(*["cast(coalesce(length(text), n_chars) as bigint) as n_chars" if c == "n_chars" else f"`{c}`"
                             for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_per_group(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that each source reaches its share."""
    return mix_sources(docs, copy_column=None)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens."""
    return pack(docs, tokenizer_json())


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
