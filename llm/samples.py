"""Bounded samples of labelled texts, for fitting models on the driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.tables import stored
from readerlens.operators.ranking import top_k_within


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation: a fixed quarter, chosen by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, label: str, per_label: int, max_bytes: int) -> pd.DataFrame:
    """Up to ``per_label`` texts of each label, as ``text`` and ``label``.

    Only whole texts of at most ``max_bytes`` bytes are drawn, so the sample is
    bounded however large the table is. The draw follows a hash of doc_id. Equal
    texts are kept once.
    """
    rows = docs.where(F.col(label).isNotNull() & F.col("text").isNotNull() & (F.octet_length("text") <= max_bytes))
    ranked = stored(rows.select("doc_id", label, F.xxhash64("doc_id").alias("hash")), "labelled")
    sizes = ranked.groupBy(label).agg(F.count("*").alias("n"))
    # The lowest hashes of a label hold its draw, so one task never ranks a whole large label.
    share = F.col("hash") / F.lit(2.0 ** 64) + 0.5
    lowest = ranked.join(sizes, label).where(share * F.col("n") <= 2 * per_label + 100)
    drawn = top_k_within(lowest, [label], [F.col("hash"), F.col("doc_id")], per_label)
    ids = [r[0] for r in drawn.select("doc_id").collect()]
    found = rows.where(F.col("doc_id").isin(ids)).select("text", F.col(label).alias("label")).toPandas()
    return found.drop_duplicates("text").sort_values(["label", "text"], ignore_index=True)
