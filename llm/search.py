"""Ranked lexical search over an index of documents grouped by length.

A term's weight grows with its rarity, and its impact on a document depends only on
how often it occurs there and on ``m``, a whole number that follows the document's
length. So documents with equal ``m`` form a stratum, and a stratum's postings are
kept by term and frequency, with one impact for each frequency. The best
impact of each term bounds what a query can score in a stratum. Strata are visited
from the highest bound on, and those that can't reach a query's result are left out.

The words of a batch of queries are the only ones indexed, so a batch costs one pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.tables import documents, stored
from llm.text import LOWER, hash_spans, slices, split_spans, text_buffer
from readerlens.operators.ranking import top_k_within
from readerlens.sources.tables import table_path

# Distinct terms, summed over queries, that one pass over the documents looks for.
BATCH_TERMS = 500_000
# Blocks that a query visits before its other strata are judged by their bounds.
FIRST_VISITS = 8
# How much of a document's normaliser follows its length, in percent.
LENGTH_SHARE = 90

_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each term of each text, in order, and the texts' offsets."""
    data, offsets = text_buffer(texts)
    data = LOWER[data]
    starts, ends, at = split_spans(data, offsets, _BREAKS)
    return (hash_spans(data, starts, ends) if len(starts) else np.zeros(0, np.uint64)), at


def _query_terms(queries: DataFrame) -> DataFrame:
    """``item_id, terms``: the distinct term hashes of each item."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                found, at = _term_hashes(rows.column("text"))
                terms = [np.unique(found[a:b]).view(np.int64) for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays([rows.column("item_id"), pa.array(terms, pa.list_(pa.int64()))], names=["item_id", "terms"])

    own = queries.select(F.col("item_id").cast("bigint").alias("item_id"), "text").mapInArrow(read, "item_id bigint, terms array<bigint>")
    return own.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where("size(terms) > 0")


class QueryBatch:
    """The terms of a bounded number of queries, numbered from 0 by their hash."""

    def __init__(self, terms: list[list[int]]):
        self.sizes = np.array([len(t) for t in terms])
        self.words, at = np.unique(np.concatenate([np.array(t, np.int64) for t in terms]).view(np.uint64), return_inverse=True)
        self.terms = at.ravel()
        self.starts = np.concatenate(([0], np.cumsum(self.sizes)))
        self.weights = np.zeros(len(self.words), np.int64)

    def terms_of(self, query: int) -> np.ndarray:
        return self.terms[self.starts[query]:self.starts[query + 1]]


def _matched(docs: DataFrame, words: np.ndarray) -> DataFrame:
    """Each document's number of terms ``n``, and how often it holds each of ``words``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                found, at = _term_hashes(rows.column("text"))
                place = np.minimum(np.searchsorted(words, found), len(words) - 1)
                known = np.flatnonzero(words[place] == found)
                text = np.repeat(np.arange(rows.num_rows), np.diff(at))[known]
                held, tf = np.unique(text * len(words) + place[known], return_counts=True)
                ends = np.searchsorted(held, np.arange(rows.num_rows + 1) * len(words)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(at)), pa.ListArray.from_arrays(ends, (held % len(words)).astype(np.int32)),
                     pa.ListArray.from_arrays(ends, tf.astype(np.int32))], names=["doc_id", "n", "terms", "tf"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null").mapInArrow(
        read, "doc_id bigint, n bigint, terms array<int>, tf array<int>")


def _index(matched: DataFrame, batch: QueryBatch, n_docs: int, all_terms: int) -> DataFrame:
    """Blocks of documents with equal ``m``; a stratum with very many documents has several.

    ``terms``, ``impacts`` and ``sizes`` tell the runs of postings with one term and one
    frequency, ``postings`` are places in ``docs``, and ``bounds`` holds the
    highest score possible in the block for each query of the batch.
    """
    m = F.expr(f"cast({100 - LENGTH_SHARE} + (({LENGTH_SHARE} * n * {n_docs}L) div {all_terms}L) as bigint)")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            strata = rows.column("m").to_numpy()
            cuts = np.flatnonzero(np.diff(strata)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(strata)]):
                if a < b:
                    yield _block(rows.slice(a, b - a), int(strata[a]), batch)

    placed = matched.where("size(terms) > 0").select(m.alias("m"), "doc_id", "terms", "tf")
    return placed.repartitionByRange("m", "doc_id").sortWithinPartitions("m").mapInArrow(
        build, "m bigint, docs array<bigint>, terms array<int>, impacts array<bigint>, sizes array<int>, postings array<int>, bounds array<bigint>")


def _block(rows: pa.RecordBatch, m: int, batch: QueryBatch) -> pa.RecordBatch:
    lists = rows.column("terms")
    terms, tf = lists.flatten().to_numpy(), rows.column("tf").flatten().to_numpy().astype(np.int64)
    at = np.repeat(np.arange(rows.num_rows, dtype=np.int32), np.diff(lists.offsets.to_numpy()))
    order = np.lexsort((tf, terms))
    terms, tf, at = terms[order], tf[order], at[order]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(terms) != 0) | (np.diff(tf) != 0))))
    levels, level = np.unique(tf[first], return_inverse=True)
    impacts = (1_000_000_000 * levels // (1000 * levels + 8 * m))[level]
    best = np.zeros(len(batch.words), np.int64)
    best[terms[first]] = impacts  # the last one of a term has its highest frequency
    bounds = np.add.reduceat((batch.weights * best)[batch.terms], batch.starts[:-1])
    values = [rows.column("doc_id").to_numpy(), terms[first], impacts, np.diff(np.append(first, len(terms))).astype(np.int32), at, bounds]
    return pa.RecordBatch.from_arrays(
        [pa.array([m]), *(pa.ListArray.from_arrays(np.array([0, len(v)], np.int32), pa.array(v)) for v in values)],
        names=["m", "docs", "terms", "impacts", "sizes", "postings", "bounds"])


def _visit(index: DataFrame, batch: QueryBatch, least: np.ndarray, below: np.ndarray, k: int) -> DataFrame:
    """``query, doc_id, score``: each query's ``k`` best documents of every block whose bound for it is
    at least ``least`` and under ``below``."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for i in range(rows.num_rows):
                docs, terms, impacts, sizes, postings, bounds = (
                    rows.column(c)[i].values.to_numpy() for c in ("docs", "terms", "impacts", "sizes", "postings", "bounds"))
                wanted = np.flatnonzero((bounds >= least) & (bounds < below))
                if not len(wanted):
                    continue
                impact, ends = np.repeat(impacts, sizes), np.concatenate(([0], np.cumsum(sizes)))
                begins = ends[np.searchsorted(terms, np.arange(len(batch.words) + 1))]
                found = []
                for q in wanted.tolist():
                    scores = np.zeros(len(docs), np.int64)
                    own = batch.terms_of(q)
                    for t, a, b in zip(own.tolist(), begins[own].tolist(), begins[own + 1].tolist()):
                        if a < b:  # a document has one posting of a term
                            scores[postings[a:b]] += batch.weights[t] * impact[a:b]
                    kept = np.flatnonzero(scores > 0 if len(docs) <= k else scores >= max(1, np.partition(scores, -k)[-k]))
                    kept = kept[np.lexsort((docs[kept], -scores[kept]))][:k]
                    found.append((np.full(len(kept), q, np.int32), docs[kept], scores[kept]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["query", "doc_id", "score"])

    return index.mapInArrow(score, "query int, doc_id bigint, score bigint")


def _search_batch(docs: DataFrame, items: list, k: int) -> DataFrame | None:
    spark, batch = docs.sparkSession, QueryBatch([r["terms"] for r in items])
    matched = stored(_matched(docs, batch.words), "matched")
    n_docs, all_terms = matched.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    if not n_docs:
        return None
    for term, df in matched.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        batch.weights[term] = floor(1000 * log((2 * n_docs + 2) / (2 * df + 1)))
    index = stored(_index(matched, batch, n_docs, all_terms), "strata")

    bounds = index.select(F.posexplode("bounds").alias("query", "bound")).where("bound > 0")
    first = top_k_within(bounds, ["query"], [F.desc("bound")], FIRST_VISITS).groupBy("query").agg(F.min("bound")).collect()
    everything = np.full(len(items), np.iinfo(np.int64).max)
    start = everything.copy()
    for query, bound in first:
        start[query] = bound
    found = stored(top_k_within(_visit(index, batch, start, everything, k), ["query"], [F.desc("score"), F.asc("doc_id")], k), "hits")
    # A stratum that can only tie with the k-th hit may still hold a smaller doc_id.
    least = np.ones(len(items), np.int64)
    for query, score in found.where(F.col("rank") == k).select("query", "score").collect():
        least[query] = score
    rest = _visit(index, batch, least, start, k)
    best = top_k_within(found.drop("rank").unionByName(rest), ["query"], [F.desc("score"), F.asc("doc_id")], k)
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(items)], "query int, item_id bigint")
    return best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each query best, whatever the order of its words.

    ``docs`` has ``doc_id`` (bigint) and ``text``, ``queries`` has ``item_id`` (bigint) and ``text``; other columns
    are not read. Terms are runs of ASCII letters, digits and all non-ASCII characters; A-Z are
    lower-cased. A score is the sum over the query's distinct terms of the term's weight,
    ``1000 * ln((2N + 2) / (2df + 1))`` rounded down, times its impact, ``tf / (tf + 0.008m)`` in millionths.

    Returns ``item_id, rank, doc_id, score`` for scores above 0; ties go to the smaller doc_id, and
    a query with fewer matches has fewer rows. Texts without a term, null ones included, match nothing and
    don't count as documents; neither do rows without a doc_id. Each row of ``docs`` is a document of its own.
    Rows that repeat an item_id are one query with the terms of all.
    """
    terms = stored(_query_terms(queries), "queries")
    total = terms.agg(F.sum(F.size("terms"))).first()[0] or 0
    parts = 1 + total // BATCH_TERMS
    results = []
    for part in range(parts):
        items = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).orderBy("item_id").collect()
        found = _search_batch(docs, items, k) if items else None
        if found is not None:
            results.append(found if parts == 1 else stored(found, "found"))
    if not results:
        return docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    union = results[0]
    for found in results[1:]:
        union = union.unionByName(found)
    return union


def documents_of_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each benchmark item, the ten documents that resemble it most: where a corpus may hold its test data."""
    return search(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))
