"""Near-duplicate documents by a join of MinHash signature coordinates.

A document is the set of its word shingles. Each of many hash functions keeps its
smallest value over the set, and two documents agree on a coordinate with a
probability equal to their Jaccard similarity. Documents are posted under each
coordinate-value pair. Sorted from the rarest posting to the most frequent one,
a pair that agrees on enough coordinates must meet within a short prefix, so
postings of a passage that countless documents share are hardly ever read.
Pairs that pass the match threshold are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.graph import components
from llm.tables import documents, split_by_keys, stored
from llm.text import LOWER, hash_spans, mix, shingles, slices, split_spans, text_buffer

# Hash functions whose smallest values documents are posted under.
COORDINATES = 48
# Hash functions compared, four bits each, before two documents count as a pair.
SKETCHED = 320
# Chance that a pair exactly at the similarity bound agrees on too few coordinates.
MISS = 1e-5

_SKETCH = [f"s{i}" for i in range(SKETCHED // 16)]
# The lowest bit of each group of four.
_LOWEST_BITS = 0x1111111111111111


def match_threshold(percent: int, coordinates: int, miss: float = MISS) -> int:
    """Agreeing coordinates that a pair of ``percent`` similarity has, but for ``miss`` of such pairs."""
    p, below = percent / 100, 0.0
    for t in range(coordinates + 1):
        below += comb(coordinates, t) * p ** t * (1 - p) ** (coordinates - t)
        if below > miss:
            return t
    return coordinates


def _shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and their offsets."""
    data, offsets = text_buffer(texts)
    data = LOWER[data]
    starts, ends, words = split_spans(data, offsets)
    found, at = shingles(hash_spans(data, starts, ends), words, size)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        found[a:b].sort()
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    new[at[:-1][np.diff(at) > 0]] = True
    return found[new], np.concatenate(([0], np.cumsum(new)))[at]


def _per_text(values: np.ndarray, at: np.ndarray, reduce: np.ufunc) -> np.ndarray:
    out, full = np.zeros(len(at) - 1, np.uint64), np.diff(at) > 0
    if len(values):
        out[full] = reduce.reduceat(values, at[:-1][full])
    return out


def _signer(size: int):
    rng = np.random.default_rng(20)
    flips = rng.integers(0, 1 << 64, SKETCHED, np.uint64)
    factors = rng.integers(0, 1 << 64, SKETCHED, np.uint64) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                found, at = _shingle_sets(rows.column("text"), size)
                lowest = np.stack([_per_text((found ^ flip) * factor, at, np.minimum)
                                   for flip, factor in zip(flips, factors)], axis=1)
                nibbles = (mix(lowest) >> np.uint64(60)).reshape(len(lowest), -1, 16)
                sketch = (nibbles << (np.arange(16, dtype=np.uint64) * np.uint64(4))).sum(axis=2, dtype=np.uint64)
                sums = [_per_text(mix(found + np.uint64(i)), at, np.add) for i in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(at)), *(pa.array(s.view(np.int64)) for s in sums),
                     pa.ListArray.from_arrays(np.arange(len(lowest) + 1, dtype=np.int32) * COORDINATES,
                                              lowest[:, :COORDINATES].ravel().view(np.int64)),
                     *(pa.array(np.ascontiguousarray(s).view(np.int64)) for s in sketch.T)],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "lowest", *_SKETCH])

    return sign


def _postings(sets: DataFrame, threshold: int) -> DataFrame:
    """Each set under the coordinate values of its prefix, rarest first.

    A value that no other set has cannot make a pair; it takes its place in the
    prefix but is not posted. ``rarer`` lists the values before a posting's own.
    """
    values = sets.select("node", F.posexplode("lowest").alias("coordinate", "value"))
    shared = values.groupBy("coordinate", "value").agg(F.count("*").alias("holders")).where("holders > 1")
    prefix = (values.join(shared, ["coordinate", "value"]).groupBy("node")
              .agg(F.sort_array(F.collect_list(F.struct("holders", "coordinate", "value"))).alias("held"))
              .withColumn("length", F.size("held") - F.lit(threshold - 1)).where("length > 0")
              .select("node", F.col("held.value").alias("values"),
                      F.posexplode(F.slice("held", F.lit(1), F.col("length"))).alias("rank", "p"))
              .withColumn("rarer", F.slice("values", F.lit(1), F.col("rank"))))
    return (prefix.join(sets.select("node", "n_shingles", *_SKETCH), "node")
            .select("node", "n_shingles", *_SKETCH, "p.coordinate", "p.value", "rarer"))


def _with_common(posted: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Add ``common``, how many shingles of a set occur in any other posted set.

    No pair of the set can share more. Sets whose own part is too large for any
    link are left out.
    """
    alone = (full.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
             .agg(F.min("node").alias("node"), F.count("*").alias("holders")).where("holders = 1")
             .groupBy("node").agg(F.count("*").alias("alone")))
    return (posted.join(alone, "node", "left")
            .withColumn("common", F.col("n_shingles") - F.coalesce("alone", F.lit(0))).drop("alone")
            .where(F.col("common") * 100 >= F.col("n_shingles") * percent))


def _may_match(percent: int) -> Column:
    """Join condition on sides ``a`` and ``b`` that no pair of the wanted similarity
    fails, but for the chance ``MISS``.

    The shingles that either set can share must suffice, and no more coordinates
    may differ than the match threshold leaves; four bits of each are compared.
    """
    differing = F.lit(0)
    for s in _SKETCH:
        x = f"(a.{s} ^ b.{s})"
        differing += F.expr(f"bit_count(({x} | shiftright({x}, 1) | shiftright({x}, 2) | shiftright({x}, 3))"
                            f" & {_LOWEST_BITS}L)")
    common = F.least("a.common", "b.common")
    return ((common * 100 >= (F.col("a.n_shingles") + F.col("b.n_shingles") - common) * percent)
            & (differing <= SKETCHED - match_threshold(percent, SKETCHED)))


def _pairs_with_first(posted: DataFrame, may_match) -> DataFrame:
    """Each set with the smallest node of each of its postings."""
    key = ["coordinate", "value"]
    first = posted.groupBy(*key).agg(F.min_by(F.struct("node", "n_shingles", "common", *_SKETCH), "node").alias("f"))
    return (posted.alias("a").join(first.select(*key, "f.*").alias("b"), key)
            .where((F.col("a.node") != F.col("b.node")) & may_match)
            .select(F.col("a.node").alias("u"), F.col("b.node").alias("v")).distinct())


def _pairs_across(posted: DataFrame, groups: DataFrame, may_match) -> DataFrame:
    """Pairs of one posting that lie in different groups.

    The largest group of a posting is only compared with the others, so a
    posting filled by one large group of copies costs nothing. A pair is taken
    from its rarest common posting only.
    """
    key = ["coordinate", "value"]
    grouped = stored(posted.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")),
                     "postings")
    largest = (grouped.groupBy(*key, "component").agg(F.count("*").alias("n")).groupBy(*key)
               .agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("groups"))
               .where("groups > 1").select(*key, F.col("top.component").alias("largest")))
    held = stored(grouped.join(largest, key), "postings")
    return (held.where("component != largest").alias("a").join(held.alias("b"), key)
            .where((F.col("a.component") != F.col("b.component")) & may_match
                   & ((F.col("b.component") == F.col("b.largest")) | (F.col("a.node") < F.col("b.node")))
                   & ~F.arrays_overlap("a.rarer", "b.rarer"))
            .select(F.col("a.node").alias("u"), F.col("b.node").alias("v")))


def _full_sets(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """``node, shingles``: the whole shingle set of each document in ``nodes``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                found, at = _shingle_sets(rows.column("text"), size)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.ListArray.from_arrays(at.astype(np.int32), found.view(np.int64))],
                    names=["node", "shingles"])

    return (docs.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
            .mapInArrow(read, "node bigint, shingles array<bigint>"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("a"), batch.column("b")):
                a, b = (x.values.to_numpy(zero_copy_only=False) for x in (a, b))
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.select(F.col("node").alias("u"), F.col("shingles").alias("a")), "u")
            .join(sets.select(F.col("node").alias("v"), F.col("shingles").alias("b")), "v")
            .select("u", "v", "a", "b").mapInArrow(check, "u bigint, v bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by near-equal texts.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are not read.
    ASCII letters are lower-cased, words end at ASCII white space, and two
    documents are linked when their sets of distinct ``shingle_words``-word
    shingles have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``doc_id``, ``n_shingles``, and
    ``component_id``, the smallest doc_id reachable over links. A text with fewer
    words has its whole sequence as its one shingle; a null or empty text has no
    shingles and is linked with nothing. Rows that repeat a doc_id count as one
    document. A null doc_id is given its text's component, or null.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = stored(docs.mapInArrow(_signer(shingle_words), "doc_id bigint, n_shingles bigint, set_a bigint, "
                                    "set_b bigint, lowest array<bigint>, " + ", ".join(f"{s} bigint" for s in _SKETCH)),
                    "signatures")
    same = ["set_a", "set_b", "n_shingles"]
    # Equal texts, and equal sets, are one node named by its smallest document.
    nodes = stored(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                   .agg(F.min("doc_id").alias("node")), "nodes")
    sets = stored(signed.join(nodes.select(F.col("node").alias("doc_id"), *same), ["doc_id", *same]).withColumnRenamed(
        "doc_id", "node").dropDuplicates(["node"]), "sets")
    posted = stored(_postings(sets, match_threshold(percent, COORDINATES)), "postings")
    full = stored(_full_sets(docs, posted.select("node").distinct(), shingle_words).dropDuplicates(["node"]), "sets")
    posted = stored(_with_common(posted, full, percent), "postings")
    may_match = _may_match(percent)
    links = stored(_confirmed(_pairs_with_first(posted, may_match), full, percent), "links")
    across = stored(_confirmed(_pairs_across(posted, components(links), may_match), full, percent), "links")
    groups = components(links.unionByName(across))
    named = nodes.join(groups, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    return (signed.select("doc_id", *same).join(named, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_per_group(docs: DataFrame, **options) -> DataFrame:
    """The documents of ``docs`` with one left of each near-duplicate group, the one
    with the smallest doc_id. Rows without a doc_id stay. All columns are kept."""
    found = stored(near_duplicates(docs, **options).where("doc_id is not null").groupBy("doc_id").agg(
        F.min("component_id").alias("kept"), F.count("*").alias("rows")).where("rows > 1 or kept != doc_id"), "copies")
    # Only documents that are copies, or have several rows, are shuffled.
    whole, copies = split_by_keys(docs, F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)), found.select("doc_id"))
    others = found.where("kept != doc_id").select("doc_id")
    own = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return whole.unionByName(copies.join(others, "doc_id", "left_anti").withColumn("_unnamed_row", own)
                             .dropDuplicates(["doc_id", "_unnamed_row"]).select(*docs.columns))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the near-duplicate group it belongs to, on four-word shingles."""
    found = near_duplicates(documents(spark, data_dir), shingle_words=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
