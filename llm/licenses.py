"""License names, notices and texts in documents.

The windows of a text that share a MinHash band with a window of a known wording fetch
that wording; the share of its three-word shingles found there then confirms it. Marks,
phrases that tell a license and version from others, choose between confirmed wordings.
Where wordings overlap, the one that explains most of the text counts. All steps are
DataFrame expressions.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.license_wordings import Wording, common_wordings
from llm.tables import documents

SHINGLE_WORDS = 3
# Shingles in a window of text; the next window starts half a window later.
WINDOW = 8
STEP = WINDOW // 2
# The chance that a wording with just the least share of its shingles meets no band.
MISS = 0.001
# Stands for a band in which every shingle is a window of its own.
SINGLE = 63


def _shingles(words: Column) -> Column:
    """The hash of the three words that start at each word but the last two."""
    return F.array_compact(F.transform(words, lambda w, i: F.when(
        i + SHINGLE_WORDS <= F.size(words), F.xxhash64(w, *(F.get(words, i + k) for k in range(1, SHINGLE_WORDS))))))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is worked out once per row. A generator stands between it
    and later filters, which would otherwise repeat its whole expression."""
    return df.select("*", F.explode_outer(F.array(value)).alias(name))


def band_masks(min_share: float) -> list[int]:
    """One mask per band. A band's MinHash of a window is the shingle that is smallest after
    an exclusive or with the mask. Two windows that share ``min_share`` of their shingles
    agree in a band with the chance of their Jaccard similarity, which sets the number of bands."""
    similarity = min_share / (2 - min_share)
    bands = 1 if similarity >= 1 else min(SINGLE, math.ceil(math.log(MISS) / math.log(1 - similarity)))
    draw = random.Random(1)
    return [draw.getrandbits(64) - (1 << 63) for _ in range(bands)]


def band_keys(wordings: dict[int, list[int]], masks: list[int], min_share: float) -> list[tuple[int, int, int, int]]:
    """``(band, shingle, wording, at)``: what to look up for each wording, given its shingles.

    The windows of a text start at every fourth shingle, so one of them lines up with one of any
    four neighbouring windows of the wording. Each band holds four such windows; the bands are
    spread over the wording, so that a changed or missing part leaves the others. A wording too short
    for that goes by its rarest shingles, one more than may be missing.
    """
    held_by = Counter(s for shingles in wordings.values() for s in set(shingles))
    keys = set()
    for wording, shingles in wordings.items():
        room = len(shingles) - WINDOW - STEP + 1
        if room < 0:
            distinct = sorted(set(shingles), key=lambda s: (held_by[s], s))
            missing = len(distinct) - math.ceil(min_share * len(distinct) - 1e-9)
            keys.update((SINGLE, s, wording, shingles.index(s)) for s in distinct[:missing + 1])
            continue
        for band, mask in enumerate(masks):
            first = room * band // max(len(masks) - 1, 1)
            for start in range(first, first + STEP):
                at = min(range(start, start + WINDOW), key=lambda i: shingles[i] ^ mask)
                keys.add((band, shingles[at], wording, at))
    return sorted(keys)


def _collisions(masks: list[int], keys: list[int]) -> Column:
    """Place and band (``place * 64 + band``) of every MinHash of a text's windows that is among ``keys``.

    Only windows around a shingle of ``_near`` are hashed, as no other one can hold a key."""
    starts = F.filter(F.array_distinct(F.flatten(F.transform("_near", lambda i: F.array(i - i % STEP, i - i % STEP - STEP)))),
                      lambda p: p >= 0)

    def smallest(start: Column, mask: int) -> Column:
        window = F.slice("_all", start + 1, WINDOW)
        found = F.array_min(F.transform(window, lambda s: s.bitwiseXOR(F.lit(mask)))).bitwiseXOR(F.lit(mask))
        return start + F.array_position(window, found) - 1

    minima = F.flatten(F.transform(starts, lambda p: F.array(*(smallest(p, m) * 64 + band for band, m in enumerate(masks)))))
    kept = F.filter(F.array_distinct(minima), lambda c: F.get("_all", F.floor(c / 64).cast("int")).isin(keys))
    return F.concat(kept, F.transform("_near", lambda i: i.cast("bigint") * 64 + SINGLE))


def find_licenses(docs: DataFrame, wordings: list[Wording] | None = None, min_share: float = 0.8) -> DataFrame:
    """The licenses named in each text.

    ``docs`` has ``doc_id`` and ``text``. ``wordings`` lists licenses, wordings of three
    or more words, and marks: phrases of three or more words from the wording. A text
    holds a wording where at least ``min_share`` of its three-word shingles and all its marks
    stand together; case and punctuation are ignored. A wording listed again with other marks
    needs only one of these lists. Of wordings that share most of their place in a text,
    only the one with the most shingles there counts, then the one with the larger share.

    Returns ``doc_id, license, share`` (the best one) and ``word``, the number of the
    word (from 0) where that match starts; one row per document and license.
    Null and empty texts, and texts without a notice, give no row. Rows that repeat
    a doc_id count as one document.
    """
    spark = docs.sparkSession
    marks_of = defaultdict(list)
    for license_name, text, marks in common_wordings() if wordings is None else wordings:
        marks_of[license_name, text].append(marks)
    listed = spark.createDataFrame([(i, *w, m) for i, (w, m) in enumerate(marks_of.items())],
                                   "wording int, license string, text string, marks array<array<string>>")
    known = _computed(listed, "_words", _words(F.col("text"))).select("wording", "license", _shingles(F.col("_words")).alias("shingles"), F.transform(
        "marks", lambda ms: F.flatten(F.transform(ms, lambda m: _shingles(_words(m))))).alias("marks")).where("size(shingles) > 0").collect()
    if not known:
        return docs.select("doc_id", F.lit("").alias("license"), F.lit(0.0).alias("share"), F.lit(0).alias("word")).limit(0)
    masks = band_masks(min_share)
    keys = band_keys({w["wording"]: w["shingles"] for w in known}, masks, min_share)
    key_shingles = sorted({k[1] for k in keys})
    table = spark.createDataFrame([(w["wording"], w["license"], len(w["shingles"]), w["marks"], sorted(set(w["shingles"]))) for w in known],
                                  "wording int, license string, length int, marks array<array<bigint>>, wanted array<bigint>")
    bands = spark.createDataFrame(keys, "band int, shingle bigint, wording int, at int").join(F.broadcast(table), "wording")

    hashed = _computed(_computed(docs.select("doc_id", "text", F.xxhash64("text").alias("copy")), "_words", _words(F.col("text")))
                       .drop("text"), "_all", _shingles(F.col("_words"))).drop("_words")
    near = _computed(hashed, "_near", F.array_compact(F.transform("_all", lambda s, i: F.when(s.isin(key_shingles), i)))).where("size(_near) > 0")
    met = (near.select("doc_id", "copy", "_all", F.explode(_collisions(masks, key_shingles)).alias("_met"))
           .select("doc_id", "copy", "_all", F.floor(F.col("_met") / 64).cast("int").alias("i"), (F.col("_met") % 64).cast("int").alias("band"))
           .withColumn("shingle", F.get("_all", F.col("i"))))

    # A changed wording may be longer than the listed one, on either side of the shingle that was met.
    slack = F.floor(F.col("length") * (1 / min_share - 1))
    start = F.greatest(F.col("i") - F.col("at") - slack, F.lit(0))
    end = F.col("i") - F.col("at") + F.col("length") + slack
    cut = met.join(F.broadcast(bands), ["band", "shingle"]).select(
        "doc_id", "copy", "wording", "marks", "wanted", start.cast("int").alias("start"),
        F.slice("_all", (start + 1).cast("int"), (end - start).cast("int")).alias("held"))
    matches = (_computed(cut, "found", F.size(F.array_intersect("held", "wanted")))
               .where((F.col("found") >= F.size("wanted") * min_share - 1e-9)
                      & F.exists("marks", lambda m: F.size(F.array_except(m, F.col("held"))) == 0)))

    # More shingles found go first, then the shorter wording; both and the wording fit into one number.
    rank = F.expr("shiftleft(cast(found as bigint), 40) + shiftleft(cast(1048575 - size(wanted) as bigint), 20) + wording")
    wanted = table.select("wording", F.explode("wanted").alias("shingle"))
    places = (matches.select("doc_id", "copy", "start", rank.alias("match"), "wording", F.posexplode("held").alias("offset", "shingle"))
              .join(F.broadcast(wanted), ["wording", "shingle"])
              .groupBy("doc_id", "copy", (F.col("start") + F.col("offset")).alias("word")).agg(F.max("match").alias("match")))
    return (places.groupBy("doc_id", "copy", "match").agg(F.count("*").alias("won"), F.min("word").alias("word"))
            .withColumn("found", F.expr("shiftright(match, 40)")).where("won * 2 >= found")
            .withColumn("wording", F.expr("cast(match & 1048575 as int)"))
            .join(F.broadcast(table.select("wording", "license", F.size("wanted").alias("size"))), "wording")
            .groupBy("doc_id", "license").agg(F.max(F.struct((F.col("found") / F.col("size")).alias("share"), (-F.col("word")).alias("before"))).alias("best"))
            .select("doc_id", "license", "best.share", (-F.col("best.before")).alias("word")))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names."""
    return find_licenses(documents(spark, data_dir))
