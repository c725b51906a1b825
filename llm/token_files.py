"""Documents in flat token files: where they lie and how many tokens they have.

Such a file is nothing but token ids, one after the other, with an
end-of-document id after each document and no index beside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from llm.tables import stored

BLOCK_BYTES = 32 << 20
_SCAN = "file string, block bigint, last_end bigint, documents bigint, starts array<bigint>, ends array<bigint>"


def count_tokens(spark: SparkSession, path: str, end_id: int, id_type: str = "<u2", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document of the flat token files in the folder ``path``.

    ``id_type`` is the numpy type of an id. Files are read in blocks, many of one
    file at a time; each block is searched for ``end_id`` as a whole. A document that
    spans blocks is stitched by a running maximum over the blocks' last ends.

    Returns ``file``; ``document``, its number in the file from 0; ``start``, the
    position of its first token; and ``tokens``, without the end id. An empty
    document has 0 tokens. Tokens after the last end id belong to no finished
    document and are left out, as are empty files.
    """
    width = np.dtype(id_type).itemsize
    block_ids = max(1, block_bytes // width)
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), F.floor(F.col("length") / width).alias("ids"))
    blocks = files.where("ids > 0").select("file", "ids", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.floor((F.col("ids") - 1) / block_ids))).alias("block"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for file, ids, block in b.itertuples(index=False):
                store, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", file))
                first = block * block_ids
                with store.open_input_file(name) as f:
                    raw = f.read_at(min(block_ids, ids - first) * width, first * width)
                ends = np.flatnonzero(np.frombuffer(raw, id_type) == end_id) + first
                starts = pd.Series(ends + 1).shift(1).astype("Int64")  # the first one may begin in an earlier block
                yield pd.DataFrame({"file": [file], "block": [block], "last_end": pd.array([ends[-1] if len(ends) else None], "Int64"),
                                    "documents": [len(ends)], "starts": [[None if s is pd.NA else int(s) for s in starts]],
                                    "ends": [ends.tolist()]})

    found = stored(blocks.repartition("file", "block").mapInPandas(scan, _SCAN), "token-blocks")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select("file", "block", F.coalesce(F.max("last_end").over(earlier) + 1, F.lit(0)).alias("open_since"),
                            F.coalesce(F.sum("documents").over(earlier), F.lit(0)).alias("before"))
    return (found.select("file", "block", F.posexplode(F.arrays_zip("starts", "ends")).alias("n", "d"))
            .join(stitched, ["file", "block"])
            .select("file", (F.col("before") + F.col("n")).alias("document"), F.coalesce("d.starts", "open_since").alias("start"), "d.ends")
            .select("file", "document", "start", (F.col("ends") - F.col("start")).alias("tokens")))
