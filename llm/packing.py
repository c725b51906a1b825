"""Packing of tokenized documents into training sequences of one length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.text import slices, text_buffer
from llm.tables import documents
from llm.tokens import batch_tokenizer, tokenizer_json

SCHEMA = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
          "token_ids binary")
# Tokens whose documents are sorted together before they are placed.
PLACED_TOGETHER = 4_000_000
# Bytes of text that are encoded at a time; more only takes more memory.
ENCODED_BYTES = 400_000


class OpenWindows:
    """Windows with room left, found by the tightest fit.

    A segment tree over the capacities 0 to ``length`` counts the open windows
    below each node, so the smallest sufficient capacity is found in steps that
    grow with the logarithm of the length.
    """

    def __init__(self, length: int):
        self.length, self.leaves = length, 1 << length.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(length + 1)]
        self.opened = 0

    def _change(self, free: int, by: int) -> None:
        i = free + self.leaves
        while i:
            self.counts[i] += by
            i >>= 1

    def _tightest(self, need: int) -> int | None:
        i = need + self.leaves
        while not self.counts[i]:
            while i & 1:
                i >>= 1
            if not i:
                return None
            i += 1
        while i < self.leaves:
            i = 2 * i if self.counts[2 * i] else 2 * i + 1
        return i - self.leaves

    def place(self, need: int) -> tuple[int, int]:
        """The window that takes ``need`` tokens, and the offset they start at."""
        free = self._tightest(need)
        if free is None:
            free, window = self.length, self.opened
            self.opened += 1
        else:
            window = self.windows[free].pop()
            self._change(free, -1)
        if free > need:
            self.windows[free - need].append(window)
            self._change(free - need, 1)
        return window, self.length - free


def pack(docs: DataFrame, definition: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``length`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.
    ``definition`` is the content of a tokenizer file (see ``llm.tokens``). Each
    document is its token ids followed by ``end_id``; a null or empty text is that
    id alone. Documents longer than a sequence are cut into full windows. What is
    left of them, and all other documents, are placed longest first into the open
    window with the least sufficient room (best-fit decreasing), uncut.

    Every partition packs its own documents, so no text is shuffled, memory is
    bounded by ``PLACED_TOGETHER``, and a lost task is redone alone. Each partition
    leaves a few windows partly empty.

    Returns one row per piece: ``doc_id``; ``start``, the document's tokens before
    it; ``length``; ``doc_tokens``; ``sequence_id``; ``offset`` in the sequence; and
    ``token_ids``, little-endian unsigned 32-bit ids. Rows with a repeated or null
    doc_id are packed like any other.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = batch_tokenizer(definition)
        windows = OpenWindows(length)
        first_id = TaskContext.get().partitionId() << 36
        waiting: list[tuple] = []
        held = 0

        def placed() -> Iterator[pa.RecordBatch]:
            pieces, tails = [], []
            for doc_id, ids in waiting:
                full = len(ids) // length * length
                for start in range(0, full, length):
                    pieces.append((doc_id, start, ids[start:start + length], len(ids), *windows.place(length)))
                if full < len(ids):
                    tails.append((doc_id, full, ids[full:], len(ids)))
            for tail in sorted(tails, key=lambda t: -len(t[2])):
                pieces.append((*tail, *windows.place(len(tail[2]))))
            for a in range(0, len(pieces), 2000):
                doc_id, start, ids, total, window, offset = zip(*pieces[a:a + 2000])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()), pa.array(map(len, ids), pa.int64()),
                     pa.array(total, pa.int64()), pa.array([first_id + w for w in window], pa.int64()),
                     pa.array(offset, pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"])

        for batch in batches:
            for rows in slices(batch, "text", ENCODED_BYTES):
                ids, at = tokenizer.encode(*text_buffer(rows.column("text")))
                ids = np.insert(ids, at[1:], end_id).astype("<u4")
                at = at + np.arange(len(at))
                waiting += zip(rows.column("doc_id").to_pylist(), np.split(ids, at[1:-1]))
                held += len(ids)
                if held >= PLACED_TOGETHER:
                    yield from placed()
                    waiting, held = [], 0
            # Both are let go before the next batch arrives.
            batch = rows = None
        if waiting:
            yield from placed()

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(place, SCHEMA)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack(documents(spark, data_dir), tokenizer_json())
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
