"""Language identification from averaged embeddings of hashed subwords."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.samples import is_held_out, labelled_sample
from llm.tables import documents
from llm.text import LOWER, slices, text_buffer

BUCKETS = 1 << 13
DIMENSIONS = 16
UNKNOWN = "und"


def _subwords(data: np.ndarray) -> np.ndarray:
    """The bucket of the four bytes that start at each byte; a space stands for every ASCII non-letter."""
    letters = LOWER[data]
    letters = np.where((letters >= 128) | ((letters >= 97) & (letters <= 122)), letters, 32).astype(np.uint32)
    padded = np.concatenate((letters, np.full(3, 32, np.uint32)))
    n = len(letters)
    code = padded[:n] | padded[1:n + 1] << np.uint32(8) | padded[2:n + 2] << np.uint32(16) | padded[3:] << np.uint32(24)
    return ((code * np.uint32(2654435761)) >> np.uint32(32 - 13)).astype(np.int64)


@dataclass
class LanguageModel:
    """Softmax weights per subword bucket: the embeddings times the output layer."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    accept: float

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        buckets, full = _subwords(data), np.diff(offsets) > 0
        logits = np.zeros((len(offsets) - 1, len(self.languages)))
        if len(data):
            for i in range(len(self.languages)):
                logits[full, i] = np.add.reduceat(self.weights[i][buckets], offsets[:-1][full])
        logits = logits / np.maximum(np.diff(offsets), 1)[:, None] + self.bias
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)


def fit_language_model(docs: DataFrame, per_language: int = 400, max_bytes: int = 20_000, epochs: int = 30,
                       precision: float = 0.99) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most ``per_language`` rows a language.

    Stochastic gradient descent over whole texts and their first lines. A fifth
    of the sample is left out to calibrate: it sets the softmax temperature, and
    the score from which on predictions reach ``precision``.
    """
    sample = labelled_sample(docs, "lang", per_language, max_bytes)
    languages = sorted(sample["label"].unique())
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.zeros(0), 1.0)
    texts = [(t, languages.index(lang), i % 5 == 0) for i, (t, lang) in enumerate(zip(sample["text"], sample["label"]))]
    texts += [(line, y, held) for t, y, held in texts for line in t.split("\n")[:1] if len(line) > 20 and line != t]
    x = np.zeros((len(texts), BUCKETS), np.float32)
    for row, (t, _, _) in zip(x, texts):
        found = np.bincount(_subwords(np.frombuffer(t.encode(), np.uint8)), minlength=BUCKETS)
        row += found / max(1, found.sum())
    y, held = np.array([t[1] for t in texts], int), np.array([t[2] for t in texts], bool)
    rng = np.random.default_rng(5)
    table = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    out, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    rate, train = 2.0, np.flatnonzero(~held)
    for epoch in range(epochs if len(languages) > 1 else 0):
        for rows in np.array_split(rng.permutation(train), max(1, len(train) // 32)):
            mean = x[rows] @ table
            z = mean @ out + bias
            p = np.exp(z - z.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(rows)), y[rows]] -= 1
            p *= rate * (1 - epoch / epochs) / len(rows)
            # A subword is a small part of a text's mean; its embedding moves by that much more.
            table -= 100 * (x[rows].T @ (p @ out.T))
            out -= mean.T @ p
            bias -= p.sum(axis=0)
    weights, z = table @ out, x[held] @ table @ out + bias
    best = (np.inf, 1.0, np.zeros(0))
    for scale in np.geomspace(0.1, 10, 41):
        p = np.exp(scale * (z - z.max(axis=1, keepdims=True)))
        p /= p.sum(axis=1, keepdims=True)
        loss = -np.log(np.maximum(p[np.arange(len(p)), y[held]], 1e-12)).mean() if len(p) else 0.0
        if loss < best[0]:
            best = (loss, scale, p)
    order = np.argsort(-best[2].max(axis=1)) if len(best[2]) else np.zeros(0, int)
    right = (best[2].argmax(axis=1) == y[held])[order] if len(order) else np.zeros(0)
    good = np.flatnonzero(np.cumsum(right) >= precision * np.arange(1, len(right) + 1))
    accept = float(best[2].max(axis=1)[order][good[-1]]) if len(good) else 1.0
    return LanguageModel(languages, np.ascontiguousarray(best[1] * weights.T, np.float64), best[1] * bias.astype(float), accept)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text.

    Returns ``doc_id, lang_pred, score`` and ``accepted``, one row per input row.
    ``score`` is the calibrated probability of the prediction; ``accepted`` is false
    where it is below the model's bound. A null text, or one without any letter,
    is ``und`` with score 0 and not accepted; so is every text when the model
    has seen no language.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                data, offsets = text_buffer(rows.column("text"))
                letters = np.concatenate(([0], np.cumsum((LOWER[data] >= 97) & (LOWER[data] <= 122))))[offsets]
                known = np.diff(letters) > 0
                for i in np.flatnonzero(~known):
                    known[i] = any(c.isalpha() for c in rows.column("text")[i].as_py() or "")
                known &= bool(model.languages)
                p = model.probabilities(data, offsets) if model.languages else np.zeros((len(known), 1))
                names = np.array([*model.languages, UNKNOWN], object)
                score = np.where(known, p.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(names[np.where(known, p.argmax(axis=1), -1)], pa.string()),
                     pa.array(score), pa.array(known & (score >= model.accept))],
                    names=["doc_id", "lang_pred", "score", "accepted"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document, from a model that saw three quarters of them."""
    docs = documents(spark, data_dir)
    model = fit_language_model(docs.where(~is_held_out(F.col("doc_id"))))
    return identify_languages(docs, model).withColumn("held_out", is_held_out(F.col("doc_id")))
