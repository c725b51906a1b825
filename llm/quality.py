"""Quality rules: counts over the whole text, and a line model that tells content from boilerplate."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.samples import is_held_out, labelled_sample
from llm.tables import documents
from llm.text import hash_spans, shingles, slices, split_spans, text_buffer

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Share of a text's words that must stand in content lines.
MIN_CONTENT = 0.5

_NEWLINE = np.arange(256) == 10
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_MARK = np.isin(np.arange(256), np.frombuffer(b"!?{}[]=_~^\\/@", np.uint8))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)


def _repeats(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value of a text: whether it occurred before, and whether it occurs twice or more."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((values, text))
    same = np.zeros(len(values) + 1, bool)
    same[1:-1] = (values[order][1:] == values[order][:-1]) & (text[order][1:] == text[order][:-1])
    later, twice = np.zeros(len(values), bool), np.zeros(len(values), bool)
    later[order], twice[order] = same[:-1], same[:-1] | same[1:]
    return later, twice


def _between(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags)))
    return total[ends] - total[starts]


@dataclass
class LineView:
    """Counts of a batch of texts and the features of their lines that hold a word."""

    counts: dict[str, np.ndarray]
    features: np.ndarray
    words: np.ndarray
    lines: np.ndarray


def read_lines(column: pa.Array) -> LineView:
    data, offsets = text_buffer(column)
    starts, ends, words = split_spans(data, offsets)
    hashes = hash_spans(data, starts, ends)
    chars = _between(data & 0xC0 != 0x80, starts, ends)
    triples, at = shingles(hashes, words, 3)
    _, twice = _repeats(triples, at)
    # A text of one or two words has no window of three.
    short = np.repeat(np.diff(words) < 3, np.diff(at))
    begins = np.repeat(words[:-1] - at[:-1], np.diff(at)) + np.arange(len(triples))
    repeated = np.zeros(len(starts) + 2, bool)
    for k in range(3):
        repeated[begins[twice & ~short] + k] = True
    repeated = repeated[:len(starts)]

    line_starts, line_ends, lines = split_spans(data, offsets, _NEWLINE)
    first, last = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    full = last > first
    line_of = np.concatenate(([0], np.cumsum(full)))[lines]
    line_starts, line_ends, first, last = line_starts[full], line_ends[full], first[full], last[full]
    later, _ = _repeats(hash_spans(data, line_starts, line_ends), line_of)
    size = last - first
    share = lambda flags: _between(flags, line_starts, line_ends) / (line_ends - line_starts)
    features = np.stack([
        np.ones(len(size)), np.log1p(size) / 3, _between(chars, first, last) / size / 8 if len(size) else size,
        np.minimum(4 * share(_SYMBOL[data]), 2), np.minimum(4 * share(_MARK[data]), 2), share(_UPPER[data]),
        share(_DIGIT[data]), _between(repeated, first, last) / np.maximum(size, 1), later.astype(float)], axis=1)
    count = lambda flags: _between(flags, offsets[:-1], offsets[1:])
    return LineView({"n_words": np.diff(words), "word_chars": _between(chars, words[:-1], words[1:]),
                     "n_symbols": count(_SYMBOL[data]), "n_dup_lines": _between(later, line_of[:-1], line_of[1:]),
                     "n_repeat_words": _between(repeated, words[:-1], words[1:])}, features, size, line_of)


def _by_step(lines: np.ndarray) -> Iterator[np.ndarray]:
    """For line 0, 1, ... the texts (longest first) that have it."""
    count = np.diff(lines)
    order = np.argsort(-count, kind="stable")
    for step in range(int(count.max(initial=0))):
        yield order[:np.searchsorted(-count[order], -step, "left")]


@dataclass
class LineModel:
    """A linear-chain conditional random field over the labels boilerplate (0) and content (1)."""

    emission: np.ndarray
    transition: np.ndarray

    def content(self, view: LineView) -> np.ndarray:
        """Viterbi decoding: whether each line is content in its text's most likely labelling."""
        score = view.features @ self.emission
        back = np.zeros((len(score), 2), np.int8)
        steps = list(_by_step(view.lines))
        best = np.zeros((len(view.lines) - 1, 2))
        for step, texts in enumerate(steps):
            at = view.lines[texts] + step
            if step:
                paths = best[texts][:, :, None] + self.transition
                back[at] = paths.argmax(axis=1)
                best[texts] = paths.max(axis=1)
            best[texts] += score[at]
        label = best.argmax(axis=1)
        out = np.zeros(len(score), bool)
        for step, texts in reversed(list(enumerate(steps))):
            ends = view.lines[texts + 1] - view.lines[texts] == step + 1
            now = np.where(ends, best[texts].argmax(axis=1), label[texts])
            at = view.lines[texts] + step
            out[at] = now == 1
            label[texts] = back[at, now]
        return out


def fit_line_model(docs: DataFrame, per_label: int = 1500, max_bytes: int = 10_000, steps: int = 300) -> LineModel:
    """Learn from ``text`` and ``quality`` (0 or 1) of at most ``per_label`` rows a label.

    A line takes its text's label. Gradient ascent on the likelihood of whole
    labellings, by forward and backward sums. Texts that the count rules
    reject are left out, as the model never decides on them.
    """
    sample = labelled_sample(docs, "quality", per_label, max_bytes)
    view = read_lines(pa.array(sample["text"], pa.string()))
    used = ~base_failed(view.counts) & (np.diff(view.lines) <= 200)
    if set(sample["label"][used]) < {0, 1}:
        return LineModel(np.zeros((view.features.shape[1], 2)) + [[0, 1]], np.zeros((2, 2)))
    view = read_lines(pa.array(sample["text"][used], pa.string()))
    label, lines, x = sample["label"][used].to_numpy(int), view.lines, view.features
    # Both labels weigh the same, whatever their number.
    weight = np.where(label == 1, 0.5 / label.sum(), 0.5 / (1 - label).sum())
    of = np.repeat(np.arange(len(label)), np.diff(lines))
    truth = np.eye(2)[label[of]]
    model = LineModel(np.zeros((x.shape[1], 2)), np.zeros((2, 2)))
    order = list(_by_step(lines))
    for _ in range(steps):
        score, grow = np.exp(x @ model.emission - (x @ model.emission).max(axis=1, keepdims=True)), np.exp(model.transition)
        ahead, behind = score.copy(), np.ones_like(score)
        for step, texts in enumerate(order):
            at = lines[texts] + step
            if step:
                ahead[at] *= ahead[at - 1] @ grow
            ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
        pairs = np.zeros((2, 2))
        for step, texts in reversed(list(enumerate(order))[1:]):
            at = lines[texts] + step
            after = score[at] * behind[at]
            both = ahead[at - 1][:, :, None] * grow * after[:, None, :]
            both /= both.sum(axis=(1, 2), keepdims=True)
            pairs += (both * weight[texts][:, None, None]).sum(axis=0)
            behind[at - 1] = after @ grow.T
            behind[at - 1] /= behind[at - 1].sum(axis=1, keepdims=True)
        marginal = ahead * behind
        marginal /= marginal.sum(axis=1, keepdims=True)
        held = np.diag([(weight * (label == y) * (np.diff(lines) - 1)).sum() for y in (0, 1)])
        scale = 1 / (weight * np.diff(lines)).sum()
        model.emission += 4 * (scale * x.T @ ((truth - marginal) * weight[of][:, None]) - 1e-4 * model.emission)
        model.transition += scale * (held - pairs) - 1e-3 * model.transition
    return model


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])


def rate_quality(docs: DataFrame, model: LineModel, min_content: float = MIN_CONTENT) -> DataFrame:
    """Quality counts and the verdict for every whole text.

    Words end at ASCII white space. Returns ``doc_id``; ``n_words``; ``word_chars``,
    their code points; ``n_symbols``; ``n_dup_lines``, lines equal to an earlier one;
    ``n_repeat_words``, words in a three-word window that the text holds twice;
    ``base_failed``, for texts that are short or mostly repeated; ``content_share``,
    the share of words in lines that the model marks as content; and ``kept``. A null
    text is like an empty one: all counts are 0 and it is not kept.
    """
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                view = read_lines(rows.column("text"))
                held = np.concatenate(([0], np.cumsum(view.words * model.content(view))))[view.lines]
                share = np.diff(held) / np.maximum(view.counts["n_words"], 1)
                failed = base_failed(view.counts)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *(pa.array(c.astype(np.int64)) for c in view.counts.values()),
                     pa.array(failed), pa.array(share), pa.array(~failed & (share >= min_content))],
                    names=["doc_id", *view.counts, "base_failed", "content_share", "kept"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        rate, "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
              "n_repeat_words bigint, base_failed boolean, content_share double, kept boolean")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on each document."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality").dropDuplicates(["doc_id"])
    known = docs.select("doc_id", "text").where(~is_held_out(F.col("doc_id"))).join(labels, "doc_id")
    return rate_quality(docs, fit_line_model(known))
