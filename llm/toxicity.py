"""Toxic documents by fuzzy matches of a learned lexicon, read in their context."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.samples import is_held_out, labelled_sample
from llm.tables import documents
from llm.text import LOWER, hash_spans, shingles, slices, split_spans, text_buffer

THRESHOLD = 0.3
# Words on each side of a match that tell a quotation from abuse.
CONTEXT_WORDS = 6
# Words that report what somebody else said.
REPORTING = {"said", "says", "called", "calls", "wrote", "quote", "quoted", "quotes", "word", "term", "slur", "insult"}

# Ends a term that stands for every word that begins with it.
STEM = "*"

_QUOTES = '"“”„«»'
_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# Texts that a term's exact matches count for when a misspelling of it is judged.
MISSPELLED_TEXTS = 8
# Lengths at which the beginnings of words are tried as stems.
STEM_LETTERS = (5, 7)
# Distinct words that one worker remembers.
_REMEMBERED = 3_000_000


def allowed_edits(term: str) -> int:
    """Misspellings accepted for a term: short ones would match too many other words."""
    return 0 if len(term) < 5 or term.endswith(STEM) else 1 if len(term) < 9 else 2


class FuzzyLexicon:
    """All words within the allowed edits of any term.

    A state is the set of lexicon trie nodes that the word read so far can stand
    at, each with the edits spent: the intersection of the trie with the terms'
    Levenshtein automata. States are built when a word first reaches them and
    remembered, so most words cost a few dictionary look-ups until no node is left.
    """

    def __init__(self, terms: list[str]):
        self.terms = terms
        self.children: list[dict[str, int]] = [{}]
        self.term_at: dict[int, int] = {}
        self.budget = [0]
        for i, term in enumerate(terms):
            node, edits = 0, allowed_edits(term)
            self.budget[0] = max(self.budget[0], edits)
            for c in term.removesuffix(STEM):
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.budget.append(0)
                node = self.children[node][c]
                self.budget[node] = max(self.budget[node], edits)
            self.term_at[node] = i
        self._ids: dict[tuple, int] = {}
        self._states: list[tuple] = []
        self._next: list[dict[str, int]] = []
        self._stems: list[int | None] = []
        self._start = self._state({0: 0})

    def _state(self, reached: dict[int, int]) -> int:
        """Number of the state ``reached``, after adding the nodes that skipped letters lead to."""
        open_nodes = list(reached)
        while open_nodes:
            node = open_nodes.pop()
            for child in self.children[node].values():
                edits = reached[node] + 1
                if edits <= self.budget[child] and edits < reached.get(child, 99):
                    reached[child] = edits
                    open_nodes.append(child)
        key = tuple(sorted(reached.items()))
        if key not in self._ids:
            self._ids[key] = len(self._states)
            self._states.append(key)
            self._next.append({})
            self._stems.append(next((self.term_at[n] for n, edits in key if not edits and n in self.term_at
                                     and self.terms[self.term_at[n]].endswith(STEM)), None))
        return self._ids[key]

    def _step(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self.budget[node] and edits < reached.get(node, 99):
                reached[node] = edits

        for node, edits in self._states[state]:
            reach(node, edits + 1)
            for c, child in self.children[node].items():
                reach(child, edits + (c != letter))
        self._next[state][letter] = found = self._state(reached) if reached else -1
        return found

    def match(self, word: str) -> tuple[int, int] | None:
        """The closest term and its edits, or None. A stem that the word begins with comes first."""
        state = self._start
        for c in word:
            following = self._next[state].get(c)
            state = self._step(state, c) if following is None else following
            if state < 0:
                return None
            if self._stems[state] is not None:
                return self._stems[state], 0
        found = [(edits, self.term_at[node]) for node, edits in self._states[state]
                 if node in self.term_at and edits <= allowed_edits(self.terms[self.term_at[node]])]
        return min(found)[::-1] if found else None


class Matcher:
    """Finds lexicon terms in batches of texts; each distinct word is matched once."""

    def __init__(self, terms: list[str]):
        self.lexicon = FuzzyLexicon(terms)
        self._clear()

    def _clear(self) -> None:
        self.keys, self.codes = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def find(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, bool]]:
        """Text number, term, edits (0 to 2) and whether the term is reported speech."""
        starts, ends, words = split_spans(data, offsets, _BREAKS)
        if not len(starts):
            return
        codes, keys = pd.factorize(hash_spans(LOWER[data], starts, ends))
        if len(self.keys) > _REMEMBERED:
            self._clear()
        at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        new = np.flatnonzero(self.keys[at] != keys) if len(self.keys) else np.arange(len(keys))
        raw = data.tobytes()
        if len(new):
            example = np.zeros(len(keys), np.int64)
            example[codes[::-1]] = np.arange(len(codes))[::-1]
            found = []
            for a, b in zip(starts[example[new]].tolist(), ends[example[new]].tolist()):
                hit = self.lexicon.match(raw[a:b].decode(errors="replace").lower().strip("“”„«»‘’…"))
                found.append(-1 if hit is None else 4 * hit[0] + hit[1])
            keys_all = np.concatenate((self.keys, keys[new]))
            order = np.argsort(keys_all)
            self.keys, self.codes = keys_all[order], np.concatenate((self.codes, np.array(found, np.int64)))[order]
        value = self.codes[np.searchsorted(self.keys, keys)][codes]
        for i in np.flatnonzero(value >= 0).tolist():
            doc = int(np.searchsorted(words, i, "right")) - 1
            low, high = max(words[doc], i - CONTEXT_WORDS), min(words[doc + 1], i + CONTEXT_WORDS + 1) - 1
            before = raw[starts[low]:starts[i]].decode(errors="replace")
            after = raw[ends[i]:min(offsets[doc + 1], ends[high] + 3)].decode(errors="replace")
            quoted = any(q in before for q in _QUOTES) and any(q in after for q in _QUOTES)
            reported = quoted or bool(REPORTING & set(re.findall(r"\w+", (before + " " + after).lower())))
            yield doc, int(value[i]) // 4, int(value[i]) % 4, reported


@dataclass
class ToxicityModel:
    """Lexicon terms, the evidence of a match by term and edits, and the weights of a text's evidence."""

    terms: list[str]
    evidence: np.ndarray
    weights: np.ndarray

    def features(self, matcher: Matcher, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text: a constant, the strongest abuse, more abuse, and the strongest reported term."""
        out = np.zeros((len(offsets) - 1, 4))
        out[:, 0] = 1
        for doc, term, edits, reported in matcher.find(data, offsets):
            strength = self.evidence[term, edits]
            if reported:
                out[doc, 3] = max(out[doc, 3], strength)
            else:
                out[doc, 2] += max(0.0, min(strength, out[doc, 1]))
                out[doc, 1] = max(out[doc, 1], strength)
        out[:, 2] = np.log1p(out[:, 2])
        return out

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-features @ self.weights))


def _log_odds(toxic, clean, n_toxic: int, n_clean: int):
    return np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))


def _surprise(toxic: int, clean: int, share: float) -> float:
    """Log-likelihood ratio of a word's counts against words that ignore the label.

    So many words are tried that a few would otherwise pass by chance."""
    n = toxic + clean
    return 2 * (toxic * np.log(toxic / (n * share)) + (clean * np.log(clean / (n * (1 - share))) if clean else 0))


def _words_and_stems(text: str) -> set[str]:
    words = set(re.findall(r"[^\W\d_]{3,}", text.lower()))
    return words | {w[:k] + STEM for w in words for k in STEM_LETTERS if len(w) > k}


def fit_toxicity_model(docs: DataFrame, per_label: int = 2500, max_bytes: int = 10_000,
                       max_terms: int = 1000) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (0 or 1) of at most ``per_label`` rows a label.

    Terms are the words, and beginnings of words, that occur in many more toxic than clean sample texts.
    Near copies count once. With a label missing, every text scores 0.
    """
    sample = labelled_sample(docs, "toxic", per_label, max_bytes)
    if set(sample["label"]) < {0, 1}:
        return ToxicityModel([], np.zeros((0, 3)), np.array([-50.0, 0, 0, 0]))
    data, offsets = text_buffer(pa.array(sample["text"], pa.string()))
    starts, ends, words = split_spans(LOWER[data], offsets)
    grams, at = shingles(hash_spans(LOWER[data], starts, ends), words, 3)
    lowest = [grams[a:b].min() if b > a else i for i, (a, b) in enumerate(zip(at[:-1], at[1:]))]
    sample = sample[~pd.Series(lowest, dtype=object).duplicated()].reset_index(drop=True)
    label = sample["label"].to_numpy(int)
    n_toxic, n_clean = int(label.sum()), int((1 - label).sum())
    toxic = Counter(w for text in sample["text"][label == 1] for w in _words_and_stems(text))
    toxic = {w: n for w, n in toxic.items() if n >= 5}
    clean = Counter(w for text in sample["text"][label == 0] for w in _words_and_stems(text) if w in toxic)
    rated = sorted(((_log_odds(n, clean[w], n_toxic, n_clean), w) for w, n in toxic.items()), reverse=True)
    known = [w for odds, w in rated if odds > 2.5 and _surprise(toxic[w], clean[w], n_toxic / len(label)) > 35]
    words = {w: toxic[w] for w in known if not w.endswith(STEM)}
    # A stem must say more than the one word it was cut from.
    terms = [w for w in known if w in words or toxic[w] > 1.5 * max(
        (n for word, n in words.items() if word.startswith(w.removesuffix(STEM))), default=0)][:max_terms]
    data, offsets = text_buffer(pa.array(sample["text"], pa.string()))
    matcher = Matcher(terms)
    texts = np.zeros((2, len(terms), 3))
    for doc, term, edits in {hit[:3] for hit in matcher.find(data, offsets)}:
        texts[label[doc], term, edits] += 1
    # A misspelling starts with the reputation of its term, worth a few texts.
    exact = texts[:, :, :1]
    texts[:, :, 1:] += MISSPELLED_TEXTS * exact / np.maximum(1, exact.sum(axis=0))
    model = ToxicityModel(terms, np.maximum(0, _log_odds(texts[1], texts[0], n_toxic, n_clean)), np.zeros(4))
    x = model.features(matcher, data, offsets)
    for _ in range(30):  # Newton steps of a logistic regression with a weak prior
        p = model.score(x)
        slope = x.T @ (p - label) + 0.1 * model.weights
        model.weights = model.weights - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(4), slope)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; a null text scores like an empty one."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(model.terms)
        for batch in batches:
            for rows in slices(batch, "text"):
                found = model.features(matcher, *text_buffer(rows.column("text")))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(model.score(found))],
                                                 names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        score, "doc_id bigint, score double")


def labelled_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """A model fitted on the labelled documents that are not held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    texts = documents(spark, data_dir).select("doc_id", "text").where(~is_held_out(F.col("doc_id")))
    return fit_toxicity_model(texts.join(labels, "doc_id"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(model.terms)
        for batch in batches:
            for rows in slices(batch, "text"):
                yield rows.filter(pa.array(model.score(model.features(matcher, *text_buffer(rows.column("text")))) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of each document, from a model that saw labels of three quarters of them."""
    scored = score_toxicity(documents(spark, data_dir), labelled_model(spark, data_dir))
    return (scored.withColumn("held_out", is_held_out(F.col("doc_id")))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
