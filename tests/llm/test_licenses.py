import math
import random

from llm.licenses import SINGLE, band_keys, band_masks, find_licenses


def shingles(words):
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)}


def test_changed_wordings_against_a_search_of_all(spark):
    """Made-up wordings of 5 to 300 words, with more and more words changed."""
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)]
    lengths = [5, 9, 14, 20, 60, 300]
    wordings = [(f"license {i}", draw.choices(vocabulary, k=lengths[i % len(lengths)])) for i in range(60)]
    texts = []
    for _, words in wordings:
        for every in (1000, 40, 17, 12):
            changed = [w if i % every != every // 2 else "changed" for i, w in enumerate(words)]
            texts.append(draw.choices(vocabulary, k=30) + changed + draw.choices(vocabulary, k=30))
    expected = set()
    for i, words in enumerate(texts):
        held = shingles(words)
        expected |= {(i, name) for name, w in wordings if len(held & shingles(w)) >= math.ceil(0.8 * len(shingles(w)))}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    found = {(r.doc_id, r.license) for r in find_licenses(docs, [(n, " ".join(w), []) for n, w in wordings]).collect()}
    assert found <= expected
    assert len(expected) > 150 and len(found) >= 0.98 * len(expected)


def test_bands():
    masks = band_masks(0.8)
    assert (1 - 0.8 / 1.2) ** len(masks) <= 0.001
    keys = band_keys({0: list(range(100, 103)), 1: list(range(1000, 2000))}, masks, 0.8)
    # Each window of a long wording that a text may share has its smallest shingle among the keys of the band.
    assert {k[0] for k in keys if k[2] == 1} == set(range(len(masks)))
    assert [k[0] for k in keys if k[2] == 0] == [SINGLE]
