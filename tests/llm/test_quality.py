"""Neighbour sums against a plain count, and what the quality classifier tells apart."""

import random

import numpy as np
import pytest

from taxitrace.llm import quality
from taxitrace.llm.text import phrase_hashes

DOCS = "doc_id long, text string, score double, label int"
LABELS = "doc_id long, quality int, toxic int"


def vector(word):
    place, sign = quality.index_places(phrase_hashes([word.encode()], 1))
    return np.bincount(place[0], sign[0], quality.DIMENSIONS)


@pytest.mark.parametrize("block", [1, 3, quality.BLOCK_WORDS])
def test_every_word_has_the_sum_of_its_neighbours(spark, monkeypatch, block):
    monkeypatch.setattr(quality, "BLOCK_WORDS", block)
    texts = ["the taxi waits at the rank", "a taxi", "alone", None, "", " the\trank\nis  full of rare words "]
    want = {}
    for words in ((t or "").split() for t in texts):
        for a, b in zip(words, words[1:]):
            want[a] = want.get(a, 0) + vector(b)
            want[b] = want.get(b, 0) + vector(a)
    table = quality.neighbour_table(spark.createDataFrame([(i, t, 0.0, 0) for i, t in enumerate(texts)], DOCS).repartition(3))
    rows = {w: quality.table_rows(phrase_hashes([w.encode()], 1))[0] for w in want}
    assert len(set(rows.values())) == len(rows) and np.count_nonzero(table.any(1)) == len(rows)
    for word, row in rows.items():
        assert np.allclose(table[row], want[word] / np.linalg.norm(want[word]), atol=1e-3)


def test_blocks_do_not_change_what_a_text_looks_like(monkeypatch):
    rng = np.random.default_rng(1)
    table = rng.normal(size=(1 << quality.ROW_BITS, quality.DIMENSIONS)).astype(np.float16)
    texts = [b"", b"one", b"one two", b" ".join(b"%d" % i for i in rng.integers(0, 50, 300))]
    whole = [quality.described(t, table) for t in texts]
    monkeypatch.setattr(quality, "BLOCK_WORDS", 7)
    assert np.allclose([quality.described(t, table) for t in texts], whole, atol=1e-3)


def prose(rng):
    """Made-up sentences for the test."""
    who, what = ["the driver", "a passenger", "our neighbour", "the old clerk"], ["waits for", "looks at", "walks past", "writes about"]
    where = ["the red house", "a quiet street", "the long river", "an empty station"]
    return " and ".join(f"{rng.choice(who)} {rng.choice(what)} {rng.choice(where)}" for _ in range(rng.randint(5, 15)))


def test_tells_prose_from_its_own_words_in_any_order(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(1200):
        text = prose(rng)
        if i % 2:
            words = text.split()
            rng.shuffle(words)
            text = " ".join(words)
        rows.append((i, text, 0.0, 0))
        labels.append((i, 1 - i % 2, 0))
    scores = quality.quality_scores(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)).filter("held_out").collect()
    right = [r.predicted == 1 - r.doc_id % 2 for r in scores]
    assert len(right) > 150 and np.mean(right) > 0.95


def test_keeps_rows_with_missing_and_repeated_ids(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng) if i % 2 else "&&& ||| ### 00 " * 9, 0.5, 7) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(400)], LABELS)
    more = [(None, prose(rng), 0.1, 1), (None, prose(rng), 0.2, 2), (1, prose(rng), 0.3, 3), (1, "&&& ||| ### 00 " * 9, 0.4, 4)]
    docs = spark.createDataFrame(rows + more, DOCS)
    got = quality.keep_good(docs, labels)
    assert got.columns == docs.columns
    assert {tuple(r) for r in got.collect()} == {r for r in rows + more if "&" not in r[1]}


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    assert quality.quality_scores(docs, labels).count() == quality.keep_good(docs, labels).count() == 0
