"""Repeated strings and suffix arrays against brute force on small texts."""

import random

import numpy as np
import pytest

from taxitrace.llm import repeated_strings
from taxitrace.llm.repeated_strings import remove_repeated_strings
from taxitrace.llm.suffixes import maximal_repeats

SCHEMA = "doc_id long, text string, copy string, place int, spans int"


def frame(spark, texts):
    # The extra columns clash with names that the operator uses inside.
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in texts], SCHEMA).repartition(3)


def brute_maximal_repeats(text, least):
    """Each string that occurs twice or more and gets rarer when a byte is added on either side."""
    places = {}
    for size in range(least, len(text)):
        for i in range(len(text) - size + 1):
            places.setdefault(text[i : i + size], []).append(i)
    return {
        s: at
        for s, at in places.items()
        if len(at) > 1
        and len({text[i - 1] if i else None for i in at}) > 1
        and len({text[i + len(s)] if i + len(s) < len(text) else None for i in at}) > 1
    }


@pytest.mark.parametrize("seed", range(5))
def test_interval_scan_finds_all_maximal_repeats(seed):
    text = "".join(random.Random(seed).choices("ab", k=60))
    order = sorted(range(len(text)), key=lambda i: text[i:])
    common = [next((k for k, (x, y) in enumerate(zip(text[a:], text[b:])) if x != y), min(len(text) - a, len(text) - b)) for a, b in zip(order, order[1:])]
    before = np.array([ord(text[i - 1]) if i else 256 for i in order])
    got = {text[order[first] :][:size]: sorted(order[first : last + 1]) for size, first, last in maximal_repeats(np.array(common), before, 3)}
    assert got == brute_maximal_repeats(text, 3)


def brute(texts, k=50):
    data = [(i, (t or "").encode()) for i, t in texts]
    first = {}
    for i, b in data:
        for j in range(len(b) - k + 1):
            first[b[j : j + k]] = min(i, first.get(b[j : j + k], i))
    out = []
    for i, b in data:
        gone = [False] * len(b)
        for j in range(len(b) - k + 1):
            if first[b[j : j + k]] < i:
                gone[j : j + k] = [True] * k
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out.append((i, len(b), sum(gone), sum(g and not p for g, p in zip(gone, [False, *gone])), kept))
    return sorted(out)


def sample(seed):
    rng = random.Random(seed)

    def prose(n):
        return "".join(rng.choices("aé\x00 日b", k=n))

    shared = [prose(n) for n in (30, 45, 50, 60, 200, 400)]
    texts = [(0, None), (1, ""), (2, "a" * 49), (3, "a" * 50), (4, "a" * 51), (5, "a" * 3000), (6, "ab" * 700), (7, "ba" * 80)]
    for i in range(10, 90):
        texts.append((i, prose(rng.randint(0, 50)) + rng.choice(shared) + prose(rng.randint(0, 3)) + rng.choice(shared)[rng.randint(0, 9) :] + prose(20)))
    texts += [(i, texts[-1][1]) for i in range(100, 130)]
    # One id for several texts, and a repeated row.
    return texts + [(200, shared[5]), (200, shared[5][9:] + "x"), (200, shared[5][9:] + "x"), (200, None), (201, shared[5] + "y")]


@pytest.mark.parametrize("common_least", [repeated_strings.COMMON_LEAST, 1])
def test_removes_what_an_earlier_document_has(spark, monkeypatch, common_least):
    monkeypatch.setattr(repeated_strings, "COMMON_SHARE", 1_000_000)
    monkeypatch.setattr(repeated_strings, "SAMPLED", 2)
    texts = sample(common_least)
    got = [tuple(r)[:4] + (bytes(r.kept),) for r in remove_repeated_strings(frame(spark, texts), common_least=common_least).collect()]
    assert sorted(got) == brute(texts)


def test_small_blocks_change_nothing(monkeypatch):
    text = bytes(random.Random(1).choices(b"abcd", k=5000))
    starts, counts, keys = repeated_strings._pieces(text, 50, np.zeros(0, np.uint64))
    assert (np.cumsum(counts)[:-1] == starts[1:]).all() and counts.sum() == len(text) - 49
    monkeypatch.setattr(repeated_strings, "BLOCK_BYTES", 700)
    again = repeated_strings._pieces(text, 50, np.zeros(0, np.uint64))
    assert (np.repeat(again[2], again[1]) == np.repeat(keys, counts)).all()


def test_rows_without_an_id_come_last(spark):
    text = "some words that are said again and again, in all documents"
    rows = remove_repeated_strings(frame(spark, [(None, text), (None, text), (5, text), (4, "short")])).collect()
    assert sorted((r.doc_id is None, r.n_removed) for r in rows) == [(False, 0), (False, 0), (True, len(text)), (True, len(text))]


def test_empty_table(spark):
    assert remove_repeated_strings(frame(spark, [])).count() == 0
