"""Exact duplicates and repeated passages against brute force on small rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from taxitrace.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, golomb_decode, golomb_encode
from taxitrace.llm.passages import COVER, PERIOD, remove_repeated_passages
from taxitrace.llm.text import phrase_hashes

SCHEMA = "doc_id long, text string, print string, words int"
SPACE = re.compile(r"[ \t-\r]+")


def frame(spark, texts):
    # The extra columns clash with names that the operators use inside.
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA).repartition(3)


@pytest.mark.parametrize("n", [1, 2, 1000])
def test_golomb_round_trip(n):
    values = np.unique(np.random.default_rng(n).integers(0, 2**64, n, dtype=np.uint64))
    assert (golomb_decode(len(values), *golomb_encode(values)) == values).all()


def test_exact_duplicates_match_grouping_by_text(spark):
    texts = [(i, t) for i, t in enumerate(["a b", "a  b", "a\t\nb", None, "", " ", "  ", " ", "a b ", "A b", "x" * 200_000, "x" * 200_000])]
    texts += [(i, "many copies") for i in range(100, 400)]
    groups = {}
    for i, t in texts:
        groups.setdefault(SPACE.sub(" ", t or ""), []).append(i)
    want = {(i, min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_duplicates(frame(spark, texts)).collect()} == want
    assert sorted(r.doc_id for r in drop_exact_duplicates(frame(spark, texts)).collect()) == sorted(map(min, groups.values()))


def test_empty_tables(spark):
    assert exact_duplicates(frame(spark, [])).count() == 0
    assert remove_repeated_passages(frame(spark, [])).count() == 0


def test_cover_reaches_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_phrase_hashes_do_not_depend_on_position():
    words = [str(i % 7).encode() for i in range(200_000)]
    h = phrase_hashes(words, 4)
    assert len(h) == len(words) - 3 and len(set(h.tolist())) == 7
    assert (h[:7] == h[70_000:70_007]).all()


def brute_passages(texts, k=50):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts}
    seen, out = {}, {}
    for i in sorted(words):
        w, gone = words[i], set()
        for j in range(len(w) - k + 1):
            if seen.setdefault(tuple(w[j : j + k]), i) < i:
                gone.update(range(j, j + k))
        out[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    return out


def test_passages_match_brute_force(spark):
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefgh") * rng.randint(1, 9)
    passages = [[word() for _ in range(n)] for n in (49, 50, 51, 80, 300)]
    texts = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "same " * 500), (5, "same " * 60), (6, "same " * 49)]
    for i in range(10, 90):
        parts = [[word() for _ in range(rng.randint(0, 60))] for _ in range(3)]
        text = parts[0] + rng.choice(passages) + parts[1] + rng.choice(passages)[rng.randint(0, 30) :] + parts[2]
        texts.append((i, rng.choice([" ", "\n", "\t "]).join(text)))
    texts += [(i, texts[-1][1]) for i in range(100, 140)]
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(frame(spark, texts)).collect()}
    assert got == brute_passages(texts)
