"""Near duplicates and components against brute force on small rows."""

import os
import random
import re

import pytest

from taxitrace.llm import near_dedup
from taxitrace.llm.components import components
from taxitrace.llm.near_dedup import drop_near_duplicates, near_duplicates


def reach(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def brute(texts):
    sets = {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[j : j + 4]) for j in range(len(w) - 3)} if len(w) >= 4 else {tuple(w)} if w else set()
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    return {(i, len(sets[i]), c, i == c) for i, c in reach(ids, links).items()}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 130)] + [(200, 199), (7, 7)]
    got = {tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = reach({x for link in links for x in link}, links)
    assert got == set(want.items())


@pytest.mark.parametrize("block_members", [4096, 5])
def test_small_rows_match_brute_force(spark, monkeypatch, block_members):
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", block_members)
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdE") for _ in range(5))
    texts = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE"), (5, "a b c"), (6, "A\tb c"), (7, "É b"), (8, "é b"), (9, "z " * 30_000)]
    at = 10
    for n in (8, 30, 200, 900):
        base = [word() for _ in range(n)]
        for _ in range(40):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, n // 40))):
                copy[rng.randrange(n)] = word()
            texts.append((at, rng.choice([" ", "\n"]).join(copy)))
            at += 1
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, key string, component int").repartition(4)
    want = brute(texts)
    assert {tuple(r) for r in near_duplicates(frame, 4).collect()} == want
    assert sorted(r.doc_id for r in drop_near_duplicates(frame, 4).collect()) == sorted(i for i, _, _, kept in want if kept)
    assert near_duplicates(frame.limit(0), 4).count() == 0


def test_comparisons_grow_with_a_group_not_with_its_square(spark, monkeypatch):
    """Edited copies of two made-up texts, most of them a little too different from each other to be linked."""
    compared = []
    links = near_dedup._links

    def counted(pairs, sets):
        compared.append(pairs.count())
        return links(pairs, sets)

    monkeypatch.setattr(near_dedup, "_links", counted)
    rng = random.Random(4)
    base = [f"w{i}" for i in range(150)]
    second = [f"v{i}" if i % 30 == 0 else w for i, w in enumerate(base)]
    texts = []
    for at in range(400):
        copy = list(second if at % 4 == 0 else base)
        for _ in range(rng.randint(2, 7)):
            copy[rng.randrange(150)] = f"x{rng.randrange(10**9)}"
        texts.append((at, " ".join(copy)))
    frame = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    assert {tuple(r) for r in near_duplicates(frame, 4).collect()} == brute(texts)
    # Each text meets the first ones of its keys, and few others; there are 79,800 pairs.
    assert sum(compared) < 20 * len(texts)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_documents_match_brute_force(spark, name):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], name, "documents.parquet"))
    assert {tuple(r) for r in near_duplicates(docs, 4).collect()} == brute([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def test_five_words_by_default_and_four_on_request(spark):
    words = [f"w{i}" for i in range(47)]
    # One word in the middle differs: similarity 40 / 48 on four words, 38 / 48 on five.
    frame = spark.createDataFrame([(1, " ".join(words)), (2, " ".join([*words[:20], "x", *words[21:]]))], "doc_id long, text string")
    assert drop_near_duplicates(frame).count() == 2
    assert drop_near_duplicates(frame, 4).count() == 1
