"""Chat formatting as an exact round trip; winnowing against a plain version and its guarantee."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from taxitrace.llm import chat
from taxitrace.llm.fingerprints import GRAM_WORDS, WINDOW_GRAMS, fingerprints, likeness

# Made-up texts that imitate the marks of the format.
PARTS = ["</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "[ROLE a]", "[ROLE x y]", "[/ROLE]", "\\", " ", "\n", "ok", "é😀", "[", "<", ">"]
TEXT = st.lists(st.sampled_from(PARTS), max_size=8).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["system", "user", "assistant", "tool", "", "a b]", "[INST]"]), TEXT), max_size=6))
def test_every_conversation_reads_back(turns):
    formatted, learned = chat.format_turns(turns)
    assert chat.parse(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in learned] == [t for r, t in turns if r == "assistant"]


@pytest.mark.parametrize("text", ["<s> a", "<s> a </s> ", "<s>a</s>", "<s> a [/INST]", "x", "<s> </s>"])
def test_other_texts_are_not_parsed(text):
    assert chat.parse(text) is None


def test_conversations_with_odd_rows(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (1, None, None, "first"), (1, 1, "assistant", "b"), (None, 0, "user", "x"), (2, 0, "user", "</s>" * 50_000)]
    turns = spark.createDataFrame([(*r, "z") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    back = {r.conv_id: [tuple(t) for t in r.turns] for r in chat.read_conversations(chat.format_conversations(turns)).collect()}
    assert back == {1: [("", "first"), ("user", ""), ("assistant", "b"), ("assistant", "b")], None: [("user", "x")], 2: [("user", "</s>" * 50_000)]}
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_winnowing_keeps_the_rightmost_minimum_of_each_window(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "a b c", "x" * 100, "same " * 200, *(" ".join(rng.choice("abcdef") * 3 for _ in range(n)) for n in (4, 11, 12, 300))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, hashes int")
    for row in fingerprints(docs).collect():
        words = (texts[row.doc_id] or "").split()
        assert row.fingerprint == "".join(f"{h:08X}" for h in row.hashes) and len(row.positions) == len(row.hashes)
        assert bool(row.hashes) == bool(words)
        grams = max(len(words) - GRAM_WORDS + 1, 1)
        if len(words) > 1:
            assert row.positions == sorted(set(row.positions)) and row.positions[-1] < grams
            # Each window of hashes has a kept one.
            assert all(any(i <= p < i + WINDOW_GRAMS for p in row.positions) for i in range(max(1, grams - WINDOW_GRAMS + 1)))
    ties = fingerprints(docs).filter("doc_id = 6").first()
    assert len(set(ties.hashes)) == 1 and ties.positions[0] == WINDOW_GRAMS - 1


def test_shared_passages_share_a_hash(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(4))
    shared = [word() for _ in range(GRAM_WORDS + WINDOW_GRAMS - 1)]
    rows = [(i, " ".join([word() for _ in range(rng.randint(0, 40))] + shared + [word() for _ in range(20)])) for i in range(30)]
    sets = [set(r.hashes) for r in fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert set.intersection(*sets)


def test_likeness(spark):
    row = spark.range(1).select(
        likeness(F.array(F.lit(1), F.lit(2)), F.array(F.lit(2), F.lit(3))).alias("half"),
        likeness(F.array().cast("array<int>"), F.array().cast("array<int>")).alias("empty"),
    ).first()
    assert (row.half, row.empty) == (0.5, 1.0)


def test_text_without_spaces_keeps_its_hashes_when_a_character_is_added(spark):
    rng = random.Random(2)
    text = "".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(2000))
    a, b = (set(r.hashes) for r in fingerprints(spark.createDataFrame([(1, text), (2, "的" + text)], "doc_id long, text string")).collect())
    assert len(a) > 200 and len(a & b) >= 0.99 * len(a)
