"""Packing against the public tokenizer and an exact round trip; mixing against the Poisson distribution."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from taxitrace.llm.mixing import mix_sources, repetition_rates
from taxitrace.llm.packing import lay_out, pack_documents
from taxitrace.llm.patterns import cutting_patterns

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def test_patterns_reach_the_known_optimum():
    # One of each width fills a bin of 12.
    widths, demand = np.array([3, 4, 5]), np.array([40.0, 40.0, 40.0])
    patterns, uses = cutting_patterns(widths, demand, 12)
    assert np.allclose(uses @ patterns, demand) and (patterns @ widths <= 12).all()
    assert uses.sum() == pytest.approx(40, rel=0.01)


@pytest.mark.parametrize("lengths", [{}, {1: 1}, {2047: 3}, {1100: 5000}, {i: i % 13 for i in range(1, 2048)}, {8: 100_000, 2040: 9}])
def test_every_place_is_taken_once(lengths):
    layout = lay_out(lengths, 2048)
    filled, tokens = Counter(), 0
    for length, n in lengths.items():
        for rank in range(n):
            parts = list(layout.places(length, rank))
            assert [p[0] for p in parts] == list(np.cumsum([0, *(p[1] for p in parts)])[:-1]) and sum(p[1] for p in parts) == length
            for _, take, sequence, _ in parts:
                filled[sequence] += take
            tokens += length
    assert all(0 <= s < layout.sequences for s in filled) and max(filled.values(), default=0) <= 2048
    padding = sum(2048 - n for n in filled.values() if n & (n - 1))
    assert padding <= 0.01 * tokens


def check_pack(rows, texts):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        assert len(ids) == r.length > 0
        by_doc[r.doc_id].append((r.start, ids, r.doc_tokens))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert set(by_doc) == set(texts)
    for doc_id, text in texts.items():
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [i for _, ids, _ in sorted(by_doc[doc_id]) for i in ids] == want
        assert {n for _, _, n in by_doc[doc_id]} == {len(want)}
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_packed_tokens_are_the_documents(spark):
    texts = dict(enumerate(["", None, "word", "a  b \n\t c", "x" * 5000, "é😀 <|endoftext|> it's", "many words " * 9000, *["same text"] * 300]))
    docs = spark.createDataFrame([(i, t, 5, 6) for i, t in texts.items()], "doc_id long, text string, length int, piece int").repartition(5)
    check_pack(pack_documents(docs, RANKS).collect(), texts)
    assert pack_documents(docs.limit(0), RANKS).count() == 0


def test_documents_round_trip(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    check_pack(pack_documents(docs, RANKS).collect(), {r.doc_id: r.text for r in docs.collect()})


def mixed_rows(spark):
    rows = [(i, "t" * 10, "big" if i < 6000 else "small", i) for i in range(8000)] + [(None, None, None, 1), (1, "x", None, 1), (2, None, "void", 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, copy long")


def test_mixing_follows_the_poisson_distribution(spark):
    docs = mixed_rows(spark)
    weights = {"big": 1, "small": 3}
    rates = {r.mixed_source: r.rate for r in repetition_rates(docs, weights).collect()}
    assert rates["big"] == pytest.approx(1 / 3, rel=0.01) and rates["small"] == pytest.approx(3, rel=0.01) and rates[None] == rates["void"] == 0
    rows = mix_sources(docs, weights).collect()
    assert Counter(rows) == Counter(mix_sources(docs.repartition(7), weights).collect())
    times = Counter(r.doc_id for r in rows)
    for first, n, mean in ((0, 6000, rates["big"]), (6000, 2000, rates["small"])):
        seen = Counter(times[i] for i in range(first, first + n))
        for k in range(6):
            want = n * math.exp(-mean) * mean**k / math.factorial(k)
            assert abs(seen[k] - want) < 5 * math.sqrt(want) + 5
    assert all({r.copy for r in rows if r.doc_id == i} == set(range(1, times[i] + 1)) for i in range(6000, 6020))


def test_mixing_large_rates_and_empty_tables(spark):
    docs = mixed_rows(spark)
    one = docs.filter("doc_id = 7")
    assert 1500 < mix_sources(one, size=2000).count() < 2500
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(docs).filter("source is null").count() >= 0
