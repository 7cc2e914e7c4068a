"""What the character tagger decodes and finds.  Disguised addresses and numbers are made up for the test."""

import itertools
import os
import random

import numpy as np
from pyspark.sql import functions as F

from taxitrace.llm.personal_data import WINDOW, disguised, find_personal_data, pattern_spans, tagged_spans, train_tagger
from taxitrace.llm.tagger import Tagger


def test_decoding_gives_the_best_of_all_sequences():
    rng = np.random.default_rng(2)
    for lead in (0, 2, 4):  # with a larger lead, more windows have no tag at all
        tagger = Tagger(3)
        tagger.weights["cross"] = rng.normal(0, 1, (3, 3))
        tagger.weights["bias"][0] = lead
        x = rng.integers(0, 129, (40, 5))
        scores, _ = tagger.scores(x)
        for window, got in enumerate(tagger.decode(x)):
            value = lambda tags: sum(scores[t, window, tag] for t, tag in enumerate(tags)) + sum(tagger.weights["cross"][p] for p in itertools.pairwise(tags))
            assert value(tuple(got)) >= max(map(value, itertools.product(range(3), repeat=5))) - 1e-4


def test_disguised_data_of_unseen_documents_is_found(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet")).select("doc_id", "text")
    tagger = train_tagger(docs.filter("doc_id % 2 = 0"))
    rng, texts, places = random.Random(5), [], []
    for row in docs.filter((F.col("doc_id") % 2 == 1) & F.col("text").rlike("[0-9@]")).orderBy("doc_id").collect():
        for kind, a, b in pattern_spans(row.text)[:1]:
            hidden = disguised(kind, row.text[a:b], rng)
            if not pattern_spans(hidden):
                texts.append(row.text[max(0, a - 300) : a] + hidden + row.text[b : b + 300])
                places.append((min(a, 300), min(a, 300) + len(hidden)))
    found = tagged_spans(tagger, texts)
    hit = [any(min(b, end) - max(a, start) >= 0.5 * (end - start) for _, a, b in spans) for spans, (start, end) in zip(found, places)]
    assert len(hit) > 100 and np.mean(hit) >= 0.8
    plain = [r.text for r in docs.filter(~F.col("text").rlike("[0-9@]")).orderBy("doc_id").limit(500).collect()]
    assert np.mean([bool(spans) for spans in tagged_spans(tagger, plain)]) <= 0.05


def test_a_very_long_text_is_tagged_to_its_end(spark):
    far = "word " * 40_000
    docs = spark.createDataFrame([(1, f"{far}a.b@c.de"), (2, far), (2, far)], "doc_id long, text string")
    rows = find_personal_data(docs).collect()
    assert sorted((r.doc_id, [tuple(s) for s in r.sure]) for r in rows) == [(1, [("email", 200_000, 200_008)]), (2, []), (2, [])]

    class Everywhere:
        def decode(self, x):
            return np.ones(x.shape, np.uint8)

    texts = ["", "x" * (WINDOW - 1), "x" * WINDOW, "x" * (3 * WINDOW + 1)]
    assert tagged_spans(Everywhere(), texts) == [[], *([("email", 0, len(t))] for t in texts[1:])]
