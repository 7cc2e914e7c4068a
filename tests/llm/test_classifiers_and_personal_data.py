"""Held-out accuracy of the classifiers; personal data against plain patterns.  All rows are made up for the test."""

import os
import random
import re
import zlib

import numpy as np
import pytest

from taxitrace.llm.personal_data import find_personal_data, luhn, pattern_spans
from taxitrace.llm.quality import quality_scores
from taxitrace.llm.tagger import Tagger
from taxitrace.llm.toxicity import toxicity_scores

PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
]


def test_patterns_find_what_plain_search_finds():
    rng = random.Random(1)
    parts = ["a@b.c", "@", ".", "d@e.f_g@h.i", "x", " ", "-", "+", "1.2.3.4", "256.1.1.1", "4111111111111111", "+1 (555) 555-0100", "é", "7", "0", "\n", "(", ")"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 9)))
        assert pattern_spans(text) == [(k, *m.span()) for k, p, ok in PLAIN for m in re.finditer(p, text) if ok(m[0])], text


def test_tagger_gradient_is_the_slope_of_the_loss():
    rng = np.random.default_rng(0)
    tagger = Tagger(3)
    x, tags = rng.integers(0, 129, (4, 6)), rng.integers(0, 3, (4, 6))

    def loss():
        scores, _ = tagger.scores(x)
        cross, ahead = tagger.weights["cross"], scores[0]
        path = scores[0][np.arange(4), tags[:, 0]]
        for t in range(1, 6):
            ahead = np.log(np.exp(ahead[:, :, None] + cross).sum(1)) + scores[t]
            path = path + cross[tags[:, t - 1], tags[:, t]] + scores[t][np.arange(4), tags[:, t]]
        return (np.log(np.exp(ahead).sum(1)) - path).mean()

    for name, slope in tagger.slopes(x, tags).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        tagger.weights[name][at] += 1e-5
        above = loss()
        tagger.weights[name][at] -= 2e-5
        assert (above - loss()) / 2e-5 == pytest.approx(slope[at], rel=1e-3)
        tagger.weights[name][at] += 1e-5


def test_held_out_accuracy_and_odd_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, " \n"), (-4, "z" * 300_000), (None, "a")], "doc_id long, text string")
    docs = docs.select("doc_id", "text").unionByName(odd)
    truth = {r.doc_id: r for r in labels.collect()}
    for scores, label, folds, fold, least in ((quality_scores, "quality", 5, 0, 0.95), (toxicity_scores, "toxic", 3, 1, 0.9)):
        rows = scores(docs, labels).collect()
        assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold) for r in rows if r.doc_id is not None)
        tested = [r for r in rows if r.held_out and r.doc_id in truth]
        assert np.mean([r.predicted == truth[r.doc_id][label] for r in tested]) >= least
        assert scores(docs.limit(0), labels.limit(0)).count() == 0


def test_personal_data_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, "no data"), (3, "mail a.b@c.de now"), (None, "1.2.3.4")], "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.sure] for r in find_personal_data(docs).collect()}
    assert got == {1: [], 2: [], 3: [("email", 5, 13)], None: [("ip", 0, 7)]}
    assert find_personal_data(docs.limit(0)).count() == 0
