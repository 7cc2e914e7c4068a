"""What counts as evidence of a toxic text.  All texts, and the insults in them, are made up for the test."""

import random
import zlib

from taxitrace.llm.toxicity import toxicity_scores

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def learnt(spark, ordinary, toxic, new):
    """Scores of the texts ``new``, which aren't labelled, by their place."""
    ids = [i for i in range(3 * (len(ordinary) + len(toxic)) + 99) if zlib.crc32(str(i).encode()) % 3 != 1]
    known = list(zip(ids, ordinary + toxic))
    docs = spark.createDataFrame(known + [(-1 - i, t) for i, t in enumerate(new)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(n >= len(ordinary))) for n, (i, _) in enumerate(known)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity_scores(docs, labels).collect()}
    return [scores[-1 - i] for i in range(len(new))]


def test_ordinary_expressions_never_push_out_toxic_ones(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices(LETTERS, k=12)) for _ in range(9500)]
    often, rarely = " ".join(words[:8000]), " ".join(words[8000:])
    ordinary = [often] * 35 + [f"{often} grumblewort"] * 25
    insult, neutral = learnt(spark, ordinary, [f"{rarely} grumblewort"] * 60, ["grumblewort", "morning"])
    assert insult > neutral


def test_rare_and_short_insults_count(spark):
    ordinary = [f"we saw {w} by the river and went home" for w in ("ducks", "boats", "swans", "reeds")] * 10
    toxic = ["you utter grumblewort"] * 3 + ["you are a zug"] * 12
    rare, short, neutral = learnt(spark, ordinary, toxic, ["grumblewort", "zug", "morning"])
    assert rare > neutral and short > neutral
