"""The filter audit against running the filters in every order on small rows."""

import random
from itertools import permutations

from taxitrace.llm.filter_audit import filter_audit, path_counts

DOCS = "doc_id long, text string, source string, state int, fails string"
LABELS = "doc_id long, quality int, toxic int, part string"


def fails(rows):
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    out = []
    for i, text, source in rows:
        text = text or ""
        words = text.split()
        out.append(
            {
                "A": len(words) < 200,
                "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
                "D": any(c in "#$%&*|" for c in text),
                "E": first[text] < i,
            }
        )
    return out


def brute(rows, labels):
    marks = {i: (q, t) for i, q, t in labels}
    failed = fails(rows)
    table, total = {}, {}
    for part in {s or "" for _, _, s in rows}:
        mine = [(i, f) for (i, _, s), f in zip(rows, failed) if (s or "") == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if f[name]]
                left = [(i, f) for i, f in left if not f[name]]
                total[part, name] = total.get((part, name), 0) + len(gone)
                table[part, "".join(order), step] = (
                    len(left),
                    len(gone),
                    sum(f[name] for _, f in mine) - len(gone),
                    sum(f[name] and sum(f.values()) == 1 for _, f in mine),
                    sum(marks.get(i, (0, 0))[0] == 1 for i, _ in gone),
                    sum(marks.get(i, (0, 0))[1] == 1 for i, _ in gone),
                )
    return {k + v + (total[k[0], k[1][k[2] - 1]],) for k, v in table.items()}


def test_audit_matches_running_every_order(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "A" * 10, "é" * 49 + "A", "é" * 50 + "A", "word " * 200, "x y " * 250]
    for n in (99, 100, 199, 200, 201, 400):
        words = [f"w{i}" for i in range(n)]
        texts += [" ".join(words), "\x0b".join(words + words), " ".join(words + words[1:]), " ".join(words) + " |", " ".join(words) + " LOUD WORDS" * 9]
    rows = [(i, rng.choice(texts), rng.choice(["web", "web", "books", None, ""])) for i in range(300)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 400, 2)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], DOCS).repartition(3)
    marked = spark.createDataFrame([(*r, "x") for r in labels], LABELS)
    got = filter_audit(docs, marked)
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    got = [tuple(r) for r in got.collect()]
    assert len(got) == 3 * 600 and set(got) == brute(rows, labels)


def test_every_order_is_counted_once():
    to, onward = path_counts(4)
    assert to[-1] == onward[0] == 24 and all(a * b == 24 / [1, 4, 6, 4, 1][s.bit_count()] for s, (a, b) in enumerate(zip(to, onward)))


def test_repeated_and_missing_ids_and_repeated_labels(spark):
    rows = [(None, "#", "a", 0, ""), (2, "#", "a", 0, ""), (1, "#", "a", 0, ""), (1, "#", "a", 0, ""), (3, None, None, 0, "")]
    marked = spark.createDataFrame([(2, 1, 0, ""), (2, None, 1, ""), (None, 1, 1, "")], LABELS)
    got = {(r.part, r.step): r for r in filter_audit(spark.createDataFrame(rows, DOCS), marked).collect() if r.filter_order == "EABCD"}
    assert (got["a", 1].removed, got["a", 1].good_lost, got["a", 1].toxic_lost, got["a", 2].removed) == (3, 1, 1, 1)
    assert got["", 2].removed == 1


def test_empty_tables(spark):
    assert filter_audit(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0
