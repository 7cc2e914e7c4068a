"""Documents that share an id or have none: no operator loses, repeats or mixes them up."""

import pytest

from taxitrace.llm.exact_dedup import drop_exact_duplicates
from taxitrace.llm.near_dedup import drop_near_duplicates
from taxitrace.llm.passages import remove_repeated_passages

SCHEMA = "doc_id int, text string, copy string"
LONG = " ".join(f"word{i}" for i in range(80))
OTHER = " ".join(f"term{i}" for i in range(60))


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


@pytest.fixture
def docs(spark):
    texts = [(1, LONG), (1, OTHER), (2, LONG), (2, LONG), (None, OTHER), (None, "only here"), (None, "only here"), (None, None), (3, None)]
    return spark.createDataFrame([(i, t, "x") for i, t in texts], SCHEMA).repartition(3)


def test_exact_duplicates_keep_one_row_of_each_text(docs):
    got = drop_exact_duplicates(docs)
    assert got.schema == docs.schema
    assert rows(got) == rows_of((1, LONG), (1, OTHER), (3, None), (None, "only here"))


def test_near_duplicates_keep_one_row_of_each_group(docs):
    got = drop_near_duplicates(docs)
    assert got.schema == docs.schema
    # Texts without words are alike to nothing.
    assert rows(got) == rows_of((1, LONG), (1, OTHER), (3, None), (None, "only here"), (None, None))


def rows_of(*texts):
    return sorted(((i, t, "x") for i, t in texts), key=str)


def test_passages_stay_in_the_first_row_that_has_them(docs):
    got = remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed")
    assert rows(got) == sorted([(1, 80, 0), (1, 60, 0), (2, 80, 80), (2, 80, 80), (None, 60, 60), (None, 2, 0), (None, 2, 0), (None, 0, 0), (3, 0, 0)], key=str)
