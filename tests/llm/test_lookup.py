"""Tables looked up by key against a plain dictionary."""

import random

import numpy as np
import pytest

from taxitrace.llm.lookup import lookup_table


@pytest.mark.parametrize("n", [0, 1, 5000])
def test_finds_the_rows_of_all_known_keys(spark, n):
    rng = random.Random(n)
    keys = rng.sample(range(-10**6, 10**6), n)
    table = {k: (float(i), float(-i)) for i, k in enumerate(keys)}
    rows = spark.createDataFrame([(k, *v) for k, v in table.items()], "key long, a double, b double").repartition(5)
    found = lookup_table(rows).open()
    wanted = [*keys[::3], *keys[:9], *range(-50, 50), -10**7, 10**7]
    assert [tuple(v) for v in found(np.array(wanted, np.int64)).tolist()] == [table.get(k, (0.0, 0.0)) for k in wanted]
    assert found(np.zeros(0, np.int64)).shape == (0, 2)
