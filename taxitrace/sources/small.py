"""Broadcast only what is proven small.

A broadcast hint on a table whose size grows with the data is how a job that
works on a sample dies on the full data.  ``broadcast_if_small`` counts at
most ``max_rows + 1`` rows of the candidate side (a bounded, cheap job) and
only then hints a broadcast; a larger side is left to the planner and AQE,
which measure it again at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Code lookups and their change logs hold a handful of rows; this bound
# keeps a broadcast copy per executor well under a megabyte.
LOOKUP_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = LOOKUP_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
