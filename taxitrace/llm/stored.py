"""Intermediate tables kept as Parquet in the cluster's shared checkpoint folder.

Used where several later steps read one result, or where a plan would
otherwise grow with every iteration.  The files survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from taxitrace.sources.workspace import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once, written under a new folder and read back."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
