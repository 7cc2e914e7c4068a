"""Tables of any length that tasks look up by key.

Tasks write the rows, in order of their keys, to files in the cluster's shared
folder, a range of keys each.  Workers map those files into memory instead of
loading them, so a table may be larger than a worker's memory.  (A folder that
can't be mapped, such as one in HDFS, is read instead.)  The driver only learns
the files' names and first keys.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxitrace.sources.workspace import new_run_dir


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    found, path = fs.FileSystem.from_uri(folder)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(found, fs.LocalFileSystem) else found), path


@dataclass(frozen=True)
class Lookup:
    """Rows of ``width`` numbers by key; what ``lookup_table`` returns."""

    folder: str
    # Names and first keys of the files, in order of the keys.
    names: tuple[str, ...]
    firsts: tuple[int, ...]
    width: int

    def open(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function that gives the numbers of each of some keys, zeros where the table lacks the key."""
        files, path = _file_system(self.folder)

        def numbers(name: str, dtype: type) -> np.ndarray:
            with files.open_input_file(f"{path}/{name}") as file:
                return np.frombuffer(file.read_buffer(), dtype)

        parts = [(numbers(f"{n}.keys", np.int64), numbers(f"{n}.values", np.float32).reshape(-1, self.width)) for n in self.names]

        def rows(wanted: np.ndarray) -> np.ndarray:
            values = np.zeros((len(wanted), self.width), np.float32)
            part = np.searchsorted(np.array(self.firsts, np.int64), wanted, "right").astype(np.min_scalar_type(len(parts)))
            # Numbers this small are sorted in linear time; keys before the first part come first.
            order, edges = np.argsort(part, kind="stable"), np.cumsum(np.bincount(part, minlength=len(parts) + 1))
            for (keys, numbers_of), start, end in zip(parts, edges, edges[1:]):
                at = order[start:end]
                known, place = places(keys, wanted[at])
                values[at[known]] = numbers_of[place]
            return values

        return rows


def places(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the ordered ``keys``, and where those are."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    known = keys[at] == wanted
    return known, at[known]


def _written(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes a task's rows to two files of their own, so a repeated task never touches those of its first try."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _file_system(folder)
        files.create_dir(path, recursive=True)
        name, first = uuid.uuid4().hex, None
        with files.open_output_stream(f"{path}/{name}.keys") as keys, files.open_output_stream(f"{path}/{name}.values") as values:
            for batch in batches:
                if len(batch):
                    key, *numbers = (c.to_numpy() for c in batch.columns)
                    first = int(key[0]) if first is None else first
                    keys.write(key.astype(np.int64).tobytes())
                    values.write(np.column_stack(numbers).astype(np.float32).tobytes())
        if first is not None:
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([first])], ["name", "first"])

    return run


def lookup_table(df: DataFrame) -> Lookup:
    """All rows of ``df``: a long key that doesn't repeat, then numbers."""
    folder = new_run_dir(df.sparkSession, "lookup")
    key, *numbers = df.columns
    ordered = df.select(F.col(key).cast("long"), *numbers).orderBy(key)
    parts = sorted(ordered.mapInArrow(_written(folder), "name string, first long").collect(), key=lambda part: part["first"])
    return Lookup(folder, tuple(p["name"] for p in parts), tuple(p["first"] for p in parts), len(numbers))
