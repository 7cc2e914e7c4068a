"""Batch readers bound to declared schemas.

Formats and options are parameters so the same jobs can read Parquet files,
a Cassandra table through its connector, or any other DataFrame source.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taxitrace import schemas

FILE_FORMATS = ("parquet", "orc", "json", "csv", "text")


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read one table with its declared schema (no inference).

    A connector (any ``fmt`` that isn't a file format) finds its table by
    ``options`` and brings its own schema; its columns are cast to the declared one.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt in FILE_FORMATS:
        return reader.schema(schema).load(path)
    return reader.load().select(*[F.col(f.name).cast(f.dataType) for f in schema])


@dataclass(frozen=True)
class Table:
    """Where a job finds or puts a table: a path, or a connector's format and options."""

    path: str | None = None
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return read_table(spark, self.path, schema, fmt=self.fmt, options=self.options)

    def write(self, rows: DataFrame, **counts: Column) -> dict[str, int]:
        """Write ``rows`` as a new table (files) or append them (connectors); the number of rows, and of those where each of ``counts`` holds."""
        seen = Observation(f"write_{uuid.uuid4().hex}")
        watched = rows.observe(seen, F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(n) for n, c in counts.items()])
        writer = watched.write.format(self.fmt).options(**self.options)
        if self.fmt in FILE_FORMATS:
            writer.save(self.path)
        else:
            writer.mode("append").save()
        return {name: int(n or 0) for name, n in seen.get.items()}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet file per table."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_named(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables with its declared schema."""
    return read_table(spark, table_path(base_dir, name), schemas.TABLES[name])


def read_points(spark: SparkSession, path: str, **kw) -> DataFrame:
    """The point log: eight point columns plus ``seq`` and ``written_at``."""
    return read_table(spark, path, schemas.POINT_LOG, **kw)


def scan_points(
    spark: SparkSession, path: str, columns: list[str] | tuple[str, ...] = tuple(schemas.POINT_COLUMNS), **kw
) -> DataFrame:
    """Every row of the point table, with an explicit column list.

    Only the listed columns are read: the projection reaches the scan.
    """
    return read_points(spark, path, **kw).select(*columns)


def read_messages(spark: SparkSession, path: str, **kw) -> DataFrame:
    """Stored topic messages: key, wire line, partition, offset and arrival time."""
    return read_table(spark, path, schemas.MESSAGES, **kw)


def read_lookup(spark: SparkSession, path: str, **kw) -> DataFrame:
    """A code lookup ``(id, description)``."""
    return read_table(spark, path, schemas.LOOKUP, **kw).select("id", "description")
