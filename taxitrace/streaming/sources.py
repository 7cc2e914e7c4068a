"""Streaming readers with declared schemas.

The GPS topic is read with Spark's Kafka source in production; the same jobs
run offline against a folder of message files (Parquet by default), which is
how they are exercised without a broker.  A file source needs a folder, so a
single table file is selected with a glob filter on its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from taxitrace import schemas
from taxitrace.operators.wire import from_kafka


def read_stream(
    spark: SparkSession,
    path: str | None,
    schema: StructType,
    *,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A streaming DataFrame over ``path`` (a folder) with a declared schema."""
    reader = spark.readStream.format(fmt)
    if fmt != "kafka":
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**options)
    df = reader.load(path) if path is not None else reader.load()
    return from_kafka(df) if fmt == "kafka" else df


def message_stream(
    spark: SparkSession,
    path: str | None,
    *,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The topic as ``msg_key, value, kafka_partition, kafka_offset, kafka_ts``.

    With ``fmt="kafka"`` pass the broker options (``kafka.bootstrap.servers``,
    ``subscribe``, ...) and no path; the records are normalised to the same
    columns.
    """
    return read_stream(spark, path, schemas.MESSAGES, fmt=fmt, options=options)


def point_stream(
    spark: SparkSession,
    path: str,
    *,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Appends to the point log as a stream."""
    return read_stream(spark, path, schemas.POINT_LOG, fmt=fmt, options=options)
