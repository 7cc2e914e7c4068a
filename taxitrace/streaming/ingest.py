"""Streaming ingest: wire messages -> keyed point tables, raw and enriched.

Every micro-batch runs one ``foreachBatch`` function that

1. shows the first raw records of the batch (the console preview),
2. parses the lines (positional or sanitized dialect; malformed lines are
   dropped, or stop the query with ``on_error="fail"``),
3. upserts the points into the raw point table, keyed by
   ``(trip_id, timestamp_trip_id)``, and
4. optionally enriches them -- against lookups re-read in this very batch, or
   against the lookup states in force at each message's arrival -- and
   upserts the enriched table.

Both tables are ``KeyedTable``s ordered by ``(kafka_ts, kafka_partition,
kafka_offset)``, so the latest message per key wins whatever the micro-batch
boundaries, and each batch writes a version of its own: when a batch is
replayed after a crash (the checkpoint commits only after the function
returns) both tables are rewritten for that batch, which repairs a half-done
batch and adds no duplicates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from taxitrace import schemas
from taxitrace.operators import enrich, wire
from taxitrace.operators.points import latest_by_key
from taxitrace.sources import KeyedTable, read_lookup, read_table
from taxitrace.sources.keyed import stream_version

ARRIVAL = schemas.ARRIVAL_COLUMNS
KEY = ["trip_id", "timestamp_trip_id"]
STORED_POINT = schemas.STREAM_POINTS
STORED_POINT_COLUMNS = STORED_POINT.fieldNames()


def stream_point_table(spark: SparkSession, path: str) -> KeyedTable:
    """Point table fed by a stream: latest message per (trip, timestamp) by arrival."""
    return KeyedTable(spark, path, STORED_POINT, KEY, order_by=ARRIVAL)


def _latest(points: DataFrame) -> DataFrame:
    return latest_by_key(points, KEY, ARRIVAL, STORED_POINT_COLUMNS)


@dataclass
class Lookups:
    """Where the enrichment reads its lookups from, on every micro-batch."""

    call_type: str | None = None
    day_type: str | None = None
    changes: str | None = None
    fmt: str = "parquet"


class IngestBatch:
    """The ``foreachBatch`` function of the ingest jobs."""

    def __init__(
        self,
        spark: SparkSession,
        points_path: str,
        *,
        dialect: str = "positional",
        on_error: str = "drop",
        enriched_path: str | None = None,
        lookups: Lookups | None = None,
        preview_rows: int = 10,
        show: Callable[[DataFrame, int], None] | None = None,
    ):
        self.spark = spark
        self.raw = stream_point_table(spark, points_path)
        self.enriched = stream_point_table(spark, enriched_path) if enriched_path else None
        self.dialect = dialect
        self.on_error = on_error
        self.lookups = lookups
        self.preview_rows = preview_rows
        self.show = show or (lambda df, n: df.show(n, truncate=False))

    def _enrich(self, parsed: DataFrame) -> DataFrame:
        lk = self.lookups
        if lk.changes is not None:
            changes = read_table(self.spark, lk.changes, schemas.LOOKUP_CHANGES, fmt=lk.fmt)
            return enrich.enrich_as_of(parsed, changes, "kafka_ts", STORED_POINT_COLUMNS)
        call_type = read_lookup(self.spark, lk.call_type, fmt=lk.fmt)
        day_type = read_lookup(self.spark, lk.day_type, fmt=lk.fmt)
        return enrich.enrich_points(parsed, call_type, day_type, columns=STORED_POINT_COLUMNS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version = stream_version(batch, batch_id)
        if self.preview_rows:
            self.show(batch, self.preview_rows)
        parsed = wire.parse_messages(batch, self.dialect, self.on_error, keep=ARRIVAL)
        if self.enriched is None:
            self.raw.write(_latest(parsed), version)
            return
        parsed = parsed.persist()
        try:
            self.raw.write(_latest(parsed), version)
            self.enriched.write(_latest(self._enrich(parsed)), version)
        finally:
            parsed.unpersist()


def start_ingest(
    messages: DataFrame,
    points_path: str,
    checkpoint_path: str,
    *,
    dialect: str = "positional",
    on_error: str = "drop",
    enriched_path: str | None = None,
    lookups: Lookups | None = None,
    trigger: dict | None = None,
    preview_rows: int = 10,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start an ingest query over a message stream; returns the running query.

    ``trigger`` defaults to one-second micro-batches; pass
    ``{"availableNow": True}`` to drain what is there and stop.  The query
    resumes from ``checkpoint_path`` after a stop.
    """
    fn = IngestBatch(
        messages.sparkSession,
        points_path,
        dialect=dialect,
        on_error=on_error,
        enriched_path=enriched_path,
        lookups=lookups,
        preview_rows=preview_rows,
    )
    writer = (
        messages.writeStream.foreachBatch(fn)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or {"processingTime": "1 second"}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
