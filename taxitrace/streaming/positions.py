"""A live fleet map: the latest known position of every taxi."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from taxitrace import schemas
from taxitrace.operators import wire
from taxitrace.operators.points import latest_by_key
from taxitrace.sources import KeyedTable
from taxitrace.sources.keyed import stream_version

# A later fix wins; of equal fix times, the later message.
ORDER = ["timestamp_trip_id", *schemas.ARRIVAL_COLUMNS]


def position_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, schemas.TAXI_POSITIONS, ["taxi_id"], order_by=ORDER)


def start_taxi_positions(
    messages: DataFrame, positions_path: str, checkpoint_path: str, *, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the position table current from a message stream, in one-second batches by default.

    Each batch adds at most one row per taxi.  Late, repeated and replayed
    messages never move a taxi back.
    """
    table = position_table(messages.sparkSession, positions_path)

    def keep_latest(batch: DataFrame, batch_id: int) -> None:
        points = wire.parse_messages(batch, "sanitized", "drop", keep=schemas.ARRIVAL_COLUMNS)
        latest = latest_by_key(points, ["taxi_id"], ORDER, schemas.TAXI_POSITIONS.fieldNames())
        table.write(latest, stream_version(batch, batch_id))

    return (
        messages.writeStream.foreachBatch(keep_latest)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )
