"""Batch jobs that write one report table each.

Sources and targets are ``Table``s, so a job can read or write through any
connector.  Each job returns its counts, taken while the rows are written.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from taxitrace import schemas
from taxitrace.operators import audit, detours, polyline, ranks, shifts, tracks, traffic
from taxitrace.sources import Table


def write_trip_table_audit(spark: SparkSession, points: Table, trips: Table, audits: Table) -> dict[str, int]:
    """Trips on which the stored table and the points disagree; also counts them by status."""
    found = audit.audit_trips(points.read(spark, schemas.POINT_LOG), trips.read(spark, schemas.TRIPS))
    return audits.write(found, **{status: F.col("status") == status for status in audit.STATUSES})


def write_speed_map(spark: SparkSession, points: Table, speeds: Table) -> dict[str, int]:
    """Mean speed by part of the city and hour of the day."""
    return speeds.write(traffic.speed_map(points.read(spark, schemas.POINT_LOG)))


def write_origin_destination_matrix(spark: SparkSession, records: Table, matrix: Table) -> dict[str, int]:
    """Trips between each two parts of the city."""
    return matrix.write(polyline.origin_destination_matrix(records.read(spark, schemas.TRIP_RECORDS)))


def write_taxi_shifts(spark: SparkSession, points: Table, shifts_table: Table) -> dict[str, int]:
    """Working shifts of each taxi."""
    return shifts_table.write(shifts.taxi_shifts(points.read(spark, schemas.POINT_LOG)))


def write_rank_demand(spark: SparkSession, records: Table, demand: Table) -> dict[str, int]:
    """Hourly departures from each taxi rank, with a forecast for the coming week."""
    return demand.write(ranks.rank_demand(records.read(spark, schemas.TRIP_RECORDS)))


def write_resampled_trips(spark: SparkSession, points: Table, tracks_table: Table) -> dict[str, int]:
    """Every trip as an even track; also counts its measured positions."""
    return tracks_table.write(tracks.resample_trips(points.read(spark, schemas.POINT_LOG)), measured=F.col("measured"))


def write_detour_review(spark: SparkSession, records: Table, review: Table) -> dict[str, int]:
    """Trips far longer than usual between the same two parts of the city."""
    return review.write(detours.detours(records.read(spark, schemas.TRIP_RECORDS)))


def replay_trip_export(spark: SparkSession, records: Table, messages: Table) -> dict[str, int]:
    """The whole-trip export as wire messages, those of one taxi in order of fix time.

    In files, the order runs through all of them, so a taxi with very many
    messages is split over several.  A topic keeps only the order in which one
    task sends, so there each taxi is sent by a single task.
    """
    lines = polyline.replay_messages(records.read(spark, schemas.TRIP_RECORDS))
    if messages.fmt == "kafka":
        due = lines.repartition("msg_key").sortWithinPartitions("timestamp_trip_id")
        return messages.write(due.select(F.col("msg_key").alias("key"), "value"))
    return messages.write(lines.orderBy("msg_key", "timestamp_trip_id"))
