"""Batch jobs: read tables with declared schemas, compute, write keyed tables.

Every job takes its table locations as parameters and returns a
``JobReport`` with the locations it wrote and the row counts, which are
counted while the rows are written (``Observation``), not by a second pass.
Trip and taxi tables are ``KeyedTable``s: a run replaces the rows of the keys
it computed and keeps all others.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from taxitrace import schemas
from taxitrace.operators import enrich, fleet, points, trips, wire
from taxitrace.sources import KeyedTable, read_points, read_table

log = logging.getLogger(__name__)


@dataclass
class JobReport:
    tables: dict[str, str] = field(default_factory=dict)
    rows: dict[str, int] = field(default_factory=dict)
    version: int = 0


def new_version() -> int:
    """A write version that orders after earlier runs of the same driver clock."""
    return time.time_ns() // 1000


def trip_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, schemas.TRIPS, ["trip_id"])


def taxi_table(spark: SparkSession, path: str, schema=schemas.TAXI_AVG) -> KeyedTable:
    return KeyedTable(spark, path, schema, ["taxi_id"])


def point_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, schemas.POINT_LOG, ["trip_id", "timestamp_trip_id"], order_by=["seq"])


def _trips(pts: DataFrame, semantics: str) -> DataFrame:
    if semantics == "keyed":
        return trips.keyed_trip_distance(pts)
    if semantics == "last":
        return trips.trip_distance(pts, ties="last")
    raise ValueError(f"semantics must be 'keyed' or 'last', got {semantics!r}")


def run_trip_distance(
    spark: SparkSession,
    points_path: str,
    trips_path: str,
    *,
    semantics: str = "keyed",
    points_format: str = "parquet",
    points_options: dict[str, str] | None = None,
    version: int | None = None,
) -> JobReport:
    """Trip lengths from the point table, upserted into the trip table.

    ``semantics="keyed"`` reads the point log as the keyed table (latest write
    per trip and timestamp); ``"last"`` visits every complete point but keeps
    only the latest-arrived one per timestamp.
    """
    version = new_version() if version is None else version
    pts = read_points(spark, points_path, fmt=points_format, options=points_options)
    n = trip_table(spark, trips_path).write(_trips(pts, semantics), version)
    log.info("trip table %s: %d trips written (version %d)", trips_path, n, version)
    return JobReport({"trips": trips_path}, {"trips": n}, version)


def run_taxi_avg_distance(
    spark: SparkSession,
    points_path: str,
    taxis_path: str,
    *,
    trips_path: str | None = None,
    semantics: str = "keyed",
    points_format: str = "parquet",
    points_options: dict[str, str] | None = None,
    version: int | None = None,
) -> JobReport:
    """Mean trip length per taxi; with ``trips_path`` the trips are written too.

    When trips are written, the taxi averages are computed from the rows just
    written (read back from their version), so the trip plan runs once.
    """
    version = new_version() if version is None else version
    pts = read_points(spark, points_path, fmt=points_format, options=points_options)
    report = JobReport(version=version)
    trip_rows = _trips(pts, semantics)
    if trips_path is not None:
        table = trip_table(spark, trips_path)
        report.rows["trips"] = table.write(trip_rows, version)
        report.tables["trips"] = trips_path
        trip_rows = table.read_version(version)
    taxis = fleet.taxi_avg_distance(trip_rows)
    report.rows["taxis"] = taxi_table(spark, taxis_path).write(taxis, version)
    report.tables["taxis"] = taxis_path
    log.info("taxi job: %s", report.rows)
    return report


def import_trips(spark: SparkSession, existing: DataFrame, trips_path: str, version: int = 0) -> JobReport:
    """Load an existing trip table (one row per trip) as the base version of a keyed trip table."""
    n = trip_table(spark, trips_path).write(existing.select(*schemas.TRIPS.fieldNames()), version)
    return JobReport({"trips": trips_path}, {"trips": n}, version)


def merge_trip_distances(
    spark: SparkSession, points_path: str, trips_path: str, *, version: int | None = None
) -> JobReport:
    """Recompute every trip and upsert it; trips not recomputed keep their stored rows."""
    return run_trip_distance(spark, points_path, trips_path, version=version)


def trip_distance_incremental(
    spark: SparkSession,
    points_path: str,
    trips_path: str,
    cutoff: datetime,
    *,
    version: int | None = None,
) -> JobReport:
    """Recompute only trips that received a write after ``cutoff``, using all their points.

    The touched trips come from a scan whose ``written_at > cutoff`` filter is
    pushed into the Parquet reader.  Their smallest and largest id bound the
    second scan: ids start with the time of the trip, so files of older trips
    are skipped.  A left-semi join then takes the points of those trips.
    """
    version = new_version() if version is None else version
    pts = read_points(spark, points_path)
    touched = pts.where(F.col("written_at") > F.lit(cutoff)).select("trip_id").distinct()
    first, last = touched.agg(F.min("trip_id"), F.max("trip_id")).first()
    needed = pts.where(F.col("trip_id").between(F.lit(first), F.lit(last))).join(touched, "trip_id", "left_semi")
    n = trip_table(spark, trips_path).write(trips.keyed_trip_distance(needed), version)
    return JobReport({"trips": trips_path}, {"trips": n}, version)


def taxi_stats_from_trip_table(
    spark: SparkSession, trips_path: str, taxis_path: str, *, version: int | None = None
) -> JobReport:
    """Trip count and mean length per taxi over the maintained trip table."""
    version = new_version() if version is None else version
    taxis = fleet.taxi_count_avg(trip_table(spark, trips_path).read())
    n = taxi_table(spark, taxis_path, schemas.TAXI_COUNT_AVG).write(taxis, version)
    return JobReport({"taxis": taxis_path}, {"taxis": n}, version)


def compact_points(spark: SparkSession, log_df: DataFrame, out_path: str, version: int = 0) -> JobReport:
    """Write the keyed view of a point log (latest write per key) as one compacted version."""
    n = point_table(spark, out_path).write(points.upsert_latest(log_df), version)
    return JobReport({"points": out_path}, {"points": n}, version)


def quarantine_rejects(spark: SparkSession, messages_path: str, rejects_path: str) -> JobReport:
    """Write every (line, dialect) that yields no point to a quarantine table."""
    msgs = read_table(spark, messages_path, schemas.MESSAGES)
    obs = Observation("rejects")
    wire.ingest_rejects(msgs).observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(rejects_path)
    return JobReport({"rejects": rejects_path}, {"rejects": int(obs.get["rows"] or 0)})


def backfill_enriched_points(
    spark: SparkSession, points_path: str, changes_path: str, out_path: str
) -> JobReport:
    """Enrich every stored point with the lookup descriptions in force when it was written."""
    pts = read_points(spark, points_path)
    changes = read_table(spark, changes_path, schemas.LOOKUP_CHANGES)
    enriched = enrich.enrich_as_of(pts, changes, "written_at", schemas.POINT_LOG_COLUMNS)
    obs = Observation("enriched")
    enriched.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(out_path)
    return JobReport({"enriched": out_path}, {"enriched": int(obs.get["rows"] or 0)})


def run_end_to_end(
    spark: SparkSession,
    messages_path: str,
    points_path: str,
    trips_path: str,
    taxis_path: str,
    *,
    version: int | None = None,
) -> JobReport:
    """Raw wire messages to trip count and mean trip length per taxi, in one run.

    Lines are parsed positionally (failures dropped) and keyed by
    ``(trip_id, timestamp_trip_id)``, the latest message by arrival winning;
    that point table is written, then trips are measured over its complete
    points -- credited to the taxi of the earliest-arrived one -- and written,
    and the taxi table is built from the trips just written.
    """
    from taxitrace.streaming.ingest import ARRIVAL, stream_point_table

    version = new_version() if version is None else version
    msgs = read_table(spark, messages_path, schemas.MESSAGES)
    parsed = wire.parse_messages(msgs, "positional", "drop", keep=ARRIVAL)
    keyed = points.latest_by_key(parsed, points.POINT_KEY, ARRIVAL, schemas.STREAM_POINTS.fieldNames())
    ptable = stream_point_table(spark, points_path)
    report = JobReport(version=version)
    report.rows["points"] = ptable.write(keyed, version)
    stored = ptable.read_version(version).where(points.is_complete())
    arrival = stored.withColumn("seq", F.struct(*ARRIVAL))
    trip_rows = trips.measure_trips(arrival, ties="unique").select("trip_id", "taxi_id", "distance")
    ttable = trip_table(spark, trips_path)
    report.rows["trips"] = ttable.write(trip_rows, version)
    taxis = fleet.taxi_count_avg(ttable.read_version(version))
    report.rows["taxis"] = taxi_table(spark, taxis_path, schemas.TAXI_COUNT_AVG).write(taxis, version)
    report.tables.update(points=points_path, trips=trips_path, taxis=taxis_path)
    log.info("end-to-end run: %s", report.rows)
    return report
