"""Named analyses over a folder of tables, one function per analysis.

Each function takes a SparkSession and the folder that holds the tables as
``<name>.parquet`` and returns a DataFrame.  Batch and streaming jobs that
write tables run into a fresh folder under the cluster's shared checkpoint
directory and return the table they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxitrace import schemas, sources
from taxitrace.operators import diagnostics, enrich, fleet, points, polyline, trips, wire
from taxitrace.plans import batch_jobs, report_jobs
from taxitrace.sources import Table, new_run_dir, read_named, read_table, sub, table_path
from taxitrace.streaming import ingest as stream_ingest_jobs
from taxitrace.streaming import positions as stream_position_jobs
from taxitrace.streaming import trip_hours as stream_hour_jobs
from taxitrace.streaming import trips as stream_trip_jobs
from taxitrace.streaming.sources import message_stream, point_stream


def _points(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_named(spark, base_dir, "gps_points")


# ---------------------------------------------------------------- points & trips


def scan_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """The point table bound by name, read with the eight point columns."""
    return sources.scan_points(spark, table_path(base_dir, "gps_points"))


def complete_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete points projected to the trajectory columns."""
    return points.complete_points(_points(spark, base_dir))


def upsert_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The point log as a keyed table, latest write per (trip, timestamp), written compacted."""
    out = sub(new_run_dir(spark, "upsert_latest"), "points")
    report = batch_jobs.compact_points(spark, _points(spark, base_dir), out)
    return batch_jobs.point_table(spark, out).read_version(report.version)


def trip_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    return trips.trip_legs(_points(spark, base_dir))


def trip_legs_folded(spark: SparkSession, base_dir: str) -> DataFrame:
    return trips.trip_legs(_points(spark, base_dir), fold_obtuse=True)


def trip_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    return trips.trip_distance(_points(spark, base_dir))


def trip_distance_last_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    return trips.trip_distance(_points(spark, base_dir), ties="last")


def trip_distance_swapped_axes(spark: SparkSession, base_dir: str) -> DataFrame:
    return trips.trip_distance(_points(spark, base_dir), swap_axes=True)


def trip_distance_legacy_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    return trips.trip_distance(_points(spark, base_dir), ties="last", swap_axes=True, fold_obtuse=True)


def trip_trajectory(spark: SparkSession, base_dir: str) -> DataFrame:
    return trips.trip_trajectory(_points(spark, base_dir))


# ---------------------------------------------------------------- taxi roll-ups


def trip_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trip: first-seen taxi, complete points, time span, length and mean speed."""
    return trips.trip_summary(_points(spark, base_dir))


def trip_speed_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legs implying an impossible taxi speed (position glitches)."""
    return trips.speed_outliers(_points(spark, base_dir))


def taxi_daily_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips and km per taxi per UTC day of trip start."""
    return fleet.taxi_daily_distance(trips.trip_summary(_points(spark, base_dir)))


def taxi_total_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    return fleet.taxi_total_distance(trips.trip_distance(_points(spark, base_dir)))


def taxi_trip_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return fleet.taxi_trip_count(trips.trip_distance(_points(spark, base_dir)))


def taxi_avg_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    return fleet.taxi_avg_distance(trips.trip_distance(_points(spark, base_dir)))


def taxi_distance_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return fleet.taxi_distance_stats(trips.trip_distance(_points(spark, base_dir)))


def taxi_avg_distance_last_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    return fleet.taxi_avg_distance(trips.trip_distance(_points(spark, base_dir), ties="last"))


def trip_distance_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return fleet.taxi_distance_quantiles(trips.trip_distance(_points(spark, base_dir)))


def call_type_avg_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    t = trips.trip_distance(_points(spark, base_dir), carry=("taxi_id", "call_id"))
    return fleet.code_avg_distance(t, "call_id", read_named(spark, base_dir, "call_type"), "call_type_id")


def day_type_avg_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    t = trips.trip_distance(_points(spark, base_dir), carry=("taxi_id", "day_id"))
    return fleet.code_avg_distance(t, "day_id", read_named(spark, base_dir, "day_type"), "day_type_id")


def point_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return points.point_quality_report(_points(spark, base_dir))


def timestamp_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.timestamp_ties(_points(spark, base_dir))


def mixed_taxi_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.mixed_taxi_trips(_points(spark, base_dir))


def out_of_order_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.out_of_order_points(_points(spark, base_dir))


# ---------------------------------------------------------------- wire lines


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_named(spark, base_dir, "gps_messages")


def parse_positional(spark: SparkSession, base_dir: str) -> DataFrame:
    return wire.parse_messages(_messages(spark, base_dir), "positional")


def parse_sanitized(spark: SparkSession, base_dir: str) -> DataFrame:
    return wire.parse_messages(_messages(spark, base_dir), "sanitized")


def ingest_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected lines per dialect, written to a quarantine table and read back."""
    out = sub(new_run_dir(spark, "ingest_rejects"), "rejects")
    batch_jobs.quarantine_rejects(spark, table_path(base_dir, "gps_messages"), out)
    return spark.read.parquet(out)


def message_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return wire.message_dedup(_messages(spark, base_dir))


def parse_dialect_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return wire.parse_dialect_diff(_messages(spark, base_dir))


def encode_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return wire.encode_points(_points(spark, base_dir))


# ---------------------------------------------------------------- whole-trip records


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_named(spark, base_dir, "trip_records")


def polyline_first_point(spark: SparkSession, base_dir: str) -> DataFrame:
    return polyline.polyline_first_point(_records(spark, base_dir))


def polyline_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return polyline.polyline_points(_records(spark, base_dir))


def polyline_trip_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    return polyline.polyline_trip_distance(_records(spark, base_dir))


def polyline_taxi_avg_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    return polyline.polyline_taxi_avg_distance(_records(spark, base_dir))


# ---------------------------------------------------------------- enrichment


def _lookup(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_named(spark, base_dir, name)


def enrich_call_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.attach_description(
        _points(spark, base_dir), _lookup(spark, base_dir, "call_type"), "call_id", "call_description"
    )


def enrich_day_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.attach_description(
        _points(spark, base_dir), _lookup(spark, base_dir, "day_type"), "day_id", "day_description"
    )


def enrich_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.enrich_points(
        _points(spark, base_dir), _lookup(spark, base_dir, "call_type"), _lookup(spark, base_dir, "day_type")
    )


def enrich_points_legacy_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.enrich_points(
        _points(spark, base_dir),
        _lookup(spark, base_dir, "call_type"),
        _lookup(spark, base_dir, "day_type"),
        legacy_layout=True,
    )


# Moment used by the as-of and incremental analyses over the sample tables.
DEFAULT_CUTOFF = datetime(2026, 3, 1, tzinfo=timezone.utc)


def lookup_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.lookup_as_of(read_named(spark, base_dir, "lookup_changes"), DEFAULT_CUTOFF)


def enrich_points_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill of the enriched point table with the descriptions in force at each write."""
    out = sub(new_run_dir(spark, "enrich_points_as_of"), "enriched_points")
    batch_jobs.backfill_enriched_points(
        spark, table_path(base_dir, "gps_points"), table_path(base_dir, "lookup_changes"), out
    )
    return read_table(spark, out, schemas.POINT_LOG)


def unknown_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.unknown_codes(
        _points(spark, base_dir), _lookup(spark, base_dir, "call_type"), _lookup(spark, base_dir, "day_type")
    )


# ---------------------------------------------------------------- batch jobs


def job_trip_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip table written from the keyed point table, read back."""
    trips_path = sub(new_run_dir(spark, "job_trip_distance"), "trips")
    batch_jobs.run_trip_distance(spark, table_path(base_dir, "gps_points"), trips_path)
    return batch_jobs.trip_table(spark, trips_path).read()


def job_trip_distance_last_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    trips_path = sub(new_run_dir(spark, "job_trip_distance_last_wins"), "trips")
    batch_jobs.run_trip_distance(spark, table_path(base_dir, "gps_points"), trips_path, semantics="last")
    return batch_jobs.trip_table(spark, trips_path).read()


def job_taxi_avg_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "job_taxi_avg_distance")
    taxis_path = sub(run, "taxis")
    batch_jobs.run_taxi_avg_distance(
        spark, table_path(base_dir, "gps_points"), taxis_path, trips_path=sub(run, "trips")
    )
    return batch_jobs.taxi_table(spark, taxis_path).read()


def job_taxi_avg_distance_last_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    taxis_path = sub(new_run_dir(spark, "job_taxi_avg_distance_last_wins"), "taxis")
    batch_jobs.run_taxi_avg_distance(spark, table_path(base_dir, "gps_points"), taxis_path, semantics="last")
    return batch_jobs.taxi_table(spark, taxis_path).read()


def result_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows the trip and taxi jobs produce: trips, and taxis with a null taxi as one group."""
    per_taxi = fleet.taxi_trip_count(trips.keyed_trip_distance(_points(spark, base_dir)))
    return per_taxi.agg(
        F.coalesce(F.sum("trip_count"), F.lit(0)).cast("long").alias("trips"),
        F.count(F.lit(1)).alias("taxis"),
    )


def _merged_trip_table(spark: SparkSession, base_dir: str, label: str) -> str:
    trips_path = sub(new_run_dir(spark, label), "trips")
    batch_jobs.import_trips(spark, read_named(spark, base_dir, "stored_trips"), trips_path, version=0)
    batch_jobs.merge_trip_distances(spark, table_path(base_dir, "gps_points"), trips_path, version=1)
    return trips_path


def merge_trip_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fresh trip lengths upserted into the stored trip table."""
    return batch_jobs.trip_table(spark, _merged_trip_table(spark, base_dir, "merge_trip_distances")).read()


def trip_distance_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only trips written to after the cut-off are recomputed and merged."""
    trips_path = sub(new_run_dir(spark, "trip_distance_incremental"), "trips")
    batch_jobs.import_trips(spark, read_named(spark, base_dir, "stored_trips"), trips_path, version=0)
    batch_jobs.trip_distance_incremental(
        spark, table_path(base_dir, "gps_points"), trips_path, DEFAULT_CUTOFF, version=1
    )
    return batch_jobs.trip_table(spark, trips_path).read()


def taxi_avg_after_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    trips_path = _merged_trip_table(spark, base_dir, "taxi_avg_after_merge")
    taxis_path = trips_path.rsplit("/", 1)[0] + "/taxis"
    batch_jobs.taxi_stats_from_trip_table(spark, trips_path, taxis_path, version=1)
    return batch_jobs.taxi_table(spark, taxis_path, schemas.TAXI_COUNT_AVG).read()


def end_to_end_taxi_avg_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wire messages to per-taxi trip count and mean length, writing all three tables."""
    run = new_run_dir(spark, "end_to_end_taxi_avg_distance")
    batch_jobs.run_end_to_end(
        spark,
        table_path(base_dir, "gps_messages"),
        sub(run, "points"),
        sub(run, "trips"),
        sub(run, "taxis"),
    )
    return batch_jobs.taxi_table(spark, sub(run, "taxis"), schemas.TAXI_COUNT_AVG).read()


# ---------------------------------------------------------------- report jobs


def _named(base_dir: str, name: str) -> Table:
    return Table(table_path(base_dir, name))


def trip_table_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips on which the stored trip table and the points disagree."""
    out = Table(new_run_dir(spark, "trip_table_audit"))
    report_jobs.write_trip_table_audit(spark, _named(base_dir, "gps_points"), _named(base_dir, "stored_trips"), out)
    return spark.read.parquet(out.path)


def speed_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean taxi speed by part of the city and hour of the day."""
    out = Table(new_run_dir(spark, "speed_map"))
    report_jobs.write_speed_map(spark, _named(base_dir, "gps_points"), out)
    return spark.read.parquet(out.path)


def origin_destination_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips between each two parts of the city."""
    out = Table(new_run_dir(spark, "origin_destination_matrix"))
    report_jobs.write_origin_destination_matrix(spark, _named(base_dir, "trip_records"), out)
    return spark.read.parquet(out.path)


def taxi_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Working shifts of each taxi."""
    out = Table(new_run_dir(spark, "taxi_shifts"))
    report_jobs.write_taxi_shifts(spark, _named(base_dir, "gps_points"), out)
    return spark.read.parquet(out.path)


def rank_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly departures from each taxi rank, expected and counted, and the coming week's forecast."""
    out = Table(new_run_dir(spark, "rank_demand"))
    report_jobs.write_rank_demand(spark, _named(base_dir, "trip_records"), out)
    return spark.read.parquet(out.path)


def resampled_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trip as an even 15-second track."""
    out = Table(new_run_dir(spark, "resampled_trips"))
    report_jobs.write_resampled_trips(spark, _named(base_dir, "gps_points"), out)
    return spark.read.parquet(out.path)


def detour_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips that were far longer than usual between the same two parts of the city."""
    out = Table(new_run_dir(spark, "detour_review"))
    report_jobs.write_detour_review(spark, _named(base_dir, "trip_records"), out)
    return spark.read.parquet(out.path)


def replay_trip_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole-trip export as wire messages."""
    out = Table(new_run_dir(spark, "replay_trip_export"))
    report_jobs.replay_trip_export(spark, _named(base_dir, "trip_records"), out)
    return spark.read.parquet(out.path)


# ---------------------------------------------------------------- streaming jobs
#
# Each runs the streaming query over the table file as a file stream with an
# available-now trigger (drain, then stop) and returns the table it keeps.


# Files in one micro-batch at most, so a first run over a large backlog takes several.
BACKLOG = {"maxFilesPerTrigger": "1000"}


def _stream_path(base_dir: str, name: str) -> str:
    """A pattern that matches a table stored as one file and as a folder of part files."""
    path = table_path(base_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def _run_ingest(spark: SparkSession, base_dir: str, label: str, **kw) -> str:
    run = new_run_dir(spark, label)
    msgs = message_stream(spark, _stream_path(base_dir, "gps_messages"), options=BACKLOG)
    query = stream_ingest_jobs.start_ingest(
        msgs, sub(run, "points"), sub(run, "_checkpoint"), trigger={"availableNow": True}, **kw
    )
    query.awaitTermination()
    return run


def stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    run = _run_ingest(spark, base_dir, "stream_ingest")
    return stream_ingest_jobs.stream_point_table(spark, sub(run, "points")).read()


def stream_ingest_sanitized(spark: SparkSession, base_dir: str) -> DataFrame:
    run = _run_ingest(spark, base_dir, "stream_ingest_sanitized", dialect="sanitized")
    return stream_ingest_jobs.stream_point_table(spark, sub(run, "points")).read()


def _lookups(base_dir: str) -> stream_ingest_jobs.Lookups:
    return stream_ingest_jobs.Lookups(
        call_type=table_path(base_dir, "call_type"), day_type=table_path(base_dir, "day_type")
    )


def stream_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw and enriched point tables from one stream; returns the enriched table."""
    label = "stream_enrich"
    run = new_run_dir(spark, label)
    msgs = message_stream(spark, _stream_path(base_dir, "gps_messages"), options=BACKLOG)
    query = stream_ingest_jobs.start_ingest(
        msgs,
        sub(run, "points"),
        sub(run, "_checkpoint"),
        enriched_path=sub(run, "enriched"),
        lookups=_lookups(base_dir),
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return stream_ingest_jobs.stream_point_table(spark, sub(run, "enriched")).read()


def stream_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """One pass to console preview, raw table and enriched table; reports rows per table."""
    run = new_run_dir(spark, "stream_fanout")
    msgs = message_stream(spark, _stream_path(base_dir, "gps_messages"), options=BACKLOG)
    query = stream_ingest_jobs.start_ingest(
        msgs,
        sub(run, "points"),
        sub(run, "_checkpoint"),
        enriched_path=sub(run, "enriched"),
        lookups=_lookups(base_dir),
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    raw = stream_ingest_jobs.stream_point_table(spark, sub(run, "points")).read()
    enriched = stream_ingest_jobs.stream_point_table(spark, sub(run, "enriched")).read()
    return raw.select(F.lit("raw").alias("table_name"), "*").unionByName(
        enriched.select(F.lit("enriched").alias("table_name"), "*")
    )


def stream_lookup_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrichment against the lookup states in force when each message arrived."""
    run = new_run_dir(spark, "stream_lookup_refresh")
    msgs = message_stream(spark, _stream_path(base_dir, "gps_messages"), options=BACKLOG)
    query = stream_ingest_jobs.start_ingest(
        msgs,
        sub(run, "points"),
        sub(run, "_checkpoint"),
        enriched_path=sub(run, "enriched"),
        lookups=stream_ingest_jobs.Lookups(changes=table_path(base_dir, "lookup_changes")),
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return stream_ingest_jobs.stream_point_table(spark, sub(run, "enriched")).read()


def _run_trip_maintenance(spark: SparkSession, base_dir: str, label: str, with_taxis: bool) -> str:
    run = new_run_dir(spark, label)
    pts = point_stream(spark, _stream_path(base_dir, "gps_points"), options=BACKLOG)
    query = stream_trip_jobs.start_trip_maintenance(
        pts,
        sub(run, "points"),
        sub(run, "trips"),
        sub(run, "_checkpoint"),
        taxis_path=sub(run, "taxis") if with_taxis else None,
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return run


def stream_trip_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    run = _run_trip_maintenance(spark, base_dir, "stream_trip_distance", with_taxis=False)
    return stream_trip_jobs.trip_table(spark, sub(run, "trips")).read()


def stream_taxi_avg_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    run = _run_trip_maintenance(spark, base_dir, "stream_taxi_avg_distance", with_taxis=True)
    return stream_trip_jobs.taxi_table(spark, sub(run, "taxis")).read().select("taxi_id", "avg_distance")


def stream_trip_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly summaries from which streamed trip lengths are kept current."""
    run = new_run_dir(spark, "stream_trip_hours")
    pts = point_stream(spark, _stream_path(base_dir, "gps_points"), options=BACKLOG)
    stream_hour_jobs.start_trip_hours(
        pts, sub(run, "hours"), sub(run, "trips"), sub(run, "_checkpoint"), trigger={"availableNow": True}
    ).awaitTermination()
    return stream_hour_jobs.hour_table(spark, sub(run, "hours")).read()


def stream_taxi_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest known position of every taxi."""
    run = new_run_dir(spark, "stream_taxi_positions")
    msgs = message_stream(spark, _stream_path(base_dir, "gps_messages"), options=BACKLOG)
    stream_position_jobs.start_taxi_positions(
        msgs, sub(run, "positions"), sub(run, "_checkpoint"), trigger={"availableNow": True}
    ).awaitTermination()
    return stream_position_jobs.position_table(spark, sub(run, "positions")).read()
