"""Run a job from the command line, for ``spark-submit`` or ``python -m taxitrace``.

    spark-submit taxitrace/__main__.py speed-map points=/data/points speeds=/reports/speeds

Tables are given as NAME=PATH.  For a connector, ``--format NAME=FORMAT`` and
``--option NAME.KEY=VALUE`` say how to reach the table; it then needs no path.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from taxitrace.plans import batch_jobs, report_jobs
from taxitrace.sources import Table
from taxitrace.streaming import ingest, positions, trips
from taxitrace.streaming.sources import message_stream, point_stream


def _trip_distance(spark: SparkSession, points: Table, trips_table: Table) -> dict[str, int]:
    return batch_jobs.run_trip_distance(
        spark, points.path, trips_table.path, points_format=points.fmt, points_options=points.options
    ).rows


def _taxi_avg_distance(spark: SparkSession, points: Table, trips_table: Table, taxis: Table) -> dict[str, int]:
    return batch_jobs.run_taxi_avg_distance(
        spark, points.path, taxis.path, trips_path=trips_table.path, points_format=points.fmt, points_options=points.options
    ).rows


def _messages(spark: SparkSession, source: Table):
    return message_stream(spark, source.path, fmt=source.fmt, options=source.options)


def _ingest(spark: SparkSession, messages: Table, points: Table, checkpoint: Table, trigger: dict | None) -> StreamingQuery:
    return ingest.start_ingest(_messages(spark, messages), points.path, checkpoint.path, trigger=trigger)


def _taxi_positions(spark: SparkSession, messages: Table, found: Table, checkpoint: Table, trigger: dict | None) -> StreamingQuery:
    return positions.start_taxi_positions(_messages(spark, messages), found.path, checkpoint.path, trigger=trigger)


def _trip_maintenance(
    spark: SparkSession, arriving: Table, points: Table, trips_table: Table, checkpoint: Table, trigger: dict | None
) -> StreamingQuery:
    source = point_stream(spark, arriving.path, fmt=arriving.fmt, options=arriving.options)
    return trips.start_trip_maintenance(source, points.path, trips_table.path, checkpoint.path, trigger=trigger)


# Each job with the names of its tables, in the order in which it takes them.
BATCH_JOBS: dict[str, tuple[Callable[..., dict[str, int]], tuple[str, ...]]] = {
    "trip-distance": (_trip_distance, ("points", "trips")),
    "taxi-avg-distance": (_taxi_avg_distance, ("points", "trips", "taxis")),
    "trip-table-audit": (report_jobs.write_trip_table_audit, ("points", "trips", "audit")),
    "speed-map": (report_jobs.write_speed_map, ("points", "speeds")),
    "od-matrix": (report_jobs.write_origin_destination_matrix, ("records", "matrix")),
    "taxi-shifts": (report_jobs.write_taxi_shifts, ("points", "shifts")),
    "rank-demand": (report_jobs.write_rank_demand, ("records", "demand")),
    "resample-trips": (report_jobs.write_resampled_trips, ("points", "tracks")),
    "detour-review": (report_jobs.write_detour_review, ("records", "review")),
    "replay-trip-export": (report_jobs.replay_trip_export, ("records", "messages")),
}
STREAM_JOBS: dict[str, tuple[Callable[..., StreamingQuery], tuple[str, ...]]] = {
    "ingest": (_ingest, ("messages", "points", "checkpoint")),
    "taxi-positions": (_taxi_positions, ("messages", "positions", "checkpoint")),
    "trip-maintenance": (_trip_maintenance, ("arriving", "points", "trips", "checkpoint")),
}


def _pair(text: str) -> tuple[str, str]:
    name, found, value = text.partition("=")
    if not found:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def main(argv: Sequence[str] | None = None) -> dict[str, int]:
    """Run one job; prints and returns its row counts (a stream has none)."""
    jobs = BATCH_JOBS | STREAM_JOBS
    tables = "\n".join(f"  {name}: {', '.join(needs)}" for name, (_, needs) in jobs.items())
    parser = argparse.ArgumentParser(
        prog="taxitrace", description=f"Jobs and their tables:\n{tables}", formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("tables", nargs="*", type=_pair, metavar="NAME=PATH")
    parser.add_argument("--format", action="append", default=[], type=_pair, metavar="NAME=FORMAT")
    parser.add_argument("--option", action="append", default=[], type=_pair, metavar="NAME.KEY=VALUE")
    parser.add_argument("--drain", action="store_true", help="streams: work off what has arrived, then stop")
    args = parser.parse_args(argv)
    run, needs = jobs[args.job]
    paths, formats = dict(args.tables), dict(args.format)
    options = {name: {k.partition(".")[2]: v for k, v in args.option if k.partition(".")[0] == name} for name in needs}
    unknown = {*paths, *formats, *(k.partition(".")[0] for k, _ in args.option)} - {*needs}
    missing = [name for name in needs if name not in paths and name not in formats]
    if unknown or missing:
        parser.error(f"{args.job} takes the tables {', '.join(needs)}")
    given = [Table(paths.get(name), formats.get(name, "parquet"), options[name]) for name in needs]
    spark = SparkSession.builder.appName(f"taxitrace {args.job}").getOrCreate()
    if args.job in STREAM_JOBS:
        run(spark, *given, {"availableNow": True} if args.drain else None).awaitTermination()
        return {}
    counts = run(spark, *given)
    print(", ".join(f"{name}: {n}" for name, n in counts.items()))
    return counts


if __name__ == "__main__":
    logging.basicConfig(level=logging.INFO)
    main()
