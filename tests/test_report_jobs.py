"""Report tables, message replay, live positions and the command line."""

import os
import statistics
import tempfile

import pytest

from compare import spark_rows
from taxitrace import schemas
from taxitrace.__main__ import main
from taxitrace.operators import detours, polyline, ranks, shifts, tracks, traffic, wire
from taxitrace.plans import catalog

QUERIES = [
    "trip_table_audit",
    "speed_map",
    "origin_destination_matrix",
    "taxi_shifts",
    "rank_demand",
    "resampled_trips",
    "detour_review",
    "replay_trip_export",
    "stream_taxi_positions",
    "stream_trip_hours",
]


def _points(spark, rows):
    """Complete points (trip, taxi, time, lon, lat), numbered as they arrive; made up for the tests."""
    full = [(trip, "B", taxi, ts, "A", "False", lon, lat, i, None) for i, (trip, taxi, ts, lon, lat) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.POINT_LOG)


def test_shifts_join_overlapping_trips_and_split_at_long_breaks(spark):
    rows = [
        ("t1", "x", 0, 1.0, 1.0), ("t1", "x", 9000, 1.0, 1.0),  # ends last of the first three
        ("t2", "x", 100, 1.0, 1.0), ("t2", "x", 200, 1.0, 1.0),
        ("t3", "x", 9000 + 14400, 1.0, 1.0), ("t3", "x", 23500, 1.0, 1.0),  # exactly the break: same shift
        ("t4", "x", 23500 + 14401, 1.0, 1.0),
        ("t5", None, 50, 1.0, 1.0),
    ]
    assert spark_rows(shifts.taxi_shifts(_points(spark, rows))) == [("x", 0, 23500, 3, 9100, 0.0), ("x", 37901, 37901, 1, 0, 0.0)]


def test_speed_map_pairs_points_across_hours_and_drops_glitches(spark):
    rows = [
        ("t", "x", 3590, 0.005, 0.005), ("t", "x", 3610, 0.005, 0.005),  # stands over the full hour
        ("t", "x", 3620, 5.0, 5.0),  # hundreds of km in ten seconds
        ("t", "x", 3630, 200.0, 5.0), ("t", "x", 7300, 5.0, 5.0),  # off the globe: its neighbours are paired
    ]
    assert spark_rows(traffic.speed_map(_points(spark, rows))) == [(0, 0, 0, 1, 0.0, 0.0), (500, 500, 1, 1, 0.0, 0.0)]


def _records(spark, rows):
    """Complete records (trip, rank, start, polyline) of one taxi, made up for the tests."""
    names = ["trip_id", "origin_stand", "start_time", "polyline"]
    rest = {"call_type": "B", "origin_call": "", "taxi_id": "3", "day_type": "A", "missing_data": "False"}
    return spark.createDataFrame([dict(zip(names, r)) | rest for r in rows], schemas.TRIP_RECORDS)


def test_rank_demand_forecasts_the_week_after_the_last_departure(spark):
    week = 604_800
    rows = [("t1", "7", "10", "[]"), ("t1", "7", "20", "[]"), ("t2", "7", "3599", "[]"), ("t3", "7", str(4 * week), "[]"), ("t4", "", "5", "[]"), ("t5", "7", "x", "[]")]
    assert spark_rows(ranks.rank_demand(_records(spark, rows))) == [
        ("7", 0, 2, None), ("7", week, 0, None), ("7", 2 * week, 0, None), ("7", 3 * week, 0, None), ("7", 4 * week, 1, 0.5), ("7", 5 * week, None, 0.25),
    ]
    assert ranks.rank_demand(_records(spark, rows[4:])).count() == 0


def test_resampled_trip_skips_glitches_and_leaves_long_gaps_open(spark):
    rows = [
        ("t", "x", 3590, 1.0, 1.0), ("t", "x", 3600, 50.0, 1.0),  # thousands of km away for a moment
        ("t", "x", 3620, 1.003, 1.0), ("t", "x", 4221, 1.0, 1.1), ("t", "x", 4235, 1.0, 1.1),
        ("one", "x", 7, 1.0, 1.0),
    ]
    got = spark_rows(tracks.resample_trips(_points(spark, rows)))
    assert [(r[0], r[1], round(r[2], 6), r[3], r[4]) for r in got] == [
        ("one", 7, 1.0, 1.0, True), ("t", 3590, 1.0, 1.0, True), ("t", 3605, 1.0015, 1.0, False), ("t", 3620, 1.003, 1.0, True),
        ("t", 4235, 1.0, 1.1, True),
    ]


@pytest.mark.parametrize("lengths", [[1, 1, 1, 3, 9], [1, 2, 3, 4], [0, 0, 0, 0, 0, 0.001], [5, 1, 4, 2, 30, 3], [2.001, 2.002, 2.003, 2.004]])
def test_usual_km_is_the_exact_median(spark, lengths):
    trips = spark.createDataFrame([(1, 2, 3, 4, float(km)) for km in lengths], "from_x long, from_y long, to_x long, to_y long, km double")
    assert spark_rows(detours.usual_km(trips)) == [(1, 2, 3, 4, len(lengths), statistics.median(lengths))]


def test_replayed_messages_parse_back_to_the_fixes(spark, tables_dir):
    plain = "concat(trip_id, call_type, taxi_id, day_type, missing_data, origin_call, origin_stand) not rlike '[,\"]'"
    records = catalog._records(spark, tables_dir).where(plain)
    names = ["trip_id", "taxi_id", "call", "day", "missing_data", "timestamp_trip_id", "lon", "lat"]
    fixes = polyline.polyline_points(records).where("lon is not null and lat is not null")
    sent = polyline.replay_messages(records).selectExpr(
        "msg_key", "value", "0 as kafka_partition", "monotonically_increasing_id() as kafka_offset", "timestamp'2026-01-01' as kafka_ts"
    )
    read = wire.parse_messages(sent, "positional", "drop")
    assert spark_rows(read.withColumnsRenamed({"call_id": "call", "day_id": "day"}).select(names)) == spark_rows(
        fixes.withColumnsRenamed({"call_type": "call", "day_type": "day"}).select(names)
    )


def test_replayed_message_layout(spark):
    record = {"trip_id": "t1", "call_type": "B", "origin_call": "", "origin_stand": "12", "taxi_id": "3", "start_time": "2",
              "day_type": "A", "missing_data": "False", "polyline": "[[-9.100000, 38.700000],[1,2]]"}  # made up
    records = spark.createDataFrame([record] * 2, schemas.TRIP_RECORDS)
    assert spark_rows(polyline.replay_messages(records)) == [
        ("3", 't1,B,,12,3,17,A,False,"[1, 2]"', 17),
        ("3", 't1,B,,12,3,2,A,False,"[-9.100000, 38.700000]"', 2),
    ]


def test_command_line_runs_a_job(spark, tables_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "audit")
    counts = main([
        "trip-table-audit", f"points={tables_dir}/gps_points.parquet", f"trips={tables_dir}/stored_trips.parquet",
        f"audit={out}", "--format", "audit=json", "--option", "audit.compression=gzip",
    ])
    assert counts["rows"] == spark.read.json(out).count() == sum(n for name, n in counts.items() if name != "rows")
    with pytest.raises(SystemExit):
        main(["speed-map", "points=/somewhere"])
