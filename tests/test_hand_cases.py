"""Hand-built cases with known answers: legs, trips, wire lines, enrichment, upserts.

All rows here are made up for the tests.
"""

import math
import os

import pytest
from pyspark.sql import functions as F

from taxitrace import schemas
from taxitrace.functions.geo import great_circle_km
from taxitrace.operators import enrich, fleet, points, trips, wire


def close(a, b, tol=1e-6):
    return math.isclose(a, b, abs_tol=tol)


# ------------------------------------------------------------------ single legs

LEGS = [
    # (from lon, lat), (to lon, lat), default km, folded km, folded with axes swapped
    ((-8.618643, 41.141412), (-8.618643, 41.141412), 0.0, 0.0, 0.0),
    ((0.0, 0.0), (1.0, 0.0), 111.212380, 111.212380, 111.212380),
    ((-8.61, 41.14), (-8.61, 41.15), 1.112124, 1.112124, 1.099590),
    ((-8.61, 41.14), (-8.60, 41.14), 0.837545, 0.837545, 1.112124),
    ((179.5, 0.0), (-179.5, 0.0), 111.212380, 111.212380, 111.212380),
    ((0.0, 0.0), (90.0, 0.0), 10009.114194, 10009.114194, 10009.114194),
    ((0.0, 0.0), (120.0, 0.0), 13345.485592, 6672.742796, 6672.742796),
    ((0.0, 0.0), (180.0, 0.0), 20018.228389, 0.0, 0.0),
]


def test_single_legs(spark):
    rows = [(a[0], a[1], b[0], b[1]) for a, b, *_ in LEGS]
    df = spark.createDataFrame(rows, "lon1 double, lat1 double, lon2 double, lat2 double")
    c = F.col
    got = df.select(
        great_circle_km(c("lon1"), c("lat1"), c("lon2"), c("lat2")).alias("d"),
        great_circle_km(c("lon1"), c("lat1"), c("lon2"), c("lat2"), fold_obtuse=True).alias("f"),
        great_circle_km(c("lat1"), c("lon1"), c("lat2"), c("lon2"), fold_obtuse=True).alias("fs"),
        great_circle_km(c("lon2"), c("lat2"), c("lon1"), c("lat1")).alias("rev"),
    ).collect()
    for row, (_, _, d, f, fs) in zip(got, LEGS):
        assert close(row.d, d) and close(row.f, f) and close(row.fs, fs)
        assert close(row.rev, row.d)
        assert 0.0 <= row.d <= 6372 * math.pi + 1e-9
        assert row.f <= 6372 * math.pi / 2 + 1e-9


# ------------------------------------------------------------------ trips

TRIP_ROWS = [
    # seq, trip_id, taxi_id, timestamp_trip_id, missing_data, lon, lat
    (1, "t1", "x1", 130, "False", -8.60, 41.15),
    (2, "t1", "x1", 100, "False", -8.61, 41.14),
    (3, "t1", "x1", 115, "False", -8.61, 41.15),
    (4, "t2", "x1", 200, "False", -8.61, 41.14),
    (5, "t3", "x2", 300, "False", -8.61, 41.14),
    (6, "t3", "x2", 315, "True", -8.0, 42.0),
    (7, "t3", "x2", 330, "False", -8.60, 41.14),
    (8, "t4", "x3", 400, "True", -8.61, 41.14),
    (9, "t4", "x3", 415, "false", -8.61, 41.15),
    (10, "t5", "x4", 500, "False", -8.61, 41.14),
    (11, "t5", "x4", 515, "False", -8.61, 41.17),
    (12, "t5", "x4", 515, "False", -8.61, 41.15),
    (13, "t6", "x5", 615, "False", -8.61, 41.15),
    (14, "t6", "x6", 600, "False", -8.61, 41.14),
]

EXPECTED_TRIPS = {
    # trip: (taxi, default, ties="last", ties="last" with axes swapped)
    "t1": ("x1", 1.949541, 1.949541, 2.211714),
    "t2": ("x1", 0.0, 0.0, 0.0),
    "t3": ("x2", 0.837545, 0.837545, 1.112124),
    "t5": ("x4", 5.560619, 1.112124, 1.099590),
    "t6": ("x5", 1.112124, 1.112124, 1.099590),
}


def point_log(spark, rows):
    data = [
        (trip, "C", taxi, ts, "A", flag, lon, lat, seq, None)
        for seq, trip, taxi, ts, flag, lon, lat in rows
    ]
    return spark.createDataFrame(data, schemas.POINT_LOG)


@pytest.fixture(scope="module")
def trip_points(spark):
    return point_log(spark, TRIP_ROWS)


@pytest.mark.parametrize("slice_seconds", [3600, 10, 1])
def test_trip_cases(trip_points, slice_seconds):
    variants = {
        1: dict(),
        2: dict(ties="last"),
        3: dict(ties="last", swap_axes=True),
    }
    for idx, opts in variants.items():
        got = {r.trip_id: r for r in trips.trip_distance(trip_points, slice_seconds=slice_seconds, **opts).collect()}
        assert set(got) == set(EXPECTED_TRIPS), opts
        for trip, expected in EXPECTED_TRIPS.items():
            assert got[trip].taxi_id == expected[0]
            assert close(got[trip].distance, expected[idx]), (trip, opts, got[trip].distance)


def test_taxi_table(trip_points):
    stats = {r.taxi_id: r for r in fleet.taxi_distance_stats(trips.trip_distance(trip_points)).collect()}
    assert set(stats) == {"x1", "x2", "x4", "x5"}
    assert close(stats["x1"].total_distance, 1.949541) and stats["x1"].trip_count == 2
    assert close(stats["x1"].avg_distance, 0.9747705)
    assert close(stats["x4"].avg_distance, 5.560619)


@pytest.mark.parametrize("slice_seconds", [3600, 10, 1])
def test_legs_numbering_and_copies(spark, slice_seconds):
    rows = TRIP_ROWS + [(2, "t1", "x1", 100, "False", -8.61, 41.14)]  # a replayed write
    legs = trips.trip_legs(point_log(spark, rows), slice_seconds=slice_seconds)
    t1 = sorted(legs.where("trip_id = 't1'").collect(), key=lambda r: r.leg_no)
    assert [r.leg_no for r in t1] == [1, 2, 3]
    assert t1[0].leg_km == 0.0 and t1[0].from_seq == t1[0].to_seq == 2
    assert close(sum(r.leg_km for r in t1), 1.949541)
    counts = {r.trip_id: r["count"] for r in legs.groupBy("trip_id").count().collect()}
    assert counts == {"t1": 3, "t3": 1, "t5": 2, "t6": 1}


def test_trajectory_matches_legs(trip_points):
    traj = {r.trip_id: r for r in trips.trip_trajectory(trip_points).collect()}
    assert traj["t1"].n_points == 3 and [p.ts for p in traj["t1"].points] == [100, 115, 130]
    assert traj["t5"].first_ts == 500 and traj["t5"].last_ts == 515
    assert "t4" not in traj


# ------------------------------------------------------------------ wire lines

LINES = [
    # Made-up wire lines, one per shape a reader has to handle.
    ("L1", 't1,C,,,20000589,1372636858,A,False,"[-8.618643, 41.141412]"'),
    ("L2", '"t2","B","","7","20000589","1372636873","A","False","[-8.61,41.14]"'),
    ("L3", 't3,A,,,20000589,1372636888,A,False,"[[-8.61,41.14],[-8.60,41.15]]"'),
    ("L4", 't4,C,,,20000589,1372636903,A,False,"[]"'),
    ("L5", "TRIP_ID,CALL_TYPE,ORIGIN_CALL,ORIGIN_STAND,TAXI_ID,TIMESTAMP,DAY_TYPE,MISSING_DATA,POLYLINE"),
    ("L6", 't6,C,,,20000589,soon,A,False,"[-8.61,41.14]"'),
    ("L7", 't7,C,,,20000589,1372636918,A,False,"[-8.61,41.14]",,'),
    ("L8", 't8,C,,,20000589,1372636933,A,"False","[-8.61,41.14]"'),
    ("L9", '﻿t9,C,,,20000589, 1372636948\t,A,False,"[-8.61,41.14]"\r'),
]


@pytest.fixture(scope="module")
def messages(spark):
    rows = [(name, value, 0, i, None) for i, (name, value) in enumerate(LINES)]
    return spark.createDataFrame(rows, schemas.MESSAGES)


def test_positional_dialect(messages):
    got = {r.msg_key: r for r in wire.parse_messages(messages, keep=["msg_key"]).collect()}
    assert set(got) == {"L1", "L3", "L7", "L8", "L9"}
    assert (got["L1"].lon, got["L1"].lat, got["L1"].timestamp_trip_id) == (-8.618643, 41.141412, 1372636858)
    assert (got["L3"].lon, got["L3"].lat) == (-8.61, 41.14)
    assert got["L8"].missing_data == '"False"'
    assert got["L9"].trip_id == "﻿t9" and got["L9"].timestamp_trip_id == 1372636948


def test_sanitized_dialect(messages):
    got = {r.msg_key: r for r in wire.parse_messages(messages, "sanitized", keep=["msg_key"]).collect()}
    assert set(got) == {"L1", "L2", "L7", "L8", "L9"}
    assert got["L2"].trip_id == "t2" and got["L2"].call_id == "B" and got["L2"].lat == 41.14
    assert got["L8"].missing_data == "False"


def test_rejects_cover_every_line(messages):
    rejects = {(r.kafka_offset, r.dialect): r.reason for r in wire.ingest_rejects(messages).collect()}
    assert rejects[(1, "positional")] == "bad_timestamp"
    assert rejects[(3, "positional")] == "too_few_tokens"
    assert rejects[(3, "sanitized")] == "wrong_token_count"
    assert rejects[(5, "positional")] == "bad_timestamp" and rejects[(5, "sanitized")] == "bad_timestamp"
    for dialect in wire.DIALECTS:
        parsed = wire.parse_messages(messages, dialect).count()
        assert parsed + sum(1 for (_, d) in rejects if d == dialect) == len(LINES)


def test_on_error_fail_stops(messages):
    with pytest.raises(Exception, match="malformed wire line"):
        wire.parse_messages(messages, on_error="fail").collect()
    clean = messages.where(F.col("msg_key").isin("L1", "L7"))
    assert wire.parse_messages(clean, on_error="fail").count() == 2


def test_encode_round_trip(spark, trip_points):
    encoded = wire.encode_points(trip_points).select(
        "value", F.lit(0).alias("kafka_partition"), F.col("seq").alias("kafka_offset")
    )
    back = {r.kafka_offset: r for r in wire.parse_messages(encoded).collect()}
    for seq, trip, taxi, ts, flag, lon, lat in TRIP_ROWS:
        r = back[seq]
        assert (r.trip_id, r.taxi_id, r.timestamp_trip_id, r.missing_data) == (trip, taxi, ts, flag)
        assert (r.lon, r.lat) == (lon, lat)


def test_encode_nulls_become_empty(spark):
    df = spark.createDataFrame([("t", None, None, None, None, None, None, None, 1, None)], schemas.POINT_LOG)
    assert wire.encode_points(df).first().value == 't,,,,,,,,"[, ]"'


# ------------------------------------------------------------------ enrichment

CALL = [("A", "dispatch"), ("B", "stand"), ("C", "street")]
DAY = [("A", "normal"), ("B", "holiday, special"), ("C", "holiday eve")]


@pytest.fixture(scope="module")
def lookups(spark):
    return (
        spark.createDataFrame(CALL, schemas.LOOKUP),
        spark.createDataFrame(DAY, schemas.LOOKUP),
    )


def l1_points(spark, *extra):
    rows = [("t1", "C", "20000589", 1372636858, "A", "False", -8.618643, 41.141412, 1, None)]
    rows += list(extra)
    return spark.createDataFrame(rows, schemas.POINT_LOG)


def test_enrich_layouts(spark, lookups):
    call, day = lookups
    unknown = ("t9", "Z", "20000589", 1372636999, "B", "False", -8.6, 41.1, 2, None)
    pts = l1_points(spark, unknown)
    default = enrich.enrich_points(pts, call, day).collect()
    assert len(default) == 1
    r = default[0]
    assert (r.call_id, r.taxi_id, r.timestamp_trip_id, r.day_id) == ("street", "20000589", 1372636858, "normal")
    legacy = enrich.enrich_points(pts, call, day, legacy_layout=True).first()
    assert (legacy.call_id, legacy.taxi_id, legacy.timestamp_trip_id, legacy.day_id) == (
        "street",
        "normal",
        20000589,
        "1372636858",
    )


def test_comma_in_description_moves_nothing(spark, lookups):
    call, day = lookups
    pts = l1_points(spark).withColumn("day_id", F.lit("B"))
    r = enrich.enrich_points(pts, call, day).first()
    assert r.day_id == "holiday, special" and r.taxi_id == "20000589" and r.lat == 41.141412


def test_unknown_codes_counts_nulls(spark, lookups):
    call, day = lookups
    extra = [
        ("t9", "Z", "1", 1, "A", "False", 0.0, 0.0, 2, None),
        ("t9", "Z", "1", 2, None, "False", 0.0, 0.0, 3, None),
        ("t9", None, "1", 3, "A", "False", 0.0, 0.0, 4, None),
    ]
    got = {(r.code_kind, r.code): r.n_points for r in enrich.unknown_codes(l1_points(spark, *extra), call, day).collect()}
    assert got == {("call", "Z"): 2, ("call", None): 1, ("day", None): 1}


def test_lookup_as_of_and_intervals(spark):
    from datetime import datetime, timezone

    def ts(day):
        return datetime(2026, 1, day, tzinfo=timezone.utc)

    changes = spark.createDataFrame(
        [
            ("call_type", "A", "phone", ts(1)),
            ("call_type", "Z", "later", ts(10)),
            ("call_type", "A", "phone ", ts(5)),
            ("call_type", "A", "phone", ts(6)),
        ],
        schemas.LOOKUP_CHANGES,
    )
    at = {r.id: r.description for r in enrich.lookup_as_of(changes, ts(5)).collect()}
    assert at == {"A": "phone "}
    pts = spark.createDataFrame(
        [("t", "Z", "1", 1, "D", "False", 0.0, 0.0, 1, ts(9)), ("t", "Z", "1", 2, "D", "False", 0.0, 0.0, 2, ts(11))],
        schemas.POINT_LOG,
    )
    day_changes = spark.createDataFrame([("day_type", "D", "any day", ts(1))], schemas.LOOKUP_CHANGES)
    got = enrich.enrich_as_of(pts, changes.unionByName(day_changes), "written_at", schemas.POINT_LOG_COLUMNS).collect()
    assert [(r.seq, r.call_id) for r in got] == [(2, "later")]


# ------------------------------------------------------------------ keyed view


def test_upsert_latest(spark):
    rows = [
        ("t1", "C", "x", 100, "A", "False", 1.0, 1.0, 1, None),
        ("t1", "C", "x", 115, "A", "False", 2.0, 2.0, 2, None),
        ("t1", "C", "x", 115, "A", "False", 3.0, 3.0, 3, None),
        ("t1", "C", "x", None, "A", "False", 4.0, 4.0, 4, None),
    ]
    log = spark.createDataFrame(rows, schemas.POINT_LOG)
    latest = {r.timestamp_trip_id: r for r in points.upsert_latest(log).collect()}
    assert set(latest) == {100, 115} and latest[115].lon == 3.0
    again = {r.timestamp_trip_id: r for r in points.upsert_latest(log.unionByName(log)).collect()}
    assert again == latest


def test_quality_report_has_every_check(spark):
    log = spark.createDataFrame(
        [("t", None, None, None, None, None, None, None, 1, None)] * 2, schemas.POINT_LOG
    )
    got = {r.check_name: r.n_rows for r in points.point_quality_report(log).collect()}
    assert len(got) == 8
    assert got["null_timestamp"] == 2 and got["repeated_row"] == 1 and got["flag_true"] == 0


def test_different_rows_with_one_seq_are_not_repeats(spark):
    def row(seq, lon, lat):
        point = {"trip_id": "t", "timestamp_trip_id": 1, "missing_data": "False", "lon": lon, "lat": lat, "seq": seq}
        return tuple(point.get(c) for c in schemas.POINT_LOG_COLUMNS)

    rows = [row(seq, *at) for seq in (1, None) for at in ((1.0, 2.0), (2.0, 1.0), (3.0, None), (None, 3.0), (None, 3.0))]
    got = {r.check_name: r.n_rows for r in points.point_quality_report(spark.createDataFrame(rows, schemas.POINT_LOG)).collect()}
    assert got["repeated_row"] == 2 and got["null_position"] == 6


def test_trip_table_columns(trip_points):
    assert trips.trip_distance(trip_points).columns == ["trip_id", "taxi_id", "distance"]


# ------------------------------------------------------------------ summaries and glitches

GLITCH_ROWS = [
    # seq, trip_id, taxi_id, timestamp_trip_id, missing_data, lon, lat
    (1, "g1", "x1", 100, "False", -8.61, 41.14),
    (2, "g1", "x1", 110, "False", -8.61, 41.15),  # 1.11 km in 10 s: 400 km/h
    (3, "g1", "x1", 110, "False", -8.60, 41.15),  # moves within the same second
    (4, "g1", "x1", 4000, "False", -8.60, 41.16),  # slow leg across a slice boundary
    (5, "g1", "x1", 4000, "False", -8.60, 41.16),  # replayed write: zero-length leg
    (6, "g1", "x1", 4010, "True", 0.0, 0.0),  # incomplete: ignored
    (7, "g2", None, 500, "False", -8.61, 41.14),  # one point, no taxi
]


@pytest.mark.parametrize("slice_seconds", [3600, 10])
def test_speed_outliers(spark, slice_seconds):
    got = trips.speed_outliers(point_log(spark, GLITCH_ROWS), slice_seconds=slice_seconds).collect()
    by_seq = {(r.from_seq, r.to_seq): r for r in got}
    assert set(by_seq) == {(1, 2), (2, 3)}
    assert by_seq[(1, 2)].reason == "too_fast" and close(by_seq[(1, 2)].speed_kmh, 1.112124 * 360, 1e-3)
    assert by_seq[(2, 3)].reason == "no_time" and by_seq[(2, 3)].speed_kmh is None
    assert by_seq[(2, 3)].seconds == 0


def test_trip_summary_and_daily(spark):
    summary = trips.trip_summary(point_log(spark, GLITCH_ROWS), slice_seconds=10)
    rows = {r.trip_id: r for r in summary.collect()}
    g1, g2 = rows["g1"], rows["g2"]
    assert (g1.taxi_id, g1.n_points, g1.first_ts, g1.last_ts, g1.duration_s) == ("x1", 5, 100, 4000, 3900)
    assert close(g1.avg_speed_kmh, g1.distance * 3600 / 3900)
    assert (g2.taxi_id, g2.n_points, g2.distance, g2.avg_speed_kmh) == (None, 1, 0.0, None)
    daily = {r.taxi_id: r for r in fleet.taxi_daily_distance(summary).collect()}
    assert str(daily["x1"].day) == "1970-01-01" and daily["x1"].trip_count == 1
    assert daily[None].trip_count == 1 and daily[None].avg_distance == 0.0


def test_daily_distance_ignores_session_time_zone(spark):
    # Made-up trips starting just before and just after midnight UTC.
    rows = [
        (1, "d1", "x1", 86399, "False", -8.61, 41.14),
        (2, "d1", "x1", 86460, "False", -8.61, 41.15),
        (3, "d2", "x1", 86400, "False", -8.61, 41.14),
    ]
    summary = trips.trip_summary(point_log(spark, rows))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        days = {}
        for tz in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            days[tz] = sorted((str(r.day), r.trip_count) for r in fleet.taxi_daily_distance(summary).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert days["UTC"] == [("1970-01-01", 1), ("1970-01-02", 1)]
    assert days["America/Los_Angeles"] == days["UTC"] == days["Asia/Tokyo"]


def test_compacted_keyed_table_sorts_before_a_new_run(spark, scratch_dir):
    import uuid

    from taxitrace.sources import KeyedTable

    # Made-up trip rows.
    base = os.path.join(scratch_dir, f"keyed-{uuid.uuid4().hex[:8]}")
    old = KeyedTable(spark, os.path.join(base, "old"), schemas.TRIPS, ["trip_id"])
    old.write(spark.createDataFrame([("a", "x1", 1.0), ("b", "x1", 2.0)], schemas.TRIPS), 7)
    old.write(spark.createDataFrame([("a", "x1", 1.5)], schemas.TRIPS), 8)
    new = KeyedTable(spark, os.path.join(base, "new"), schemas.TRIPS, ["trip_id"])
    assert old.compact_into(new, -1) == 2
    new.write(spark.createDataFrame([("b", "x2", 2.5)], schemas.TRIPS), 0)
    got = {r.trip_id: (r.taxi_id, r.distance) for r in new.read().collect()}
    assert got == {"a": ("x1", 1.5), "b": ("x2", 2.5)}
    assert {r.trip_id for r in new.read(without_version=0).collect()} == {"a", "b"}


def test_a_new_checkpoint_keeps_stored_rows_and_the_latest_write_wins(spark, scratch_dir):
    """Rows are made up for the test."""
    from taxitrace.sources import KeyedTable
    from taxitrace.sources.keyed import stream_version

    base = os.path.join(scratch_dir, "rerun")
    table = KeyedTable(spark, os.path.join(base, "trips"), schemas.TRIPS, ["trip_id"])

    def stream(name, rows):
        source = os.path.join(base, f"in-{name}")
        spark.createDataFrame(rows, schemas.TRIPS).coalesce(1).write.parquet(source)
        query = (
            spark.readStream.schema(schemas.TRIPS)
            .parquet(source)
            .writeStream.foreachBatch(lambda df, i: table.write(df, stream_version(df, i)) and None)
            .option("checkpointLocation", os.path.join(base, f"checkpoint-{name}"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    stream("one", [("a", "t", 1.0), ("b", "t", 1.0)])
    table.write(spark.createDataFrame([("b", "t", 2.0)], schemas.TRIPS), 10**15)
    stream("two", [("b", "t", 3.0), ("c", "t", 3.0)])
    assert {(r.trip_id, r.distance) for r in table.read().collect()} == {("a", 1.0), ("b", 3.0), ("c", 3.0)}
    table.write(spark.createDataFrame([], schemas.TRIPS), 10**15)
    assert table.read_version(10**15).count() == 0
