"""Streaming jobs over several micro-batches: boundaries, restarts, crashes, lookup changes."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from compare import data_root
from taxitrace import schemas
from taxitrace.operators import trips
from taxitrace.streaming import ingest, trips as stream_trips
from taxitrace.streaming.sources import message_stream, point_stream

SAMPLE = "sf0.001"
ONE_FILE = {"maxFilesPerTrigger": "1"}
DRAIN = {"availableNow": True}


def sample_dir():
    return os.path.join(data_root(), SAMPLE)


def split_table(name, parts, out_dir, sort_by=None):
    """Write table ``name`` of the sample as ``parts`` files, in order, into ``out_dir``."""
    table = pq.read_table(os.path.join(sample_dir(), f"{name}.parquet"))
    if sort_by:
        table = table.sort_by(sort_by)
    os.makedirs(out_dir, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(out_dir, f"part-{i:03d}.parquet"))
    return out_dir


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def run_ingest(spark, src, run, **kw):
    q = ingest.start_ingest(
        message_stream(spark, src, options=ONE_FILE),
        os.path.join(run, "points"),
        os.path.join(run, "ckpt"),
        trigger=DRAIN,
        preview_rows=0,
        **kw,
    )
    q.awaitTermination()
    return q


def test_lookups_are_reread_every_batch(spark, run_dir):
    # Made-up lookup rows and messages: code Z becomes known between two runs.
    lookup_dir = os.path.join(run_dir, "call_type")
    day_dir = os.path.join(run_dir, "day_type")
    spark.createDataFrame([("C", "street")], schemas.LOOKUP).write.parquet(lookup_dir)
    spark.createDataFrame([("A", "normal")], schemas.LOOKUP).write.parquet(day_dir)
    src = os.path.join(run_dir, "src")
    msgs = [
        ("k", 't1,Z,,,1,100,A,False,"[-8.6, 41.1]"', 0, 0, None),
        ("k", 't1,C,,,1,115,A,False,"[-8.6, 41.2]"', 0, 1, None),
    ]
    spark.createDataFrame(msgs, schemas.MESSAGES).coalesce(1).write.parquet(os.path.join(src, "a"))
    lookups = ingest.Lookups(call_type=lookup_dir, day_type=day_dir)
    stream = dict(enriched_path=os.path.join(run_dir, "enriched"), lookups=lookups)

    def run():
        q = ingest.start_ingest(
            message_stream(spark, src, options={"recursiveFileLookup": "true"}),
            os.path.join(run_dir, "points"),
            os.path.join(run_dir, "ckpt"),
            trigger=DRAIN,
            preview_rows=0,
            **stream,
        )
        q.awaitTermination()

    run()
    spark.createDataFrame([("C", "street"), ("Z", "unclassified")], schemas.LOOKUP).write.mode("overwrite").parquet(
        lookup_dir
    )
    later = [("k", 't1,Z,,,1,130,A,False,"[-8.6, 41.3]"', 0, 2, None)]
    spark.createDataFrame(later, schemas.MESSAGES).coalesce(1).write.parquet(os.path.join(src, "b"))
    run()
    enriched = {r.timestamp_trip_id: r.call_id for r in ingest.stream_point_table(spark, stream["enriched_path"]).read().collect()}
    raw = ingest.stream_point_table(spark, os.path.join(run_dir, "points")).read()
    assert enriched == {115: "street", 130: "unclassified"}
    assert raw.count() == 3


def run_maintenance(spark, src, run, taxis=True):
    q = stream_trips.start_trip_maintenance(
        point_stream(spark, src, options=ONE_FILE),
        os.path.join(run, "points"),
        os.path.join(run, "trips"),
        os.path.join(run, "ckpt"),
        taxis_path=os.path.join(run, "taxis") if taxis else None,
        trigger=DRAIN,
    )
    q.awaitTermination()


def test_late_point_updates_a_measured_trip(spark, run_dir):
    # Made-up points of one trip; seq 3 arrives in a later micro-batch.
    def rows(items):
        return [(t, "C", "x1", ts, "A", "False", lon, lat, seq, None) for seq, t, ts, lon, lat in items]

    src = os.path.join(run_dir, "src")
    first = rows([(1, "t1", 130, -8.60, 41.15), (2, "t1", 100, -8.61, 41.14)])
    spark.createDataFrame(first, schemas.POINT_LOG).coalesce(1).write.parquet(os.path.join(src, "a"))
    opts = {"recursiveFileLookup": "true"}

    def run():
        q = stream_trips.start_trip_maintenance(
            point_stream(spark, src, options=opts),
            os.path.join(run_dir, "points"),
            os.path.join(run_dir, "trips"),
            os.path.join(run_dir, "ckpt"),
            trigger=DRAIN,
        )
        q.awaitTermination()
        return {r.trip_id: r.distance for r in stream_trips.KeyedTable(
            spark, os.path.join(run_dir, "trips"), schemas.TRIPS, ["trip_id"]).read().collect()}

    before = run()
    late = rows([(3, "t1", 115, -8.61, 41.15)])
    spark.createDataFrame(late, schemas.POINT_LOG).coalesce(1).write.parquet(os.path.join(src, "b"))
    after = run()
    assert abs(after["t1"] - 1.949541) < 1e-6 and before["t1"] != after["t1"]
    # An incomplete newer version of every key removes the trip.
    gone = [(t, c, x, ts, d, "True", lo, la, s + 10, w) for (t, c, x, ts, d, _, lo, la, s, w) in first + late]
    spark.createDataFrame(gone, schemas.POINT_LOG).coalesce(1).write.parquet(os.path.join(src, "c"))
    assert "t1" not in run()


def test_slice_state_follows_late_points_and_taxi_moves(spark, run_dir):
    """Batches fed straight to the maintenance function, 10-second slices.

    After every batch the trip and taxi tables equal the batch computation
    over all rows seen so far, and the slice table holds only the slices the
    batch touched in its own version.  All rows are made up for the test.
    """
    from taxitrace.operators import fleet

    def rows(items):
        return [(t, "C", x, ts, "A", flag, lon, lat, seq, None) for seq, t, x, ts, flag, lon, lat in items]

    batches = [
        # a trip over three slices and a one-point trip
        [(1, "t1", "x1", 100, "False", -8.61, 41.14), (2, "t1", "x9", 125, "False", -8.60, 41.15),
         (3, "t1", "x9", 141, "False", -8.59, 41.15), (4, "t2", "x2", 100, "False", -8.61, 41.14)],
        # late point inside the first slice of t1, and a new point for t2
        [(5, "t1", "x9", 105, "False", -8.62, 41.16), (6, "t2", "x2", 300, "False", -8.50, 41.10)],
        # t1's first-arrived point turns incomplete: t1 moves to the taxi of seq 2
        [(7, "t1", "x1", 100, "True", 0.0, 0.0), (8, "t1", "x9", 125, "False", -8.60, 41.16)],
        # every key of t2 turns incomplete: t2 and taxi x2 disappear
        [(9, "t2", "x2", 100, "True", 0.0, 0.0), (10, "t2", "x2", 300, "True", 0.0, 0.0)],
        # delivered out of arrival order: the stored seq 20 outranks seq 15
        [(20, "t3", "x7", 500, "True", 0.0, 0.0)],
        [(15, "t3", "x7", 500, "False", -8.61, 41.14), (16, "t3", "x7", 503, "False", -8.61, 41.15)],
        # in order after a slice that holds only an incomplete point
        [(30, "t3", "x7", 507, "False", -8.60, 41.15)],
    ]
    fn = stream_trips.TripMaintenance(
        spark, os.path.join(run_dir, "points"), os.path.join(run_dir, "trips"),
        os.path.join(run_dir, "taxis"), slice_seconds=10,
    )
    seen = []
    for batch_id, items in enumerate(batches):
        seen += items
        fn(spark.createDataFrame(rows(items), schemas.POINT_LOG), batch_id)
        everything = spark.createDataFrame(rows(seen), schemas.POINT_LOG)
        expected = {r.trip_id: (r.taxi_id, r.distance) for r in trips.keyed_trip_distance(everything).collect()}
        got = {r.trip_id: (r.taxi_id, r.distance) for r in fn.trips.read().collect()}
        assert set(got) == set(expected), batch_id
        for trip_id, (taxi, km) in expected.items():
            assert got[trip_id][0] == taxi and abs(got[trip_id][1] - km) < 1e-9, (batch_id, trip_id)
        want_taxis = {r.taxi_id: r.avg_distance for r in fleet.taxi_avg_distance(trips.keyed_trip_distance(everything)).collect()}
        got_taxis = {r.taxi_id: r.avg_distance for r in fn.taxis.read().collect()}
        assert set(got_taxis) == set(want_taxis), batch_id
        assert all(abs(got_taxis[k] - v) < 1e-9 for k, v in want_taxis.items())
        written = {(r.trip_id, r.fix_slice) for r in fn.slices.log().where(f"version = {batch_id}").collect()}
        assert written == {(t, ts // 10) for _, t, _, ts, *_ in items}, batch_id
        if batch_id == 1:
            assert set(got_taxis) == {"x1", "x2"}
        if batch_id == 3:
            assert set(got_taxis) == {"x9"}
    assert set(got_taxis) == {"x9", "x7"}


def test_console_preview_shows_at_most_ten_records_per_batch(spark, run_dir):
    src = split_table("gps_messages", 3, os.path.join(run_dir, "src"))
    shown = []
    fn = ingest.IngestBatch(spark, os.path.join(run_dir, "points"), show=lambda df, n: shown.append(len(df.take(n))))
    q = (
        message_stream(spark, src, options=ONE_FILE)
        .writeStream.foreachBatch(fn)
        .option("checkpointLocation", os.path.join(run_dir, "ckpt"))
        .trigger(**DRAIN)
        .start()
    )
    q.awaitTermination()
    assert len(shown) == 3 and all(0 < n <= 10 for n in shown)


@pytest.mark.parametrize("seed", [3, 11, 29])
def test_slice_state_matches_batch_on_random_deliveries(spark, run_dir, seed):
    """Random made-up points: rewrites, incomplete versions, seq out of delivery order."""
    import random

    from taxitrace.operators import fleet

    rnd = random.Random(seed)
    rows = []
    for seq in range(60):
        trip = f"r{rnd.randrange(3)}"
        flag = "True" if rnd.random() < 0.2 else "False"
        # Fix time mostly follows arrival; some points are late or repeat a time.
        ts = max(0, seq + rnd.choice([0, 0, 0, 1, -1, -4, -25]))
        rows.append((trip, "C", f"x{rnd.randrange(3)}", ts, "A", flag,
                     -8.6 + rnd.random() / 50, 41.1 + rnd.random() / 50, seq, None))
    # Mostly in seq order, with some rows delivered a few places late.
    order = sorted(range(len(rows)), key=lambda i: i + rnd.choice([0, 0, 0, 7, 15]))
    cuts = sorted(rnd.sample(range(1, len(rows)), 4))
    batches = [[rows[i] for i in order[a:b]] for a, b in zip([0, *cuts], [*cuts, len(rows)])]
    fn = stream_trips.TripMaintenance(
        spark, os.path.join(run_dir, "points"), os.path.join(run_dir, "trips"),
        os.path.join(run_dir, "taxis"), slice_seconds=10, block_seconds=20,
    )
    seen = []
    for batch_id, batch in enumerate(batches):
        seen += batch
        fn(spark.createDataFrame(batch, schemas.POINT_LOG), batch_id)
        measured = trips.keyed_trip_distance(spark.createDataFrame(seen, schemas.POINT_LOG))
        expected = {r.trip_id: (r.taxi_id, r.distance) for r in measured.collect()}
        got = {r.trip_id: (r.taxi_id, r.distance) for r in fn.trips.read().collect()}
        assert got.keys() == expected.keys(), (seed, batch_id)
        assert all(got[k][0] == v[0] and abs(got[k][1] - v[1]) < 1e-9 for k, v in expected.items()), (seed, batch_id)
        want = {r.taxi_id: r.avg_distance for r in fleet.taxi_avg_distance(measured).collect()}
        have = {r.taxi_id: r.avg_distance for r in fn.taxis.read().collect()}
        assert have.keys() == want.keys() and all(abs(have[k] - v) < 1e-9 for k, v in want.items()), (seed, batch_id)


def test_late_points_read_only_their_block_of_the_point_log(spark, run_dir):
    # Made-up points of one trip over three 20-second blocks.
    rows = [("b1", "C", "x1", ts, "A", "False", -8.6 + ts / 1e4, 41.1, seq, None) for seq, ts in enumerate(range(0, 60, 5))]
    fn = stream_trips.TripMaintenance(
        spark, os.path.join(run_dir, "points"), os.path.join(run_dir, "trips"), slice_seconds=10, block_seconds=20
    )
    fn(spark.createDataFrame(rows, schemas.POINT_LOG), 0)
    late = spark.createDataFrame([("b1", 2, 1)], "trip_id string, fix_slice long, fix_block long")
    files = fn.points.read(partition_values=[1], restrict=late.select("trip_id", "fix_slice")).inputFiles()
    assert files and all("/fix_block=1/" in f for f in files)
    stored = fn._stored_points(late)
    try:
        assert {r.timestamp_trip_id for r in stored.collect()} == {20, 25}
    finally:
        stored.unpersist()
