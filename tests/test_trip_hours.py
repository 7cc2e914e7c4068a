"""Hourly trip summaries in keyed state: results, restarts, and what each batch reads again."""

import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from compare import data_root
from taxitrace.streaming import trip_hours
from taxitrace.streaming.sources import point_stream

SAMPLE = os.path.join(data_root(), "sf0.001")


def started(spark, src, run):
    query = trip_hours.start_trip_hours(
        point_stream(spark, src, options={"maxFilesPerTrigger": "1"}), *(os.path.join(run, x) for x in ("hours", "trips", "ckpt")), trigger={"availableNow": True}
    )
    query.awaitTermination()
    return [p["observedMetrics"][trip_hours.METRICS].asDict() for p in query.recentProgress if p["numInputRows"]]


def test_only_late_and_corrected_points_have_stored_ones_read_again(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(run, "src")
    os.makedirs(src)
    schema = pq.read_schema(os.path.join(SAMPLE, "gps_points.parquet"))

    def deliver(number, fixes):
        # Made-up points of one trip: (fix time, seq, complete).
        rows = [
            dict(trip_id="t", call_id="C", taxi_id=f"x{seq}", timestamp_trip_id=ts, day_id="A", missing_data=str(not whole), lon=-8.6 + seq / 1e3, lat=41.1, seq=seq, written_at=None)
            for ts, seq, whole in fixes
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(src, f"{number:02d}.parquet"))

    for batch in range(6):
        deliver(batch, [(600 * batch + 15 * i, 100 * batch + i, True) for i in range(20)])
    # A late point, a fix withdrawn, and a point of a new hour.
    deliver(6, [(7, 1000, True)])
    deliver(7, [(3000, 1001, False)])
    deliver(8, [(7200, 1002, True)])
    got = started(spark, src, run)
    assert [m["points_received"] for m in got] == [20] * 6 + [1] * 3
    assert [m["points_reread"] for m in got] == [0] * 6 + [120, 121, 0]
    rows = {r.hour_start: r for r in trip_hours.hour_table(spark, os.path.join(run, "hours")).read().collect()}
    assert {h: r.n_points for h, r in rows.items()} == {0: 120, 7200: 1} and rows[0].taxi_id == "x0"


def test_summaries_join_in_any_grouping():
    rng = random.Random(1)
    points = [trip_hours.Point(i, rng.randrange(1000), rng.uniform(-9, -8), rng.uniform(41, 42), f"x{i}", i % 5 > 0) for i in range(40)]
    whole = trip_hours.measured(points)
    for cut in range(41):
        parts = trip_hours.joined((trip_hours.measured(points[:cut]), trip_hours.measured(points[cut:])))
        assert parts[:7] == whole[:7] and parts[8:] == whole[8:] and abs(parts.km - whole.km) < 1e-9
