"""Laws the trip analyses must obey on the sample tables, whatever the plan."""

import os

import pytest
from pyspark.sql import functions as F
from compare import data_root
from taxitrace.functions.geo import great_circle_km
from taxitrace.operators import fleet, trips
from taxitrace.sources import read_named


@pytest.fixture(scope="module")
def sample(spark):
    return read_named(spark, os.path.join(data_root(), "sf0.001"), "gps_points")


def rows(df):
    return sorted((r.trip_id, r.taxi_id, round(r.distance, 6)) for r in df.collect())


def test_row_order_and_partitioning_do_not_matter(sample):
    base = rows(trips.trip_distance(sample))
    shuffled = sample.repartition(7).orderBy(F.rand(seed=3))
    assert rows(trips.trip_distance(shuffled)) == base


def test_reversing_time_keeps_length(sample):
    reversed_time = sample.withColumn("timestamp_trip_id", -F.col("timestamp_trip_id")).withColumn("seq", -F.col("seq"))
    a = {t: d for t, _, d in rows(trips.trip_distance(sample))}
    b = {t: d for t, _, d in rows(trips.trip_distance(reversed_time))}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) < 1e-6 for k in a)


def test_trip_at_least_its_end_to_end_leg(sample):
    traj = trips.trip_trajectory(sample).select(
        "trip_id",
        F.element_at("points", 1).alias("first"),
        F.element_at("points", -1).alias("last"),
    )
    ends = traj.select(
        "trip_id",
        great_circle_km(F.col("first.lon"), F.col("first.lat"), F.col("last.lon"), F.col("last.lat")).alias("direct"),
    )
    joined = trips.trip_distance(sample).join(ends, "trip_id")
    assert joined.where(F.col("distance") < F.col("direct") - 1e-9).count() == 0


def test_counts_sum_to_trips(sample):
    t = trips.trip_distance(sample)
    total = fleet.taxi_trip_count(t).agg(F.sum("trip_count")).first()[0]
    assert total == t.count()


def test_quantiles_within_rank_tolerance(sample):
    t = trips.trip_distance(sample)
    q = {r.taxi_id: r for r in fleet.taxi_distance_quantiles(t).collect()}
    per_taxi = {}
    for r in t.collect():
        per_taxi.setdefault(r.taxi_id, []).append(r.distance)
    for taxi, values in per_taxi.items():
        values.sort()
        n = len(values)
        assert q[taxi].trip_count == n
        for prob, v in ((0.5, q[taxi].p50), (0.9, q[taxi].p90)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            slack = max(1, 0.01 * n)
            assert any(abs(p - prob * n) <= slack for p in positions), (taxi, prob, v)
