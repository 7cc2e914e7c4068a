"""Physical plans: filters reach the scan, columns are pruned, shuffles are few, no Python."""

import contextlib
import io
import os
import re

import pytest

from compare import data_root
from taxitrace.operators import enrich, polyline, trips, wire
from taxitrace.sources import read_named

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def exchanges(plan: str) -> int:
    return len(re.findall(r"Arguments: hashpartitioning", plan))


@pytest.fixture(scope="module")
def tables(spark):
    base = os.path.join(data_root(), "sf0.001")
    return {name: read_named(spark, base, name) for name in ("gps_points", "gps_messages", "trip_records", "call_type", "day_type")}


def test_trip_distance_pushes_the_filter_and_prunes_columns(tables):
    plan = plan_of(trips.trip_distance(tables["gps_points"]))
    assert "EqualTo(missing_data,False)" in plan
    read_schema = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    for unused in ("call_id", "day_id", "written_at"):
        assert unused not in read_schema
    assert not any(node in plan for node in PYTHON_NODES)
    # Collapse copies, slice window, slice stitching.
    assert exchanges(plan) == 3


def test_window_computes_each_lag_once(tables):
    plan = plan_of(trips.trip_distance(tables["gps_points"]))
    windows = re.findall(r"\(\d+\) Window\n(?:.*\n){1,2}Arguments: (.*)", plan)
    assert windows and all(args.count("lag(") == 1 for args in windows)


def test_taxi_rollup_adds_one_exchange(tables):
    from taxitrace.operators import fleet

    plan = plan_of(fleet.taxi_avg_distance(trips.trip_distance(tables["gps_points"])))
    assert exchanges(plan) == 4
    assert "partial_avg" in plan


def test_lookup_joins_are_broadcast(tables):
    plan = plan_of(enrich.enrich_points(tables["gps_points"], tables["call_type"], tables["day_type"]))
    assert len(re.findall(r"\(\d+\) BroadcastHashJoin", plan)) == 2
    assert "SortMergeJoin" not in plan


def test_parsing_is_one_pass_without_shuffle(tables):
    plan = plan_of(wire.parse_messages(tables["gps_messages"]))
    assert exchanges(plan) == 0
    assert len(re.findall(r"\(\d+\) Scan parquet", plan)) == 1
    assert not any(node in plan for node in PYTHON_NODES)


def test_polyline_lengths_need_no_window(tables):
    plan = plan_of(polyline.polyline_trip_distance(tables["trip_records"]))
    assert "Window" not in plan
    assert exchanges(plan) == 1  # the distinct of whole records


@pytest.mark.parametrize("build", ["legs", "outliers", "late"])
def test_points_are_shuffled_once(spark, tables, build):
    """Without broadcasts, a single exchange carries points; the others carry one row per slice of a trip."""
    from taxitrace.operators import diagnostics

    pts = tables["gps_points"]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = {"legs": trips.trip_legs, "outliers": trips.speed_outliers, "late": diagnostics.out_of_order_points}[build](pts)
        plan = plan_of(df)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    carried = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert len([columns for columns in carried if re.search(r"\bseq#", columns)]) == 1


def test_quality_report_shuffles_two_columns_and_a_count(tables):
    from taxitrace.operators.points import point_quality_report

    plan = plan_of(point_quality_report(tables["gps_points"]))
    carried = re.findall(r"\(\d+\) Exchange\nInput \[(\d+)\]: \[seq#", plan)
    assert carried == ["3"]
