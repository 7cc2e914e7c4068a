"""Data-quality diagnostics on the point log: ties, mixed taxis, late arrivals.

Each is a small number of aggregates whose partial step collapses repeated
rows before the shuffle; the arrival-order check splits a trip's rows into
seq slices so that no trip has to fit in one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


TS = "timestamp_trip_id"
# Width, in seq values, of one window partition of a trip's arrival order.
SEQ_SLICE = 1 << 20


def timestamp_ties(points: DataFrame) -> DataFrame:
    """(trip, timestamp) keys reported at two or more distinct positions."""
    keyed = points.where(F.col(TS).isNotNull())
    per_position = keyed.groupBy("trip_id", TS, "lon", "lat").agg(
        F.count(F.lit(1)).alias("_n"), F.min("seq").alias("_min"), F.max("seq").alias("_max")
    )
    has_position = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    per_key = per_position.groupBy("trip_id", TS).agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.when(has_position, F.lit(1))).alias("n_positions"),
        F.min("_min").alias("first_seq"),
        F.max("_max").alias("last_seq"),
    )
    return per_key.where(F.col("n_positions") >= 2).select(
        "trip_id", TS, F.col("n_rows").cast("long"), "n_positions", "first_seq", "last_seq"
    )


def mixed_taxi_trips(points: DataFrame) -> DataFrame:
    """Trips whose rows name two or more distinct taxi ids."""
    per_taxi = points.where(F.col("taxi_id").isNotNull()).groupBy("trip_id", "taxi_id").agg(
        F.min("seq").alias("_first_seq")
    )
    per_trip = per_taxi.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("n_taxis"),
        F.sort_array(F.collect_list("taxi_id")).alias("taxi_ids"),
        F.min(F.struct("_first_seq", "taxi_id")).alias("_first"),
    )
    return per_trip.where(F.col("n_taxis") >= 2).select(
        "trip_id", "n_taxis", "taxi_ids", F.col("_first.taxi_id").alias("first_taxi_id")
    )


def out_of_order_points(points: DataFrame, seq_slice: int = SEQ_SLICE) -> DataFrame:
    """Per trip, rows that arrived after a row taken later in time, and the worst lag.

    A row is late when some row of the trip with a smaller seq has a greater
    timestamp; its lag is the largest such difference.  The running maximum
    of timestamps in arrival order is computed per (trip, seq slice) and
    stitched across slices with a window over the slice maxima.
    """
    rows = points.where(F.col(TS).isNotNull()).select(
        "trip_id", TS, "seq", F.floor(F.col("seq") / F.lit(float(seq_slice))).cast("long").alias("_s")
    )
    earlier_slices = Window.partitionBy("trip_id").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("trip_id", "_s").agg(F.max(TS).alias("_smax"))
    slices = slices.select("trip_id", "_s", F.max("_smax").over(earlier_slices).alias("_before_slices"))
    in_slice = Window.partitionBy("trip_id", "_s").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    placed = rows.join(slices, ["trip_id", "_s"]).withColumn("_before_in", F.max(TS).over(in_slice))
    before = F.greatest("_before_in", "_before_slices")
    late = before > F.col(TS)
    per_trip = placed.groupBy("trip_id").agg(
        F.count("*").alias("n_rows"), F.count_if(late).alias("n_late"), F.max(F.when(late, before - F.col(TS))).alias("max_lag_s")
    )
    return per_trip.where(F.col("n_late") > 0).select(
        "trip_id", F.col("n_rows").cast("long"), F.col("n_late").cast("long"), F.col("max_lag_s").cast("long")
    )
