"""Trips as even tracks: one position every few seconds, without glitches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxitrace.operators.trips import MAX_TAXI_KMH, TS, consecutive_points, keyed_points, leg_km

STEP_SECONDS = 15
MAX_GAP_SECONDS = 600


def position_glitches(points: DataFrame, *, max_kmh: float = MAX_TAXI_KMH) -> DataFrame:
    """trip_id and time of the points that no taxi can have reached and left again.

    Both the leg to the point and the leg from it are faster than ``max_kmh``.
    ``points`` has one row per (trip_id, timestamp_trip_id).
    """
    before, here = F.col("before"), F.col("here")
    seconds = here[TS].cast("double") - before[TS].cast("double")
    fast = consecutive_points(points).where(leg_km(before, here) * 3600 / seconds > max_kmh)
    reached = fast.select("trip_id", here[TS].alias(TS))
    return reached.join(fast.select("trip_id", before[TS].alias(TS)), ["trip_id", TS])


def resample_trips(
    points: DataFrame,
    *,
    step_seconds: int = STEP_SECONDS,
    max_gap_seconds: int = MAX_GAP_SECONDS,
    max_kmh: float = MAX_TAXI_KMH,
) -> DataFrame:
    """Each trip's position every ``step_seconds`` from its first point on.

    Works on the keyed view of the point log, without positions off the globe
    and glitches.  Between two points at most ``max_gap_seconds`` apart a
    position is interpolated in time; longer gaps stay open.  ``measured`` tells
    a point's own position from an interpolated one.
    """
    on_globe = F.col("lon").between(-180.0, 180.0) & F.col("lat").between(-90.0, 90.0)
    kept = keyed_points(points).where(on_globe).select("trip_id", TS, "lon", "lat")
    # A trip's first and last point are never glitches, so they can be taken before those are left out.
    ends = kept.groupBy("trip_id").agg(F.min(TS).alias("start"), F.max(F.struct(TS, "lon", "lat")).alias("before"))
    steady = kept.join(position_glitches(kept, max_kmh=max_kmh), ["trip_id", TS], "left_anti")
    legs = consecutive_points(steady).join(ends.select("trip_id", "start"), "trip_id")
    legs = legs.unionByName(ends.withColumn("here", F.lit(None).cast(legs.schema["here"].dataType)))

    before, here = F.col("before"), F.col("here")
    first = before[TS] + F.pmod(F.col("start") - before[TS], F.lit(step_seconds))
    seconds = here[TS] - before[TS]
    # A leg covers its earlier point and what lies between; the trip's last point stands alone.
    stop = F.when(seconds <= max_gap_seconds, here[TS] - 1).otherwise(before[TS])
    steps = legs.select("before", "here", "trip_id", first.alias("first"), stop.alias("stop")).where("first <= stop")
    placed = steps.withColumn(TS, F.explode(F.sequence("first", "stop", F.lit(step_seconds).cast("long"))))
    measured = F.col(TS) == before[TS]

    def position(axis: str) -> Column:
        passed = (F.col(TS) - before[TS]) / seconds
        return F.when(measured, before[axis]).otherwise(before[axis] + (here[axis] - before[axis]) * passed)

    return placed.select("trip_id", TS, position("lon").alias("lon"), position("lat").alias("lat"), measured.alias("measured"))
