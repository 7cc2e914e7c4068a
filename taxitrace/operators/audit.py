"""Compare a stored trip table with the trips that the points give now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxitrace.operators.trips import keyed_trip_distance

STATUSES = ("missing", "changed", "incomplete", "no_points")
TOLERANCE_KM = 0.001


def audit_trips(points: DataFrame, stored: DataFrame) -> DataFrame:
    """Trips on which the stored table and the keyed points disagree, with both rows' values.

    status is ``missing`` (not stored), ``changed`` (another taxi, or a length
    that differs by more than a metre), ``incomplete`` (stored, but none of its
    points is complete) or ``no_points`` (stored, but the trip has no point).
    """
    new = keyed_trip_distance(points).select(
        "trip_id", F.col("taxi_id").alias("new_taxi_id"), F.col("distance").alias("new_distance"), F.lit(True).alias("is_new")
    )
    seen = points.select("trip_id").distinct().withColumn("is_seen", F.lit(True))
    old = stored.select(
        "trip_id", F.col("taxi_id").alias("stored_taxi_id"), F.col("distance").alias("stored_distance"), F.lit(True).alias("is_stored")
    ).join(seen, "trip_id", "left")
    a, b = F.col("stored_distance"), F.col("new_distance")
    # NaN counts as greater than any number, so it differs from all but NaN.
    moved = ~a.eqNullSafe(b) & F.coalesce(F.abs(a - b) > TOLERANCE_KM, F.lit(True))
    status = (
        F.when(F.col("is_stored").isNull(), "missing")
        .when(F.col("is_new").isNotNull(), F.when(moved | ~F.col("stored_taxi_id").eqNullSafe(F.col("new_taxi_id")), "changed"))
        .when(F.col("is_seen").isNotNull(), "incomplete")
        .otherwise("no_points")
    )
    return (
        old.join(new, "trip_id", "full")
        .withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select("trip_id", "status", "stored_taxi_id", "new_taxi_id", "stored_distance", "new_distance")
    )
