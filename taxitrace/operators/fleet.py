"""Per-taxi and per-code roll-ups of trip lengths.

All roll-ups are single aggregates: the partial step runs before the shuffle,
so a taxi that owns a large share of the trips (a shared fleet account, say)
sends one partial row per map task, not its trips.  A null taxi id is a group
of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxitrace.sources.small import broadcast_if_small


def taxi_distance_stats(trips: DataFrame) -> DataFrame:
    """Per taxi: total km, number of trips (zero-length included) and mean km."""
    return trips.groupBy("taxi_id").agg(
        F.sum("distance").alias("total_distance"),
        F.count(F.lit(1)).alias("trip_count"),
    ).select(
        "taxi_id",
        "total_distance",
        "trip_count",
        (F.col("total_distance") / F.col("trip_count")).alias("avg_distance"),
    )


def taxi_total_distance(trips: DataFrame) -> DataFrame:
    return trips.groupBy("taxi_id").agg(F.sum("distance").alias("total_distance"))


def taxi_trip_count(trips: DataFrame) -> DataFrame:
    return trips.groupBy("taxi_id").agg(F.count(F.lit(1)).alias("trip_count"))


def taxi_avg_distance(trips: DataFrame) -> DataFrame:
    """Mean trip length per taxi; one-point trips count as 0 km and lower the mean."""
    return trips.groupBy("taxi_id").agg(F.avg("distance").alias("avg_distance"))


def taxi_daily_distance(summary: DataFrame) -> DataFrame:
    """Per taxi and UTC day of trip start: trips, total km and mean km.

    Takes ``trips.trip_summary`` output.  The day is counted from the epoch
    seconds of the first fix, so it does not depend on the session time zone.
    """
    day = F.date_from_unix_date(F.floor(F.col("first_ts") / F.lit(86400)).cast("int"))
    return (
        summary.groupBy("taxi_id", day.alias("day"))
        .agg(F.count(F.lit(1)).alias("trip_count"), F.sum("distance").alias("total_distance"))
        .select(
            "taxi_id",
            "day",
            "trip_count",
            "total_distance",
            (F.col("total_distance") / F.col("trip_count")).alias("avg_distance"),
        )
    )


def taxi_count_avg(trips: DataFrame) -> DataFrame:
    """Trip count and mean trip length per taxi."""
    return trips.groupBy("taxi_id").agg(
        F.count(F.lit(1)).alias("trip_count"), F.avg("distance").alias("avg_distance")
    )


def taxi_distance_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact trip count and approximate median / 90th percentile of trip km per taxi.

    ``percentile_approx`` keeps a bounded sketch per group, merged across
    tasks, so even the largest taxi never needs its trips in one place.
    """
    return trips.groupBy("taxi_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.percentile_approx("distance", [0.5, 0.9], accuracy).alias("_q"),
    ).select("taxi_id", "trip_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def code_avg_distance(trips: DataFrame, code_col: str, lookup: DataFrame, out_id: str) -> DataFrame:
    """Trip count and mean km per known code, with the code's description.

    Trips are first reduced to one row per code (a handful of rows), then
    inner-joined to the lookup, so unknown and null codes drop out and the
    join never sees trip-sized input.
    """
    per_code = trips.groupBy(code_col).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("distance").alias("_total"),
    )
    joined = per_code.join(broadcast_if_small(lookup), per_code[code_col] == lookup["id"], "inner")
    return joined.select(
        F.col("id").alias(out_id),
        "description",
        "trip_count",
        (F.col("_total") / F.col("trip_count")).alias("avg_distance"),
    )
