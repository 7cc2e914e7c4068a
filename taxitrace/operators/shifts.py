"""Working shifts of taxis, rebuilt from their trips.

Trips of one taxi are ordered within an hour of their start only, so a taxi id
that stands for many cars doesn't end up in one task.  What an hour needs from
earlier ones is the latest end of their trips, and what a later hour needs from
it is one row for each shift: both are small enough to be ordered per taxi.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxitrace.operators.trips import keyed_points, measure_trips
from taxitrace.sources.workspace import cut_lineage

BREAK_SECONDS = 14_400
_SPAN_SECONDS = 3600


def taxi_shifts(points: DataFrame, *, break_seconds: int = BREAK_SECONDS) -> DataFrame:
    """One row per taxi and shift: its start and end, trips, seconds with a passenger, and km.

    Works on the keyed view of the point log.  A trip that starts more than
    ``break_seconds`` after the end of all earlier trips opens a new shift.
    Overlapping trips count once in busy_s.  Trips without a taxi are left out.
    """
    measured = measure_trips(keyed_points(points), ties="unique", extent=True).where(F.col("taxi_id").isNotNull())
    # Read twice below; far smaller than the points it comes from.
    trips = cut_lineage(
        measured.select(
            "taxi_id", "trip_id", "distance", F.col("first_ts").alias("start"), F.col("last_ts").alias("end"),
            F.floor(F.col("first_ts") / _SPAN_SECONDS).alias("span"),
        )
    )
    earlier_spans = Window.partitionBy("taxi_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    ends = trips.groupBy("taxi_id", "span").agg(F.max("end").alias("end"))
    ends = ends.select("taxi_id", "span", F.max("end").over(earlier_spans).alias("end_before"))

    in_span = Window.partitionBy("taxi_id", "span").orderBy("start", "trip_id")
    free_since = F.greatest("end_before", F.max("end").over(in_span.rowsBetween(Window.unboundedPreceding, -1)))
    opens = F.col("free_since").isNull() | (F.col("start") - F.col("free_since") > break_seconds)
    parts = (
        trips.join(ends, ["taxi_id", "span"])
        .withColumn("free_since", free_since)
        .withColumn("opened", F.max(F.when(opens, F.col("start"))).over(in_span.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("taxi_id", "span", "opened")
        .agg(
            F.max("end").alias("end"),
            F.count("*").alias("n_trips"),
            F.sum(F.greatest(F.col("end") - F.greatest("start", "free_since"), F.lit(0))).alias("busy_s"),
            F.sum("distance").alias("km"),
        )
    )
    # A part without an opening trip goes on with the last shift of earlier hours.
    so_far = Window.partitionBy("taxi_id").orderBy("span", "opened").rowsBetween(Window.unboundedPreceding, 0)
    return (
        parts.withColumn("shift_start", F.max("opened").over(so_far))
        .groupBy("taxi_id", "shift_start")
        .agg(
            F.max("end").alias("shift_end"),
            F.sum("n_trips").alias("n_trips"),
            F.sum("busy_s").alias("busy_s"),
            F.sum("km").alias("km"),
        )
    )
