"""How many trips start at each taxi rank, hour by hour, and how many to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxitrace.functions.text import parse_long
from taxitrace.sources.workspace import cut_lineage

HOUR_SECONDS = 3600
WEEK_SECONDS = 604_800
WEEKS = 4


def rank_demand(records: DataFrame, *, weeks: int = WEEKS) -> DataFrame:
    """Departures per rank and hour beside the mean of the same hour in the ``weeks`` before.

    A trip counts once however often it was exported.  The last week of rows
    lies after the latest departure of any rank: it is the forecast and has a
    null n_trips.  ``expected`` is null where the records don't reach back far
    enough.  Ranks have no row for hours in which neither they nor the weeks
    before had a trip.
    """
    start = parse_long(F.col("start_time"))
    departures = records.where((F.col("origin_stand") != "") & start.isNotNull() & F.col("trip_id").isNotNull()).select(
        "origin_stand", (start - F.pmod(start, F.lit(HOUR_SECONDS))).alias("hour_start"), "trip_id"
    )
    # One row per rank and hour from here on; read for its span and for the result.
    counts = cut_lineage(departures.distinct().groupBy("origin_stand", "hour_start").agg(F.count("*").alias("n")))
    span = counts.agg(F.min("hour_start").alias("first"), F.max("hour_start").alias("last")).first()
    first, last = F.lit(span["first"]).cast("long"), F.lit(span["last"]).cast("long")
    # Each count is sent to its own hour and to the same hour of the weeks that look back on it.
    later = counts.withColumn("weeks_on", F.explode(F.sequence(F.lit(0), F.lit(weeks))))
    return (
        later.groupBy("origin_stand", (F.col("hour_start") + F.col("weeks_on") * F.lit(WEEK_SECONDS)).alias("hour_start"))
        .agg(
            F.sum(F.when(F.col("weeks_on") == 0, F.col("n")).otherwise(0)).alias("now"),
            F.sum(F.when(F.col("weeks_on") > 0, F.col("n")).otherwise(0)).alias("past"),
        )
        .where(F.col("hour_start") <= last + WEEK_SECONDS)
        .select(
            "origin_stand",
            "hour_start",
            F.when(F.col("hour_start") <= last, F.col("now")).alias("n_trips"),
            F.when(F.col("hour_start") >= first + weeks * WEEK_SECONDS, F.col("past") / F.lit(weeks)).alias("expected"),
        )
    )
