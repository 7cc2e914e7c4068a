"""Whole-trip records: a polyline text ``[[lon,lat],[lon,lat],...]`` per trip.

A record is one row however long its polyline, so every operator here is a
row-local projection with array functions -- pairs are extracted with one
regular expression and legs are summed with ``zip_with`` / ``aggregate``.
Nothing is exploded unless the output asks for one row per point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxitrace.functions.text import parse_decimal, parse_long, strip_control_edges
from taxitrace.operators.cells import cell
from taxitrace.operators.trips import leg_km

# One "[lon,lat]" pair of a polyline; groups 1 and 2 are the two numbers.
PAIR_PATTERN = r"\[([^\[\],]*),([^\[\],]*)\]"
# Seconds between consecutive fixes of a polyline.
FIX_INTERVAL_SECONDS = 15


def polyline_first_point(records: DataFrame) -> DataFrame:
    """First longitude and latitude of each record (repeats kept); unparsable rows dropped."""
    parts = F.split(F.translate(F.col("polyline"), '"[]', " "), ",", -1)
    out = records.select(
        "trip_id", "call_type", "taxi_id", "start_time", "day_type", "missing_data",
        parse_decimal(F.get(parts, 0)).alias("lon"),
        parse_decimal(F.get(parts, 1)).alias("lat"),
    )
    return out.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())


def polyline_pairs(polyline: Column) -> Column:
    """``array<struct<lon, lat>>`` of the pairs of a polyline, in list order."""
    lons = F.regexp_extract_all(polyline, F.lit(PAIR_PATTERN), 1)
    lats = F.regexp_extract_all(polyline, F.lit(PAIR_PATTERN), 2)
    return F.transform(
        F.arrays_zip(lons.alias("lon"), lats.alias("lat")),
        lambda p: F.struct(parse_decimal(p["lon"]).alias("lon"), parse_decimal(p["lat"]).alias("lat")),
    )


def _fixes(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns``, number, fix time and position texts of each pair of each distinct record."""
    staged = records.distinct().select(
        *columns,
        parse_long(F.col("start_time")).alias("_start"),
        F.arrays_zip(
            F.regexp_extract_all("polyline", F.lit(PAIR_PATTERN), 1).alias("lon"),
            F.regexp_extract_all("polyline", F.lit(PAIR_PATTERN), 2).alias("lat"),
        ).alias("_pairs"),
    )
    exploded = staged.where(F.col("_start").isNotNull()).select(*columns, "_start", F.posexplode("_pairs").alias("point_no", "_pt"))
    return exploded.select(
        *columns,
        F.col("point_no").cast("int").alias("point_no"),
        (F.col("_start") + F.lit(FIX_INTERVAL_SECONDS) * F.col("point_no")).alias("timestamp_trip_id"),
        F.col("_pt.lon").alias("lon"),
        F.col("_pt.lat").alias("lat"),
    )


def polyline_points(records: DataFrame) -> DataFrame:
    """One GPS point per pair of each distinct record, with its fix time."""
    fixes = _fixes(records, ["trip_id", "taxi_id", "call_type", "day_type", "missing_data"])
    return fixes.withColumns({"lon": parse_decimal(F.col("lon")), "lat": parse_decimal(F.col("lat"))})


def replay_messages(records: DataFrame) -> DataFrame:
    """Each fix of the records as the wire line that a taxi would have sent.

    Returns msg_key (the taxi), value (nine comma-separated fields, the position
    last and in double quotes) and timestamp_trip_id, by which the line is due.
    Texts are copied as they are; missing ones are empty.
    """
    before, after = ["trip_id", "call_type", "origin_call", "origin_stand", "taxi_id"], ["day_type", "missing_data"]
    fixes = _fixes(records, before + after)
    position = F.concat(
        F.lit('"['), strip_control_edges(F.col("lon")), F.lit(", "), strip_control_edges(F.col("lat")), F.lit(']"')
    )

    def texts(names: Sequence[str]) -> list[Column]:
        return [F.coalesce(name, F.lit("")) for name in names]

    return fixes.select(
        F.col("taxi_id").alias("msg_key"),
        F.concat_ws(",", *texts(before), F.col("timestamp_trip_id").cast("string"), *texts(after), position).alias("value"),
        "timestamp_trip_id",
    )


def path_km(pairs: Column, **leg_opts) -> Column:
    """Sum of great-circle legs along an ``array<struct<lon, lat>>``, in order; 0.0 for one pair."""
    n = F.size(pairs)
    starts = F.slice(pairs, 1, n - 1)
    ends = F.slice(pairs, 2, n - 1)
    legs = F.zip_with(starts, ends, lambda a, b: leg_km(a, b, **leg_opts))
    return F.aggregate(legs, F.lit(0.0), lambda acc, x: acc + x)


def _measurable() -> Column:
    """Whether a record is complete and has at least one pair."""
    return (F.col("missing_data") == F.lit("False")) & F.col("polyline").rlike(PAIR_PATTERN)


def polyline_trip_distance(records: DataFrame) -> DataFrame:
    """Length of each distinct complete record with at least one pair."""
    # The search stops at the first pair; all pairs are extracted once, after the filter.
    distinct = records.where(_measurable()).distinct()
    staged = distinct.select("trip_id", "taxi_id", polyline_pairs(F.col("polyline")).alias("_pairs"))
    return staged.select(
        "trip_id",
        "taxi_id",
        F.size("_pairs").cast("int").alias("n_points"),
        path_km(F.col("_pairs")).alias("distance"),
    )


def polyline_taxi_avg_distance(records: DataFrame) -> DataFrame:
    """Trip count and mean length per taxi, measured straight from the records."""
    return polyline_trip_distance(records).groupBy("taxi_id").agg(
        F.count(F.lit(1)).alias("trip_count"), F.avg("distance").alias("avg_distance")
    )


def _measured(fullest: DataFrame, *columns: str) -> DataFrame:
    """``columns``, cells of the first and last pair, seconds and km of each record (polyline and its number of pairs, n)."""
    paths = fullest.select(*columns, "n", polyline_pairs(F.col("polyline")).alias("pairs"))
    start, end = F.element_at("pairs", 1), F.element_at("pairs", -1)
    return paths.select(
        *columns,
        cell(start["lon"]).alias("from_x"),
        cell(start["lat"]).alias("from_y"),
        cell(end["lon"]).alias("to_x"),
        cell(end["lat"]).alias("to_y"),
        (F.lit(FIX_INTERVAL_SECONDS) * (F.col("n") - 1)).alias("seconds"),
        path_km(F.col("pairs")).alias("km"),
    )


def exported_trips(records: DataFrame) -> DataFrame:
    """One row per trip with a complete record: trip_id, taxi_id, the cells of its first and last pair, seconds and km.

    A trip that was exported several times counts once, by its record with the
    most pairs (then the greatest polyline text; of equal ones, the smallest
    taxi_id).  An unreadable coordinate gives a null cell.
    """
    tracks = records.where(_measurable()).groupBy("trip_id", "polyline").agg(F.min("taxi_id").alias("taxi_id"))
    fullest = F.struct(F.regexp_count("polyline", F.lit(PAIR_PATTERN)).alias("n"), "polyline", "taxi_id")
    return _measured(tracks.groupBy("trip_id").agg(F.max(fullest).alias("_best")).select("trip_id", "_best.*"), "trip_id", "taxi_id")


def origin_destination_matrix(records: DataFrame) -> DataFrame:
    """Number, mean duration and mean length of the trips between each two cells of the city.

    A trip that was exported several times counts once, by its record with the
    most pairs (then the greatest polyline text).  Its cells are those of its
    first and last pair; an unreadable coordinate gives a null cell.
    """
    fullest = F.struct(F.regexp_count("polyline", F.lit(PAIR_PATTERN)).alias("n"), "polyline")
    longest = records.where(_measurable()).groupBy("trip_id").agg(F.max(fullest).alias("_best"))
    return _measured(longest.select("_best.*")).groupBy("from_x", "from_y", "to_x", "to_y").agg(
        F.count("*").alias("n_trips"), F.avg("seconds").alias("mean_duration_s"), F.avg("km").alias("mean_km")
    )
