"""Trips rebuilt from time-ordered points: legs, lengths and trajectories.

Plan shape
----------
Ordering the points of a trip is a window, and a window partitioned by trip
alone sends a whole trip to one task: one long-running or mis-keyed trip (a
placeholder id shared by a third of the data) would then stall the job.  So
the ordered work runs on ``(trip_id, slice)``, where a slice is a fixed span
of fix time (an hour by default):

1. *Collapse* -- identical rows are combined with their multiplicity (or, with
   ``ties="last"``, each timestamp is reduced to its latest-arrived point) in
   an aggregate whose partial step runs before the shuffle.
2. *Slice window* -- ``lag`` over ``(trip_id, slice)`` ordered by
   ``(timestamp_trip_id, seq)`` pairs consecutive points; the legs of a slice
   are summed in the same partitioning (no extra exchange), keeping the slice's
   first and last point.
3. *Stitch* -- a window over the slice summaries of each trip (one row per
   slice, orders of magnitude smaller than the points) adds the leg that
   bridges consecutive slices, and the per-trip sum reuses that partitioning.

Every point is visited exactly as a single sorted pass would visit it, so the
lengths equal the sequential definition; only the floating-point summation
order differs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxitrace.functions.geo import EARTH_RADIUS_KM, great_circle_km
from taxitrace.operators.points import complete_points, is_complete, latest_by_key

TS = "timestamp_trip_id"
# Span of fix time, in seconds, handled by one window partition of a trip.
SLICE_SECONDS = 3600
TIES = ("all", "last", "unique")


def leg_km(
    start: Column,
    end: Column,
    *,
    fold_obtuse: bool = False,
    swap_axes: bool = False,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Great-circle km between two ``struct(lon, lat)`` columns.

    ``swap_axes=True`` reads the stored ``lon`` as latitude and ``lat`` as
    longitude, as readers with latitude-first axes did.
    """
    if swap_axes:
        return great_circle_km(
            start["lat"], start["lon"], end["lat"], end["lon"], fold_obtuse=fold_obtuse, radius_km=radius_km
        )
    return great_circle_km(
        start["lon"], start["lat"], end["lon"], end["lat"], fold_obtuse=fold_obtuse, radius_km=radius_km
    )


def _with_slice(points: DataFrame, slice_seconds: int) -> DataFrame:
    return points.withColumn("_slice", fix_slice(slice_seconds))


def _track(points: DataFrame, ties: str, carry: Sequence[str], slice_seconds: int) -> DataFrame:
    """One row per visited position: trip_id, _slice, ts, seq, lon, lat, _copies, _first.

    ``_first`` is ``struct(seq, *carry)`` so that the minimum over a trip
    yields the attributes of its earliest-arrived point.
    """
    if ties not in TIES:
        raise ValueError(f"ties must be one of {TIES}, got {ties!r}")
    p = _with_slice(points, slice_seconds)
    carry = list(carry)
    if ties == "last":
        kept = p.groupBy("trip_id", "_slice", TS).agg(
            F.max(F.struct("seq", "lon", "lat")).alias("_kept"),
            F.min(F.struct("seq", *carry)).alias("_first"),
        )
        return kept.select(
            "trip_id",
            "_slice",
            TS,
            F.col("_kept.seq").alias("seq"),
            F.col("_kept.lon").alias("lon"),
            F.col("_kept.lat").alias("lat"),
            F.lit(1).cast("long").alias("_copies"),
            "_first",
        )
    if ties == "unique":
        return p.select(
            "trip_id", "_slice", TS, "seq", "lon", "lat",
            F.lit(1).cast("long").alias("_copies"),
            F.struct("seq", *carry).alias("_first"),
        )
    # ties == "all": identical rows are adjacent in (ts, seq) order and only
    # add zero-length legs, so they are collapsed with their count.
    extra = [c for c in carry if c not in ("seq",)]
    grouped = p.groupBy("trip_id", "_slice", TS, "seq", "lon", "lat", *extra).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    return grouped.select(
        "trip_id", "_slice", TS, "seq", "lon", "lat", "_copies",
        F.struct("seq", *carry).alias("_first"),
    )


def _slice_window() -> Window:
    return Window.partitionBy("trip_id", "_slice").orderBy(TS, "seq")


def _slice_summaries(track: DataFrame, **leg_opts) -> DataFrame:
    """Per (trip_id, _slice): legs inside the slice, first and last point, first-seen attributes."""
    w = _slice_window()
    here = F.struct("lon", "lat")
    # The previous point is one window column; the leg formula then reads it
    # as a plain column instead of re-evaluating the window per reference.
    legs = track.withColumn("_prev", F.lag(here).over(w)).withColumn(
        "_km", leg_km(F.col("_prev"), here, **leg_opts)
    )
    point = F.struct(TS, "seq", "lon", "lat")
    return legs.groupBy("trip_id", "_slice").agg(
        F.sum("_km").alias("_km"),
        F.min(point).alias("_head"),
        F.max(point).alias("_tail"),
        F.min("_first").alias("_first"),
        F.sum("_copies").alias("_n"),
    )


def _stitch(slices: DataFrame, carry: Sequence[str], extent: bool = False, **leg_opts) -> DataFrame:
    """Trip lengths from slice summaries: inner legs plus one bridge per slice boundary."""
    w2 = Window.partitionBy("trip_id").orderBy("_slice")
    stitched = slices.withColumn("_before", F.lag("_tail").over(w2)).withColumn(
        "_bridge", leg_km(F.col("_before"), F.col("_head"), **leg_opts)
    )
    trips = stitched.groupBy("trip_id").agg(
        (F.coalesce(F.sum("_km"), F.lit(0.0)) + F.coalesce(F.sum("_bridge"), F.lit(0.0))).alias("distance"),
        F.min("_first").alias("_first"),
        F.sum("_n").alias("n_points"),
        F.min(F.col(f"_head.{TS}")).alias("first_ts"),
        F.max(F.col(f"_tail.{TS}")).alias("last_ts"),
    )
    extent_cols = ["n_points", "first_ts", "last_ts"] if extent else []
    return trips.select(
        "trip_id",
        *[F.col(f"_first.{c}").alias(c) for c in carry],
        "distance",
        *extent_cols,
    )


def _measure(track: DataFrame, carry: Sequence[str], extent: bool = False, **leg_opts) -> DataFrame:
    return _stitch(_slice_summaries(track, **leg_opts), carry, extent, **leg_opts)


# Columns of a stored slice summary; ``first`` is struct(seq, taxi_id).
SLICE_COLUMNS = ("trip_id", "fix_slice", "km", "head", "tail", "first", "n_points")


def fix_slice(slice_seconds: int = SLICE_SECONDS) -> Column:
    """The slice (span of fix time) a point belongs to."""
    return F.floor(F.col(TS) / F.lit(float(slice_seconds))).cast("long")


def slice_summaries(points: DataFrame, *, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Per (trip, slice) of keyed, complete points: what a trip length needs from it.

    ``points`` holds one row per (trip_id, timestamp_trip_id), as the keyed
    view of a point log does.  A trip's length is ``trips_from_slices`` over
    all its slice summaries, so when points arrive only the slices they fall
    in have to be measured again.
    """
    track = _track(points, "unique", ("taxi_id",), slice_seconds)
    return _slice_summaries(track).select(
        "trip_id",
        F.col("_slice").alias("fix_slice"),
        F.col("_km").alias("km"),
        F.col("_head").alias("head"),
        F.col("_tail").alias("tail"),
        F.col("_first").alias("first"),
        F.col("_n").alias("n_points"),
    )


def trips_from_slices(slices: DataFrame) -> DataFrame:
    """trip_id, taxi_id, distance from the slice summaries of whole trips.

    Summaries of slices without a complete point are skipped; a trip with none
    left has no row.
    """
    renamed = slices.where(F.col("n_points") > 0).select(
        "trip_id",
        F.col("fix_slice").alias("_slice"),
        F.col("km").alias("_km"),
        F.col("head").alias("_head"),
        F.col("tail").alias("_tail"),
        F.col("first").alias("_first"),
        F.col("n_points").alias("_n"),
    )
    return _stitch(renamed, ["taxi_id"])


def measure_trips(
    points: DataFrame,
    *,
    ties: str = "all",
    carry: Sequence[str] = ("taxi_id",),
    fold_obtuse: bool = False,
    swap_axes: bool = False,
    radius_km: float = EARTH_RADIUS_KM,
    slice_seconds: int = SLICE_SECONDS,
    extent: bool = False,
) -> DataFrame:
    """Length of each trip over already-filtered trajectory points.

    ``points`` needs trip_id, timestamp_trip_id, seq, lon, lat and the
    ``carry`` columns, all rows usable (non-null time and position).
    ``ties="all"`` visits every row, ``"last"`` only the latest-arrived point
    per timestamp, ``"unique"`` promises one row per timestamp already.  The
    carried attributes (the taxi by default) come from the trip's point with
    the smallest seq, chosen before any tie is dropped.  A one-point trip is
    0.0 km.  ``extent=True`` adds the number of visited points and the first
    and last fix time, from the same aggregates.
    """
    track = _track(points, ties, carry, slice_seconds)
    return _measure(
        track, list(carry), extent, fold_obtuse=fold_obtuse, swap_axes=swap_axes, radius_km=radius_km
    )


def trip_distance(points: DataFrame, **opts) -> DataFrame:
    """Per trip with a complete point: its first-seen taxi and its length in km."""
    carry = opts.pop("carry", ("taxi_id",))
    cols = ["trip_id", TS, "seq", "lon", "lat", *[c for c in carry if c not in ("trip_id", TS, "seq", "lon", "lat")]]
    return measure_trips(complete_points(points, cols), carry=carry, **opts).select(
        "trip_id", *carry, "distance"
    )


def trip_summary(points: DataFrame, **opts) -> DataFrame:
    """Per trip with a complete point: taxi, size, time span, length and mean speed.

    Columns: trip_id, taxi_id (first seen), n_points (complete points),
    first_ts, last_ts, duration_s, distance (km) and avg_speed_kmh, which is
    null when the trip spans no time.  Everything comes from the aggregates
    that measure the length, so the summary costs no extra pass.
    """
    cols = ["trip_id", TS, "seq", "lon", "lat", "taxi_id"]
    m = measure_trips(complete_points(points, cols), extent=True, **opts)
    duration = F.col("last_ts") - F.col("first_ts")
    return m.select(
        "trip_id",
        "taxi_id",
        "n_points",
        "first_ts",
        "last_ts",
        duration.alias("duration_s"),
        "distance",
        F.when(duration > 0, F.col("distance") * F.lit(3600.0) / duration).alias("avg_speed_kmh"),
    )


def keyed_trip_distance(points: DataFrame, **opts) -> DataFrame:
    """Trip lengths over the keyed view of the point log.

    Per (trip_id, timestamp_trip_id) only the last write counts; if that write
    is incomplete the key is gone (older versions do not come back).
    """
    carry = opts.pop("carry", ("taxi_id",))
    return measure_trips(keyed_points(points, carry), ties="unique", carry=carry, **opts).select("trip_id", *carry, "distance")


def keyed_points(points: DataFrame, carry: Sequence[str] = ("taxi_id",)) -> DataFrame:
    """The complete points of the keyed view: the last write per (trip_id, timestamp_trip_id), if complete."""
    cols = ["trip_id", TS, "seq", "missing_data", "lon", "lat", *[c for c in carry if c not in ("trip_id", TS, "seq", "lon", "lat")]]
    return latest_by_key(points.select(*cols), ["trip_id", TS], ["seq"], cols).where(is_complete())


def consecutive_points(points: DataFrame, *, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Each pair of neighbours in a trip's time order: trip_id, before and here (structs of time, lon, lat).

    ``points`` has one row per (trip_id, timestamp_trip_id).  Neighbours within
    a slice come from a window over the slice; only the first and last point of
    each slice enter the window over the whole trip that pairs slices.
    """
    here = F.struct(TS, "lon", "lat")
    in_slice = Window.partitionBy("trip_id", "_slice").orderBy("here")
    placed = (
        points.select("trip_id", fix_slice(slice_seconds).alias("_slice"), here.alias("here"))
        .withColumn("before", F.lag("here").over(in_slice))
        .withColumn("_after", F.lead("here").over(in_slice))
    )
    inner = placed.where(F.col("before").isNotNull()).select("trip_id", "before", "here")
    edges = placed.where(F.col("before").isNull() | F.col("_after").isNull())
    bridges = (
        edges.withColumn("_last", F.lag("here").over(Window.partitionBy("trip_id").orderBy("here")))
        .where(F.col("before").isNull() & F.col("_last").isNotNull())
        .select("trip_id", F.col("_last").alias("before"), "here")
    )
    return inner.unionByName(bridges)


def trip_legs(
    points: DataFrame,
    *,
    fold_obtuse: bool = False,
    swap_axes: bool = False,
    radius_km: float = EARTH_RADIUS_KM,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Every leg between consecutive complete points of each trip.

    Legs are numbered from 1 in (timestamp_trip_id, seq) order; n points give
    n - 1 legs, repeated rows among them.  What a slice needs from earlier ones,
    their number of points and the last of them, comes from a small aggregate,
    so the points themselves are shuffled once.
    """
    point = F.struct(TS, "seq", "lon", "lat")
    placed = _with_slice(complete_points(points, ["trip_id", TS, "seq", "lon", "lat"]), slice_seconds)
    earlier = Window.partitionBy("trip_id").orderBy("_slice")
    slices = (
        placed.groupBy("trip_id", "_slice")
        .agg(F.count("*").alias("_n"), F.max(point).alias("_tail"))
        .select(
            "trip_id",
            "_slice",
            F.coalesce(F.sum("_n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
            F.lag("_tail").over(earlier).alias("_before"),
        )
    )
    w = _slice_window()
    legs = (
        placed.join(slices, ["trip_id", "_slice"])
        .withColumns({"_here": point, "_no": F.row_number().over(w), "_prev": F.lag(point).over(w)})
        .select("trip_id", (F.col("_offset") + F.col("_no") - 1).cast("int").alias("leg_no"), F.coalesce("_prev", "_before").alias("_from"), "_here")
        .where(F.col("_from").isNotNull())
    )
    return legs.select(
        "trip_id",
        "leg_no",
        F.col(f"_from.{TS}").alias("from_ts"),
        F.col(f"_here.{TS}").alias("to_ts"),
        F.col("_from.seq").alias("from_seq"),
        F.col("_here.seq").alias("to_seq"),
        leg_km(F.col("_from"), F.col("_here"), fold_obtuse=fold_obtuse, swap_axes=swap_axes, radius_km=radius_km).alias("leg_km"),
    )


# Fastest plausible taxi speed; a leg implying more is a position glitch.
MAX_TAXI_KMH = 250.0


def speed_outliers(
    points: DataFrame,
    *,
    max_kmh: float = MAX_TAXI_KMH,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Legs between consecutive complete points that no taxi can drive.

    A leg is flagged when it moves (positive length) with no time elapsed
    (``reason = 'no_time'``) or when its implied speed exceeds ``max_kmh``
    (``'too_fast'``).  Repeated rows only add zero-length legs, which are never
    flagged.
    """
    legs = trip_legs(points, slice_seconds=slice_seconds).drop("leg_no")
    seconds = F.col("to_ts") - F.col("from_ts")
    speed = F.when(seconds > 0, F.col("leg_km") * F.lit(3600.0) / seconds)
    flagged = legs.select("*", seconds.alias("seconds"), speed.alias("speed_kmh")).where(
        (F.col("leg_km") > 0) & ((F.col("seconds") == 0) | (F.col("speed_kmh") > F.lit(max_kmh)))
    )
    return flagged.withColumn("reason", F.when(F.col("seconds") == 0, F.lit("no_time")).otherwise(F.lit("too_fast")))


def trip_trajectory(points: DataFrame) -> DataFrame:
    """Each trip as its time-ordered list of complete points.

    The list is the requested output, so a trip's points necessarily meet in
    one row; the list is assembled by a partial/final ``collect_list`` and
    sorted once by (ts, seq, lon, lat), which places identical repeats next
    to each other.
    """
    cp = complete_points(points)
    grouped = cp.groupBy("trip_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col(TS).alias("ts"), "seq", "lon", "lat"))).alias("_pts"),
        F.min(TS).alias("first_ts"),
        F.max(TS).alias("last_ts"),
    )
    return grouped.select(
        "trip_id",
        F.size("_pts").alias("n_points"),
        "first_ts",
        "last_ts",
        F.transform("_pts", lambda x: F.struct(x["ts"].alias("ts"), x["lon"].alias("lon"), x["lat"].alias("lat"), x["seq"].alias("seq"))).alias("points"),
    )
