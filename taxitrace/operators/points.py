"""Point-level operators: completeness filter and the keyed view of the point log."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxitrace import schemas

TRAJECTORY_COLUMNS = ["trip_id", "taxi_id", "timestamp_trip_id", "lon", "lat", "seq"]
POINT_KEY = ["trip_id", "timestamp_trip_id"]


def is_complete(flag: str = "missing_data") -> Column:
    """A point is complete when its flag is exactly the text ``False``.

    Case and spaces matter (``false`` and `` False`` are not complete); a null
    flag is not complete either.  Points also need a time and a position to be
    placed on a trajectory.
    """
    return (
        (F.col(flag) == F.lit("False"))
        & F.col("timestamp_trip_id").isNotNull()
        & F.col("lon").isNotNull()
        & F.col("lat").isNotNull()
    )


def complete_points(points: DataFrame, columns: Sequence[str] = TRAJECTORY_COLUMNS) -> DataFrame:
    """Complete points projected to the trajectory columns (repeats kept).

    The predicate is a plain comparison on scan columns, so Catalyst pushes it
    into the Parquet reader and only the projected columns are decoded.
    """
    return points.where(is_complete()).select(*columns)


def latest_by_key(
    log: DataFrame,
    keys: Sequence[str] = POINT_KEY,
    order: Sequence[str] = ("seq",),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Per key, the row that sorts last by ``order``: the keyed view of an append log.

    Rows with a null key part cannot be keyed and are left out.  The reduction
    is a single aggregate whose partial (map-side) step collapses replayed and
    repeated writes before the shuffle, so a key written a million times costs
    one row of shuffle per map task.
    """
    columns = list(columns or log.columns)
    rest = [c for c in columns if c not in keys and c not in order]
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    keyed = log.where(has_key)
    latest = keyed.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_row"))
    return latest.select(
        *[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in columns]
    )


def upsert_latest(points: DataFrame) -> DataFrame:
    """The point log read as the table keyed by (trip_id, timestamp_trip_id)."""
    return latest_by_key(points, POINT_KEY, ("seq",), schemas.POINT_LOG_COLUMNS)


def point_quality_report(points: DataFrame) -> DataFrame:
    """Rows failing each basic check, one row per check (all eight always present).

    Only rows equal in every column are repeats.  Rows are counted by seq and a
    digest (failed checks as one number, hash of all columns), and nothing else
    is shuffled.
    """
    lon, lat, flag = F.col("lon"), F.col("lat"), F.col("missing_data")
    checks = [
        ("null_timestamp", F.col("timestamp_trip_id").isNull()),
        ("null_position", lon.isNull() | lat.isNull()),
        ("flag_null", flag.isNull()),
        ("flag_true", flag == F.lit("True")),
        ("flag_other", flag.isNotNull() & (flag != F.lit("True")) & (flag != F.lit("False"))),
        ("zero_position", (lon == F.lit(0.0)) & (lat == F.lit(0.0))),
        (
            "out_of_range",
            (lon.isNotNull() & ((lon < -180.0) | (lon > 180.0)))
            | (lat.isNotNull() & ((lat < -90.0) | (lat > 90.0))),
        ),
    ]
    failed = reduce(Column.bitwiseOR, [F.when(cond, F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, cond) in enumerate(checks)])
    # A hash passes over nulls, so it also takes which columns are null.
    columns = [F.col(c) for c in schemas.POINT_LOG_COLUMNS]
    digest = F.struct(failed.alias("failed"), F.xxhash64(*columns, *(c.isNull() for c in columns)).alias("hash"))
    n = F.col("_n")
    totals = points.groupBy("seq", digest.alias("_digest")).agg(F.count("*").alias("_n")).agg(
        *[
            F.coalesce(F.sum(F.when(F.col("_digest.failed").bitwiseAND(1 << i) != 0, n)), F.lit(0)).alias(name)
            for i, (name, _) in enumerate(checks)
        ],
        F.coalesce(F.sum(n - 1), F.lit(0)).alias("repeated_row"),
    )
    names = [name for name, _ in checks] + ["repeated_row"]
    return totals.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("n_rows")) for name in names])
        ).alias("_c")
    ).select("_c.check_name", "_c.n_rows")
