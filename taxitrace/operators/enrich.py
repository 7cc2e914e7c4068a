"""Code lookups: attach descriptions, rebuild lookups as of a time, find unknown codes.

Lookups are small code tables, so joins against them are broadcast -- but
only after ``broadcast_if_small`` has counted them; codes are few, and a
shuffle join on a code would send every point of the commonest code to one
task.  Matching is exact (binary string equality): case, spaces and quotes
count, and a null code matches nothing, as in an inner join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxitrace.functions.text import LONG_PATTERN
from taxitrace.sources.small import broadcast_if_small

LOOKUP_NAMES = ("call_type", "day_type")


def attach_description(points: DataFrame, lookup: DataFrame, code_col: str, out_col: str) -> DataFrame:
    """Every point whose ``code_col`` is a lookup id, with that id's description added."""
    lk = broadcast_if_small(lookup.select(F.col("id").alias("_id"), F.col("description").alias(out_col)))
    return points.join(lk, points[code_col] == lk["_id"], "inner").select(*points.columns, out_col)


def enrich_points(
    points: DataFrame,
    call_type: DataFrame,
    day_type: DataFrame,
    *,
    legacy_layout: bool = False,
    columns: list[str] | None = None,
) -> DataFrame:
    """Points whose call and day codes are both known, codes replaced by descriptions.

    ``legacy_layout=True`` reproduces tables of the old enrichment job, which
    stored values one place off: ``taxi_id`` holds the day description,
    ``timestamp_trip_id`` the taxi id read as an integer and ``day_id`` the
    timestamp as text.  Points that job could not store (taxi id null or not
    an integer, timestamp null) are left out.
    """
    columns = columns or [
        "trip_id", "call_id", "taxi_id", "timestamp_trip_id", "day_id", "missing_data", "lon", "lat", "seq"
    ]
    with_call = attach_description(points, call_type, "call_id", "_call_desc")
    both = attach_description(with_call, day_type, "day_id", "_day_desc")
    if not legacy_layout:
        replaced = {"call_id": F.col("_call_desc"), "day_id": F.col("_day_desc")}
        return both.select(*[replaced.get(c, F.col(c)).alias(c) for c in columns])
    taxi = F.col("taxi_id")
    taxi_as_long = F.when(taxi.rlike(LONG_PATTERN), taxi.try_cast("bigint"))
    staged = both.where(taxi_as_long.isNotNull() & F.col("timestamp_trip_id").isNotNull())
    replaced = {
        "call_id": F.col("_call_desc"),
        "taxi_id": F.col("_day_desc"),
        "timestamp_trip_id": taxi_as_long,
        "day_id": F.col("timestamp_trip_id").cast("string"),
    }
    return staged.select(*[replaced.get(c, F.col(c)).alias(c) for c in columns])


def lookup_as_of(changes: DataFrame, moment: datetime | Column) -> DataFrame:
    """Both lookups as they stood at ``moment``: per (lookup, id) the latest change not after it."""
    at = moment if isinstance(moment, Column) else F.lit(moment)
    upto = changes.where(F.col("changed_at") <= at)
    latest = upto.groupBy("lookup_name", "id").agg(F.max(F.struct("changed_at", "description")).alias("_c"))
    return latest.select("lookup_name", "id", F.col("_c.description").alias("description"))


def lookup_intervals(changes: DataFrame) -> DataFrame:
    """Validity intervals ``[valid_from, valid_to)`` of every description in the change log.

    Copies of one change collapse first; ``valid_to`` is null for the current
    description.  The log is a small table, so the window over it is cheap.
    """
    distinct = changes.dropDuplicates(["lookup_name", "id", "changed_at"])
    w = Window.partitionBy("lookup_name", "id").orderBy("changed_at")
    return distinct.select(
        "lookup_name",
        "id",
        "description",
        F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(w).alias("valid_to"),
    )


def _describe_as_of(points: DataFrame, intervals: DataFrame, name: str, code_col: str, at_col: str, out_col: str) -> DataFrame:
    iv = broadcast_if_small(
        intervals.where(F.col("lookup_name") == F.lit(name)).select(
            F.col("id").alias("_id"),
            F.col("description").alias(out_col),
            F.col("valid_from").alias("_from"),
            F.col("valid_to").alias("_to"),
        )
    )
    cond = (
        (points[code_col] == iv["_id"])
        & (iv["_from"] <= points[at_col])
        & (iv["_to"].isNull() | (points[at_col] < iv["_to"]))
    )
    return points.join(iv, cond, "inner").select(*points.columns, out_col)


def enrich_as_of(points: DataFrame, changes: DataFrame, at_col: str, columns: list[str]) -> DataFrame:
    """Points enriched with the lookup states in force at each point's ``at_col`` time.

    The change log becomes validity intervals; each point matches at most one
    interval per lookup (an equi-join on the code plus a range condition
    against a broadcast table), so no point fans out.
    """
    intervals = lookup_intervals(changes)
    with_call = _describe_as_of(points, intervals, "call_type", "call_id", at_col, "_call_desc")
    both = _describe_as_of(with_call, intervals, "day_type", "day_id", at_col, "_day_desc")
    replaced = {"call_id": F.col("_call_desc"), "day_id": F.col("_day_desc")}
    return both.select(*[replaced.get(c, F.col(c)).alias(c) for c in columns])


def unknown_codes(points: DataFrame, call_type: DataFrame, day_type: DataFrame) -> DataFrame:
    """Call and day codes the lookups lack (null included), with their point counts.

    Points are first reduced to one row per (call code, day code) pair -- a
    handful of rows -- before anything is compared with the lookups.
    """
    pairs = points.groupBy("call_id", "day_id").agg(F.count(F.lit(1)).alias("_n"))
    codes = pairs.select(
        F.explode(
            F.array(
                F.struct(F.lit("call").alias("code_kind"), F.col("call_id").alias("code"), F.col("_n").alias("n")),
                F.struct(F.lit("day").alias("code_kind"), F.col("day_id").alias("code"), F.col("_n").alias("n")),
            )
        ).alias("_c")
    ).select("_c.*")
    per_code = codes.groupBy("code_kind", "code").agg(F.sum("n").alias("n_points"))
    known = call_type.select(F.lit("call").alias("_kind"), F.col("id").alias("_id")).unionByName(
        day_type.select(F.lit("day").alias("_kind"), F.col("id").alias("_id"))
    )
    known = broadcast_if_small(known)
    cond = (per_code["code_kind"] == known["_kind"]) & (per_code["code"] == known["_id"])
    return per_code.join(known, cond, "left_anti").select("code_kind", "code", F.col("n_points").cast("long"))
