"""How fast taxis drive, by part of the city and hour of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxitrace.operators.cells import cell
from taxitrace.operators.trips import MAX_TAXI_KMH, TS, consecutive_points, keyed_points, leg_km


def speed_map(points: DataFrame, *, max_kmh: float = MAX_TAXI_KMH) -> DataFrame:
    """Legs, km and mean speed per cell and UTC hour of the point that a leg starts from.

    Works on the keyed view of the point log.  Positions off the globe are left
    out before points are paired, legs faster than ``max_kmh`` afterwards.
    """
    on_globe = F.col("lon").between(-180.0, 180.0) & F.col("lat").between(-90.0, 90.0)
    pairs = consecutive_points(keyed_points(points).where(on_globe))
    start = F.col("before")
    legs = pairs.select(
        cell(start["lon"]).alias("cell_x"),
        cell(start["lat"]).alias("cell_y"),
        F.pmod(F.floor(start[TS] / 3600), F.lit(24)).cast("int").alias("hour"),
        leg_km(start, F.col("here")).alias("km"),
        (F.col(f"here.{TS}").cast("double") - start[TS].cast("double")).alias("seconds"),
    ).where(F.col("km") * 3600 / F.col("seconds") <= max_kmh)
    return legs.groupBy("cell_x", "cell_y", "hour").agg(
        F.count("*").alias("n_legs"), F.sum("km").alias("km"), (F.sum("km") * 3600 / F.sum("seconds")).alias("mean_kmh")
    )
