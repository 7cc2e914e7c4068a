"""Trips that were far longer than usual between the same two parts of the city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxitrace.operators.polyline import exported_trips
from taxitrace.sources.workspace import cut_lineage

CELLS = ["from_x", "from_y", "to_x", "to_y"]
MIN_PEERS = 5
TIMES_USUAL = 2.0


def usual_km(trips: DataFrame) -> DataFrame:
    """Per pair of cells, the number of trips (n_peers) and their exact median km (usual_km).

    Works on counts of equal lengths.  A count per 10 metres tells where the
    middle lies, and only the lengths there are put in order, so a pair of cells
    with very many trips is never sorted as a whole.
    """
    band = F.floor(F.col("km") * 100)
    lengths = trips.groupBy(*CELLS, band.alias("band"), "km").agg(F.count("*").alias("n"))
    up_to_here = Window.partitionBy(*CELLS).orderBy("band")
    bands = (
        lengths.groupBy(*CELLS, "band")
        .agg(F.sum("n").alias("in_band"))
        .withColumns({"below": F.sum("in_band").over(up_to_here) - F.col("in_band"), "n_peers": F.sum("in_band").over(Window.partitionBy(*CELLS))})
        # The middle two places, which are one for an odd number.
        .withColumns({"low": F.floor((F.col("n_peers") + 1) / 2), "high": F.floor(F.col("n_peers") / 2) + 1})
        .where("below < high and below + in_band >= low")
    )
    place = F.col("below") + F.sum("n").over(Window.partitionBy(*CELLS, "band").orderBy("km"))
    placed = lengths.join(bands, [*CELLS, "band"]).withColumn("place", place)

    def at(wanted: str) -> Column:
        return F.max(F.when((F.col("place") >= F.col(wanted)) & (F.col("place") - F.col("n") < F.col(wanted)), F.col("km")))

    return placed.groupBy(*CELLS, "n_peers").agg(((at("low") + at("high")) / 2).alias("usual_km"))


def detours(records: DataFrame, *, min_peers: int = MIN_PEERS, times_usual: float = TIMES_USUAL) -> DataFrame:
    """Trips longer than ``times_usual`` times the median between the same two cells.

    Cells with fewer than ``min_peers`` trips between them are not judged, nor
    are trips with an unreadable coordinate, which have no length.
    """
    # Measuring the polylines is the costly part, and the result is a few numbers per trip.
    trips = cut_lineage(exported_trips(records).select("trip_id", "taxi_id", *CELLS, "km").dropna(subset=[*CELLS, "km"]))
    usual = usual_km(trips).where(F.col("n_peers") >= min_peers)
    return (
        trips.join(usual, CELLS)
        .where(F.col("km") > F.col("usual_km") * times_usual)
        .select("trip_id", "taxi_id", *CELLS, "n_peers", "km", "usual_km")
    )
