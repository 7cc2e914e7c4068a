"""Hourly summaries of every trip, kept in Spark's keyed state while points stream in.

The state of a trip holds a summary for each hour of fix time and, apart from
it, the hour's points in pieces.  Points that follow an hour's stored ones in
fix time and in arrival extend its summary; nothing stored is read again.  Late
and corrected points have their hour measured anew from its stored points, an
hour's worth at most.  So a micro-batch costs work for the trips in it, however
long the stream has run.  The trip's length follows from its summaries.

Each micro-batch reports ``points_received`` and ``points_reread`` in the
query's progress, under the name ``trip_hours``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from taxitrace import schemas
from taxitrace.functions.geo import EARTH_RADIUS_KM
from taxitrace.sources import KeyedTable
from taxitrace.sources.keyed import stream_version
from taxitrace.streaming.trips import trip_table

METRICS = "trip_hours"
HOUR = 3600
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_SUMMARY = (
    "n_points long, first_ts long, first_lon double, first_lat double, last_ts long, last_lon double, last_lat double,"
    " km double, first_seq long, taxi_id string"
)
# A row without an hour stands for the whole trip.
_UPDATES = f"trip_id string, hour_start long, {_SUMMARY}, received long, reread long"


class Point(NamedTuple):
    ts: int
    seq: int
    lon: float | None
    lat: float | None
    taxi_id: str | None
    kept: bool


class Summary(NamedTuple):
    n_points: int = 0
    first_ts: int | None = None
    first_lon: float | None = None
    first_lat: float | None = None
    last_ts: int | None = None
    last_lon: float | None = None
    last_lat: float | None = None
    km: float = 0.0
    first_seq: int | None = None
    taxi_id: str | None = None


def leg_km(lon1: float, lat1: float, lon2: float, lat2: float) -> float:
    """Great-circle distance, as ``functions.geo`` has it for columns."""
    p1, p2, dl = math.radians(lat1), math.radians(lat2), math.radians(lon2) - math.radians(lon1)
    east = math.cos(p2) * math.sin(dl)
    north = math.cos(p1) * math.sin(p2) - math.sin(p1) * math.cos(p2) * math.cos(dl)
    return EARTH_RADIUS_KM * math.atan2(math.hypot(east, north), math.sin(p1) * math.sin(p2) + math.cos(p1) * math.cos(p2) * math.cos(dl))


def joined(parts: Iterable[Summary]) -> Summary:
    """One summary of several that follow each other in fix time."""
    whole = Summary()
    for part in parts:
        if not part.n_points:
            continue
        if not whole.n_points:
            whole = part
            continue
        bridge = leg_km(whole.last_lon, whole.last_lat, part.first_lon, part.first_lat)
        first = min(whole, part, key=lambda s: s.first_seq)
        whole = Summary(
            whole.n_points + part.n_points, *whole[1:4], *part[4:7], whole.km + bridge + part.km, first.first_seq, first.taxi_id
        )
    return whole


def measured(points: Iterable[Point]) -> Summary:
    """The summary of points in the order of their fix times."""
    return joined(Summary(1, p.ts, p.lon, p.lat, p.ts, p.lon, p.lat, 0.0, p.seq, p.taxi_id) for p in points if p.kept)


class TripHours(StatefulProcessor):
    """Keeps one trip's summaries; returns those that changed, and the trip's own."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        # The last fix time and arrival tell whether new points follow; ``pieces`` says how many the points are in.
        self.hours = handle.getMapState("hours", "hour long", f"{_SUMMARY}, end_ts long, end_seq long, pieces int")
        self.points = handle.getMapState(
            "points", "hour long, piece int", "ts array<long>, seq array<long>, lon array<double>, lat array<double>, taxi_id array<string>, kept array<boolean>"
        )

    def _stored(self, hour: int, pieces: int) -> Iterator[Point]:
        for piece in range(pieces):
            yield from map(Point, *self.points.getValue((hour, piece)))

    def _update(self, hour: int, new: dict[int, Point]) -> tuple[Summary, int]:
        """The hour's summary with the new points, and how many stored points were read for it."""
        before = tuple(self.hours.getValue((hour,))) if self.hours.containsKey((hour,)) else None
        summary, end_ts, end_seq, pieces = (Summary(*before[:-3]), *before[-3:]) if before else (Summary(), None, None, 0)
        reread = 0
        if before and (min(new) <= end_ts or min(p.seq for p in new.values()) <= end_seq):
            for point in self._stored(hour, pieces):
                reread += 1
                if point.ts not in new or new[point.ts].seq < point.seq:
                    new[point.ts] = point
            for piece in range(1, pieces):
                self.points.removeKey((hour, piece))
            summary, pieces = Summary(), 0
        points = [new[ts] for ts in sorted(new)]
        summary = joined((summary, measured(points)))
        self.points.updateValue((hour, pieces), tuple(map(list, zip(*points))))
        ends = max(points[-1].ts, end_ts if end_ts is not None else points[-1].ts), max([p.seq for p in points] + [end_seq] * (end_seq is not None))
        self.hours.updateValue((hour,), (*summary, *ends, pieces + 1))
        return summary, reread

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        new: dict[int, dict[int, Point]] = {}
        received = reread = 0
        for r in rows:
            received += 1
            hour = new.setdefault(r.timestamp_trip_id // HOUR * HOUR, {})
            if r.timestamp_trip_id not in hour or hour[r.timestamp_trip_id].seq < r.seq:
                hour[r.timestamp_trip_id] = Point(r.timestamp_trip_id, r.seq, r.lon, r.lat, r.taxi_id, r.kept)
        for hour, points in new.items():
            summary, read = self._update(hour, points)
            reread += read
            yield Row(trip_id=key[0], hour_start=hour, **summary._asdict(), received=0, reread=0)
        of_trip = sorted((h[0], Summary(*tuple(s)[:-3])) for h, s in self.hours.iterator())
        of_trip = joined(s for _, s in of_trip)
        yield Row(trip_id=key[0], hour_start=None, **of_trip._asdict(), received=received, reread=reread)

    def close(self) -> None:
        pass


def hour_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, schemas.TRIP_HOURS, ["trip_id", "hour_start"])


def start_trip_hours(points: DataFrame, hours_path: str, trips_path: str, checkpoint_path: str, *, trigger: dict | None = None) -> StreamingQuery:
    """Keep the tables of trip hours and of trip lengths current from a stream of stored points.

    Points without a trip or a fix time are passed over.  An hour or trip left
    without complete points is deleted.  The state lies in RocksDB, which keeps
    on disk what memory can't hold.
    """
    spark = points.sparkSession
    hours, trips = hour_table(spark, hours_path), trip_table(spark, trips_path)
    complete = (F.col("missing_data") == "False") & F.col("lon").isNotNull() & F.col("lat").isNotNull()
    updates = (
        points.filter("trip_id is not null and timestamp_trip_id is not null and seq is not null")
        .select("trip_id", "timestamp_trip_id", "seq", "lon", "lat", "taxi_id", F.coalesce(complete, F.lit(False)).alias("kept"))
        .groupBy("trip_id")
        .transformWithState(TripHours(), _UPDATES, "Update", "None")
        .observe(METRICS, F.sum("received").alias("points_received"), F.sum("reread").alias("points_reread"))
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        version = stream_version(batch, batch_id)
        batch = batch.persist()
        try:
            of_hours, of_trips = batch.filter("hour_start is not null"), batch.filter("hour_start is null").withColumn("distance", F.col("km"))
            hours.write(of_hours.filter("n_points > 0"), version, deleted_keys=of_hours.filter("n_points = 0"))
            trips.write(of_trips.filter("n_points > 0").select(*schemas.TRIPS.fieldNames()), version, deleted_keys=of_trips.filter("n_points = 0"))
        finally:
            batch.unpersist()

    before = spark.conf.get(_PROVIDER, None)
    # A query keeps the settings it started with.
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        return (
            updates.writeStream.foreachBatch(store)
            .outputMode("update")
            .option("checkpointLocation", checkpoint_path)
            .trigger(**(trigger or {"processingTime": "1 second"}))
            .start()
        )
    finally:
        spark.conf.unset(_PROVIDER) if before is None else spark.conf.set(_PROVIDER, before)
