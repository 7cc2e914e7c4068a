"""Trip and taxi tables kept current while points stream in.

Late points and re-written keys change trips that were already measured.  The
work of a micro-batch grows with what it touched, not with what is stored:

1. its rows are upserted into a keyed point log (latest ``seq`` per
   ``(trip_id, timestamp_trip_id)``), stored per block of fix time (a day)
   and per batch;
2. a slice table keeps, per trip and *slice* of fix time (an hour), the
   length of the legs inside the slice, its first and last complete point,
   the first-arrived taxi, the point count and the highest stored ``seq``.
   A touched slice whose new points all come after its stored points -- later
   in fix time than its last complete point and later in arrival than
   anything stored in it -- is extended from the batch alone, without reading
   the point log: the usual case of a live feed.  Any other touched slice
   (late points, rewritten keys) is measured again from its stored points,
   reading only the folders of the blocks those slices fall in, semi-joined
   with the slices before the per-key reduction;
3. each touched trip is restitched from its slice summaries (one row per trip
   and hour, read with the touched trips semi-joined before the per-key
   reduction) and upserted into the trip table; touched trips left without a
   complete point are deleted;
4. optionally the taxi table -- trip count and total km per taxi -- is moved
   by the difference between the touched trips' previous and new rows (the
   previous rows restitched from the same read of the slice log, as of the
   versions before the batch), so a trip whose first-seen taxi changes leaves
   the old taxi and joins the new.

Every batch writes a version of its own and every "previous" state is read
without that version, so a batch replayed after a crash computes and writes exactly the same rows.  Once the stream has caught
up, the trip table equals the batch job over the whole point log, independent
of how the stream was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxitrace import schemas
from taxitrace.operators import trips
from taxitrace.operators.points import is_complete, latest_by_key
from taxitrace.sources import KeyedTable
from taxitrace.sources.keyed import VERSION, stream_version

TS = trips.TS
KEY = ["trip_id", TS]
SLICE_KEY = ["trip_id", "fix_slice"]
# Span of fix time, in seconds, stored in one folder of the point log.
LOG_BLOCK_SECONDS = 86400
# Most distinct blocks of late data in one micro-batch whose folders of the
# point log are read by name; a batch spanning more reads the whole log.
MAX_PRUNED_BLOCKS = 10_000


def point_log_table(spark: SparkSession, path: str) -> KeyedTable:
    """Keyed point log of the trip jobs, partitioned by block of fix time and batch."""
    return KeyedTable(
        spark, path, schemas.BLOCKED_POINT_LOG, KEY, order_by=["seq"], partition_by=["fix_block"]
    )


def slice_table(spark: SparkSession, path: str) -> KeyedTable:
    """Per (trip, slice) summaries, partitioned by block of fix time and batch."""
    return KeyedTable(spark, path, schemas.TRIP_SLICES, SLICE_KEY, partition_by=["fix_block"])


def trip_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, schemas.TRIPS, ["trip_id"])


def taxi_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, schemas.TAXI_TOTALS, ["taxi_id"])


def _block(seconds: int):
    return F.floor(F.col(TS) / F.lit(float(seconds))).cast("long")


class TripMaintenance:
    """The ``foreachBatch`` function that keeps the trip (and taxi) tables current."""

    def __init__(
        self,
        spark: SparkSession,
        points_path: str,
        trips_path: str,
        taxis_path: str | None = None,
        *,
        slices_path: str | None = None,
        slice_seconds: int = trips.SLICE_SECONDS,
        block_seconds: int = LOG_BLOCK_SECONDS,
    ):
        if block_seconds % slice_seconds:
            raise ValueError("block_seconds must be a multiple of slice_seconds")
        self.slice_seconds = slice_seconds
        self.block_seconds = block_seconds
        self.points = point_log_table(spark, points_path)
        self.slices = slice_table(spark, slices_path or points_path.rstrip("/") + "_slices")
        self.trips = trip_table(spark, trips_path)
        self.taxis = taxi_table(spark, taxis_path) if taxis_path else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version = stream_version(batch, batch_id)
        keyed = (
            latest_by_key(batch, KEY, ["seq"], schemas.POINT_LOG_COLUMNS)
            .withColumn("fix_block", _block(self.block_seconds))
            .withColumn("fix_slice", trips.fix_slice(self.slice_seconds))
            .persist()
        )
        arrived = None
        try:
            self.points.write(keyed, version)
            # Per touched slice: where the batch's points start, in fix time
            # and in arrival order.
            arrived = (
                keyed.groupBy(*SLICE_KEY)
                .agg(
                    F.min(TS).alias("_min_ts"),
                    F.min("seq").alias("_min_seq"),
                    F.max("seq").alias("_max_seq"),
                    F.min("fix_block").alias("fix_block"),
                )
                .persist()
            )
            blocks = self._blocks(arrived)
            if not blocks:
                return
            self._update(keyed, arrived, blocks, version)
        finally:
            if arrived is not None:
                arrived.unpersist()
            keyed.unpersist()

    def _update(self, keyed: DataFrame, arrived: DataFrame, blocks: list, version: int) -> None:
        # A slice's summary lies in the block of its fix time, so the previous
        # summaries are read from the batch's blocks only.
        in_blocks = F.col("fix_block").isin(blocks) if len(blocks) <= MAX_PRUNED_BLOCKS else None
        before = self.slices.read(
            without_version=version, where=in_blocks, restrict=arrived.select(*SLICE_KEY)
        ).drop("fix_block")
        after_stored = F.col("max_seq").isNull() | (
            (F.col("_min_seq") > F.col("max_seq"))
            & (F.col("tail").isNull() | (F.col("_min_ts") > F.col(f"tail.{TS}")))
        )
        plan = arrived.join(before, SLICE_KEY, "left").withColumn("_append", after_stored).persist()
        fresh = stored = trip_log = None
        try:
            parts = [self._appended(keyed, plan.where(F.col("_append")))]
            stored = self._stored_points(plan.where(~F.col("_append")))
            if stored is not None:
                parts.append(self._remeasured(stored))
            fresh_slices = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
            self.slices.write(fresh_slices, version)

            # One read of the touched trips' slice log serves both the new
            # trip rows and, for the taxi differences, the previous ones
            # (a trip row is always the stitch of its slices as then stored).
            touched_trips = arrived.select("trip_id").distinct()
            trip_log = self.slices.select_log(restrict=touched_trips).persist()
            fresh = trips.trips_from_slices(self.slices.reduce(trip_log)).persist()
            gone = touched_trips.join(fresh, "trip_id", "left_anti")
            if self.taxis is not None:
                previous = trips.trips_from_slices(
                    self.slices.reduce(trip_log.where(F.col(VERSION) != F.lit(version)))
                )
                self._update_taxis(previous, fresh, version)
            self.trips.write(fresh, version, deleted_keys=gone)
        finally:
            plan.unpersist()
            for df in (stored, fresh, trip_log):
                if df is not None:
                    df.unpersist()

    def _appended(self, keyed: DataFrame, plan: DataFrame) -> DataFrame:
        """Stored summaries extended by the batch's points that follow them."""
        complete = keyed.where(is_complete()).join(plan.select(*SLICE_KEY), SLICE_KEY, "left_semi")
        new = trips.slice_summaries(complete, slice_seconds=self.slice_seconds).select(
            *SLICE_KEY, *[F.col(c).alias(f"_new_{c}") for c in ("km", "head", "tail", "first", "n_points")]
        )
        j = plan.join(new, SLICE_KEY, "left")
        bridge = trips.leg_km(F.col("tail"), F.col("_new_head"))
        return j.select(
            *SLICE_KEY,
            (F.coalesce("km", F.lit(0.0)) + F.coalesce("_new_km", F.lit(0.0)) + F.coalesce(bridge, F.lit(0.0))).alias(
                "km"
            ),
            F.coalesce("head", "_new_head").alias("head"),
            F.coalesce("_new_tail", "tail").alias("tail"),
            F.least("first", "_new_first").alias("first"),
            (F.coalesce("n_points", F.lit(0)) + F.coalesce("_new_n_points", F.lit(0))).cast("long").alias("n_points"),
            F.greatest("max_seq", "_max_seq").alias("max_seq"),
            "fix_block",
        )

    @staticmethod
    def _blocks(slices: DataFrame) -> list:
        """The distinct blocks of ``slices``; more than ``MAX_PRUNED_BLOCKS`` means too many to name."""
        return [r[0] for r in slices.select("fix_block").distinct().limit(MAX_PRUNED_BLOCKS + 1).collect()]

    def _stored_points(self, plan: DataFrame) -> DataFrame | None:
        """The keyed stored points of the slices in ``plan`` (persisted), or None if there are none."""
        blocks = self._blocks(plan)
        if not blocks:
            return None
        return self.points.read(
            partition_values=blocks if len(blocks) <= MAX_PRUNED_BLOCKS else None,
            restrict=plan.select(*SLICE_KEY),
        ).persist()

    def _remeasured(self, stored: DataFrame) -> DataFrame:
        """Summaries of late or rewritten slices, measured again from their stored points."""
        measured = trips.slice_summaries(stored.where(is_complete()), slice_seconds=self.slice_seconds)
        seqs = stored.groupBy(*SLICE_KEY).agg(F.max("seq").alias("max_seq"), F.min("fix_block").alias("fix_block"))
        return seqs.join(measured, SLICE_KEY, "left").select(
            *SLICE_KEY,
            F.coalesce("km", F.lit(0.0)).alias("km"),
            "head",
            "tail",
            "first",
            F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"),
            "max_seq",
            "fix_block",
        )

    def _update_taxis(self, previous: DataFrame, fresh: DataFrame, version: int) -> None:
        """Move each affected taxi's count and total by its trips' previous and new rows."""
        delta = (
            previous.select("taxi_id", (-F.col("distance")).alias("_km"), F.lit(-1).cast("long").alias("_n"))
            .unionByName(fresh.select("taxi_id", F.col("distance").alias("_km"), F.lit(1).cast("long").alias("_n")))
            .groupBy("taxi_id")
            .agg(F.sum("_km").alias("_km"), F.sum("_n").alias("_n"))
        )
        old = self.taxis.read(without_version=version, restrict=delta.select("taxi_id"))
        moved = delta.join(old, delta["taxi_id"].eqNullSafe(old["taxi_id"]), "left").select(
            delta["taxi_id"],
            (F.coalesce(old["trip_count"], F.lit(0)) + F.col("_n")).alias("trip_count"),
            # Lengths are never negative; the clamp only removes rounding left
            # over when every remaining trip of a taxi is zero km.
            F.greatest(F.coalesce(old["total_distance"], F.lit(0.0)) + F.col("_km"), F.lit(0.0)).alias(
                "total_distance"
            ),
        ).persist()
        try:
            current = moved.where(F.col("trip_count") > 0).withColumn(
                "avg_distance", F.col("total_distance") / F.col("trip_count")
            )
            gone = moved.where(F.col("trip_count") <= 0).select("taxi_id")
            self.taxis.write(current, version, deleted_keys=gone)
        finally:
            moved.unpersist()


def start_trip_maintenance(
    points: DataFrame,
    points_path: str,
    trips_path: str,
    checkpoint_path: str,
    *,
    taxis_path: str | None = None,
    slices_path: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the query that keeps the trip (and optionally taxi) tables current.

    ``slices_path`` holds the per-slice summaries (next to the point log by
    default).
    """
    fn = TripMaintenance(points.sparkSession, points_path, trips_path, taxis_path, slices_path=slices_path)
    return (
        points.writeStream.foreachBatch(fn)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )
