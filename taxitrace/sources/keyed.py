"""Keyed tables on plain files: upsert by appending versions, read the latest.

Parquet has no ``MERGE``.  A keyed table is therefore a folder of versions,
``<path>/version=<n>/``: every write lands in its own version and replaces
that version only, so replaying a write -- a re-run micro-batch, say --
rewrites the same files instead of adding duplicates.  The version only names
the write; every row also has the time at which its write began.  Readers take,
per key, the row that sorts last by the table's order columns (the write time
by default), so batch jobs and streams can write to one table in any order.  A row flagged ``_deleted``
removes its key.  Rows of keys absent from a write are kept untouched, which
a plain overwrite of the table would lose.

Reading reduces the log per key, with map-side partial aggregation so a key
written many times is combined before the shuffle; ``compact_into`` writes
that reduced view to a fresh table when the log grows long.  A table can also
be partitioned by columns that the key determines (a time slice of a
timestamp key, say): a reader that needs only some keys then filters on them
and Parquet partition pruning skips the rest of the log, and ``restrict``
semi-joins the log with the wanted keys before the reduction.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION = "version"
DELETED = "_deleted"
# When the row's write began, in microseconds since the epoch.
WRITTEN = "_written"


class KeyedTable:
    """A table keyed by ``keys`` stored as an append log of versions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        keys: Sequence[str],
        order_by: Sequence[str] = (WRITTEN,),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.order_by = list(order_by)
        # Columns determined by the key, stored as folders below the version.
        self.partition_by = list(partition_by)
        self._stored = T.StructType(
            list(schema.fields)
            + [T.StructField(DELETED, T.BooleanType()), T.StructField(WRITTEN, T.LongType()), T.StructField(VERSION, T.LongType())]
        )

    def write(self, rows: DataFrame, version: int, deleted_keys: DataFrame | None = None) -> int:
        """Upsert ``rows`` (and delete ``deleted_keys``) as version ``version``.

        Returns the number of rows written, counted during the write itself.
        """
        data = rows.select(*self.schema.fieldNames()).withColumn(DELETED, F.lit(False))
        if deleted_keys is not None:
            tomb = deleted_keys.select(
                *[
                    F.col(f.name).cast(f.dataType) if f.name in self.keys else F.lit(None).cast(f.dataType).alias(f.name)
                    for f in self.schema.fields
                ]
            ).withColumn(DELETED, F.lit(True))
            data = data.unionByName(tomb)
        obs = Observation(f"keyed_write_{uuid.uuid4().hex}")
        data = data.withColumn(WRITTEN, F.lit(time.time_ns() // 1000)).observe(obs, F.count_if(~F.col(DELETED)).alias("rows"))
        if not self.partition_by:
            # A plain overwrite also clears the version when there are no rows.
            data.write.mode("overwrite").parquet(f"{self.path.rstrip('/')}/{VERSION}={version}")
            return int(obs.get["rows"] or 0)
        data = data.withColumn(VERSION, F.lit(version).cast("long"))
        # One file per partition folder and write, with hot partitions split by
        # adaptive execution, instead of one per task and folder.
        (
            data.hint("rebalance", *self.partition_by)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_by, VERSION)
            .parquet(self.path)
        )
        return int(obs.get["rows"] or 0)

    def read_version(self, version: int) -> DataFrame:
        """Rows written as one version (deletions excluded), without reducing the log."""
        if self.partition_by:
            log = self.log()
            if log is None:
                return self.spark.createDataFrame([], self.schema)
            return log.where((F.col(VERSION) == F.lit(version)) & ~F.col(DELETED)).select(*self.schema.fieldNames())
        path = f"{self.path.rstrip('/')}/{VERSION}={version}"
        stored = T.StructType([f for f in self._stored.fields if f.name != VERSION])
        rows = self.spark.read.schema(stored).parquet(path)
        return rows.where(~F.col(DELETED)).select(*self.schema.fieldNames())

    def log(self, partition_values: Sequence | None = None) -> DataFrame | None:
        """Every stored row of every version, or None before the first write.

        ``partition_values`` (for a table with one partition column) reads only
        those partitions' folders, so neither listing nor scanning touches the
        rest of the table; every value must have been written.
        """
        base = self.path.rstrip("/")
        paths = [base]
        if partition_values is not None:
            (column,) = self.partition_by
            paths = [f"{base}/{column}={v}" for v in partition_values]
        try:
            return self.spark.read.schema(self._stored).option("basePath", base).parquet(*paths)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return None
            raise

    def read(
        self,
        without_version: int | None = None,
        *,
        where: Column | None = None,
        restrict: DataFrame | None = None,
        partition_values: Sequence | None = None,
    ) -> DataFrame:
        """The current table: per key the last row by the order columns, deletions applied.

        ``without_version`` leaves out one version: the latest write, when it is
        repeated, must not see its own first attempt.  ``where`` is a
        filter on columns the key determines (partition columns prune whole
        folders); ``restrict`` keeps the keys matching its rows, whose columns
        must be key columns or determined by the key.  Nulls match nulls.
        Both apply to the log before the reduction, so only the wanted keys
        are shuffled.  ``partition_values`` reads only those partitions (see
        ``log``).
        """
        log = self.select_log(without_version, where=where, restrict=restrict, partition_values=partition_values)
        if log is None:
            return self.spark.createDataFrame([], self.schema)
        return self.reduce(log)

    def select_log(
        self,
        without_version: int | None = None,
        *,
        where: Column | None = None,
        restrict: DataFrame | None = None,
        partition_values: Sequence | None = None,
    ) -> DataFrame | None:
        """The stored rows ``read`` would reduce (same arguments), not yet reduced.

        Lets one filtered read of the log serve several reductions, such as
        the table before and after a version.
        """
        log = self.log(partition_values)
        if log is None:
            return None
        if without_version is not None:
            log = log.where(F.col(VERSION) != F.lit(without_version))
        if where is not None:
            log = log.where(where)
        if restrict is not None:
            cond = [log[c].eqNullSafe(restrict[c]) for c in restrict.columns]
            log = log.join(restrict, cond, "left_semi")
        return log

    def reduce(self, log: DataFrame) -> DataFrame:
        """Per key the last stored row of ``log`` by the order columns, deletions applied."""
        rest = [c for c in self._stored.fieldNames() if c not in self.keys and c not in self.order_by]
        latest = log.groupBy(*self.keys).agg(F.max(F.struct(*self.order_by, *rest)).alias("_row"))
        return latest.where(~F.col(f"_row.{DELETED}")).select(
            *[F.col(k) for k in self.keys], *[F.col(f"_row.{c}").alias(c) for c in self.schema.fieldNames() if c not in self.keys]
        ).select(*self.schema.fieldNames())

    def compact_into(self, target: KeyedTable, version: int) -> int:
        """Write the current view as a single version of ``target`` (a new location)."""
        return target.write(self.read(), version)


def stream_version(batch: DataFrame, batch_id: int) -> int:
    """The version of a micro-batch: the same when it is replayed, another for every other query.

    A query keeps its id as long as it keeps its checkpoint, while batch ids
    start from 0 with each new one.  Outside a stream it is the batch id.
    """
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return batch_id if query is None else (uuid.UUID(query).int >> 97 << 32) + batch_id
