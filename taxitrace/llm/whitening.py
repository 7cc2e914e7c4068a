"""Whiten embeddings: their leading principal components, scaled to variance 1 and free of correlation.

Entries are rounded down to 256ths, so that sums are exact and do not depend on
how Spark deals out the rows.  The covariance is taken over the distinct
vectors, which keeps a vector that many rows share from bending it.  Each task
adds up a matrix of its own; only their sum, whose size is the square of the
dimension, reaches the driver, where its leading eigenvectors are found one by
one (see ``spectrum``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxitrace.llm.spectrum import leading_eigenpairs
from taxitrace.llm.stored import stored

COMPONENTS = 4
PARTS_OF_ONE = 256
# Larger entries would overflow the exact sums over large tables.
LARGEST = 2.0**31


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(len(batch), -1)


def _covariance(fit: DataFrame, n: int, sums: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Covariance of the vectors' coordinates along ``axes`` (rows), centred before multiplying."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(axes), len(axes)))
        for batch in batches:
            along = (_matrix(batch) - sums / n) @ axes.T
            total += along.T @ along
        yield pa.RecordBatch.from_arrays([pa.array(range(len(axes))), pa.array(total.tolist(), pa.list_(pa.float64()))], ["i", "row"])

    cells = fit.mapInArrow(added, "i long, row array<double>").select("i", F.posexplode("row").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    out = np.zeros((len(axes), len(axes)))
    out[cells["i"], cells["j"]] = cells["v"]
    return (out + out.T) / (2 * n)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Per usable vector and component: its place in whitened space, and how well the whitening fits.

    ``vectors`` has vec_id and embedding.  Returns vec_id, component (from 1),
    n (distinct vectors), deviation (squared distance from the mean, times the
    square of n and of 256; null beyond the range of a long), whitened,
    explained (the component's share of the variance) and identity_error (how
    far the whitened vectors' covariance is from the identity).

    Left out are vectors that are null or have a null, infinite or undefined
    entry or one above 2**31, and those whose length is not the most common one
    (of equally common ones, the longest).  Components without variance have no
    rows, so a table of one distinct vector gives none.  Rows that repeat or
    lack a vec_id are each returned.
    """
    entry = F.col("embedding").cast("array<double>")
    usable = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= LARGEST))
    rows = vectors.filter(F.coalesce(usable, F.lit(False)) & (F.size("embedding") > 0)).select(
        "vec_id", F.transform(entry, lambda c: F.floor(c * PARTS_OF_ONE)).alias("x")
    )
    result = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    sizes = fit.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], result)
    width, n = sizes
    fit, rows = (df.filter(F.size("x") == width) for df in (fit, rows))
    entries = fit.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v")).toPandas().sort_values("i")
    sums = entries["v"].to_numpy(np.int64)
    covariance = _covariance(fit, n, sums, np.eye(width))
    values, axes = leading_eigenpairs(covariance, components)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], result)
    scaled = axes / np.sqrt(values)[:, None]
    error = float(np.abs(_covariance(fit, n, sums, scaled) - np.eye(len(values))).max())
    explained = values / np.trace(covariance)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch)
            fits = ((x.astype(np.float64) * n - sums) ** 2).sum(1) < 2.0**63
            apart = n * x - sums
            columns = [
                np.repeat(np.where(fits, (apart * apart).sum(1), 0), k),
                ((x - sums / n) @ scaled.T).ravel(),
                np.tile(explained, len(batch)),
                np.full(k * len(batch), error),
            ]
            ids = batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(batch)), k)))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))), pa.array(np.full(k * len(batch), n)), pa.array(columns[0], mask=np.repeat(~fits, k)), *map(pa.array, columns[1:])],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.select(F.col("vec_id").cast("long"), "x").mapInArrow(project, result)
