"""Which labelled documents a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxitrace.sources import broadcast_if_small

# Labels that may be broadcast (a few tens of MB), which spares the texts a shuffle.
BROADCAST_LABELS = 1_000_000


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is kept back for testing: its id's CRC-32 modulo ``folds`` is ``fold``."""
    return F.crc32(doc_id.cast("long").cast("string").cast("binary")) % folds == fold


def training_texts(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, at_most: int | None = None) -> DataFrame:
    """doc_id, text and label (0 or 1) of the labelled documents that aren't held out.

    ``at_most`` bounds their number: those with the smallest hashes of their ids.
    Rows without an id or with another label are left out.
    """
    known = (
        labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1) & ~held_out(F.col("doc_id"), folds, fold))
        .dropDuplicates(["doc_id"])
    )
    if at_most is not None:
        known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(at_most)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.join(broadcast_if_small(known, BROADCAST_LABELS), "doc_id")
