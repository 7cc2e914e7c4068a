"""Documents on their way through several joins: small, and told apart even where ids repeat or are missing."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxitrace.llm.stored import stored
from taxitrace.llm.text import texts_of

# Rows without an id count as the last ones.
NO_ID = 2**63 - 1
# Places in a text are below this; a text's ``copy`` above it tells texts of one id apart.
PLACES = 2**32
_CODEC = "zstd"


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec(_CODEC)
    for batch in batches:
        texts = texts_of(batch, "text")
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in texts], pa.binary()),
                pa.array(map(len, texts), pa.int64()),
                pa.array([codec.compress(t, asbytes=True) if t else b"" for t in texts], pa.binary()),
            ],
            ["doc_id", "digest", "size", "packed"],
        )


def packed_texts(docs: DataFrame) -> DataFrame:
    """doc_id, digest, size and packed (the text compressed, null as empty), and ``copy``.

    ``copy`` is 0 for an id's first text, 1 for its next different one, and so
    on.  The rows come dealt by doc_id, so later steps can join by it without
    moving the texts again.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string"))
    # Joins would add this filter to some uses of the table only, and Spark shares a shuffle only between equal ones.
    packed = texts.mapInArrow(_packed, "doc_id long, digest binary, size long, packed binary").filter("doc_id is not null")
    return packed.withColumn("copy", F.dense_rank().over(Window.partitionBy("doc_id").orderBy("digest")) - 1)


def unpacked(batch: pa.RecordBatch) -> Iterator[bytes]:
    """The texts of a batch of ``packed_texts``, one at a time."""
    codec = pa.Codec(_CODEC)
    for size, packed in zip(batch.column("size").to_pylist(), batch.column("packed")):
        yield codec.decompress(packed.as_buffer(), size, asbytes=True) if size else b""


def given_id(doc_id: Column) -> Column:
    """The id as the table has it."""
    return F.when(doc_id != NO_ID, doc_id)


def by_unique_id(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``operator(docs)``, for an operator that tells documents apart by doc_id.

    Where ids repeat or are missing, it gets numbers in the order of the ids
    instead (of equal ids, in that of their texts; missing ones last), and its
    result gets the given ids back.
    """
    if docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").isEmpty():
        return operator(docs)
    given = "given_" + "_".join(docs.columns)
    order = F.col("doc_id").asc_nulls_last(), F.col("text").asc_nulls_last()
    numbered = stored(
        docs.withColumn(given, F.col("doc_id")).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("doc_id", F.monotonically_increasing_id()),
        "numbered",
    )
    out = operator(numbered.drop(given))
    return out.join(numbered.select("doc_id", given), "doc_id").withColumn("doc_id", F.col(given)).select(*out.columns)
