"""Exact duplicates found by exchanging compressed fingerprints instead of texts.

Every document gets a 64-bit fingerprint of its normalised text.  Documents are
dealt into lists; each list sends every owner (a range of the fingerprint
space) its sorted distinct fingerprints, Golomb-coded to about the entropy of
their gaps.  An owner answers with one bit per fingerprint: whether another
list holds it too.  Only documents whose bit is set, or whose fingerprint
repeats within their own list, are suspects.  Their texts are grouped byte for
byte; partial aggregation leaves one row per text and map task, so a text with
millions of copies costs no more than any other.

Two texts are equal when they are the same after every run of ASCII white space
is replaced by one space.  Null counts as empty text.  The document with the
smallest id of each group stays.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxitrace.llm.rows import by_unique_id
from taxitrace.llm.stored import stored
from taxitrace.sources import broadcast_if_small

# Fingerprints in one list and in one owner's range; a list of longs this long takes 8 MB.
LIST_ROWS = 1_000_000
MIN_LISTS = 8
# Ids of suspects that may be broadcast (a few tens of MB); beyond it the join shuffles.
BROADCAST_IDS = 1_000_000


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]*[\t-\r][ \t-\r]*| {2,}", " ")


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Sorted distinct unsigned integers as (shift, unary quotients, remainders) of their gaps."""
    gaps = np.diff(values, prepend=np.uint64(0))
    mean = int(values[-1]) // len(values)
    shift = max(0, mean.bit_length() - 1)
    ends = np.cumsum((gaps >> np.uint64(shift)).astype(np.int64) + 1)
    unary = np.zeros(ends[-1], np.uint8)
    unary[ends - 1] = 1
    places = np.arange(shift, dtype=np.uint64)
    rest = ((gaps[:, None] >> places) & np.uint64(1)).astype(np.uint8)
    return shift, np.packbits(unary).tobytes(), np.packbits(rest).tobytes()


def golomb_decode(count: int, shift: int, unary: bytes, rest: bytes) -> np.ndarray:
    """The ``count`` integers that ``golomb_encode`` packed."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:count]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(shift)
    bits = np.unpackbits(np.frombuffer(rest, np.uint8), count=count * shift).reshape(count, shift)
    for place in range(shift):
        gaps |= bits[:, place].astype(np.uint64) << np.uint64(place)
    return np.cumsum(gaps, dtype=np.uint64)


def _distinct(prints: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct fingerprints and how often each occurs."""
    return np.unique(prints.to_numpy(np.int64).view(np.uint64), return_counts=True)


def _send(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    values, _ = _distinct(rows["print"])
    shift, unary, rest = golomb_encode(values)
    return pd.DataFrame([[*key, len(values), shift, unary, rest]], columns=["list", "owner", "count", "shift", "unary", "rest"])


def _answer(key: tuple, lists: pd.DataFrame) -> pd.DataFrame:
    sent = [golomb_decode(x.count_, x.shift_, x.unary, x.rest) for x in lists.rename(columns={"count": "count_", "shift": "shift_"}).itertuples()]
    values, times = np.unique(np.concatenate(sent), return_counts=True)
    shared = values[times > 1]
    bits = [np.packbits(np.isin(x, shared, assume_unique=True)).tobytes() for x in sent]
    return pd.DataFrame({"list": lists["list"], "owner": key[0], "bits": bits})


def _suspects(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    if rows.empty:
        return rows[["row_id"]]
    values, times = _distinct(rows["print"])
    shared = np.unpackbits(np.frombuffer(answers["bits"].iloc[0], np.uint8), count=len(values)).astype(bool)
    repeated = values[shared | (times > 1)]
    return rows.loc[np.isin(rows["print"].to_numpy(np.int64).view(np.uint64), repeated), ["row_id"]]


def suspect_rows(prints: DataFrame, n_rows: int, list_rows: int = LIST_ROWS) -> DataFrame:
    """``row_id`` of each row of ``prints`` (row_id, print) whose fingerprint occurs more than once."""
    lists = max(MIN_LISTS, math.ceil(n_rows / list_rows))
    dealt = prints.select(
        "row_id",
        "print",
        F.pmod(F.xxhash64("row_id"), F.lit(lists)).alias("list"),
        # The top 32 bits, as unsigned, scaled to the number of owners.
        F.floor(F.shiftrightunsigned("print", 32) * F.lit(lists) / F.lit(2.0**32)).alias("owner"),
    )
    sent = dealt.groupBy("list", "owner").applyInPandas(
        _send, "list long, owner long, count long, shift int, unary binary, rest binary"
    )
    answers = sent.groupBy("owner").applyInPandas(_answer, "list long, owner long, bits binary")
    return (
        dealt.groupBy("list", "owner")
        .cogroup(answers.groupBy("list", "owner"))
        .applyInPandas(_suspects, "row_id long")
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: the id that stays for its text, the group's size, whether it is the one, the text's SHA-256.

    Returns doc_id, keep_id, group_size, kept, text_sha256.  Rows without a
    doc_id are left out: nothing could refer to them.  Rows that repeat a
    doc_id count as members of their text's group, and each is returned.
    An empty table gives no rows.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), normalised(F.col("text")).alias("body"))
    digests = stored(
        texts.select("doc_id", F.xxhash64("body").alias("print"), F.sha2("body", 256).alias("text_sha256")),
        "fingerprints",
    )
    suspects = stored(
        suspect_rows(digests.select(F.col("doc_id").alias("row_id"), "print"), digests.count())
        .distinct()
        .withColumnRenamed("row_id", "doc_id"),
        "suspects",
    )
    same_bytes = (
        texts.join(broadcast_if_small(suspects, BROADCAST_IDS), "doc_id", "left_semi")
        .groupBy("body")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    # One row per text; two texts under one SHA-256 would be an error, never a silent merge.
    groups = same_bytes.groupBy("text_sha256").agg(
        F.when(F.count("*") == 1, F.min("keep_id"))
        .otherwise(F.raise_error(F.lit("two different texts share a SHA-256")).cast("long"))
        .alias("keep_id"),
        F.min("group_size").alias("group_size"),
    )
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per text: the first by doc_id; columns and texts unchanged.

    Rows are told apart even if they share an id or have none; those without come last.
    """

    def first_ones(rows: DataFrame) -> DataFrame:
        kept = exact_duplicates(rows).filter("kept").select("doc_id")
        return rows.join(broadcast_if_small(kept, BROADCAST_IDS), "doc_id", "left_semi")

    return by_unique_id(docs, first_ones)
