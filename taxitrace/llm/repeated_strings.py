"""Remove long byte strings that already stand in an earlier document.

Every byte covered by a string of 50 bytes that also occurs in a document with
a smaller id is removed.  Such strings are the maximal repeats of the corpus,
found by enhanced suffix arrays (see ``suffixes``).  One array of all texts
would not fit anywhere, so the strings are dealt to many small ones by their
content: of the hashes of all 20 bytes in a row inside a string of 50, the
smallest names the array that the string belongs to.  Neighbouring strings
mostly have the same one and travel together, as one piece of text.

A document whose whole text an earlier one has needs no array: all of it goes,
and for all others the earlier one stands for both.  Of the rest, only pieces
whose key occurs in several documents travel at all.  A piece that
repeats inside a batch of documents is settled there, and only its first
document's copy goes on, so a text that millions of documents share does not
meet in one task.  Keys of very common phrases, whose surroundings differ, are
found on a sample of the documents beforehand and broken up: their strings
travel one by one, each under its own hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxitrace.llm.rows import PLACES, given_id, packed_texts, unpacked
from taxitrace.llm.suffixes import byte_hashes, repeats_of_earlier
from taxitrace.llm.text import as_long, mix, texts_of

LENGTH = 50
KEY_BYTES = 20
# Keys have 48 bits: few enough to travel cheaply, enough for 10**14 pieces.
_KEY_SHIFT = np.uint64(16)
# Strings in a piece; a piece has LENGTH - 1 bytes more.
PIECE_STRINGS = 64
BLOCK_BYTES = 1 << 20
# Pieces that one suffix array is built of, unless one key has more.
ARRAY_PIECES = 16_000
# One document in so many is searched for common keys.
SAMPLED = 64
# A key is common when the sample has it so often, and in one of so many pieces; hence there are at most COMMON_SHARE of them.
COMMON_LEAST, COMMON_SHARE = 1024, 100_000


def _pieces(text: bytes, length: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of strings and key of each piece of a text; every string of ``length`` bytes is in one piece."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    whole = np.frombuffer(text, np.uint8)
    for begin in range(0, len(text) - length + 1, BLOCK_BYTES):
        data = whole[begin : begin + BLOCK_BYTES + length - 1]
        keys, width, span = byte_hashes(data, KEY_BYTES) >> _KEY_SHIFT, length - KEY_BYTES + 1, 1
        while 2 * span <= width:
            keys = np.minimum(keys[:-span], keys[span:])
            span *= 2
        if span < width:
            keys = np.minimum(keys[: span - width], keys[width - span :])
        change = np.append(True, keys[1:] != keys[:-1])
        if len(common):
            split = common[np.minimum(np.searchsorted(common, keys), len(common) - 1)] == keys
            if split.any():
                keys = np.where(split, byte_hashes(data, length) >> _KEY_SHIFT, keys)
                change |= split
        place = np.arange(len(keys))
        run = np.maximum.accumulate(np.where(change, place, 0))
        starts = np.flatnonzero((place - run) % PIECE_STRINGS == 0)
        found.append((starts + begin, np.diff(np.append(starts, len(keys))), keys[starts]))
    starts, counts, keys = (np.concatenate(x) for x in zip(*found))
    return starts, counts, keys


def _marked_copies(texts: DataFrame) -> DataFrame:
    """``texts`` with ``again``: whether a smaller id has the same text.  The texts don't move."""
    firsts = texts.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).filter("first_id < last_id")
    copies = texts.select("doc_id", "digest").join(firsts, "digest").filter("doc_id > first_id").groupBy("doc_id").agg(F.collect_set("digest").alias("digests"))
    return texts.join(copies, "doc_id", "left").withColumn("again", F.coalesce(F.array_contains("digests", F.col("digest")), F.lit(False))).drop("digests", "digest")


def _common_keys(texts: DataFrame, length: int, least: int) -> np.ndarray:
    """The keys that stand for very many pieces, in order: 100,000 at most."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in texts_of(batch, "text"):
                yield pa.RecordBatch.from_arrays([as_long(_pieces(text, length, np.zeros(0, np.uint64))[2])], ["key"])

    counts = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).select("text").mapInArrow(keys, "key long").groupBy("key").count()
    often = counts.filter(F.col("count") >= least)
    if often.isEmpty():
        return np.zeros(0, np.uint64)
    enough = counts.agg(F.sum("count")).first()[0] / COMMON_SHARE
    return np.sort(often.filter(F.col("count") > enough).toPandas()["key"].to_numpy(np.int64).view(np.uint64))


def _keyed(length: int, common: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The keys of each document's pieces.

    Of the documents in a batch that have a key, only one shows it to other
    batches.  The rest know already that it is shared; they travel under keys of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(_pieces(t, length, common)[2]) for t in unpacked(batch)]
            if not found:
                continue
            doc, key = np.repeat(batch.column("doc_id").to_numpy(), list(map(len, found))), np.concatenate(found)
            order = np.argsort(key)
            same = key[order[1:]] == key[order[:-1]]
            later, shared = np.zeros(len(key), bool), np.zeros(len(key), bool)
            later[order[1:][same]] = shared[order[1:][same]] = shared[order[:-1][same]] = True
            own = mix(key + mix(doc.view(np.uint64))) >> _KEY_SHIFT
            columns = [as_long(np.where(later, own, key)), pa.array(doc), as_long(np.where(shared, key, np.uint64(0)))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "shared"])

    return run


def _cut_out(length: int, common: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The text of the pieces with shared ``keys``, or only its size if a smaller id in the batch has the same piece."""

    def rows(pieces: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        first: dict[bytes, int] = {}
        for _, doc, _, piece in pieces:
            first[piece] = min(doc, first.get(piece, doc))
        key, doc, place, piece = zip(*pieces)
        settled = np.fromiter((first[p] < d for p, d in zip(piece, doc)), bool, len(piece))
        key, place = np.array(key, np.uint64), np.array(place, np.int64)
        own = mix(key + mix(place.view(np.uint64))) >> _KEY_SHIFT
        return pa.RecordBatch.from_arrays(
            [
                as_long(np.where(settled, own, key)),
                pa.array(doc, pa.int64()),
                pa.array(place),
                pa.array(np.where(settled, [len(p) for p in piece], 0)),
                pa.array(piece, pa.binary(), mask=settled),
            ],
            ["key", "doc_id", "place", "size", "piece"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces: list[tuple[int, int, int, bytes]] = []
            for doc, copy, text, shared in zip(batch.column("doc_id").to_pylist(), batch.column("copy").to_pylist(), unpacked(batch), batch.column("keys")):
                starts, counts, keys = _pieces(text, length, common)
                wanted = np.isin(keys, shared.values.to_numpy().view(np.uint64))
                for start, count, key in zip(starts[wanted].tolist(), counts[wanted].tolist(), keys[wanted].tolist()):
                    pieces.append((key, doc, copy * PLACES + start, text[start : start + count + length - 1]))
                if len(pieces) > 4 * ARRAY_PIECES:
                    yield rows(pieces)
                    pieces = []
            if pieces:
                yield rows(pieces)

    return run


def _spans(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Spans to remove, from pieces that come in the order of their keys."""

    def found(rows: pa.Table) -> pa.RecordBatch:
        doc, place = rows["doc_id"].to_numpy(), rows["place"].to_numpy()
        text, start, size = repeats_of_earlier(rows["piece"].to_pylist(), doc, length)
        return pa.RecordBatch.from_arrays([pa.array(doc[text]), pa.array(place[text] + start), pa.array(size)], ["doc_id", "place", "size"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            settled = batch.column("piece").is_null()
            yield batch.filter(settled).select(["doc_id", "place", "size"])
            waiting.append(batch.filter(settled.cast(pa.int8()).to_numpy(zero_copy_only=False) == 0))
            if sum(map(len, waiting)) >= ARRAY_PIECES:
                rows = pa.Table.from_batches(waiting)
                # The last key may go on in the next batch.
                keys = rows["key"].to_numpy()
                whole = int(np.searchsorted(keys, keys[-1]))
                if whole:
                    yield found(rows.slice(0, whole))
                waiting = rows.slice(whole).combine_chunks().to_batches()
        if sum(map(len, waiting)):
            yield found(pa.Table.from_batches(waiting))

    return run


def _without(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The texts without the spans to remove, and without anything where all of a text repeats."""

    def covered(text: bytes, copy: int, again: bool, spans: pa.Scalar) -> np.ndarray:
        if again:
            return np.full(len(text), len(text) >= length)
        steps = np.zeros(len(text) + 1, np.int32)
        if spans.is_valid:
            place, size = (spans.values.field(i).to_numpy() for i in (0, 1))
            here = place // PLACES == copy
            start = place[here] % PLACES
            np.add.at(steps, start, 1)
            np.add.at(steps, start + size[here], -1)
        return np.cumsum(steps[:-1]) > 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, runs, kept = [], [], []
            for text, copy, again, spans in zip(unpacked(batch), batch.column("copy").to_pylist(), batch.column("again").to_pylist(), batch.column("spans")):
                gone = covered(text, copy, again, spans)
                removed.append(int(gone.sum()))
                runs.append(int(np.count_nonzero(np.diff(gone, prepend=False) & gone)))
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if removed[-1] else text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("size"), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return run


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, common_least: int = COMMON_LEAST) -> DataFrame:
    """Each document without the strings of ``length`` bytes that a document with a smaller id also has.

    Returns doc_id, n_bytes (of the text in UTF-8), n_removed, n_spans (removed
    runs) and kept: the bytes that stay, which may cut a character in two.
    What is removed depends on the given texts only, not on what remains of
    them.  A null text counts as empty.  Every row gives one row.  Rows that
    share an id take nothing from each other; rows without one count as the
    last of all.  An empty table gives no rows.
    """
    if length < 2 * KEY_BYTES:
        raise ValueError(f"strings need at least {2 * KEY_BYTES} bytes")
    texts = _marked_copies(packed_texts(docs))
    firsts = texts.filter("not again").drop("again")
    common = _common_keys(docs.select("doc_id", F.col("text").cast("string")), length, common_least)
    of_key = Window.partitionBy("key")
    shared = (
        firsts.mapInArrow(_keyed(length, common), "key long, doc_id long, shared long")
        .withColumns({"first_id": F.min("doc_id").over(of_key), "last_id": F.max("doc_id").over(of_key)})
        .filter("shared <> 0 or first_id < last_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.when(F.col("shared") != 0, F.col("shared")).otherwise(F.col("key"))).alias("keys"))
    )
    spans = (
        firsts.join(shared, "doc_id")
        .mapInArrow(_cut_out(length, common), "key long, doc_id long, place long, size long, piece binary")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_spans(length), "doc_id long, place long, size long")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("place", "size")).alias("spans"))
    )
    return (
        texts.join(spans, "doc_id", "left")
        .mapInArrow(_without(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
        .withColumn("doc_id", given_id(F.col("doc_id")))
    )
