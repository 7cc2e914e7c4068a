"""Pack tokenised documents into training sequences of equal length.

A document longer than a sequence is cut into whole sequences and a rest.  The
rests are packed as a cutting-stock problem: their histogram of lengths (the
only thing that reaches the driver, at most one count per length) gives
patterns by column generation, and documents, ranked within each length, take
the places of the patterns.  Patterns are used a whole number of times and only
if they leave almost no room.  What is left over is laid end to end and cut
where a sequence is full, which needs no padding; its last tokens fill
sequences whose lengths are powers of two.
"""

from __future__ import annotations

import base64
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxitrace.llm.patterns import cutting_patterns
from taxitrace.llm.stored import stored
from taxitrace.sources import broadcast_if_small

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
# Lengths are rounded up to this many tokens for the patterns.
GRANULE = 8
# A pattern may leave this many granules of a sequence empty.
MAX_SLACK = 1
# Documents of one length are ranked in this many lists, so a common length is no single task.
RANK_LISTS = 64
BROADCAST_PIECES = 1_000_000
# Tokens that one output batch holds (16 MB).
BATCH_TOKENS = 1 << 22

# How the vocabulary's texts are split before merging, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"


@dataclass(frozen=True)
class Layout:
    """Where each rest goes, by its length and its rank within that length."""

    capacity: int
    shorter: np.ndarray  # by length: rests of the same class that are shorter
    patterned: np.ndarray  # by class: rests that patterns take
    slots: dict[int, tuple[list[int], list[int], list[int]]]  # by class: first rank, first sequence, rests per sequence
    stream: np.ndarray  # by length: place in the stream of its rank 0 (before the stream for ranks that patterns take)
    stream_sequence: int
    tail: list[int]  # ends of the last, shorter sequences; the first entry is where they begin
    sequences: int

    def places(self, length: int, rank: int) -> Iterator[tuple[int, int, int, int]]:
        """(first token, tokens, sequence, place in the stream) of each part of a rest."""
        kind, at = -(-length // GRANULE), int(self.shorter[length]) + rank
        if at < self.patterned[kind]:
            first, sequence, each = (x[bisect_right(self.slots[kind][0], at) - 1] for x in self.slots[kind])
            yield 0, length, sequence + (at - first) // each, -1
            return
        begin = now = int(self.stream[length]) + rank * length
        while now < begin + length:
            if now < self.tail[0]:
                sequence, end = now // self.capacity, (now // self.capacity + 1) * self.capacity
            else:
                part = bisect_right(self.tail, now)
                sequence, end = self.tail[0] // self.capacity + part - 1, self.tail[part]
            end = min(end, begin + length)
            yield now - begin, end - now, self.stream_sequence + sequence, now
            now = end


def lay_out(lengths: dict[int, int], capacity: int) -> Layout:
    """Plan sequences for rests shorter than ``capacity``, given how many have each length."""
    classes = -(-capacity // GRANULE)
    count = np.zeros(capacity + 1, np.int64)
    for length, n in lengths.items():
        count[length] = n
    kind = -(-np.arange(capacity + 1) // GRANULE)
    demand = np.bincount(kind, count, classes + 1).astype(np.int64)
    before = np.cumsum(count) - count
    shorter = before - (np.cumsum(demand) - demand)[kind]

    patterned, slots, sequences = np.zeros(classes + 1, np.int64), {}, 0
    widths = np.flatnonzero(demand)
    if len(widths):
        patterns, uses = cutting_patterns(widths, demand[widths].astype(float), classes)
        for pattern, times in zip(patterns, np.floor(uses + 1e-6).astype(np.int64).tolist()):
            # Rounding must not use more rests than there are.
            used = pattern > 0
            times = min([times, *((demand[widths] - patterned[widths])[used] // pattern[used]).tolist()])
            if times and classes - pattern @ widths <= MAX_SLACK:
                for width, each in zip(widths[used].tolist(), pattern[used].tolist()):
                    for column, value in zip(slots.setdefault(width, ([], [], [])), (int(patterned[width]), sequences, each)):
                        column.append(value)
                    patterned[width] += times * each
                sequences += times

    # Rests that no pattern takes, in the order of class, length and rank, laid end to end.
    taken = np.clip(patterned[kind] - shorter, 0, count)
    left = (count - taken) * np.arange(capacity + 1)
    stream = np.cumsum(left) - left - taken * np.arange(capacity + 1)
    total = int(left.sum())
    tail = [total - total % capacity]
    for power in reversed(range(capacity.bit_length())):
        if total % capacity >> power & 1:
            tail.append(tail[-1] + (1 << power))
    return Layout(capacity, shorter, patterned, slots, stream, sequences, tail, sequences + total // capacity + len(tail) - 1)


def _tokenise(vocabulary: str, capacity: int, end_token: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, vocabulary.splitlines())}
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
        names = ["doc_id", "start", "length", "doc_tokens", "tokens"]
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), end_token).astype("<u4")
                for start in range(0, len(ids), capacity):
                    part = ids[start : start + capacity]
                    rows.append((doc_id, start, len(part), len(ids), part.tobytes()))
                    size += len(part)
                    if size >= BATCH_TOKENS:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names)
                        rows, size = [], 0
            if rows:
                kinds = [pa.int64()] * 4 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

    return run


def _place(layout: Layout) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (piece, *place)
                for piece, length, rank in zip(*(batch.column(c).to_pylist() for c in ("piece", "length", "rank")))
                for place in layout.places(length, rank)
            ]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["piece", "skip", "take", "sequence_id", "place"])

    return run


def pack_documents(
    docs: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN
) -> DataFrame:
    """The pieces of all documents and their places in sequences of at most ``capacity`` tokens.

    ``vocabulary_path`` is a byte-level BPE vocabulary as ranks (one base64
    token and its rank a line), readable where the job is started; ``end_token``
    follows each document.  ``capacity`` is a power of two.  Returns doc_id,
    start, length, doc_tokens, sequence_id, offset and tokens (the piece's ids
    as little-endian unsigned 32-bit integers).  Each row of ``docs`` is packed,
    also rows that repeat or lack a doc_id; a null text is empty and gives the
    end token alone.  An empty table gives no rows.
    """
    if capacity & (capacity - 1) or capacity < GRANULE:
        raise ValueError(f"capacity must be a power of two of at least {GRANULE}")
    with open(vocabulary_path) as file:
        vocabulary = file.read()
    pieces = stored(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(_tokenise(vocabulary, capacity, end_token), "doc_id long, start long, length long, doc_tokens long, tokens binary")
        .withColumn("piece", F.monotonically_increasing_id()),
        "tokens",
    )
    rests = pieces.filter(F.col("length") < capacity).select(
        "piece", "length", F.pmod(F.xxhash64("piece"), F.lit(RANK_LISTS)).alias("list")
    )
    lists = rests.groupBy("length", "list").count()
    earlier = Window.partitionBy("length").orderBy("list").rowsBetween(Window.unboundedPreceding, -1)
    first_ranks = lists.select("length", "list", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    ranked = (
        rests.withColumn("rank", F.row_number().over(Window.partitionBy("length", "list").orderBy("piece")) - 1)
        # At most one row for each length and list.
        .join(F.broadcast(first_ranks), ["length", "list"])
        .select("piece", "length", (F.col("first") + F.col("rank")).alias("rank"))
    )
    layout = lay_out({r["length"]: r["n"] for r in rests.groupBy("length").agg(F.count("*").alias("n")).collect()}, capacity)
    in_sequence = Window.partitionBy("sequence_id").orderBy("place", "piece").rowsBetween(Window.unboundedPreceding, -1)
    places = stored(
        ranked.mapInArrow(_place(layout), "piece long, skip long, take long, sequence_id long, place long").select(
            "piece", "skip", "take", "sequence_id", F.coalesce(F.sum("take").over(in_sequence), F.lit(0)).alias("offset")
        ),
        "places",
    )
    placed = pieces.join(broadcast_if_small(places, BROADCAST_PIECES), "piece", "left")
    return placed.select(
        "doc_id",
        (F.col("start") + F.coalesce("skip", F.lit(0))).alias("start"),
        F.coalesce("take", "length").alias("length"),
        "doc_tokens",
        # A whole sequence's piece has no place; its own number follows those of the packed sequences.
        F.coalesce("sequence_id", F.col("piece") + layout.sequences).alias("sequence_id"),
        F.coalesce("offset", F.lit(0)).cast("long").alias("offset"),
        F.when(F.col("take") < F.col("length"), F.expr("substring(tokens, int(skip * 4 + 1), int(take * 4))"))
        .otherwise(F.col("tokens"))
        .alias("tokens"),
    )
