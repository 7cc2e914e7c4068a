"""Near-duplicate documents: sets of word shingles with a Jaccard similarity of 0.8 or more.

Each set is sketched by 40 min-wise hashes of 16 bits.  Two sets with similarity
s differ in about 40 (1 - s) of them, and all pairs that differ in at most 15
are found: the signature is split into 8 chunks of 5 values, and by the
pigeonhole principle 15 differences leave at least one chunk with at most one.
One difference in a chunk is enumerated by leaving out each of its values in
turn, so such a pair shares one of 40 keys.  (A pair of similarity 0.8 has no
such chunk with a probability of about 2 in 100,000.)

Equal sets are one node from the start.  The sets that share a key are first
compared with the smallest id among them only, their group's first; that joins
most groups with as many comparisons as they have members.

In groups that are still in several components, each set is described by its
differences from a centre, the shingles that most members have.  Let d be the
number of a set's differences, n its size and w = 180 d - 20 n.  Then x and y
are linked exactly if w(x) + w(y) <= 360 times the number of differences they
share.  So links that need no shared difference all lead to the member with
the smallest w as well, and comparing with that one is enough.  Every other
link shares several differences, hence one of the rarest of each set (see
``_rarest``), and only such pairs are compared.  Neither step can miss a link
between components, whatever the centre is; a good one saves comparisons.
Every link is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxitrace.llm.components import components
from taxitrace.llm.rows import by_unique_id
from taxitrace.llm.stored import stored
from taxitrace.llm.text import as_long, mix, phrase_hashes, texts_of
from taxitrace.sources import broadcast_if_small

# Words in a shingle unless the caller asks for another length.
SHINGLE_WORDS = 5
# Linked when PERCENT * union <= 100 * intersection.
PERCENT = 80
CHUNKS, CHUNK_VALUES = 8, 5
BROADCAST_IDS = 1_000_000
# A large group's centre is taken from a block of about as many members; the result doesn't depend on it.
BLOCK_MEMBERS = 64
# Hashes that are sketched at a time (8 MB).
BLOCK_HASHES = 1 << 20

_FACTORS = np.random.default_rng(7).integers(0, 2**63, CHUNKS * CHUNK_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = mix(np.arange(1, CHUNKS * CHUNK_VALUES + 1, dtype=np.uint64))


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Sorted distinct hashes of the shingles; A-Z count as a-z, shorter texts are one shingle."""
    words = text.lower().split()
    return np.unique(phrase_hashes(words, min(shingle_words, len(words)))) if words else np.zeros(0, np.uint64)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit min-wise hashes for each non-empty set."""
    out = np.empty((len(sets), len(_FACTORS)), np.uint16)
    if sets:
        hashes, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
        for i, factor in enumerate(_FACTORS):
            out[:, i] = mix(np.minimum.reduceat(hashes * factor, starts)).astype(np.uint16)
    return out


def _sketch(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    def rows(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        signed = iter(signatures([s for s in sets if len(s)]))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array(map(len, sets), pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([next(signed).tobytes() if len(s) else None for s in sets], pa.binary()),
            ],
            ["doc_id", "n_shingles", "set_id", "signature"],
        )

    for batch in batches:
        ids, sets, size = [], [], 0
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch, "text")):
            ids.append(doc_id)
            sets.append(shingle_set(text, shingle_words))
            size += len(sets[-1])
            if size > BLOCK_HASHES:
                yield rows(ids, sets)
                ids, sets, size = [], [], 0
        yield rows(ids, sets)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Forty rows for each signature: every chunk with each of its values left out."""
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16)
        values = values.reshape(-1, CHUNKS, CHUNK_VALUES).astype(np.uint64)
        ids = batch.column("doc_id").to_numpy()
        for place, salt in enumerate(_PLACES):
            chunk, out = divmod(place, CHUNK_VALUES)
            packed = np.zeros(len(ids), np.uint64)
            for i in range(CHUNK_VALUES):
                if i != out:
                    packed = packed << np.uint64(16) | values[:, chunk, i]
            yield pa.RecordBatch.from_arrays(
                [as_long(mix(packed ^ salt)), pa.array(np.full(len(ids), place, np.int32)), pa.array(ids)], ["key", "place", "doc_id"]
            )


def _full_sets(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t, shingle_words).tobytes() for t in texts_of(batch, "text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = np.sort(np.concatenate((x, y)))
            same = np.count_nonzero(both[1:] == both[:-1])
            linked.append(100 * same >= PERCENT * (len(both) - same))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    x = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(_confirmed, "a long, b long")


def _centre(members: pd.DataFrame) -> pd.DataFrame:
    """The shingles that several of the members have, and how many have each."""
    hashes, counts = np.unique(np.concatenate([np.frombuffer(s, np.uint64) for s in members["shingles"]]), return_counts=True)
    several = counts > 1
    return pd.DataFrame(
        {
            "group": members["group"].iloc[:1],
            "common": [hashes[several].tobytes()],
            "counts": [counts[several].astype(np.int32).tobytes()],
            "asked": [len(members)],
        }
    )


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set's differences from its group's centre, those that few members have first."""
    for batch in batches:
        weights, numbers, differences = [], [], []
        columns = (batch.column(c).to_pylist() for c in ("shingles", "common", "counts", "asked"))
        for shingles, common, counts, asked in zip(*columns):
            shingles, common = np.frombuffer(shingles, np.uint64), np.frombuffer(common or b"", np.uint64)
            counts = np.frombuffer(counts or b"", np.int32)
            central = 2 * counts > (asked or 0)
            differs = np.setxor1d(shingles, common[central], assume_unique=True)
            rank = np.zeros(len(differs), np.int32)
            _, here, there = np.intersect1d(differs, common, assume_unique=True, return_indices=True)
            rank[here] = np.where(central, (asked or 0) - counts, counts)[there]
            weights.append((100 + PERCENT) * len(differs) - (100 - PERCENT) * len(shingles))
            numbers.append(len(differs))
            differences.append(differs[np.lexsort((differs, rank))].tobytes())
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(c) for c in ("group", "doc_id", "component")),
                pa.array(weights, pa.int64()),
                pa.array(numbers, pa.int64()),
                pa.array(differences, pa.binary()),
            ],
            ["group", "doc_id", "component", "weight", "n", "differences"],
        )


def _rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The differences by which a set's links are found, one a row.

    Of two sets in different components, one is not linked with the group's
    middle, the member of the smallest weight: it is ``apart``.  Two sets that
    must share t of their differences share one even without the last t - 1 of
    each.  The least t of a set follows from its weight: as the one that is
    apart (``apart``), and as the other one (``other``).
    """
    twice = 2 * (100 + PERCENT)
    for batch in batches:
        column = {c: batch.column(c).to_numpy() for c in ("group", "doc_id", "component", "weight", "n", "middle_weight", "middle_component")}
        above = column["weight"] + column["middle_weight"]
        # Rounded up: -(-above // twice).
        apart = np.where((column["component"] != column["middle_component"]) & (above > 0), np.maximum(column["n"] + 1 + -above // twice, 0), 0)
        other = np.maximum(column["n"] - (column["weight"] - column["middle_weight"]) // twice, 0)
        taken = np.maximum(apart, other)
        row = np.repeat(np.arange(len(taken)), taken)
        place = np.arange(len(row)) - np.repeat(np.cumsum(taken) - taken, taken)
        rare = [np.frombuffer(d, np.uint64)[:k] for d, k in zip(batch.column("differences").to_pylist(), taken)]
        keys = mix(np.concatenate([np.zeros(0, np.uint64), *rare]) ^ mix(column["group"].astype(np.uint64))[row])
        yield pa.RecordBatch.from_arrays(
            [
                as_long(keys),
                *(pa.array(column[c][row]) for c in ("doc_id", "component", "weight")),
                pa.array(column["n"][row] - place),
                pa.array(place < apart[row]),
                pa.array(place < other[row]),
            ],
            ["key", "doc_id", "component", "weight", "left", "apart", "other"],
        )


def _labelled(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """``rows`` with the present component of each doc_id."""
    return rows.drop("component").join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))


def _open_groups(with_first: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of each first one's group, itself included, where the group has three or more in several components."""
    members = stored(
        _labelled(
            with_first.select(F.col("a").alias("group"), F.col("b").alias("doc_id")).union(with_first.select("a", "a").distinct()), labels
        ),
        "groups",
    )
    several = stored(
        members.groupBy("group")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"))
        .filter("low <> high and members > 2")
        .select("group", "members"),
        "open-groups",
    )
    return members.join(several, "group")


def _described(members: DataFrame, sets: DataFrame) -> DataFrame:
    """The members by their differences from their group's centre, beside the group's middle."""
    members = stored(members.join(sets, "doc_id"), "open-members")
    centres = stored(
        members.filter(F.pmod(F.xxhash64("group", "doc_id"), "members") < BLOCK_MEMBERS)
        .select("group", "shingles")
        .groupBy("group")
        .applyInPandas(_centre, "group long, common binary, counts binary, asked int"),
        "centres",
    )
    differences = stored(
        members.join(centres, "group", "left").mapInArrow(
            _differences, "group long, doc_id long, component long, weight long, n long, differences binary"
        ),
        "differences",
    )
    middles = stored(
        differences.groupBy("group")
        .agg(F.min(F.struct("weight", "doc_id", "component")).alias("middle"))
        .select("group", *(F.col(f"middle.{c}").alias(f"middle_{c}") for c in ("weight", "doc_id", "component"))),
        "middles",
    )
    return differences.join(middles, "group")


def _shared_differences(described: DataFrame) -> DataFrame:
    """The rows of ``_rarest`` whose key leads from one component to another, each with the first row of its key."""
    rare = stored(
        described.mapInArrow(_rarest, "key long, doc_id long, component long, weight long, left long, apart boolean, other boolean"), "rare"
    )
    shared = stored(
        rare.groupBy("key")
        .agg(
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.max("apart").alias("any_apart"),
            F.min(F.struct("doc_id", "component", "weight", "left")).alias("first"),
        )
        .filter("low <> high and any_apart")
        .select("key", "first"),
        "shared-differences",
    )
    return stored(rare.join(shared, "key"), "shared-rare")


def _may_link(x: str, y: str) -> Column:
    """Whether two rows of one key are in different components and have enough differences left to share."""
    shared = 2 * (100 + PERCENT) * F.least(f"{x}.left", f"{y}.left")
    return (F.col(f"{x}.component") != F.col(f"{y}.component")) & (shared >= F.col(f"{x}.weight") + F.col(f"{y}.weight"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: the number of its shingles, its component's smallest id, and whether it is that one.

    Returns doc_id, n_shingles, component_id and kept.  Documents are in one
    component when links lead from one to the other.  A document without text
    or words has no shingles and no links.  Rows without a doc_id are left out;
    rows that repeat a doc_id are each returned.  An empty table gives no rows.
    """
    texts = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = stored(
        texts.mapInArrow(lambda batches: _sketch(batches, shingle_words), "doc_id long, n_shingles long, set_id binary, signature binary"), "sketches"
    )
    # Groups are summed up in stored tables, then joined: Spark can split such a join where one group is very large.
    nodes = stored(sketches.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("node")), "nodes")
    firsts = stored(
        sketches.join(nodes.withColumnRenamed("node", "doc_id"), ["doc_id", "set_id"])
        .select("doc_id", "n_shingles", "signature")
        .dropDuplicates(["doc_id"]),
        "firsts",
    )
    keys = firsts.select("doc_id", "signature").mapInArrow(_keys, "key long, place int, doc_id long")
    shared = stored(
        keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1"), "shared-keys"
    )
    near = stored(keys.join(shared, "key"), "near")
    members = near.select("doc_id").distinct()
    sets = stored(
        texts.join(broadcast_if_small(members, BROADCAST_IDS), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .mapInArrow(lambda batches: _full_sets(batches, shingle_words), "doc_id long, shingles binary"),
        "shingles",
    )
    with_first = near.filter("first <> doc_id").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = stored(_links(with_first, sets), "links")
    labels = components(links)
    described = _described(_open_groups(with_first, labels), sets)
    rare = _shared_differences(described)
    with_middle = described.filter("weight + middle_weight <= 0 and component <> middle_component").select(
        F.col("middle_doc_id").alias("a"), F.col("doc_id").alias("b")
    )
    # As with the keys: first with one document of each shared difference, then between what is still apart.
    with_sharer = rare.alias("x").filter(_may_link("first", "x")).select(F.col("first.doc_id").alias("a"), F.col("x.doc_id").alias("b"))
    more = stored(_links(with_middle.union(with_sharer).distinct(), sets), "links")
    if not more.isEmpty():
        links = links.union(more)
        labels = components(links)
    rare = stored(_labelled(rare.drop("first"), labels), "rare")
    apart = (
        rare.filter("apart").alias("x")
        .join(rare.filter("other").alias("y"), (F.col("x.key") == F.col("y.key")) & _may_link("x", "y"))
        .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
    )
    more = stored(_links(apart.distinct(), sets), "links")
    if not more.isEmpty():
        labels = components(links.union(more))
    return (
        sketches.join(nodes, "set_id", "left")
        .join(labels, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("component_id") == F.col("doc_id"))
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row per group of near duplicates: the smallest doc_id; columns unchanged.

    Rows are told apart even if they share an id or have none; those without come last.
    """

    def first_ones(rows: DataFrame) -> DataFrame:
        kept = near_duplicates(rows, shingle_words).filter("kept").select("doc_id")
        return rows.join(broadcast_if_small(kept, BROADCAST_IDS), "doc_id", "left_semi")

    return by_unique_id(docs, first_ones)
