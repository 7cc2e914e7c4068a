"""Text quality by random indexing of words and a small neural network.

Random indexing gives each word a fixed sparse random vector and, as what it
learns, the sum of the vectors of all words that stand beside it anywhere in
the corpus.  Every word takes part: the sums are kept in a table of a fixed
number of rows that words are hashed to, so neither the table nor what a task
holds grows with the vocabulary.

A document is described by the mean of its words' vectors; by how well each
word fits the one after it, which tells prose from words in any order; and by
the forms of its words (runs of lower case, upper case and digits, and the
characters between them), which say something about words never seen before.
A network with one hidden layer, trained on labelled documents, judges that; a
temperature fitted on a part kept from training calibrates its probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from taxitrace.llm.labels import held_out, training_texts
from taxitrace.llm.text import mix, phrase_hashes, texts_of

DIMENSIONS = 64
# Rows of the table of neighbour sums (a power of two).
ROW_BITS = 16
HIDDEN = 32
# Labelled documents that the network is trained on, by a hash of their ids.
MAX_TRAINING = 20_000
THRESHOLD = 0.3
FOLDS, HELD_OUT_FOLD = 5, 0
# Words looked at together; bounds the memory that a very long text takes.
BLOCK_WORDS = 1 << 15

# Lower case (also every byte of other letters), upper case, digits; other characters stand for themselves.
_KINDS = np.arange(256, dtype=np.uint64)
_KINDS[97:123] = _KINDS[128:] = 97
_KINDS[65:91] = 65
_KINDS[48:58] = 48


def word_forms(words: list[bytes]) -> np.ndarray:
    """A hash of each word's form, the same for all words of lower-case letters."""
    kinds = _KINDS[np.frombuffer(b" ".join(words), np.uint8)]
    runs = kinds[np.append(True, kinds[1:] != kinds[:-1])]
    gaps = np.flatnonzero(runs == 32)
    starts = np.append(0, gaps + 1)
    place = np.arange(len(runs)) - np.repeat(starts, np.diff(np.append(starts, len(runs))))
    parts = mix(runs + (np.minimum(place, 15).astype(np.uint64) << np.uint64(8)))
    parts[gaps] = 0
    return np.add.reduceat(parts, starts)


def index_places(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fixed random vector of each hash: four places, and +1 or -1 at each."""
    parts = mix(h[:, None] + np.arange(1, 5, dtype=np.uint64))
    return (parts % np.uint64(DIMENSIONS)).astype(np.int64), np.where(parts >> np.uint64(63), 1, -1).astype(np.int32)


def table_rows(h: np.ndarray) -> np.ndarray:
    """The row of the table that each word's hash belongs to."""
    return (h >> np.uint64(64 - ROW_BITS)).astype(np.int64)


def _blocks(text: bytes) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """A text's words and their hashes, block by block; each block begins with the last word of the one before."""
    words = text.split()
    for at in range(0, max(len(words) - 1, min(len(words), 1)), BLOCK_WORDS):
        block = words[at : at + BLOCK_WORDS + 1]
        yield block, phrase_hashes(block, 1)


def _neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's part of the table: rows in use only."""
    total = np.zeros(DIMENSIONS << ROW_BITS, np.int32)
    for batch in batches:
        for text in texts_of(batch, "text"):
            for _, h in _blocks(text):
                row = table_rows(h)[:, None] * DIMENSIONS
                place, sign = index_places(h)
                np.add.at(total, (row[:-1] + place[1:]).ravel(), sign[1:].ravel())
                np.add.at(total, (row[1:] + place[:-1]).ravel(), sign[:-1].ravel())
    total = total.reshape(-1, DIMENSIONS)
    used = np.flatnonzero(total.any(1))
    for at in range(0, len(used), 10_000):
        some = used[at : at + 10_000]
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(c) for c in total[some].T)], ["row", *(f"v{i}" for i in range(DIMENSIONS))])


def neighbour_table(docs: DataFrame) -> np.ndarray:
    """The sums of all words' neighbours over ``docs``, each row scaled to length 1."""
    places = [f"v{i}" for i in range(DIMENSIONS)]
    sums = (
        docs.select(F.col("text").cast("string"))
        .mapInArrow(_neighbour_sums, "row long, " + ", ".join(f"{p} int" for p in places))
        .groupBy("row")
        .agg(*(F.sum(p).alias(p) for p in places))
    )
    # Half precision on the way: 2**16 rows of 64 numbers at most, whatever the size of the corpus.

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = np.column_stack([c.to_numpy() for c in batch.columns[1:]]).astype(np.float64).reshape(-1, DIMENSIONS)
            v /= np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array([x.tobytes() for x in v.astype(np.float16)], pa.binary())], ["row", "v"])

    rows = sums.mapInArrow(scaled, "row long, v binary").toPandas()
    table = np.zeros((1 << ROW_BITS, DIMENSIONS), np.float16)
    table[rows["row"].to_numpy(np.int64)] = np.frombuffer(b"".join(rows["v"]), np.float16).reshape(-1, DIMENSIONS)
    return table


# Word vectors, form vectors, length, how well words fit the next one, and how many don't at all.
FEATURES = 2 * DIMENSIONS + 3


def described(text: bytes, table: np.ndarray) -> np.ndarray:
    """What the network sees of a text; zeros without words."""
    out, n, pairs = np.zeros(FEATURES), 0, 0
    for words, h in _blocks(text):
        # The first word of a later block was counted with the block before.
        new = slice(1 if n else 0, None)
        row, (place, sign) = table_rows(h), index_places(h)
        out[:DIMENSIONS] += table[row[new]].sum(0, dtype=np.float32) + np.bincount(place[new].ravel(), sign[new].ravel(), DIMENSIONS)
        forms, signs = index_places(word_forms(words)[new])
        out[DIMENSIONS:-3] += np.bincount(forms.ravel(), signs.ravel(), DIMENSIONS)
        fit = (table[row[:-1, None], place[1:]] * sign[1:]).sum(1, dtype=np.float32)
        out[-2] += fit.sum()
        out[-1] += np.count_nonzero(fit < 0.1)
        n += len(h[new])
        pairs += len(fit)
    if n:
        out[:-3] /= n
        out[-3] = np.log1p(n) / 10
        out[-2:] /= max(pairs, 1)
    return out


@dataclass(frozen=True)
class Network:
    """One hidden layer of rectified units and a calibrated sigmoid."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.maximum((x - self.mean) / self.scale @ self.w1 + self.b1, 0) @ self.w2 + self.b2

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train_network(x: np.ndarray, y: np.ndarray, steps: int = 1500, rate: float = 0.01, decay: float = 1e-3) -> Network:
    """Fit by Adam on four fifths of the rows; the rest sets the temperature.

    Without rows of both classes the share of ones is the answer for every text.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    prior = float(np.log(share / (1 - share)))
    rng = np.random.default_rng(1)
    if len(np.unique(y)) < 2:
        width = x.shape[1]
        return Network(np.zeros(width), np.ones(width), np.zeros((width, 1)), np.zeros(1), np.zeros(1), prior)
    test = rng.permutation(len(y)) % 5 == 0
    mean, scale = x.mean(0), x.std(0) + 0.05
    inputs = (x - mean) / scale
    weights = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.1, HIDDEN), np.array(prior)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    rows = np.flatnonzero(~test)
    for step in range(1, steps + 1):
        at = rng.choice(rows, min(256, len(rows)), replace=False)
        hidden = np.maximum(inputs[at] @ weights[0] + weights[1], 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -30, 30))) - y[at]) / len(at)
        back = np.outer(error, weights[2]) * (hidden > 0)
        slopes = [inputs[at].T @ back + decay * weights[0], back.sum(0), hidden.T @ error + decay * weights[2], error.sum()]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            weights[i] = weights[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    net = Network(mean, scale, weights[0], weights[1], weights[2], float(weights[3]))
    logits = net.logits(x[test])

    def loss(temperature: float) -> float:
        return np.logaddexp(0, np.where(y[test] == 1, -1, 1) * logits / temperature).mean() if test.any() else temperature

    return Network(net.mean, net.scale, net.w1, net.b1, net.w2, net.b2, min(np.geomspace(1, 10, 40), key=loss))


def _scored(docs: DataFrame, labels: DataFrame, score: str) -> DataFrame:
    """``docs`` with a column ``score``; every row is judged by itself."""
    table = neighbour_table(docs)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [described(t, table).tobytes() for t in texts_of(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(vectors, pa.binary())], ["label", "vector"])

    sample = training_texts(docs, labels, "quality", FOLDS, HELD_OUT_FOLD, MAX_TRAINING)
    rows = sample.select("text", "label").mapInArrow(describe, "label int, vector binary").toPandas()
    network = train_network(np.frombuffer(b"".join(rows["vector"])).reshape(-1, FEATURES), rows["label"].to_numpy(np.float64))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = np.array([described(t, table) for t in texts_of(batch, "text")]).reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(network.probabilities(seen))], [*batch.schema.names, score])

    return docs.mapInArrow(judge, StructType([*docs.schema.fields, StructField(score, DoubleType())]))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1, higher is better) and predicted (1 from a score of 0.3).

    Learns from ``labels.quality`` of the documents that aren't held out, and
    from nothing of a document but its text.  A null, empty or blank text is
    scored like any other, by a zero vector.  Every row gets a score, also rows
    that repeat or lack a doc_id (held_out is then null).
    """
    scored = _scored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), labels, "score")
    return scored.select("doc_id", held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the classifier rejects; columns and texts unchanged.

    Each row is judged by its own text, so missing and repeated ids don't matter.
    """
    score = "score_" + "_".join(docs.columns)
    return _scored(docs, labels, score).filter(F.col(score) >= THRESHOLD).select(*docs.columns)
