"""Toxic texts by two Kneser-Ney models, one of toxic and one of ordinary texts.

The models' events are expressions: six bytes of a word, lower-cased, the space
before or after it included, or a whole word of up to three bytes with both
spaces.  That is short enough for inflected forms of an insult to share
expressions, and long enough to tell insults from other words.  Each model takes
discounts for one, two and more documents from its own counts and gives the freed probability to a distribution
that both share, in which an expression counts by the number of different
characters seen before it, not by how often it occurs.  Both give it the same
weight, that of the model that knows less, so an expression that neither has
seen is equally likely in both, and a rare one tells as much as its counts allow.

A text is judged by the difference of its two log-likelihoods per word, and by
that of its three most telling words, since a single insult is lost in the
average of a long text.  The longer a text, the more telling its three words are
by chance, so its length counts too.  A logistic curve turns all three into a
probability.  It is fitted on labelled texts as if each were new: a text's own
expressions count one document less in its class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxitrace.llm.labels import held_out, training_texts
from taxitrace.llm.lookup import Lookup, lookup_table
from taxitrace.llm.stored import stored
from taxitrace.llm.text import texts_of

SIZE = 6
# Labelled documents that the logistic curve is fitted on, by a hash of their ids.
MAX_TRAINING = 20_000
TOP_WORDS = 3
EVIDENCE = ("overall", "strongest", "length")
THRESHOLD = 0.7
FOLDS, HELD_OUT_FOLD = 3, 1
BLOCK_WORDS = 1 << 16


def _word_blocks(texts: list[bytes]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """The lower-cased words of all texts, a bounded number at a time, and the number of each one's text."""
    block, sources = [], []
    for source, text in enumerate(texts):
        words = text.lower().split()
        while words:
            part, words = words[: BLOCK_WORDS - len(block)], words[BLOCK_WORDS - len(block) :]
            block += part
            sources.append(np.full(len(part), source))
            if len(block) == BLOCK_WORDS:
                yield block, np.concatenate(sources)
                block, sources = [], []
    if block:
        yield block, np.concatenate(sources)


def _expressions(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expressions packed into longs, the byte before each one, and the number of each one's word."""
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    data = np.frombuffer(b" " * SIZE + b" ".join(words) + b" ", np.uint8)
    n = len(data) - SIZE + 1
    packed = np.zeros(n, np.int64)
    for i in range(SIZE):
        packed = packed << 8 | data[i : i + n]
    spaces = np.cumsum(np.append(0, data == 32))
    whole = np.flatnonzero(spaces[SIZE - 1 : SIZE - 1 + n] == spaces[1 : 1 + n])
    ends = np.flatnonzero(data == 32)[SIZE:]
    lengths = np.diff(ends, prepend=SIZE - 1) - 1
    short = np.flatnonzero(lengths < SIZE - 2)
    # The zero bytes in front keep a short word apart from every six bytes of a longer one.
    short_packed = packed[ends[short] - SIZE + 1] & ((1 << 8 * (lengths[short] + 2)) - 1)
    return (
        np.concatenate((packed[whole], short_packed)),
        data[np.concatenate((whole - 1, ends[short] - lengths[short] - 2))].astype(np.int64),
        np.concatenate((spaces[whole + 1] - SIZE, short)),
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each class in a batch that have each expression, with the byte before it."""
    for batch in batches:
        found = {0: [], 1: []}
        for label, text in zip(batch.column("label").to_pylist(), texts_of(batch, "text")):
            expressions, before, _ = _expressions(text.lower().split())
            found[label].append(np.unique(before << 8 * SIZE | expressions))
        for label, parts in found.items():
            if parts:
                packed, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(packed), pa.array(n * label), pa.array(n * (1 - label))], ["packed", "toxic", "ordinary"]
                )


def discounts(kinds: list[int]) -> tuple[float, float, float]:
    """What to take off counts of one, two and more, given how many expressions have counts of one to four."""
    one, two, three, four = (max(n, 1) for n in kinds)
    share = one / (one + 2 * two)
    return tuple(min(max(n - (n + 1) * share * after / now, 0.1), n - 0.1) for n, now, after in ((1, one, two), (2, two, three), (3, three, four)))


def expression_differences(training: DataFrame) -> DataFrame:
    """Per expression, how much likelier its logarithm is among toxic than among ordinary texts.

    ``training`` has text and label.  Counts cover all of its rows.  Returns
    expression, difference, and the difference without one toxic
    (less_toxic) or ordinary (less_ordinary) document that has it.
    """
    before = training.select("text", "label").mapInArrow(_count, "packed long, toxic long, ordinary long").groupBy("packed").agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")
    )
    counts = stored(
        before.groupBy(F.col("packed").bitwiseAND((1 << 8 * SIZE) - 1).alias("expression")).agg(
            F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"), F.count("*").alias("befores")
        ),
        "expressions",
    )
    totals = counts.agg(
        F.sum("befores").alias("befores"),
        *(F.sum(c).alias(c) for c in ("toxic", "ordinary")),
        *(F.count(F.when(F.col(c) == n, 1)).alias(f"{c}_{n}") for c in ("toxic", "ordinary") for n in range(1, 5)),
        *(F.count(F.when(F.col(c) > 2, 1)).alias(f"{c}_more") for c in ("toxic", "ordinary")),
    ).first()
    discount = {c: discounts([totals[f"{c}_{n}"] for n in range(1, 5)]) for c in ("toxic", "ordinary")}
    own = {c: (totals[c] or 0) - float(np.dot(discount[c], [totals[f"{c}_1"], totals[f"{c}_2"], totals[f"{c}_more"]])) for c in discount}
    freed = max(1 - own[c] / max(1, totals[c] or 0) for c in own)

    def log_likelihood(c: str, less: int) -> Column:
        n = F.col(c) - less
        one, two, more = discount[c]
        left = F.greatest(n - F.when(n > 2, more).when(n == 2, two).otherwise(one), F.lit(0.0))
        return F.log((1 - freed) / max(own[c], 1e-9) * left + freed / (totals["befores"] or 1) * F.col("befores"))

    def difference(less_toxic: int, less_ordinary: int) -> Column:
        return log_likelihood("toxic", less_toxic) - log_likelihood("ordinary", less_ordinary)

    return counts.select(
        "expression", difference(0, 0).alias("difference"), difference(1, 0).alias("less_toxic"), difference(0, 1).alias("less_ordinary")
    )


def evidence(texts: list[bytes], labels: list[int | None], differences: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Per text: difference of the log-likelihoods per word, mean of the most telling words, length on a logarithmic scale.

    ``labels`` has the class in which each text itself was counted, if any;
    ``differences`` gives the three differences of each expression.
    """
    column = np.array([{None: 0, 1: 1, 0: 2}[label] for label in labels], np.int64)
    n_words, total, top = np.zeros(len(texts)), np.zeros(len(texts)), np.zeros((len(texts), TOP_WORDS))
    for words, source in _word_blocks(texts):
        packed, _, word = _expressions(words)
        difference = differences(packed)[np.arange(len(packed)), column[source[word]]]
        # Expressions of one word overlap, so they don't add up as independent ones would.
        by_word = np.bincount(word, difference, len(words)) / np.sqrt(np.maximum(np.bincount(word, minlength=len(words)), 1))
        total += np.bincount(source, by_word, len(texts))
        n_words += np.bincount(source, minlength=len(texts))
        there, starts = np.unique(source, return_index=True)
        for i, start, end in zip(there, starts, [*starts[1:], len(words)]):
            top[i] = np.sort(np.concatenate((top[i], by_word[start:end])))[-TOP_WORDS:]
    return np.column_stack((total / np.maximum(1, n_words), top.mean(1), np.log1p(n_words)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Weights and constant of a logistic regression, by Newton's method."""
    x = np.column_stack((x, np.ones(len(x))))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w = w - np.linalg.solve(bend, slope)
    return w


def _gather(table: Lookup, passed: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        differences = table.open()
        for batch in batches:
            counted = batch.column("label").to_pylist() if passed == "label" else [None] * len(batch)
            found = evidence(texts_of(batch, "text"), counted, differences)
            yield pa.RecordBatch.from_arrays([batch.column(passed), *(pa.array(c) for c in found.T)], [passed, *EVIDENCE])

    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1, higher is likelier toxic) and predicted (1 from a score of 0.7).

    Learns from ``labels.toxic`` of the documents that aren't held out, and from
    nothing of a document but its text.  A null, empty or blank text has no
    evidence and gets the score of a neutral text.  Every row gets a score, also
    rows that repeat or lack a doc_id (held_out is then null).
    """
    training = training_texts(docs, labels, "toxic", FOLDS, HELD_OUT_FOLD)
    model = lookup_table(expression_differences(training))
    sample = training_texts(docs, labels, "toxic", FOLDS, HELD_OUT_FOLD, MAX_TRAINING)
    rows = sample.select("text", "label").mapInArrow(_gather(model, "label"), "label int, overall double, strongest double, length double").toPandas()
    weights = fit_logistic(rows[list(EVIDENCE)].to_numpy(float), rows["label"].to_numpy(float))
    margin = sum((F.col(c) * float(w) for c, w in zip(EVIDENCE, weights)), F.lit(float(weights[-1])))
    return (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(_gather(model, "doc_id"), "doc_id long, overall double, strongest double, length double")
        .withColumn("score", 1 / (1 + F.exp(-margin)))
        .select("doc_id", held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
    )
