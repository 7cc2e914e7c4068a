"""Remove long passages that already stand in an earlier document.

A window is 50 consecutive words.  Every word covered by a window whose words
also occur, anywhere, in a document with a smaller id is removed.  Hashing
every window of every document would move several times the input, so windows
are found through anchors: phrases of 20 words hashed only where the word's
position modulo 31 lies in a difference cover.  For any two positions some
shift below 31 puts both into the cover, so two equal windows always share an
aligned anchor inside them.  Only windows around anchors that occur more than
once are hashed whole and matched, and each match extends to the full window.

Groups of equal phrases are collapsed inside each batch of documents before
the exchange: members that the batch itself settles travel under keys of their
own, so a passage that millions of documents share does not meet in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxitrace.llm.rows import by_unique_id
from taxitrace.llm.text import as_long, mix, phrase_hashes, texts_of

WINDOW_WORDS = 50
# Every difference modulo 31 is a difference of two of these (checked by the tests).
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)

_PHRASES = "key long, doc_id long, word int, settled boolean"


def _phrase_rows(keys: list[np.ndarray], ids: list[np.ndarray], words: list[np.ndarray], by_id: bool) -> pa.RecordBatch:
    """Phrases of one batch, those that the batch settles under keys of their own.

    Without ``by_id`` a phrase is settled when it repeats: one of its
    occurrences keeps the phrase's key, to be matched with other batches.  With
    ``by_id`` it is settled when a smaller id in the batch has it, and all
    occurrences in the smallest id keep the key.
    """
    key, doc, word = (np.concatenate(x) if x else np.zeros(0, t) for x, t in ((keys, np.uint64), (ids, np.int64), (words, np.int32)))
    order = np.lexsort((doc, key))
    key, doc, word = key[order], doc[order], word[order]
    first = np.append(True, key[1:] != key[:-1])[: len(key)]
    group = np.cumsum(first) - 1
    if by_id:
        settled = doc > doc[first][group]
        travels = settled
    else:
        settled = np.bincount(group)[group] > 1 if len(key) else first
        travels = ~first
    own = mix(key + mix(doc.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + word.astype(np.uint64)))
    # Back in the order of the texts, in which neighbouring rows compress well.
    back = np.argsort(order)
    return pa.RecordBatch.from_arrays(
        [as_long(np.where(travels, own, key)[back]), pa.array(doc[back]), pa.array(word[back]), pa.array(settled[back])],
        ["key", "doc_id", "word", "settled"],
    )


def _anchors(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    covered = np.isin(np.arange(PERIOD), COVER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, words = [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch, "text")):
                split = text.split()
                if len(split) < window:
                    continue
                at = np.arange(len(split) - (window - PERIOD + 1) + 1)
                at = at[covered[at % PERIOD]]
                keys.append(phrase_hashes(split, window - PERIOD + 1)[at])
                ids.append(np.full(len(at), doc_id, np.int64))
                words.append(at.astype(np.int32))
            yield _phrase_rows(keys, ids, words, by_id=False)

    return run


def _windows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, words = [], [], []
            for doc_id, text, anchors in zip(batch.column("doc_id").to_pylist(), texts_of(batch, "text"), batch.column("words")):
                hashes = phrase_hashes(text.split(), window)
                # An anchor can stand at any of the first PERIOD places of a window.
                at = np.unique(anchors.values.to_numpy()[:, None] - np.arange(PERIOD))
                at = at[(at >= 0) & (at < len(hashes))]
                keys.append(hashes[at])
                ids.append(np.full(len(at), doc_id, np.int64))
                words.append(at.astype(np.int32))
            yield _phrase_rows(keys, ids, words, by_id=True)

    return run


def _without(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, starts in zip(texts_of(batch, "text"), batch.column("words")):
                split = text.split()
                counts.append(len(split))
                if starts.is_valid:
                    steps = np.zeros(len(split) + 1, np.int64)
                    at = starts.values.to_numpy()
                    np.add.at(steps, at, 1)
                    np.add.at(steps, at + window, -1)
                    stays = np.cumsum(steps[:-1]) == 0
                    split = [w for w, stay in zip(split, stays.tolist()) if stay]
                removed.append(counts[-1] - len(split))
                kept.append(b" ".join(split))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    return run


def _by_document(phrases: DataFrame) -> DataFrame:
    return phrases.groupBy("doc_id").agg(F.collect_list("word").alias("words"))


def _remove(docs: DataFrame, window: int) -> DataFrame:
    # Both joins below read the texts dealt by doc_id; alike to the last filter, they share one shuffle.
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null")
    of_phrase = Window.partitionBy("key")
    shared = (
        texts.filter("text is not null")
        .mapInArrow(_anchors(window), _PHRASES)
        .withColumn("n", F.count("*").over(of_phrase))
        .filter("settled or n > 1")
    )
    repeated = (
        texts.join(_by_document(shared), "doc_id")
        .mapInArrow(_windows(window), _PHRASES)
        .withColumn("first_id", F.min("doc_id").over(of_phrase))
        .filter("settled or first_id < doc_id")
    )
    return texts.join(_by_document(repeated), "doc_id", "left").mapInArrow(
        _without(window), "doc_id long, n_words long, n_removed long, text string"
    )


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Each document without the passages that a document with a smaller id also has.

    Returns doc_id, n_words (before), n_removed and text: the words that stay,
    joined by one space.  What is removed depends only on the given texts, not
    on what remains of them.  A null or blank text has no words and gives an
    empty text.  Documents with fewer words than a window lose nothing.  Every row
    gives one row: of rows that share an id, the one with the smaller text
    counts as the earlier, and rows without an id come last.  An empty table
    gives no rows.
    """
    if window < PERIOD + 1:
        raise ValueError(f"a window needs more than {PERIOD} words")
    return by_unique_id(docs, lambda rows: _remove(rows, window))
