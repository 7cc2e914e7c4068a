"""Find e-mail addresses, IP addresses, card numbers and phone numbers.

Patterns find the well-formed ones.  A character tagger adds spans that miss a
pattern, such as "name at host dot org" or a number with odd separators.  It
learns from windows of the documents whose spans the patterns labelled, about
half of them rewritten in such ways.  Every text is tagged as a whole, in
windows that overlap; where two of them tag a character, the one that sees more
on both sides of it decides, and spans are read from the whole text's tags,
across windows.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxitrace.llm.tagger import SYMBOLS, Tagger

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 256, 224
# Different windows that the tagger is trained on, the ones with the smallest hashes, and their length.
MAX_TRAINING, TRAINING_WINDOW = 6_000, 64
# No span of these kinds is shorter, however it is written.
MIN_CHARS = 7
# Windows tagged at a time (the working arrays take some 10 MB).
BLOCK_WINDOWS = 1024

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does: within a run, an earlier start matches too.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_NAMES = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0  # where the next address can begin
    at = text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans that follow the patterns, by kind, then start."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    return [
        *(("email", a, b) for a, b in _emails(text)),
        *(("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))),
        *(("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := digits(m)) <= 19 and luhn(d)),
        *(("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15),
    ]


def disguised(kind: str, written: str, rng: random.Random) -> str:
    """The same personal data, written so that its pattern misses it."""
    dot = rng.choice((" dot ", " (dot) ", "[.]", "[dot]", " . "))
    if kind == "email":
        return written.replace("@", rng.choice((" at ", " (at) ", "[at]", " @ "))).replace(".", dot)
    if kind == "ip":
        return written.replace(".", rng.choice((dot, " .", ". ")))
    if kind == "phone" and rng.random() < 0.3:
        return " ".join(_DIGIT_NAMES[int(d)] for d in written if d in "0123456789")
    groups = re.findall("[0-9]{1,4}", written)
    return rng.choice(("", "00") if kind == "phone" else ("",)) + rng.choice((".", "/", " - ", "_")).join(groups)


def _symbols(text: str, start: int, length: int) -> np.ndarray:
    codes = np.frombuffer(text[start : start + length].ljust(length).encode("utf-32-le"), np.uint32)
    return np.minimum(codes, SYMBOLS - 1).astype(np.int64)


def _training_starts(text: str, spans: list[Span]) -> Iterator[int]:
    """Three windows around each span, and about four at equal distances that depend on the text alone."""
    for _, start, _ in spans:
        yield from (max(0, start - before) for before in (4, 16, 28))
    step = max(len(text) // 4, TRAINING_WINDOW)
    yield from range(zlib.crc32(text.encode("utf-8", "replace")) % step, len(text), step)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each batch, the windows with the smallest hashes: those with a span, and three times as many without."""
    for batch in batches:
        found: dict[bool, dict[str, tuple[int, bytes]]] = {True: {}, False: {}}
        for text in batch.column("text").to_pylist():
            marked, spans = np.zeros(len(text) + TRAINING_WINDOW, np.uint8), pattern_spans(text)
            for kind, a, b in reversed(spans):
                marked[a:b] = KINDS.index(kind) + 1
            for start in _training_starts(text, spans):
                window, tags = text[start : start + TRAINING_WINDOW], marked[start : start + TRAINING_WINDOW].tobytes()
                found[any(tags)][window] = zlib.crc32(window.encode("utf-8", "replace")), tags
        few = min(MAX_TRAINING, len(found[True]))
        rows = [(h, w, t) for some, most in ((True, few), (False, 3 * few + 8)) for w, (h, t) in sorted(found[some].items(), key=lambda x: x[1])[:most]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else ((), (), ()), (pa.int64(), pa.string(), pa.binary()))], ["hash", "window", "tags"])


def rewritten(window: str, tags: bytes, rng: random.Random) -> tuple[str, bytes]:
    """The window with its whole spans disguised, and the tags that go with it."""
    text, marks = "", b""
    for run in re.finditer(rb"(?s)(.)\1*", tags[: len(window)]):
        part, tag = window[run.start() : run.end()], run[0][:1]
        if tag != b"\0" and 0 < run.start() and run.end() < len(window):
            part = disguised(KINDS[tag[0] - 1], part, rng)
        text, marks = text + part, marks + tag * len(part)
    return text[:TRAINING_WINDOW], marks[:TRAINING_WINDOW].ljust(TRAINING_WINDOW, b"\0")


def train_tagger(docs: DataFrame) -> Tagger:
    """A tagger that learned from a bounded sample of windows, half of them with disguised spans."""
    rows = (
        docs.select(F.col("text").cast("string"))
        .filter("text is not null")
        .mapInArrow(_examples, "hash long, window string, tags binary")
        .distinct()
        .orderBy("hash", "window", "tags")
        .limit(MAX_TRAINING)
        .collect()
    )
    rng = random.Random(11)
    windows = [rewritten(r.window, bytes(r.tags), rng) if rng.random() < 0.5 else (r.window, bytes(r.tags)) for r in rows]
    tagger = Tagger(len(KINDS) + 1)
    if windows:
        tagger.train(
            np.stack([_symbols(w, 0, TRAINING_WINDOW) for w, _ in windows]),
            np.stack([np.frombuffer(t, np.uint8).astype(np.int64) for _, t in windows]),
        )
    return tagger


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """The spans that the tagger sees in each text."""
    starts = [range(0, max(len(t) - WINDOW + STRIDE, 1), STRIDE) if t else () for t in texts]
    windows = (_symbols(t, s, WINDOW) for t, at in zip(texts, starts) for s in at)
    # Lazily, so that long texts need no more than one block of windows at a time.
    blocks = iter(lambda: list(islice(windows, BLOCK_WINDOWS)), [])
    tags = (w for block in blocks for w in tagger.decode(np.stack(block)))
    room = (np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1]) + 1).astype(np.uint8)
    out = []
    for text, at in zip(texts, starts):
        whole, seen = np.zeros(len(text) + WINDOW + 1, np.uint8), np.zeros(len(text) + WINDOW + 1, np.uint8)
        for s in at:
            own, better = next(tags), room > seen[s : s + WINDOW]
            whole[s : s + WINDOW][better] = own[better]
            seen[s : s + WINDOW][better] = room[better]
        whole[len(text) :] = 0
        edges = np.flatnonzero(np.diff(whole, prepend=np.uint8(0)))
        out.append([(KINDS[whole[a] - 1], int(a), int(b)) for a, b in zip(edges, [*edges[1:], len(text)]) if whole[a]])
    return out


def merged(text: str, sure: list[Span], tagged: list[Span]) -> list[Span]:
    """All pattern spans, and tagged ones that touch none of them and are long enough."""
    taken = np.zeros(len(text) + 1, bool)
    for _, a, b in sure:
        taken[a:b] = True
    more = []
    for kind, a, b in tagged:
        inside = text[a:b]
        a, b = a + len(inside) - len(inside.lstrip(" .,;:\n\t")), b - len(inside) + len(inside.rstrip(" .,;:\n\t"))
        if b - a >= MIN_CHARS and not taken[a:b].any():
            more.append((kind, a, b))
    return sorted(sure + more, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, sure (spans that follow the patterns) and spans (those and the tagger's).

    A span has kind, start and end (exclusive), in characters; spans come by
    kind, then start.  A null text has none.  Every row is returned, also rows
    that repeat or lack a doc_id.
    """
    tagger = train_tagger(docs)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            sure = [pattern_spans(t) if t else [] for t in texts]
            every = [merged(*x) if x[0] else [] for x in zip(texts, sure, tagged_spans(tagger, texts))]
            lists = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in x], kind) for x in (sure, every)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists], ["doc_id", "sure", "spans"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    span = "array<struct<kind: string, start: long, end: long>>"
    return texts.mapInArrow(find, f"doc_id long, sure {span}, spans {span}")
