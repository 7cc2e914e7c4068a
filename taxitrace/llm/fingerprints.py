"""Document fingerprints by winnowing, entirely in built-in column functions.

A text's words are hashed four at a time.  Of words of more than 16 characters,
such as whole sentences in scripts without spaces, each character counts as a
word, so a character added in front of a text moves nothing else.  Of every eight consecutive hashes the smallest is kept, of equal ones the
rightmost, with its position.  So whenever two texts share eleven consecutive
words, they share a fingerprint hash.  Rolling values are built by doubling:
pairs, then pairs of pairs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_WORDS = 4
WINDOW_GRAMS = 8
# A word of up to 16 characters, or a character of a longer one.
WORDS = r"(?<![^ \t-\r])[^ \t-\r]{1,16}(?![^ \t-\r])|[^ \t-\r]"
_LOW = 2**31 - 1


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _rolling(values: Column, width: int, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` over every ``width`` (a power of two) consecutive elements; over all if they are fewer."""

    def paired(span: int) -> Callable[[Column], Column]:
        return lambda a: F.zip_with(a, F.slice(a, span + 1, F.size(a)), combine)

    span = 1
    while span < width:
        values = _once(values, paired(span))
        span *= 2
    return _once(values, lambda a: F.slice(a, 1, F.greatest(F.size(a) - width + 1, F.lit(1))))


def winnowed(text: Column) -> Column:
    """The kept hashes of a text in order, each as hash * 2**32 + (2**31 - 1 - position)."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORDS), F.lit(0))
    grams = _rolling(F.transform(words, lambda w: F.xxhash64(w)), GRAM_WORDS, lambda a, b: F.xxhash64(a, b))
    # The smallest number is the smallest hash and, of equal ones, the last.
    ranked = F.transform(grams, lambda h, i: F.shiftleft(h.bitwiseAND(F.lit(_LOW)), 32) + (_LOW - i))
    return F.array_distinct(_rolling(ranked, WINDOW_GRAMS, lambda a, b: F.least(a, b)))


def hashes(kept: Column) -> Column:
    """The distinct hashes of ``winnowed``."""
    return F.array_distinct(F.transform(kept, lambda x: F.shiftright(x, 32).cast("int")))


def positions(kept: Column) -> Column:
    """The place in the text, in words, of each hash of ``winnowed``."""
    return F.transform(kept, lambda x: (_LOW - x.bitwiseAND(F.lit(2**32 - 1))).cast("int"))


def as_text(kept: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each kept hash."""
    return F.array_join(F.transform(kept, lambda x: F.lpad(F.hex(F.shiftright(x, 32)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Twice the number of shared hashes by the number of all, 0 to 1; two empty fingerprints are alike."""
    both = F.size(a) + F.size(b)
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / both)


def fingerprints(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, fingerprint (text), hashes and positions of the kept grams.

    A null or blank text has an empty fingerprint; a text of fewer words than a
    gram or a window has one hash.  Equal texts have equal fingerprints.  Every
    row is returned, also rows that repeat or lack a doc_id.
    """
    return docs.select("doc_id", winnowed(F.col("text")).alias("kept")).select(
        "doc_id",
        as_text(F.col("kept")).alias("fingerprint"),
        F.transform("kept", lambda x: F.shiftright(x, 32).cast("int")).alias("hashes"),
        positions(F.col("kept")).alias("positions"),
    )
