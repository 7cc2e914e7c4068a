"""Strict text-to-number parsing for wire tokens, as column expressions.

Wire tokens are read the way the producing system wrote them: a number may be
surrounded by control characters and spaces (anything up to U+0020), but must
otherwise be a plain decimal.  ``NaN``, words, quotes, empty text and -- for
integers -- exponents are rejected and come back as null, so callers can route
the line to a quarantine instead of failing mid-job.

Trimming uses ``btrim`` with an explicit character set (no regular
expression); validation is one anchored pattern on the already short token.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a numeric token: U+0000 to U+0020.
EDGE_CHARS = "".join(chr(c) for c in range(0x21))

# A signed 64-bit integer in decimal digits.
LONG_PATTERN = r"^[+-]?[0-9]+$"

# A signed decimal number with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def strip_control_edges(col: Column) -> Column:
    """Remove characters up to U+0020 from both ends of a string."""
    return F.btrim(col, F.lit(EDGE_CHARS))


def long_from_trimmed(token: Column) -> Column:
    """An already trimmed token as a 64-bit integer, or null (overflow included)."""
    return F.when(token.rlike(LONG_PATTERN), token.try_cast("bigint"))


def decimal_from_trimmed(token: Column) -> Column:
    """An already trimmed token as a double, or null when it is not a plain decimal."""
    return F.when(token.rlike(DECIMAL_PATTERN), token.try_cast("double"))


def parse_long(col: Column) -> Column:
    """Token as a 64-bit integer, or null when it is not one (overflow included)."""
    return long_from_trimmed(strip_control_edges(col))


def parse_decimal(col: Column) -> Column:
    """Token as a double, or null when it is not a plain decimal number."""
    return decimal_from_trimmed(strip_control_edges(col))
