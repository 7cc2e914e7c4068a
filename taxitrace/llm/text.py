"""Words and phrase hashes shared by the text operators.

Words are the runs of bytes between ASCII white space (space, tab, newline,
vertical tab, form feed, carriage return), exactly what ``bytes.split()``
gives.  A phrase of k words is hashed as the bytes of its words joined by one
space, so the hash does not depend on where the phrase stands, on the white
space around it, or on the machine that computes it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Words hashed at a time; keeps the working arrays of a very long text small.
BLOCK_WORDS = 1 << 16

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SYMBOLS = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` or more powers of the base and of its inverse, kept between calls."""
    if len(_powers.get("up", ())) < n:
        size = 1 << max(16, n.bit_length())
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one mapping)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def phrase_hashes(words: list[bytes], k: int) -> np.ndarray:
    """64-bit hash of every ``k`` consecutive words, by position of the first word."""
    count = len(words) - k + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.empty(count, np.uint64)
    for at in range(0, count, BLOCK_WORDS):
        data = np.frombuffer(b" ".join(words[at : at + BLOCK_WORDS + k - 1]), np.uint8)
        gaps = np.flatnonzero(data == 32)
        starts, ends = np.append(0, gaps + 1), np.append(gaps, len(data))
        up, down = _power_tables(len(data) + 1)
        prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_SYMBOLS[data] * up[: len(data)], out=prefix[1:])
        first = starts[: len(starts) - k + 1]
        out[at : at + BLOCK_WORDS] = (prefix[ends[k - 1 :]] - prefix[first]) * down[first]
    return mix(out)


def texts_of(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """A text column as UTF-8 bytes, null as empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def as_long(h: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as Spark's signed long."""
    return pa.array(np.ascontiguousarray(h).view(np.int64))
