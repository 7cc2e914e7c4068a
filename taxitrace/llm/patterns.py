"""Cutting-stock patterns by column generation, for a bounded histogram of widths."""

from __future__ import annotations

import numpy as np

# A solution within this share of the linear program's optimum is good enough.
TOLERANCE = 5e-4


def fill_best(widths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each width (ascending) to put into ``capacity`` for the highest total price."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(widths[0]), capacity + 1):
        fits = np.searchsorted(widths, room, side="right")
        total = best[room - widths[:fits]] + prices[:fits]
        item = int(total.argmax())
        best[room], last[room] = (total[item], item) if total[item] > best[room - 1] else (best[room - 1], -1)
    counts, room = np.zeros(len(widths), np.int64), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            counts[last[room]] += 1
            room -= widths[last[room]]
    return counts


def cutting_patterns(widths: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows: items of each width) and how often to use each, meeting ``demand`` with few bins.

    The simplex method starts from patterns of one width each.  The duals of
    the current patterns price the widths; the dearest way to fill a bin enters
    as a new pattern until no pattern is worth more than a bin.  The numbers of
    uses are those of the linear program, not whole.
    """
    alone = capacity // widths
    patterns, uses, inverse = np.diag(alone), demand / alone, np.diag(1 / alone)
    for _ in range(50 * len(widths)):
        new = fill_best(widths, prices := inverse.sum(0), capacity)
        if new @ prices <= 1 + TOLERANCE:
            break
        step = inverse @ new
        ratio = np.where(step > 1e-9, uses / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        uses = np.maximum(uses - ratio[out] * step, 0)
        uses[out] = ratio[out]
        inverse[out] /= step[out]
        rest = np.arange(len(widths)) != out
        inverse[rest] -= np.outer(step[rest], inverse[out])
        patterns[out] = new
    return patterns, uses
