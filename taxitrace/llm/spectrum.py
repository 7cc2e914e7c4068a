"""The leading eigenvalues of a symmetric matrix, one by one.

Factoring ``matrix - shift * I`` as L D L' tells how many eigenvalues lie above
the shift: as many as D has positive ones.  Halving the range by such counts
isolates the k-th largest eigenvalue; Rayleigh quotient iteration, which
converges cubically, then finds its vector, and the counts on both sides of the
result prove that it is the k-th.
"""

from __future__ import annotations

import numpy as np

# Bunch and Parlett's bound on pivots, which keeps the factors from growing.
_PIVOT = (1 + 17**0.5) / 8
# Differences below this share of the largest eigenvalue are rounding.
_NOISE = 1e-13


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues are greater than ``shift``."""
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        diagonal, size = np.abs(np.diag(rest)), np.abs(rest)
        np.fill_diagonal(size, -1)
        p, (r, s) = int(diagonal.argmax()), np.unravel_index(size.argmax(), size.shape)
        if diagonal[p] == 0 and size[r, s] <= 0:
            break
        if diagonal[p] >= _PIVOT * size[r, s]:
            pivot = [p]
            above += int(rest[p, p] > 0)
        else:
            # Such a block of two has one eigenvalue on each side of zero.
            pivot = [int(r), int(s)]
            above += 1
        others = np.delete(np.arange(len(rest)), pivot)
        border = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - border @ np.linalg.solve(rest[np.ix_(pivot, pivot)], border.T)
    return above


def _iterated(matrix: np.ndarray, shift: float, found: np.ndarray, noise: float, rng: np.random.Generator) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its vector, which is at right angles to those found before."""
    vector, value = rng.normal(size=len(matrix)), shift
    for step in range(50):
        vector -= found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        if step > 2:
            value = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - value * vector) <= noise:
                break
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (value + noise) * np.eye(len(matrix)), vector)
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest positive eigenvalues in falling order, and their unit vectors as rows.

    ``matrix`` must be symmetric without negative eigenvalues.  Fewer come back
    where fewer are above zero.  Of equal eigenvalues, any vectors at right angles serve.
    """
    top = float(np.abs(matrix).sum(1).max(initial=0))
    noise, rng = top * _NOISE, np.random.default_rng(1)
    values, vectors = np.zeros(0), np.zeros((0, len(matrix)))
    for rank in range(1, k + 1):
        low, high = noise * len(matrix), values[-1] + noise if len(values) else top + noise
        if top == 0 or count_above(matrix, low) < rank:
            break
        while True:
            # The range has the eigenvalue that is sought, and no other unless they are equal.
            while high - low > 2 * noise and count_above(matrix, low) - count_above(matrix, high) != 1:
                middle = (low + high) / 2
                low, high = (middle, high) if count_above(matrix, middle) >= rank else (low, middle)
            value, vector = _iterated(matrix, (low + high) / 2, vectors, noise, rng)
            if low - noise <= value <= high + noise and count_above(matrix, value + 2 * noise) < rank <= count_above(matrix, value - 2 * noise):
                break
            if high - low <= 2 * noise:
                raise ArithmeticError(f"eigenvalue {rank} can't be told from its neighbours")
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(matrix, middle) >= rank else (low, middle)
        values, vectors = np.append(values, value), np.vstack((vectors, vector))
    return values, vectors
