"""A character tagger in numpy: bidirectional LSTM with CRF transitions.

Gates and cells use x / (1 + |x|) where others take the logistic function and
the hyperbolic tangent: the shape is the same and it is several times faster,
which lets whole texts be tagged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CELLS = 8
SYMBOLS = 129  # ASCII, and one for every other character


def _bend(x: np.ndarray) -> np.ndarray:
    """From -1 to 1."""
    return x / (1 + np.abs(x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """Tags each character of windows of equal length, given as arrays (window, place) of symbols."""

    def __init__(self, tags: int, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        self.weights = {"cross": np.zeros((tags, tags)), "bias": np.zeros(tags)}
        for way in ("ahead", "back"):
            self.weights[f"{way}_in"] = rng.normal(0, 0.3, (SYMBOLS, 4 * CELLS))
            self.weights[f"{way}_cell"] = rng.normal(0, 0.15, (CELLS, 4 * CELLS))
            self.weights[f"{way}_out"] = rng.normal(0, 0.3, (CELLS, tags))

    def _states(self, way: str, x: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """For each place: gates, cell before, cell after, output before and output after."""
        w_in, w_cell = self.weights[f"{way}_in"], self.weights[f"{way}_cell"]
        out = cell = np.zeros((len(x), CELLS))
        states = []
        for symbols in x.T:
            gates = w_in[symbols] + out @ w_cell
            gates = _bend(gates)
            gates[:, : 3 * CELLS] = (1 + gates[:, : 3 * CELLS]) / 2
            keep, new, show, value = np.split(gates, 4, 1)
            after = keep * cell + new * value
            states.append((gates, cell, after, out, show * _bend(after)))
            cell, out = after, states[-1][-1]
        return states

    def scores(self, x: np.ndarray) -> tuple[np.ndarray, dict]:
        """The score of each tag at each place (place, window, tag)."""
        states = {"ahead": self._states("ahead", x), "back": self._states("back", x[:, ::-1])}
        ahead = np.stack([s[-1] for s in states["ahead"]])
        back = np.stack([s[-1] for s in states["back"]])[::-1]
        return ahead @ self.weights["ahead_out"] + back @ self.weights["back_out"] + self.weights["bias"], states

    def _outputs(self, way: str, x: np.ndarray) -> Iterator[np.ndarray]:
        """What one direction adds to each tag's score (tag, window), place by place in its own order."""
        w_in, w_cell, w_out = (self.weights[f"{way}_{part}"].T.astype(np.float32) for part in ("in", "cell", "out"))
        w_in = np.ascontiguousarray(w_in.T)
        out = cell = np.zeros((CELLS, len(x)), np.float32)
        for symbols in x.T:
            gates = w_cell @ out
            gates += np.take(w_in, symbols, axis=0, mode="clip").T
            size = np.abs(gates)
            size += 1
            gates /= size
            opened = gates[: 3 * CELLS]
            opened += 1
            opened *= 0.5
            keep, new, show, value = np.split(gates, 4)
            cell = keep * cell + new * value
            out = show * _bend(cell)
            yield w_out @ out

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The likeliest sequence of tags for each window."""
        scores = np.stack([*self._outputs("ahead", x)])
        for place, more in zip(reversed(range(len(scores))), self._outputs("back", x[:, ::-1])):
            scores[place] += more
        scores += self.weights["bias"].astype(np.float32)[:, None]
        tags = np.zeros(x.shape, np.uint8)
        open_ = np.flatnonzero(self._may_have_tags(scores))
        tags[open_] = self._best_paths(scores[:, :, open_].transpose(0, 2, 1))
        return tags

    def _may_have_tags(self, scores: np.ndarray) -> np.ndarray:
        """Windows whose likeliest sequence may have a tag besides 0; the others surely have none.

        All other tags are taken as one that has the best score and the best
        transition of any of them, so its lead over tag 0 is never too small.
        """
        cross = self.weights["cross"] - self.weights["cross"][0, 0]
        enter, stay, leave = cross[0, 1:].max(), cross[1:, 1:].max(), cross[1:, 0].max()
        leads = scores[:, 1:].max(1) - scores[:, 0]
        lead = leads[0]
        found = lead + leave >= 0
        for now in leads[1:]:
            lead = np.maximum(lead + stay, enter) + now
            found |= lead + leave >= 0
        return found | (lead >= 0)

    def _best_paths(self, scores: np.ndarray) -> np.ndarray:
        """Viterbi's algorithm over scores (place, window, tag)."""
        best, choices = scores[0], []
        for now in scores[1:]:
            steps = best[:, :, None] + self.weights["cross"]
            choices.append(steps.argmax(1))
            best = steps.max(1) + now
        tags, rows = [best.argmax(1)], np.arange(scores.shape[1])
        for choice in reversed(choices):
            tags.append(choice[rows, tags[-1]])
        return np.stack(tags[::-1], 1)

    def slopes(self, x: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log-likelihood of ``tags``."""
        scores, states = self.scores(x)
        cross, n, length = self.weights["cross"], len(x), x.shape[1]
        ahead, back = [scores[0]], [np.zeros_like(scores[0])]
        for now in scores[1:]:
            ahead.append(_log_sum(ahead[-1][:, :, None] + cross, 1) + now)
        for now in scores[:0:-1]:
            back.append(_log_sum((back[-1] + now)[:, None, :] + cross, 2))
        back.reverse()
        total = _log_sum(ahead[-1], 1)[:, None]
        error = np.exp(np.stack(ahead) + np.stack(back) - total)
        g = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for t in range(length - 1):
            g["cross"] += np.exp(ahead[t][:, :, None] + cross + (scores[t + 1] + back[t + 1])[:, None, :] - total[:, :, None]).sum(0) / n
            np.add.at(g["cross"], (tags[:, t], tags[:, t + 1]), -1 / n)
        error[np.arange(length)[:, None], np.arange(n), tags.T] -= 1
        error /= n
        g["bias"] = error.sum((0, 1))
        for way, order, symbols in (("ahead", error, x), ("back", error[::-1], x[:, ::-1])):
            w_cell, w_out = self.weights[f"{way}_cell"], self.weights[f"{way}_out"]
            d_out = d_cell = np.zeros((n, CELLS))
            by_place = []
            for t in reversed(range(length)):
                gates, before, after, out_before, out = states[way][t]
                keep, new, show, value = np.split(gates, 4, 1)
                g[f"{way}_out"] += out.T @ order[t]
                d_out = d_out + order[t] @ w_out.T
                bent = _bend(after)
                d_cell = d_cell + d_out * show * (1 - np.abs(bent)) ** 2
                d = np.concatenate((d_cell * before, d_cell * value, d_out * bent, d_cell * new), 1)
                # The slope of x / (1 + |x|) is (1 - |y|)**2 at its value y; a gate is (1 + y) / 2.
                d[:, : 3 * CELLS] *= (1 - np.abs(2 * gates[:, : 3 * CELLS] - 1)) ** 2 / 2
                d[:, 3 * CELLS :] *= (1 - np.abs(value)) ** 2
                by_place.append(d)
                g[f"{way}_cell"] += out_before.T @ d
                d_out, d_cell = d @ w_cell.T, d_cell * keep
            g[f"{way}_in"] = (symbols.T[::-1].ravel() == np.arange(SYMBOLS)[:, None]).astype(float) @ np.concatenate(by_place)
        return g

    def train(self, x: np.ndarray, tags: np.ndarray, steps: int = 500, batch: int = 64, rate: float = 0.02) -> None:
        """Adam over random batches."""
        rng = np.random.default_rng(5)
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1 if len(x) else 1):
            at = rng.choice(len(x), min(batch, len(x)), replace=False)
            for k, slope in self.slopes(x[at], tags[at]).items():
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope**2
                self.weights[k] = self.weights[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
