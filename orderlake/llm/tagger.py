"""A character-level bidirectional LSTM with a CRF on top, in numpy.

It reads fixed windows of characters and tags each one. The two LSTMs score
the tags of every character, and the CRF adds how well tags follow each other.
All windows of a batch are computed together.
"""

from __future__ import annotations

import numpy as np

WINDOW = 48
HIDDEN = 16
#: Character classes: one for each printable ASCII character, one for other letters, one for the rest, 0 for padding.
CLASSES = 98


def classes_of(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where((codes >= 32) & (codes < 127), codes - 31, np.where(codes >= 192, 96, 97)).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Weights and the computations on them. ``tags`` is the number of tags; tag 0 is for everything else."""

    def __init__(self, tags: int, seed: int = 0):
        rng, h = np.random.default_rng(seed), HIDDEN
        normal = lambda *shape: rng.normal(0, 0.15, shape).astype(np.float32)
        self.tags = tags
        self.weights = {"out": normal(2 * h, tags), "bias": np.zeros(tags, np.float32), "follow": normal(tags, tags)}
        for side in ("ahead", "back"):
            gate_bias = np.zeros(4 * h, np.float32)
            gate_bias[h : 2 * h] = 1  # remember at first
            self.weights |= {f"{side}_in": normal(CLASSES, 4 * h), f"{side}_own": normal(h, 4 * h), f"{side}_bias": gate_bias}

    def _lstm(self, side: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states (time, window, HIDDEN), and what the way back needs."""
        w, h = self.weights, HIDDEN
        state = cell = np.zeros((x.shape[1], h), np.float32)
        states, kept = np.empty((*x.shape, h), np.float32), []
        for t in range(len(x)):
            gates = w[f"{side}_in"][x[t]] + state @ w[f"{side}_own"] + w[f"{side}_bias"]
            i, f, o, g = _sigmoid(gates[:, :h]), _sigmoid(gates[:, h : 2 * h]), _sigmoid(gates[:, 2 * h : 3 * h]), np.tanh(gates[:, 3 * h :])
            before, old = state, cell
            cell = f * cell + i * g
            state = o * np.tanh(cell)
            states[t] = state
            kept.append((i, f, o, g, old, cell, before))
        return states, kept

    def _lstm_back(self, side: str, x: np.ndarray, kept: list, slope: np.ndarray, slopes: dict[str, np.ndarray]) -> None:
        w = self.weights
        to_state = to_cell = np.zeros_like(slope[0])
        gates = np.empty((*x.shape, 4 * HIDDEN), np.float32)
        for t in range(len(x) - 1, -1, -1):
            i, f, o, g, old, cell, before = kept[t]
            d, tanh = slope[t] + to_state, np.tanh(cell)
            c = to_cell + d * o * (1 - tanh * tanh)
            gates[t] = np.hstack([c * g * i * (1 - i), c * old * f * (1 - f), d * tanh * o * (1 - o), c * i * (1 - g * g)])
            to_cell, to_state = c * f, gates[t] @ w[f"{side}_own"].T
        flat = gates.reshape(-1, 4 * HIDDEN)
        one_hot = np.zeros((x.size, CLASSES), np.float32)
        one_hot[np.arange(x.size), x.ravel()] = 1
        slopes[f"{side}_in"] = one_hot.T @ flat
        slopes[f"{side}_own"] = np.concatenate([k[6] for k in kept]).T @ flat
        slopes[f"{side}_bias"] = flat.sum(axis=0)

    def scores(self, x: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Tag scores (time, window, tags) of character classes (time, window)."""
        ahead, kept_ahead = self._lstm("ahead", x)
        back, kept_back = self._lstm("back", x[::-1])
        both = np.concatenate([ahead, back[::-1]], axis=2)
        return both @ self.weights["out"] + self.weights["bias"], (both, kept_ahead, kept_back)

    def loss_slopes(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of the tags y (time, window), and its slope for each weight."""
        scores, (both, kept_ahead, kept_back) = self.scores(x)
        follow, (times, n) = self.weights["follow"], x.shape
        ahead, after = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, times):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + follow, 1)
        for t in range(times - 2, -1, -1):
            after[t] = _log_sum(follow + (scores[t + 1] + after[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        to_scores = np.exp(ahead + after - total[:, None])
        pairs = np.exp(
            ahead[:-1, :, :, None] + follow + (scores[1:] + after[1:])[:, :, None, :] - total[:, None, None]
        ).sum(axis=(0, 1))
        steps = np.arange(times)[:, None], np.arange(n)
        right = scores[*steps, y].sum() + follow[y[:-1], y[1:]].sum()
        to_scores[*steps, y] -= 1
        np.subtract.at(pairs, (y[:-1], y[1:]), 1)
        to_scores /= n
        slopes = {
            "out": both.reshape(-1, 2 * HIDDEN).T @ to_scores.reshape(-1, self.tags), "bias": to_scores.sum(axis=(0, 1)), "follow": pairs / n,
        }
        to_both = to_scores @ self.weights["out"].T
        self._lstm_back("ahead", x, kept_ahead, to_both[:, :, :HIDDEN], slopes)
        self._lstm_back("back", x[::-1], kept_back, to_both[::-1, :, HIDDEN:], slopes)
        return float((total.sum() - right) / n), slopes

    def train(self, x: np.ndarray, y: np.ndarray, steps: int, batch: int = 64, rate: float = 0.02, seed: int = 0) -> None:
        """Adam steps on windows (window, time) with their tags."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            some = rng.integers(0, len(x), batch)
            _, slopes = self.loss_slopes(x[some].T, y[some].T)
            size = np.sqrt(sum(float((s * s).sum()) for s in slopes.values()))
            now = rate * min(1.0, 3 * (1 - step / (steps + 1)))
            for k, slope in slopes.items():
                slope = slope * min(1.0, 5 / (size + 1e-9))
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.99 * square[k] + 0.01 * slope * slope
                self.weights[k] -= (now * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best tags (window, time) for windows of character classes (window, time)."""
        scores, _ = self.scores(x.T)
        follow, best = self.weights["follow"], scores[0]
        came = np.empty(scores.shape, np.int8)
        for t in range(1, len(scores)):
            paths = best[:, :, None] + follow
            came[t] = paths.argmax(axis=1)
            best = scores[t] + paths.max(axis=1)
        tags = np.empty(x.shape, np.int8)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            tags[:, t - 1] = came[t][np.arange(len(x)), tags[:, t]]
        return tags
