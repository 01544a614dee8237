"""A character tagger in numpy: a bidirectional LSTM under a CRF.

Texts are tagged in windows of equal length, many at a time.  Characters
beyond ASCII are told apart only as letters and others.
"""

from __future__ import annotations

import numpy as np

SYMBOLS, LETTER, OTHER = 131, 128, 129
PAD = 130


def encode(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    for i in np.flatnonzero(points >= 128):
        points[i] = LETTER if text[i].isalpha() else OTHER
    return points


def _sigmoid(x):
    return 1 / (1 + np.exp(-x))


def _log_sum(x, axis):
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """``tags`` labels, of which 0 means none."""

    def __init__(self, tags: int, embedding: int = 10, hidden: int = 16, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.hidden = hidden
        self.p = {
            "embed": draw.normal(0, 0.3, (SYMBOLS, embedding)),
            "out": draw.normal(0, 0.2, (2 * hidden, tags)), "bias": np.zeros(tags),
            "moves": np.zeros((tags, tags)),
        }
        for way in ("ahead", "back"):
            self.p[way] = draw.normal(0, 0.25, (embedding + hidden + 1, 4 * hidden))

    def _run(self, x, weights):
        """Hidden states of one direction over ``x`` (window, step, embedding),
        and what going back through them needs."""
        n, steps, _ = x.shape
        h, c, states, kept = np.zeros((n, self.hidden)), np.zeros((n, self.hidden)), [], []
        for t in range(steps):
            seen = np.concatenate([x[:, t], h, np.ones((n, 1))], axis=1)
            gates = seen @ weights
            i, f, o = np.split(_sigmoid(gates[:, :3 * self.hidden]), 3, axis=1)
            g = np.tanh(gates[:, 3 * self.hidden:])
            before, c = c, f * c + i * g
            h = o * np.tanh(c)
            states.append(h)
            kept.append((seen, i, f, o, g, before, c))
        return np.stack(states, axis=1), kept

    def _run_back(self, kept, weights, wanted):
        """Gradients of the weights and inputs, given those of the states."""
        by_weight, by_input = np.zeros_like(weights), []
        width = weights.shape[0] - self.hidden - 1
        dh = dc = 0.0
        for t in range(len(kept) - 1, -1, -1):
            seen, i, f, o, g, before, c = kept[t]
            dh = dh + wanted[:, t]
            squashed = np.tanh(c)
            dc = dc + dh * o * (1 - squashed**2)
            gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f),
                                    dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1)
            by_weight += seen.T @ gates
            back = gates @ weights.T
            by_input.append(back[:, :width])
            dh, dc = back[:, width:-1], dc * f
        return by_weight, np.stack(by_input[::-1], axis=1)

    def emissions(self, windows: np.ndarray):
        """Score of each tag at each step of ``windows``."""
        x = self.p["embed"][windows]
        ahead, kept_ahead = self._run(x, self.p["ahead"])
        back, kept_back = self._run(x[:, ::-1], self.p["back"])
        states = np.concatenate([ahead, back[:, ::-1]], axis=2)
        return states @ self.p["out"] + self.p["bias"], (states, kept_ahead, kept_back)

    def gradients(self, windows: np.ndarray, gold: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log-likelihood of the ``gold`` tag sequences."""
        scores, (states, kept_ahead, kept_back) = self.emissions(windows)
        n, steps, tags = scores.shape
        moves = self.p["moves"]
        ahead, after = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, steps):
            ahead[:, t] = scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + moves, 1)
        for t in range(steps - 2, -1, -1):
            after[:, t] = _log_sum(moves + (scores[:, t + 1] + after[:, t + 1])[:, None], 2)
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        one_hot = np.eye(tags)[gold]
        by_score = (np.exp(ahead + after - total) - one_hot) / n
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores + after)[:, 1:, None] - total[..., None])
        by_move = (pairs.sum(axis=(0, 1)) - np.einsum("nti,ntj->ij", one_hot[:, :-1], one_hot[:, 1:])) / n
        by_state = by_score @ self.p["out"].T
        h = self.hidden
        by_ahead, x_ahead = self._run_back(kept_ahead, self.p["ahead"], by_state[:, :, :h])
        by_back, x_back = self._run_back(kept_back, self.p["back"], by_state[:, ::-1, h:])
        by_embed = np.zeros_like(self.p["embed"])
        np.add.at(by_embed, windows, x_ahead + x_back[:, ::-1])
        return {"embed": by_embed, "out": np.einsum("nth,ntk->hk", states, by_score),
                "bias": by_score.sum(axis=(0, 1)), "moves": by_move, "ahead": by_ahead, "back": by_back}

    def fit(self, windows: np.ndarray, gold: np.ndarray, epochs: int = 10, batch: int = 64,
            rate: float = 0.02, seed: int = 0) -> Tagger:
        """Train with Adam."""
        draw = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        step = 0
        for _ in range(epochs):
            for rows in np.array_split(draw.permutation(len(windows)), max(1, len(windows) // batch)):
                step += 1
                for k, g in self.gradients(windows[rows], gold[rows]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g**2 - square[k])
                    self.p[k] -= rate * mean[k] / (1 - 0.9**step) / (
                        np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
        return self

    def decode(self, scores: np.ndarray) -> list[int]:
        """The best tag sequence for the emissions of one stretch of text."""
        best, came = scores[0], []
        for row in scores[1:]:
            ways = best[:, None] + self.p["moves"]
            came.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + row
        tags = [int(best.argmax())]
        for step in reversed(came):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]
