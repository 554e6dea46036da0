"""A character tagger: a bidirectional LSTM under a linear-chain CRF, in numpy.

All arrays run (time, window, feature). Windows have one length; tag 0 means outside.
"""

from __future__ import annotations

import numpy as np

CHARACTERS = 130


def character_classes(text: str) -> np.ndarray:
    """ASCII characters as they are, all others as one class; class 0 pads."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return np.minimum(points, 128).astype(np.int16) + 1


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _total(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    def __init__(self, tags: int, embedding: int = 12, hidden: int = 20, seed: int = 5):
        draw = np.random.default_rng(seed)

        def matrix(*shape: int) -> np.ndarray:
            return (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.hidden = hidden
        self.p = {"embed": matrix(CHARACTERS, embedding), "out": matrix(2 * hidden, tags), "bias": np.zeros(tags, np.float32), "next": np.zeros((tags, tags), np.float32)}
        for side in "fb":
            self.p |= {f"x{side}": matrix(embedding, 4 * hidden), f"h{side}": matrix(hidden, 4 * hidden), f"b{side}": np.zeros(4 * hidden, np.float32)}
            self.p[f"b{side}"][hidden : 2 * hidden] = 1

    def _run(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        p, n = self.p, self.hidden
        gates, steps = x @ p[f"x{side}"] + p[f"b{side}"], []
        h = c = np.zeros((x.shape[1], n), np.float32)
        out = np.empty((*x.shape[:2], n), np.float32)
        for t in range(len(x)):
            a = gates[t] + h @ p[f"h{side}"]
            s, g = _sigmoid(a[:, : 3 * n]), np.tanh(a[:, 3 * n :])
            before, last = c, h
            c = s[:, n : 2 * n] * c + s[:, :n] * g
            squashed = np.tanh(c)
            out[t] = h = s[:, 2 * n :] * squashed
            steps.append((s, g, before, squashed, last))
        return out, steps

    def _back(self, x: np.ndarray, side: str, steps: list, grad: np.ndarray, grads: dict) -> np.ndarray:
        n, w = self.hidden, self.p[f"h{side}"]
        through = np.empty((*x.shape[:2], 4 * n), np.float32)
        dh = dc = np.zeros((x.shape[1], n), np.float32)
        recurrent = np.zeros_like(w)
        for t in reversed(range(len(x))):
            s, g, before, squashed, last = steps[t]
            dh = dh + grad[t]
            dc = dc + dh * s[:, 2 * n :] * (1 - squashed**2)
            ds = np.concatenate([dc * g, dc * before, dh * squashed], axis=1) * s * (1 - s)
            through[t] = np.concatenate([ds, dc * s[:, :n] * (1 - g**2)], axis=1)
            recurrent += last.T @ through[t]
            dh, dc = through[t] @ w.T, dc * s[:, n : 2 * n]
        grads[f"h{side}"], grads[f"b{side}"] = recurrent, through.sum(axis=(0, 1))
        grads[f"x{side}"] = np.tensordot(x, through, ([0, 1], [0, 1]))
        return through @ self.p[f"x{side}"].T

    def emissions(self, windows: np.ndarray) -> np.ndarray:
        """Tag scores (time, window, tag) of windows of character classes (window, time)."""
        x = self.p["embed"][windows.T]
        return np.concatenate([self._run(x, "f")[0], self._run(x[::-1], "b")[0][::-1]], axis=2) @ self.p["out"] + self.p["bias"]

    def _sums(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-sums over all tag sequences up to each tag, after it, and over whole windows."""
        alpha, beta = scores.copy(), np.zeros_like(scores)
        for t in range(1, len(scores)):
            alpha[t] += _total(alpha[t - 1][:, :, None] + self.p["next"], 1)
        for t in reversed(range(len(scores) - 1)):
            beta[t] = _total(self.p["next"] + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        return alpha, beta, _total(alpha[-1], 1)

    def probabilities(self, windows: np.ndarray, tags: np.ndarray) -> np.ndarray:
        """How likely each of the tags is, over all tag sequences of its window (window, time)."""
        scores = self.emissions(windows).astype(np.float64)
        alpha, beta, total = self._sums(scores)
        near = np.exp(alpha + beta - total[:, None])
        return np.take_along_axis(near, tags.T[:, :, None].astype(np.int64), 2)[:, :, 0].T

    def gradients(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags, and its gradient by parameter."""
        p, grads, (count, length) = self.p, {}, windows.shape
        x = p["embed"][windows.T]
        ahead, fs = self._run(x, "f")
        behind, bs = self._run(x[::-1], "b")
        both = np.concatenate([ahead, behind[::-1]], axis=2)
        scores, gold = (both @ p["out"] + p["bias"]).astype(np.float64), tags.T
        alpha, beta, total = self._sums(scores)
        near = np.exp(alpha + beta - total[:, None])
        pairs = np.exp(alpha[:-1, :, :, None] + p["next"] + (scores[1:] + beta[1:])[:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
        at = np.arange(length)[:, None], np.arange(count)[None], gold
        loss = total.sum() - scores[at].sum() - p["next"][gold[:-1], gold[1:]].sum()
        near[at] -= 1
        np.subtract.at(pairs, (gold[:-1], gold[1:]), 1)
        de = (near / count).astype(np.float32)
        grads["next"], grads["bias"] = (pairs / count).astype(np.float32), de.sum(axis=(0, 1))
        grads["out"] = np.tensordot(both, de, ([0, 1], [0, 1]))
        dh = de @ p["out"].T
        dx = self._back(x, "f", fs, dh[:, :, : self.hidden], grads) + self._back(x[::-1], "b", bs, dh[::-1, :, self.hidden :], grads)[::-1]
        grads["embed"] = np.zeros_like(p["embed"])
        np.add.at(grads["embed"], windows.T, dx)
        return float(loss / count), grads

    def fit(self, windows: np.ndarray, tags: np.ndarray, steps: int = 200, batch: int = 96, rate: float = 0.02, seed: int = 11) -> float:
        """Adam over random batches; returns the mean loss of the last tenth of the steps."""
        draw, first, second, losses = np.random.default_rng(seed), {}, {}, []
        for step in range(1, steps + 1):
            at = draw.integers(0, len(windows), batch)
            loss, grads = self.gradients(windows[at], tags[at])
            losses.append(loss)
            size = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
            for k, g in grads.items():
                g = g * min(1.0, 5 / (size + 1e-9))
                first[k] = 0.9 * first.get(k, 0) + 0.1 * g
                second[k] = 0.99 * second.get(k, 0) + 0.01 * g * g
                self.p[k] = self.p[k] - (rate * (1 - step / (steps + 1)) * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return float(np.mean(losses[-max(1, steps // 10) :]))

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The likeliest tag sequence of each window (window, time)."""
        scores = self.emissions(windows)
        best, back = scores[0], []
        for t in range(1, len(scores)):
            step = best[:, :, None] + self.p["next"]
            back.append(step.argmax(axis=1))
            best = step.max(axis=1) + scores[t]
        out = np.empty(windows.shape, np.int8)
        out[:, -1] = at = best.argmax(axis=1)
        rows = np.arange(len(windows))
        for t in reversed(range(len(back))):
            out[:, t] = at = back[t][rows, at]
        return out
