"""A bidirectional LSTM over characters with a CRF on top, in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """Tags every character of equally long windows; ``symbols`` character codes, ``tags`` tags."""

    def __init__(self, symbols: int, tags: int, hidden: int = 16, seed: int = 7):
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.standard_normal(shape) * (0.5 / np.sqrt(shape[0]))).astype(np.float32)
        self.hidden = hidden
        self.weights = {"out": draw(2 * hidden, tags), "bias": np.zeros(tags, np.float32), "moves": np.zeros((tags, tags), np.float32)}
        for way in ("ahead", "back"):
            # The input weights of a one-hot character are its row of a table.
            self.weights |= {f"{way}_in": draw(symbols, 4 * hidden) * np.float32(np.sqrt(symbols)), f"{way}_own": draw(hidden, 4 * hidden)}

    def _run(self, way: str, codes: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """Hidden states by step; ``codes`` is steps x windows."""
        into, own, n = self.weights[f"{way}_in"], self.weights[f"{way}_own"], self.hidden
        h = c = np.zeros((codes.shape[1], n), np.float32)
        states, steps = np.zeros((*codes.shape, n), np.float32), []
        for t in range(len(codes)) if way == "ahead" else range(len(codes) - 1, -1, -1):
            gates = into[codes[t]] + h @ own
            gates[:, : 3 * n] = _sigmoid(gates[:, : 3 * n])
            gates[:, 3 * n :] = np.tanh(gates[:, 3 * n :])
            before, old = h, c
            c = gates[:, n : 2 * n] * c + gates[:, :n] * gates[:, 3 * n :]
            bent = np.tanh(c)
            h = gates[:, 2 * n : 3 * n] * bent
            states[t] = h
            if keep:
                steps.append((t, gates, before, old, bent))
        return states, steps

    def _scores(self, codes: np.ndarray, keep: bool = False):
        ahead, back = self._run("ahead", codes, keep), self._run("back", codes, keep)
        states = np.concatenate([ahead[0], back[0]], axis=2)
        return states @ self.weights["out"] + self.weights["bias"], states, ahead[1], back[1]

    def _gradients(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the negative log-likelihood of the right tags, by weight."""
        scores, states, ahead, back = self._scores(codes, keep=True)
        moves, (steps, windows, k) = self.weights["moves"], scores.shape
        alpha, beta = np.zeros_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, steps):
            alpha[t] = scores[t] + _log_sum(alpha[t - 1][:, :, None] + moves, 1)
        for t in range(steps - 2, -1, -1):
            beta[t] = _log_sum(moves + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        total = _log_sum(alpha[-1], 1)
        right = np.eye(k, dtype=np.float32)[tags]
        d_scores = (np.exp(alpha + beta - total[:, None]) - right) / windows
        pair = alpha[:-1, :, :, None] + moves + (scores[1:] + beta[1:])[:, :, None, :] - total[:, None, None]
        d_moves = np.exp(pair).sum((0, 1)) - np.einsum("twi,twj->ij", right[:-1], right[1:])
        d_states = d_scores @ self.weights["out"].T
        grads = {"out": np.einsum("twh,twk->hk", states, d_scores), "bias": d_scores.sum((0, 1)), "moves": d_moves / windows}
        n = self.hidden
        for way, kept, part in (("ahead", ahead, d_states[:, :, :n]), ("back", back, d_states[:, :, n:])):
            own = self.weights[f"{way}_own"]
            d_in, d_own = np.zeros_like(self.weights[f"{way}_in"]), np.zeros_like(own)
            dh = dc = np.zeros((windows, n), np.float32)
            for t, gates, before, old, bent in reversed(kept):
                i, f, o, g = (gates[:, j * n : (j + 1) * n] for j in range(4))
                dh = dh + part[t]
                dc = dc + dh * o * (1 - bent * bent)
                d = np.concatenate([dc * g * i * (1 - i), dc * old * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - g * g)], axis=1)
                np.add.at(d_in, codes[t], d)
                d_own += before.T @ d
                dh, dc = d @ own.T, dc * f
            grads |= {f"{way}_in": d_in, f"{way}_own": d_own}
        return grads

    def train(self, codes: np.ndarray, tags: np.ndarray, rounds: int, batch: int = 128, rate: float = 0.02, seed: int = 7) -> None:
        """Adam over shuffled batches; ``codes`` and ``tags`` are windows x steps."""
        random, count = np.random.default_rng(seed), 0
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(rounds):
            order = random.permutation(len(codes))
            for a in range(0, len(order), batch):
                count += 1
                rows = order[a : a + batch]
                for k, g in self._gradients(codes[rows].T, tags[rows].T).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    step = rate * (first[k] / (1 - 0.9**count)) / (np.sqrt(second[k] / (1 - 0.99**count)) + 1e-6)
                    self.weights[k] = (self.weights[k] - step).astype(np.float32)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest tags of windows x steps."""
        scores = self._scores(codes.T)[0]
        moves, back = self.weights["moves"], np.zeros(scores.shape, np.int8)
        best = scores[0]
        for t in range(1, len(scores)):
            ways = best[:, :, None] + moves
            back[t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[t]
        tags = np.zeros(codes.shape, np.int8)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            tags[:, t - 1] = back[t][np.arange(len(codes)), tags[:, t]]
        return tags
