"""A character-level bidirectional LSTM with CRF transitions, trained and run in numpy."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np

CHARS = 130  # ASCII, one class for all other characters, and one for the padding behind a text
OTHER, PADDING = 128, 129


def char_ids(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), "<u4"), OTHER).astype(np.int64)


class Tagger(NamedTuple):
    """Weights: per direction for characters and for the state; for tags; between neighbouring tags."""

    ahead_in: np.ndarray
    ahead_state: np.ndarray
    back_in: np.ndarray
    back_state: np.ndarray
    out: np.ndarray
    bias: np.ndarray
    moves: np.ndarray

    def tags(self, windows: np.ndarray) -> np.ndarray:
        """Best tag sequence of each window of character ids, [window, position], each window by itself."""
        return self.best_path(self.scores(windows), np.ones(len(windows), bool))

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Tag scores [window, position, tag]."""
        return self._scores(windows)[0].swapaxes(0, 1)

    def best_path(self, blocks: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Best tags (Viterbi) of whole sequences whose scores [block, position, tag] are cut into equal blocks.

        ``starts`` marks the first block of each sequence; tag 0 stands before it. All blocks are
        worked on at once: first the best way through each from every tag to every tag, then the
        tags at the borders along each sequence, then the tags within the blocks.
        """
        n, length, kinds = blocks.shape
        moves = self.moves[..., None]
        scores = np.ascontiguousarray(blocks.transpose(1, 2, 0))  # blocks last, so that each step runs along them
        through = moves + scores[0]
        for now in scores[1:]:
            through = reduce(np.maximum, (through[:, k, None] + moves[k] for k in range(kinds))) + now
        through = through.transpose(2, 0, 1)
        best, before = np.zeros(kinds), np.zeros((n, kinds), np.int64)
        ends, last = np.append(starts[1:], True), np.zeros(n, np.int64)
        for b in range(n):
            ways = through[b, :1] if starts[b] else best[:, None] + through[b]
            before[b], best = ways.argmax(0), ways.max(0).astype(float)
            last[b], best = best.argmax(), best - best.max()
        for b in range(n - 2, -1, -1):
            if not ends[b]:
                last[b] = before[b + 1, last[b + 1]]
        best, ways_in = self.moves[before[np.arange(n), last]].T + scores[0], []
        for now in scores[1:]:
            ways_in.append(best)
            best = reduce(np.maximum, (best[k] + moves[k] for k in range(kinds))) + now
        path = [last]
        for best in reversed(ways_in):
            path.append((best + self.moves[:, path[-1]]).argmax(0))
        return np.stack(path[::-1], 1)

    def _scores(self, windows: np.ndarray) -> tuple[np.ndarray, list]:
        """Tag scores [position, window, tag], and what the gradients need."""
        ahead = _run(self.ahead_in, self.ahead_state, windows)
        back = _run(self.back_in, self.back_state, windows[:, ::-1])
        states = np.concatenate([ahead[0], back[0][::-1]], 2)
        return states @ self.out + self.bias, [ahead, back, states]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _run(w: np.ndarray, u: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, ...]:
    """States, gates and cells of an LSTM over each window; gates are input, forget, output and new value."""
    n, length, size = len(windows), windows.shape[1], u.shape[0]
    states, cells = np.zeros((length, n, size), np.float32), np.zeros((length + 1, n, size), np.float32)
    gates = np.empty((length, n, 4 * size), np.float32)
    h = np.zeros((n, size), np.float32)
    for t in range(length):
        z = w[windows[:, t]] + h @ u
        gates[t, :, : 3 * size] = _logistic(z[:, : 3 * size])
        gates[t, :, 3 * size:] = np.tanh(z[:, 3 * size:])
        i, f, o, g = gates[t].reshape(-1, 4, len(u)).swapaxes(0, 1)
        cells[t + 1] = f * cells[t] + i * g
        h = states[t] = o * np.tanh(cells[t + 1])
    return states, gates, cells


def _run_gradient(w: np.ndarray, u: np.ndarray, windows: np.ndarray, run: tuple, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    states, gates, cells = run
    dz = np.empty_like(gates)
    dh, dc = np.zeros_like(states[0]), np.zeros_like(states[0])
    for t in range(len(states) - 1, -1, -1):
        i, f, o, g = gates[t].reshape(-1, 4, len(u)).swapaxes(0, 1)
        dh, shape = dh + slope[t], np.tanh(cells[t + 1])
        dc = dc + dh * o * (1 - shape * shape)
        dz[t] = np.concatenate([dc * g * i * (1 - i), dc * cells[t] * f * (1 - f), dh * shape * o * (1 - o), dc * i * (1 - g * g)], 1)
        dh, dc = dz[t] @ u.T, dc * f
    flat = lambda x: x.reshape(-1, x.shape[-1])
    order = np.argsort(windows.T, axis=None, kind="stable")
    seen, first = np.unique(windows.T.ravel()[order], return_index=True)
    dw = np.zeros_like(w)
    dw[seen] = np.add.reduceat(flat(dz)[order], first)
    return dw, flat(states[:-1]).T @ flat(dz[1:])


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def _crf_gradient(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the mean negative log likelihood by tag scores and by moves."""
    length, n, kinds = scores.shape
    ahead, back = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, length):
        ahead[t] = _log_sum(ahead[t - 1][:, :, None] + moves, 1) + scores[t]
    for t in range(length - 2, -1, -1):
        back[t] = _log_sum(moves + (scores[t + 1] + back[t + 1])[:, None, :], 2)
    whole = _log_sum(ahead[-1], 1)
    by_score = np.exp(ahead + back - whole[:, None])
    pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + back[1:])[:, :, None, :] - whole[:, None, None]).sum((0, 1))
    by_score -= np.eye(kinds, dtype=np.float32)[tags.T]
    np.subtract.at(pairs, (tags[:, :-1], tags[:, 1:]), 1)
    return by_score / n, pairs / n


def train(windows: np.ndarray, tags: np.ndarray, kinds: int, size: int = 16, rounds: int = 300, batch: int = 64,
          rate: float = 0.02, seed: int = 42) -> Tagger:
    """Fits a tagger to windows of character ids and their tags, both [window, position], with Adam."""
    random = np.random.default_rng(seed)
    normal = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0] if shape[0] != CHARS else 8)).astype(np.float32)
    weights = [normal(CHARS, 4 * size), normal(size, 4 * size), normal(CHARS, 4 * size), normal(size, 4 * size),
               normal(2 * size, kinds), np.zeros(kinds, np.float32), np.zeros((kinds, kinds), np.float32)]
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for k in range(1, rounds + 1):
        pick = random.integers(0, len(windows), batch)
        x, model = windows[pick], Tagger(*weights)
        scores, (ahead, back, states) = model._scores(x)
        by_score, moves = _crf_gradient(scores, model.moves, tags[pick])
        by_state = by_score @ model.out.T
        slopes = [*_run_gradient(model.ahead_in, model.ahead_state, x, ahead, by_state[:, :, :size]),
                  *_run_gradient(model.back_in, model.back_state, x[:, ::-1], back, by_state[::-1, :, size:]),
                  np.einsum("tnh,tnk->hk", states, by_score, optimize=True), by_score.sum((0, 1)), moves]
        pace = rate * min(1, 2 * (1 - k / (rounds + 1)))
        for j, slope in enumerate(slopes):
            slope = np.clip(slope, -1, 1)
            mean[j] = 0.9 * mean[j] + 0.1 * slope
            spread[j] = 0.99 * spread[j] + 0.01 * slope * slope
            weights[j] = (weights[j] - pace * (mean[j] / (1 - 0.9**k)) / (np.sqrt(spread[j] / (1 - 0.99**k)) + 1e-6)).astype(np.float32)
    return Tagger(*weights)
