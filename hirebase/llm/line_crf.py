"""A linear-chain conditional random field with two labels, good (1) and bad (0), over the lines of a document."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LineCrf:
    """Weights: ``emission`` scores a line's features for good against bad, ``transition[a][b]`` a step from a to b."""

    mean: np.ndarray
    scale: np.ndarray
    emission: np.ndarray
    bias: float
    transition: np.ndarray

    def potentials(self, features: np.ndarray) -> np.ndarray:
        """Log-odds of good for each line before its neighbours' labels count."""
        return ((features - self.mean) / self.scale) @ self.emission + self.bias

    def marginals(self, features: np.ndarray) -> list[float]:
        """Probability of good for each line of one document, by the forward-backward algorithm.

        With two labels a message is a single number, the log-odds of good.
        """
        own = np.clip(self.potentials(features), -30, 30).tolist()
        (bad_bad, bad_good), (good_bad, good_good) = np.exp(self.transition).tolist()
        forward, message = [], 0.0
        for potential in own:
            forward.append(message + potential)
            odds = math.exp(forward[-1])
            message = math.log((odds * good_good + bad_good) / (odds * good_bad + bad_bad))
        result, message = [0.0] * len(own), 0.0
        for i in range(len(own) - 1, -1, -1):
            result[i] = 1 / (1 + math.exp(-(forward[i] + message)))
            odds = math.exp(own[i] + message)
            message = math.log((good_good * odds + good_bad) / (bad_good * odds + bad_bad))
        return result


def _padded(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, documents))
    x = np.zeros((len(documents), longest, documents[0].shape[1]))
    real = np.zeros((len(documents), longest), bool)
    for i, lines in enumerate(documents):
        x[i, :len(lines)], real[i, :len(lines)] = lines, True
    return x, real


def _expected(potential: np.ndarray, real: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of good per line, and expected number of each kind of step, over padded documents."""
    n, length = potential.shape
    own = np.stack([np.zeros_like(potential), np.where(real, potential, 0)], -1)
    forward, backward = np.zeros((n, length, 2)), np.zeros((n, length, 2))
    forward[:, 0] = own[:, 0]
    for t in range(1, length):
        step = np.logaddexp.reduce(forward[:, t - 1, :, None] + transition, axis=1) + own[:, t]
        forward[:, t] = np.where(real[:, t, None], step, forward[:, t - 1])
    for t in range(length - 2, -1, -1):
        step = np.logaddexp.reduce(transition + (own[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
        backward[:, t] = np.where(real[:, t + 1, None], step, 0)
    total = np.logaddexp.reduce(forward[:, -1], axis=1)
    good = np.exp(forward[..., 1] + backward[..., 1] - total[:, None]) * real
    steps = np.exp(forward[:, :-1, :, None] + transition + (own + backward)[:, 1:, None, :] - total[:, None, None, None])
    return good, (steps * real[:, 1:, None, None]).sum((0, 1))


def fit(documents: list[np.ndarray], good: list[np.ndarray], rounds: int = 150, penalty: float = 1e-3) -> LineCrf:
    """Maximum-likelihood weights (Adam steps) for documents of line features and their lines' labels."""
    lines = np.concatenate(documents)
    mean, scale = lines.mean(0), lines.std(0) + 1e-6
    order = sorted(range(len(documents)), key=lambda i: len(documents[i]))
    batches = [order[i:i + 256] for i in range(0, len(order), 256)]  # of similar lengths, so padding is small
    data = []
    for batch in batches:
        x, real = _padded([(documents[i] - mean) / scale for i in batch])
        y, _ = _padded([good[i][:, None] for i in batch])
        y = y[..., 0]
        pairs = np.stack([1 - y, y], -1)
        steps = (pairs[:, :-1, :, None] * pairs[:, 1:, None, :] * real[:, 1:, None, None]).sum((0, 1))
        data.append((x, real, y, steps))
    size = lines.shape[1]
    w, first, second = np.zeros(size + 5), np.zeros(size + 5), np.zeros(size + 5)
    for step in range(1, rounds + 1):
        gradient = np.zeros_like(w)
        for x, real, y, steps in data:
            p, expected = _expected(x @ w[:size] + w[size], real, w[size + 1:].reshape(2, 2))
            error = (y - p) * real
            gradient[:size] += np.einsum("nt,ntf->f", error, x)
            gradient[size] += error.sum()
            gradient[size + 1:] += (steps - expected).ravel()
        gradient = gradient / len(lines) - penalty * w
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        w = w + 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return LineCrf(mean, scale, w[:size], float(w[size]), w[size + 1:].reshape(2, 2))
