"""A hidden Markov model over codes, in arrays: expected counts for Baum-Welch training and exact likelihoods."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 64  # codes in one training sequence
SCORED_WINDOW = 1024
ROWS = 512
PRIOR = 5.0  # weight of the codes' overall frequencies in every state


@dataclass(frozen=True)
class HiddenMarkov:
    """``start`` gives the first state of a later window (row 0) and of a text (row 1), ``emission`` is by code and state."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @property
    def states(self) -> int:
        return len(self.transition)


def untrained(frequencies: np.ndarray, states: int) -> HiddenMarkov:
    """States that last a while and prefer different codes by chance, so that training can tell them apart."""
    emission = frequencies[:, None] * np.exp(np.random.default_rng(0).normal(size=(len(frequencies), states)))
    return HiddenMarkov(np.full((2, states), 1 / states), np.full((states, states), 0.3 / states) + 0.7 * np.eye(states),
                        emission / emission.sum(0))


def windows(texts: list[np.ndarray], padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts' codes cut into rows of ``WINDOW``, the last ones filled up, and whether a row starts a text."""
    rows, first = [], []
    for codes in texts:
        full = np.full(-(-len(codes) // WINDOW) * WINDOW, padding, "u2")
        full[:len(codes)] = codes
        rows.append(full.reshape(-1, WINDOW))
        first += [True] + [False] * (len(rows[-1]) - 1)
    return np.concatenate(rows), np.array(first)


def expected_counts(model: HiddenMarkov, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Expected numbers of emissions, steps and starts in ``rows``, one below the other, by state; the forward-backward algorithm."""
    codes, k = len(model.emission), model.states
    emission = np.vstack([model.emission, np.ones(k)]).astype("f4")  # padding says nothing about the state
    transition, start = model.transition.astype("f4"), model.start.astype("f4")
    emitted, steps, starts = np.zeros((codes + 1, k)), np.zeros((k, k)), np.zeros((2, k))
    for at in range(0, len(rows), ROWS):
        block, begins = rows[at:at + ROWS].T, first[at:at + ROWS]
        likely = emission.take(block, 0)
        forward, scale = np.empty_like(likely), np.empty((*block.shape, 1), "f4")
        now = start[begins.astype(int)] * likely[0]
        for t in range(len(block)):
            if t:
                now = (forward[t - 1] @ transition) * likely[t]
            scale[t] = np.einsum("ij->i", now)[:, None]
            np.divide(now, scale[t], out=forward[t])
        state, ahead, backward = np.empty_like(likely), np.empty_like(likely), np.ones_like(now)
        state[-1] = forward[-1]
        likely /= scale
        for t in range(len(block) - 1, 0, -1):
            np.multiply(likely[t], backward, out=ahead[t])
            backward = ahead[t] @ transition.T
            np.multiply(forward[t - 1], backward, out=state[t - 1])
        ahead[block == codes] = 0  # steps into padding don't count
        steps += forward[:-1].reshape(-1, k).T @ ahead[1:].reshape(-1, k)
        starts += np.stack([state[0][~begins].sum(0), state[0][begins].sum(0)])
        flat, by_state = block.ravel(), state.reshape(-1, k)
        for j in range(k):
            emitted[:, j] += np.bincount(flat, weights=by_state[:, j], minlength=codes + 1)
    return np.vstack([emitted[:codes], steps * model.transition, starts])


def improved(counts: np.ndarray, frequencies: np.ndarray) -> HiddenMarkov:
    """The model that fits expected counts best, each distribution drawn a little towards a plain one."""
    codes = len(frequencies)
    emission = counts[:codes] + PRIOR * frequencies[:, None]
    transition, start = counts[codes:-2] + 1, counts[-2:] + 1
    return HiddenMarkov(start / start.sum(1, keepdims=True), transition / transition.sum(1, keepdims=True), emission / emission.sum(0))


def log_likelihoods(model: HiddenMarkov, texts: list[np.ndarray], window: int = SCORED_WINDOW) -> np.ndarray:
    """Exact log10 probability of each text's codes, by the scaled forward recursion.

    All texts advance together.  Later windows of a long text are entered from every
    state at once, and joined up at the end.
    """
    k = model.states
    pieces = [(i, at, min(window, len(text) - at)) for i, text in enumerate(texts) for at in range(0, len(text), window)]
    pieces.sort(key=lambda piece: -piece[2])
    codes = np.zeros((len(pieces), max((size for *_, size in pieces), default=0)), "i4")
    for row, (i, at, size) in zip(codes, pieces):
        row[:size] = texts[i][at:at + size]
    # A text's first window is one vector of states; every other one is k of them, one for each state before it.
    ways = np.array([k if at else 1 for _, at, _ in pieces])
    ends = np.cumsum(ways)
    now = np.concatenate([model.transition if at else model.start[1:] for _, at, _ in pieces])
    sizes, scale = np.array([size for *_, size in pieces]), np.zeros(len(now))
    for t in range(codes.shape[1]):
        active = int(np.searchsorted(-sizes, -t, "left"))
        n = ends[active - 1]
        vectors = now[:n] @ model.transition if t else now[:n]
        vectors *= np.repeat(model.emission.take(codes[:active, t], 0), ways[:active], 0)
        total = np.einsum("ij->i", vectors)
        now[:n] = vectors / total[:, None]
        scale[:n] += np.log10(total)
    result, place = np.zeros(len(texts)), {(i, at): slice(end - n, end) for (i, at, _), n, end in zip(pieces, ways, ends)}
    for i, text in enumerate(texts):
        state, result[i] = now[place[i, 0]][0], scale[place[i, 0]][0]
        for at in range(window, len(text), window):
            found = scale[place[i, at]]
            entered = state * 10.0 ** (found - found.max())
            result[i] += found.max() + np.log10(entered.sum())
            state = entered @ now[place[i, at]] / entered.sum()
    return result
