"""Scaled forward and backward recursions over many label chains at once.

``potentials`` has one row of label scores per word, text after text; every
recursion takes one step for all texts that are long enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def _steps(starts: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Rows at step 0, 1, ... of all texts that long, the longest text first."""
    order = np.argsort(-lengths, kind="stable")
    first = starts[order]
    alive = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    return ((first[:n] + t) for t, n in enumerate(alive))


def forward(
    potentials: np.ndarray, starts: np.ndarray, lengths: np.ndarray, initial: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label distributions given the words so far, and each row's scale; the scales' product is a chain's total."""
    alpha, scale = np.empty_like(potentials), np.empty(len(potentials), potentials.dtype)
    last = None
    for rows in _steps(starts, lengths):
        now = (initial if last is None else last[: len(rows)] @ transitions) * potentials[rows]
        total = now.sum(axis=1)
        last = now / total[:, None]
        alpha[rows], scale[rows] = last, total
    return alpha, scale


def backward(potentials: np.ndarray, starts: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Scores of the words to come given each label, scaled to sum to one."""
    beta = np.full_like(potentials, 1 / potentials.shape[1])
    later = None
    for rows in reversed(list(_steps(starts, lengths))):
        if later is not None:
            now = (potentials[later] * beta[later]) @ transitions.T
            beta[rows[: len(later)]] = now / now.sum(axis=1)[:, None]
        later = rows
    return beta


def posteriors(alpha: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """Label distribution of every word given its whole text."""
    both = alpha * beta
    return both / both.sum(axis=1)[:, None]


def transition_counts(
    potentials: np.ndarray, starts: np.ndarray, alpha: np.ndarray, beta: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Expected number of steps from each label to each other."""
    inside = np.ones(len(alpha), bool)
    inside[starts[starts < len(alpha)]] = False
    to = np.flatnonzero(inside)
    after = potentials[to] * beta[to]
    before = alpha[to - 1]
    total = ((before @ transitions) * after).sum(axis=1)
    return transitions * ((before / total[:, None]).T @ after)
