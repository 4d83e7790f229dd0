"""Weak supervision: labels from many voters of unknown accuracy, and a linear classifier taught by them."""

from __future__ import annotations

import numpy as np


def posterior_labels(votes: np.ndarray, prior: float = 0.1, rounds: int = 50) -> np.ndarray:
    """Probability that each row is positive, from a 0/1 matrix of votes (rows by voters), without any true label.

    A generative model: every row has a hidden class, and each voter has a rate
    of voting in either class, estimated by expectation maximisation.  Voters
    that still agree once the class is known say partly the same thing; each
    voter's evidence is divided by the sum of its correlations with the others,
    so that a group of near-identical voters counts about once.
    """
    n, voters = votes.shape
    if not n or not voters:
        return np.full(n, prior)
    share = np.ones(voters)
    posterior = np.where(votes.any(1), 0.9, prior / 10)
    for _ in range(rounds):
        positive = posterior.sum()
        hit = (posterior @ votes + 0.1) / (positive + 1)
        false = ((1 - posterior) @ votes + 0.01) / (n - positive + 1)
        expected = np.outer(posterior, hit) + np.outer(1 - posterior, false)
        rest = (votes - expected) / np.sqrt(expected * (1 - expected) + 1e-6)
        correlation = np.clip(rest.T @ rest / n, 0, 1)
        np.fill_diagonal(correlation, 1)
        share = 1 / np.where(correlation > 0.1, correlation, 0).sum(1).clip(1)
        base = (positive + 1) / (n + 10)
        logit = (np.log(base / (1 - base)) + votes @ (share * np.log(hit / false))
                 + (1 - votes) @ (share * np.log((1 - hit) / (1 - false))))
        updated = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        if np.abs(updated - posterior).max() < 1e-6:
            break
        posterior = updated
    return posterior


def fit_linear(features: np.ndarray, target: np.ndarray, penalty: float = 0.3, rounds: int = 40) -> np.ndarray:
    """Logistic regression on probabilities as targets (Newton steps); the last weight is the intercept."""
    design = np.hstack([features, np.ones((len(features), 1))])
    damping = np.full(design.shape[1], penalty)
    damping[-1] = 1e-3
    weights = np.zeros(design.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        hessian = (design * (p * (1 - p) + 1e-6)[:, None]).T @ design + np.diag(damping)
        step = np.linalg.solve(hessian, design.T @ (target - p) - damping * weights)
        weights = weights + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return weights
