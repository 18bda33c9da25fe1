"""A small multinomial classifier for models that are fitted on a bounded sample."""

from __future__ import annotations

import numpy as np


def probabilities(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The probability of each class for each row; the last weight is added to every row."""
    scores = rows @ weights[:-1] + weights[-1]
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def fit(rows: np.ndarray, classes: np.ndarray, count: int, rounds: int = 300, penalty: float = 1e-5) -> np.ndarray:
    """Weights that make the classes of the rows likeliest, by accelerated descent."""
    rows = np.asarray(rows, np.float32)
    wanted = np.eye(count, dtype=np.float32)[classes]
    width = max(float((rows**2).sum(axis=1).mean()), 1e-9)
    rate = np.float32(2 / (width + 1))
    weights = ahead = np.zeros((rows.shape[1] + 1, count), np.float32)
    for step in range(rounds):
        error = (probabilities(rows, ahead) - wanted) / len(rows)
        slope = np.vstack([rows.T @ error, error.sum(axis=0)]) + np.float32(penalty) * ahead
        weights, last = ahead - rate * slope, weights
        ahead = weights + np.float32(step / (step + 3)) * (weights - last)
    return weights
