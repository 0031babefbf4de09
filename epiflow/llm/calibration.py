"""Logistic calibration of a few raw scores on a bounded labelled sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROUNDS = 60
RIDGE = 1e-3


@dataclass
class Calibration:
    """Turns rows of raw scores into probabilities of label 1."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        z = np.column_stack([np.ones(len(rows)), (rows - self.mean) / self.scale]) @ self.weights
        return 1.0 / (1.0 + np.exp(-np.clip(z, -35, 35)))


def fit_calibration(rows: np.ndarray, labels: np.ndarray, sizes: dict[int, int]) -> Calibration:
    """Fit by Newton steps; ``sizes`` are the class sizes among all labels.

    The sample may hold the classes in other shares than the corpus does, so each
    class is weighted back to its true share.
    """
    mean, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-9
    x = np.column_stack([np.ones(len(rows)), (rows - mean) / scale])
    total = sum(sizes.values())
    weight = np.empty(len(rows))
    for y in (0, 1):
        weight[labels == y] = len(rows) * sizes[y] / total / max(1, (labels == y).sum())
    ridge = np.eye(x.shape[1]) * RIDGE * len(rows)
    ridge[0, 0] = 1e-9
    beta = np.zeros(x.shape[1])
    for _ in range(ROUNDS):
        p = 1.0 / (1.0 + np.exp(-np.clip(x @ beta, -35, 35)))
        gradient = x.T @ (weight * (labels - p)) - ridge @ beta
        step = np.linalg.solve((x * (weight * p * (1 - p) + 1e-12)[:, None]).T @ x + ridge, gradient)
        beta += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-8:
            break
    return Calibration(mean, scale, beta)
