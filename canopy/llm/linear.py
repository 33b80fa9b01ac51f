"""Logistic regression on hashed features, fitted on a bounded sample."""

from __future__ import annotations

import numpy as np


def fit_logistic(features: list[np.ndarray], values: list[np.ndarray] | None, labels: np.ndarray,
                 buckets: int, scale: np.ndarray | None = None, penalty: float = 1e-4,
                 steps: int = 80, rate: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights and intercept that predict ``labels`` (0 to 1, soft ones too).

    Row i has the buckets ``features[i]`` with ``values[i]`` (1 if not given),
    each multiplied by the bucket's ``scale``; the weights returned include it.
    """
    rows = [i for i, f in enumerate(features) if len(f)]
    scale = np.ones(buckets) if scale is None else scale
    flat = np.concatenate([features[i] for i in rows]) if rows else np.zeros(0, dtype=np.int64)
    lengths = np.array([len(features[i]) for i in rows], dtype=np.int64)
    starts = np.cumsum(lengths) - lengths
    x = scale[flat] if values is None else scale[flat] * np.concatenate([values[i] for i in rows])
    weights, bias = np.zeros(buckets), 0.0
    # Adam on the whole sample: the same input gives the same weights.
    moment, spread = np.zeros(buckets + 1), np.zeros(buckets + 1)
    for step in range(1, steps + 1):
        margin = np.full(len(labels), bias)
        if rows:
            margin[rows] += np.add.reduceat(weights[flat] * x, starts)
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / max(1, len(labels))
        slope = np.bincount(flat, weights=np.repeat(error[rows], lengths) * x, minlength=buckets)
        slope = np.append(slope + penalty * weights, error.sum())
        moment = 0.9 * moment + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope * slope
        move = rate * (moment / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights * scale, float(bias)


def probability(margin):
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
