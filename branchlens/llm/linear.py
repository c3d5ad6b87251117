"""Sparse logistic regression on hashed presence features, fitted inside one task."""

from __future__ import annotations

import numpy as np

#: Features are hashed to so many slots.
SLOTS = 1 << 18


class Rows:
    """Presence features of many rows: ``slots[first[i]:first[i + 1]]`` are those of row i."""

    def __init__(self, features: list[np.ndarray]):
        self.first = np.concatenate([[0], np.cumsum([len(f) for f in features])]).astype("i8")
        self.slots = np.concatenate([np.empty(0, "i4"), *features]).astype("i4")
        self.row = np.repeat(np.arange(len(features)), np.diff(self.first))

    def __len__(self) -> int:
        return len(self.first) - 1

    def scores(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return np.bincount(self.row, weights[self.slots], len(self)) + bias


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit(rows: Rows, labels: np.ndarray, least_rows: int = 5, l1: float = 2e-3, l2: float = 1e-4,
        swaps: np.ndarray | None = None, swap_penalty: float = 1.0, steps: int = 60) -> tuple[np.ndarray, float]:
    """Weights and bias by accelerated proximal gradient, then refitted on the chosen features.

    The L1 term leaves out features that do not matter, so that long texts gather no noise;
    the second fit, without it, gives the chosen ones their full weight. ``swaps`` has rows
    (slot a, slot b, count): the penalty on ``count * (w[a] - w[b]) ** 2`` keeps the score
    alike when the feature a of a row is swapped for b.
    """
    weights, bias = np.zeros(SLOTS), 0.0
    if not len(rows):
        return weights, bias
    labels = np.asarray(labels, float)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    if labels.min() == labels.max():
        return weights, bias
    spread = np.bincount(rows.slots, minlength=SLOTS)
    allowed = spread >= min(least_rows, max(1, len(rows) // 4))
    kept = allowed[rows.slots]
    slots, row, n = rows.slots[kept], rows.row[kept], len(rows)
    pairs = np.zeros((0, 3)) if swaps is None else np.asarray(swaps, float)
    a, b = pairs[:, 0].astype(int), pairs[:, 1].astype(int)
    pull = swap_penalty * pairs[:, 2] / max(1.0, pairs[:, 2].sum())
    # Steps are scaled by how often a feature occurs, so that rare telling words move as fast as common ones.
    curve = 0.25 * spread * np.sqrt(max(1.0, len(slots) / n)) / n + l2 + 1e-9
    np.add.at(curve, a, 4 * pull)
    np.add.at(curve, b, 4 * pull)
    for shrink, count in ((l1, steps), (0.0, steps)):
        ahead, before, pace = weights.copy(), weights.copy(), 1.0
        for _ in range(count):
            error = sigmoid(np.bincount(row, ahead[slots], n) + bias) - labels
            slope = np.bincount(slots, error[row], SLOTS) / n + l2 * ahead
            gap = 2 * pull * (ahead[a] - ahead[b])
            np.add.at(slope, a, gap)
            np.add.at(slope, b, -gap)
            moved = ahead - slope / curve
            weights = np.sign(moved) * np.maximum(0, np.abs(moved) - shrink / curve) * allowed
            bias -= float(error.mean()) * 2
            following = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
            ahead = weights + (pace - 1) / following * (weights - before)
            before, pace = weights, following
        chosen = weights != 0
        chosen[a], chosen[b] = True, True
        allowed = allowed & chosen
        kept = allowed[slots]
        slots, row = slots[kept], row[kept]
    return weights, bias
