"""An isolation forest (Liu, Ting and Zhou, 2008): random splits isolate outliers in fewer steps.

A tree fitted only on inliers would send a row far outside their range down the same path as the
most extreme inlier. Each row is therefore scored as if it had been in the tree's training sample:
at each node, the split could have fallen in the gap between the row and the training range, ending
its path. The range is treated as at least ``resolution`` wide. Otherwise, a tiny deviation in a
constant feature would score the same as a very large one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def average_path_length(num_rows: int) -> float:
    """Return the mean depth at which a random tree isolates one of ``num_rows`` rows."""
    if num_rows <= 2:
        return max(num_rows - 1, 0)
    return 2 * (math.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows


@dataclass(frozen=True)
class IsolationTree:
    """A tree stored as per-node arrays. Children are ``left`` and ``left + 1``; leaves have ``left`` 0."""

    low: np.ndarray
    high: np.ndarray
    feature: np.ndarray
    split: np.ndarray
    left: np.ndarray
    remaining: np.ndarray

    @classmethod
    def grow(cls, rows: np.ndarray, rng: np.random.Generator) -> IsolationTree:
        """Fit a tree by splitting on random features and thresholds, up to a balanced tree's depth."""
        queue = [(rows, math.ceil(math.log2(len(rows))))]
        nodes = []
        for node_rows, remaining_depth in queue:
            low = node_rows.min(axis=0)
            high = node_rows.max(axis=0)
            splittable_features = np.flatnonzero(low < high)
            if remaining_depth == 0 or len(splittable_features) == 0:
                nodes.append(
                    (low, high, 0, 0.0, 0, average_path_length(len(node_rows) + 1))
                )
                continue
            feature = splittable_features[rng.integers(len(splittable_features))]
            threshold = rng.uniform(low[feature], high[feature])
            nodes.append((low, high, feature, threshold, len(queue), 0.0))
            right_mask = (node_rows[:, feature] > threshold) | (
                node_rows[:, feature] == high[feature]
            )
            queue += [
                (node_rows[~right_mask], remaining_depth - 1),
                (node_rows[right_mask], remaining_depth - 1),
            ]
        return cls(*map(np.array, zip(*nodes)))

    def path_lengths(self, rows: np.ndarray, resolution: float) -> np.ndarray:
        """Return the expected number of splits needed to isolate each row."""
        lengths = np.zeros(len(rows))
        active_indices = np.arange(len(rows))
        node = np.zeros(len(rows), np.int64)
        survival_prob = np.ones(len(rows))
        while len(active_indices):
            values = rows[active_indices]
            low = self.low[node]
            high = self.high[node]
            gap = np.abs(values - np.clip(values, low, high))
            isolation_prob = (gap / (np.maximum(high - low, resolution) + gap)).mean(
                axis=1
            )
            is_internal = self.left[node] > 0
            leaf_path_length = (
                isolation_prob + (1 - isolation_prob) * self.remaining[node]
            )
            lengths[active_indices] += survival_prob * np.where(
                is_internal, 1, leaf_path_length
            )
            child = self.left[node] + (
                rows[active_indices, self.feature[node]] > self.split[node]
            )
            survival_prob *= 1 - isolation_prob
            active_indices = active_indices[is_internal]
            node = child[is_internal]
            survival_prob = survival_prob[is_internal]
        return lengths


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of isolation trees, each fitted on ``rows_per_tree`` rows."""

    trees: tuple[IsolationTree, ...]
    rows_per_tree: int
    resolution: float

    @classmethod
    def grow(
        cls,
        rows: np.ndarray,
        trees: int,
        rows_per_tree: int,
        seed: int,
        resolution: float,
    ) -> IsolationForest:
        """Fit each tree on its own random subsample. Empty input produces a forest with no trees."""
        rng = np.random.default_rng(seed)
        sample_size = min(rows_per_tree, len(rows))
        subsamples = (
            rng.choice(rows, sample_size, replace=False)
            for _ in range(trees if sample_size else 0)
        )
        return cls(
            tuple(IsolationTree.grow(subsample, rng) for subsample in subsamples),
            sample_size,
            resolution,
        )

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [0, 1]: about 0.5 or less for inliers, 0 if there are no trees."""
        if not self.trees:
            return np.zeros(len(rows))
        mean_path_length = np.mean(
            [tree.path_lengths(rows, self.resolution) for tree in self.trees], axis=0
        )
        return 2 ** (-mean_path_length / average_path_length(self.rows_per_tree + 1))
