"""An isolation forest (Liu, Ting and Zhou, 2008), stored as array-backed complete binary trees.

Splits are sampled as in Guha, Mishra, Roy and Schrijvers (2016): uniformly over the summed side lengths of a node's
bounding box. A new point outside the box would have expanded it, so it has a known probability of being isolated at
that node. Path lengths account for this, so a forest trained on inliers can distinguish mild from extreme outliers.
"""

import math
from typing import NamedTuple

import numpy as np


def average_path_length(n_points: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``n_points`` points."""
    return 2 * sum(1 / count for count in range(2, n_points + 1))


class IsolationTree(NamedTuple):
    """Arrays indexed by node. The children of node ``i`` are ``2i + 1`` and ``2i + 2``; leaves have feature -1."""

    features: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    leaf_paths: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, rng: np.random.Generator) -> "IsolationTree":
        n_nodes = 2 ** (math.ceil(math.log2(len(sample))) + 1) - 1
        tree = cls(
            np.full(n_nodes, -1),
            np.zeros(n_nodes),
            *np.zeros((2, n_nodes, sample.shape[1])),
            np.zeros(n_nodes)
        )
        stack = [(0, sample)]
        while stack:
            node, points = stack.pop()
            tree.lows[node], tree.highs[node] = points.min(axis=0), points.max(axis=0)
            ranges = tree.highs[node] - tree.lows[node]
            if 2 * node + 1 >= n_nodes or ranges.sum() < 1e-9:
                tree.leaf_paths[node] = average_path_length(len(points))
                continue
            feature = tree.features[node] = rng.choice(
                len(ranges), p=ranges / ranges.sum()
            )
            tree.cuts[node] = rng.uniform(
                tree.lows[node, feature], tree.highs[node, feature]
            )
            is_right = points[:, feature] > tree.cuts[node]
            stack += [
                (2 * node + 1, points[~is_right]),
                (2 * node + 2, points[is_right]),
            ]
        return tree

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        """Return the expected number of splits needed to isolate each point."""
        lengths = np.zeros(len(points))
        rows = np.arange(len(points))
        node = np.zeros(len(points), np.int64)
        reach_prob = np.ones(len(points))
        while len(rows):
            is_internal = self.features[node] >= 0
            lengths[rows] += reach_prob * np.where(
                is_internal, 1, self.leaf_paths[node]
            )
            rows = rows[is_internal]
            node = node[is_internal]
            reach_prob = reach_prob[is_internal]
            points = points[is_internal]
            lows, highs = self.lows[node], self.highs[node]
            reach_prob *= (highs - lows).sum(axis=1) / (
                np.maximum(highs, points) - np.minimum(lows, points)
            ).sum(axis=1)
            node = (
                2 * node
                + 1
                + (points[np.arange(len(rows)), self.features[node]] > self.cuts[node])
            )
        return lengths


class IsolationForest(NamedTuple):
    trees: list[IsolationTree]
    usual_path: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_trees: int = 100,
        points_per_tree: int = 256,
        seed: int = 0,
    ) -> "IsolationForest":
        """Fit each tree on a random subsample of the rows. Features should be on comparable scales."""
        rng = np.random.default_rng(seed)
        subsample_size = min(points_per_tree, len(sample))
        subsamples = [
            rng.choice(len(sample), subsample_size, replace=False)
            for _ in range(n_trees if subsample_size > 1 else 0)
        ]
        return cls(
            [IsolationTree.grow(sample[rows], rng) for rows in subsamples],
            average_path_length(subsample_size),
        )

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1, with outliers near 1. Always 0.5 if fitted on fewer than two points."""
        if not self.trees:
            return np.full(len(points), 0.5)
        return 2 ** (
            -sum(tree.path_lengths(points) for tree in self.trees)
            / len(self.trees)
            / self.usual_path
        )
