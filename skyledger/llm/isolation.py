"""Anomaly detection with isolation forests (Liu, Ting and Zhou, 2008).

Random splits isolate outliers in fewer steps than typical rows.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of complete binary trees, stored as one tree per row of each array.

    Node ``n`` has children ``2n`` and ``2n + 1``. An unsplit node has an infinite threshold, so it
    routes every row to its left child.
    """

    features: np.ndarray
    thresholds: np.ndarray
    path_lengths: np.ndarray
    rows_per_tree: int

    @classmethod
    def grow(
        cls, sample: np.ndarray, trees: int, rows_per_tree: int
    ) -> "IsolationForest":
        """Fit each tree on its own random subsample. Deterministic for a given ``sample``."""
        rng = np.random.default_rng(0)
        rows_per_tree = min(rows_per_tree, len(sample))
        max_depth = max(rows_per_tree - 1, 1).bit_length()
        shape = (trees, 1 << max_depth)
        forest = cls(
            np.zeros(shape, int), np.full(shape, np.inf), np.zeros(shape), rows_per_tree
        )
        for tree in range(trees):
            stack = [(1, 0, sample[rng.permutation(len(sample))[:rows_per_tree]])]
            while stack:
                node, depth, rows = stack.pop()
                splittable_features = np.flatnonzero((rows != rows[:1]).any(0))
                if depth == max_depth or not len(splittable_features):
                    leaf = (node << max_depth - depth) - (1 << max_depth)
                    forest.path_lengths[tree, leaf] = depth + _mean_path_length(
                        len(rows)
                    )
                    continue
                feature = forest.features[tree, node] = rng.choice(splittable_features)
                values = rows[:, feature]
                threshold = forest.thresholds[tree, node] = rng.uniform(
                    values.min(), values.max()
                )
                stack.append((2 * node, depth + 1, rows[values <= threshold]))
                stack.append((2 * node + 1, depth + 1, rows[values > threshold]))
        return forest

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1, where scores well above 0.5 indicate anomalies.

        All scores are 0.5 if the trees were fitted on fewer than two rows.
        """
        if self.rows_per_tree < 2:
            return np.full(len(rows), 0.5)
        num_trees, num_leaves = self.features.shape
        tree_indices = np.arange(num_trees)
        nodes = np.ones((len(rows), num_trees), int)
        for _ in range(num_leaves.bit_length() - 1):
            values = np.take_along_axis(
                rows, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + (values > self.thresholds[tree_indices, nodes])
        mean_path = self.path_lengths[tree_indices, nodes - num_leaves].mean(1)
        return 2 ** (-mean_path / _mean_path_length(self.rows_per_tree))


def _mean_path_length(num_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_rows`` rows."""
    return 2 * sum(1 / i for i in range(2, num_rows + 1))
