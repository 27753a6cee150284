"""An isolation forest (Liu, Ting and Zhou, 2008) for features in the range [0, 1]."""

from dataclasses import dataclass

import numpy as np


def expected_depth(sizes: np.ndarray) -> np.ndarray:
    """Return the mean number of random splits needed to isolate a point, for each sample size."""
    sizes = np.asarray(sizes, float)
    clamped = np.maximum(sizes, 2)
    estimate = 2 * (np.log(clamped - 1) + np.euler_gamma) - 2 * (clamped - 1) / clamped
    return np.where(sizes > 2, estimate, np.maximum(sizes - 1, 0))


@dataclass(frozen=True)
class IsolationForest:
    """Random trees in heap layout, one per row: node ``n`` has children ``2n`` and ``2n + 1``.

    ``path_lengths`` holds, for each last-level node, the actual or expected isolation depth of a
    point that reaches it.
    """

    features: np.ndarray
    splits: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        n_trees: int = 200,
        max_samples: int = 256,
        padding: float = 0.15,
        seed: int = 0,
    ) -> "IsolationForest":
        """Fit the forest. Requires at least two points.

        Each split threshold is drawn from the node's value range widened by ``padding``, so a
        feature that is constant in the training data can still isolate an outlier.
        """
        rng = np.random.default_rng(seed)
        sample_size = min(max_samples, len(points))
        max_depth = int(np.ceil(np.log2(max_samples)))
        n_leaves = 1 << max_depth
        features = rng.integers(points.shape[1], size=(n_trees, n_leaves))
        splits = np.full((n_trees, n_leaves), np.inf)
        path_lengths = np.zeros((n_trees, n_leaves))
        for tree in range(n_trees):
            stack = [
                (1, 0, points[rng.choice(len(points), sample_size, replace=False)])
            ]
            while stack:
                node, depth, node_points = stack.pop()
                if depth == max_depth or len(node_points) <= 1:
                    leftmost_leaf = (node << max_depth - depth) - n_leaves
                    path_lengths[tree, leftmost_leaf] = depth + expected_depth(
                        len(node_points)
                    )
                    continue
                values = node_points[:, features[tree, node]]
                low = max(values.min() - padding, 0)
                high = min(values.max() + padding, 1)
                splits[tree, node] = rng.uniform(low, high)
                right_mask = values > splits[tree, node]
                stack.append((2 * node, depth + 1, node_points[~right_mask]))
                stack.append((2 * node + 1, depth + 1, node_points[right_mask]))
        return cls(features, splits, path_lengths, float(expected_depth(sample_size)))

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores between 0 and 1. Points with shorter paths score higher."""
        n_trees, n_leaves = self.splits.shape
        rows = np.arange(len(points))
        total_length = np.zeros(len(points))
        for features, splits, lengths in zip(
            self.features, self.splits, self.path_lengths
        ):
            nodes = np.ones(len(points), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (points[rows, features[nodes]] > splits[nodes])
            total_length += lengths[nodes - n_leaves]
        return 0.5 ** (total_length / n_trees / self.usual_length)
