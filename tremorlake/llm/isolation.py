"""An isolation forest (Liu, Ting and Zhou, 2008) for features in the range [0, 1]."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, stored one per array row. Node ``n`` has children ``2n + 1`` and ``2n + 2``."""

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    @classmethod
    def fit(
        cls, points: np.ndarray, trees: int, subsample: int, depth: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on a sample of ``subsample`` points, using random splits on random features.

        Split thresholds are drawn from the node's full bounding box, not just the range of its points.
        An out-of-distribution value therefore reaches an empty leaf quickly, even for a constant feature.
        """
        rng = np.random.default_rng(seed)
        n_internal = 2**depth - 1
        features = np.zeros((trees, n_internal), np.int16)
        thresholds = np.ones((trees, n_internal), np.float32)
        path_lengths = np.zeros((trees, n_internal + 1), np.float32)

        def build_subtree(
            tree: int,
            node: int,
            level: int,
            samples: np.ndarray,
            low: np.ndarray,
            high: np.ndarray,
        ) -> None:
            if level == depth or len(samples) <= 1:
                n_leaves = 2 ** (depth - level)
                first_leaf = (node + 1) * n_leaves - 1 - n_internal
                path_lengths[tree, first_leaf : first_leaf + n_leaves] = (
                    level + expected_path_length(len(samples))
                )
                return
            features[tree, node] = feature = rng.integers(len(low))
            thresholds[tree, node] = threshold = rng.uniform(
                low[feature], high[feature]
            )
            is_above = samples[:, feature] > threshold
            feature_mask = np.arange(len(low)) == feature
            build_subtree(
                tree,
                2 * node + 1,
                level + 1,
                samples[~is_above],
                low,
                np.where(feature_mask, threshold, high),
            )
            build_subtree(
                tree,
                2 * node + 2,
                level + 1,
                samples[is_above],
                np.where(feature_mask, threshold, low),
                high,
            )

        n_samples = min(subsample, len(points))
        n_features = points.shape[1]
        for tree in range(trees):
            build_subtree(
                tree,
                0,
                0,
                points[rng.choice(len(points), n_samples, replace=False)],
                np.zeros(n_features),
                np.ones(n_features),
            )
        return cls(
            features, thresholds, path_lengths, depth + expected_path_length(n_samples)
        )

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0.5 (never separated from the other points) to 1 (isolated immediately)."""
        trees, n_internal = self.cuts.shape
        tree = np.arange(trees)[:, None]
        row = np.arange(len(points))
        node = np.zeros((trees, len(points)), np.int64)
        for _ in range(n_internal.bit_length()):
            node = (
                2 * node
                + 1
                + (points[row, self.features[tree, node]] > self.cuts[tree, node])
            )
        return 2 ** -(
            self.path_lengths[tree, node - n_internal].mean(axis=0, dtype=np.float64)
            / self.usual_length
        )


def expected_path_length(points: int) -> float:
    """Return the expected number of random splits needed to isolate one point in a sample of size ``points``."""
    if points <= 2:
        return max(points - 1, 0)
    return 2 * (math.log(points - 1) + np.euler_gamma) - 2 * (points - 1) / points
