"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. Each tree samples a random ``feature_share`` of the features."""

    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.15
    leaf_penalty: float = 1.0
    min_leaf_rows: int = 2
    min_gain: float = 1.0
    feature_share: float = 0.6
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row of each array; node ``i`` has children 2i + 1 and 2i + 2.

    A node that does not split has an infinite threshold, which sends all rows to the left.
    ``fitted_range`` holds the minimum and maximum predicted probability on the training set.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    fitted_range: tuple[float, float]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each sample, vectorised over samples and trees."""
        num_trees, num_internal_nodes = self.features.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return _sigmoid(self.bias + self.leaves[tree, node - num_internal_nodes].sum(1))


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit a forest by Newton boosting on logistic loss. With no samples, it always predicts 0.5."""
    edges = np.array([_compute_bin_edges(column, params.bins) for column in samples.T])
    binned = np.array(
        [np.searchsorted(e, column) for e, column in zip(edges, samples.T, strict=True)]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), bias)
    rng = np.random.default_rng(params.seed)
    trees = []
    for _ in range(params.trees):
        probs = _sigmoid(margins)
        feature_subset = rng.permutation(len(edges))[
            : max(1, round(params.feature_share * len(edges)))
        ]
        residuals = labels - probs
        hessians = probs * (1 - probs)
        split_features, split_bins, leaf_values, leaf_idx = _grow_tree(
            binned[feature_subset], residuals, hessians, params
        )
        margins += leaf_values[leaf_idx]
        trees.append(
            (
                feature_subset[split_features],
                edges[feature_subset[split_features], split_bins],
                leaf_values,
            )
        )
    train_probs = _sigmoid(margins).tolist() or [0.5]
    return Forest(
        bias,
        *map(np.array, zip(*trees, strict=True)),
        (min(train_probs), max(train_probs))
    )


def _grow_tree(
    binned: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree level by level.

    Return the split features, the split bins (the last bin sent left), the leaf values and each
    row's leaf index.
    """
    num_bins = params.bins
    row_idx = np.arange(len(residuals))
    node, split_features, split_bins = np.zeros(len(residuals), np.intp), [], []

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.leaf_penalty)

    for num_nodes in 2 ** np.arange(params.depth):
        histograms = [
            [
                np.bincount(node * num_bins + column, weights, num_nodes * num_bins)
                for column in binned
            ]
            for weights in (residuals, hessians, None)
        ]
        left = (
            np.reshape(histograms, (3, len(binned), num_nodes, num_bins))
            .swapaxes(1, 2)
            .cumsum(-1)
        )
        right = left[..., -1:] - left
        gains = leaf_score(left) + leaf_score(right) - leaf_score(left[..., -1:])
        gains[np.minimum(left[2], right[2]) < params.min_leaf_rows] = 0
        best_feature, best_bin = np.divmod(
            gains.reshape(num_nodes, -1).argmax(1), num_bins
        )
        best_bin[gains.max((1, 2)) <= params.min_gain] = num_bins - 1
        node = 2 * node + (binned[best_feature[node], row_idx] > best_bin[node])
        split_features.append(best_feature)
        split_bins.append(best_bin)
    residual_sums, hessian_sums = (
        np.bincount(node, w, 2**params.depth) for w in (residuals, hessians)
    )
    leaf_values = (
        params.learning_rate * residual_sums / (hessian_sums + params.leaf_penalty)
    )
    return np.concatenate(split_features), np.concatenate(split_bins), leaf_values, node


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges midway between quantiles, so thresholds are centred between them."""
    edges = np.full(num_bins, np.inf)
    if len(values):
        quantiles = np.unique(
            np.quantile(values, np.linspace(0, 1, num_bins), method="nearest")
        )
        edges[: len(quantiles) - 1] = (quantiles[:-1] + quantiles[1:]) / 2
    return edges


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
