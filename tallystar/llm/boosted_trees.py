"""Gradient-boosted binary classification trees with monotonic constraints, as flat node arrays."""

from dataclasses import dataclass

import numpy as np

from tallystar.llm.arrays import sigmoid


@dataclass(frozen=True)
class TreeEnsemble:
    """The nodes of all trees as parallel arrays. A row goes to node `left` if its `feature` is at
    most `threshold`, otherwise to `left + 1`. A leaf points to itself and has a `value`.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return each row's log-odds. Traversal is vectorised over rows and trees, by level."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return self.value[nodes].sum(axis=1)


@dataclass(frozen=True)
class GradientBooster:
    """Newton boosting of the logistic loss, with splits chosen from histograms of `bins` bins."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.25
    bins: int = 64
    l2: float = 1.0
    min_leaf_rows: int = 3

    def fit(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        monotone_constraints: np.ndarray,
    ) -> TreeEnsemble:
        """Fit with a constraint per feature: 1 (non-decreasing), -1 (non-increasing) or 0."""
        bin_edges = np.stack([self._edges(column) for column in features.T])
        binned = np.column_stack(list(map(np.searchsorted, bin_edges, features.T)))
        nodes, roots = [], []
        margins = np.zeros(len(labels))

        def grow_node(
            node: int,
            rows: np.ndarray,
            remaining_depth: int,
            lower: float,
            upper: float,
        ) -> None:
            """Build the subtree at `node`, bounding its leaf values by `lower` and `upper`."""
            grad_stats = gradients[rows], hessians[rows]
            split = (
                self._best_split(
                    binned[rows], *grad_stats, monotone_constraints, lower, upper
                )
                if remaining_depth
                else None
            )
            if split is None:
                value = self.learning_rate * self._value(
                    *map(np.sum, grad_stats), lower, upper
                )
                nodes[node] = 0, np.inf, node, value
                margins[rows] += value
                return
            feature, split_bin, midpoint = split
            left = len(nodes)
            nodes[node] = feature, bin_edges[feature, split_bin], left, 0.0
            nodes.extend([None, None])
            below = (lower, midpoint)
            above = (midpoint, upper)
            inherited = (lower, upper)
            child_bounds = {
                1: (below, above),
                -1: (above, below),
                0: (inherited, inherited),
            }[monotone_constraints[feature]]
            goes_left = binned[rows, feature] <= split_bin
            grow_node(left, rows[goes_left], remaining_depth - 1, *child_bounds[0])
            grow_node(left + 1, rows[~goes_left], remaining_depth - 1, *child_bounds[1])

        for _ in range(self.trees):
            probs = sigmoid(margins)
            gradients, hessians = weights * (probs - labels), weights * probs * (
                1 - probs
            )
            roots.append(len(nodes))
            nodes.append(None)
            grow_node(roots[-1], np.arange(len(labels)), self.depth, -np.inf, np.inf)
        return TreeEnsemble(
            *map(np.array, zip(*nodes, strict=True)), np.array(roots), self.depth
        )

    def _edges(self, values: np.ndarray) -> np.ndarray:
        """Return the upper edge of each bin, at a midpoint between adjacent distinct values."""
        unique_values = np.unique(values)
        midpoints = (unique_values[1:] + unique_values[:-1]) / 2
        if len(midpoints) >= self.bins:
            midpoints = midpoints[
                np.linspace(0, len(midpoints) - 1, self.bins - 1).astype(int)
            ]
        return np.append(midpoints, np.full(self.bins - len(midpoints), np.inf))

    def _value(
        self, gradient: np.ndarray, hessian: np.ndarray, lower: float, upper: float
    ):
        return np.clip(-gradient / (hessian + self.l2), lower, upper)

    def _best_split(
        self,
        binned: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        monotone_constraints: np.ndarray,
        lower: float,
        upper: float,
    ) -> tuple[int, int, float] | None:
        """Return the best split's feature, last left bin and child value midpoint, or None."""
        num_features = binned.shape[1]
        flat_bins = (binned + np.arange(num_features) * self.bins).ravel()
        histograms = [
            np.bincount(
                flat_bins, np.repeat(per_row, num_features), num_features * self.bins
            )
            for per_row in (gradients, hessians, np.ones(len(binned)))
        ]
        left_sums = np.reshape(histograms, (3, num_features, self.bins)).cumsum(axis=2)
        totals = left_sums[:, :, -1:]

        def score_leaf(
            gradient: np.ndarray, hessian: np.ndarray, row_count: np.ndarray
        ):
            value = self._value(gradient, hessian, lower, upper)
            gain = -gradient * value - (hessian + self.l2) * value**2 / 2
            return value, np.where(row_count >= self.min_leaf_rows, gain, -np.inf)

        (left_value, left_gain), (right_value, right_gain) = score_leaf(
            *left_sums
        ), score_leaf(*totals - left_sums)
        satisfies_constraint = (
            monotone_constraints[:, None] * (right_value - left_value) >= 0
        )
        gains = np.where(satisfies_constraint, left_gain + right_gain, -np.inf)
        best = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] <= score_leaf(*totals)[1].max() + 1e-6:
            return None
        return *best, (left_value[best] + right_value[best]) / 2
