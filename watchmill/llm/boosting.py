"""Gradient-boosted trees for binary classification, trained on a small sample and scored in SQL."""

from dataclasses import dataclass

import numpy as np

from watchmill.llm.network import sigmoid

LEARNING_RATE = 0.3
LEAF_PENALTY = 1.0
MIN_SPLIT_GAIN = 0.05


@dataclass(frozen=True)
class Leaf:
    value: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        return np.full(len(features), self.value)

    def sql(self, features_col: str) -> str:
        return f"{self.value:.6f}D"


@dataclass(frozen=True)
class Split:
    feature: int
    at_most: int
    low: "Leaf | Split"
    high: "Leaf | Split"

    def predict(self, features: np.ndarray) -> np.ndarray:
        is_low = features[:, self.feature] <= self.at_most
        return np.where(is_low, self.low.predict(features), self.high.predict(features))

    def sql(self, features_col: str) -> str:
        condition = f"{features_col}[{self.feature}] <= {self.at_most}"
        return f"IF({condition}, {self.low.sql(features_col)}, {self.high.sql(features_col)})"


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[Leaf | Split, ...]

    def logits(self, features: np.ndarray) -> np.ndarray:
        return sum(tree.predict(features) for tree in self.trees)

    def sql(self, features_col: str) -> str:
        """Return the logit as a SQL expression over the integer array column ``features_col``."""
        return " + ".join(tree.sql(features_col) for tree in self.trees)


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, num_trees: int = 40, max_depth: int = 4
) -> BoostedTrees:
    """Fit trees by Newton boosting on log loss. Features must be small non-negative integers."""
    trees, logits = [], np.zeros(len(labels))
    for _ in range(num_trees):
        probs = sigmoid(logits)
        trees.append(
            _grow_tree(features, labels - probs, probs * (1 - probs), max_depth)
        )
        logits += trees[-1].predict(features)
    return BoostedTrees(tuple(trees))


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, max_depth: int
) -> Leaf | Split:
    def score_leaf(resid_sums, hess_sums):
        return resid_sums**2 / (hess_sums + LEAF_PENALTY)

    best_gain, best_split = MIN_SPLIT_GAIN, None
    for feature, values in enumerate(features.T if max_depth else ()):
        resid_sums, hess_sums = (
            np.bincount(values, weights).cumsum() for weights in (residuals, hessians)
        )
        scores = score_leaf(resid_sums, hess_sums) + score_leaf(
            resid_sums[-1] - resid_sums, hess_sums[-1] - hess_sums
        )
        if (gain := scores.max() - scores[-1]) > best_gain:
            best_gain = gain
            best_split = (feature, int(scores.argmax()))
    if best_split is None:
        return Leaf(
            round(LEARNING_RATE * residuals.sum() / (hessians.sum() + LEAF_PENALTY), 6)
        )
    is_low = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(features[mask], residuals[mask], hessians[mask], max_depth - 1)
        for mask in (is_low, ~is_low)
    )
    return Split(*best_split, *children)
