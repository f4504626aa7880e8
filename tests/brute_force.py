"""Brute-force reference implementations used to verify the model computations."""

import itertools
import math

import numpy as np


def tree_expected_value(
    tree: dict, row: dict, coalition: frozenset, node: int = 0
) -> float:
    """Return a tree's expected probability, conditioned on the row's values for the features in ``coalition``."""

    def n_samples(node_id):
        return tree["n_existing"][node_id] + tree["n_attrited"][node_id]

    left = tree["left_child"][node]
    right = tree["right_child"][node]
    feature = tree["split_feature"][node]
    if left < 0:
        return tree["n_attrited"][node] / n_samples(node)
    if feature in coalition:
        return tree_expected_value(
            tree,
            row,
            coalition,
            left if row[feature] <= tree["threshold"][node] else right,
        )
    return sum(
        n_samples(child) * tree_expected_value(tree, row, coalition, child)
        for child in (left, right)
    ) / n_samples(node)


def forest_probability(trees: list[dict], row: dict) -> float:
    return sum(tree_expected_value(tree, row, frozenset(row)) for tree in trees) / len(
        trees
    )


def forest_shapley(trees: list[dict], row: dict, features) -> dict[str, float]:
    """Compute Shapley values by enumerating every coalition of each tree's features."""
    values = dict.fromkeys(features, 0.0)
    for tree in trees:
        tree_features = sorted(set(tree["split_feature"]) - {""})
        sizes = range(len(tree_features) + 1)
        coalitions = [
            frozenset(subset)
            for size in sizes
            for subset in itertools.combinations(tree_features, size)
        ]
        expectations = {
            coalition: tree_expected_value(tree, row, coalition)
            for coalition in coalitions
        }
        for feature, coalition in itertools.product(tree_features, coalitions):
            if feature not in coalition:
                weight = 1 / (
                    len(tree_features)
                    * math.comb(len(tree_features) - 1, len(coalition))
                )
                values[feature] += (
                    weight
                    * (expectations[coalition | {feature}] - expectations[coalition])
                    / len(trees)
                )
    return values


def random_tree(
    rng: np.random.Generator, features, max_depth: int, tree_id: int, model_id: int
) -> dict:
    """Generate a random tree with integer thresholds, repeated split features and many pure leaves."""
    node_fields = (
        "split_feature",
        "threshold",
        "left_child",
        "right_child",
        "n_existing",
        "n_attrited",
    )
    nodes = []

    def add_node(depth):
        node_id = len(nodes)
        nodes.append(None)
        if depth == max_depth or (depth and rng.random() < 0.2):
            counts = rng.permutation(
                [rng.integers(1, 30), rng.choice([0, rng.integers(1, 9)])]
            )
            nodes[node_id] = ("", 0.0, -1, -1, *counts.tolist())
        else:
            left = add_node(depth + 1)
            right = add_node(depth + 1)
            counts = [nodes[left][i] + nodes[right][i] for i in (4, 5)]
            nodes[node_id] = (
                str(rng.choice(features)),
                float(rng.integers(0, 4)),
                left,
                right,
                *counts,
            )
        return node_id

    add_node(0)
    columns = dict(zip(node_fields, map(list, zip(*nodes, strict=True)), strict=True))
    return (
        {"tree_id": tree_id, "model_id": model_id, "criterion": "gini"}
        | columns
        | {"borrowed": None}
    )


def logistic_objective(
    features: np.ndarray, labels: np.ndarray, coefficients: np.ndarray
) -> float:
    log_odds = coefficients[0] + features @ coefficients[1:]
    return float(
        np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
        + coefficients[1:] @ coefficients[1:] / 2
    )


def fit_logistic_irls(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the intercept and weights that minimise ``logistic_objective``, using damped IRLS."""
    means = features.mean(axis=0)
    design = np.column_stack([np.ones(len(features)), features - means])
    ridge = np.eye(design.shape[1])[1:]
    coefficients = np.zeros(design.shape[1])
    for _ in range(150):
        probabilities = np.exp(-np.logaddexp(0, -design @ coefficients))
        sqrt_w = np.sqrt(probabilities * (1 - probabilities) + 1e-12)
        target = np.r_[(labels - probabilities) / sqrt_w, -coefficients[1:]]
        coefficients += (
            0.5
            * np.linalg.lstsq(
                np.vstack([design * sqrt_w[:, None], ridge]), target, rcond=None
            )[0]
        )
    return np.r_[coefficients[0] - means @ coefficients[1:], coefficients[1:]]
