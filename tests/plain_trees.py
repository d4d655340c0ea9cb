"""Reference implementations of tree scoring and exact Shapley values, computed by enumerating all coalitions."""

from __future__ import annotations

from collections import Counter
from functools import cache
from itertools import combinations
from math import factorial

from tests.support import load


def load_trees(data_dir: str, model_id: str) -> list[list[list[dict]]]:
    """Load a model's trees as node lists, grouped by class."""
    trees = [
        tree
        for tree in load(data_dir, "model_trees").to_pylist()
        if tree["model_id"] == model_id
    ]
    class_ids = range(max(tree["class_index"] for tree in trees) + 1)
    return [
        [tree["nodes"] for tree in trees if tree["class_index"] == class_id]
        for class_id in class_ids
    ]


def expected_tree_output(
    nodes: list[dict], known_features: dict, node_index: int = 0
) -> float:
    """Return a tree's expected output given ``known_features``, weighting splits on other features by cover."""
    node = nodes[node_index]
    if node["feature"] is None:
        return node["leaf"]
    if node["feature"] in known_features:
        value = known_features[node["feature"]]
        branch = (
            "if_null"
            if value is None
            else "if_less" if value < node["threshold"] else "if_not"
        )
        return expected_tree_output(nodes, known_features, node[branch])
    children = (node["if_less"], node["if_not"])
    return (
        sum(
            nodes[child]["cover"] * expected_tree_output(nodes, known_features, child)
            for child in children
        )
        / node["cover"]
    )


def margin(trees: list[list[dict]], known_features: dict) -> float:
    """Return the raw margin for one class by summing its tree outputs."""
    return sum(expected_tree_output(nodes, known_features) for nodes in trees)


def shapley_indices(trees: list[list[dict]], row: dict, order: int) -> Counter:
    """Compute per-feature Shapley values (``order=1``) or pairwise interaction indices (``order=2``)."""
    indices: Counter = Counter()
    for nodes in trees:
        features = sorted({node["feature"] for node in nodes} - {None})
        coalition_value = cache(
            lambda names, nodes=nodes: expected_tree_output(
                nodes, {name: row[name] for name in names}
            )
        )
        for target_features in combinations(features, order):
            other_features = [name for name in features if name not in target_features]
            for coalition in _powerset(other_features):
                n_permutations = factorial(len(coalition)) * factorial(
                    len(other_features) - len(coalition)
                )
                weight = n_permutations / factorial(len(other_features) + 1)
                contribution = sum(
                    (-1) ** (order - len(subset)) * coalition_value(coalition | subset)
                    for subset in _powerset(target_features)
                )
                indices[target_features] += weight * contribution
    return indices


def _powerset(names: list | tuple) -> list[frozenset]:
    return [
        frozenset(subset)
        for size in range(len(names) + 1)
        for subset in combinations(names, size)
    ]
