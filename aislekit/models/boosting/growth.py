"""Track one fit's trees between passes, plan the next pass and decide when to stop, without accessing row data."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from aislekit.models.boosting.binning import BINS, Binning
from aislekit.models.boosting.histograms import L2_PENALTY
from aislekit.models.boosting.passes import (
    LEAF_UNIT,
    PassSpec,
    PassTotals,
    TreeSet,
    LeafUpdate,
)
from aislekit.models.ensemble import LEAF, TreeEnsemble

MIN_SPLIT_GAIN = 1e-6
# The quantization unit is chosen so that a row's gradient magnitudes sum to this many units on average.
UNITS_PER_ROW = 3


@dataclass(frozen=True)
class BoostSettings:
    """Hyperparameters of a boosted-tree model. The defaults are the untuned baseline.

    ``n_estimators`` is the number of trees per class, ``min_child_weight`` the minimum hessian sum of a
    child, ``gamma`` the minimum split gain, and ``subsample`` and ``colsample_bytree`` are the fractions
    of rows and features sampled for each tree.
    """

    n_estimators: int = 300
    max_depth: int = 6
    learning_rate: float = 0.05
    min_child_weight: float = 5
    gamma: float = 0.0
    subsample: float = 0.9
    colsample_bytree: float = 0.8

    def __post_init__(self) -> None:
        rates = (self.learning_rate, self.subsample, self.colsample_bytree)
        if min(self.n_estimators, self.max_depth) < 1 or not all(
            0 < rate <= 1 for rate in rates
        ):
            raise ValueError(
                f"Counts must be positive, and the rate and shares in (0, 1]: {self}"
            )


@dataclass(frozen=True)
class Fit:
    """Training configuration for one model: its hyperparameters and its training and validation splits.

    Setting ``patience`` enables early stopping: training ends after that many iterations without a lower
    validation error, and the model is truncated to its best iteration.
    """

    settings: BoostSettings
    train: tuple[str, ...] = ("train",)
    validation: tuple[str, ...] = ("validation",)
    patience: int | None = None
    keep_model: bool = True


class Fitted(NamedTuple):
    """A trained model, its error rates after each iteration, and the number of iterations kept."""

    model: TreeEnsemble | None
    train_errors: list[float]
    validation_errors: list[float]
    kept_rounds: int

    @property
    def validation_error(self) -> float:
        """The validation error rate at the last kept iteration, or 1 if there were no validation rows."""
        return self.validation_errors[self.kept_rounds - 1]


class _Finished(NamedTuple):
    trees: TreeSet
    leaf: np.ndarray
    rows: np.ndarray


class BoostingState:
    """Training state of one fit. Run ``step`` over the data and :meth:`record` the result until it is ``None``."""

    def __init__(
        self,
        fit: Fit,
        binning: Binning,
        class_count: int,
        part_sizes: dict[str, int],
        seed: int,
    ) -> None:
        self.fit = fit
        self.binning = binning
        self.class_count = class_count
        self.seed = seed
        self.train_rows = sum(part_sizes.get(part, 0) for part in fit.train)
        self.validation_rows = sum(part_sizes.get(part, 0) for part in fit.validation)
        self.patience = fit.patience if self.validation_rows else None
        self.finished: list[_Finished] = []
        self.train_errors: list[float] = []
        self.validation_errors: list[float] = []
        self.step: PassSpec | None = self._plan(
            0, [], None, 2 * (1 - 1 / class_count) * self.train_rows
        )

    def record(self, totals: PassTotals, splits: np.ndarray) -> None:
        """Update the state with the pass totals and the best split of each open node, then plan the next pass."""
        step, settings = self.step, self.fit.settings
        if step.update.leaf_values is not None:
            self.train_errors.append(totals.train_errors / self.train_rows)
            error_rate = (
                totals.validation_errors / self.validation_rows
                if self.validation_rows
                else 1.0
            )
            self.validation_errors.append(error_rate)
            completed_rounds = len(self.train_errors)
            if (
                completed_rounds == settings.n_estimators
                or completed_rounds - self._best() == self.patience
            ):
                self.step = None
                return
        leaf_values = None
        if step.update.closing:
            gradient, hessian, row_counts = totals.leaves.T
            leaf_values = (
                -settings.learning_rate * gradient / (hessian + L2_PENALTY)
            ).astype(np.float32)
            if self.fit.keep_model:
                self.finished.append(
                    _Finished(step.update.closing, leaf_values, row_counts)
                )
        growing = [
            self._deepened(trees, splits[slots])
            for trees, slots in zip(step.growing, step.slots())
        ]
        self.step = self._plan(
            step.number + 1, growing, leaf_values, totals.gradient_mass
        )

    def result(self) -> Fitted:
        """Return the trained model and its error curves."""
        best_round = self._best()
        model = (
            self._assembled(self.finished[:best_round]) if self.fit.keep_model else None
        )
        return Fitted(model, self.train_errors, self.validation_errors, best_round)

    def _best(self) -> int:
        return (
            int(np.argmin(self.validation_errors)) + 1
            if self.patience
            else len(self.validation_errors)
        )

    def _plan(
        self,
        index: int,
        growing: list[TreeSet],
        leaf_values: np.ndarray | None,
        grad_mass: float,
    ) -> PassSpec:
        settings = self.fit.settings
        fully_grown = (
            growing.pop(0) if growing and not len(growing[0].open_nodes) else None
        )
        if index < settings.n_estimators:
            growing.append(self._planted(index))
        unit = max(float(grad_mass) / (UNITS_PER_ROW * self.train_rows), LEAF_UNIT)
        update = LeafUpdate(leaf_values, fully_grown)
        return PassSpec(
            index,
            update,
            tuple(growing),
            unit,
            settings.subsample,
            settings.min_child_weight,
        )

    def _planted(self, iteration: int) -> TreeSet:
        roots = np.arange(self.class_count)
        feature_count = len(self.binning.features)
        ranks = (
            np.random.default_rng([self.seed, iteration])
            .random((self.class_count, feature_count))
            .argsort()
        )
        mask = ranks < max(round(self.fit.settings.colsample_bytree * feature_count), 1)
        no_split = np.full(self.class_count, BINS, np.uint8)
        return TreeSet(
            iteration,
            0,
            roots,
            np.zeros_like(roots),
            no_split,
            roots,
            roots,
            mask[:, self.binning.feature],
        )

    def _deepened(self, trees: TreeSet, splits: np.ndarray) -> TreeSet:
        settings = self.fit.settings
        exceeds_min_gain = splits["gain"] > max(settings.gamma, MIN_SPLIT_GAIN)
        parents = trees.open_nodes[exceeds_min_gain]
        accepted = splits[exceeds_min_gain]
        children = len(trees.left) + np.arange(2 * len(parents))
        depth = trees.depth + bool(len(parents))
        can_split = (accepted["weights"].ravel() >= 2 * settings.min_child_weight) & (
            depth < settings.max_depth
        )
        column = np.append(trees.column, np.zeros_like(children))
        split_bin = np.append(trees.cut, np.full(len(children), BINS, np.uint8))
        left = np.append(trees.left, children)
        column[parents], split_bin[parents], left[parents] = (
            accepted["column"],
            accepted["cut"],
            children[::2],
        )
        node_class = np.append(trees.owner, np.repeat(trees.owner[parents], 2))
        return TreeSet(
            trees.number,
            depth,
            node_class,
            column,
            split_bin,
            left,
            children[can_split],
            trees.allowed,
        )

    def _assembled(self, finished: list[_Finished]) -> TreeEnsemble:
        """Build the ensemble by converting bin indices back to thresholds and grouping the nodes by tree."""
        tree_sets = [item.trees for item in finished]
        node_offsets = np.cumsum([0, *(len(trees.left) for trees in tree_sets)])
        node_tree_ids = np.concatenate(
            [trees.number * self.class_count + trees.owner for trees in tree_sets]
        )
        order = np.argsort(node_tree_ids, kind="stable")

        def reorder(arrays: list[np.ndarray]) -> np.ndarray:
            return np.concatenate(arrays)[order]

        column = reorder([trees.column for trees in tree_sets])
        split_bin = reorder([trees.cut for trees in tree_sets])
        is_split = split_bin < BINS
        left = reorder(
            [trees.left + offset for trees, offset in zip(tree_sets, node_offsets)]
        )
        left_child = np.argsort(order).astype(np.int32)[left]
        right_child = left_child + is_split
        cover = reorder([item.rows for item in finished])
        for _ in range(self.fit.settings.max_depth):
            cover = np.where(is_split, cover[left_child] + cover[right_child], cover)
        tree_ids, roots = np.unique(node_tree_ids[order], return_index=True)
        return TreeEnsemble(
            features=self.binning.features,
            roots=roots,
            tree_class=tree_ids % self.class_count,
            tree_round=tree_ids // self.class_count,
            feature=np.where(is_split, self.binning.feature[column], LEAF).astype(
                np.int32
            ),
            threshold=self.binning.thresholds[column, split_bin * is_split],
            if_less=left_child,
            if_not=right_child,
            if_null=np.where(
                self.binning.null_is_high[column], right_child, left_child
            ),
            leaf=reorder([item.leaf for item in finished]).astype(np.float64),
            cover=cover,
        )
