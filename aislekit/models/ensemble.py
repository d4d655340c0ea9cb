"""Serialization and inference for a trained multiclass gradient-boosted tree model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from aislekit.models.descent import Splits
from aislekit.operators.batches import to_list_array, to_matrix, with_batch_columns
from aislekit.operators.columns import as_array
from aislekit.schemas import require_columns
from aislekit.sources.tables import SizeLimitExceededError

# The model is sent to every task. For scale, 300 full depth-8 trees for each of 28 classes total 4.3 million nodes.
MAX_NODES = 20_000_000
LEAF = -1


@dataclass(frozen=True)
class TreeEnsemble:
    """A tree ensemble stored as flat arrays. A row's margin for a class sums its leaf values in that class's trees.

    ``roots``, ``tree_class`` and ``tree_round`` have one entry per tree; the other arrays have one per node.
    ``feature`` is an index into ``features``, or ``LEAF``. A leaf's child indices point to the leaf itself.
    """

    features: list[str]
    roots: np.ndarray
    tree_class: np.ndarray
    tree_round: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    if_less: np.ndarray
    if_not: np.ndarray
    if_null: np.ndarray
    leaf: np.ndarray
    cover: np.ndarray

    @property
    def class_count(self) -> int:
        """The number of classes that the model scores."""
        return int(self.tree_class.max()) + 1

    @property
    def tree_of_node(self) -> np.ndarray:
        """The tree index of each node."""
        return np.repeat(
            np.arange(len(self.roots)), np.diff(self.roots, append=len(self.feature))
        )

    def inputs(self, df: DataFrame) -> Column:
        """Return the model's features as an array column, raising if any are missing from ``df``."""
        require_columns(df, dict.fromkeys(self.features))
        return as_array(self.features)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``y_pred`` and ``y_proba``. Scoring is row-wise, so it supports batch and streaming DataFrames."""

        def predict(vectors: pa.Array) -> list:
            margins = self.margins(to_matrix(vectors, len(self.features)))
            return [
                margins.argmax(axis=1).astype(np.int32),
                to_list_array(softmax(margins)),
            ]

        return with_batch_columns(
            df, predict, self.inputs(df), {"y_pred": "int", "y_proba": "array<double>"}
        )

    def margins(self, matrix: np.ndarray) -> np.ndarray:
        """Compute margins of shape (rows, classes) for one batch. NaN in ``matrix`` represents null."""
        # Fill nulls with -inf in one copy and +inf in another. Each node reads the copy that routes them to if_null.
        values = matrix.T.copy()
        is_missing = np.isnan(values)
        imputed = np.vstack(
            [
                np.where(is_missing, -np.inf, values),
                np.where(is_missing, np.inf, values),
            ]
        )
        feature_indices = np.maximum(self.feature, 0).astype(np.intp) + matrix.shape[
            1
        ] * (self.if_null == self.if_not)
        splits = Splits(
            feature_indices,
            self.threshold,
            np.stack([self.if_less, self.if_not], dtype=np.intp),
        )
        margins = np.zeros((len(matrix), self.class_count))
        for class_id in range(self.class_count):
            roots = self.roots[self.tree_class == class_id].astype(np.intp)
            for rows, leaf_nodes in splits.descend(imputed, roots, self.depth(roots)):
                margins[rows, class_id] = self.leaf.take(leaf_nodes).sum(axis=1)
        return margins

    def depth(self, roots: np.ndarray | None = None) -> int:
        """Return the maximum depth of the trees with the given roots (all trees by default)."""
        nodes = self.roots if roots is None else roots
        depth = 0
        while len(nodes := nodes[self.feature[nodes] != LEAF]):
            nodes = np.append(self.if_less[nodes], self.if_not[nodes])
            depth = depth + 1
        return depth

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize to one row per tree with ``class_index``, ``boost_round`` and ``nodes`` (root first)."""
        is_leaf = self.feature == LEAF
        root_offsets = self.roots[self.tree_of_node]
        children = {
            "if_less": self.if_less,
            "if_not": self.if_not,
            "if_null": self.if_null,
        }
        fields = {
            "feature": pa.array(self.features, pa.string()).take(
                pa.array(self.feature, mask=is_leaf)
            ),
            "threshold": pa.array(self.threshold, pa.float32(), mask=is_leaf),
            **{
                name: pa.array(child - root_offsets, pa.int32(), mask=is_leaf)
                for name, child in children.items()
            },
            "leaf": pa.array(self.leaf, pa.float64(), mask=~is_leaf),
            "cover": pa.array(self.cover, pa.float64()),
        }
        offsets = pa.array(np.append(self.roots, len(self.feature)), pa.int32())
        trees = {
            "class_index": pa.array(self.tree_class, pa.int32()),
            "boost_round": pa.array(self.tree_round, pa.int32()),
            "nodes": pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(fields.values(), list(fields))
            ),
        }
        return spark.createDataFrame(pa.table(trees))

    @classmethod
    def from_table(
        cls, trees_df: DataFrame, feature_order: Sequence[str] = ()
    ) -> TreeEnsemble:
        """Load one model's trees. ``features`` lists ``feature_order`` first, then any other features in use."""
        node_count = trees_df.agg(F.sum(size("nodes.cover"))).first()[0]
        if not node_count:
            raise LookupError("The model has no trees.")
        if node_count > MAX_NODES:
            raise SizeLimitExceededError(
                f"The model has more than {MAX_NODES:,} nodes."
            )
        table = trees_df.select("boost_round", "class_index", "nodes").toArrow()
        table = table.sort_by(
            [("boost_round", "ascending"), ("class_index", "ascending")]
        )
        node_lists = table["nodes"].combine_chunks()
        nodes = node_lists.flatten()
        tree_sizes = node_lists.value_lengths().to_numpy()
        roots = np.cumsum(tree_sizes) - tree_sizes
        used_features = pc.unique(nodes.field("feature")).drop_null().to_pylist()
        features = [*feature_order, *sorted(set(used_features) - set(feature_order))]
        feature = (
            pc.index_in(nodes.field("feature"), pa.array(features, pa.string()))
            .fill_null(LEAF)
            .to_numpy()
        )

        def get_field(name: str) -> np.ndarray:
            return nodes.field(name).fill_null(0).to_numpy()

        def get_child_indices(name: str) -> np.ndarray:
            return np.where(
                feature == LEAF,
                np.arange(node_count),
                get_field(name) + np.repeat(roots, tree_sizes),
            ).astype(np.int32)

        return cls(
            features,
            roots,
            table["class_index"].to_numpy(),
            table["boost_round"].to_numpy(),
            feature,
            get_field("threshold"),
            get_child_indices("if_less"),
            get_child_indices("if_not"),
            get_child_indices("if_null"),
            get_field("leaf"),
            get_field("cover"),
        )


def softmax(margins: np.ndarray) -> np.ndarray:
    """Convert each row of margins to class probabilities."""
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)
