"""Labeled dataset preparation and accuracy reporting shared by the classifiers."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, avg, col

from aislekit.models.boosting import Booster
from aislekit.operators.labels import decode_label, encode_labels
from aislekit.operators.metrics import category_scores
from aislekit.operators.sampling import CategorySizes, StratifiedDataset, split_sizes
from aislekit.schemas import FEATURES, NoLabelsError, require_columns
from aislekit.sources import files
from aislekit.sources.tables import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LabeledDataset:
    """Feature rows with ``class_id`` and ``split`` columns, plus per-category row counts for each split."""

    rows: DataFrame
    id_column: str
    features: Sequence[str]
    classes: list[str]
    parts: dict[str, CategorySizes]

    @classmethod
    def split(
        cls,
        df: DataFrame,
        id_column: str = "row_id",
        features: Sequence[str] = FEATURES,
        all_classes: bool = False,
    ) -> LabeledDataset:
        """Create a stratified 60/20/20 split of the labeled rows.

        By default, only categories in the training split become classes, so no others can be predicted.
        Set ``all_classes`` to include the categories from every split.
        """
        strata = StratifiedDataset.of(df, id_column)
        sizes_by_split = split_sizes(strata.sizes)
        classes = [
            name
            for name in strata.sizes
            if all_classes or sizes_by_split["train"][name]
        ]
        return cls.deal(strata, sizes_by_split, features, classes)

    @classmethod
    def deal(
        cls,
        strata: StratifiedDataset,
        sizes_by_split: dict[str, CategorySizes],
        features: Sequence[str],
        classes: list[str],
        purpose: str = "split",
    ) -> LabeledDataset:
        """Randomly assign the rows of ``strata`` to splits of the given sizes."""
        require_columns(strata.rows, dict.fromkeys(features))
        if not classes:
            raise NoLabelsError
        assigned_df = strata.deal(sizes_by_split, purpose).withColumnRenamed(
            purpose, "split"
        )
        return cls(
            encode_labels(assigned_df, classes),
            strata.id_column,
            features,
            classes,
            sizes_by_split,
        )

    def part(self, *splits: str) -> DataFrame:
        """Return the rows in the given splits."""
        return self.rows.filter(col("split").isin(*splits))

    def strata(self, *splits: str) -> StratifiedDataset:
        """Combine the given splits into a stratified dataset that can be split again."""
        sizes = {
            category: sum(self.parts[name][category] for name in splits)
            for category in self.parts[splits[0]]
        }
        return StratifiedDataset(
            self.part(*splits).drop("split", "class_id"), self.id_column, sizes
        )

    @property
    def booster(self) -> Booster:
        """A boosted-tree trainer for this dataset."""
        return Booster(self.rows, self.features, len(self.classes), self.id_column)


def with_predicted_label(
    scored_df: DataFrame,
    classes: Sequence[str] | None,
    output_column: str = "predicted",
) -> DataFrame:
    """Decode ``y_pred`` to a class name in ``output_column`` and add its probability as ``confidence``."""
    return scored_df.withColumns(
        {
            output_column: decode_label("y_pred", classes),
            "confidence": array_max("y_proba"),
        }
    )


def report_accuracy(
    results_df: DataFrame,
    folder: str,
    checks: dict[str, Column],
    **extra_metrics: object,
) -> None:
    """Log each check's pass rate on the test split, plus any extra metrics, and write them to ``report.json``."""
    pass_rates = [avg(check.cast("int")).alias(name) for name, check in checks.items()]
    report = (
        results_df.filter(col("split") == "test").agg(*pass_rates).first().asDict()
        | extra_metrics
    )
    log.info("%s: %s", folder, report)
    files.write_json(results_df.sparkSession, f"{folder}/report.json", report)


def report_comparison(
    results_df: DataFrame,
    folder: str,
    prediction_columns: Sequence[str],
    **extra_metrics: object,
) -> None:
    """Report the test accuracy of each prediction column and write the ``category_scores`` table."""
    checks = {
        f"{name}_test_accuracy": col(name) == col("category")
        for name in prediction_columns
    }
    report_accuracy(results_df, folder, checks, **extra_metrics)
    write_table(
        category_scores(results_df.filter(col("split") == "test"), prediction_columns),
        folder,
        "category_scores",
    )
