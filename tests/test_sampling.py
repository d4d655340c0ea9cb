"""Tests that splits, subsamples and folds have exact sizes and are independent of row order and partitioning."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from aislekit.operators import sampling as operators
from aislekit.operators.sampling import (
    StratifiedDataset,
    allocate_proportionally,
    fold_sizes,
)
from aislekit.plans import sampling
from aislekit.sources.tables import read_table
from tests.support import assert_tables_equal, load, read_json

STRATUM_SIZES = st.dictionaries(
    st.text(max_size=2), st.integers(0, 12) | st.integers(0, 10**12), min_size=1
)


@settings(database=None)
@given(STRATUM_SIZES, st.floats(0, 1))
def test_allocation_is_exact_and_proportional(sizes, fraction):
    total = sum(sizes.values())
    sample_size = int(total * fraction)
    allocation = allocate_proportionally(sizes, sample_size)
    assert sum(allocation.values()) == sample_size
    assert all(
        abs(allocation[stratum] * total - size * sample_size) < max(total, 1)
        for stratum, size in sizes.items()
    )


@settings(database=None)
@given(STRATUM_SIZES, st.integers(2, 7))
def test_folds_are_balanced_per_stratum_and_overall(sizes, num_folds):
    folds = fold_sizes(sizes, num_folds)
    assert {stratum: sum(fold[stratum] for fold in folds) for stratum in sizes} == sizes
    for counts in (
        [sum(fold.values()) for fold in folds],
        *([fold[stratum] for fold in folds] for stratum in sizes),
    ):
        assert max(counts) - min(counts) <= 1


def assert_stratified_sample(
    pdf: pd.DataFrame, is_sampled: pd.Series, sample_size: int
) -> None:
    assert is_sampled.sum() == sample_size
    expected_counts = pdf.groupby("category").size() * sample_size / len(pdf)
    assert (is_sampled.groupby(pdf.category).sum() - expected_counts).abs().max() < 1


def assert_split_60_20_20(pdf: pd.DataFrame) -> None:
    assert_stratified_sample(pdf, pdf.split == "test", math.ceil(len(pdf) / 5))
    train_val_pdf = pdf[pdf.split != "test"]
    assert_stratified_sample(
        train_val_pdf,
        train_val_pdf.split == "validation",
        math.ceil(len(train_val_pdf) / 4),
    )


def load_labeled_ids(data_dir: str) -> list[int]:
    return sorted(
        load(data_dir, "products")
        .select(["product_id", "category"])
        .drop_null()["product_id"]
        .to_pylist()
    )


def test_split_is_exact_randomized_and_written_to_parquet(spark, any_dir, tmp_path):
    pdf = (
        sampling.split_train_val_test(spark, any_dir, str(tmp_path))
        .toPandas()
        .sort_values("product_id")
    )
    assert pdf.product_id.tolist() == load_labeled_ids(any_dir)
    assert_split_60_20_20(pdf)
    assert (pdf.split != pdf.groupby("category").split.shift()).mean() > 0.4
    for name, count in pdf.split.value_counts().items():
        split_df = spark.read.parquet(f"{tmp_path}/splits.parquet/split={name}")
        assert split_df.count() == count and "details" in split_df.columns


@pytest.mark.parametrize("size", [7, 101, 5000])
def test_subsample_is_stratified_with_exact_size(spark, any_dir, size):
    pdf = sampling.subsample_for_tuning(spark, any_dir, size).toPandas()
    assert sorted(pdf.product_id) == load_labeled_ids(any_dir)
    assert_stratified_sample(pdf, pdf.split != "unused", min(size, len(pdf)))
    assert_split_60_20_20(pdf[pdf.split != "unused"])


def test_folds_are_balanced_and_small_categories_are_logged(spark, any_dir, caplog):
    pdf = sampling.assign_cv_folds(spark, any_dir).toPandas()
    assert sorted(pdf.product_id) == load_labeled_ids(any_dir)
    counts = pd.crosstab(pdf.category, pdf.fold)
    assert list(counts.columns) == [0, 1, 2, 3, 4]
    assert (counts.max(axis=1) - counts.min(axis=1)).max() <= 1
    assert counts.sum().max() - counts.sum().min() <= 1
    assert "fewer than 5 rows" in caplog.text


def test_split_depends_on_seed_but_not_on_partitioning_or_bucket_size(
    spark, data_dir, monkeypatch
):
    products_df = read_table(spark, data_dir, "products").select(
        "product_id", "category"
    )
    baseline_df = StratifiedDataset.of(products_df, "product_id").split()
    monkeypatch.setattr(operators, "ROWS_PER_BUCKET", 1)
    assert_tables_equal(
        StratifiedDataset.of(
            products_df.orderBy(desc("product_id")).repartition(13), "product_id"
        ).split(),
        baseline_df,
    )
    assert (
        StratifiedDataset.of(products_df, "product_id", seed=7)
        .split()
        .exceptAll(baseline_df)
        .count()
        > 500
    )


def test_split_assignment_avoids_shuffle(spark, data_dir, capsys):
    StratifiedDataset.of(
        read_table(spark, data_dir, "products"), "product_id"
    ).split().explain()
    assert "partitioning" not in capsys.readouterr().out


def test_unlabeled_table_produces_empty_split(spark, data_dir):
    unlabeled_df = read_table(spark, data_dir, "products").where("category IS NULL")
    assert StratifiedDataset.of(unlabeled_df, "product_id").split().isEmpty()


def test_saved_category_mapping_matches_encoded_labels(spark, odd_dir, tmp_path):
    rows = sampling.encode_category_labels(spark, odd_dir, str(tmp_path)).collect()
    mapping = read_json(tmp_path / "category_mapping.json")
    assert all(mapping.get(row.category) == row.class_id for row in rows)


def test_sampled_rows_match_source_predictions_per_model(spark, any_dir):
    sample_pdf = sampling.sample_rows_to_explain(spark, any_dir, size=50).toPandas()
    predictions_pdf = load(any_dir, "holdout_predictions").to_pandas()
    titles_by_id = dict(
        zip(
            *load(any_dir, "products")
            .select(["product_id", "title"])
            .to_pydict()
            .values()
        )
    )
    assert len(
        sample_pdf.merge(predictions_pdf).drop_duplicates(["model_id", "product_id"])
    ) == len(sample_pdf)
    assert sample_pdf.title.tolist() == [
        titles_by_id.get(product_id) for product_id in sample_pdf.product_id
    ]
    for model_id, candidates in predictions_pdf.groupby("model_id"):
        model_sample = sample_pdf[sample_pdf.model_id == model_id]
        assert sorted(model_sample.draw_no) == list(
            range(1, min(50, len(candidates)) + 1)
        )
        assert len(candidates) <= 50 or set(model_sample.product_id) != set(
            candidates.product_id.nsmallest(50)
        )
