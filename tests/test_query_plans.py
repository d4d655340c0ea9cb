"""Tests for the physical plan properties that determine job cost at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import array, lit, rand

from aislekit.jobs import discover_jobs
from aislekit.operators import distances, joins, order_statistics
from aislekit.plans import evaluation
from aislekit.sources import tables


@pytest.fixture
def plan_of(spark, tiny_dir, monkeypatch, capsys):
    """Return a function that gets a job's physical plan as if its inputs were large enough to use all cores."""

    def explain_job(name: str) -> str:
        discover_jobs()[name](spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(tables, "ROW_GROUP_BYTES", 0)
    return explain_job


@pytest.mark.parametrize(
    "name",
    [
        "assign_cv_folds",
        "clean_product_text",
        "encode_attribute_presence",
        "encode_category_labels",
        "enrich_by_sku",
        "extract_text_measures",
        "impute_price",
        "merge_duplicate_attributes",
        "parse_attribute_values",
        "price_vs_category",
        "reduce_text_vectors",
        "remap_categories",
        "scale_features",
        "weigh_text_terms",
    ],
)
def test_transforms_with_small_fitted_state_avoid_shuffles_and_row_wise_udfs(
    plan_of, name
):
    assert not re.search(
        r"\bExchange|CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(name)
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("category_distribution", "category:string"),
        ("price_histogram", "price:double"),
        ("approx_price_quantiles", "category:string,price:double"),
        ("f1_by_support", "model_id:string,y_test:int,y_pred:int"),
    ],
)
def test_scan_prunes_unused_columns(plan_of, name, columns):
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan_of(name))) == {columns}


@pytest.mark.parametrize(
    "name",
    [
        "category_distribution",
        "manufacturer_market_position",
        "price_outliers_by_category",
    ],
)
def test_skewed_joins_are_salted_only_above_broadcast_limit(
    plan_of, monkeypatch, set_option, name
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "_salt" not in plan_of(name)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert re.search(r"hashpartitioning\(.*_salt", plan_of(name))


def test_feature_quantiles_shuffle_bucket_counts_instead_of_values(spark):
    vectors_df = spark.range(0, 200_000, 1, 4).select(
        array((1 + rand(0)).cast("float")).alias("vector")
    )
    assert order_statistics._rank_cells(vectors_df, 1).count() <= 129


def test_candidate_buckets_are_encoded_as_fixed_size_bitmap(spark):
    bitmap = distances._build_bucket_bitmap(spark.range(2 << 16).toDF("bucket"), 2)
    assert bitmap.nbytes == 2 * 8192 and (bitmap == -1).all()


def test_per_model_export_uses_partition_pruning(spark, tiny_dir, tmp_path, capsys):
    predictions_df = tables.read_table(spark, tiny_dir, "holdout_predictions")
    for model_df in evaluation._write_per_model(
        predictions_df, str(tmp_path), lambda df, output_dir: df
    ):
        model_df.explain("formatted")
        assert re.search(
            r"PartitionFilters: .*model_hash#\w+ = ", capsys.readouterr().out
        )


def test_deduplication_shuffles_only_when_keys_are_duplicated(spark):
    df = spark.range(100).withColumn("text", lit("long"))
    assert joins.deduplicate_by_key(df, "id") is df
    deduplicated_df = joins.deduplicate_by_key(df.union(df.filter("id < 3")), "id")
    assert sorted(deduplicated_df.collect()) == sorted(df.collect())
