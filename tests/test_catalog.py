"""Tests for catalog job outputs and reruns."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from aislekit.plans import catalog
from aislekit.sources.tables import read_table
from tests.odd_rows import START
from tests.support import assert_tables_equal, load, write_tables


def test_every_product_is_either_valid_or_rejected(spark, odd_dir, tmp_path):
    catalog.validate_products(spark, odd_dir, str(tmp_path))
    valid_df, rejected_df = (
        read_table(spark, tmp_path, f"{name}_products")
        for name in ("valid", "rejected")
    )
    assert_tables_equal(
        valid_df.union(rejected_df.drop("problems")), load(odd_dir, "products")
    )


def test_dataset_versioning_is_cumulative_and_idempotent(spark, any_dir, tmp_path):
    versions = sorted(catalog.version_dataset(spark, any_dir, str(tmp_path)).collect())
    listings = {
        row["listing_id"]: row for row in load(any_dir, "listings").to_pylist()
    }.values()
    weeks = [
        row["received_at"].date() - timedelta(row["received_at"].weekday())
        for row in listings
    ]
    assert [version.week_start for version in versions] == sorted(set(weeks))
    previous_sku_count = 0
    for version in versions:
        snapshot = [
            row for row, week in zip(listings, weeks) if week <= version.week_start
        ]
        sku_count = len({row["sku"] for row in snapshot if row["sku"]})
        assert version[1:5] == (
            weeks.count(version.week_start),
            len(snapshot),
            sku_count - previous_sku_count,
            sku_count,
        )
        previous_sku_count = sku_count
    assert len({version.fingerprint for version in versions}) == len(versions)
    assert (
        sorted(catalog.version_dataset(spark, any_dir, str(tmp_path)).collect())
        == versions
    )


def test_midweek_rerun_supersedes_version_for_that_week(spark, tmp_path):
    versions = []
    for run_index in range(2):
        listing = {
            "listing_id": run_index,
            "received_at": START + timedelta(days=1 + run_index),
        }
        input_dir = write_tables(tmp_path / "in", listings=[listing])
        versions += catalog.version_dataset(
            spark, input_dir, str(tmp_path / "out")
        ).collect()
    assert [version[:3] for version in versions] == [
        (date(2024, 7, 1), 1, 1),
        (date(2024, 7, 1), 2, 2),
    ]
    history = spark.read.parquet(f"{tmp_path}/out/dataset_versions").collect()
    assert {row.fingerprint for row in history} == {
        version.fingerprint for version in versions
    }


def test_category_readiness_counts_merged_and_reviewed_examples(spark, tmp_path):
    labels = ["Toys"] * 300 + ["Drones"] * 200 + ["Quadcopters"] * 99 + [None, "Kites"]
    input_dir = write_tables(
        tmp_path,
        products=[
            {"product_id": n, "category": label, "sku": f"S{n}"}
            for n, label in enumerate(labels)
        ],
        listings=[],
        label_reviews=[
            {"review_id": 1, "reviewed_at": START, "sku": "S599", "category": "Drones"}
        ],
        taxonomy=[{"category": "Quadcopters", "merged_into": "Drones"}],
        model_runs=[{"model_id": "20240101_000000", "class_names": ["Kites", "Toys"]}],
    )
    assert sorted(catalog.category_readiness(spark, input_dir).collect()) == [
        ("Drones", 300, 1, False, "add_to_model"),
        ("Kites", 1, 0, True, "collect_examples"),
        ("Toys", 300, 0, True, "keep"),
    ]
