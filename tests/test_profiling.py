"""Tests for data profiling: value type inference, approximate distinct counts and approximate quantiles."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from aislekit.plans import profiling
from tests.support import load, write_tables


def test_infers_attribute_value_types(spark, tmp_path):
    values_by_type = {
        "null": [None],
        "empty": ["", "  "],
        "number": ["12", " -0.5"],
        "measure": ["2 kg", "1 x 2 x 3 cm"],
        "json": ['{"a": 1}'],
        "boolean": ["Yes", "false"],
        "date": ["2024-02-29", "May 5, 2021"],
        "text": ["2023-02-29", "blue", "12-34"],
    }
    details = [
        {"key": value_type, "value": value}
        for value_type, values in values_by_type.items()
        for value in values
    ]
    input_dir = write_tables(
        tmp_path, products=[{"product_id": 1, "details": details}, {"product_id": 2}]
    )
    actual = profiling.attribute_value_types(spark, input_dir).collect()
    assert sorted(actual) == sorted(
        (value_type, value_type, len(values))
        for value_type, values in values_by_type.items()
    )


def test_approx_distinct_counts_are_within_tolerance(spark, any_dir):
    values_by_field = defaultdict(list)
    for product in load(any_dir, "products").to_pylist():
        for name in profiling.PROFILED_COLUMNS:
            values_by_field["column", name].append(product[name])
        for entry in product["details"] or []:
            values_by_field["attribute", entry["key"]].append(entry["value"])
    rows = profiling.approx_distinct_profile(spark, any_dir).collect()
    assert sorted((row.scope, row.name) for row in rows) == sorted(values_by_field)
    for row in rows:
        non_null_values = [
            repr(value)
            for value in values_by_field[row.scope, row.name]
            if value is not None
        ]
        assert row.value_count == len(non_null_values)
        assert row.distinct_estimate == pytest.approx(
            len(set(non_null_values)), rel=0.05, abs=2 if non_null_values else 0
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, any_dir):
    products = load(any_dir, "products").select(["category", "price"]).to_pandas()
    prices_by_category = dict(
        list(products[np.isfinite(products.price)].groupby("category").price)
    )
    rows = profiling.approx_price_quantiles(spark, any_dir).collect()
    assert len(rows) == 7 * len(prices_by_category)
    for category, percentile, count, estimate in rows:
        assert count == len(prices_by_category[category])
        assert (prices_by_category[category] < estimate).sum() <= (
            percentile / 100 + 0.001
        ) * count + 1
        assert (prices_by_category[category] <= estimate).sum() >= (
            percentile / 100 - 0.001
        ) * count - 1
