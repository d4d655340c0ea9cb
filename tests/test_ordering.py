"""Tests for running aggregates, quantiles, KS distances and joins on skewed data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    desc,
    lit,
    sort_array,
    spark_partition_id,
)

from aislekit.operators import joins, ordering
from aislekit.operators.distances import ks_distances
from tests.support import assert_tables_equal

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    return spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 = 0 THEN NULL ELSE string(id % 41) END AS key",
        "double(pmod(hash(id), 500)) AS x",
        "if(id % 701 = 2, id, NULL) AS rare",
    )


def test_running_sums_match_window_function(skewed):
    running_window = Window.partitionBy("key").orderBy(desc("id"))
    group_window = Window.partitionBy("key")
    expected = skewed.withColumns(
        {
            "x_through": F.sum("x").over(running_window),
            "x_total": F.sum("x").over(group_window),
        }
    )
    assert_tables_equal(
        ordering.running_sums(skewed, ["key"], [desc("id")], ["x"]), expected
    )


def test_running_max_propagates_across_all_null_partitions(skewed):
    expected = skewed.withColumn(
        "rare", F.max("rare").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_tables_equal(ordering.running_max(skewed, ["key"], ["id"], "rare"), expected)


def test_hot_key_is_ranked_across_multiple_partitions(skewed):
    ranked_df = ordering.row_numbers(skewed, ["key"], ["id"], "place")
    ranked_pdf = ranked_df.withColumn("task", spark_partition_id()).toPandas()
    hot_key_pdf = ranked_pdf[ranked_pdf.key == "hot"].sort_values("id")
    assert hot_key_pdf.place.tolist() == list(range(1, 1501))
    assert hot_key_pdf.task.nunique() > 1


@pytest.mark.parametrize("share", [0.0, 0.25, 0.5, 0.9, 1.0])
def test_quantiles_are_exact(skewed, share):
    counts_df = ordering.cumulative_value_counts(skewed, ["key"], "x")
    quantiles_df = counts_df.groupBy("key").agg(
        ordering.interpolated_quantile(share), ordering.nearest_quantile(share)
    )
    values_by_key = dict(
        skewed.groupBy("key").agg(sort_array(collect_list("x"))).collect()
    )
    for key, interpolated, nearest in quantiles_df.collect():
        assert interpolated == pytest.approx(np.quantile(values_by_key[key], share))
        assert (
            nearest
            == values_by_key[key][int((len(values_by_key[key]) - 1) * share + 0.5)]
        )


def test_ks_distances_are_exact_within_dense_buckets(spark):
    rng = np.random.default_rng(0)
    is_first = np.arange(3000) % 3 == 0
    columns = {
        "one_bucket": 1000 + rng.random(3000),
        "both_signs": rng.normal(size=3000) * 10.0 ** rng.integers(-30, 30, 3000),
        "ties": rng.choice([-np.inf, -1.0, -0.0, 0.0, 1.0, 1.001, np.nan], 3000),
        "one_side": np.where(is_first, 1.0, np.nan),
    }
    pdf = pd.DataFrame(columns).astype(np.float32)
    df = spark.createDataFrame(pdf.assign(is_first=is_first)).replace(
        float("nan"), None
    )
    actual = sorted(ks_distances(df, list(columns), col("is_first")).collect())
    for (_, n, m, distance), name in zip(actual, columns, strict=True):
        first_sample, second_sample = (
            np.sort(pdf[name][mask].dropna()) for mask in (is_first, ~is_first)
        )
        points = np.append(first_sample, second_sample)
        assert (n, m) == (len(first_sample), len(second_sample))
        cdf_diffs = first_sample.searchsorted(
            points, "right"
        ) / n - second_sample.searchsorted(points, "right") / max(m, 1)
        assert distance == (np.abs(cdf_diffs).max() if m else None)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_over_broadcast_limit_uses_salted_join(spark, skewed, monkeypatch, how):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    lookup_df = skewed.where("key != '7'").groupBy("key").count()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined_df = joins.join_lookup(skewed, lookup_df, ["key"], "id", how)
        assert_tables_equal(joined_df, skewed.join(lookup_df, "key", how))
        joined_pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
        assert joined_pdf[joined_pdf.key == "hot"].task.nunique() > 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("bound", [0, 1000])
def test_join_large_table_keeps_unmatched_rows(spark, skewed, monkeypatch, bound):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", bound)
    small_df = spark.range(2995, 3005)
    assert_tables_equal(
        joins.join_large_table(small_df, skewed, "id"),
        small_df.join(skewed, "id", "left"),
    )


def test_highly_compressible_table_size_is_not_underestimated(spark):
    zeros_df = spark.range(5_000).select(
        "id", array_repeat(lit(0.0), 1_000).alias("evidence")
    )
    assert joins.estimate_memory_bytes(zeros_df) > 5_000 * 8_000
    assert not joins.LookupTable.of(zeros_df).is_small
    assert joins.LookupTable.of(zeros_df.where("id < 10")).is_small
