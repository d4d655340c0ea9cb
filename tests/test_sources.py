"""Tests for table I/O, batch aggregation, the shared checkpoint directory and column reshaping."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pytest

from aislekit import session
from aislekit.operators import batches, columns
from aislekit.schemas import SchemaError, require_columns
from aislekit.sources import tables
from tests.support import assert_tables_equal


def test_csv_round_trip_preserves_special_characters_and_precision(spark, tmp_path):
    names = [
        None,
        "",
        " padded ",
        'a,"b"',
        "two\nlines",
        "back\\slash",
        "#hash",
        "Café 😀",
        '""',
        "null",
        "a\r\nb",
    ]
    df = tables.create_local_dataframe(
        spark,
        [(name, i / 7e5) for i, name in enumerate(names)],
        "name string, x double",
    )
    assert_tables_equal(tables.write_csv(df, str(tmp_path), "names"), df, tolerance=0)


def test_arrays_round_trip(spark, tmp_path):
    arrays = {
        "matrix": np.random.default_rng(0).random((3, 4)).T,
        "nothing": np.zeros((0, 5)),
    }
    tables.write_arrays(spark, arrays, str(tmp_path), "fitted")
    np.testing.assert_equal(tables.read_arrays(spark, str(tmp_path), "fitted"), arrays)


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    assert len(tables.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(tables.SizeLimitExceededError, match="more than 3 rows"):
        tables.collect_bounded(spark.range(4), 3, "rows")


@pytest.mark.parametrize("fan_in", [2, 32])
def test_batch_sums_are_independent_of_merge_fan_in(spark, monkeypatch, fan_in):
    def sum_by_parity(batch):
        ids = batch["id"].to_numpy()
        return {
            parity: ids[ids % 2 == parity].sum() for parity in set((ids % 2).tolist())
        }

    monkeypatch.setattr(batches, "MERGE_FAN_IN", fan_in)
    assert batches.sum_batches(spark.range(0, 7, 1, 12), sum_by_parity) == {0: 12, 1: 9}


def test_output_defaults_to_unique_path_under_checkpoint_dir(spark):
    first_path, second_path = (
        session.resolve_output_folder(spark, None, "job") for _ in range(2)
    )
    assert first_path != second_path
    assert first_path.startswith(
        spark.conf.get(session.CHECKPOINT_SETTING, None) or "file:"
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_standardizes_column_names_and_rejects_collisions(spark):
    df = spark.range(1).selectExpr("1 AS `Item Weight`", "2 AS `Größe.cm`")
    assert columns.standardize_column_names(df).columns == ["item_weight", "gr__e_cm"]
    with pytest.raises(SchemaError, match="a_b"):
        columns.standardize_column_names(df.toDF("a b", "A-B"))


def test_expanded_array_columns_collapse_in_numeric_order(spark):
    df = spark.range(2).selectExpr(
        "id", "transform(sequence(0, 11), x -> double(x + id)) AS y"
    )
    wide_df = columns.expand_array_columns(df, {"y": 12})
    assert wide_df.columns == ["id", *(f"y_{i}" for i in range(12))]
    assert_tables_equal(
        columns.collapse_to_array(wide_df.select(*sorted(wide_df.columns)), "y"), df
    )


@pytest.mark.parametrize(
    "details", ["named_struct('A b', 'x', 'c', NULL)", "map('A b', 'x', 'c', NULL)"]
)
def test_normalize_details_accepts_struct_or_map(spark, details):
    entries = (
        columns.normalize_details(spark.sql(f"SELECT {details} AS details"))
        .first()
        .details
    )
    assert [tuple(entry) for entry in entries] == [("A b", "x"), ("c", None)]


def test_schema_validation_reports_all_errors_at_once(spark):
    with pytest.raises(
        SchemaError, match="id is bigint, expected string; price is missing"
    ):
        require_columns(spark.range(1), {"id": "string", "price": None})
