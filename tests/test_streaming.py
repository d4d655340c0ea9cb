"""Tests that streaming results match batch results across restarts, late data, redeliveries and batch replays."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name
from aislekit.jobs import get_reference_sql
from aislekit.models.boosting import BoostSettings
from aislekit.sources.tables import read_table
from aislekit.streaming import monitoring
from aislekit.streaming.runner import StreamSettings
from tests.odd_rows import START, make_edge_case_tables
from tests.support import assert_tables_equal, load, run_sql, write_tables

STREAMED_TABLES = ("listings", "scoring_log", "label_reviews", "feature_rows")
NUM_BATCHES = 3
FAST_SETTINGS = BoostSettings(n_estimators=40, max_depth=5, learning_rate=0.25)


def write_input_batch(input_dir: Path, batch_index: int) -> str:
    """Append one batch of out-of-order rows to each streamed table. Batch 0 also writes the static tables."""
    tables = make_edge_case_tables()
    if batch_index == 0:
        write_tables(
            input_dir,
            **{
                name: rows
                for name, rows in tables.items()
                if name not in STREAMED_TABLES
            },
        )
    return write_tables(
        input_dir,
        **{name: tables[name][batch_index::NUM_BATCHES] for name in STREAMED_TABLES},
    )


def simulate_crash_before_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    latest_commit = max(
        output_dir.glob("checkpoints/*/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    latest_commit.unlink()
    latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job",
    [
        monitoring.stream_null_rates,
        monitoring.stream_prediction_mix,
        monitoring.stream_latest_category,
        monitoring.stream_misclassified,
    ],
)
@pytest.mark.parametrize(
    "pace",
    [StreamSettings(), StreamSettings(lateness="60 days")],
    ids=["unbounded", "watermarked"],
)
def test_restarts_and_replays_do_not_change_the_result(
    spark, odd_dir, tmp_path, job, pace
):
    for batch_index in range(NUM_BATCHES):
        result = job(
            spark,
            write_input_batch(tmp_path / "in", batch_index),
            str(tmp_path / "out"),
            pace,
        )
        if batch_index == 1:
            simulate_crash_before_commit(tmp_path / "out")
    assert_tables_equal(result, run_sql(get_reference_sql(job), odd_dir))


def test_sku_that_becomes_hot_key_mid_stream_is_spread_across_tasks(
    spark, tmp_path, many_partitions, set_option
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    review = {
        "review_id": 1,
        "reviewed_at": START + timedelta(days=1),
        "sku": "A",
        "category": "Toys",
    }
    input_dir = write_tables(
        tmp_path / "in", scoring_log=[], label_reviews=[review], model_runs=[]
    )
    assert monitoring.stream_misclassified(
        spark, input_dir, str(tmp_path / "out")
    ).isEmpty()
    request = {"scored_at": START, "model_id": "m", "sku": "A", "y_pred": 0}
    write_tables(
        input_dir,
        scoring_log=[
            request | {"request_id": request_id} for request_id in range(5000)
        ],
    )
    misclassified_df = monitoring.stream_misclassified(
        spark, input_dir, str(tmp_path / "out")
    )
    assert sorted(row[:2] for row in misclassified_df.collect()) == [
        (request_id, 1) for request_id in range(5000)
    ]
    rows_per_task = [
        row["count"]
        for row in misclassified_df.withColumn("file", input_file_name())
        .groupBy("file")
        .count()
        .collect()
    ]
    assert len(rows_per_task) >= 4 and max(rows_per_task) < 2500


def test_missing_source_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no listings table"):
        monitoring.stream_null_rates(spark, str(tmp_path))


def test_drops_only_rows_older_than_watermark(spark, tmp_path):
    for listing_id, day_offset in enumerate([30, 31, 29, 0]):
        write_tables(
            tmp_path / "in",
            listings=[
                {"listing_id": listing_id, "received_at": START + timedelta(day_offset)}
            ],
        )
        settings = StreamSettings(lateness="10 days")
        null_rates_df = monitoring.stream_null_rates(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), settings
        )
    assert {(row.day - START.date()).days for row in null_rates_df.collect()} == {
        29,
        30,
        31,
    }


@pytest.mark.parametrize(
    "scored_at", [START, START.replace(month=9, day=25), START.replace(month=4, day=3)]
)
def test_seven_day_join_window_is_exact_across_dst_transitions(
    spark, tmp_path, scored_at
):
    microsecond = timedelta(microseconds=1)
    week = timedelta(hours=168)
    reviews = [
        {
            "review_id": review_id,
            "reviewed_at": scored_at + delay,
            "sku": "A",
            "category": "Toys",
        }
        for review_id, delay in enumerate(
            [-microsecond, timedelta(0), week, week + microsecond]
        )
    ]
    request = {
        "request_id": 1,
        "scored_at": scored_at,
        "model_id": "m",
        "sku": "A",
        "y_pred": 0,
    }
    input_dir = write_tables(
        tmp_path, scoring_log=[request], label_reviews=reviews, model_runs=[]
    )
    assert sorted(
        row.review_id
        for row in monitoring.stream_misclassified(spark, input_dir).collect()
    ) == [1, 2]
