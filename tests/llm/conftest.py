"""Fixtures for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pytest


@pytest.fixture
def small_batches(
    set_option: Callable[[str, str], None], many_partitions: None
) -> None:
    """Split small tables across multiple tasks and Arrow batches to mimic large tables."""
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "37")


@pytest.fixture
def no_python_in_tasks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail as soon as any Python function is serialized for the executors."""

    def fail_on_serialize(*args: object) -> None:
        raise AssertionError("A Python function was sent to the executors.")

    monkeypatch.setattr("pyspark.core.rdd._prepare_for_python_RDD", fail_on_serialize)
