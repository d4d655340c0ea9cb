"""Model registry helpers: version ids, the latest model and hyperparameter names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# A model's id is its UTC training timestamp, formatted as YYYYMMDD_HHMMSS.
TIMESTAMP_PATTERN = r"\A([0-9]{4})([0-9]{2})([0-9]{2})_([0-9]{2})([0-9]{2})([0-9]{2})\z"
TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"

HYPERPARAMETER_NAMES = (
    "n_estimators",
    "max_depth",
    "learning_rate",
    "min_child_weight",
    "gamma",
    "subsample",
    "colsample_bytree",
)


def has_timestamp_id() -> Column:
    """Return whether a run has a timestamp id. Manually named copies do not count as versions."""
    return col("model_id").rlike(TIMESTAMP_PATTERN)


def with_latest_flag(registry: DataFrame) -> DataFrame:
    """Add ``is_latest``, which is true for the most recent timestamp id."""
    latest_id = registry.filter(has_timestamp_id()).agg(F.max("model_id")).first()[0]
    return registry.withColumn("is_latest", col("model_id").eqNullSafe(latest_id))
