"""Monitoring jobs that detect data drift and model degradation in new data and the live service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislekit.operators import drift, serving
from aislekit.schemas import FEATURES, PRICE_FEATURE, VECTOR_FEATURES
from aislekit.sources.tables import read_repartitioned, read_table, read_tables


def price_psi_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly population stability index (PSI) of listing prices against the catalog, including nulls."""
    return drift.compute_weekly_price_psi(
        *read_tables(spark, data_dir, "products", "listings")
    )


def feature_ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each feature for distribution drift between training rows and new rows."""
    return drift.detect_distribution_drift(
        read_repartitioned(spark, data_dir, "feature_rows"), FEATURES
    )


def attribute_presence_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each attribute for frequency drift between the catalog and listings, and flag new attributes."""
    return drift.detect_presence_drift(
        *read_tables(spark, data_dir, "products", "listings")
    )


def correlation_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feature pairs whose correlation differs by more than 0.2 between training rows and new rows."""
    return drift.detect_correlation_drift(
        read_table(spark, data_dir, "feature_rows"), VECTOR_FEATURES, PRICE_FEATURE
    )


def class_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the monthly class distribution of served predictions with the catalog's category distribution."""
    return serving.monthly_class_distribution(
        *read_tables(spark, data_dir, "scoring_log", "model_runs", "products")
    )


def live_accuracy_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly accuracy of served predictions against later human reviews, and flag categories below 70%."""
    return serving.weekly_accuracy(
        *read_tables(spark, data_dir, "label_reviews", "scoring_log", "model_runs")
    )


def service_health_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the live service's daily throughput, failure rate, confidence and log delivery issues."""
    return serving.daily_health(read_table(spark, data_dir, "scoring_log"))


def model_rollback_advice(
    spark: SparkSession, data_dir: str, window_days: int = 14
) -> DataFrame:
    """Recommend a rollback when reviews show that a served model is significantly worse than its predecessor."""
    tables = read_tables(spark, data_dir, "label_reviews", "scoring_log", "model_runs")
    return serving.compare_live_accuracy(*tables, window_days)


def retrain_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each week whether to retrain and which triggers fired: volume, drift or accuracy."""
    table_names = ("products", "listings", "label_reviews", "scoring_log", "model_runs")
    return serving.evaluate_retrain_triggers(
        *read_tables(spark, data_dir, *table_names)
    )
