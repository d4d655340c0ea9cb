"""Error analysis: misclassified products and error rates by attribute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, try_divide

from aislekit.functions.names import class_label, present_attributes
from aislekit.operators.attributes import presence_counts
from aislekit.operators.joins import join_large_table
from aislekit.operators.metrics import is_correct, with_class_names
from aislekit.operators.ordering import row_numbers


def review_queue(
    predictions_df: DataFrame,
    runs_df: DataFrame,
    products_df: DataFrame,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Return all high-confidence misclassifications, ranked per model by descending confidence."""
    misclassified_df = predictions_df.filter(~is_correct()).select(
        "model_id",
        "product_id",
        "y_test",
        "y_pred",
        col("y_proba")[col("y_pred")].alias("confidence"),
        col("y_proba")[col("y_test")].alias("true_probability"),
    )
    high_confidence_df = misclassified_df.filter(col("confidence") >= min_confidence)
    ranked_df = row_numbers(
        high_confidence_df, ["model_id"], [desc("confidence"), "product_id"], "place"
    )
    enriched_df = join_large_table(
        ranked_df, products_df.select("product_id", "title", "sku"), "product_id"
    )
    return with_class_names(enriched_df, runs_df).select(
        "model_id",
        "product_id",
        "place",
        class_label("y_test").alias("true_name"),
        class_label("y_pred").alias("pred_name"),
        "confidence",
        "true_probability",
        "title",
        "sku",
    )


def attribute_error_rates(
    predictions_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Compute each model's error rate on products with each attribute, and the lift over its overall error rate."""
    outcomes_df = predictions_df.select(
        "product_id", "model_id", (~is_correct()).cast("int").alias("errors")
    )
    joined_df = outcomes_df.join(
        products_df.select("product_id", present_attributes().alias("present")),
        "product_id",
    )
    error_rate = col("errors") / col("n")
    return presence_counts(joined_df, ["model_id"], ["errors"], col("present")).select(
        "model_id",
        "attribute",
        col("n").alias("row_count"),
        col("errors").alias("error_count"),
        error_rate.alias("error_rate"),
        try_divide(error_rate, col("group_errors") / col("group_n")).alias("lift"),
    )
