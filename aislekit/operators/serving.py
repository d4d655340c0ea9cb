"""Monitoring metrics for the live service, computed from its scoring log and label reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    lag,
    lit,
    size,
    struct,
    try_divide,
    unix_micros,
    when,
)

from aislekit.functions.dates import SECONDS_PER_DAY, utc_day, utc_month, utc_week
from aislekit.functions.names import class_label, class_name
from aislekit.functions.numbers import CHI_SQUARE_CRITICAL, ratio_or_zero
from aislekit.operators.joins import join_lookup
from aislekit.operators.metrics import with_class_names
from aislekit.operators.ordering import running_max
from aislekit.session import reliable_checkpoint
from aislekit.sources.tables import collect_bounded

MAX_MONTHS = 120_000
LATE_AFTER_SECONDS = 3600
MIN_REVIEWS_FOR_ALERT = 5
CATEGORY_ACCURACY_ALERT_THRESHOLD = 0.7

RETRAIN_GROWTH_THRESHOLD = 0.2
RETRAIN_NULL_PRICE_DRIFT_THRESHOLD = 0.1
RETRAIN_ACCURACY_THRESHOLD = 0.8


def answered(log: DataFrame) -> DataFrame:
    """Filter the scoring log to requests that returned a prediction."""
    return log.filter(col("y_pred").isNotNull())


def daily_health(log: DataFrame) -> DataFrame:
    """Aggregate requests, failures, mean confidence, late arrivals and redeliveries per UTC day and model."""
    is_late = (
        unix_micros("logged_at") - unix_micros("scored_at")
        > LATE_AFTER_SECONDS * 1_000_000
    )
    day = utc_day("scored_at").alias("day")
    requests = log.groupBy(
        "request_id", day, "model_id", "y_pred", "confidence", is_late.alias("is_late")
    ).count()
    failed_count = count_if(col("y_pred").isNull())
    return requests.groupBy("day", "model_id").agg(
        count("*").alias("request_count"),
        failed_count.alias("failed_count"),
        (failed_count / count("*")).alias("failure_rate"),
        avg("confidence").alias("mean_confidence"),
        count_if("is_late").alias("late_count"),
        count_if(col("count") > 1).alias("redelivered_count"),
    )


def monthly_class_distribution(
    log: DataFrame, runs: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare each month's predicted category distribution with the training catalog's distribution."""
    requests = answered(log).select(
        "request_id", utc_month("scored_at").alias("month_start"), "model_id", "y_pred"
    )
    class_counts = reliable_checkpoint(
        requests.distinct().groupBy("month_start", "model_id", "y_pred").count()
    )
    months = [
        month
        for (month,) in collect_bounded(
            class_counts.select("month_start").distinct(), MAX_MONTHS, "months"
        )
    ]
    live_counts = with_class_names(class_counts, runs).select(
        "month_start",
        class_label("y_pred").alias("category"),
        col("count").alias("live"),
        lit(0).alias("trained"),
    )
    catalog_counts = products.dropna(subset="category").groupBy("category").count()
    training_counts = catalog_counts.select(
        explode(lit(months).cast("array<date>")), "category", lit(0), "count"
    )
    counts = (
        live_counts.union(training_counts)
        .groupBy("month_start", "category")
        .sum("live", "trained")
    )
    month_window = Window.partitionBy("month_start")
    live_share, training_share = (
        ratio_or_zero(column, F.sum(column).over(month_window))
        for column in ("request_count", "trained")
    )
    return counts.toDF("month_start", "category", "request_count", "trained").select(
        "month_start",
        "category",
        "request_count",
        live_share.alias("live_share"),
        training_share.alias("training_share"),
        (live_share - training_share).alias("share_change"),
    )


def join_reviews_to_predictions(reviews: DataFrame, log: DataFrame) -> DataFrame:
    """Return each labeled review's timestamp (``at``) and ``category`` with the SKU's latest prediction at that time.

    This as-of join unions requests and reviews into one timeline per SKU and forward-fills the latest
    prediction, which avoids a many-to-many join on SKU. Requests for SKUs without a review are
    filtered out first.
    """
    labeled_reviews = reviews.dropna(subset="category").select(
        "sku", col("reviewed_at").alias("at"), "review_id", "category"
    )
    reviewed_sku_log = join_lookup(
        answered(log),
        labeled_reviews.select("sku").distinct(),
        ["sku"],
        "request_id",
        "left_semi",
    )
    prediction = struct("scored_at", "request_id", "model_id", "y_pred").alias("answer")
    requests = reviewed_sku_log.select(
        "sku", col("scored_at").alias("at"), "request_id", prediction
    )
    events = requests.unionByName(labeled_reviews, allowMissingColumns=True)
    # Nulls sort first, so requests (null review_id) precede reviews with the same timestamp.
    timeline = running_max(events, ["sku"], ["at", "review_id", "request_id"], "answer")
    return timeline.dropna(subset=["review_id", "answer"]).select(
        "review_id", "at", "category", "answer.*"
    )


def count_reviewed_predictions(
    reviews: DataFrame, log: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count the rows of :func:`join_reviews_to_predictions` by week, reviewed category, model and prediction."""
    week = utc_week("at").alias("week_start")
    return with_class_names(
        join_reviews_to_predictions(reviews, log)
        .groupBy(week, "category", "model_id", "y_pred")
        .count(),
        runs,
    )


def weekly_accuracy(reviews: DataFrame, log: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute live prediction accuracy against reviews, per week and reviewed category."""
    correct_count = when(
        class_label("y_pred") == col("category"), col("count")
    ).otherwise(0)
    weekly_stats = (
        count_reviewed_predictions(reviews, log, runs)
        .groupBy("week_start", "category")
        .agg(
            F.sum("count").alias("review_count"),
            F.sum(correct_count).alias("right_count"),
        )
        .withColumn("accuracy", col("right_count") / col("review_count"))
    )
    should_alert = (col("review_count") >= MIN_REVIEWS_FOR_ALERT) & (
        col("accuracy") < CATEGORY_ACCURACY_ALERT_THRESHOLD
    )
    return weekly_stats.withColumn("alert", should_alert)


def compare_live_accuracy(
    reviews: DataFrame, log: DataFrame, runs: DataFrame, window_days: int
) -> DataFrame:
    """Compare each served model's reviewed accuracy with the previous model's using Pearson's chi-square test.

    Uses the model's predictions in the ``window_days`` after its first request and the previous model's in
    the ``window_days`` before it, so that gradual drift is not attributed to the newer model. Predictions
    without a class name cannot be evaluated and are only counted. ``roll_back`` is null unless both models
    have evaluated predictions.
    """
    first_requests = log.groupBy("model_id").agg(
        F.min("scored_at").alias("handover_at")
    )
    previous_model_id = lag("model_id").over(Window.orderBy("handover_at", "model_id"))
    cutovers = reliable_checkpoint(
        first_requests.withColumn("previous_model_id", previous_model_id)
    )
    exploded_model_id = explode(array("model_id", "previous_model_id")).alias(
        "model_id"
    )
    cutover_models = cutovers.select(
        col("model_id").alias("successor"), "handover_at", exploded_model_id
    )
    days_since_cutover = (unix_micros("scored_at") - unix_micros("handover_at")) / (
        SECONDS_PER_DAY * 1_000_000
    )
    is_new_model = col("model_id") == col("successor")
    reviewed_predictions = join_lookup(
        join_reviews_to_predictions(reviews, log),
        cutover_models,
        ["model_id"],
        "review_id",
        "inner",
    )
    window_predictions = reviewed_predictions.filter(
        floor(days_since_cutover / window_days) == when(is_new_model, 0).otherwise(-1)
    )
    prediction_counts = with_class_names(
        window_predictions.groupBy(
            "successor", "model_id", "y_pred", "category"
        ).count(),
        runs,
    )

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    predicted_label = class_name("y_pred")
    aggregations = {
        "review_count": sum_counts_if(is_new_model & predicted_label.isNotNull()),
        "right": sum_counts_if(is_new_model & (predicted_label == col("category"))),
        "previous_review_count": sum_counts_if(
            ~is_new_model & predicted_label.isNotNull()
        ),
        "previous_right": sum_counts_if(
            ~is_new_model & (predicted_label == col("category"))
        ),
        "unnamed_count": sum_counts_if(predicted_label.isNull()),
    }
    model_totals = (
        prediction_counts.groupBy("successor")
        .agg(*aggregations.values())
        .toDF("model_id", *aggregations)
    )
    n, correct, previous_n, previous_correct, _ = map(col, aggregations)
    accuracy = try_divide(correct, n)
    previous_accuracy = try_divide(previous_correct, previous_n)
    pooled = (correct + previous_correct) / (n + previous_n)
    gain = accuracy - previous_accuracy
    chi_square = when(
        gain.isNotNull(),
        ratio_or_zero(gain**2, pooled * (1 - pooled) * (1 / n + 1 / previous_n)),
    )
    cutover_stats = cutovers.join(model_totals, "model_id", "left").fillna(
        0, list(aggregations)
    )
    return cutover_stats.select(
        "model_id",
        "handover_at",
        "review_count",
        accuracy.alias("accuracy"),
        "previous_model_id",
        "previous_review_count",
        previous_accuracy.alias("previous_accuracy"),
        "unnamed_count",
        chi_square.alias("chi_square"),
        ((chi_square > CHI_SQUARE_CRITICAL) & (gain < 0)).alias("roll_back"),
    )


def evaluate_retrain_triggers(
    products: DataFrame,
    listings: DataFrame,
    reviews: DataFrame,
    log: DataFrame,
    runs: DataFrame,
) -> DataFrame:
    """Flag the weeks in which data growth, null price rate drift or low live accuracy triggers retraining."""
    null_price_flag = col("price").isNull().cast("int").alias("unpriced")
    catalog_size, baseline_null_rate = products.agg(
        count("*"), avg(null_price_flag)
    ).first()
    distinct_listings = listings.select(
        "listing_id", utc_week("received_at").alias("week_start"), null_price_flag
    ).distinct()
    weekly_stats = distinct_listings.groupBy("week_start").agg(
        count("*").alias("n"), avg("unpriced").alias("unpriced")
    )
    correct_count = when(
        class_name("y_pred") == col("category"), col("count")
    ).otherwise(0)
    prediction_counts = count_reviewed_predictions(reviews, log, runs)
    accuracy = prediction_counts.groupBy("week_start").agg(
        (F.sum(correct_count) / F.sum("count")).alias("accuracy")
    )
    signals = weekly_stats.join(accuracy, "week_start", "left").select(
        "week_start",
        try_divide(
            F.sum("n").over(Window.orderBy("week_start")), lit(catalog_size)
        ).alias("growth"),
        (col("unpriced") - lit(baseline_null_rate)).alias("null_price_gap"),
        "accuracy",
    )
    triggers = {
        "volume": F.round("growth", 9) > RETRAIN_GROWTH_THRESHOLD,
        "drift": F.abs(F.round("null_price_gap", 9))
        > RETRAIN_NULL_PRICE_DRIFT_THRESHOLD,
        "accuracy": F.round("accuracy", 9) < RETRAIN_ACCURACY_THRESHOLD,
    }
    reasons = array_compact(
        array(*[when(condition, name) for name, condition in triggers.items()])
    )
    return signals.withColumn("reasons", reasons).withColumn(
        "retrain", size("reasons") > 0
    )
