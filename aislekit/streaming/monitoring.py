"""Streaming monitoring of new listings and the live scoring service. Results do not depend on arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    floor,
    inline,
    length,
    lit,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
)

from aislekit.functions.dates import SECONDS_PER_DAY, utc_day
from aislekit.functions.names import class_label
from aislekit.operators.joins import salted_join
from aislekit.operators.metrics import with_class_names
from aislekit.operators.serving import answered
from aislekit.schemas import RECORD_TYPES
from aislekit.session import cached, resolve_output_folder
from aislekit.sources.keyed import BatchLog, KeyedTable
from aislekit.sources.tables import read_table, table_path
from aislekit.streaming.runner import StreamSettings

CLASS_DISTRIBUTION_WINDOW_DAYS = 7
REVIEW_WINDOW_MICROS = 7 * SECONDS_PER_DAY * 1_000_000

_REQUESTS_SCHEMA = "request_id bigint, scored_at timestamp, sku string, model_id string, predicted string, confidence double"
_REVIEWS_SCHEMA = "review_id bigint, reviewed_at timestamp, sku string, reviewed string"
_ERRORS_SCHEMA = (
    "request_id bigint, review_id bigint, sku string, model_id string, predicted string, reviewed string, "
    "confidence double"
)


def stream_null_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Upsert daily null and empty counts for each listing field into ``daily_quality``."""

    def build_quality_flags(name: str, dtype: str) -> Column:
        size = (
            array_size(name)
            if dtype.startswith("array")
            else length(name) if dtype == "string" else lit(1)
        )
        is_null = col(name).isNull()
        is_empty = size == 0
        return struct(
            lit(name).alias("column_name"),
            is_null.alias("is_null"),
            is_empty.alias("is_empty"),
        )

    listings = pace.read(spark, data_dir, "listings").select(
        "listing_id",
        "received_at",
        utc_day(coalesce("listed_at", "received_at")).alias("day"),
        array(
            *[build_quality_flags(name, dtype) for name, dtype in RECORD_TYPES.items()]
        ).alias("fields"),
    )
    daily_stats = (
        pace.once(listings, "listing_id", "received_at")
        .select("day", inline("fields"))
        .groupBy("day", "column_name")
        .agg(
            count("*").alias("row_count"),
            count_if("is_null").alias("null_count"),
            count_if("is_empty").alias("empty_count"),
        )
        .withColumn("null_rate", col("null_count") / col("row_count"))
    )
    folder = resolve_output_folder(spark, output_dir, "stream-quality")
    return pace.upsert(daily_stats, folder, "daily_quality", ["day", "column_name"])


def stream_prediction_mix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Upsert each category's share and mean confidence over seven-day windows into ``prediction_mix``.

    Windows slide by one day. The stream aggregates by day so that a request updates one state row
    instead of seven, and each micro-batch recomputes the windows containing the days it updated.
    """
    daily_stats = (
        _read_request_stream(spark, data_dir, pace)
        .groupBy(utc_day("scored_at").alias("day"), "category")
        .agg(
            count("*").alias("requests"),
            count("confidence").alias("rated"),
            F.sum("confidence").alias("confidence"),
        )
    )
    folder = resolve_output_folder(spark, output_dir, "stream-mix")
    daily_table = KeyedTable(
        spark, f"{folder}/daily_prediction_mix", ["day", "category"]
    )
    mix_table = KeyedTable(
        spark, f"{folder}/prediction_mix", ["window_start", "category"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_table.put(batch_df.withColumn("batch", lit(batch_id)), batch_id)
        windows = _explode_sliding_windows(daily_table.read())
        affected_windows = windows.filter(col("batch") == batch_id).select(
            "window_start"
        )
        mix_table.put(
            _windowed_class_distribution(
                windows.join(affected_windows, "window_start", "left_semi")
            ),
            batch_id,
        )

    pace.each_batch(daily_stats, process_batch, folder, "prediction_mix")
    return mix_table.read(
        _windowed_class_distribution(
            _explode_sliding_windows(spark.createDataFrame([], daily_stats.schema))
        ).schema
    )


def _explode_sliding_windows(daily_stats: DataFrame) -> DataFrame:
    return daily_stats.withColumn(
        "window_start",
        explode(sequence(date_sub("day", CLASS_DISTRIBUTION_WINDOW_DAYS - 1), "day")),
    )


def _windowed_class_distribution(daily_stats: DataFrame) -> DataFrame:
    window_stats = daily_stats.groupBy("window_start", "category").agg(
        F.sum("requests").alias("request_count"),
        try_divide(F.sum("confidence"), F.sum("rated")).alias("mean_confidence"),
    )
    share = col("request_count") / F.sum("request_count").over(
        Window.partitionBy("window_start")
    )
    return window_stats.select(
        "window_start",
        "category",
        "request_count",
        share.alias("share"),
        "mean_confidence",
    )


def stream_latest_category(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Upsert the latest prediction and the request count for each SKU into ``current_categories``."""
    prediction = struct("scored_at", "request_id", "model_id", "category", "confidence")
    latest_by_sku = (
        _read_request_stream(spark, data_dir, pace, col("sku") != "")
        .groupBy("sku")
        .agg(F.max(prediction).alias("newest"), count("*").alias("request_count"))
        .select("sku", "newest.*", "request_count")
        .select(
            "sku",
            "request_id",
            "scored_at",
            "model_id",
            "category",
            "confidence",
            "request_count",
        )
    )
    return pace.upsert(
        latest_by_sku,
        resolve_output_folder(spark, output_dir, "stream-categories"),
        "current_categories",
        ["sku"],
    )


def stream_misclassified(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Append predictions that a review contradicts within seven days to ``misclassifications``.

    Each micro-batch is stored, then joined to the other side's stored rows from the surrounding weeks.
    Skewed SKUs are detected on every join, so a key that becomes hot later is also salted across
    tasks. The state of a stream-stream join cannot be repartitioned this way.
    """
    folder = resolve_output_folder(spark, output_dir, "stream-errors")
    schemas = {
        "requests": _REQUESTS_SCHEMA,
        "reviews": _REVIEWS_SCHEMA,
        "misclassifications": _ERRORS_SCHEMA,
    }
    request_log, review_log, error_log = (
        BatchLog(spark, table_path(folder, name), schema)
        for name, schema in schemas.items()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            request_log.put(batch_df.dropna(subset="request_id"), batch_id)
            review_log.put(batch_df.dropna(subset="review_id"), batch_id)
            event_micros = unix_micros(coalesce("scored_at", "reviewed_at"))
            min_micros, max_micros = batch_df.agg(
                F.min(event_micros), F.max(event_micros)
            ).first()
        if min_micros is None:
            return
        time_range = [
            timestamp_micros(lit(bound))
            for bound in (
                min_micros - REVIEW_WINDOW_MICROS,
                max_micros + REVIEW_WINDOW_MICROS,
            )
        ]
        requests = request_log.read().filter(col("scored_at").between(*time_range))
        reviews = review_log.read().filter(col("reviewed_at").between(*time_range))
        is_new = col("batch") == batch_id
        new_request_errors = _find_misclassifications(requests.filter(is_new), reviews)
        error_log.put(
            new_request_errors.union(
                _find_misclassifications(
                    requests.filter(~is_new), reviews.filter(is_new)
                )
            ),
            batch_id,
        )

    prediction_stream = _read_request_stream(
        spark, data_dir, pace, col("sku").isNotNull()
    ).withColumnRenamed("category", "predicted")
    review_stream = pace.read(spark, data_dir, "label_reviews").withColumnRenamed(
        "category", "reviewed"
    )
    events = prediction_stream.unionByName(
        review_stream.dropna(subset="reviewed"), allowMissingColumns=True
    )
    pace.each_batch(events, process_batch, folder, "misclassifications")
    return error_log.read().drop("batch")


def _find_misclassifications(requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join on SKU and seven-day time bucket, so each review is compared with requests from only two buckets."""
    scored_micros = unix_micros("scored_at")
    reviewed_micros = unix_micros("reviewed_at")
    review_bucket = floor(reviewed_micros / REVIEW_WINDOW_MICROS)
    bucketed_requests = requests.drop("batch").withColumn(
        "period", floor(scored_micros / REVIEW_WINDOW_MICROS)
    )
    bucketed_reviews = reviews.drop("batch").withColumn(
        "period", explode(array(review_bucket - 1, review_bucket))
    )
    joined = salted_join(
        bucketed_requests, bucketed_reviews, ["sku", "period"], "request_id", "inner"
    )
    return joined.filter(
        (reviewed_micros - scored_micros).between(0, REVIEW_WINDOW_MICROS)
        & (col("predicted") != col("reviewed"))
    )


def _read_request_stream(
    spark: SparkSession,
    data_dir: str,
    pace: StreamSettings,
    condition: Column | None = None,
) -> DataFrame:
    """Read a deduplicated stream of answered requests, with the predicted class name as ``category``."""
    scoring_log = answered(pace.read(spark, data_dir, "scoring_log"))
    requests = pace.once(
        scoring_log if condition is None else scoring_log.filter(condition),
        "request_id",
        "scored_at",
    )
    labeled_requests = with_class_names(
        requests, read_table(spark, data_dir, "model_runs")
    )
    category = class_label("y_pred").alias("category")
    return labeled_requests.select(
        "request_id", "scored_at", "model_id", "sku", category, "confidence"
    )
