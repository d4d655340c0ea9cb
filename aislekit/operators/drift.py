"""Statistical tests for drift between a model's training data and new data."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from aislekit.functions.dates import utc_week
from aislekit.functions.names import present_attributes
from aislekit.functions.numbers import (
    CHI_SQUARE_CRITICAL,
    finite_or_null,
    ratio_or_zero,
)
from aislekit.operators.columns import as_array
from aislekit.operators.distances import ks_distances
from aislekit.operators.moments import Moments, moments_by
from aislekit.operators.ordering import cumulative_value_counts

PSI_BINS = 10
PSI_MIN_PROPORTION = 0.0001
PSI_ALERT_THRESHOLD = 0.2
# Critical value coefficient for the two-sample Kolmogorov-Smirnov test at the 5% significance level.
KS_COEFFICIENT = 1.358
CORRELATION_ALERT_THRESHOLD = 0.2


def compute_weekly_price_psi(
    products_df: DataFrame, listings_df: DataFrame
) -> DataFrame:
    """Compute the weekly population stability index (PSI) over catalog price deciles plus a missing-price bin."""
    cumulative_df = cumulative_value_counts(
        products_df.withColumn("field", lit("price")),
        ["field"],
        finite_or_null("price"),
    )
    decile_conditions = [
        col("n_through") * PSI_BINS >= col("n_total") * decile
        for decile in range(1, PSI_BINS)
    ]
    bin_edges = cumulative_df.agg(
        *[F.min(when(condition, col("value"))) for condition in decile_conditions]
    ).first()
    decile_index = sum(
        ((col("price") > edge).cast("int") for edge in bin_edges if edge is not None),
        lit(0),
    )
    price_bin = (
        when(finite_or_null("price").isNull(), PSI_BINS)
        .otherwise(decile_index)
        .alias("bin")
    )
    proportions = [
        greatest(avg((col("bin") == bin_index).cast("int")), lit(PSI_MIN_PROPORTION))
        for bin_index in range(PSI_BINS + 1)
    ]
    baseline = products_df.select(price_bin).agg(*proportions).first()
    psi = sum(
        (actual - expected) * log(actual / expected)
        for actual, expected in zip(proportions, baseline)
    )
    week = utc_week("listed_at").alias("week_start")
    binned_df = listings_df.dropna(subset="listed_at").select(
        "listing_id", week, price_bin
    )
    weekly_df = (
        binned_df.distinct()
        .groupBy("week_start")
        .agg(count("*").alias("listing_count"), psi.alias("psi"))
    )
    return weekly_df.withColumn("drifted", col("psi") > PSI_ALERT_THRESHOLD)


def detect_distribution_drift(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Run a Kolmogorov-Smirnov test between labeled and unlabeled rows for each feature."""
    ks_df = ks_distances(df, features, col("category").isNotNull()).withColumnRenamed(
        "distance", "ks_statistic"
    )
    n = col("n").cast("double")
    m = col("m").cast("double")
    critical_value = KS_COEFFICIENT * sqrt(try_divide(n + m, n * m))
    return ks_df.select(
        lit(np.array(features))[col("feature").cast("int")].alias("feature_name"),
        col("n").alias("labeled_count"),
        col("m").alias("unlabeled_count"),
        "ks_statistic",
        critical_value.alias("critical_value"),
        coalesce(col("ks_statistic") > critical_value, lit(False)).alias("drifted"),
    )


def detect_presence_drift(products_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Compare each attribute's presence rate between listings and the catalog using Pearson's chi-square test."""
    num_products = float(products_df.count())
    num_listings = float(listings_df.select("listing_id").distinct().count())
    listing_attributes_df = listings_df.select(
        "listing_id", present_attributes().alias("present")
    ).distinct()
    occurrences_df = products_df.select(
        lit(True).alias("in_catalog"), explode(present_attributes()).alias("attribute")
    ).union(listing_attributes_df.select(lit(False), explode_outer("present")).dropna())
    counts_df = occurrences_df.groupBy("attribute").agg(
        count_if("in_catalog").alias("products"),
        count_if(~col("in_catalog")).alias("listings"),
    )
    num_present = col("products") + col("listings")
    total = num_products + num_listings
    cross_product_diff = col("products") * num_listings - col("listings") * num_products
    chi_square = ratio_or_zero(
        total * cross_product_diff**2,
        num_products * num_listings * num_present * (total - num_present),
    )
    return counts_df.select(
        "attribute",
        try_divide("products", lit(num_products)).alias("product_share"),
        try_divide("listings", lit(num_listings)).alias("listing_share"),
        chi_square.alias("chi_square"),
        (chi_square > CHI_SQUARE_CRITICAL).alias("drifted"),
        (col("products") == 0).alias("is_new"),
    )


def detect_correlation_drift(
    df: DataFrame, non_null_cols: Sequence[str], nullable_col: str
) -> DataFrame:
    """Compare pairwise feature correlations between labeled and unlabeled rows.

    ``non_null_cols`` must not contain nulls. Pairs involving ``nullable_col`` use only rows where it is not null.
    """
    features = sorted([*non_null_cols, nullable_col])
    group_id = 2 * col("category").isNull().cast("int") + col(
        nullable_col
    ).isNull().cast("int")
    filled_df = df.withColumn("group", group_id).fillna(0, [nullable_col])
    moments = moments_by(filled_df, "group", as_array(features))
    indices_a, indices_b = np.triu_indices(len(features), 1)
    is_nullable_pair = (indices_a == features.index(nullable_col)) | (
        indices_b == features.index(nullable_col)
    )

    def compute_correlations(is_unlabeled: int) -> pa.Array:
        non_null_moments, null_moments = (
            moments.get(2 * is_unlabeled + is_null, Moments.empty(len(features)))
            for is_null in (0, 1)
        )
        overall_corr = (non_null_moments + null_moments).correlation[
            indices_a, indices_b
        ]
        return pa.array(
            np.where(
                is_nullable_pair,
                non_null_moments.correlation[indices_a, indices_b],
                overall_corr,
            ),
            from_pandas=True,
        )

    pairs = pa.table(
        {
            "feature_a": pa.array(features).take(indices_a),
            "feature_b": pa.array(features).take(indices_b),
            "labeled_corr": compute_correlations(0),
            "unlabeled_corr": compute_correlations(1),
        }
    )
    corr_change = col("unlabeled_corr") - col("labeled_corr")
    alert = coalesce(F.abs(corr_change) > CORRELATION_ALERT_THRESHOLD, lit(False))
    return df.sparkSession.createDataFrame(pairs).withColumns(
        {"corr_change": corr_change, "alert": alert}
    )
