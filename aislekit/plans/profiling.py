"""Data profiling jobs for the labeled catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from aislekit.operators import attributes, distributions, profiles
from aislekit.operators.columns import numeric_columns
from aislekit.session import reliable_checkpoint, resolve_output_folder
from aislekit.sources.tables import (
    create_local_dataframe,
    read_repartitioned,
    read_table,
    write_table,
    write_tables,
)

PROFILED_COLUMNS = (
    "category",
    "price",
    "title",
    "features",
    "description",
    "sku",
    "manufacturer",
)
DISTINCT_FIGURES = ("distinct_count", "distinct_percentage")
PREVIEW_ROWS = 3


def discover_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the discovery report and return its null and distinct counts per column.

    The report also includes a preview, column and attribute types, null and distinct counts per
    attribute, category sizes, price statistics and a price histogram.
    """
    folder = resolve_output_folder(spark, output_dir, "discovery")
    products = read_table(spark, data_dir, "products")

    def profile_attributes() -> DataFrame:
        """Write the attribute null profile and return the distinct counts, both from a single scan."""
        profile = reliable_checkpoint(profiles.attribute_profile(products))
        write_table(profile.drop(*DISTINCT_FIGURES), folder, "attribute_nulls")
        return profile.select("attribute_key", *DISTINCT_FIGURES)

    report = write_tables(
        spark,
        folder,
        column_profile=lambda: profiles.column_profile(products, PROFILED_COLUMNS),
        price_statistics=lambda: describe_price(spark, data_dir),
        attribute_distincts=profile_attributes,
        attribute_types=lambda: profiles.infer_attribute_types(products),
        price_histogram=lambda: price_histogram(spark, data_dir),
        category_distribution=lambda: profiles.category_sizes(products),
        preview=lambda: profiles.preview(products, "product_id", PREVIEW_ROWS),
        column_types=lambda: create_local_dataframe(
            spark, products.dtypes, "column_name string, data_type string"
        ),
    )
    return report["column_profile"]


def attribute_value_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which attributes store numbers, measurements, dates or booleans as strings and are worth parsing."""
    return profiles.infer_attribute_types(
        read_repartitioned(spark, data_dir, "products")
    )


def attribute_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of each attribute key; ``well_filled`` keys are at most 90% null."""
    return profiles.attribute_nulls(read_table(spark, data_dir, "products"))


def attribute_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct values per attribute key to distinguish identifiers from categorical attributes."""
    profile = profiles.attribute_profile(
        read_repartitioned(spark, data_dir, "products")
    )
    return profile.select("attribute_key", *DISTINCT_FIGURES)


def attribute_coverage_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attribute coverage per category; a ``lift`` above 1 means higher coverage than overall."""
    return attributes.coverage_by_category(
        read_repartitioned(spark, data_dir, "products")
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of all columns and attributes in one scan, without shuffling values."""
    return profiles.approximate_distinct_counts(
        read_repartitioned(spark, data_dir, "products"), PROFILED_COLUMNS
    )


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's size, share and rank, and whether it has the 300 examples required for training."""
    return profiles.category_sizes(read_table(spark, data_dir, "products"))


def describe_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price statistics: count, null count, mean, standard deviation, min, max and quartiles."""
    return distributions.describe(
        read_table(spark, data_dir, "products"), ["price"]
    ).drop("column_name")


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the :func:`describe_price` statistics per engineered feature, to spot constant or badly scaled ones."""
    features_df = read_repartitioned(spark, data_dir, "feature_rows").drop("row_id")
    return distributions.describe_floats(features_df, numeric_columns(features_df))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price histogram with 20 equal-width bins."""
    bins = distributions.histogram(read_table(spark, data_dir, "products"), "price")
    return bins.withColumnRenamed("row_count", "product_count")


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of all prices at 100 points, as used in a violin plot."""
    return distributions.density(read_table(spark, data_dir, "products"), "price")


def price_outliers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price box plot statistics for the whole catalog and for each category."""
    scoped_df = read_table(spark, data_dir, "products").withColumn(
        "scope", explode(lit(["all", "category"]))
    )
    is_category_scope = col("scope") == "category"
    filtered_df = scoped_df.filter(~is_category_scope | col("category").isNotNull())
    keyed_df = filtered_df.withColumn(
        "category", when(is_category_scope, col("category"))
    )
    return distributions.box_plot_stats(keyed_df, ["scope", "category"], "price")


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven price percentiles per category, each within 0.1% of its true rank."""
    labeled_df = read_table(spark, data_dir, "products").filter(
        col("category").isNotNull()
    )
    return distributions.approximate_percentiles(
        labeled_df, ["category"], "price", (1, 5, 25, 50, 75, 95, 99)
    )
