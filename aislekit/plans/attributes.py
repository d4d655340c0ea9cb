"""Jobs that turn free-form product attributes into features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, coalesce, col, lit, posexplode

from aislekit.features.attribute_components import AttributeComponents, attribute_counts
from aislekit.features.price import PriceScale
from aislekit.features.vocabulary import AttributeVocabulary
from aislekit.functions.names import present_attributes
from aislekit.operators import attributes
from aislekit.schemas import COMPONENTS, PRICE_FEATURE
from aislekit.session import cached, resolve_output_folder, run_concurrently
from aislekit.sources.tables import (
    create_local_dataframe,
    read_repartitioned,
    read_table,
    write_table,
)


def find_duplicate_attribute_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that differ only in case, spacing or punctuation, and how often their values conflict."""
    return attributes.duplicate_keys(read_repartitioned(spark, data_dir, "products"))


def merge_duplicate_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the attributes to one value per product and normalized key, without a shuffle."""
    return attributes.merged_attributes(read_repartitioned(spark, data_dir, "products"))


def attribute_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise attribute co-occurrence. High covariance indicates a redundant pair."""
    return attributes.cooccurrence(read_repartitioned(spark, data_dir, "products"))


def parse_attribute_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse attribute strings into a weight in grams, a size in centimetres, a date and a flag."""
    return attributes.typed_attributes(read_repartitioned(spark, data_dir, "products"))


def encode_attribute_presence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the catalog's attribute vocabulary, and encode each product's attributes as indices into it."""
    folder = resolve_output_folder(spark, output_dir, "vocabulary")
    vocabulary = AttributeVocabulary.fit(
        read_table(spark, data_dir, "products"), folder
    )
    return vocabulary.encode(
        read_repartitioned(spark, data_dir, "products"), "product_id"
    )


def transform_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the price scaler and attribute vocabulary on the catalog, save them and apply them to new listings."""
    folder = resolve_output_folder(spark, output_dir, "listing-transform")
    products = read_table(spark, data_dir, "products")
    run_concurrently(
        spark,
        lambda: PriceScale.fit(products).save(spark, folder),
        lambda: AttributeVocabulary.fit(products, folder),
    )
    listings = read_table(spark, data_dir, "listings").select(
        "*", PriceScale.load(spark, folder).column()
    )
    return AttributeVocabulary(folder).sort_out(listings, ["listing_id", PRICE_FEATURE])


def attribute_sparse_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit 50 sparse components on attribute presence, and return the loadings per attribute and component.

    Sparse loadings are interpretable: each component represents a few attributes that tend to co-occur.
    Also writes the fitted components and each product's component scores.
    """
    folder = resolve_output_folder(spark, output_dir, "attribute-components")
    products = read_repartitioned(spark, data_dir, "products")
    with cached(
        products.select("product_id", present_attributes().alias("present"))
    ) as presence:
        model = AttributeComponents.fit(presence)
        fitted_loadings = create_local_dataframe(
            spark,
            zip(model.attributes, model.loadings),
            "attribute string, loadings array<double>",
        )
        loadings_or_zeros = coalesce("loadings", array_repeat(lit(0.0), COMPONENTS))
        report = (
            attribute_counts(presence)
            .join(fitted_loadings, "attribute", "left")
            .withColumn("mean", col("count") / presence.count())
            .select("*", posexplode(loadings_or_zeros).alias("component", "loading"))
        )
        product_components = presence.select(
            "product_id", model.column(spark).alias("components")
        )
        return run_concurrently(
            spark,
            lambda: write_table(
                report.select("component", "attribute", "mean", "loading"),
                folder,
                "loadings",
            ),
            lambda: write_table(product_components, folder, "product_components"),
            lambda: model.save(spark, folder),
        )[0]
