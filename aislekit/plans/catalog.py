"""Jobs that validate, update and enrich the training catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from aislekit.models.store import ModelStore
from aislekit.operators import catalog, market
from aislekit.session import resolve_output_folder, run_concurrently
from aislekit.sources.keyed import KeyedTable
from aislekit.sources.tables import read_table, read_tables, write_table


def validate_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the catalog into ``valid_products`` and ``rejected_products``, and return the rejection reasons."""
    folder = resolve_output_folder(spark, output_dir, "validation")
    validated = catalog.with_problems(read_table(spark, data_dir, "products"))
    is_valid = size("problems") == 0
    rejected, _ = run_concurrently(
        spark,
        lambda: write_table(validated.filter(~is_valid), folder, "rejected_products"),
        lambda: write_table(
            validated.filter(is_valid).drop("problems"), folder, "valid_products"
        ),
    )
    return rejected.select("product_id", "sku", "problems")


def remap_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each product's category through all taxonomy merges to its current name and department."""
    return catalog.remapped(*read_tables(spark, data_dir, "products", "taxonomy"))


def merge_label_feedback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync ``training_table`` with the latest review of each SKU, and return the action applied to each row.

    Subsequent runs write only the rows changed by new reviews.
    """
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'feedback')}/training_table",
        ["source", "source_id"],
    )
    inputs = read_tables(spark, data_dir, "products", "listings", "label_reviews")
    table.upsert(catalog.with_feedback(*inputs), remove_others=True)
    return table.read().select(
        "source", "source_id", "sku", "title", "category", "action"
    )


def category_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which categories have enough examples but are missing from the latest model, and which need more.

    Examples are counted after human reviews and taxonomy merges have been applied.
    """
    *inputs, taxonomy = read_tables(
        spark, data_dir, "products", "listings", "label_reviews", "taxonomy"
    )
    store = ModelStore(spark, data_dir)
    return catalog.readiness(
        catalog.with_feedback(*inputs), taxonomy, store.classes(store.latest_id()) or []
    )


def version_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently append weekly versions of the listings to ``dataset_versions``, and return the current ones.

    A week with new listings since the last run gets a new record, which supersedes the old one without
    deleting it. A training run can reference a fingerprint to identify its exact input data.
    """
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'versions')}/dataset_versions",
        ["week_start"],
    )
    table.upsert(
        catalog.weekly_versions(read_table(spark, data_dir, "listings")),
        remove_others=True,
    )
    return table.read()


def enrich_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest external rating and sales to each product by SKU, ignoring case and padding."""
    return market.with_latest_facts(
        *read_tables(spark, data_dir, "products", "market_facts")
    )


def manufacturer_market_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each manufacturer's share, rank and median price within each category."""
    return market.manufacturer_positions(read_table(spark, data_dir, "products"))


def impute_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid prices with the manufacturer or catalog median, and record which was used."""
    return market.imputed_prices(read_table(spark, data_dir, "products"))


def price_vs_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's price with its category's median and price distribution."""
    return market.price_benchmarks(read_table(spark, data_dir, "products"))
