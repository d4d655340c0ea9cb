"""Null, distinct and type profiles of a table's columns and of its product attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    posexplode,
    sha2,
    struct,
    to_json,
    transform,
    trim,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from aislekit.functions import measures
from aislekit.operators.attributes import attribute_groups
from aislekit.operators.columns import quoted, build_zero_counts
from aislekit.operators.ordering import rank_by_count
from aislekit.schemas import MIN_STABLE_CLASS_SIZE

MAX_WELL_FILLED_NULL_PERCENT = 90
DIGEST_BYTES = 32
# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def preview(df: DataFrame, id_column: str, limit: int) -> DataFrame:
    """Return the rows with the lowest ids. Collecting the ids first lets the scan skip most data in other columns."""
    lowest_ids = [row[0] for row in df.select(id_column).orderBy(id_column).take(limit)]
    return df.filter(col(id_column).isin(lowest_ids))


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact null and distinct counts for several columns in one scan. Null counts as a distinct value."""
    types = dict(df.dtypes)
    values = df.select(
        posexplode(array(*[_distinct_key(df, name) for name in columns])).alias(
            "place", "value"
        )
    )
    counts = (
        values.groupBy("place", "value")
        .count()
        .union(build_zero_counts(df.sparkSession, len(columns)))
    )
    totals = counts.groupBy("place").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(col("value").isNull(), col("count")).otherwise(0)).alias(
            "null_count"
        ),
        count_if(col("count") > 0).alias("distinct_count"),
    )
    return totals.select(
        lit(list(columns))[col("place")].alias("column_name"),
        lit([types[name] for name in columns])[col("place")].alias("data_type"),
        "null_count",
        try_divide(100 * col("null_count"), "row_count").alias("null_percentage"),
        "distinct_count",
        try_divide(100 * col("distinct_count"), "row_count").alias(
            "distinct_percentage"
        ),
    )


def _to_canonical_string(df: DataFrame, name: str) -> Column:
    """Convert a column to strings that are equal exactly when its values are. Adding 0 normalizes -0.0 to 0.0."""
    value = col(quoted(name))
    type_name = df.schema[name].dataType.typeName()
    if type_name in ("array", "struct", "map"):
        return to_json(value)
    return (value + 0 if type_name in ("double", "float") else value).cast("string")


def _distinct_key(df: DataFrame, name: str) -> Column:
    """Build a distinct-count key, replacing long values with their SHA-256 to avoid shuffling long text."""

    def hash_if_long(value: Column) -> Column:
        return when(length(value) < DIGEST_BYTES, value).otherwise(
            unhex(sha2(value, 256))
        )

    return transform(
        array(_to_canonical_string(df, name).cast("binary")), hash_if_long
    )[0]


def attribute_nulls(products: DataFrame) -> DataFrame:
    """Count the products with a null or missing value for each raw attribute key."""
    total = products.count()
    non_null_keys = array_distinct(
        F.filter("details", lambda entry: entry["value"].isNotNull())["key"]
    )
    null_keys = F.filter("details", lambda entry: entry["value"].isNull())["key"]
    key_arrays = products.select(
        posexplode(array(null_keys, non_null_keys)).alias("filled", "keys")
    )
    keys = key_arrays.select("filled", explode("keys").alias("attribute_key"))
    return _with_null_percentages(
        keys.groupBy("attribute_key").agg(
            (total - F.sum("filled")).alias("null_count")
        ),
        total,
    )


def _with_null_percentages(null_counts: DataFrame, total: int) -> DataFrame:
    return null_counts.select(
        "*",
        (100 * col("null_count") / total).alias("null_percentage"),
        (100 * col("null_count") <= MAX_WELL_FILLED_NULL_PERCENT * total).alias(
            "well_filled"
        ),
    )


def attribute_profile(products: DataFrame) -> DataFrame:
    """Compute :func:`attribute_nulls` and exact distinct counts in the same scan. Null counts as a distinct value."""
    total = products.count()
    groups = attribute_groups(products, name_of=lambda key: key)
    values = groups.groupBy(
        col("attribute").alias("attribute_key"), col("items")[0]["value"].alias("value")
    )
    non_null_count = F.sum(when(col("value").isNotNull(), col("count")).otherwise(0))
    distinct_count = count("value") + (non_null_count < total).cast("bigint")
    aggregates = (total - non_null_count).alias("null_count"), distinct_count.alias(
        "distinct_count"
    )
    counts = _with_null_percentages(
        values.count().groupBy("attribute_key").agg(*aggregates), total
    )
    return counts.withColumn("distinct_percentage", 100 * col("distinct_count") / total)


def infer_attribute_types(products: DataFrame) -> DataFrame:
    """Infer the type of each attribute value from its text, and count values per attribute and type."""
    entries = (
        products.select(inline("details"))
        .toDF("attribute_key", "value")
        .withColumn("value", trim("value"))
    )
    value = col("value")
    inferred_type = (
        when(value.isNull(), "null")
        .when(value == "", "empty")
        .when(value.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), "number")
        .when(value.rlike(r"\A[0-9]+(\.[0-9]+)? ?[A-Za-z]"), "measure")
        .when(value.rlike(r"(?s)\A(\{.*\}|\[.*\])\z"), "json")
        .when(measures.parse_flag(value).isNotNull(), "boolean")
        .when(measures.parse_date(value).isNotNull(), "date")
        .otherwise("text")
    )
    return entries.groupBy("attribute_key", inferred_type.alias("value_kind")).agg(
        count("*").alias("value_count")
    )


def approximate_distinct_counts(
    products: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Estimate distinct counts of columns and attributes. Only fixed-size HyperLogLog sketches are shuffled."""

    def hash_entry(scope: str, name: Column, value: Column) -> Column:
        digest = transform(
            array(value), lambda text: when(text.isNotNull(), xxhash64(text))
        )[0]
        return struct(
            lit(scope).alias("scope"), name.alias("name"), digest.alias("digest")
        )

    column_hashes = array(
        *[
            hash_entry("column", lit(name), _to_canonical_string(products, name))
            for name in columns
        ]
    )
    attribute_hashes = transform(
        "details", lambda entry: hash_entry("attribute", entry["key"], entry["value"])
    )
    hashes = products.select(
        inline(concat(column_hashes, coalesce(attribute_hashes, array())))
    )
    return hashes.groupBy("scope", "name").agg(
        count("digest").alias("value_count"),
        hll_sketch_estimate(hll_sketch_agg("digest", SKETCH_BITS)).alias(
            "distinct_estimate"
        ),
    )


def category_sizes(products: DataFrame) -> DataFrame:
    """Compute the product count, percentage and rank of every category, including null."""
    counts = products.groupBy("category").agg(count("*").alias("product_count"))
    has_enough_examples = col("category").isNotNull() & (
        col("product_count") >= MIN_STABLE_CLASS_SIZE
    )
    return rank_by_count(counts, [], "product_count", "category").select(
        "category",
        "product_count",
        (100 * col("product_count") / col("count_total")).alias("total_percentage"),
        col("count_rank").cast("int").alias("size_rank"),
        has_enough_examples.alias("enough_examples"),
    )
