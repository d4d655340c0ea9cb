"""Normalization of column names, attribute keys, manufacturers and class names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    transform,
    trim,
)

# Applied after lowercasing; each matching character is replaced with an underscore.
NON_ALPHANUMERIC_PATTERN = "[^a-z0-9]"
ATTRIBUTE_PREFIX = "details_"


def normalize_column_name(name: str) -> str:
    """Normalize a column name, e.g. ``Item Weight`` to ``item_weight``."""
    return re.sub(NON_ALPHANUMERIC_PATTERN, "_", name.lower())


def normalize_attribute_name(key: Column) -> Column:
    """Convert an attribute key to its canonical name, e.g. ``Net-Weight`` to ``details_net_weight``."""
    return concat(
        lit(ATTRIBUTE_PREFIX), regexp_replace(lower(key), NON_ALPHANUMERIC_PATTERN, "_")
    )


def present_attributes(details: Column | str = "details") -> Column:
    """Return the sorted, distinct names of non-null attributes, or an empty array if there are none."""
    non_null_entries = F.filter(details, lambda entry: entry["value"].isNotNull())
    names = transform(
        non_null_entries, lambda entry: normalize_attribute_name(entry["key"])
    )
    return coalesce(sort_array(array_distinct(names)), array().cast("array<string>"))


def normalize_join_key(key: Column | str) -> Column:
    """Trim and lowercase a SKU or manufacturer. Blank values become null so they never match in a join."""
    return nullif(lower(trim(key)), lit(""))


def class_name(class_id: str, names: Column | str = "class_names") -> Column:
    """Look up a class name by id. Return null if the model's class list is missing or the id is out of range."""
    return get(names, col(class_id))


def class_label(class_id: str, names: Column | str = "class_names") -> Column:
    """Look up a class name by id, falling back to ``Unknown-<id>``."""
    return coalesce(
        class_name(class_id, names),
        concat(lit("Unknown-"), col(class_id).cast("string")),
    )


def feature_group(feature_name: Column | str = "feature_name") -> Column:
    """Extract a feature's group, e.g. ``title_emb`` from ``title_emb_7`` or ``price`` from ``price_log_norm``."""
    return regexp_extract(feature_name, "^[^_]*(_emb)?", 0)
