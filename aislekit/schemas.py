"""Input table schemas and engineered feature column definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame

SEED = 42
# With fewer examples than this, a category's F1 score is unstable.
MIN_STABLE_CLASS_SIZE = 300

# Class lists and model lists are held in memory, so their lengths are checked against these limits.
MAX_CLASSES = 100_000
MAX_MODELS = 100_000

RECORD_TYPES = {
    "price": "double",
    "title": "string",
    "features": "array<string>",
    "description": "array<string>",
    "details": "array<struct<key:string,value:string>>",
    "sku": "string",
    "manufacturer": "string",
}
RECORD_FIELDS = tuple(RECORD_TYPES)

COMPONENTS = 50
PRICE_FEATURE = "price_log_norm"
VECTOR_GROUPS = ("details", "title_emb", "features_emb", "desc_emb")
VECTOR_FEATURES = tuple(
    f"{group}_{index}" for group in VECTOR_GROUPS for index in range(COMPONENTS)
)
FEATURES = (PRICE_FEATURE, *VECTOR_FEATURES)

TREE_NODE = "struct<feature:string,threshold:float,if_less:int,if_not:int,if_null:int,leaf:double,cover:double>"

_RECORD = ", ".join(f"{name} {dtype}" for name, dtype in RECORD_TYPES.items())

TABLES = {
    "products": f"product_id bigint, category string, {_RECORD}",
    "listings": f"listing_id bigint, listed_at timestamp, received_at timestamp, {_RECORD}",
    "feed_files": "file_name string, delivered_at timestamp, body string",
    "text_vectors": "product_id bigint, text_field string, embedding array<float>",
    "feature_rows": "row_id bigint, category string, "
    + ", ".join(f"{name} float" for name in FEATURES),
    "model_runs": "model_id string, class_names array<string>, metadata string",
    "model_trees": f"tree_id bigint, model_id string, class_index int, boost_round int, nodes array<{TREE_NODE}>",
    "holdout_predictions": "product_id bigint, model_id string, y_test int, y_pred int, y_proba array<double>",
    "scoring_log": (
        "request_id bigint, scored_at timestamp, logged_at timestamp, model_id string, sku string, "
        "y_pred int, confidence double"
    ),
    "label_reviews": "review_id bigint, reviewed_at timestamp, sku string, category string",
    "market_facts": "fact_id bigint, sku string, observed_at timestamp, rating double, units_sold bigint",
    "taxonomy": "category string, department string, merged_into string",
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


class NoLabelsError(ValueError):
    """Raised when there are no labeled rows to fit a model on."""

    def __str__(self) -> str:
        return "There are no labeled rows to train on."


def require_columns(df: DataFrame, expected_types: dict[str, str | None]) -> None:
    """Raise :class:`SchemaError` unless ``df`` has the expected columns and types; ``None`` accepts any type."""
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"{name} is {actual_types[name]}, expected {dtype}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, dtype in expected_types.items()
        if name not in actual_types or dtype not in (None, actual_types[name])
    ]
    if errors:
        raise SchemaError("; ".join(errors))
