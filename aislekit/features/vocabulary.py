"""Fitted attribute and term vocabularies.

Both can grow with the catalog, so each is saved as a lookup table that can be joined at any size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    inline,
    length,
    lit,
    ln,
    size,
    sort_array,
    struct,
    unwrap_udt,
    when,
)

from aislekit.functions.names import normalize_attribute_name, present_attributes
from aislekit.functions.text import joined, terms
from aislekit.operators.columns import explode_groups
from aislekit.operators.joins import join_saved_lookup
from aislekit.operators.ordering import row_numbers
from aislekit.sources.tables import read_table, write_table

MAX_BROADCAST_CHARACTERS = 1 << 20


@dataclass(frozen=True)
class AttributeVocabulary:
    """The attribute names of a catalog, indexed from 0 in code point order and saved in ``folder``."""

    folder: str

    TABLE = "attribute_vocabulary"

    @classmethod
    def fit(cls, products: DataFrame, folder: str) -> AttributeVocabulary:
        """Index and save every distinct attribute name, including those with only null values."""
        keys_df = products.select(explode("details.key").alias("key")).distinct()
        names_df = keys_df.select(
            normalize_attribute_name(col("key")).alias("attribute"), lit(0).alias("all")
        ).distinct()
        indexed_df = row_numbers(names_df, ["all"], ["attribute"], "number")
        position = (col("number") - 1).cast("int").alias("position")
        write_table(indexed_df.select("attribute", position), folder, cls.TABLE)
        return cls(folder)

    def encode(self, rows: DataFrame, id_column: str) -> DataFrame:
        """Encode each row's attributes as a sparse binary vector: ``vocabulary_size`` and the ``present`` indices.

        The vocabulary is broadcast when it is small enough, which avoids shuffling the rows.
        """
        vocab_df = read_table(rows.sparkSession, self.folder, self.TABLE)
        vocab_size, total_chars = vocab_df.agg(
            count("*"), F.sum(length("attribute"))
        ).first()
        if vocab_size and total_chars <= MAX_BROADCAST_CHARACTERS:
            names = [
                row.attribute
                for row in sorted(vocab_df.collect(), key=lambda row: row.position)
            ]
            vectorizer = CountVectorizerModel.from_vocabulary(
                names, "names", "vector", binary=True
            )
            vectors_df = vectorizer.transform(
                rows.select(id_column, present_attributes().alias("names"))
            )
            encoded_df = vectors_df.withColumn(
                "present", unwrap_udt("vector")["indices"]
            )
        else:
            positions = sort_array(collect_set("position")).alias("present")
            encoded_df = (
                self._located(rows, [id_column]).groupBy(id_column).agg(positions)
            )
        return encoded_df.select(
            id_column, lit(vocab_size).alias("vocabulary_size"), "present"
        )

    def sort_out(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Collect ``known`` and ``unseen`` attributes, grouped by ``keep``, whose first column must be an id."""
        conditions = {
            "known": col("position").isNotNull(),
            "unseen": col("position").isNull(),
        }
        attribute_sets = {
            name: collect_set(when(cond, col("attribute")))
            for name, cond in conditions.items()
        }
        agg_exprs = [
            sort_array(attributes).alias(name)
            for name, attributes in attribute_sets.items()
        ]
        return self._located(rows, keep).groupBy(*keep).agg(*agg_exprs)

    def _located(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        attributes_df = rows.select(
            *keep, explode_outer(present_attributes()).alias("attribute")
        )
        return join_saved_lookup(
            attributes_df, self.folder, self.TABLE, ["attribute"], keep[0]
        )


@dataclass(frozen=True)
class IdfWeights:
    """The smoothed inverse document frequency of each term per text field, saved in ``folder``."""

    folder: str

    TABLE = "term_weights"

    @classmethod
    def fit(cls, products: DataFrame, folder: str) -> IdfWeights:
        """Compute each term's document frequency across products and save the IDF weights."""
        terms_df = _explode_field_terms(products, []).select(
            "text_field", explode(array_distinct("terms")).alias("term")
        )
        doc_freq_df = terms_df.groupBy("text_field", "term").agg(
            count("*").alias("product_count")
        )
        idf = ln((products.count() + 1) / (col("product_count") + 1))
        write_table(doc_freq_df.withColumn("idf", idf), folder, cls.TABLE)
        return cls(folder)

    def weigh(self, rows: DataFrame, id_column: str) -> DataFrame:
        """Compute the count and TF-IDF weight of each in-vocabulary term per row and text field."""
        grouped_df = explode_groups(
            _explode_field_terms(rows, [id_column]),
            [id_column, "text_field"],
            col("terms"),
        )
        term = col("items")[0].alias("term")
        term_count = size("items").alias("term_count")
        term_freq_df = grouped_df.select(id_column, "text_field", term, term_count)
        with_idf_df = join_saved_lookup(
            term_freq_df,
            self.folder,
            self.TABLE,
            ["text_field", "term"],
            id_column,
            "inner",
        )
        return with_idf_df.select(
            *term_freq_df.columns, (col("term_count") * col("idf")).alias("weight")
        )


def _explode_field_terms(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    texts = {
        "title": col("title"),
        "features": joined("features"),
        "description": joined("description"),
    }
    fields = [
        struct(lit(name).alias("text_field"), terms(text).alias("terms"))
        for name, text in texts.items()
    ]
    return rows.select(*keep, inline(array(*fields)))
