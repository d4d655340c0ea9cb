"""Dictionary matching of catalog attribute values, such as manufacturers and colours, in free text.

The dictionary is a table, so it can be any size. The first join looks up the lengths of the phrases that start
with each term, and the second matches only n-grams of those lengths against the dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    size,
    split,
    struct,
)

from aislekit.functions.names import present_attributes
from aislekit.functions.text import terms
from aislekit.operators.attributes import merged_attributes
from aislekit.operators.joins import join_saved_lookup, join_lookup
from aislekit.sources.tables import read_table, write_table

MIN_PRODUCTS = 5


@dataclass(frozen=True)
class PhraseDictionary:
    """A lookup table, saved in ``folder``, that maps each ``phrase`` to its most common ``attribute``."""

    folder: str

    TABLE = "known_phrases"

    @classmethod
    def fit(
        cls, products: DataFrame, folder: str, min_products: int = MIN_PRODUCTS
    ) -> PhraseDictionary:
        """Save values that contain a letter and occur under one attribute in at least ``min_products`` products."""
        values_df = merged_attributes(products).select(
            "attribute", array_join(terms("value"), " ").alias("phrase")
        )
        counts_df = (
            values_df.groupBy("phrase", "attribute")
            .count()
            .filter(col("count") >= min_products)
        )
        top_attribute = min_by("attribute", struct(-col("count"), "attribute")).alias(
            "attribute"
        )
        write_table(
            counts_df.filter(col("phrase").rlike(r"\p{L}"))
            .groupBy("phrase")
            .agg(top_attribute),
            folder,
            cls.TABLE,
        )
        return cls(folder)

    def mentions(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return ``mention_count`` per row and matched phrase, and flag whether the row lacks that attribute.

        Each title, bullet point and paragraph is searched separately. Matches nested in a longer match are dropped.
        """
        phrase_terms = split("phrase", " ")
        phrases_df = read_table(df.sparkSession, self.folder, self.TABLE)
        prefix_index_df = phrases_df.groupBy(phrase_terms[0].alias("term")).agg(
            collect_set(size(phrase_terms)).alias("lengths")
        )

        text_arrays = [coalesce(name, array()) for name in ("features", "description")]
        texts_df = df.select(
            id_column,
            posexplode(concat(array("title"), *text_arrays)).alias("text_no", "text"),
        )
        terms_df = texts_df.withColumn("terms", terms("text")).select(
            "*", posexplode_outer("terms").alias("start", "term")
        )
        max_phrase_length = phrases_df.agg(F.max(size(phrase_terms))).first()[0] or 0
        lookahead_df = terms_df.withColumn(
            "terms", F.slice("terms", col("start") + 1, max_phrase_length)
        ).drop("text")
        candidates_df = join_lookup(
            lookahead_df, prefix_index_df, ["term"], id_column, "inner"
        ).withColumn("length", explode("lengths"))
        phrase = array_join(F.slice("terms", 1, col("length")), " ").alias("phrase")
        end = (col("start") + col("length")).alias("end")
        ngrams_df = candidates_df.filter(col("length") <= size("terms")).select(
            id_column, "text_no", "start", end, phrase
        )
        matches_df = join_saved_lookup(
            ngrams_df, self.folder, self.TABLE, ["phrase"], id_column, "inner"
        ).repartition(id_column)

        match_window = Window.partitionBy(id_column, "text_no").orderBy(
            "start", desc("end")
        )
        max_previous_end = F.max("end").over(
            match_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        outermost_df = matches_df.withColumn(
            "covered", coalesce(max_previous_end, lit(0))
        ).filter("end > covered")
        counts_df = outermost_df.groupBy(id_column, "phrase", "attribute").agg(
            count("*").alias("mention_count")
        )
        enriched_df = counts_df.join(
            df.select(id_column, present_attributes().alias("present")), id_column
        )
        return enriched_df.select(
            *counts_df.columns,
            (~array_contains("present", col("attribute"))).alias("fills_gap"),
        )
