"""Multinomial naive Bayes on titles, with an exact vocabulary of any size.

With add-one smoothing, a term's log probability in a class is ln(count + 1) - ln(smoothed class total). The
first part is stored in a table with one row per term, and the second is a per-class constant.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    explode_outer,
    lit,
    log1p,
    map_from_entries,
    size,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from aislekit.functions.text import terms
from aislekit.operators.joins import join_saved_lookup
from aislekit.operators.labels import decode_label
from aislekit.schemas import MAX_CLASSES, NoLabelsError
from aislekit.sources import files
from aislekit.sources.tables import collect_bounded, write_table

TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TitleNaiveBayes:
    """A naive Bayes title classifier saved in ``folder``."""

    folder: str

    @classmethod
    def fit(cls, products: DataFrame, folder: str) -> TitleNaiveBayes:
        """Count the terms of all labeled titles and save the model."""
        titles = products.dropna(subset="category").select(
            "category", terms("title").alias("terms")
        )
        by_class = titles.groupBy("category").agg(F.count("*"), F.sum(size("terms")))
        totals = sorted(collect_bounded(by_class, MAX_CLASSES, "categories"))
        if not totals:
            raise NoLabelsError
        classes, title_counts, term_totals = map(list, zip(*totals))

        counts = (
            titles.select("category", explode("terms").alias("term"))
            .groupBy("term", "category")
            .count()
        )
        counts_by_category = map_from_entries(
            collect_list(struct("category", "count"))
        ).alias("n")
        evidence = transform(
            lit(classes),
            lambda name: log1p(coalesce(try_element_at("n", name), lit(0))),
        )
        by_term = (
            counts.groupBy("term")
            .agg(counts_by_category)
            .select("term", evidence.alias("evidence"))
        )
        vocabulary_size = write_table(by_term, folder, "term_evidence").count()
        summary = {
            "classes": classes,
            "log_priors": [
                math.log(count / sum(title_counts)) for count in title_counts
            ],
            "log_masses": [
                math.log(max(total + vocabulary_size, 1)) for total in term_totals
            ],
        }
        files.write_json(products.sparkSession, f"{folder}/classes.json", summary)
        return cls(folder)

    def classify(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return the number of ``known_terms``, the ``predicted`` category and its posterior for each id.

        Rows that share an id are treated as duplicates.
        """
        summary = files.read_json(df.sparkSession, f"{self.folder}/classes.json")
        title_terms = df.dropDuplicates([id_column]).select(
            id_column, explode_outer(terms("title")).alias("term")
        )
        joined = join_saved_lookup(
            title_terms, self.folder, "term_evidence", ["term"], id_column
        )
        sums = aggregate(
            collect_list("evidence"),
            lit(summary["log_priors"]),
            lambda acc, x: zip_with(acc, x, _add),
        )
        titles = joined.groupBy(id_column).agg(
            F.count("evidence").cast("int").alias("known_terms"), sums.alias("sums")
        )
        log_masses = lit(summary["log_masses"])
        scores = zip_with(
            "sums",
            log_masses,
            lambda total, log_mass: total - col("known_terms") * log_mass,
        )
        max_scores = array_repeat(array_max("scores"), size("scores"))
        relative_odds = zip_with(
            "scores", max_scores, lambda score, max_score: exp(score - max_score)
        )
        is_best = transform("relative", lambda odds: odds >= 1 - TIE_TOLERANCE)
        return (
            titles.withColumn("scores", scores)
            .withColumn("relative", relative_odds)
            .select(
                id_column,
                "known_terms",
                decode_label(
                    array_position(is_best, True) - 1, summary["classes"]
                ).alias("predicted"),
                (1 / aggregate("relative", lit(0.0), _add)).alias("confidence"),
            )
        )


def _add(left: Column, right: Column) -> Column:
    return left + right
