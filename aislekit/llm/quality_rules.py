"""Document quality filters implemented with native Spark expressions.

Hard rules reject texts that are too short or too repetitive. The rest are scored by the log-likelihood
ratio of their hashed unigrams and bigrams under two multinomials, one fitted on trusted text and one on the
raw corpus (Xie et al., 2023). The ratio is normalized by the n-gram count to avoid length bias.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from aislekit.llm import trusted
from aislekit.llm.rows import with_row_key, long_id, row_key, materialize, drop_rejected
from aislekit.llm.words import WORD_PATTERN, text_or_empty, word_array
from aislekit.operators.joins import deduplicate_by_key
from aislekit.session import run_concurrently

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5
# Weights are quantized to integer multiples of this unit so that their sums are exact.
WEIGHT_UNIT = 1e-4


@dataclass(frozen=True)
class RuleSettings:
    """Settings for the hard rules and for fitting and thresholding the log-likelihood ratio.

    The trusted multinomial is fitted on at most ``max_trusted_docs`` documents. The raw counts are scaled to
    the same total, and both are smoothed by adding ``prior_per_bucket`` to each bucket. The threshold is the
    ``quantile`` of the held-out trusted scores minus ``margin`` times its distance to the median, and requires
    at least ``min_held_out`` documents. It is lowered by ``forgiven_nats`` divided by the text's n-gram count,
    so that a few low-scoring n-grams do not cause a short text to be rejected.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    buckets: int = 1 << 15
    prior_per_bucket: float = 4.0
    max_trusted_docs: int = 20_000
    quantile: float = 0.05
    margin: float = 1.5
    min_held_out: int = 20
    forgiven_nats: float = 2.0


def evaluate_quality(
    docs: DataFrame, trusted_ids: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Evaluate each ``doc_id`` and ``text`` row; ``trusted_ids`` lists the ``doc_id`` of high-quality documents.

    Returns the columns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (failed a hard rule), ``log_ratio``, ``threshold``, ``kept`` and ``row_key``.

    A null or empty text has zero counts and a null ratio, and is rejected as too short. The threshold is inclusive.
    With too few trusted documents the threshold is null and only the hard rules apply. Duplicate rows and
    null ids are evaluated normally, and a text is not penalized for having many exact duplicates. Other
    columns are ignored, and empty input returns an empty result.
    """
    texts = docs.select(long_id("doc_id"), row_key("text"), text_or_empty())
    raw_counts, target_counts = run_concurrently(
        docs.sparkSession,
        lambda: bucket_counts(_distinct_texts(texts), settings.buckets),
        lambda: bucket_counts(
            trusted.select_training_texts(
                texts, trusted_ids, settings.max_trusted_docs
            ),
            settings.buckets,
        ),
    )
    scored = materialize(
        _compute_quality_metrics(
            texts,
            log_ratios(target_counts, raw_counts, settings.prior_per_bucket),
            settings,
        ),
        "rule-scores",
    )
    held_out = trusted.held_out_rows(
        scored.filter(~col("base_failed")), texts, trusted_ids
    )
    n_held_out, fence = trusted.compute_outlier_fences(
        held_out, col("log_ratio"), settings.quantile, settings.margin
    ).first()
    tolerance = settings.forgiven_nats / greatest(2 * col("n_words") - 1, lit(1))
    threshold = (
        lit(fence if n_held_out >= settings.min_held_out else None).cast("double")
        - tolerance
    )
    is_kept = ~col("base_failed") & coalesce(col("log_ratio") >= threshold, lit(True))
    return scored.withColumns({"threshold": threshold, "kept": is_kept})


def keep_passing(
    docs: DataFrame, trusted_ids: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their columns."""
    return drop_rejected(
        with_row_key(docs, row_key("text")),
        evaluate_quality(docs, trusted_ids, settings),
    ).select("row.*")


def _distinct_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate texts so that exact duplicates do not inflate the raw corpus n-gram counts."""
    return deduplicate_by_key(
        texts.select(xxhash64("text").alias("digest"), "text"), "digest"
    ).select("text")


def bucket_counts(texts: DataFrame, n_buckets: int) -> list[int]:
    """Count the n-grams in each hash bucket across all texts. Each task shuffles at most one row per bucket."""
    ngrams = _with_ngram_hashes(texts).select(
        explode_outer(concat("unigrams", "bigrams")).alias("ngram")
    )
    counts = dict(ngrams.groupBy(pmod("ngram", lit(n_buckets))).count().collect())
    return [counts.get(bucket, 0) for bucket in range(n_buckets)]


def log_ratios(
    target_counts: list[int], raw_counts: list[int], prior_per_bucket: float
) -> list[float]:
    """Return the log ratio of each bucket's probability in trusted text to its probability in the raw corpus.

    Both use the same smoothing, so a bucket too rare to appear in the sample gets a near-zero weight.
    """
    scale = sum(target_counts) / max(sum(raw_counts), 1)
    return [
        math.log((target + prior_per_bucket) / (raw * scale + prior_per_bucket))
        for target, raw in zip(target_counts, raw_counts)
    ]


def _shifted(array_col: str, offset: int) -> Column:
    return F.slice(array_col, offset + 1, size(array_col))


def _combine_ngram_hashes(prefix_col: str, suffix_col: str, offset: int) -> Column:
    """Hash the n-grams formed by each prefix and the suffix that starts ``offset`` words later."""
    count = greatest(size(suffix_col) - offset, lit(0))
    return zip_with(
        F.slice(prefix_col, 1, count),
        _shifted(suffix_col, offset),
        lambda prefix, suffix: xxhash64(prefix, suffix),
    )


def _with_ngram_hashes(texts: DataFrame) -> DataFrame:
    return (
        texts.withColumn("words", word_array(col("text")))
        .withColumn("unigrams", transform("words", lambda word: xxhash64(word)))
        .withColumn("bigrams", _combine_ngram_hashes("unigrams", "unigrams", 1))
    )


def _with_repeat_starts(hashed: DataFrame) -> DataFrame:
    """Add the sorted start positions of repeated five-word windows, or null if there are none."""

    def starts_if_duplicate(current: Column, following: Column) -> Column:
        return when(
            current["window"] == following["window"],
            array(current["start"], following["start"]),
        )

    indexed_windows = transform(
        "windows",
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    start_pairs = array_compact(
        zip_with("by_window", _shifted("by_window", 1), starts_if_duplicate)
    )
    has_repeats = size(array_distinct("windows")) < size("windows")
    return (
        hashed.withColumn("trigrams", _combine_ngram_hashes("bigrams", "unigrams", 2))
        .withColumn("windows", _combine_ngram_hashes("trigrams", "bigrams", 3))
        .withColumn("by_window", when(has_repeats, sort_array(indexed_windows)))
        .withColumn("repeat_starts", sort_array(flatten(start_pairs)))
    )


def _sum_log_ratios(ngrams: Column, ratios: list[float]) -> Column:
    """Sum the log ratios of the n-grams' buckets.

    The lookup table is parsed from one string, which is far cheaper to plan than a literal per bucket. The outer
    lambda avoids reparsing it for every n-gram when constant folding does not apply, as on local relations.
    """
    lookup_table = split(
        lit(",".join(str(round(ratio / WEIGHT_UNIT)) for ratio in ratios)), ","
    ).cast("array<long>")

    def sum_weights(weights: Column) -> Column:
        def add_weight(total: Column, ngram: Column) -> Column:
            return total + get(weights, pmod(ngram, lit(len(ratios))).cast("int"))

        return aggregate(ngrams, lit(0).cast("long"), add_weight)

    return transform(array(lookup_table), sum_weights)[0] * WEIGHT_UNIT


def _compute_quality_metrics(
    texts: DataFrame, ratios: list[float], settings: RuleSettings
) -> DataFrame:
    def count_covered_words(start: Column, next_start: Column) -> Column:
        return least(next_start - start, lit(REPEAT_WINDOW))

    covered_counts = zip_with(
        "repeat_starts", _shifted("repeat_starts", 1), count_covered_words
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": octet_length("text")
        - octet_length(regexp_replace("text", SYMBOL_PATTERN, "")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": coalesce(
            aggregate(covered_counts, lit(0), lambda acc, x: acc + x), lit(0)
        ),
    }
    log_ratio_sum = _sum_log_ratios(concat("unigrams", "bigrams"), ratios)
    with_lines = texts.withColumn(
        "lines", F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    )
    metrics = _with_repeat_starts(_with_ngram_hashes(with_lines)).select(
        "doc_id",
        *[count.cast("long").alias(name) for name, count in counts.items()],
        try_divide(log_ratio_sum, size("unigrams") + size("bigrams")).alias(
            "log_ratio"
        ),
        "row_key",
    )
    too_repetitive = 100 * col("n_repeat_words") > settings.max_repeat_percent * col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (col("n_words") < settings.min_words) | too_repetitive
    )
