"""Trusted documents: a bounded training sample for a model, and a held-out set to calibrate its threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_union,
    broadcast,
    coalesce,
    col,
    count,
    every,
    explode,
    get,
    greatest,
    lit,
    percentile,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from aislekit.llm.components import connected_components
from aislekit.llm.rows import task_salt, long_id, materialize
from aislekit.llm.words import WORD_PATTERN, text_or_empty, word_array
from aislekit.operators.joins import join_lookup

QUANTILE_DECIMALS = 3
# Minimum Jaccard similarity of shingle sets, estimated from sketches, for two texts to be near-duplicates.
FAMILY_SIMILARITY = 0.5
FAMILY_WORDS = 5
SKETCH_HASHES = 32
SKETCH_BANDS = 8


def _is_held_out() -> Column:
    return xxhash64("doc_id") >= 0


def _distinct_ids(trusted_ids: DataFrame) -> DataFrame:
    return trusted_ids.select(long_id("doc_id")).dropna().distinct()


def select_training_texts(
    docs: DataFrame, trusted_ids: DataFrame, max_docs: int
) -> DataFrame:
    """Return the distinct texts of at most ``max_docs`` trusted ids, sampled by hash from the training half."""
    sample_ids = (
        _distinct_ids(trusted_ids)
        .filter(~_is_held_out())
        .orderBy(xxhash64("doc_id"))
        .limit(max_docs)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sample_ids), "doc_id", "left_semi")
        .select("text")
    )
    return materialize(
        texts.filter(col("text").rlike(WORD_PATTERN)).distinct(), "trusted"
    )


def held_out_rows(
    scored: DataFrame, docs: DataFrame, trusted_ids: DataFrame
) -> DataFrame:
    """Return one row of ``scored`` per near-duplicate cluster of trusted texts that is entirely held out.

    A near-duplicate in the training half would bias the score through leakage, and a large cluster could
    skew a quantile on its own.
    """
    sketches = join_lookup(
        _compute_sketches(docs),
        _distinct_ids(trusted_ids),
        ["doc_id"],
        task_salt(),
        "left_semi",
    )
    agg_exprs = F.min("doc_id").alias("doc_id"), every("unseen").alias("unseen")
    deduplicated = (
        sketches.withColumn("unseen", _is_held_out()).groupBy("sketch").agg(*agg_exprs)
    )
    texts = materialize(
        deduplicated.withColumn("member", xxhash64("sketch")), "trusted-sketches"
    )
    clustered = texts.drop("sketch").join(
        connected_components(_find_near_duplicate_edges(texts)), "member", "left"
    )
    clusters = clustered.groupBy(coalesce("root", "member")).agg(*agg_exprs)
    held_out = join_lookup(
        scored,
        clusters.filter("unseen").select("doc_id"),
        ["doc_id"],
        task_salt(),
        "left_semi",
    )
    return held_out.distinct()


def _compute_sketches(docs: DataFrame) -> DataFrame:
    """Compute a bottom-k MinHash ``sketch`` of each text's shingles (Broder, 1997). A short text is one shingle."""

    def hash_shingle(start: Column) -> Column:
        return xxhash64(
            *[get("words", start + offset) for offset in range(FAMILY_WORDS)]
        )

    hashes = transform(
        sequence(lit(0), greatest(size("words") - FAMILY_WORDS, lit(0))), hash_shingle
    )
    sketch = F.slice(sort_array(array_distinct(hashes)), 1, SKETCH_HASHES).alias(
        "sketch"
    )
    return docs.select(
        long_id("doc_id"), word_array(text_or_empty()).alias("words")
    ).select("doc_id", sketch)


def _find_near_duplicate_edges(texts: DataFrame) -> DataFrame:
    """Find edges between near-duplicate texts using LSH banding.

    Texts are bucketed by the two smallest hashes in each band and compared only with the bucket's smallest
    ``member``, which keeps the work linear in cluster size. Texts that merely share a passage may become
    candidates, but fail the similarity check.
    """

    def band_key(band: int) -> Column:
        return F.slice(
            F.filter("sketch", lambda value: pmod(value, lit(SKETCH_BANDS)) == band),
            1,
            2,
        )

    banded = texts.select(
        "member", explode(array(*map(band_key, range(SKETCH_BANDS)))).alias("band")
    )
    keyed = banded.filter(size("band") > 0).select(
        "member", xxhash64("band").alias("key")
    )
    buckets = (
        keyed.groupBy("key")
        .agg(F.min("member").alias("root"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    candidates = join_lookup(keyed, buckets, ["key"], "member", "inner")
    pairs = materialize(
        candidates.filter("member != root").select("member", "root").distinct(),
        "trusted-pairs",
    )
    roots = (
        texts.select("member", "sketch")
        .toDF("root", "root_sketch")
        .join(pairs.select("root").distinct(), "root")
    )
    sketch_pairs = join_lookup(
        pairs.join(texts, "member"), roots, ["root"], "member", "inner"
    )
    union_sketch = F.slice(
        sort_array(array_union("sketch", "root_sketch")), 1, SKETCH_HASHES
    )
    shared = array_intersect(union_sketch, array_intersect("sketch", "root_sketch"))
    return sketch_pairs.filter(
        size(shared) >= FAMILY_SIMILARITY * size(union_sketch)
    ).select("member", "root")


def compute_outlier_fences(
    df: DataFrame, value: Column, quantile: float, margin: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ``size`` and ``fence``: a quantile extended by ``margin`` times its distance from the median.

    The quantile alone would reject a fixed fraction of good documents. Values are rounded to a grid, so each
    task reduces its rows to a small histogram, and the result is independent of partitioning.
    """
    quantiles = percentile(F.round(value, QUANTILE_DECIMALS), [0.5, quantile])
    median, tail_quantile = quantiles[0], quantiles[1]
    rounding_tolerance = 10.0**-QUANTILE_DECIMALS * (1 if quantile >= 0.5 else -1)
    fence = tail_quantile + margin * (tail_quantile - median) + rounding_tolerance
    return df.groupBy(*by).agg(count("*").alias("size"), fence.alias("fence"))
