"""Latent Dirichlet allocation by online variational Bayes, with inference vectorized across documents.

In each pass, Spark samples the documents, each task computes expected topic-term counts, and a shuffle sums them by
term. Spark ML's ``LDA`` runs inference one document at a time, which is mostly overhead for short texts.
This implementation uses the same updates and random draws, so both learn the same topics from a given table.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    spark_partition_id,
    unwrap_udt,
)

from aislekit.operators.batches import make_arrow_udf, map_batches, to_list_array
from aislekit.schemas import SEED
from aislekit.session import tuning_settings

# Each pass samples as many documents as the corpus holds, so there is little noise for a low learning rate to damp.
LEARNING_OFFSET = 0.01
LEARNING_DECAY = 0.01
# A document has converged once the mean absolute change in its gamma is at most this value.
TOLERANCE = 1e-3
# Inference runs on batches of documents whose terms fit in a CPU core's cache.
ENTRIES_PER_STEP = 1 << 15
# Large Arrow batches let each inference batch hold documents of nearly equal length.
LARGE_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "100000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}
INIT_GAMMA_SHAPE = 100.0
# The seed a fitted Spark ML model uses to initialize topic inference, regardless of its training seed.
INFERENCE_SEED = 1_421_925_485

_DIGAMMA_SERIES = (
    -3617 / 8160,
    1 / 12,
    -691 / 32760,
    1 / 132,
    -1 / 240,
    1 / 252,
    -1 / 120,
    1 / 12,
)


def fit_topics(counts_df: DataFrame, topic_count: int, passes: int) -> np.ndarray:
    """Fit a (topics, terms) weight matrix to the term count vectors in ``features``."""
    spark = counts_df.sparkSession
    partitions = counts_df.rdd.getNumPartitions()
    weights = (
        LDA(k=topic_count, maxIter=0, seed=SEED)
        .fit(counts_df.limit(1))
        .topicsMatrix()
        .toArray()
        .T
    )
    documents_df = counts_df.select(
        monotonically_increasing_id().alias("number"),
        _sparse_entries().alias("entries"),
    )
    rng = spark._jvm.java.util.Random(SEED)
    # Skip the first seed, which was used to initialize the weights.
    rng.nextLong()
    step = 0
    for _ in range(passes):
        sample_df = documents_df.sample(True, 1.0, rng.nextLong()).withColumn(
            "partition", spark_partition_id()
        )
        if sample_df.isEmpty():
            continue
        step, seed = step + 1, rng.nextLong()
        initial_gammas = [
            _init_gamma(spark, topic_count, seed + partition)
            for partition in range(partitions)
        ]
        counts = _expected_counts(
            sample_df, _exp_dirichlet_expectation(weights), initial_gammas
        )
        if counts.any():
            learning_rate = (LEARNING_OFFSET + step) ** -LEARNING_DECAY
            weights = (1 - learning_rate) * weights + learning_rate * (
                counts + 1 / topic_count
            )
    return weights


def topic_distribution(spark: SparkSession, weights: np.ndarray) -> Column:
    """Return the topic distribution of ``features`` as a column, with all zeros for an empty document."""
    exp_elog_beta = _exp_dirichlet_expectation(weights)
    initial_gamma = _init_gamma(spark, len(weights), INFERENCE_SEED)

    def infer_distributions(entries: pa.Array) -> pa.Array:
        distributions = np.zeros((len(entries), len(exp_elog_beta)))
        for rows, term_ids, counts in _batch_by_length(entries):
            gamma = _infer_gamma(
                exp_elog_beta.take(term_ids, axis=1), counts, initial_gamma
            )
            distributions[rows] = (gamma / gamma.sum(axis=0)).T
        return to_list_array(distributions)

    return make_arrow_udf(spark, infer_distributions, "array<double>")(
        _sparse_entries()
    )


def _sparse_entries() -> Column:
    vector = unwrap_udt("features")
    term_ids = coalesce(vector["indices"], sequence(lit(0), size(vector["values"]) - 1))
    return F.struct(term_ids.alias("places"), vector["values"].alias("counts"))


def _init_gamma(spark: SparkSession, topic_count: int, seed: int) -> np.ndarray:
    """Sample initial values near 1 for gamma, a document's variational topic parameters."""
    jvm = spark._jvm
    seed_array = spark.sparkContext._gateway.new_array(jvm.int, 2)
    seed_array[0], seed_array[1] = struct.unpack(">ii", (seed % 2**64).to_bytes(8))
    distributions = jvm.breeze.stats.distributions
    rand_basis = distributions.RandBasis(
        jvm.org.apache.commons.math3.random.MersenneTwister(seed_array)
    )
    gamma_distribution = distributions.Gamma(
        INIT_GAMMA_SHAPE, 1 / INIT_GAMMA_SHAPE, rand_basis
    )
    return np.array([gamma_distribution.draw() for _ in range(topic_count)])


def _expected_counts(
    sample_df: DataFrame, exp_elog_beta: np.ndarray, initial_gammas: list[np.ndarray]
) -> np.ndarray:
    """Return the (topics, terms) matrix of expected term counts for the sampled documents."""
    topic_columns = [f"topic_{topic}" for topic in range(len(exp_elog_beta))]
    schema = pa.schema(
        [("place", pa.int64()), *((name, pa.float64()) for name in topic_columns)]
    )

    def compute_batch_counts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        _, first_indices, sample_counts = np.unique(
            batch["number"].to_numpy(), return_index=True, return_counts=True
        )
        initial_gamma = initial_gammas[batch["partition"][0].as_py()]
        sums = np.zeros(exp_elog_beta.shape)
        for rows, term_ids, counts in _batch_by_length(
            batch["entries"].take(first_indices)
        ):
            term_weights = exp_elog_beta.take(term_ids, axis=1)
            term_weights *= _exp_digamma(
                _infer_gamma(term_weights, counts, initial_gamma)
            )[:, None]
            term_weights *= (
                counts * sample_counts[rows] / (term_weights.sum(axis=0) + 1e-100)
            )
            for total, topic_weights in zip(sums, term_weights):
                np.add.at(total, term_ids.ravel(), topic_weights.ravel())
        nonzero_terms = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_terms, *sums.take(nonzero_terms, axis=1)], schema=schema
        )

    with tuning_settings(sample_df.sparkSession, LARGE_BATCH_CONF):
        sums = (
            map_batches(sample_df, compute_batch_counts, schema)
            .groupBy("place")
            .sum(*topic_columns)
            .toArrow()
        )
    expected = np.zeros(exp_elog_beta.shape)
    expected[:, sums["place"].to_numpy()] = [
        column.to_numpy() for column in sums.columns[1:]
    ]
    return expected


def _batch_by_length(entries: pa.StructArray) -> Iterator[tuple[np.ndarray, ...]]:
    """Batch non-empty documents by length, yielding row indices and (terms, documents) arrays of term ids and counts.

    Shorter documents in a batch are padded with zero counts, to less than twice their original length.
    """
    lengths = entries.field("places").value_lengths().to_numpy().astype(np.intp)
    term_ids, counts = (lists.flatten().to_numpy() for lists in entries.flatten())
    offsets = lengths.cumsum() - lengths
    rows = lengths.argsort(kind="stable")[np.count_nonzero(lengths == 0) :]
    batch_ids = lengths[rows].cumsum() // ENTRIES_PER_STEP + np.log2(
        lengths[rows]
    ).astype(np.intp)
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(rows)]
    ):
        batch_rows = rows[start:stop]
        positions = np.arange(lengths[batch_rows[-1]])[:, None]
        indices = offsets[batch_rows] + np.minimum(positions, lengths[batch_rows] - 1)
        yield batch_rows, term_ids[indices], counts[indices] * (
            positions < lengths[batch_rows]
        )


def _infer_gamma(
    exp_elog_beta: np.ndarray, counts: np.ndarray, initial_gamma: np.ndarray
) -> np.ndarray:
    """Infer gamma, the (topics, documents) term counts plus prior. Each document converges independently of its batch."""
    rows = np.arange(counts.shape[1])
    gamma = initial_gamma[:, None].repeat(len(rows), axis=1)
    final_gamma, is_active = np.empty_like(gamma), np.ones(len(rows), bool)
    while len(rows):
        exp_elog_theta = _exp_digamma(gamma)
        ratios = counts / (
            np.einsum("twd,td->wd", exp_elog_beta, exp_elog_theta) + 1e-100
        )
        previous_gamma = gamma
        gamma = exp_elog_theta * np.einsum(
            "twd,wd->td", exp_elog_beta, ratios
        ) + 1 / len(initial_gamma)
        converged = np.flatnonzero(
            is_active
            & (
                np.abs(gamma - previous_gamma).sum(axis=0)
                <= TOLERANCE * len(initial_gamma)
            )
        )
        final_gamma[:, rows[converged]], is_active[converged] = (
            gamma[:, converged],
            False,
        )
        # Dropping converged documents copies the remaining ones, so wait until enough have converged to offset the cost.
        if np.count_nonzero(is_active) < 0.7 * len(rows):
            arrays = (exp_elog_beta, counts, gamma, rows, is_active)
            exp_elog_beta, counts, gamma, rows, is_active = [
                array.compress(is_active, axis=-1) for array in arrays
            ]
    return final_gamma


def _exp_dirichlet_expectation(weights: np.ndarray) -> np.ndarray:
    """Return exp(E[log beta]), the geometric mean of each term's probability in each topic."""
    return np.ascontiguousarray(
        _exp_digamma(weights) / _exp_digamma(weights.sum(axis=1, keepdims=True))
    )


def _exp_digamma(values: np.ndarray) -> np.ndarray:
    """Compute exp(psi(x)) from the asymptotic series of psi(x + 5), minus (1/x + ... + 1/(x + 4)) as one fraction."""
    shifted = values + 5
    product = values * (values + 4)
    inverse = 1 / shifted
    inverse_square = inverse * inverse
    correction = np.zeros_like(values)
    for coefficient in _DIGAMMA_SERIES:
        correction += coefficient
        correction *= inverse_square
    correction += 0.5 * inverse
    correction += ((5 * product + 25) * product + 24) / (
        (values + 2) * (product + 3) * product
    )
    # Spark ML's digamma, which is expanded at 49 or above, is lower by up to 3e-9. Match it to get the same weights.
    spark_inverse_square = 1 / np.square(values + np.maximum(np.ceil(49 - values), 0))
    correction += (
        spark_inverse_square
        * spark_inverse_square
        * (1 / 60 - spark_inverse_square / 126)
    )
    return shifted * np.exp(-correction)
