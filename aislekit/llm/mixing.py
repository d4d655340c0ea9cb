"""Mix sources according to target weights and partition the result into shuffled shards.

Each source is treated as a stream of documents in a seeded order, repeated for as many epochs as its target needs.
The stream is split into equal-length blocks, so every source has an exact block quota. A binary
tree over the shards splits those quotas with a multivariate hypergeometric draw at each node. This gives
every shard the source distribution it would have after a global shuffle, while each shard computes its quotas
independently by traversing the tree from the root. It then takes that many of each source's permuted blocks and
shuffles their documents locally.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from aislekit.llm.rows import task_salt, with_row_key, row_key, materialize
from aislekit.llm.words import lengths_to_offsets, text_or_empty, word_array
from aislekit.operators.batches import map_batches
from aislekit.operators.joins import deduplicate_by_key, join_lookup
from aislekit.operators.ordering import running_sums
from aislekit.sources.tables import collect_bounded, create_local_dataframe

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]

MAX_SOURCES = 100_000
# NumPy's hypergeometric sampler requires fewer than a billion items, so the block size grows to stay within this cap.
MAX_BLOCKS = 500_000_000


@dataclass(frozen=True)
class MixSettings:
    """``budget`` is the mix size as a multiple of the input size; ``max_epochs`` caps the passes over each source."""

    budget: float = 1.0
    max_epochs: int = 2
    shard_words: int = 1 << 22
    block_words: int = 1 << 12
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A sampling and sharding plan, stored as two narrow tables.

    ``documents`` has one row per input row: ``doc_id``, ``source``, the word counts ``size``, ``source_size``,
    ``target`` and ``taken``, and the ``shards`` it is assigned to. ``draws`` has one row per sampled occurrence
    of a document: ``row_key``, ``epoch`` and ``shard``.
    """

    documents: DataFrame
    draws: DataFrame
    shards: int

    def apply(self, docs: DataFrame, shard_column: str | None = None) -> DataFrame:
        """Apply the plan to the rows it was built from, returning one row per draw in a shuffled partition per shard."""
        unique_docs = deduplicate_by_key(
            with_row_key(docs, row_key("text", "source")), "row_key", self.documents
        )
        sampled = join_lookup(
            unique_docs, self.draws, ["row_key"], task_salt(), "inner"
        )
        sharded = sampled.repartitionById(self.shards, col("shard").cast("int"))
        shuffled = sharded.sortWithinPartitions(xxhash64("shard", "epoch", "row_key"))
        if shard_column:
            shuffled = shuffled.withColumn(
                "row", col("row").withField(shard_column, col("shard"))
            )
        return shuffled.select("row.*")


def plan_mix(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan the sample count and shard assignments for each (``doc_id``, ``source``, ``text``) row.

    ``weights`` maps sources to weights (0 if absent), or is a function that takes all sources in code point order.
    Documents are never split, so a source misses its target by at most half a document. The plan does not
    depend on partitioning or row order.

    Null is treated as a regular source and sorts last. A text without words has size 0 and is never sampled.
    Duplicate rows and rows with null ids count as separate documents. Other columns are ignored, and empty input
    produces an empty mix.
    """
    spark = docs.sparkSession
    word_count = size(word_array(text_or_empty())).cast("long").alias("size")
    doc_sizes = materialize(
        docs.select(
            row_key("text", "source"), col("source").cast("string"), word_count
        ),
        "sizes",
    )
    totals = dict(
        collect_bounded(doc_sizes.groupBy("source").sum("size"), MAX_SOURCES, "sources")
    )
    names = sorted(totals, key=lambda name: (name is None, name))
    sizes = [totals[name] for name in names]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = allocate_budget(
        sizes, source_weights, settings.budget, settings.max_epochs
    )
    schema = "source_no int, name string, source_size long, target double"
    sources = create_local_dataframe(
        spark, zip(range(len(names)), names, sizes, targets), schema
    )
    with_epochs = _assign_epochs(
        doc_sizes.join(broadcast(sources), col("source").eqNullSafe(col("name"))),
        settings.seed,
    )

    block_words = max(settings.block_words, math.ceil(sum(targets) / MAX_BLOCKS))
    quotas = np.array([math.ceil(target / block_words) for target in targets], np.int64)
    num_shards = max(math.ceil(sum(targets) / settings.shard_words), 1)
    blocks = assign_blocks_to_shards(spark, quotas, num_shards, settings.seed)
    samples = with_epochs.filter("epochs > 0").withColumn(
        "epoch", explode(sequence(lit(0), col("epochs") - 1))
    )
    block_id = floor(
        (col("epoch") * col("source_size") + col("middle")) / block_words
    ).alias("block")
    doc_keys = ["source_no", "middle"]
    draws = join_lookup(
        samples.select("row_key", "epoch", *doc_keys, block_id),
        blocks,
        ["source_no", "block"],
        "middle",
        "inner",
    )
    doc_shards = draws.groupBy(*doc_keys).agg(
        sort_array(collect_list("shard")).alias("shards")
    )
    documents = with_epochs.join(doc_shards, doc_keys, "left").withColumn(
        "shards", coalesce("shards", array())
    )
    sampled_words = (size("shards") * col("size")).alias("taken")
    return MixPlan(
        documents.select(
            "row_key.doc_id",
            "source",
            "size",
            "source_size",
            "target",
            sampled_words,
            "shards",
            "row_key",
        ),
        draws.select("row_key", "epoch", "shard"),
        num_shards,
    )


def allocate_budget(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: int
) -> list[float]:
    """Allocate ``budget * sum(sizes)`` words by weight, redistributing any excess over ``max_epochs`` by weight."""
    if any(weight < 0 for weight in weights):
        raise ValueError("A weight must not be negative.")
    exact_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    remaining_words = Fraction(budget) * sum(sizes)
    remaining_weight = sum(exact_weights.values())
    targets = [0.0] * len(sizes)
    for source in sorted(
        exact_weights, key=lambda source: sizes[source] / exact_weights[source]
    ):
        target = min(
            remaining_words * exact_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        targets[source] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - exact_weights[source]
    return targets


def _assign_epochs(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add each document's first-epoch midpoint (``middle``) and the number of ``epochs`` it falls within the target."""
    # The serial number is only a tie-breaker for identical rows, so its actual values do not matter.
    with_sort_keys = doc_sizes.drop("name").withColumns(
        {"lot": xxhash64(lit(seed), "row_key"), "serial": monotonically_increasing_id()}
    )
    cumulative_sizes = running_sums(
        with_sort_keys, ["source_no"], ["lot", "serial"], ["size"]
    )
    midpoint = col("size_through") - col("size") / 2
    epochs = when(
        col("size") > 0, ceil((col("target") - midpoint) / col("source_size"))
    ).otherwise(0)
    with_epochs = cumulative_sizes.withColumns(
        {"middle": midpoint, "epochs": epochs.cast("int")}
    )
    return materialize(
        with_epochs.drop("lot", "serial", "size_through", "size_total"), "placed"
    )


def shard_quotas(
    quotas: np.ndarray, num_shards: int, shard_id: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts assigned to all earlier shards and to this shard."""
    total_blocks = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low, high = 0, num_shards
    while high - low > 1:
        mid = (low + high) // 2
        left_capacity = (
            total_blocks * mid // num_shards - total_blocks * low // num_shards
        )
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_capacity)
        if shard_id < mid:
            quotas, high = left_quotas, mid
        else:
            offsets = offsets + left_quotas
            quotas = quotas - left_quotas
            low = mid
    return offsets, quotas


def assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, num_shards: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to each (``source_no``, ``block``) pair. Block counts per shard differ by at most one."""
    rng = np.random.default_rng(seed)
    strides = np.array([_coprime_stride(int(quota), rng) for quota in quotas], np.int64)
    shifts = rng.integers(np.maximum(quotas, 1))

    def generate_assignments(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for shard_id in batch["id"].to_pylist():
            offsets, counts = shard_quotas(quotas, num_shards, shard_id, seed)
            sources = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
            positions = (
                offsets[sources]
                + np.arange(len(sources))
                - lengths_to_offsets(counts)[sources]
            )
            block_ids = (positions * strides[sources] + shifts[sources]) % quotas[
                sources
            ]
            yield pa.record_batch(
                {
                    "source_no": sources,
                    "block": block_ids,
                    "shard": np.full(len(sources), shard_id),
                }
            )

    return map_batches(
        spark.range(num_shards),
        generate_assignments,
        "source_no int, block long, shard long",
    )


def _coprime_stride(modulus: int, rng: np.random.Generator) -> int:
    """Return a random stride coprime to ``modulus``, so stepping by it visits every position exactly once."""
    stride = int(rng.integers(1, max(modulus, 2)))
    while math.gcd(stride, modulus) > 1:
        stride += 1
    return stride
