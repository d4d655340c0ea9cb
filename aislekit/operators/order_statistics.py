"""Exact quantiles of many float features at once, without sorting or shuffling their values.

Each 32-bit float is bucketed by its high 16 bits. The first pass builds a bucket histogram to locate each
target rank. The second pass counts individual values in those buckets only. Counts merge exactly, so the
result does not depend on the partitioning. For any distribution, a feature has at most 65,536 buckets and
a bucket at most 65,536 distinct values, which bounds the histogram size per feature and target rank.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, posexplode, transform

from aislekit.operators.batches import to_matrix
from aislekit.session import ship_package
from aislekit.sources.tables import create_local_dataframe

BUCKET_BITS = 16
# Number of batches merged into each histogram before the shuffle, and of histograms merged at a time after it.
BATCHES_PER_LIST = 6
LISTS_PER_MERGE = 64
CODEC = "zstd"

# A sparse histogram: cell keys in ascending order, and their counts.
Counts = tuple[np.ndarray, np.ndarray]


def encode_value_cells(matrix: np.ndarray) -> np.ndarray:
    """Encode non-NaN values as integer keys that sort by column, then value. Adding 0 normalizes -0.0 to 0.0."""
    bits = (matrix + np.float32(0)).view(np.uint32)
    keys = np.where(matrix < 0, ~bits, bits | 1 << 31)
    return (np.arange(matrix.shape[1]) << 2 * BUCKET_BITS | keys)[~np.isnan(matrix)]


def exact_quantiles(
    vectors: DataFrame,
    width: int,
    probabilities: Sequence[float],
    rank_fn: Callable[[Column, Column], Column],
) -> np.ndarray:
    """Return a features x probabilities matrix of observed values from ``vector``; NaN for features with no values.

    ``rank_fn(p, n)`` maps a probability to a 0-based index into a feature's ``n`` sorted float values.
    """
    buckets = _rank_cells(vectors, width)
    ranks = transform(
        lit(np.array(probabilities)), lambda p: rank_fn(p, col("total")) - col("before")
    )
    candidates = buckets.select(
        col("cell").alias("group"), "count", posexplode(ranks).alias("place", "rank")
    )
    # Collects only one row per feature and probability.
    targets = (
        candidates.filter("rank >= 0 AND rank < count")
        .drop("count")
        .toArrow()
        .to_pydict()
    )
    targets_df = create_local_dataframe(
        vectors.sparkSession,
        zip(*targets.values()),
        "group bigint, place int, rank bigint",
    )
    values = _rank_cells(
        vectors, width, np.unique(np.array(targets["group"], np.int64))
    )
    matched = values.join(broadcast(targets_df), "group").filter(
        "rank >= before AND rank < before + count"
    )
    cells, positions = (
        column.to_numpy()
        for column in matched.select("cell", "place").toArrow().columns
    )
    keys = cells.astype(np.uint32)
    quantiles = np.full((width, len(probabilities)), np.nan, np.float32)
    quantiles[cells >> 2 * BUCKET_BITS, positions] = np.where(
        keys >> 31, keys ^ 1 << 31, ~keys
    ).view(np.float32)
    return quantiles


def _rank_cells(
    vectors: DataFrame, width: int, target_buckets: np.ndarray | None = None
) -> DataFrame:
    """Count every bucket, or each value in ``target_buckets``, with its group's preceding count in ``before``.

    A cell's ``group`` is the feature of a bucket, or the bucket of a value. Individual values rarely repeat, so
    their counts are shuffled as compressed histograms, which are much smaller than one row per value.
    """
    feature_shift = BUCKET_BITS if target_buckets is None else 2 * BUCKET_BITS

    def count_cells(batch: pa.RecordBatch) -> Counts:
        cells = encode_value_cells(to_matrix(batch["vector"], width))
        buckets = cells >> BUCKET_BITS
        return np.unique_counts(
            buckets
            if target_buckets is None
            else cells[np.isin(buckets, target_buckets, kind="table")]
        )

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(map(count_cells, filter(len, batches)), BATCHES_PER_LIST):
            cells, counts = _merge_counts(chunk)
            features, starts, sizes = np.unique(
                cells >> feature_shift, return_index=True, return_counts=True
            )
            packed = list(
                map(
                    _pack_counts,
                    np.split(cells, starts)[1:],
                    np.split(counts, starts)[1:],
                )
            )
            yield pa.record_batch(
                {
                    "feature": features,
                    "size": sizes,
                    "counts": pa.array(packed, pa.binary()),
                }
            )

    ship_package(vectors.sparkSession)
    partial = vectors.select("vector").mapInArrow(
        build_histograms, "feature bigint, size bigint, counts binary"
    )
    schema = "group bigint, cell bigint, count bigint, before bigint, total bigint"
    return partial.groupBy("feature").applyInArrow(_rank_feature, schema)


def _rank_feature(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    histograms = (
        _unpack_counts(row["counts"], row["size"])
        for batch in batches
        for row in batch.to_pylist()
    )
    cells = counts = np.zeros(0, np.int64)
    for chunk in batched(histograms, LISTS_PER_MERGE):
        cells, counts = _merge_counts([(cells, counts), *chunk])
    groups = cells >> BUCKET_BITS
    offsets = counts.cumsum() - counts
    _, starts, sizes = np.unique(groups, return_index=True, return_counts=True)
    offsets -= offsets[starts].repeat(sizes)
    total = np.add.reduceat(counts, starts).repeat(sizes)
    yield pa.record_batch(
        {
            "group": groups,
            "cell": cells,
            "count": counts,
            "before": offsets,
            "total": total,
        }
    )


def _merge_counts(histograms: Iterable[Counts]) -> Counts:
    cells, counts = map(np.concatenate, zip(*histograms))
    order = cells.argsort(kind="stable")
    cells, starts = np.unique(cells[order], return_index=True)
    return cells, np.add.reduceat(counts[order], starts)


def _pack_counts(cells: np.ndarray, counts: np.ndarray) -> bytes:
    """Compress delta-encoded cells and their counts, split into byte planes as the high bytes are mostly zero."""
    values = np.append(np.diff(cells, prepend=0), counts).astype("<i8")
    return pa.compress(
        values.view(np.uint8).reshape(-1, 8).T.tobytes(), CODEC, asbytes=True
    )


def _unpack_counts(packed: bytes, size: int) -> Counts:
    byte_planes = np.frombuffer(
        pa.decompress(packed, 2 * 8 * size, CODEC), np.uint8
    ).reshape(8, -1)
    deltas, counts = byte_planes.T.copy().view("<i8").reshape(2, size)
    return deltas.cumsum(), counts
