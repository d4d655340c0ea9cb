"""Distributed gradient boosting: partition the binned rows and aggregate their gradients by node in each pass.

Rows are binned and cached once for all fits. Only their margins and leaf assignments change between passes,
and that state is zipped with the rows. Like Spark ML's own estimators, the loop runs on RDDs: each pass depends on
the previous one, so a DataFrame would need a checkpoint every iteration to keep its query plan from growing.

Small tables are aggregated within each partition. Larger ones are aggregated by tile, or by partition group if there
are too few columns for the number of partitions. All three strategies produce the same model.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, partial
from itertools import accumulate, batched, chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from aislekit.models.boosting.binning import Binning
from aislekit.models.boosting.growth import Fit, Fitted, BoostingState
from aislekit.models.boosting.histograms import (
    NO_SPLIT,
    PackedAccumulator,
    GradientAccumulator,
    find_best_splits,
)
from aislekit.models.boosting.packing import PackedArray
from aislekit.models.boosting.passes import (
    Block,
    PassSpec,
    FitState,
    FitCheckpoint,
    PassTotals,
    LeafUpdate,
)
from aislekit.models.boosting.summing import GradientPairs
from aislekit.models.boosting.teams import (
    PartitionGroups,
    pack_pairs_by_class,
    unpack_pairs,
)
from aislekit.models.boosting.tiles import (
    CLASS_GROUPS,
    PackedRoutes,
    RoutedPairs,
    TileGrid,
    balance_groups,
)
from aislekit.operators.batches import (
    map_batches,
    group_indices,
    sum_batches,
    to_matrix,
)
from aislekit.operators.columns import as_array
from aislekit.operators.lineage import IterationStateCache, unbatched
from aislekit.operators.sampling import random_sort_key
from aislekit.schemas import SEED, NoLabelsError
from aislekit.session import cached

# Task size per pass, in rows * fits. Below the minimum, startup overhead dominates the cost of a task.
MIN_TASK_SIZE = 1500
LARGEST_SHARED_TASK = 500_000
MAX_PARTITION_ROWS = 2_000_000
MAX_FITS_PER_PASS = 64
MAX_REDUCERS = 1024
# Below this row count, the extra stage needed by partition groups or tiles costs more than it saves.
MIN_ROWS_FOR_TEAMS = 30_000
# With at least this many fits per partition group member or tile group, work is distributed by fit instead of by class.
FITS_PER_MEMBER = 4
# Concatenate a large table's Arrow batches, since gradient pairs from longer batches take fewer bytes to shuffle.
BATCHES_JOINED = 6
MIN_ROWS_FOR_JOINING = 100_000
# Number of rows a task buffers before aggregating them.
ROWS_PER_STRETCH = 250_000
ROWS_PER_TILE_STRETCH = 800_000
# A tile's split search for one node costs about as much as aggregating this many gradient pairs.
PAIRS_PER_NODE = 50

# Fits that share a pass are keyed by their index.
PassesByFit = dict[int, PassSpec]
StatesByFit = dict[int, FitState]
ResultsByFit = dict[int, tuple[PassTotals, np.ndarray]]

Trainer = Callable[[Sequence[Fit]], list[Fitted]]


class _ShardKey(NamedTuple):
    fit: int
    place: int


class _BatchGradients(NamedTuple):
    """A batch's gradient pairs by fit. Totals for the whole partition are attached to its last batch."""

    pairs: dict
    totals: dict[int, PassTotals]


class _PartialSums(NamedTuple):
    totals: PassTotals | None
    tally: PackedAccumulator | None


class _TileSplits(NamedTuple):
    """A tile's best splits for the nodes of one class, starting at node index ``first``."""

    tile: int
    class_id: int
    pair_count: int
    first: int
    splits: np.ndarray


class _BinnedBatch(NamedTuple):
    bins: np.ndarray
    keys: np.ndarray
    labels: np.ndarray
    parts: np.ndarray
    part_names: list[str]

    def start_of(self, fit: Fit, class_count: int) -> FitState:
        return FitState.at_start(
            len(self.bins), class_count, self._is_in((*fit.train, *fit.validation))
        )

    def block_for(self, fit: Fit, state: FitState) -> Block:
        return Block(
            self.keys,
            self.labels,
            self._is_in(fit.train),
            self._is_in(fit.validation),
            *state,
        )

    def _is_in(self, split_names: Sequence[str]) -> np.ndarray:
        return np.array([name in split_names for name in self.part_names])[self.parts]


@dataclass(frozen=True)
class Booster:
    """Trains boosted models on splits of the same dataset.

    ``rows`` contains a unique id, the features, ``class_id``, and a ``split`` column naming each row's dataset
    split. Splits that no fit references are never read. A validation row may have a null class, in which case it
    counts as misclassified.
    """

    rows: DataFrame
    features: Sequence[str]
    class_count: int
    id_column: str = "row_id"
    seed: int = SEED

    def train(self, fits: Sequence[Fit], partitions: int | None = None) -> list[Fitted]:
        """Train on a table of any size by partitioning its rows across tasks.

        Fits are batched into shared passes up to the task size limit, and the batches run sequentially.
        """
        with self.trainer(fits, partitions) as train:
            return train(fits)

    @contextmanager
    def trainer(
        self, fits: Sequence[Fit], partitions: int | None = None
    ) -> Iterator[Trainer]:
        """Bin, repartition and cache the rows of ``fits`` once, and yield a trainer for the same dataset splits."""
        spark = self.rows.sparkSession
        with cached(self._used(fits)) as input_df:
            sizes, binning = self._prepare(input_df, fits)
            row_count = sum(sizes.values())
            parallelism = min(
                spark.sparkContext.defaultParallelism,
                row_count * len(fits) // MIN_TASK_SIZE,
            )
            partitions = partitions or max(
                2, parallelism, math.ceil(row_count / MAX_PARTITION_ROWS)
            )
            binned = _bin_and_repartition(
                input_df, binning, partitions, row_count
            ).persist(StorageLevel.MEMORY_AND_DISK)
            binned.count()
        fits_per_pass = min(
            max(LARGEST_SHARED_TASK * partitions // row_count, 1),
            MAX_FITS_PER_PASS,
            len(fits),
        )
        is_large = partitions > 2 and row_count >= MIN_ROWS_FOR_TEAMS
        if is_large and (
            tiles := TileGrid.filling(partitions, len(binning.feature), fits_per_pass)
        ):
            replicas = tiles.cut(binned.map(lambda rows: rows.bins)).persist(
                StorageLevel.MEMORY_AND_DISK
            )
            search = partial(_search_by_tiles, tiles, replicas, {})
        else:
            replicas = _replicate_within_groups(binned) if is_large else None
            search = partial(_search_by_rows, replicas)

        def train(selected_fits: Sequence[Fit]) -> list[Fitted]:
            if _required_parts(selected_fits) != _required_parts(fits):
                raise ValueError("The rows were binned for fits on other parts.")
            states = [
                BoostingState(fit, binning, self.class_count, sizes, self.seed)
                for fit in selected_fits
            ]
            for group in batched(states, fits_per_pass):
                _train_in_step(spark, binned, search, group)
            return [state.result() for state in states]

        try:
            yield train
        finally:
            for cached_rdd in filter(None, (binned, replicas)):
                cached_rdd.unpersist()

    def _used(self, fits: Sequence[Fit]) -> DataFrame:
        _, split_names = _required_parts(fits)
        return self.rows.filter(col("split").isin(split_names)).select(
            as_array(self.features).alias("vector"),
            random_sort_key(self.id_column, "boost", self.seed).alias("key"),
            coalesce("class_id", lit(-1)).alias("label"),
            "split",
        )

    def _prepare(
        self, input_df: DataFrame, fits: Sequence[Fit]
    ) -> tuple[dict[str, int], Binning]:
        (train_splits, _), width = _required_parts(fits), len(self.features)
        counts = sum_batches(
            input_df.select("split", "vector"), partial(_count_rows_and_nulls, width)
        )
        sizes = {split: int(split_counts[0]) for split, split_counts in counts.items()}
        if not all(sizes.keys() & fit.train for fit in fits):
            raise NoLabelsError
        train_counts = sum(counts[split] for split in sizes.keys() & train_splits)
        train_df = input_df.filter(col("split").isin(train_splits))
        return sizes, Binning.fit(train_df, self.features, train_counts[1:] > 0)


def _required_parts(fits: Sequence[Fit]) -> tuple[list[str], list[str]]:
    """Return the names of the training splits and of all dataset splits used, including validation."""
    train_splits = {split for fit in fits for split in fit.train}
    return sorted(train_splits), sorted(
        train_splits.union(*(fit.validation for fit in fits))
    )


def _count_rows_and_nulls(width: int, batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Return each dataset split's row count followed by its null count per feature."""
    is_null = np.isnan(to_matrix(batch["vector"], width))
    return {
        split: np.append(len(rows), is_null[rows].sum(axis=0))
        for split, rows in group_indices(batch["split"]).items()
    }


def _bin_and_repartition(
    input_df: DataFrame, binning: Binning, partitions: int, row_count: int
) -> RDD:
    """Bin and repartition the rows. Binning first shrinks them to a quarter of their size before the shuffle."""
    batches_per_concat = BATCHES_JOINED if row_count >= MIN_ROWS_FOR_JOINING else 1
    bins_type = pa.binary(len(binning.feature))

    def bin_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        bins = binning.apply(to_matrix(batch["vector"], len(binning.features)))
        column = pa.Array.from_buffers(bins_type, len(bins), [None, pa.py_buffer(bins)])
        yield batch.drop_columns("vector").append_column(
            "bins", column.cast(pa.binary())
        )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in map(
            pa.concat_batches, batched(filter(len, batches), batches_per_concat)
        ):
            bins = np.frombuffer(b"".join(batch["bins"].to_pylist()), np.uint8).reshape(
                batch.num_rows, -1
            )
            keys = batch["key"].to_numpy().view(np.uint64)
            labels = batch["label"].to_numpy()
            splits = batch["split"].dictionary_encode()
            rows = _BinnedBatch(
                bins,
                keys,
                labels,
                splits.indices.to_numpy(),
                splits.dictionary.to_pylist(),
            )
            yield pa.record_batch({"rows": [pickle.dumps(rows)]})

    binned_df = map_batches(
        input_df, bin_batch, input_df.drop("vector").withColumn("bins", lit(b"")).schema
    )
    # Sort deterministically so a recomputed partition stays aligned with the margins and replicas derived from it.
    sorted_df = binned_df.repartition(partitions, "key").sortWithinPartitions(
        "key", "label", "split", "bins"
    )
    return unbatched(
        sorted_df.mapInArrow(serialize_batches, "rows binary").rdd.map(
            lambda row: pickle.loads(row.rows)
        )
    )


def _replicate_within_groups(binned: RDD) -> RDD:
    def replicate(partition: Iterable[_BinnedBatch], members: int) -> Iterator[list]:
        return ([(rows.bins, rows.keys)] * members for rows in partition)

    return (
        PartitionGroups(binned.getNumPartitions())
        .exchange(binned, replicate)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )


def _train_in_step(
    spark: SparkSession, binned: RDD, search: Callable, growths: Sequence[BoostingState]
) -> None:
    """Run shared passes until every fit has ended."""
    fits = [state.fit for state in growths]
    class_count = growths[0].class_count
    initial_states = binned.map(
        lambda rows: {
            fit_id: rows.start_of(fit, class_count) for fit_id, fit in enumerate(fits)
        }
    )
    with IterationStateCache(spark, binned, initial_states) as state_cache:
        while steps := {
            fit_id: state.step for fit_id, state in enumerate(growths) if state.step
        }:
            for fit_id, result in _run_pass(state_cache, search, fits, steps).items():
                growths[fit_id].record(*result)


def _run_pass(
    state_cache: IterationStateCache,
    search: Callable,
    fits: Sequence[Fit],
    steps: PassesByFit,
) -> ResultsByFit:
    """Run one pass as a single Spark job and return each fit's totals and best splits."""
    updates = {fit_id: step.update for fit_id, step in steps.items()}
    blocks = state_cache.extend(
        partial(_update_states, updates),
        partial(_checkpoint_states, updates),
        partial(_restore_states, updates),
    )
    broadcast_steps = blocks.context.broadcast(steps)
    results = search(blocks, fits, steps, broadcast_steps)
    broadcast_steps.destroy()
    state_cache.release_older()
    return results


def _search_by_tiles(
    tiles: TileGrid,
    columns: RDD,
    pair_counts: dict,
    blocks: RDD,
    fits: Sequence[Fit],
    steps: PassesByFit,
    shared: Broadcast,
) -> ResultsByFit:
    """Find the best splits by tile, balancing classes on the previous pass's ``pair_counts`` (updated in place)."""
    loads = {
        (fit_id, class_id): pair_counts.get((fit_id, class_id), 0)
        + PAIRS_PER_NODE * sum(counts)
        for fit_id, step in steps.items()
        for class_id, counts in enumerate(step.open_counts())
    }
    groups = _assign_class_groups(loads, tiles.groups)
    gradients_rdd = tiles.exchange(
        blocks,
        partial(_distribute_to_tiles, fits, shared, groups, group_count=tiles.groups),
    )
    candidates_rdd = columns.zip(gradients_rdd).mapPartitionsWithIndex(
        partial(_search_tile, tiles, shared)
    )
    best_splits_rdd = candidates_rdd.partitionBy(
        min(len(steps), tiles.count), int
    ).mapPartitions(partial(_choose, shared))
    results = {}
    for fit_id, totals, splits, counts in best_splits_rdd.collect():
        results[fit_id] = totals, splits
        pair_counts.update(counts)
    best_splits_rdd.cleanShuffleDependencies()
    return results


def _assign_class_groups(
    loads: dict[tuple[int, int], int], count: int
) -> dict[int, list[int]]:
    """Return each fit's class-to-group assignments, given the load of each (fit, class) pair.

    With many fits, use contiguous ranges of equal load so that few fits have to be packed for more than one group.
    """
    if len({fit_id for fit_id, _ in loads}) >= FITS_PER_MEMBER * count:
        total = sum(loads.values()) + 1
        cumulative_loads = accumulate(loads.values(), initial=0)
        group_by_key = {
            key: load * count // total for key, load in zip(loads, cumulative_loads)
        }
    else:
        group_by_key = {
            key: group
            for group, keys in enumerate(balance_groups(loads, count))
            for key in keys
        }
    groups = defaultdict(list)
    for fit_id, class_id in loads:
        groups[fit_id].append(group_by_key[fit_id, class_id])
    return groups


def _search_by_rows(
    copies: RDD | None,
    blocks: RDD,
    fits: Sequence[Fit],
    steps: PassesByFit,
    shared: Broadcast,
) -> ResultsByFit:
    """Shard each fit's nodes across reducers, which return only the totals and best splits."""
    reducer_count = min(blocks.getNumPartitions(), MAX_REDUCERS)
    shard_count = min(2 * math.ceil(reducer_count / len(steps)), reducer_count)
    if copies is None:
        partial_sums_rdd = blocks.mapPartitions(
            partial(_emit_local_sums, fits, shared, shard_count)
        )
    else:
        gradients_rdd = PartitionGroups(copies.getNumPartitions()).exchange(
            blocks, partial(_distribute_to_group, fits, shared)
        )
        partial_sums_rdd = copies.zip(gradients_rdd).mapPartitions(
            partial(_emit_group_sums, shared, shard_count)
        )
    shuffled_rdd = partial_sums_rdd.partitionBy(
        reducer_count, lambda key: key.fit * shard_count + key.place
    )
    best_splits_rdd = shuffled_rdd.mapPartitions(
        partial(_reduce_to_best_splits, shared, shard_count)
    )
    results_by_shard = best_splits_rdd.collectAsMap()
    best_splits_rdd.cleanShuffleDependencies()
    results = {}
    for fit_id in steps:
        totals, splits = zip(
            *(
                results_by_shard[_ShardKey(fit_id, shard_id)]
                for shard_id in range(shard_count)
            )
        )
        leaves = np.concatenate([shard_totals.leaves for shard_totals in totals])
        results[fit_id] = totals[0]._replace(leaves=leaves), np.concatenate(splits)
    return results


def _update_states(
    updates: dict[int, LeafUpdate], rows: _BinnedBatch, progresses: StatesByFit
) -> StatesByFit:
    _freeze_worker_gc()
    return {
        fit_id: progresses[fit_id].updated(rows.bins, update)
        for fit_id, update in updates.items()
    }


def _checkpoint_states(
    updates: dict[int, LeafUpdate], rows: _BinnedBatch, progresses: StatesByFit
) -> dict[int, FitCheckpoint]:
    _freeze_worker_gc()
    return {
        fit_id: progresses[fit_id].saved(update) for fit_id, update in updates.items()
    }


def _restore_states(
    updates: dict[int, LeafUpdate], rows: _BinnedBatch, saved: dict[int, FitCheckpoint]
) -> StatesByFit:
    _freeze_worker_gc()
    return {
        fit_id: saved[fit_id].resumed(rows.bins, update)
        for fit_id, update in updates.items()
    }


def _compute_gradients(
    fits: Sequence[Fit],
    steps: PassesByFit,
    partition: Iterable[tuple[_BinnedBatch, StatesByFit]],
) -> Iterator[tuple[_BinnedBatch, _BatchGradients]]:
    _freeze_worker_gc()
    totals = dict.fromkeys(steps, PassTotals())
    for (rows, states), next_batch in pairwise(chain(partition, [None])):
        pairs = {}
        for fit_id, step in steps.items():
            batch_totals, quantized_pairs = rows.block_for(
                fits[fit_id], states[fit_id]
            ).measure(step)
            totals[fit_id] += batch_totals
            if quantized_pairs is not None:
                pairs[fit_id] = quantized_pairs
        yield rows, _BatchGradients(pairs, {} if next_batch else totals)


def _distribute_to_tiles(
    fits: Sequence[Fit],
    steps: Broadcast[PassesByFit],
    groups: dict[int, list[int]],
    partition: Iterable[tuple],
    group_count: int = CLASS_GROUPS,
) -> Iterator[list[_BatchGradients]]:
    """Split each batch's gradients into one payload per tile group, using each fit's class-to-group assignments."""
    for rows, gradients in _compute_gradients(fits, steps.value, partition):
        payloads = [_BatchGradients({}, {}) for _ in range(group_count)]
        for fit_id, pairs in gradients.pairs.items():
            node_positions = steps.value[fit_id].places(rows.bins, rows.keys, pairs)
            target_groups = np.take(groups[fit_id], pairs.classes)
            for group, payload in enumerate(payloads):
                if len(indices := np.flatnonzero(target_groups == group)):
                    payload.pairs[fit_id] = PackedRoutes.of(
                        pairs.select(indices),
                        [part.take(indices) for part in node_positions],
                    )
        for fit_id, totals in gradients.totals.items():
            packed_leaves = PackedArray.of(totals.leaves.T.copy().view(np.int64))
            payloads[fit_id % group_count].totals[fit_id] = totals._replace(
                leaves=packed_leaves
            )
        yield payloads


def _search_tile(
    tiles: TileGrid,
    steps: Broadcast[PassesByFit],
    tile: int,
    batches: Iterable[tuple[np.ndarray, _BatchGradients]],
) -> Iterator[tuple[int, _TileSplits | PassTotals]]:
    """Yield the best splits on this tile's columns and the totals of the fits assigned to it, keyed by fit."""
    _freeze_worker_gc()
    totals: dict[int, PassTotals] = defaultdict(PassTotals)
    buffer, pending_routes, buffered_rows = [], defaultdict(list), 0
    running_sums = {fit_id: {} for fit_id in steps.value}
    for (columns, gradients), next_batch in pairwise(chain(batches, [None])):
        for fit_id, sums in gradients.totals.items():
            if fit_id % tiles.count == tile:
                totals[fit_id] += sums._replace(
                    leaves=sums.leaves.unpacked().astype(np.int64).view(np.float64).T
                )
        for fit_id, packed in gradients.pairs.items():
            pending_routes[fit_id].append(packed.unpacked(buffered_rows))
        buffer.append(columns)
        buffered_rows += columns.shape[1]
        if next_batch and buffered_rows < ROWS_PER_TILE_STRETCH:
            continue
        columns, buffer, buffered_rows = (
            np.concatenate([part.T for part in buffer]).T,
            [],
            0,
        )
        for fit_id, step in steps.value.items():
            class_sums = _class_sums(
                step,
                columns,
                chain.from_iterable(pending_routes.pop(fit_id, ())),
                running_sums[fit_id],
            )
            if next_batch:
                running_sums[fit_id] = dict(class_sums)
            else:
                yield from (
                    (fit_id, candidate)
                    for candidate in _class_splits(step, tiles, tile, class_sums)
                )
    yield from totals.items()


def _class_sums(
    step: PassSpec, columns: np.ndarray, routes: Iterable[tuple], running_sums: dict
) -> Iterator[tuple]:
    """Yield each class's gradient pair count and histograms, merged with ``running_sums``."""
    by_class = defaultdict(list)
    open_counts = step.open_counts()
    for class_id, routed in routes:
        if any(open_counts[class_id]):
            by_class[class_id].append(routed)
    for class_id, parts in by_class.items():
        routed = RoutedPairs(
            *(np.concatenate(values, axis=-1) for values in zip(*parts))
        )
        sums = routed.histograms(columns, open_counts[class_id])
        count, previous_sums = running_sums.pop(class_id, (0, None))
        yield class_id, (
            count + len(routed.rows),
            np.add(previous_sums, sums, dtype=np.int64) if count else sums,
        )
    yield from running_sums.items()


def _class_splits(
    step: PassSpec, tiles: TileGrid, tile: int, class_sums: Iterable[tuple]
) -> Iterator[_TileSplits]:
    rules = step.rules()
    tile_columns = tiles.columns_of(tile)
    offsets = np.cumsum([0, *map(sum, step.open_counts())]).tolist()
    for class_id, (pair_count, sums) in class_sums:
        splits = find_best_splits(
            sums,
            rules._replace(
                allowed=rules.allowed[
                    offsets[class_id] : offsets[class_id + 1], tile_columns
                ]
            ),
        )
        splits["column"] += tile_columns.start
        yield _TileSplits(tile, class_id, pair_count, offsets[class_id], splits)


def _choose(
    steps: Broadcast[PassesByFit],
    received: Iterable[tuple[int, _TileSplits | PassTotals]],
) -> Iterator[tuple]:
    """Yield each fit's totals, best splits across tiles, and pair counts by class. Break ties by lowest column index."""
    _freeze_worker_gc()
    totals, candidates = {}, defaultdict(list)
    for fit_id, item in received:
        if isinstance(item, PassTotals):
            totals[fit_id] = item
        else:
            candidates[fit_id].append(item)
    for fit_id in totals:
        splits = np.full(steps.value[fit_id].node_count, NO_SPLIT)
        for candidate in sorted(
            candidates[fit_id], key=lambda candidate: candidate.tile
        ):
            best = splits[candidate.first : candidate.first + len(candidate.splits)]
            np.copyto(
                best, candidate.splits, where=candidate.splits["score"] > best["score"]
            )
        yield fit_id, totals[fit_id], splits, {
            (fit_id, item.class_id): item.pair_count for item in candidates[fit_id]
        }


def _distribute_to_group(
    fits: Sequence[Fit],
    steps: Broadcast[PassesByFit],
    partition: Iterable[tuple[_BinnedBatch, StatesByFit]],
    members: int,
) -> Iterator[list[_BatchGradients]]:
    """Split each batch's gradients into one payload per member of the partition group."""
    chunk_count = 1 if len(steps.value) >= FITS_PER_MEMBER * members else members
    for _, gradients in _compute_gradients(fits, steps.value, partition):
        payloads = [_BatchGradients({}, {}) for _ in range(members)]
        for offset, (fit_id, pairs) in enumerate(gradients.pairs.items()):
            for index, chunk in enumerate(
                pack_pairs_by_class(pairs, chunk_count), offset
            ):
                payloads[index % members].pairs[fit_id] = chunk
        for fit_id, totals in gradients.totals.items():
            payloads[fit_id % members].totals[fit_id] = totals
        yield payloads


def _emit_local_sums(
    fits: Sequence[Fit],
    steps: Broadcast[PassesByFit],
    pieces: int,
    partition: Iterable[tuple[_BinnedBatch, StatesByFit]],
) -> Iterator[tuple[_ShardKey, _PartialSums]]:
    batches = (
        (rows.bins, rows.keys, gradients)
        for rows, gradients in _compute_gradients(fits, steps.value, partition)
    )
    return _emit_partial_sums(steps.value, pieces, batches)


def _emit_group_sums(
    steps: Broadcast[PassesByFit], pieces: int, partition: Iterable[tuple]
) -> Iterator[tuple[_ShardKey, _PartialSums]]:
    def unpack(payload: _BatchGradients) -> _BatchGradients:
        return payload._replace(
            pairs={
                fit_id: unpack_pairs(chunk) for fit_id, chunk in payload.pairs.items()
            }
        )

    return _emit_partial_sums(
        steps.value,
        pieces,
        ((*replica, unpack(payload)) for replica, payload in partition),
    )


def _emit_partial_sums(
    steps: PassesByFit, pieces: int, batches: Iterable[tuple]
) -> Iterator[tuple[_ShardKey, _PartialSums]]:
    """Aggregate (bins, keys, gradients) batches for each fit and yield the partial sums, sharded by node."""
    _freeze_worker_gc()
    totals: dict[int, PassTotals] = defaultdict(PassTotals)
    accumulators: dict[int, GradientAccumulator] = defaultdict(GradientAccumulator)
    buffer = []
    pending_routes = defaultdict(list)
    buffered_rows = 0
    for (bins, keys, gradients), next_batch in pairwise(chain(batches, [None])):
        for fit_id, sums in gradients.totals.items():
            totals[fit_id] += sums
        for fit_id, pairs in gradients.pairs.items():
            pending_routes[fit_id].append(
                (
                    steps[fit_id].reached(bins, keys, pairs),
                    pairs.rows + buffered_rows,
                    *pairs[1:],
                )
            )
        buffer.append(bins)
        buffered_rows += len(bins)
        if next_batch and buffered_rows < ROWS_PER_STRETCH:
            continue
        bins = np.concatenate(buffer)
        buffer = []
        buffered_rows = 0
        for fit_id, step in steps.items():
            if fit_id in pending_routes:
                nodes, *columns = (
                    np.concatenate(parts, axis=-1)
                    for parts in zip(*pending_routes.pop(fit_id))
                )
                accumulators[fit_id].add_pairs(bins, GradientPairs(*columns), nodes)
            if not next_batch:
                yield from _shard_sums(
                    fit_id,
                    step,
                    pieces,
                    totals.get(fit_id),
                    accumulators.pop(fit_id, GradientAccumulator()),
                )


def _shard_sums(
    number: int,
    step: PassSpec,
    pieces: int,
    totals: PassTotals | None,
    accumulator: GradientAccumulator,
) -> Iterator[tuple]:
    allowed = step.rules().allowed if accumulator.loose else None
    leaves = np.array_split(totals.leaves, pieces) if totals else None
    for shard_id, shard in enumerate(accumulator.divided(_node_ranges(step, pieces))):
        has_sums = shard.summed or any(len(entries.rows) for entries in shard.loose)
        sums = _PartialSums(
            totals and totals._replace(leaves=leaves[shard_id]),
            shard.packed(allowed) if has_sums else None,
        )
        if any(sums):
            yield _ShardKey(number, shard_id), sums


def _reduce_to_best_splits(
    steps: Broadcast[PassesByFit],
    pieces: int,
    received: Iterable[tuple[_ShardKey, _PartialSums]],
) -> Iterator[tuple[_ShardKey, tuple]]:
    """Merge the partial sums from all partitions, one shard at a time, and find each node's best split."""
    _freeze_worker_gc()
    sums_by_shard: dict[_ShardKey, list[_PartialSums]] = defaultdict(list)
    for key, sums in received:
        sums_by_shard[key].append(sums)
    while sums_by_shard:
        key, partial_sums = sums_by_shard.popitem()
        step = steps.value[key.fit]
        accumulator = GradientAccumulator()
        for packed in filter(None, (part.tally for part in partial_sums)):
            accumulator.merge(packed.unpacked())
        totals = sum(
            (part.totals for part in partial_sums if part.totals), PassTotals()
        )
        yield key, (
            totals,
            accumulator.best_splits(
                _node_ranges(step, pieces)[key.place], step.rules()
            ),
        )


def _node_ranges(step: PassSpec, pieces: int) -> list[range]:
    count = step.node_count
    return [
        range(*bounds)
        for bounds in pairwise(
            count * shard_id // pieces for shard_id in range(pieces + 1)
        )
    ]


@cache
def _freeze_worker_gc() -> None:
    """Exclude imported modules from the garbage collection after each task, which can take longer than a short task."""
    gc.freeze()
