"""Partition groups that shard classes across their members, so each node gets one histogram per group.

The group's binned rows are replicated to every member. In each pass, a partition computes the gradients of its own
rows, a few bytes each, and shuffles them to the members assigned to their classes. Group size is bounded, and
there are always at least two groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
from pyspark import RDD

from aislekit.models.boosting.packing import PackedArray
from aislekit.models.boosting.summing import GradientPairs
from aislekit.operators.lineage import unbatched

TEAM_SIZE = 6


@dataclass(frozen=True)
class PartitionGroups:
    """Round-robin assignment of a given number of ``partitions`` to groups."""

    partitions: int

    def team_of(self, partition_id: int) -> range:
        """Return the IDs of all partitions in the same group as ``partition_id``."""
        group_count = max(math.ceil(self.partitions / TEAM_SIZE), 2)
        return range(partition_id % group_count, self.partitions, group_count)

    def exchange(
        self, batches: RDD, shard_fn: Callable[[Iterator, int], Iterable[list]]
    ) -> RDD:
        """Shuffle one shard of every batch to each member of its partition group.

        ``shard_fn`` takes a partition's iterator and its group size, and yields a list of shards per batch.
        A member receives its group's batches in the same order in every exchange, so the results can be zipped.
        """

        def key_by_target(partition_id: int, records: Iterator) -> Iterator[tuple]:
            group = self.team_of(partition_id)
            for batch_idx, shards in enumerate(shard_fn(records, len(group))):
                yield from (
                    ((target, partition_id, batch_idx), shard)
                    for target, shard in zip(group, shards, strict=True)
                )

        keyed_rdd = batches.mapPartitionsWithIndex(key_by_target)
        return unbatched(
            keyed_rdd.repartitionAndSortWithinPartitions(
                self.partitions, itemgetter(0)
            ).values()
        )


def pack_pairs_by_class(
    pairs: GradientPairs, shard_count: int
) -> list[list[PackedArray]]:
    """Sort the pairs by class and pack them into evenly sized shards.

    Random batches are all split at approximately the same class boundaries.
    """
    order = pairs.classes.astype(
        np.min_scalar_type(pairs.classes.max(initial=0))
    ).argsort(kind="stable")
    shards = []
    for rows, classes, *amounts in map(
        pairs.select, np.array_split(order, shard_count)
    ):
        shards.append(
            [
                PackedArray.of(part)
                for part in (
                    np.diff(rows, prepend=0),
                    np.diff(classes, prepend=0),
                    *amounts,
                )
            ]
        )
    return shards


def unpack_pairs(shard: list[PackedArray]) -> GradientPairs:
    """Decode one shard produced by :func:`pack_pairs_by_class`."""
    rows, classes, *amounts = (part.unpacked() for part in shard)
    return GradientPairs(
        rows.cumsum(dtype=np.intp), classes.cumsum(dtype=np.intp), *amounts
    )
