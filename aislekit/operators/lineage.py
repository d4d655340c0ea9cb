"""Caching and checkpointing of row state for iterative jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import RDD, StorageLevel
from pyspark.serializers import CPickleSerializer
from pyspark.sql import SparkSession

from aislekit.session import get_shared_folder
from aislekit.sources.files import discard_checkpoint

CHECKPOINT_INTERVAL = 20


def unbatched(rdd: RDD) -> RDD:
    """Reserialize an RDD without batching. Two such RDDs can be zipped without an extra Python round trip."""
    return rdd._reserialize(CPickleSerializer())


class IterationStateCache:
    """Cache state across iterations, with one state per element of the :func:`unbatched` ``rows`` RDD.

    The input rows are never rewritten. Exiting the ``with`` block releases all states.

    State is periodically checkpointed to the shared folder, so losing an executor only requires
    recomputing the iterations since the last checkpoint.
    """

    def __init__(self, spark: SparkSession, rows: RDD, start: RDD) -> None:
        get_shared_folder(spark)
        self.spark = spark
        self.rows = rows
        self.current = unbatched(start)
        self.length = 0
        self.cached: list[RDD] = []
        self.saved: list[RDD] = []

    def __enter__(self) -> IterationStateCache:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._release(keep=0)

    def extend(self, update: Callable, snapshot: Callable, resume: Callable) -> RDD:
        """Apply ``update`` to each element and its current state, and return (element, next state) pairs.

        Checkpoint iterations do the same in two steps: ``snapshot`` produces the minimal data to write, and
        ``resume`` builds the next state from it.
        """
        self.length += 1
        if self.length % CHECKPOINT_INTERVAL == 0:
            self.current, update = self._following(snapshot), resume
            self.current.checkpoint()
            self.saved.append(self.current)
        self.current = self._following(update).persist(StorageLevel.MEMORY_AND_DISK)
        self.cached.append(self.current)
        return self.rows.zip(self.current)

    def release_older(self) -> None:
        """Release all but the latest cached state and checkpoint.

        Call only after a job has materialized the latest state, and thereby written its checkpoint.
        """
        self._release(keep=1)

    def _following(self, step: Callable) -> RDD:
        return unbatched(self.rows.zip(self.current).map(lambda pair: step(*pair)))

    def _release(self, keep: int) -> None:
        while len(self.cached) > keep:
            self.cached.pop(0).unpersist()
        while len(self.saved) > keep:
            discard_checkpoint(self.spark, self.saved.pop(0))
