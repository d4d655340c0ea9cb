"""Helpers for reading tables as streams and writing streams to tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from aislekit.operators.batches import map_batches
from aislekit.schemas import TABLES
from aislekit.session import default_settings
from aislekit.sources import files
from aislekit.sources.keyed import KeyedTable
from aislekit.sources.tables import table_path

# RocksDB keeps state on executor disks, so heap size does not limit it. Each batch checkpoints only its changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Trigger, watermark and batch size settings for a streaming query.

    By default the query processes all available data in batches of at most ``batch_bytes`` and then stops,
    so a scheduler can restart it at any time. With ``interval`` it keeps running on a processing-time trigger.

    By default all late rows are accepted, which requires keeping every id in state. Setting ``lateness``,
    for example to ``"14 days"``, adds a watermark that evicts older state and drops rows arriving later than that.
    """

    interval: str | None = None
    lateness: str | None = None
    batch_bytes: int = 64 << 30

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a file stream reader with the configured batch size."""
        return spark.readStream.option("maxBytesPerTrigger", self.batch_bytes).option(
            "maxFileAge", "36500d"
        )

    def read(self, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
        """Read a known table as a file stream. Spark accepts a single file only through a glob pattern."""
        if not files.exists(spark, table_path(data_dir, name)):
            raise FileNotFoundError(f"There is no {name} table in {data_dir}.")
        escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(data_dir))
        return (
            self.reader(spark)
            .schema(TABLES[name])
            .parquet(table_path(escaped_dir, f"{{{name}}}"))
        )

    def bounded(self, df: DataFrame, event_time: str) -> DataFrame:
        """Add a watermark to ``df`` if ``lateness`` is set."""
        return df.withWatermark(event_time, self.lateness) if self.lateness else df

    def once(self, df: DataFrame, id_column: str, event_time: str) -> DataFrame:
        """Deduplicate redelivered rows, which are exact copies and therefore share the same event time.

        Spark shuffles all copies of a row to one task, so each Arrow batch is deduplicated first to limit skew.
        """

        def deduplicate_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            yield batch.take(pc.index_in(pc.unique(batch[id_column]), batch[id_column]))

        partially_deduplicated = map_batches(df, deduplicate_batch)
        return self.bounded(partially_deduplicated, event_time).dropDuplicates(
            [id_column, event_time]
        )

    def run(
        self, spark: SparkSession, writer: DataStreamWriter, checkpoint: str
    ) -> None:
        """Start a streaming query and wait for it to terminate."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with default_settings(spark, STATE_SETTINGS):
            query = (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )
        query.awaitTermination()

    def append(self, df: DataFrame, folder: str, name: str) -> DataFrame:
        """Append the stream to a Parquet table with exactly-once semantics and return the table."""
        spark = df.sparkSession
        path = table_path(folder, name)
        self.run(
            spark,
            df.writeStream.format("parquet").option("path", path),
            f"{folder}/checkpoints/{name}",
        )
        return spark.read.schema(df.schema).parquet(path)

    def each_batch(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        folder: str,
        name: str,
    ) -> None:
        """Pass each micro-batch's new or updated rows to ``process_batch``, which must be idempotent."""
        writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
        self.run(df.sparkSession, writer, f"{folder}/checkpoints/{name}")

    def upsert(
        self, aggregated_df: DataFrame, folder: str, name: str, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert the changed rows of a streaming aggregation into a table and return the table."""
        table = KeyedTable(aggregated_df.sparkSession, f"{folder}/{name}", keys)
        self.each_batch(aggregated_df, table.put, folder, name)
        return table.read(aggregated_df.schema)
