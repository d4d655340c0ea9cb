"""Streaming ingestion of raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aislekit.session import (
    cached,
    resolve_output_folder,
    run_concurrently,
    tuning_settings,
)
from aislekit.sources import exports
from aislekit.sources.deliveries import FileSource
from aislekit.sources.keyed import BatchLog
from aislekit.sources.tables import table_path
from aislekit.streaming.runner import StreamSettings

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def ingest_arriving_exports(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Ingest each new export into ``products`` or ``quarantine``, and return the ``ledger`` of all files.

    Each micro-batch overwrites its own partition of the three tables, so retrying a failed batch is
    idempotent. A file is added to the ledger only after its records are written.
    """
    folder = resolve_output_folder(spark, output_dir, "stream-ingest")
    source = FileSource(spark, landing_dir)
    ledger = BatchLog(spark, table_path(folder, "ledger"), exports.LEDGER)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_partition(df: DataFrame, table_name: str) -> None:
            df.write.mode("overwrite").parquet(
                f"{table_path(folder, table_name)}/batch={batch_id}"
            )

        ingested_files = ledger.read().filter(col("batch") < batch_id).hint("merge")
        empty_files = source.empty_files(source.scan("binaryFile")).join(
            ingested_files, "file_name", "left_anti"
        )
        with cached(
            exports.array_elements_in(source, batch_df, empty_files)
        ) as elements:
            products, quarantine, counts = exports.unpack(elements)
            run_concurrently(
                spark,
                lambda: write_partition(products, "products"),
                lambda: write_partition(quarantine, "quarantine"),
            )
            ledger.put(counts, batch_id)

    reader = settings.reader(spark).format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    # Omit the content column to support files of any size; each task reads its files directly.
    file_stream = reader.load(landing_dir, recursiveFileLookup=True).select(
        "path", "length"
    )
    # By default, Spark starts one task per file in a micro-batch just to look up its size.
    with tuning_settings(
        spark,
        {_LISTING_PARALLELISM_SETTING: str(2 * spark.sparkContext.defaultParallelism)},
    ):
        settings.each_batch(file_stream, process_batch, folder, "ledger")
    return ledger.read().drop("batch")
