"""Skew-tolerant joins using broadcasting and key salting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    count,
    explode,
    lit,
    map_entries,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from aislekit.session import reliable_checkpoint
from aislekit.sources import files
from aislekit.sources.tables import read_table, table_path

# The column hashed to derive the salt. It must vary across rows that share a hot key.
SaltSource = Column | str

MAX_HOT_KEYS = 1024
MAX_SALTS = 1024
MAX_BROADCAST_BYTES = 32 << 20
MAX_BROADCAST_KEYS = 1_000_000
# Spark's in-memory row format uses a slot of this size per value, followed by the variable-length data.
SLOT_BYTES = 8


def get_salt_count(rows: DataFrame) -> int:
    """Return the number of salts per hot key: several per shuffle partition, to allow for hash collisions."""
    return min(
        4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS
    )


def find_hot_key_hashes(rows: DataFrame, join_keys: Sequence[str]) -> list[int]:
    """Return the hashes of all keys that could overload a task, using a single-pass, fixed-size sketch.

    The sketch can return false positives, which only cost a few replicated rows.
    """
    support = 1 / min(get_salt_count(rows), MAX_HOT_KEYS)
    return sorted(
        rows.select(xxhash64(*join_keys).alias("key"))
        .freqItems(["key"], support)
        .first()[0]
    )


def assign_salt(
    join_keys: Sequence[str],
    hot_key_hashes: Sequence[int],
    num_salts: int,
    salt_source: SaltSource,
) -> Column:
    """Return the salt for a row on the skewed side of a join. The salt is 0 unless the key is hot."""
    salt = pmod(xxhash64(salt_source), lit(num_salts)).cast("int")
    return when(xxhash64(*join_keys).isin(list(hot_key_hashes)), salt).otherwise(0)


def explode_salts(
    join_keys: Sequence[str], hot_key_hashes: Sequence[int], num_salts: int
) -> Column:
    """Return a generator column that replicates a lookup-side row once per possible salt of its key."""
    return explode(
        sequence(
            lit(0),
            when(
                xxhash64(*join_keys).isin(list(hot_key_hashes)), num_salts - 1
            ).otherwise(0),
        )
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_source: SaltSource,
    how: str = "left",
) -> DataFrame:
    """Left or inner join to a table with one row per key, salting hot keys by ``salt_source``.

    Adaptive query execution does not split a skewed join whose other side comes directly from an
    aggregation on the join key, as most lookup tables here do.
    """
    hot_key_hashes = find_hot_key_hashes(rows, join_keys)
    num_salts = get_salt_count(rows)
    salted_df = rows.withColumn(
        "_salt", assign_salt(join_keys, hot_key_hashes, num_salts, salt_source)
    )
    return salted_df.join(
        lookup_df.withColumn(
            "_salt", explode_salts(join_keys, hot_key_hashes, num_salts)
        ),
        [*join_keys, "_salt"],
        how,
    ).drop("_salt")


def estimate_memory_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed in-memory size of a DataFrame in bytes."""
    return df.agg(F.sum(_estimate_value_bytes(struct("*"), df.schema))).first()[0] or 0


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif isinstance(kind, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        payload_bytes = aggregate(
            value,
            lit(0),
            lambda acc, element: acc + _estimate_value_bytes(element, kind.elementType),
        )
    elif isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        payload_bytes = _estimate_value_bytes(map_entries(value), ArrayType(entry_type))
    else:
        return lit(SLOT_BYTES)
    return SLOT_BYTES + coalesce(payload_bytes, lit(0))


@dataclass(frozen=True)
class LookupTable:
    """A table with few rows per key. Uses a broadcast join if its measured size is small, else a salted join."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> LookupTable:
        """Materialize a DataFrame and check whether it is small enough to broadcast.

        Spark estimates an aggregate to be as large as its input, and starts shuffling the other side of a join
        before runtime statistics correct that. Checkpointing gives the actual size in time to avoid the shuffle,
        and Spark's ContextCleaner can remove the checkpoint once no plan references it.
        """
        checkpointed_df = reliable_checkpoint(df)
        return cls(
            checkpointed_df,
            estimate_memory_bytes(checkpointed_df) <= MAX_BROADCAST_BYTES,
        )

    def renamed(self, *names: str) -> LookupTable:
        """Return a copy of this lookup table with its columns renamed."""
        return LookupTable(self.table.toDF(*names), self.is_small)

    def join(
        self,
        rows: DataFrame,
        join_keys: Sequence[str],
        salt_source: SaltSource,
        how: str = "left",
    ) -> DataFrame:
        """Join ``rows`` to this table. If a shuffle is required, hot keys are salted by ``salt_source``."""
        if self.is_small:
            return rows.join(broadcast(self.table), list(join_keys), how)
        return salted_join(rows, self.table, join_keys, salt_source, how)


def join_saved_lookup(
    rows: DataFrame,
    folder: str,
    name: str,
    join_keys: Sequence[str],
    salt_source: SaltSource,
    how: str = "left",
) -> DataFrame:
    """Join to a saved lookup table, estimating its in-memory size only if its files fit the broadcast limit."""
    spark = rows.sparkSession
    lookup_df = read_table(spark, folder, name)
    disk_bytes = files.size_in_bytes(spark, table_path(folder, name))
    is_small = (
        disk_bytes <= MAX_BROADCAST_BYTES
        and estimate_memory_bytes(lookup_df) <= MAX_BROADCAST_BYTES
    )
    return LookupTable(lookup_df, is_small).join(rows, join_keys, salt_source, how)


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_source: SaltSource,
    how: str = "left",
) -> DataFrame:
    """Join to a computed lookup table whose size is not known in advance."""
    return LookupTable.of(lookup_df).join(rows, join_keys, salt_source, how)


def join_large_table(left_df: DataFrame, large_df: DataFrame, key: str) -> DataFrame:
    """Left join to a large table.

    If ``left_df`` is small, a broadcast semi join filters ``large_df`` first to avoid shuffling all of it.
    """
    keys_df = left_df.select(key)
    if keys_df.count() <= MAX_BROADCAST_KEYS:
        large_df = large_df.join(broadcast(keys_df), key, "left_semi")
    return left_df.join(large_df, key, "left")


def deduplicate_by_key(
    rows: DataFrame, key: str, keys_df: DataFrame | None = None
) -> DataFrame:
    """Keep one row per non-null key, shuffling only rows with duplicate keys.

    Duplicates are detected from the key column alone, or from ``keys_df``, a narrow table with the same
    per-key row counts as ``rows``.
    """
    counts_df = (
        (rows if keys_df is None else keys_df)
        .groupBy(key)
        .agg(count("*").alias("_copies"))
    )
    duplicate_keys = LookupTable.of(counts_df.filter("_copies > 1"))
    if duplicate_keys.table.isEmpty():
        return rows
    flagged_df = duplicate_keys.join(rows, [key], spark_partition_id())
    deduplicated_df = flagged_df.filter("_copies > 1").dropDuplicates([key])
    return (
        flagged_df.filter("_copies IS NULL")
        .unionByName(deduplicated_df)
        .select(*rows.columns)
    )
