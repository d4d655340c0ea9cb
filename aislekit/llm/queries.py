"""Jobs that run the operators on the tables in a data directory. Each returns a compact report, one row per input."""

from __future__ import annotations

from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    lit,
    sha2,
    size,
)

from aislekit.llm import (
    bpe,
    chosen_path,
    mixing,
    pivot_index,
    quality_rules,
    token_records,
    warc,
)
from aislekit.llm.recurrent_lm import RecurrentModel
from aislekit.sources.tables import read_repartitioned, read_table

MIX_SETTINGS = mixing.MixSettings(budget=1.5, max_epochs=2)
NEAR_DUPLICATE_SETTINGS = chosen_path.JoinSettings(shingle_words=3, threshold=0.85)
END_ID = 1


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of the documents labelled as high quality."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
    )


def source_weights(sources: list[mixing.Source]) -> list[int]:
    """Return one weight per source, cycling through 3, 1 and 2."""
    return list(islice(cycle([3, 1, 2]), len(sources)))


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report the token count and hashes of the ids and the decoded text."""
    encoded = bpe.encode(
        read_repartitioned(spark, data_dir, "documents"),
        tokenizer_path,
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix 1.5 times the size of the corpus, and report the number of words sampled from each document."""
    mix = mixing.plan_mix(
        read_table(spark, data_dir, "documents"), source_weights, MIX_SETTINGS
    )
    shard_bounds = array_min("shards").alias("first_shard"), array_max("shards").alias(
        "last_shard"
    )
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", *shard_bounds
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document on length, repetition, and n-gram similarity to the trusted documents."""
    results = quality_rules.evaluate_quality(
        read_repartitioned(spark, data_dir, "documents"), trusted_ids(spark, data_dir)
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", "log_ratio", "threshold"
    )


def score_with_recurrent_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a recurrent language model on an 80% split of the documents, and score all of them."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(1)
    model = RecurrentModel.fit(docs.filter(~is_held_out))
    train_tokens = lit(model.lexicon.value.tokens).cast("long").alias("train_tokens")
    return model.score(read_repartitioned(spark, data_dir, "documents")).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def store_token_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents as binary token records, read them back, and report their token offsets and checksums."""
    folder = token_records.write_records(
        read_table(spark, data_dir, "documents"), END_ID, output_dir, tokenizer_path
    )
    records = token_records.read_records(
        token_records.read_index(spark, folder), folder, as_bytes=True
    )
    return records.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def deduplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors connected by a cosine similarity of at least 0.95, and keep the first of each cluster."""
    return pivot_index.find_near_duplicates(read_table(spark, data_dir, "embeddings"))


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with a three-word shingle Jaccard similarity >= 0.85, and keep the first of each cluster."""
    return chosen_path.find_near_duplicates(
        read_repartitioned(spark, data_dir, "documents"), NEAR_DUPLICATE_SETTINGS
    ).drop("row_key")


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files, read them back, and report each record."""
    folder = warc.write_archives(read_table(spark, data_dir, "pages"), output_dir)
    records = warc.read_archives(spark, folder)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
