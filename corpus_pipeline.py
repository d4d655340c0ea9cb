"""Pipeline that turns raw documents into a shuffled, tokenized training mix.

Each stage reads the previous stage's output from a Parquet table in the shared folder. All stages except
the last preserve their input columns. ``labels.parquet`` in the data folder identifies the trusted
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from aislekit.llm import bpe, chosen_path, mixing, perplexity_filter, quality_rules
from aislekit.llm.queries import MIX_SETTINGS, source_weights, trusted_ids
from aislekit.session import resolve_output_folder
from aislekit.sources.tables import read_table, write_table


def drop_improbable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no words, or exceed the perplexity threshold for their language."""
    return perplexity_filter.keep_passing(docs, trusted_ids(spark, sf_dir))


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short or repetitive, or whose n-grams are unlike those of trusted text."""
    return quality_rules.keep_passing(docs, trusted_ids(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the first document of each cluster with at least 80% five-word shingle similarity.

    Rows with no words or a null id are not clustered.
    """
    return chosen_path.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents into shuffled shards to match the source weights, using each document at most twice.

    Null is treated as a separate source, and texts with no words are excluded.
    """
    return mixing.plan_mix(docs, source_weights, MIX_SETTINGS).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and the SHA-256 digest of the decoded text. A null text has no ids."""
    encoded = bpe.encode(docs, keep=["doc_id", "lang", "source"], round_trip=True)
    report_columns = {
        "n_tokens": size("ids").cast("long"),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded.withColumns(report_columns).drop("decoded")


STAGES = [
    ("quality_classifier", drop_improbable),
    ("quality_rules", drop_rule_breakers),
    ("near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents.parquet``, write a table named after each stage, and return the final table."""
    folder = resolve_output_folder(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), folder, name)
    return docs
