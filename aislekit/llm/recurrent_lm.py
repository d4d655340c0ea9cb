"""A recurrent language model that trains on a full corpus and scores documents without truncation.

Tokens are ASCII-lowercased words plus one end-of-text token per text. The network has a fixed number of units.
A common word has its own unit; rarer words of the same language and similar frequency share one, in
proportion to their exact counts. The vocabulary table can therefore be any size, and the probabilities of all
tokens, including the out-of-vocabulary token, sum to one. The most frequent words are broadcast, and the
rest are looked up in that table with a join.

Training runs for one epoch, split into a few passes. In each pass every task trains a model replica on its
partition of that pass's texts, and the parameters are averaged by tree aggregation (McDonald et al., 2010).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from aislekit.llm import gru
from aislekit.llm.rows import long_id, materialize
from aislekit.llm.words import (
    EncodedWords,
    lengths_to_offsets,
    lookup_word_indices,
    segment_sums,
    split_words,
    text_chunks,
    text_or_empty,
)
from aislekit.operators.batches import map_batches, group_indices, sum_batches
from aislekit.operators.joins import salted_join

RARE_UNIT, FIRST_WORD_UNIT = 1, 2
SMOOTHING_COUNT = 0.5
MIN_LANES, MAX_LANES = 8, 512
UPDATES_PER_BATCH = 48


@dataclass(frozen=True)
class ModelSettings:
    """Network architecture and training hyperparameters.

    Backpropagation is truncated to ``window`` tokens. ``pass_shares`` splits the texts among the passes; the
    early ones are short because replicas of an untrained network diverge quickly. The broadcast lexicon holds
    at most ``max_frequent_words`` words and excludes those that occur only once.
    """

    hidden: int = 16
    classes: int = 32
    class_size: int = 32
    window: int = 16
    learning_rate: float = 0.02
    pass_shares: tuple[int, ...] = (1, 3, 12)
    max_frequent_words: int = 1 << 19
    seed: int = 0


@dataclass(frozen=True)
class Lexicon:
    """The frequent ``words`` with their ``counts`` and ``units``, plus totals for the training corpus."""

    words: pa.Array
    counts: np.ndarray
    units: np.ndarray
    texts: int
    rare_words: int
    rare_tokens: int

    @property
    def tokens(self) -> int:
        """The total number of training tokens."""
        return int(self.counts.sum()) + self.rare_tokens + self.texts

    @property
    def smoothed_tokens(self) -> float:
        """The total token count after additive smoothing, including one out-of-vocabulary token."""
        return self.tokens + SMOOTHING_COUNT * (
            len(self.words) + self.rare_words + bool(self.texts) + 1
        )

    def unit_counts(self, n_units: int) -> np.ndarray:
        """Return the sum of the smoothed token counts for each unit."""
        totals = np.bincount(self.units, self.counts + SMOOTHING_COUNT, n_units).astype(
            np.float64
        )
        totals[gru.END_UNIT] = self.texts + SMOOTHING_COUNT
        totals[RARE_UNIT] = self.rare_tokens + SMOOTHING_COUNT * (self.rare_words + 1)
        return totals

    def read(self, texts: pa.Array) -> tuple[EncodedWords, np.ndarray, np.ndarray]:
        """Tokenize texts and return the words, each distinct word's count (0 if rare), and each token's unit."""
        words = split_words(pc.ascii_lower(texts))
        indices = lookup_word_indices(self.words, words.distinct)
        units = np.append(self.units, RARE_UNIT).astype(np.int32)[indices][words.codes]
        return (
            words,
            np.append(self.counts, 0)[indices],
            np.insert(units, words.offsets[1:], gru.END_UNIT),
        )


@dataclass(frozen=True)
class RecurrentModel:
    """A fitted model. ``rare_counts`` is a materialized ``word`` and ``count`` table of words not in the lexicon."""

    lexicon: Broadcast[Lexicon]
    rare_counts: DataFrame
    weights: gru.Weights

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: ModelSettings = ModelSettings()
    ) -> RecurrentModel:
        """Train on the full ``text`` of every row; ``lang`` only determines which words share a unit or class.

        A null text is treated as empty and a null language as a separate language. Duplicate rows each count.
        Other columns are ignored. Empty input gives an empty vocabulary. The weights depend on the input
        partitioning; the counts do not.
        """
        texts = docs.select(text_or_empty(), text_or_empty("lang"))
        counts = materialize(_count_words(texts), "word-counts")
        lexicon, min_count = _build_lexicon(counts, texts.count(), settings)
        broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)
        rare_counts = counts.filter(col("count") < min_count).drop("lang")
        return cls(
            broadcast_lexicon,
            rare_counts,
            _train(texts.drop("lang"), broadcast_lexicon, settings),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each ``doc_id`` and ``text`` row.

        ``score`` is the log10 probability of the full text under the network, and ``base_score`` is the same under
        the smoothed unigram model. A null or empty text has only the end-of-text token. Ids may be null or
        duplicated, other columns are ignored, and empty input returns an empty result.
        """
        lexicon, weights = self.lexicon, self.weights
        schema = "doc_id long, n_tokens long, n_known long, log_counts double, network double, rare array<string>"
        texts = docs.select(long_id("doc_id"), text_or_empty())
        partial_scores = map_batches(
            texts, lambda batch: [_score_batch(batch, lexicon.value, weights)], schema
        )
        scores = materialize(
            partial_scores.withColumn("row", monotonically_increasing_id()),
            "partial-scores",
        )
        rare_tokens = salted_join(
            scores.select("row", explode("rare").alias("word")),
            self.rare_counts,
            ["word"],
            "row",
        )
        log_count = log10(coalesce("count", lit(0)) + SMOOTHING_COUNT)
        rare_totals = rare_tokens.groupBy("row").agg(
            F.count("count").alias("rare_known"),
            F.sum(log_count).alias("rare_log_counts"),
        )
        log_counts = col("log_counts") + coalesce("rare_log_counts", lit(0.0))
        return scores.join(rare_totals, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
            (
                log_counts - col("n_tokens") * math.log10(lexicon.value.smoothed_tokens)
            ).alias("base_score"),
            (log_counts + col("network")).alias("score"),
        )


def _count_words(texts: DataFrame) -> DataFrame:
    """Return each ``word`` with its ``count`` and the hashed ``lang`` that has its highest per-chunk count."""

    def count_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        tables = []
        for lang, row_indices in group_indices(batch["lang"]).items():
            for chunk in text_chunks(batch.take(row_indices)):
                words = split_words(pc.ascii_lower(chunk["text"]))
                counts = np.bincount(words.codes)
                tables.append(
                    pa.table(
                        {
                            "word": words.distinct,
                            "count": counts,
                            "vote": counts << 16 | lang,
                        }
                    )
                )
        grouped = pa.concat_tables(tables).group_by("word", use_threads=False)
        return grouped.aggregate([("count", "sum"), ("vote", "max")]).to_batches()

    hashed = texts.withColumn("lang", pmod(F.hash("lang"), lit(1 << 16)))
    partial_counts = map_batches(
        hashed, count_batch, "word string, count_sum long, vote_max long"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("count_sum").alias("count"), (F.max("vote_max") % (1 << 16)).alias("lang")
    )


def _build_lexicon(
    counts: DataFrame, n_texts: int, settings: ModelSettings
) -> tuple[Lexicon, int]:
    """Return the lexicon and its count cutoff. For n tokens, the collected histogram has at most sqrt(2n) rows."""
    histogram = sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    cumulative_words = accumulate(n_words for _, n_words in histogram)
    excluded_counts = (
        count
        for (count, _), n_words in zip(histogram, cumulative_words)
        if n_words > settings.max_frequent_words
    )
    min_count = next(excluded_counts, 1) + 1
    frequent = counts.filter(col("count") >= min_count).toArrow()
    frequent = frequent.sort_by(
        [("lang", "ascending"), ("count", "descending"), ("word", "ascending")]
    )
    frequent_counts = frequent["count"].to_numpy()
    rare_histogram = [
        (count, n_words) for count, n_words in histogram if count < min_count
    ]
    lexicon = Lexicon(
        words=frequent["word"].combine_chunks(),
        counts=frequent_counts,
        units=FIRST_WORD_UNIT
        + assign_word_units(
            frequent_counts, settings.classes * settings.class_size - FIRST_WORD_UNIT
        ),
        texts=n_texts,
        rare_words=sum(n_words for _, n_words in rare_histogram),
        rare_tokens=sum(count * n_words for count, n_words in rare_histogram),
    )
    return lexicon, min_count


def assign_word_units(counts: np.ndarray, n_units: int) -> np.ndarray:
    """Split words into ``n_units`` contiguous bins of similar total count, capping each word's count at one bin."""
    if len(counts) <= n_units:
        return np.arange(len(counts))
    top_counts = np.sort(counts)[::-1][:n_units]
    bin_sizes = (counts.sum() - lengths_to_offsets(top_counts)[:-1]) / np.arange(
        n_units, 0, -1
    )
    capped = np.minimum(
        counts, math.ceil(bin_sizes[np.argmax(top_counts <= bin_sizes)])
    )
    return lengths_to_offsets(capped)[:-1] * n_units // capped.sum()


def _train(
    texts: DataFrame, lexicon: Broadcast[Lexicon], settings: ModelSettings
) -> gru.Weights:
    unit_counts = lexicon.value.unit_counts(settings.classes * settings.class_size)
    weights = gru.init_weights(
        unit_counts.reshape(settings.classes, -1), settings.hidden, settings.seed
    )
    bucket = pmod(xxhash64(lit(settings.seed), "text"), lit(sum(settings.pass_shares)))

    def train_replica(batch: pa.RecordBatch) -> dict:
        units = np.concatenate(
            [lexicon.value.read(chunk["text"])[2] for chunk in text_chunks(batch)]
        )
        n_lanes = min(
            max(len(units) // (settings.window * UPDATES_PER_BATCH), MIN_LANES),
            MAX_LANES,
        )
        trained = gru.train(
            weights, units, n_lanes, settings.window, settings.learning_rate
        )
        return {"tokens": len(units)} | {
            name: len(units) * np.float64(values) for name, values in trained.items()
        }

    for low, high in pairwise([0, *accumulate(settings.pass_shares)]):
        if sums := sum_batches(
            texts.filter(bucket.between(low, high - 1)), train_replica
        ):
            weights = {
                name: np.float32(sums[name] / sums["tokens"]) for name in weights
            }
    return weights


def _score_batch(
    batch: pa.RecordBatch, lexicon: Lexicon, weights: gru.Weights
) -> pa.RecordBatch:
    """Compute each document's partial score, excluding the counts of its ``rare`` words.

    P(token) = P(unit) * count(token) / count(unit). In log space, ``log_counts`` sums the count(token)
    term and ``network`` sums the other two.
    """
    chunk_stats, chunk_units = [], []
    for chunk in text_chunks(batch):
        words, counts, units = lexicon.read(chunk["text"])
        is_rare = (counts == 0)[words.codes]
        lengths = np.diff(words.offsets)
        n_rare = segment_sums(is_rare, words.offsets)
        token_log_counts = np.where(counts > 0, np.log10(counts + SMOOTHING_COUNT), 0)[
            words.codes
        ]
        log_counts = np.bincount(
            np.repeat(np.arange(len(lengths)), lengths), token_log_counts, len(lengths)
        )
        stats = {
            "doc_id": chunk["doc_id"],
            "n_tokens": lengths + 1,
            "n_known": lengths - n_rare + bool(lexicon.texts),
            "log_counts": log_counts + math.log10(lexicon.texts + SMOOTHING_COUNT),
            "rare": pa.ListArray.from_arrays(
                lengths_to_offsets(n_rare), words.distinct.take(words.codes[is_rare])
            ),
        }
        chunk_stats.append(pa.record_batch(stats))
        chunk_units.append(units)
    stats = pa.concat_batches(chunk_stats)
    units = np.concatenate(chunk_units)
    offsets = lengths_to_offsets(stats["n_tokens"].to_numpy())
    unit_log_counts = np.log10(
        np.maximum(lexicon.unit_counts(len(weights["embedding"])), SMOOTHING_COUNT)
    )
    network_scores = gru.score(weights, units, offsets) - np.add.reduceat(
        unit_log_counts[units], offsets[:-1]
    )
    return stats.add_column(4, "network", pa.array(network_scores))
