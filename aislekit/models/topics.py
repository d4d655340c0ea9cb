"""Topic modeling of product descriptions with latent Dirichlet allocation (LDA).

Every task holds a copy of the model, so the feature dimension is capped. All words still contribute: the most
frequent get a dedicated feature each, and the rest use feature hashing. The vocabulary remains a DataFrame
and is used to look up each topic's words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    HashingTF,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    unwrap_udt,
    when,
)

from aislekit.functions.numbers import argmax
from aislekit.functions.text import joined, words
from aislekit.models.dirichlet import fit_topics, topic_distribution
from aislekit.session import cached, reliable_checkpoint
from aislekit.sources.tables import create_local_dataframe

TOP_WORDS = 10


@dataclass(frozen=True)
class TopicSettings:
    """LDA settings: topic count, passes over the corpus, and the number of dedicated and hashed features."""

    topics: int = 10
    passes: int = 12
    own_columns: int = 1 << 17
    shared_columns: int = 1 << 17


def find_topics(
    products_df: DataFrame, settings: TopicSettings = TopicSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return each product's topic distribution and each topic's top words.

    Descriptions with only stop words get a uniform distribution; those with no words get nulls.
    """
    tokens_df = products_df.select(
        "product_id", words(joined("description")).alias("words")
    )
    filtered_df = (
        _build_stop_words_remover("words", "kept")
        .transform(tokens_df)
        .select("product_id", size("words").alias("word_count"), "kept")
    )
    uniform_weights, words_by_topic = (
        array_repeat(lit(1 / settings.topics), settings.topics),
        {},
    )
    with cached(filtered_df) as corpus_df:
        vocabulary_df = reliable_checkpoint(
            corpus_df.select(explode("kept").alias("word")).groupBy("word").count()
        )
        encoder = _build_count_encoder(vocabulary_df, settings)
        term_counts_df = reliable_checkpoint(
            encoder.transform(corpus_df).drop("kept", "rare", "own", "shared")
        )
    if encoder.stages:
        topic_term_matrix = fit_topics(term_counts_df, settings.topics, settings.passes)
        words_by_topic = _get_top_words(vocabulary_df, encoder, topic_term_matrix.T)
        distributions_df = term_counts_df.withColumn(
            "mix", topic_distribution(products_df.sparkSession, topic_term_matrix)
        )
    else:
        distributions_df = term_counts_df.withColumn("mix", uniform_weights)
    topics = [
        (topic, *words_by_topic.get(topic, ([], [])))
        for topic in range(settings.topics)
    ]
    weights = when(
        col("word_count") > 0,
        when(array_max("mix") > 0, col("mix")).otherwise(uniform_weights),
    )
    top_words = lit([terms for _, terms, _ in topics]).cast("array<array<string>>")
    product_topics_df = (
        distributions_df.select(
            "product_id",
            col("word_count").cast("bigint"),
            weights.alias("topic_weights"),
        )
        .withColumn("main_topic", argmax("topic_weights"))
        .withColumn("top_words", top_words[col("main_topic")])
    )
    return product_topics_df, create_local_dataframe(
        products_df.sparkSession,
        topics,
        "topic int, words array<string>, weights array<double>",
    )


def _build_stop_words_remover(
    input_column: str, output_column: str
) -> StopWordsRemover:
    return StopWordsRemover(
        inputCol=input_column,
        outputCol=output_column,
        caseSensitive=True,
        locale="en_US",
    )


def _build_count_encoder(
    vocabulary_df: DataFrame, settings: TopicSettings
) -> PipelineModel:
    """Build a pipeline that encodes ``kept`` as term counts in ``features``. An empty vocabulary yields no stages."""
    frequent_words = (
        vocabulary_df.orderBy(desc("count"), "word")
        .limit(settings.own_columns)
        .toArrow()["word"]
        .to_pylist()
    )
    if not frequent_words:
        return PipelineModel([])
    if vocabulary_df.count() == len(frequent_words):
        return PipelineModel(
            [CountVectorizerModel.from_vocabulary(frequent_words, "kept", "features")]
        )
    return PipelineModel(
        [
            CountVectorizerModel.from_vocabulary(frequent_words, "kept", "own"),
            _build_stop_words_remover("kept", "rare").setStopWords(frequent_words),
            HashingTF(
                numFeatures=settings.shared_columns, inputCol="rare", outputCol="shared"
            ),
            VectorAssembler(inputCols=["own", "shared"], outputCol="features"),
        ]
    )


def _get_top_words(
    vocabulary_df: DataFrame, encoder: PipelineModel, term_topic_matrix: np.ndarray
) -> dict[int, tuple[list, list]]:
    """Return each topic's top words and weights. On a hash collision, words split the feature's weight by count."""
    feature_weights = enumerate(term_topic_matrix / term_topic_matrix.sum(axis=0))
    weights_df = create_local_dataframe(
        vocabulary_df.sparkSession, feature_weights, "place int, shares array<double>"
    )
    encoded_df = encoder.transform(vocabulary_df.withColumn("kept", array("word")))
    indexed_df = encoded_df.select(
        "word", "count", unwrap_udt("features")["indices"][0].alias("place")
    )
    count_fraction = col("count") / F.sum("count").over(Window.partitionBy("place"))
    ranked_df = (
        indexed_df.withColumn("part", count_fraction)
        .join(broadcast(weights_df), "place")
        .select("word", "part", posexplode("shares").alias("topic", "share"))
        .withColumn("weight", col("part") * col("share"))
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("topic").orderBy(desc("weight"), "word")
            ),
        )
        .filter(col("rank") <= TOP_WORDS)
    )
    top_words_df = ranked_df.groupBy("topic").agg(
        sort_array(collect_list(struct("rank", "word", "weight"))).alias("best")
    )
    return {
        row.topic: (row.word, row.weight)
        for row in top_words_df.select("topic", "best.word", "best.weight").collect()
    }
