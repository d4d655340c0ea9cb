"""Jobs that process product text and its embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislekit.features.dense import FieldSVD, singular_value_spectra
from aislekit.features.phrases import PhraseDictionary
from aislekit.features.pretrained import PretrainedEncoder
from aislekit.features.vocabulary import IdfWeights
from aislekit.functions.text import TEXT_FIELDS
from aislekit.models.topics import TopicSettings, find_topics
from aislekit.operators import texts
from aislekit.session import resolve_output_folder
from aislekit.sources.tables import read_repartitioned, read_table, write_table


def clean_product_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each product's bullet points and paragraphs, and strip symbols that are noise to an encoder."""
    return texts.cleaned_texts(read_repartitioned(spark, data_dir, "products"))


def extract_text_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract weight, size and materials from each product's free text."""
    return texts.mentioned_measures(read_repartitioned(spark, data_dir, "products"))


def recognize_attributes_in_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match the catalog's common attribute values in free text, and flag those that would fill a missing attribute."""
    products = read_repartitioned(spark, data_dir, "products")
    return PhraseDictionary.fit(
        products, resolve_output_folder(spark, output_dir, "phrases")
    ).mentions(products, "product_id")


def weigh_text_terms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute TF-IDF for every term in every text field, and save the IDF weights for reuse on new products."""
    products = read_repartitioned(spark, data_dir, "products")
    return IdfWeights.fit(
        products, resolve_output_folder(spark, output_dir, "term-weights")
    ).weigh(products, "product_id")


def embed_text_pretrained(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Embed title, features and description with the ONNX model in ``model_dir``, using the ``text_vectors`` schema."""
    cleaned_df = clean_product_text(spark, data_dir).toDF("product_id", *TEXT_FIELDS)
    long_df = cleaned_df.unpivot("product_id", list(TEXT_FIELDS), "text_field", "text")
    return long_df.withColumn(
        "embedding", PretrainedEncoder(model_dir).embed(spark, long_df["text"])
    ).drop("text")


def reduce_text_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reduce each field's embeddings to 50 dimensions with uncentered truncated SVD, and save the components."""
    vectors = read_table(spark, data_dir, "text_vectors")
    model = FieldSVD.fit(vectors)
    model.save(spark, resolve_output_folder(spark, output_dir, "text-directions"))
    return vectors.select(
        "product_id", "text_field", model.column(spark).alias("reduced")
    )


def text_vector_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the singular value spectrum of each field's embeddings, to help choose the number of components."""
    return singular_value_spectra(read_table(spark, data_dir, "text_vectors"))


def description_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TopicSettings = TopicSettings(),
) -> DataFrame:
    """Fit ten topics on the descriptions, write them to ``topics``, and return each product's topic distribution."""
    topic_distributions, topics = find_topics(
        read_repartitioned(spark, data_dir, "products"), settings
    )
    write_table(topics, resolve_output_folder(spark, output_dir, "topics"), "topics")
    return topic_distributions
