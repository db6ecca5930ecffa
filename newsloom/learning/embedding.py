"""Embeddings for approved articles, computed with feature hashing or a caller-supplied model."""

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_repeat,
    array_size,
    col,
    concat,
    flatten,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import ArrayType, FloatType

from newsloom.functions.text import STOP_WORDS, WORD, word_array, words
from newsloom.functions.vectors import is_valid_vector, norm
from newsloom.operators import inference, requests, selection
from newsloom.operators.inference import TextEmbedder
from newsloom.settings import DEFAULT_SETTINGS, Settings
from newsloom.sources.store import Store

HASHED_WORDS = "hashed_words"

# Weight of content words relative to stop words, which are common to all articles.
CONTENT_WEIGHT = 4


def add_hashed_embeddings(texts: DataFrame, dimensions: int) -> DataFrame:
    """Add an L2-normalized ``embedding`` by feature hashing the distinct words of each ``request``.

    No corpus statistics are used, so embeddings are comparable across runs.
    """
    content_words = array_except("words", word_array(STOP_WORDS))
    weighted_words = concat(
        array_distinct("words"),
        flatten(array_repeat(content_words, CONTENT_WEIGHT - 1)),
    )
    tokenized = texts.withColumn("words", words("request")).withColumn(
        "words", weighted_words
    )
    hashed = HashingTF(
        inputCol="words", outputCol="marks", numFeatures=dimensions
    ).transform(tokenized)
    normalized = Normalizer(inputCol="marks", outputCol="unit").transform(hashed)
    return normalized.select(
        *texts.columns, vector_to_array(col("unit"), "float32").alias("embedding")
    )


def add_model_embeddings(
    texts: DataFrame, model: TextEmbedder, dimensions: int
) -> DataFrame:
    """Add the model's L2-normalized ``embedding`` of each ``request``, or an ``error`` if embedding failed."""
    responses = inference.call_model(texts, model, ArrayType(FloatType()))
    with_norm = responses.withColumn(
        "length", when(is_valid_vector("result", dimensions), norm("result"))
    )
    return with_norm.selectExpr(
        *texts.columns,
        "if(length IS NULL, NULL, transform(result, value -> float(value / length))) AS embedding",
        "if(length IS NULL, coalesce(error, 'unusable vector'), NULL) AS error",
    )


def embed_articles(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    embedder: TextEmbedder | None = None,
) -> DataFrame:
    """Upsert missing embeddings into ``computed_embeddings`` and return all approved articles with their embeddings.

    Texts without letters or digits are not embedded. Embeddings from different models are not comparable, so these
    are stored separately from the ingested ones; the ``embeddings_table`` setting selects which deduplication uses.
    """
    store = Store(spark, tables_dir, settings)
    model_name = inference.model_name(embedder) if embedder else HASHED_WORDS

    def read_embeddings() -> DataFrame:
        return store.read("computed_embeddings").filter(
            isnull("error") & (col("model") == model_name)
        )

    texts = selection.approved(store.read("raw_news")).select(
        "news_id", requests.embedding_input().alias("request")
    )
    missing = texts.join(read_embeddings(), "news_id", "left_anti").filter(
        col("request").rlike(WORD)
    )
    for batch in inference.in_waves(missing):
        if embedder:
            vectors = add_model_embeddings(batch, embedder, settings.dimensions)
        else:
            vectors = add_hashed_embeddings(batch, settings.dimensions)
        metadata_columns = {
            "model": lit(model_name),
            "embedded_at": lit(settings.as_of),
        }
        store.upsert("computed_embeddings", vectors.withColumns(metadata_columns))
    embedded = texts.join(read_embeddings(), "news_id", "left")
    return embedded.select(
        "news_id", array_size("embedding").alias("dimensions"), "embedding"
    )
