"""Embedding jobs that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastesync.encoders.base import Encoder, ModelLoader, ModelEncoder
from tastesync.encoders.embedding import embed_distinct_texts, embed_stored_images
from tastesync.encoders.packing import Budgets, image_size, in_full_tasks, text_size
from tastesync.encoders.pretrained import create_pretrained_encoder
from tastesync.encoders.token_table import TokenTableEncoder, TokenTableModel
from tastesync.functions.images import is_ppm, ppm_height, ppm_width
from tastesync.functions.text import word_count
from tastesync.scratch import keep, materialize
from tastesync.sources.images import ImageValidator, classify_fetch_outcome
from tastesync.sources.inputs import Inputs


def embed_text(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Embed every distinct text in both query logs. Defaults to the token table encoder."""
    inputs = Inputs(spark, data_dir)
    encoder = encoder or TokenTableEncoder(inputs["encoder_weights"])
    embedded_df = embed_distinct_texts(_query_texts(inputs), encoder)
    return embedded_df.select("text", word_count("text").alias("n_words"), "embedding")


def embed_images(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Embed every valid stored image. Defaults to the token table encoder."""
    inputs = Inputs(spark, data_dir)
    encoder = encoder or TokenTableEncoder(inputs["encoder_weights"])
    images = inputs["image_files"].withColumns(
        {"width": ppm_width("content"), "height": ppm_height("content")}
    )
    return embed_stored_images(images, encoder).select(
        "url", "width", "height", "embedding"
    )


def embed_with_pretrained_model(
    spark: SparkSession, data_dir: str, model: str
) -> DataFrame:
    """Embed query texts and stored photos with a pretrained model for cross-modal search."""
    inputs = Inputs(spark, data_dir)
    encoder = create_pretrained_encoder(model)
    texts = embed_distinct_texts(_query_texts(inputs), encoder).select(
        F.lit("text").alias("kind"), F.col("text").alias("source"), "embedding"
    )
    images = embed_stored_images(inputs["image_files"], encoder).select(
        F.lit("image").alias("kind"), F.col("url").alias("source"), "embedding"
    )
    return texts.unionByName(images)


def encoder_batch_packing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_model: ModelLoader | None = None,
    text_budget: int = 1024,
    image_budget: int = 16384,
    is_image: ImageValidator = is_ppm,
) -> DataFrame:
    """Embed query texts and stored photos, batched by size, and return each input's batch ID.

    A multi-input batch, padded to its largest input, stays within the budget in words or pixels.
    The embeddings are written to ``<out_dir>/embeddings``. Defaults to the token table model.
    """
    inputs = Inputs(spark, data_dir)
    default_model = None if load_model else TokenTableModel(inputs["encoder_weights"])
    encoder = ModelEncoder(
        load_model or (lambda: default_model), Budgets(text_budget, image_budget)
    )

    texts = (
        _query_texts(inputs).dropna().distinct().withColumn("size", text_size("text"))
    )
    texts = encoder.embed_text_batches(in_full_tasks(materialize(texts), text_budget))
    images = inputs["image_files"].filter(classify_fetch_outcome(is_image) == "ok")
    images = images.select("url", "content", image_size("content").alias("size"))
    images = encoder.embed_image_batches(in_full_tasks(images, image_budget))

    combined_df = texts.select(F.lit("text"), "*").union(
        images.select(F.lit("image"), "*")
    )
    embeddings_df = combined_df.toDF("kind", "source", "size", "batch_id", "embedding")
    return keep(embeddings_df, out_dir, "embeddings").drop("embedding")


def _query_texts(inputs: Inputs) -> DataFrame:
    return (
        inputs["search_queries"]
        .select("text")
        .union(inputs["pin_queries"].select("text"))
    )
