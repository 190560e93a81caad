"""Apply an encoder to DataFrames. Texts and URLs are deduplicated before encoding."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastesync.encoders.base import Encoder
from tastesync.operators.joins import lookup
from tastesync.operators.spread import repartition_if_few_splits, target_partition_count
from tastesync.scratch import checkpoint, materialize
from tastesync.sources.images import Fetcher, arriving_images, classify_fetch_outcome


def embed_distinct_texts(df: DataFrame, encoder: Encoder) -> DataFrame:
    """Return ``(text, embedding)`` for every distinct non-null text."""
    texts = df.select("text").filter(F.col("text").isNotNull()).distinct()
    return encoder.embed_texts(texts.repartition(target_partition_count(texts), "text"))


def embed_stored_images(responses: DataFrame, encoder: Encoder) -> DataFrame:
    """Embed the valid images in ``(url, status, content)`` rows and drop the other rows."""
    valid_df = responses.filter(classify_fetch_outcome(encoder.reads_image) == "ok")
    embedded_df = encoder.embed_images(repartition_if_few_splits(valid_df))
    return embedded_df.filter(F.col("embedding").isNotNull())


def with_text_embedding(df: DataFrame, encoder: Encoder) -> DataFrame:
    """Add the ``embedding`` of each row's text. Rows with a null text are dropped."""
    df = checkpoint(df)
    return lookup(df, materialize(embed_distinct_texts(df, encoder)), ["text"])


def embed_urls(urls: DataFrame, fetcher: Fetcher, encoder: Encoder) -> DataFrame:
    """Download and embed each distinct value of the single-column DataFrame ``urls``.

    Adds the download's ``outcome`` and the ``embedding``, which is null unless the outcome is
    ``ok``. The result is materialized, so reusing it does not rerun the model.

    Each image is embedded by the task that downloads it, so its bytes are never persisted. The
    trade-off is that a retried task downloads its images again.
    """
    embedded_df = encoder.embed_images(
        arriving_images(urls, fetcher, encoder.reads_image)
    )
    outcome = F.col("outcome")
    is_unreadable = (outcome == "ok") & F.col("embedding").isNull()
    url_embeddings = embedded_df.withColumn(
        "outcome", F.when(is_unreadable, "bad_image").otherwise(outcome)
    )
    return materialize(url_embeddings.withColumnRenamed("url", urls.columns[0]))


def join_url_embeddings(df: DataFrame, url_embeddings: DataFrame) -> DataFrame:
    """Left join the result of ``embed_urls``. Rows without a URL get the outcome ``no_url``."""
    return lookup(df, url_embeddings, url_embeddings.columns[:1], "left").fillna(
        {"outcome": "no_url"}
    )


def with_image_embedding(
    df: DataFrame, url_column: str, fetcher: Fetcher, encoder: Encoder
) -> DataFrame:
    """Add the ``outcome`` and ``embedding`` of each row's image. No rows are dropped."""
    df = materialize(df)
    return join_url_embeddings(df, embed_urls(df.select(url_column), fetcher, encoder))
