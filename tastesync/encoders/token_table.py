"""A lookup-table model that embeds an input as the mean of its token weights."""

from collections.abc import Sequence
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastesync.encoders.packing import (
    MAX_CONTEXT_WORDS,
    Budgets,
    embed_in_batches,
    image_size,
)
from tastesync.functions.images import is_ppm
from tastesync.functions.text import words
from tastesync.functions.vectors import infer_dimension, vector_sum
from tastesync.operators.joins import lookup
from tastesync.sources import schemas

# A pixel's token encodes its red, green and blue values, each quantized to four levels.
COLOUR_LEVELS = 4
COLOUR_TOKENS = [
    f"rgb {r} {g} {b}" for r, g, b in product(range(COLOUR_LEVELS), repeat=3)
]

# This model does not pad, so sorting many images at once has no benefit. A large window of small
# images would only accumulate embeddings that use more memory than the images themselves.
_WINDOW_BYTES = 1 << 20


class TokenTableEncoder:
    """An ``Encoder`` backed by ``(token, weights)`` rows. Unknown tokens count as zero vectors.

    Texts are tokenized into lowercased words, and PPM images into quantized pixel colours.
    """

    def __init__(self, weights: DataFrame):
        self._weights = weights
        self._dimension = infer_dimension(weights, "weights")

    def reads_image(self, content: Column) -> Column:
        return is_ppm(content)

    def embed_texts(self, texts: DataFrame) -> DataFrame:
        """Embed texts with a join and an aggregation, which scales to any vocabulary size.

        A text with no words gets a zero vector.
        """
        word = F.explode_outer(F.slice(words("text"), 1, MAX_CONTEXT_WORDS))
        tokens = texts.select("text", word.alias("word")).withColumn(
            "token", F.lower("word")
        )
        totals = (
            lookup(tokens, self._weights, ["token"], "left")
            .groupBy("text")
            .agg(
                vector_sum("weights", self._dimension).alias("total"),
                F.count("*").alias("n"),
            )
        )
        mean = F.transform(
            "total", lambda value: F.coalesce(value / F.col("n"), F.lit(0.0))
        )
        return totals.select("text", mean.cast(schemas.EMBEDDING).alias("embedding"))

    def embed_images(self, images: DataFrame) -> DataFrame:
        encode = partial(_mean_colour_weights, palette=self._palette())
        sized_df = images.withColumn("size", image_size("content"))
        embedded_df = embed_in_batches(
            sized_df, "content", lambda: encode, Budgets().images, _WINDOW_BYTES
        )
        return embedded_df.drop("size", "batch_id")

    def _palette(self) -> np.ndarray:
        """Collect the weights of the 64 colour tokens, in ``COLOUR_TOKENS`` order."""
        colours_df = self._weights.filter(F.col("token").isin(COLOUR_TOKENS))
        weights_by_token = dict(colours_df.select("token", "weights").collect())
        return np.array(
            [
                weights_by_token.get(token, [0.0] * self._dimension)
                for token in COLOUR_TOKENS
            ]
        )


class TokenTableModel:
    """In-process ``Model`` equivalent of ``TokenTableEncoder``, for up to ``max_tokens`` tokens."""

    def __init__(self, weights: DataFrame, max_tokens: int = 100_000):
        rows = weights.select("token", "weights").limit(max_tokens + 1).collect()
        if len(rows) > max_tokens:
            raise ValueError(f"more than {max_tokens} tokens need a TokenTableEncoder")
        self._numbers = {token: token_id for token_id, (token, _) in enumerate(rows, 1)}
        unknown_weights = [0.0] * infer_dimension(weights, "weights")
        self._weights = np.array([unknown_weights, *(values for _, values in rows)])

    def encode_texts(self, texts: Sequence[str]) -> np.ndarray:
        tokenized = [
            [word.lower() for word in text.split()[:MAX_CONTEXT_WORDS]]
            for text in texts
        ]
        return np.array(
            [self._of(tokens).sum(axis=0) / max(len(tokens), 1) for tokens in tokenized]
        )

    def encode_images(self, images: Sequence[bytes]) -> np.ndarray:
        return _mean_colour_weights(images, self._of(COLOUR_TOKENS))

    def _of(self, tokens: Sequence[str]) -> np.ndarray:
        return self._weights[[self._numbers.get(token, 0) for token in tokens]]


def _mean_colour_weights(images: Sequence[bytes], palette: np.ndarray) -> np.ndarray:
    channel_strides = COLOUR_LEVELS ** np.array([2, 1, 0])
    embeddings = np.empty((len(images), palette.shape[1]))
    for i, image in enumerate(images):
        *_header_lines, pixel_data = image.split(b"\n", 3)
        levels = np.frombuffer(pixel_data, np.uint8).reshape(-1, 3) // (
            256 // COLOUR_LEVELS
        )
        counts = np.bincount(levels @ channel_strides, minlength=len(palette))
        embeddings[i] = counts @ palette / len(levels)
    return embeddings
