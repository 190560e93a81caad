"""Encoder and model interfaces, and an adapter that runs in-process models on the executors."""

from collections.abc import Callable, Sequence
from typing import Protocol
from uuid import uuid4

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastesync.encoders.packing import Budgets, embed_in_batches, image_size, text_size
from tastesync.functions.images import is_web_image
from tastesync.workers import get_or_create_per_worker


class Encoder(Protocol):
    """Embeds texts and images into a shared vector space."""

    def reads_image(self, content: Column) -> Column:
        """Return whether the bytes are in an image format that ``embed_images`` supports."""

    def embed_texts(self, texts: DataFrame) -> DataFrame:
        """Return ``(text, embedding)`` for a DataFrame of distinct non-null ``text`` values."""

    def embed_images(self, images: DataFrame) -> DataFrame:
        """Replace ``content`` with ``embedding``, which is null for missing or unreadable images."""


class Model(Protocol):
    """An in-process model. Returns one row per input, with all NaN for an unreadable input."""

    def encode_texts(self, texts: Sequence[str]) -> np.ndarray: ...

    def encode_images(self, images: Sequence[bytes]) -> np.ndarray: ...


ModelLoader = Callable[[], Model]


class ModelEncoder:
    """An ``Encoder`` that wraps any ``Model``, loading and caching it once per Python worker.

    The model is called with batches of similarly sized inputs, limited by ``budgets``.
    """

    def __init__(self, load_model: ModelLoader, budgets: Budgets = Budgets()):
        self.budgets = budgets
        self._load_model = load_model
        self._name = uuid4().hex

    def reads_image(self, content: Column) -> Column:
        return is_web_image(content)

    def embed_texts(self, texts: DataFrame) -> DataFrame:
        sized_df = texts.withColumn("size", text_size("text"))
        return self.embed_text_batches(sized_df).drop("size", "batch_id")

    def embed_images(self, images: DataFrame) -> DataFrame:
        sized_df = images.withColumn("size", image_size("content"))
        return self.embed_image_batches(sized_df).drop("size", "batch_id")

    def embed_text_batches(self, sized_df: DataFrame) -> DataFrame:
        """Like ``embed_texts``, but requires a ``size`` column and also adds ``batch_id``."""
        df = sized_df.withColumn("input", F.col("text"))
        return embed_in_batches(
            df, "input", lambda: self._model().encode_texts, self.budgets.texts
        )

    def embed_image_batches(self, sized_df: DataFrame) -> DataFrame:
        """Like ``embed_images``, but requires a ``size`` column and also adds ``batch_id``."""
        budget = self.budgets.images
        return embed_in_batches(
            sized_df, "content", lambda: self._model().encode_images, budget
        )

    def _model(self) -> Model:
        return get_or_create_per_worker(self._name, self._load_model)
