"""A pretrained two-tower text-and-image model, such as CLIP, in the ``transformers`` format.

Requires ``torch``, ``transformers`` and ``Pillow`` on the executors. No other module needs them.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from io import BytesIO

import numpy as np

from tastesync.encoders.base import ModelEncoder
from tastesync.encoders.packing import Budgets


def create_pretrained_encoder(
    model_name_or_path: str,
    budgets: Budgets = Budgets(),
    trust_remote_code: bool = False,
) -> ModelEncoder:
    """Create an encoder from a Hugging Face Hub model name or a directory on every executor.

    ``trust_remote_code`` lets the model run its own Python code. Enable it only for a model whose
    code you have reviewed.
    """
    return ModelEncoder(
        partial(PretrainedModel, model_name_or_path, trust_remote_code), budgets
    )


class PretrainedModel:
    """A ``Model`` that runs on the executor's GPU if one is available."""

    def __init__(self, model_name_or_path: str, trust_remote_code: bool):
        try:
            import PIL.Image
            import torch
            import transformers
        except ImportError as error:
            raise ImportError(
                "install tastesync[pretrained] on the executors"
            ) from error

        self._open_image = PIL.Image.open
        self._inference_mode = torch.inference_mode
        self._device = "cuda" if torch.cuda.is_available() else "cpu"
        self._prepare, model = (
            loader.from_pretrained(
                model_name_or_path, trust_remote_code=trust_remote_code
            )
            for loader in (transformers.AutoProcessor, transformers.AutoModel)
        )
        self._towers = model.to(self._device).eval()

    def encode_texts(self, texts: Sequence[str]) -> np.ndarray:
        tensors = self._prepare(
            text=list(texts), padding="max_length", truncation=True, return_tensors="pt"
        )
        return self._run(self._towers.get_text_features, tensors)

    def encode_images(self, images: Sequence[bytes]) -> np.ndarray:
        decoded_images = {
            i: image for i, data in enumerate(images) if (image := self._rgb(data))
        }
        if not decoded_images:
            return np.full((len(images), 1), np.nan)
        tensors = self._prepare(
            images=list(decoded_images.values()), return_tensors="pt"
        )
        features = self._run(self._towers.get_image_features, tensors)
        embeddings = np.full((len(images), features.shape[1]), np.nan)
        embeddings[list(decoded_images)] = features
        return embeddings

    def _rgb(self, data: bytes) -> object | None:
        """Decode to RGB, or return None. Decoders raise many exception types on corrupt files."""
        try:
            return self._open_image(BytesIO(data)).convert("RGB")
        except Exception:
            return None

    def _run(self, get_features: Callable, tensors: Mapping) -> np.ndarray:
        with self._inference_mode():
            return get_features(**tensors.to(self._device)).float().cpu().numpy()
