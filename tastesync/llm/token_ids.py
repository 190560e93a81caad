"""Shared tokenizer helpers for encoding words as token ids and decoding token ids to bytes."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tastesync.functions import ColumnOrName
from tastesync.llm.batches import raw_bytes, slices

_ID_BYTES = 4


def encode_words(
    data: np.ndarray,
    word_boundaries: np.ndarray,
    text_offsets: np.ndarray,
    encode_batch: Callable[[list[bytes]], list[bytes]],
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the words in ``data``, returning flat token ids and each text's offset into them.

    Words are delimited by ``word_boundaries``. ``encode_batch`` receives the distinct words and
    returns each word's token ids as packed 32-bit integers.
    """
    buffers = [None, pa.py_buffer(word_boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(word_boundaries) - 1, buffers
    ).dictionary_encode()
    encoded = pa.array(encode_batch(words.dictionary.to_pylist()), pa.large_binary())
    packed, word_offsets = raw_bytes(encoded.take(words.indices))
    return (
        packed.view(np.int32),
        word_offsets[word_boundaries.searchsorted(text_offsets)] // _ID_BYTES,
    )


def joined_surfaces(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes, or to null if it is null or has an unknown id."""
    ids = id_lists.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes)))
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    offsets = np.append(0, lengths.cumsum()).astype(np.int32)
    tokens = token_bytes.take(pc.if_else(in_range, ids, None))
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
    )


def map_id_lists(ids: ColumnOrName, decode: Callable[[pa.Array], pa.Array]) -> Column:
    """Apply ``decode`` to a column of token id lists, in slices of a few million ids."""

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            yield from map(decode, slices(id_lists, id_lists.offsets.to_numpy()))

    return decode_batches(ids)
