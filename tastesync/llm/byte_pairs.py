"""Encode and decode text columns with a byte-level BPE tokenizer."""

import hashlib
from array import array
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tastesync.files import Folder
from tastesync.functions import ColumnOrName
from tastesync.llm.batches import map_texts, raw_bytes
from tastesync.llm.byte_vocabulary import read_vocabulary
from tastesync.llm.byte_words import PreTokenizer
from tastesync.llm.token_ids import encode_words, joined_surfaces, map_id_lists
from tastesync.workers import get_or_create_per_worker

_WORD_CACHE_SIZE = 1 << 19
_MAX_CACHED_WORD_LENGTH = 64


class BytePairTokenizer:
    """A tokenizer loaded from a ``tokenizers`` or ``tiktoken`` file at any Spark-readable ``path``.

    Token ids match the original library's with no special tokens added, truncation or padding.
    Special tokens that appear literally in the text are encoded as such. A rank file defines
    neither special tokens nor a pre-tokenizer, so its special tokens come from ``special_tokens``
    and it must have been built for GPT-2's split pattern.

    Each row is processed independently and in full, with no shuffle. Duplicate rows and other
    columns are unaffected, and empty input produces empty output. A file that uses unsupported
    features raises ``ValueError``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        special_tokens: Mapping[str, int] | None = None,
    ):
        serialized = Folder(spark, path).read_bytes()
        self._special = dict(special_tokens or {})
        # Validate on the driver so an invalid file fails fast instead of failing in every task.
        BytePairCodec(serialized, self._special)
        self._name = hashlib.sha256(
            serialized + repr(self._special).encode()
        ).hexdigest()
        self._serialized = spark.sparkContext.broadcast(serialized)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as token ids. Null or empty text yields an empty array."""
        return map_texts(text, lambda texts: self._codec().encode(texts), "array<int>")

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to text. Return null if the array is null or has a null or unknown id.

        Special tokens are included in the output, and invalid UTF-8 is replaced with U+FFFD.
        """
        decoded = map_id_lists(ids, lambda id_lists: self._codec().decode(id_lists))
        return F.make_valid_utf8(decoded.cast("string"))

    def encode_packed(self, text: ColumnOrName) -> Column:
        """Return a struct of the ``packed`` token ids and the round-trip ``decoded`` UTF-8 bytes.

        Ids are packed as little-endian unsigned 32-bit integers, the training shard format.
        """

        def round_trip(texts: pa.Array) -> pa.Array:
            codec = self._codec()
            ids = codec.encode(texts)
            values = ids.values.to_numpy().astype("<u4")
            buffers = [
                None,
                pa.py_buffer(ids.offsets.to_numpy() * 4),
                pa.py_buffer(values),
            ]
            packed = pa.Array.from_buffers(pa.binary(), len(ids), buffers)
            return pa.StructArray.from_arrays(
                [packed, codec.decode(ids)], ["packed", "decoded"]
            )

        return map_texts(text, round_trip, "packed binary, decoded binary")

    def _codec(self) -> "BytePairCodec":
        broadcast = self._serialized
        special_tokens = self._special
        return get_or_create_per_worker(
            self._name, lambda: BytePairCodec(broadcast.value, special_tokens)
        )


class BytePairCodec:
    """Encodes and decodes Arrow arrays using a tokenizer file, caching token ids per word."""

    def __init__(
        self, serialized: bytes, special_tokens: Mapping[str, int] | None = None
    ):
        vocabulary, self._rules, added_tokens = read_vocabulary(serialized)
        special_ids = {
            token.encode(): token_id
            for token, token_id in (special_tokens or {}).items()
        }
        unused_ids = set(special_ids.values()) - {
            *vocabulary.values(),
            *added_tokens.values(),
        }
        if (
            len(unused_ids) < len(special_ids)
            or min(unused_ids, default=0) < 0
            or b"" in special_ids
        ):
            raise ValueError(
                "each special token needs a text, and an id that no other token has"
            )
        added_tokens |= special_ids
        self._cutter = PreTokenizer(added_tokens)
        self._added = {
            token: array("i", [token_id]).tobytes()
            for token, token_id in added_tokens.items()
        }
        self._known: dict[bytes, bytes] = {}
        id_to_token = {
            token_id: token
            for token, token_id in (*vocabulary.items(), *added_tokens.items())
        }
        self._surfaces = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = raw_bytes(texts)
        word_offsets = self._cutter.cuts(data, text_offsets)
        ids, offsets = encode_words(data, word_offsets, text_offsets, self._spell_all)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        return joined_surfaces(id_lists, self._surfaces)

    def _spell_all(self, words: list[bytes]) -> list[bytes]:
        cached_ids = list(map(self._known.get, words))
        cache_misses = (word for word, ids in zip(words, cached_ids) if not ids)
        encoded = {
            word: array("i", ids).tobytes()
            for word, ids in self._rules.encode_all(cache_misses)
        }
        encoded |= self._added
        # Frequent words tend to be cached early, so evict the newest entries first (LIFO).
        while self._known and len(self._known) + len(encoded) > _WORD_CACHE_SIZE:
            self._known.popitem()
        self._known |= {
            word: ids
            for word, ids in encoded.items()
            if len(word) <= _MAX_CACHED_WORD_LENGTH
        }
        return [ids or encoded[word] for word, ids in zip(words, cached_ids)]
