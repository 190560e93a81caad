"""Encode text columns as SentencePiece token ids and decode them back to text."""

import hashlib
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tastesync.files import Folder
from tastesync.functions import ColumnOrName
from tastesync.llm.batches import map_texts, raw_bytes
from tastesync.llm.piece_model import SentencePieceModel
from tastesync.llm.token_ids import encode_words, joined_surfaces, map_id_lists
from tastesync.workers import get_or_create_per_worker

_WORD_CACHE_SIZE = 1 << 19
_MAX_CACHED_WORD_LENGTH = 64


class SentencePieceTokenizer:
    """A tokenizer for the model at ``path``, on any file system that the driver can read.

    Text is segmented into the pieces with the highest total score. With a BPE model, the
    SentencePiece library follows its merge order and often chooses different pieces. Set
    ``merge_order`` to match the library exactly, as required by a language model that was trained
    on its output.

    Rows are processed independently, without a shuffle. The model file is broadcast and loaded
    once per worker.
    """

    def __init__(self, spark: SparkSession, path: str, merge_order: bool = False):
        serialized = Folder(spark, path).read_bytes()
        self._name = hashlib.sha256(serialized).hexdigest()
        self._merge_order = merge_order
        self._serialized = spark.sparkContext.broadcast(serialized)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as ids, without BOS or EOS tokens. Null or empty text has no ids."""
        return map_texts(text, lambda texts: self._codec().encode(texts), "array<int>")

    def encode_checked(self, text: ColumnOrName) -> Column:
        """Return a struct of ``ids`` and ``round_trip``, true if the ids decode to the input text.

        Encoding and checking in one step uses one Python worker per task instead of two.
        """

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            codec = self._codec()
            ids = codec.encode(texts)
            round_trip = pc.equal(codec.decode(ids), texts.cast(pa.binary()))
            return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

        return map_texts(text, encode_and_verify, "ids array<int>, round_trip boolean")

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode an array of ids. Returns null if the array is null or has a null or unknown id.

        For a model with byte fallback and no normalization, this is the inverse of ``encode``,
        except that the SentencePiece space marker, U+2581, decodes to a space.
        """
        decoded = map_id_lists(ids, lambda id_lists: self._codec().decode(id_lists))
        return F.make_valid_utf8(decoded.cast("string"))

    def _codec(self) -> "_Codec":
        return get_or_create_per_worker(
            (self._name, self._merge_order),
            lambda: _Codec(
                SentencePieceModel(self._serialized.value, self._merge_order)
            ),
        )


class _Codec:
    """Encodes and decodes Arrow columns with a SentencePiece model.

    Texts are split at positions that no piece can span, which roughly yields words. Every
    segmentation shares those boundaries, so each distinct word is tokenized once and then cached.
    """

    def __init__(self, model: SentencePieceModel):
        self._model = model
        self._surfaces = pa.array(model.surfaces, pa.binary())
        self._spellings: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        normalized = pa.array(
            map(self._model.normalize, texts.to_pylist()), pa.large_string()
        )
        data, text_offsets = raw_bytes(normalized)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._model.inseparable[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        ids, offsets = encode_words(
            data, np.flatnonzero(is_boundary), text_offsets, self._spell_all
        )
        return self._with_unknowns_merged(ids, offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        texts = joined_surfaces(id_lists, self._surfaces)
        if not self._model.adds_leading_space:
            return texts
        without_first_byte = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), without_first_byte, texts)

    def _spell_all(self, words: list[bytes]) -> list[bytes]:
        get_cached = self._spellings.get
        return [get_cached(word) or self._spell(word) for word in words]

    def _spell(self, word: bytes) -> bytes:
        packed_ids = array("i", self._model.spell(word.decode())).tobytes()
        if len(self._spellings) >= _WORD_CACHE_SIZE:
            # Frequent words tend to be cached early, so evict the newest half of the entries.
            for _ in range(_WORD_CACHE_SIZE // 2):
                self._spellings.popitem()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._spellings[word] = packed_ids
        return packed_ids

    def _with_unknowns_merged(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Build the id lists, collapsing each run of unknown ids within a text into one."""
        unknown_indices = np.flatnonzero(ids == self._model.unknown_id)
        duplicate_indices = np.setdiff1d(
            unknown_indices[1:][np.diff(unknown_indices) == 1], offsets
        )
        offsets = offsets - duplicate_indices.searchsorted(offsets)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.delete(ids, duplicate_indices)
        )
