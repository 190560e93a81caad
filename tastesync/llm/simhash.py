"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastesync.functions import ColumnOrName
from tastesync.llm.batches import map_texts
from tastesync.llm.documents import document_key, unique_column_name, split_by_keys
from tastesync.llm.gray_index import BLOCK_SIZE, near_links
from tastesync.operators.components import connected_components
from tastesync.operators.joins import lookup
from tastesync.operators.ranking import top_n_per_key
from tastesync.scratch import materialize

_HASH_SEED = 42
_HASHES_PER_BATCH = 65_535


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash fingerprint as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles.
    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a
    shingle counts. A text shorter than a shingle is treated as one shingle, and a text with no
    words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return map_texts(text, partial(_fingerprints, shingle_words=shingle_words), "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``. ``component_id`` is the smallest id in the connected component, and is null
    only if all of its ids are null. Null and empty texts have fingerprint 0 and are matched like
    any others; long texts are not truncated. Duplicate rows are preserved, other columns are
    dropped, and empty input gives an empty result.
    """
    members = _members(docs, shingle_words, max_distance, block_size)
    component_ids = members.groupBy("group").agg(
        F.min("key.doc_id").alias("component_id")
    )
    return lookup(members, component_ids, ["group"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``near_duplicate_groups`` group.

    The row with the smallest id is kept; a null id is kept only if the group has no other. Ties
    are broken by a hash of the text and then by the other columns, and identical rows are
    deduplicated. Texts in singleton groups are not shuffled.
    """
    members = _members(docs, shingle_words, max_distance, block_size)
    groups = members.groupBy("group").agg(
        F.min("key").alias("first"), F.count("*").alias("size")
    )
    duplicate_members = materialize(
        lookup(members, groups.filter("size > 1"), ["group"])
    )
    candidates_df, singletons_df = split_by_keys(
        docs, document_key(), duplicate_members.select("key")
    )

    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "rank")
    keys_to_drop = duplicate_members.filter(F.col("key") != F.col("first")).select(
        F.col("key").alias(key_col)
    )
    tiebreaker = F.struct("*").dropFields("text").cast("string")
    keyed_df = candidates_df.withColumns(
        {key_col: document_key(), rank_col: tiebreaker}
    )
    deduplicated_df = top_n_per_key(keyed_df, [key_col], [rank_col], 1, rank_col)
    retained_df = deduplicated_df.join(
        keys_to_drop.distinct().hint("merge"), key_col, "left_anti"
    )
    return retained_df.drop(key_col, rank_col).union(singletons_df)


def _members(
    docs: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    """Return each document's ``key``, ``fingerprint`` and ``group``. Copies are indexed once."""
    fingerprints = materialize(
        docs.select(
            document_key().alias("key"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    edges = near_links(fingerprints, max_distance, block_size)
    groups = materialize(connected_components(edges).toDF("fingerprint", "group"))
    members = lookup(fingerprints, groups, ["fingerprint"], "left")
    return members.withColumn("group", F.coalesce("group", "fingerprint"))


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shingles = zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
        hash_iter = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)
        )
        hashes = np.fromiter(hash_iter, np.uint64)
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASHES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _HASHES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        majority_bits[row] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(majority_bits).view(np.int64))
