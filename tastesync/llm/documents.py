"""Helpers for joining findings back to their source documents.

Corpus-wide operators work on narrow rows that carry a document's key instead of its text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastesync.scratch import materialize

# Each Spark bitmap holds 32,768 bits, so the key filter never exceeds 64 MB.
_BITMAP_BITS = 32_768
_MAX_BITMAPS = 16_384
_BITS_PER_KEY = 32


def document_key(*extra_cols: str) -> Column:
    """Build a key that distinguishes documents even when ids are null or duplicated.

    The key sorts by id, nulls last.
    """
    key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text", *extra_cols))
    return key.cast("struct<unnamed: boolean, doc_id: long, content: long>")


def choose_document_key(docs: DataFrame) -> Column:
    """Return ``document_key``, skipping the text hash if ids are unique. Eagerly scans the ids."""
    duplicate_ids = (
        docs.groupBy(F.col("doc_id").cast("long")).count().filter(F.col("count") > 1)
    )
    key = document_key()
    return (
        key.withField("content", F.lit(0).cast("long"))
        if duplicate_ids.isEmpty()
        else key
    )


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``docs``."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def with_expensive_column(docs: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once.

    The optimizer would inline a plain column's expression into every filter that references it.
    """
    return docs.withColumn(name, F.explode(F.array(value)))


def split_by_keys(
    docs: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``key`` may be in ``keys`` and rows where it definitely isn't.

    ``keys`` must have a single column. ``docs`` is not shuffled: each key sets one bit in a
    broadcast Bloom filter. The filter size is capped, so with billions of keys more false positives
    end up in the first DataFrame, which does not affect correctness.
    """
    n_bitmaps = min(keys.count() * _BITS_PER_KEY // _BITMAP_BITS + 1, _MAX_BITMAPS)
    position_col = unique_column_name(docs, "place")
    bitmap_col = unique_column_name(docs, "bitmap")

    def hash_to_position(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(n_bitmaps * _BITMAP_BITS))

    bucket = F.floor(F.col(position_col) / _BITMAP_BITS)
    bit = F.col(position_col) % _BITMAP_BITS
    bitmaps = (
        keys.select(hash_to_position(keys[0]).alias(position_col))
        .groupBy(bucket.alias("number"))
        .agg(F.bitmap_construct_agg(bit).alias("bits"))
        .select(F.struct("*").alias(bitmap_col))
    )
    byte = F.substr(
        F.col(bitmap_col)["bits"], F.floor(bit / 8).cast("int") + 1, F.lit(1)
    )
    is_set = F.getbit(
        F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")
    ).eqNullSafe(1)
    joined = docs.withColumn(position_col, hash_to_position(key)).join(
        F.broadcast(bitmaps), bucket == F.col(bitmap_col)["number"], "left"
    )
    return joined.filter(is_set).drop(position_col, bitmap_col), joined.filter(
        ~is_set
    ).drop(position_col, bitmap_col)


def with_findings(
    docs: DataFrame, key: Column, findings: DataFrame, name: str
) -> DataFrame:
    """Add struct column ``name`` with the single ``findings`` row matching ``key``, or null.

    Findings grow with the corpus, so this uses a shuffle join. Documents that definitely have no
    findings bypass the join, at the cost of scanning the input twice.
    """
    findings = materialize(findings)
    candidate_docs, unmatched_docs = split_by_keys(
        docs.drop(name), key, findings.select("key")
    )
    finding_structs = findings.select(F.struct("*").alias(name)).hint("merge")
    key_col = unique_column_name(docs, "document_key")
    joined = candidate_docs.withColumn(key_col, key).join(
        finding_structs, F.col(key_col) == F.col(name)["key"], "left"
    )
    return joined.drop(key_col).union(unmatched_docs.withColumn(name, F.lit(None)))
