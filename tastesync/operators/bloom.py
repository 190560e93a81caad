"""A distributed Bloom filter, stored as a table so that it need not fit on one machine.

This is a split-block filter: each key hashes to one block (one row) and sets one bit in each of
the block's eight 64-bit words. At 32 keys per block, it uses a little over two bytes per key and
has a false positive rate of about 0.1%.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastesync.operators.joins import lookup

WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 32

# About 32 MB per partition, which keeps per-file overhead low when the filter is written.
_BLOCKS_PER_PARTITION = 500_000


def build_bloom_filter(keys_df: DataFrame) -> DataFrame:
    """Build a ``(block, words)`` filter keyed on all input columns. Duplicate keys are allowed."""
    n_keys = keys_df.agg(F.approx_count_distinct(F.xxhash64(*keys_df.columns))).first()[
        0
    ]
    n_blocks = n_keys // KEYS_PER_BLOCK + 1
    masks_df = keys_df.select(
        _block_index(keys_df.columns, n_blocks),
        F.array(*_bits(keys_df.columns)).alias("bits"),
    )
    # Include empty blocks so that readers can recover the block count from the row count.
    empty_blocks_df = keys_df.sparkSession.range(n_blocks).select(
        "id", F.array_repeat(F.lit(0), WORDS_PER_BLOCK)
    )
    words = F.array(*(F.bit_or(F.col("bits")[i]) for i in range(WORDS_PER_BLOCK)))
    blocks_df = (
        masks_df.union(empty_blocks_df).groupBy("block").agg(words.alias("words"))
    )
    return blocks_df.repartition(n_blocks // _BLOCKS_PER_PARTITION + 1)


def flag_maybe_present(
    df: DataFrame, key_cols: Sequence[str], bloom_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is false only if the row's key is definitely not in the filter."""
    with_block_df = df.select("*", _block_index(key_cols, bloom_df.count()))
    bit_checks = (
        F.col("words")[i].bitwiseAND(mask) != 0
        for i, mask in enumerate(_bits(key_cols))
    )
    return lookup(with_block_df, bloom_df, ["block"]).select(
        *df.columns, F.least(*bit_checks).alias(flag_col)
    )


def _block_index(key_cols: Sequence[str], n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(*key_cols), F.lit(n_blocks)).alias("block")


def _bits(key_cols: Sequence[str]) -> list[Column]:
    """Return a single-bit mask per word, each positioned by six bits of a second hash."""
    second_hash = F.xxhash64(F.lit("bits"), *key_cols)
    bit_offsets = (
        F.shiftright(second_hash, 6 * i).bitwiseAND(63) for i in range(WORDS_PER_BLOCK)
    )
    one = F.lit(1).cast("long")
    return [
        F.call_function("shiftleft", one, offset.cast("int")) for offset in bit_offsets
    ]
