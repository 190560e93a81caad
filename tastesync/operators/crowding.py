"""Skewed key detection that avoids shuffling full rows.

Most keys can take a fast path: a key with a single row needs no ranking, and a small group fits
in one task. Only skewed keys need the general path that handles groups of any size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastesync.operators.counts import union_all
from tastesync.operators.metrics import ObservedMetrics
from tastesync.scratch import materialize

# Maximum number of key hashes to broadcast.
MOST_KEYS = 4_000_000

_HASH_COL = "_crowded_hash"
_FLAG_COL = "_is_crowded"


class CrowdedKeys:
    """The values of ``key`` that have more than ``threshold`` rows in total across ``dfs``.

    Detection shuffles only 64-bit hashes. There are no false negatives, but false positives are
    possible: hashes can collide, and every key is treated as skewed if more than ``MOST_KEYS`` are
    found. The code path for skewed keys must therefore be correct for any key. The key columns
    must have the same types in all inputs.
    """

    def __init__(self, key: Sequence[str], threshold: int, *dfs: DataFrame):
        self._hash = F.xxhash64(*key)
        hashes_df = union_all(df.select(self._hash.alias(_HASH_COL)) for df in dfs)
        skewed_df = (
            hashes_df.groupBy(_HASH_COL).count().filter(F.col("count") > threshold)
        )
        metrics = ObservedMetrics(skewed_df.select(_HASH_COL), n_keys=F.count("*"))
        self._crowded = materialize(metrics.rows)
        self._n_keys = metrics["n_keys"]

    def flag(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether the row's key is skewed."""
        if not 0 < self._n_keys <= MOST_KEYS:
            return df.withColumn(name, F.lit(self._n_keys > 0))
        joined_df = df.join(
            F.broadcast(self._crowded), self._hash == F.col(_HASH_COL), "left"
        )
        return joined_df.withColumn(name, F.col(_HASH_COL).isNotNull()).drop(_HASH_COL)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` by key into ``(non-skewed rows, skewed rows)``."""
        flagged_df = self.flag(df, _FLAG_COL)
        return flagged_df.filter(~F.col(_FLAG_COL)).drop(_FLAG_COL), flagged_df.filter(
            _FLAG_COL
        ).drop(_FLAG_COL)

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is skewed."""
        return self.split(df)[1]
