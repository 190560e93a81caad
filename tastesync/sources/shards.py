"""Parquet tables hash-partitioned by key, so that a lookup opens few files.

Scans filter explicitly on the shard numbers that a set of keys maps to, because Spark may drop
dynamic partition pruning in a larger plan. The driver collects only shard numbers, never keys.
"""

import re
from collections.abc import Mapping
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tastesync.files import Folder
from tastesync.operators.joins import distinct_keys, lookup
from tastesync.operators.ranking import first_per_key
from tastesync.sources.schemas import ITEM_VECTORS, TEXT, VECTOR_KEY, build_struct
from tastesync.sources.tables import empty_table

# Enough buckets that each of a shop's categories usually gets its own partitions.
_NAMESPACE_BUCKETS = 64

_COMPACTION_INTERVAL = 16


class _BatchRange(NamedTuple):
    """A folder containing batches ``first`` through ``last``."""

    last: int
    first: int
    path: str


class ShardedTable:
    """A table written in numbered batches, stored as ``span=LAST_FIRST_ID/shard=K`` under ``path``.

    ``bucket_counts`` maps each key column to its number of hash buckets. An existing table keeps
    the counts it was created with. The ``delivery`` column holds each row's batch number.

    Every 16th batch is compacted with the previous 16, every 256th with the previous 256, and so
    on, which keeps each shard to a few dozen files. Old folders are left to a retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        bucket_counts: Mapping[str, int],
    ):
        self._spark = spark
        self._schema = build_struct(schema, delivery=IntegerType())
        root = Folder(spark, path)
        layout = next(
            iter(root.names()), "-".join(f"{c}.{n}" for c, n in bucket_counts.items())
        )
        self._buckets = {
            column: int(n) for column, n in re.findall(r"(\w+)\.(\d+)", layout)
        }
        if self._buckets.keys() != bucket_counts.keys() or not all(
            self._buckets.values()
        ):
            raise ValueError(
                f"{path} is not sharded by {', '.join(bucket_counts)}: {layout!r}"
            )
        self._folder = root / layout

    def last_delivery(self) -> int:
        """Return the last committed batch number, or 0 if there is none."""
        return max((span.last for span in self._spans()), default=0)

    def add(self, df: DataFrame, delivery: int | None = None) -> DataFrame:
        """Write batch number ``delivery`` (by default the next one) and return its stored rows.

        Batch numbers increase from 1. The write is skipped if the number is not greater than the
        last committed one.
        """
        last = self.last_delivery()
        delivery = delivery or last + 1
        if delivery > last:
            block = 1
            while last // (block * _COMPACTION_INTERVAL) < delivery // (
                block * _COMPACTION_INTERVAL
            ):
                block *= _COMPACTION_INTERVAL
            first = delivery if block == 1 else last // block * block
            self._write(
                df, delivery, [span for span in self._spans() if span.first >= first]
            )
        return self.delivered(delivery)

    def delivered(self, delivery: int) -> DataFrame:
        """Return the rows of the given batch."""
        matching_spans = [
            span for span in self._spans() if span.first <= delivery <= span.last
        ]
        return (
            self._scan(matching_spans)
            .filter(F.col("delivery") == delivery)
            .drop("shard")
        )

    def since(self, delivery: int) -> DataFrame:
        """Return the rows of all batches after the given one."""
        later_spans = [span for span in self._spans() if span.last > delivery]
        return (
            self._scan(later_spans).filter(F.col("delivery") > delivery).drop("shard")
        )

    def read(self) -> DataFrame:
        """Return all rows, including the ``delivery`` column."""
        return self._scan(self._spans()).drop("shard")

    def near(self, keys: DataFrame) -> DataFrame:
        """Like ``read``, but pruned to the shards that ``keys`` hash to."""
        spans = self._spans()
        shards = keys.select(self._shard()).distinct().collect() if spans else []
        shard_filter = f"shard IN ({', '.join(str(row.shard) for row in shards)})"
        return (
            self._scan(spans).filter(shard_filter if shards else "false").drop("shard")
        )

    def at(self, keys: DataFrame) -> DataFrame:
        """Like ``read``, but filtered to the rows that match ``keys``."""
        key_cols = list(self._buckets)
        return lookup(
            self.near(keys), distinct_keys(keys, key_cols), key_cols, "left_semi"
        )

    def _shard(self) -> Column:
        shard = F.lit(0)
        for column, n_buckets in self._buckets.items():
            shard = shard * n_buckets + F.pmod(F.xxhash64(column), F.lit(n_buckets))
        return shard.cast("int").alias("shard")

    def _spans(self) -> list[_BatchRange]:
        """List the active folders, newest first, skipping partial output from failed writes."""
        active: list[_BatchRange] = []
        for name in reversed(self._folder.names()):
            last, first = map(int, name.removeprefix("span=").split("_")[:2])
            if (not active or last < active[-1].first) and (
                self._folder / name / "_SUCCESS"
            ).exists():
                active.append(_BatchRange(last, first, f"{self._folder.path}/{name}"))
        return active

    def _write(
        self, df: DataFrame, delivery: int, spans_to_compact: list[_BatchRange]
    ) -> None:
        first = min((span.first for span in spans_to_compact), default=delivery)
        new_df = df.withColumn("delivery", F.lit(delivery)).to(self._schema)
        sharded_df = new_df.select("*", self._shard()).union(
            self._scan(spans_to_compact)
        )
        # Rebalancing produces one file per shard, unless a skewed shard is split across tasks.
        sorted_df = sharded_df.hint("rebalance", "shard").sortWithinPartitions(
            "shard", *self._buckets
        )
        writer = sorted_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        name = f"span={delivery:010d}_{first:010d}_{uuid4().hex}"
        writer.partitionBy("shard").parquet(f"{self._folder.path}/{name}")

    def _scan(self, spans: list[_BatchRange]) -> DataFrame:
        schema = build_struct(self._schema, span=TEXT, shard=IntegerType())
        if not spans:
            return empty_table(self._spark, schema).drop("span")
        reader = self._spark.read.schema(schema).option("basePath", self._folder.path)
        return reader.parquet(*(span.path for span in spans)).drop("span")


class ShardedVectors(ShardedTable):
    """Item vectors, hash-partitioned by category and by id (into ``id_buckets`` buckets)."""

    def __init__(self, spark: SparkSession, path: str, id_buckets: int = 256):
        bucket_counts = {"namespace": _NAMESPACE_BUCKETS, "id": id_buckets}
        super().__init__(spark, path, ITEM_VECTORS, bucket_counts)

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return the vector from the latest batch for each ``(namespace, id)`` key."""
        # The keys are not skewed, so the ranking can reuse the join's partitioning.
        matched_df = self.near(keys).join(
            distinct_keys(keys, VECTOR_KEY), list(VECTOR_KEY), "left_semi"
        )
        return first_per_key(matched_df, VECTOR_KEY, [F.desc("delivery")]).drop(
            "delivery"
        )
