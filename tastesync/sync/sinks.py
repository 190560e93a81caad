"""Output tables of the sync jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastesync.functions.keys import all_non_empty
from tastesync.functions.metadata import record_to_json
from tastesync.operators.counts import count_by_key
from tastesync.operators.joins import KeySet, anti_join
from tastesync.scratch import checkpoint, new_scratch_path
from tastesync.sources import schemas
from tastesync.sources.inputs import Inputs
from tastesync.sources.key_index import KeyIndex, ShardIndex
from tastesync.sources.tables import FolderTable, Table, WriteSeries

SINK_NAMES = ("user_vectors", "ledger", "serving")

# The schema and key columns of each table.
SINK_LAYOUTS = {
    "user_vectors": (schemas.USER_VECTORS_SINK, schemas.VECTOR_KEY),
    "ledger": (schemas.LEDGER_SINK, ()),
    "serving": (schemas.SERVING, schemas.USER_ITEM_KEY),
    "rejects": (schemas.REJECTS, ()),
}

# The columns an item sync reads to determine what has already been published for a user.
USER_INDEX_COLUMNS = {
    "ledger": (*schemas.USER_ITEM_KEY, "listing_id"),
    "serving": schemas.USER_ITEM_KEY,
}


@dataclass(frozen=True)
class Sinks:
    """The three sinks, the rejects table and the log of staged batches.

    Use ``dataclasses.replace`` to store one of the tables elsewhere, such as in a database, or
    to set ``key_buckets``, the number of buckets in each table's key index.
    """

    spark: SparkSession
    user_vectors: Table
    ledger: Table
    serving: Table
    rejects: Table
    batches: WriteSeries
    folder: str
    key_buckets: int | None = None

    def keys(self, name: str, key: Sequence[str]) -> KeySet:
        """Return a key set to join against to check which ``key`` values exist in the named table."""
        table = getattr(self, name)
        if self.key_buckets and isinstance(table, FolderTable):
            return KeyIndex(
                table, f"{self.folder}/{name}", key, self.key_buckets
            ).read()
        if isinstance(table, FolderTable) and table.key == tuple(key):
            return table.keys()
        return table.read()

    def near(
        self,
        name: str,
        columns: Sequence[str],
        keys: DataFrame,
        n_shards: int,
        shard_key: str = "user_id",
    ) -> DataFrame:
        """Read ``columns`` for a superset of the table's rows whose ``shard_key`` is in ``keys``."""
        table = getattr(self, name)
        if isinstance(table, FolderTable):
            return ShardIndex(
                table, f"{self.folder}/{name}", columns, n_shards, shard_key
            ).near(keys)
        return table.read().select(*columns)

    def reject_few(self, source: str, df: DataFrame, n_shards: int) -> None:
        """Like ``reject``, but for small runs: reads only the shards that could contain these rows."""
        reject_records = _as_rejects(source, df)
        if not reject_records.isEmpty():
            existing_rejects = self.near(
                "rejects", schemas.REJECTS.names, reject_records, n_shards, "record"
            )
            _add_rejects(self.rejects, reject_records, existing_rejects)

    @classmethod
    def at(cls, spark: SparkSession, folder: str, **initial: DataFrame) -> "Sinks":
        """Open the sinks under ``folder``. Each starts empty unless seeded by name in ``initial``."""
        tables = {
            name: FolderTable(spark, f"{folder}/{name}", schema, key, initial.get(name))
            for name, (schema, key) in SINK_LAYOUTS.items()
        }
        return cls(
            spark,
            batches=WriteSeries(spark, f"{folder}/batches"),
            folder=folder,
            **tables,
        )

    @classmethod
    def copied(cls, inputs: Inputs, folder: str | None, *names: str) -> "Sinks":
        """Return sinks seeded from the named input tables, leaving the inputs unchanged.

        If ``folder`` is not set, a new folder on shared storage is used.
        """
        folder = folder or new_scratch_path(inputs.spark, "sinks")
        return cls.at(inputs.spark, folder, **{name: inputs[name] for name in names})


def reject(rejects: Table, source: str, df: DataFrame) -> None:
    """Append the rows of ``df``, which must have a ``reason`` column, to the rejects table.

    Syncs rescan their logs and see the same invalid rows again, so existing rejects are skipped.
    """
    _add_rejects(rejects, _as_rejects(source, df), rejects.read())


def find_rows_missing_ids(df: DataFrame, *id_columns: str) -> DataFrame:
    """Return the rows with a null or empty ID, adding a ``reason`` that names the first such column."""
    reason = F.coalesce(
        *(F.when(~all_non_empty(name), f"missing_{name}") for name in id_columns)
    )
    return df.filter(~all_non_empty(*id_columns)).withColumn("reason", reason)


def count_rows_per_user(
    user_vectors: DataFrame, ledger: DataFrame, serving: DataFrame
) -> DataFrame:
    """Count the rows per non-null user ID in each of the three sinks."""
    return count_by_key(
        ["user_id"],
        n_vectors=user_vectors.select(F.col("namespace").alias("user_id")),
        n_ledger=ledger,
        n_serving=serving,
    ).filter(F.col("user_id").isNotNull())


def _as_rejects(source: str, df: DataFrame) -> DataFrame:
    record_json = record_to_json(df.drop("reason").schema)
    return df.select(
        F.lit(source).alias("source"), "reason", record_json.alias("record")
    )


def _add_rejects(
    rejects: Table, reject_records: DataFrame, existing_rejects: DataFrame
) -> None:
    new_rejects = checkpoint(
        anti_join(reject_records, existing_rejects, schemas.REJECTS.names, hot=True)
    )
    if not new_rejects.isEmpty():
        rejects.append(new_rejects)
