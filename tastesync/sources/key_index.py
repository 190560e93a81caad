"""Key indexes for growing tables, so that joins avoid shuffling or even scanning every key.

Every sync checks which of its pairs already exist in the ledger and the serving table. Those tables
only grow, and reshuffling them on each run would soon cost more than processing the run's own rows.
An index shuffles each key once, when it ingests the write that added it. A bucketed ``KeyIndex``
suits runs that look up most keys, and a ``ShardIndex`` suits small runs that look up only a few.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tastesync.files import Folder
from tastesync.operators.joins import BucketedKeys, distinct_keys
from tastesync.sources.shards import ShardedTable
from tastesync.sources.tables import FolderTable, Write, WriteSeries


class KeyIndex:
    """A bucketed index of the non-null ``key`` values in the ``table`` stored at ``path``.

    The index is derived data under ``<path>/_keys`` and is transparent to the table's writers.
    Appends and upserts never remove keys, so they are indexed incrementally. A full write may
    remove keys, so it triggers a rebuild, which also compacts the small files.
    """

    def __init__(
        self, table: FolderTable, path: str, key: Sequence[str], n_buckets: int
    ):
        self._table = table
        self._spark = table.spark
        self._writes = WriteSeries(table.spark, path)
        self._key = list(key)
        self._n_buckets = n_buckets
        self._root = Folder(table.spark, f"{path}/_keys/{'-'.join(key)}-{n_buckets}")

    def read(self) -> BucketedKeys:
        """Index any writes made since the last call and return all keys."""
        snapshot, changes = _get_writes_since_snapshot(self._writes)
        folder = self._root / f"{snapshot:010d}"
        latest = max((write.number for write in changes), default=snapshot)
        last_indexed = max(map(int, (folder / "_taken_in").names()), default=None)
        with self._in_catalog(folder) as table_name:
            if last_indexed is None:
                self._add(self._table.read(), table_name)
            elif last_indexed < latest:
                labels = {
                    write.label for write in changes if write.number > last_indexed
                }
                self._add(self._table.written(labels), table_name)
            # If a run fails before this line, the next adds the same keys again, which is harmless.
            (folder / "_taken_in" / str(latest)).touch()
            return BucketedKeys(self._spark.table(table_name), self._n_buckets)

    def _add(self, df: DataFrame, table_name: str) -> None:
        """Append distinct keys with one task per bucket, writing one sorted file per bucket."""
        keys_df = (
            df.select(*self._key).dropna().repartition(self._n_buckets, *self._key)
        )
        distinct_keys(keys_df, self._key).write.insertInto(table_name)

    @contextmanager
    def _in_catalog(self, folder: Folder) -> Iterator[str]:
        """Temporarily register ``folder`` as an external bucketed table and yield its name.

        Spark reads bucketing metadata only from a catalog. Dropping the table keeps its files.
        """
        table_name = f"key_index_{uuid4().hex}"
        key = ", ".join(self._key)
        columns = StructType(
            [self._table.schema[column] for column in self._key]
        ).toDDL()
        location = folder.qualified().replace("\\", "\\\\").replace("'", "\\'")
        folder.make()
        self._spark.sql(
            f"CREATE TABLE {table_name} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key})"
            f" INTO {self._n_buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


class ShardIndex:
    """Selected ``columns`` of the ``table`` stored at ``path``, sharded by ``shard_key``.

    The index is stored under ``<path>/_by_<column>`` and tracks the table's writes like a
    ``KeyIndex``. For upserted tables, index only the key, because replaced rows stay in the index.
    """

    def __init__(
        self,
        table: FolderTable,
        path: str,
        columns: Sequence[str],
        n_shards: int,
        shard_key: str = "user_id",
    ):
        self._table = table
        self._writes = WriteSeries(table.spark, path)
        self._schema = StructType([table.schema[column] for column in columns])
        self._buckets = {shard_key: n_shards}
        self._root = f"{path}/_by_{shard_key}/{'-'.join(columns)}"

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Index any new writes and return all rows of the shards that the given keys map to."""
        snapshot, changes = _get_writes_since_snapshot(self._writes)
        folder = f"{self._root}/{snapshot:010d}"
        shards = ShardedTable(self._table.spark, folder, self._schema, self._buckets)
        # Delivery numbers start at 1, and a table can have rows before its first write.
        latest = max((write.number for write in changes), default=snapshot) + 1
        if not (last_indexed := shards.last_delivery()):
            shards.add(self._table.read(), latest)
        elif last_indexed < latest:
            labels = {write.label for write in changes if write.number >= last_indexed}
            shards.add(self._table.written(labels), latest)
        return shards.near(keys_df).drop("delivery")


def _get_writes_since_snapshot(write_log: WriteSeries) -> tuple[int, list[Write]]:
    changes = []
    for write in write_log.newest_first():
        if write.kind == "full":
            return write.number, changes
        changes.append(write)
    return 0, changes
