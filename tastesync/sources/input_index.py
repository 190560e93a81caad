"""A sharded copy of an input table, kept in sync with the table's files.

A stream that joins a slowly growing table would otherwise scan all of it in every micro-batch. With
a sharded copy it reads only the shards for its own keys, and it can query for new rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastesync.operators.joins import anti_join
from tastesync.sources.inputs import Inputs
from tastesync.sources.shards import ShardedTable
from tastesync.sources.tables import Write, WriteSeries


class InputIndex:
    """Selected ``columns`` of the input ``name``, stored in ``folder``, sharded by ``shard_key``.

    Metadata keeps all its fields. New files are ingested incrementally as the next delivery,
    without reading rows from any other file. If a file was modified or removed, or the schema
    changed, the copy is rebuilt and all of its rows belong to that delivery. Cleanup of old copies
    is left to a retention policy.
    """

    def __init__(
        self,
        inputs: Inputs,
        name: str,
        folder: str,
        columns: Sequence[str],
        n_shards: int,
        shard_key: str,
    ):
        self._inputs = inputs
        self._name = name
        self._folder = folder
        self._buckets = {shard_key: n_shards}
        self._columns = columns
        self._listings = WriteSeries(inputs.spark, f"{folder}/listings")

    def current(self) -> ShardedTable | None:
        """Ingest changes and return the sharded copy, or None if the source is not plain files."""
        df = self._inputs.read(self._name, *self._columns, keep_extra=True).select(
            *self._columns
        )
        files_df = self._inputs.source(self._name).files(df)
        if files_df is None:
            return None
        version = str(files_df.agg(F.bit_xor("stamp")).first()[0])
        shards = self._copy(df)
        # A file listing is committed only once its delivery is written, so a crash loses no files.
        last_ingested = shards.last_delivery()
        committed = next(
            (w for w in self._listings.newest_first() if w.number == last_ingested),
            None,
        )
        if committed and committed.label.startswith(f"{version}_"):
            return shards

        latest = next(self._listings.newest_first(), None)
        label = f"{version}_{latest.number if latest else 0}"
        new_paths = self._added_since(committed, files_df) if committed else None
        listing = self._listings.add(
            files_df, "full" if new_paths is None else "append", label
        )
        if new_paths is not None:
            df = df.filter(F.col("_metadata.file_path").isin(new_paths))
        shards = self._copy(df)
        shards.add(df, listing.number)
        return shards

    def _copy(self, df: DataFrame) -> ShardedTable:
        rebuilds = (w.number for w in self._listings.newest_first() if w.kind == "full")
        folder = f"{self._folder}/{next(rebuilds, 0):010d}"
        return ShardedTable(self._inputs.spark, folder, df.schema, self._buckets)

    def _added_since(self, listing: Write, files_df: DataFrame) -> list[str] | None:
        """Return the paths of new files, or None if a previously listed file changed or is missing.

        Collecting is safe: Spark's planner already holds all of the table's paths on the driver.
        """
        previous_df = self._inputs.spark.read.schema(files_df.schema).parquet(
            listing.path
        )
        if not anti_join(previous_df, files_df, ["stamp"]).isEmpty():
            return None
        return [
            file.path for file in anti_join(files_df, previous_df, ["stamp"]).collect()
        ]
