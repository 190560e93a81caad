"""The mutable table interface used by jobs, and its default Parquet implementation.

Spark cannot update Parquet in place, and overwriting a folder deletes the old data before the new
data is committed. Each write therefore goes to a new numbered folder and is committed once Spark
creates its ``_SUCCESS`` marker. Concurrent writers are not supported.
"""

import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from typing import NamedTuple, Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastesync.files import Folder
from tastesync.operators.counts import union_all
from tastesync.operators.joins import null_safe_join_condition


class BatchRejectedError(ValueError):
    """A batch violates the table's constraints, so none of its rows were written."""


class Table(Protocol):
    """The table interface that jobs depend on.

    Writes are idempotent per ``label``. A write that fails because of invalid rows, rather than
    an unavailable table, raises ``BatchRejectedError``.
    """

    key: Sequence[str]

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist yet."""

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows without checking for existing keys."""

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Insert rows, replacing all existing rows with the same keys. Input keys must be unique."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from ``read()``."""


class Write(NamedTuple):
    """One ``WriteSeries`` entry, stored in a folder named ``<number>-<kind>-<label>``."""

    number: int
    kind: str
    label: str
    path: str


class WriteSeries:
    """An append-only log of Parquet writes, each in its own numbered folder."""

    _NAME = re.compile(r"(\d{10})-([a-z]+)-(.+)")

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def add(self, df: DataFrame, kind: str, label: str | None = None) -> Write:
        """Write ``df`` as the next entry, unless a committed entry already has this label."""
        attempts = self._attempts()
        for write in attempts:
            if write.label == label and self._is_finished(write):
                return write
        number = attempts[-1].number + 1 if attempts else 1
        write = self._parse(f"{number:010d}-{kind}-{label or uuid4().hex}")
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(write.path)
        return write

    def newest_first(self) -> Iterator[Write]:
        """Iterate over committed writes, newest first, skipping partial output from failed ones."""
        return filter(self._is_finished, reversed(self._attempts()))

    def _attempts(self) -> list[Write]:
        return [
            self._parse(name) for name in self._folder.names() if name[0] not in "._"
        ]

    def _parse(self, name: str) -> Write:
        match = self._NAME.fullmatch(name)
        if not match:
            raise ValueError(
                f"{self._folder.path} is not a table folder: it holds {name!r}"
            )
        return Write(int(match[1]), match[2], match[3], f"{self._folder.path}/{name}")

    def _is_finished(self, write: Write) -> bool:
        return Folder(self._folder.spark, f"{write.path}/_SUCCESS").exists()


class FolderTable:
    """A merge-on-read ``Table`` in plain Parquet: the latest full snapshot plus later deltas.

    Appends and upserts write only their own rows. Once a read would need ``max_folders`` folders,
    the table is compacted into a new snapshot. Existing folders are immutable, so a failed write
    leaves the table unchanged and a DataFrame from ``read()`` is a stable point-in-time view.

    ``initial`` provides the contents before the first write, making this a shallow clone of a
    read-only table. Until the clone has a full snapshot of its own, reading its folder without
    ``initial`` raises an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        initial: DataFrame | None = None,
        max_folders: int = 32,
    ):
        self.spark = spark
        self.schema = schema
        self.key = tuple(key)
        self._writes = WriteSeries(spark, path)
        self._initial = initial
        self._copy_marker = Folder(spark, f"{path}/_changes_to_a_copy")
        self._max_folders = max_folders

    def read(self) -> DataFrame:
        writes = self._live_writes()
        parts = self._parts(writes)
        upserts = {
            write.number: parts[write.number]
            for write in writes
            if write.kind == "upsert"
        }
        last_upsert = max(upserts, default=0)
        current_parts = [
            parts.pop(number) for number in sorted(parts) if number >= last_upsert
        ]
        if parts:
            current_parts.append(_drop_superseded_rows(parts, upserts, self.key))
        return union_all(current_parts)

    def keys(self) -> DataFrame:
        """Return the current keys, with duplicates. Upserts remove no keys, so no merge is needed."""
        return union_all(self._parts(self._live_writes()).values()).select(*self.key)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df`` and return the rows first committed under this label."""
        return self._scan(self._change(df, "append", label).path)

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        if not self.key:
            raise ValueError("a table without a key cannot be upserted")
        self._change(df, "upsert", label)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows first committed under this label."""
        return self._scan(self._writes.add(df.to(self.schema), "full", label).path)

    def labels(self) -> set[str]:
        return {write.label for write in self._writes.newest_first()}

    def written(self, labels: Collection[str]) -> DataFrame:
        """Return the rows written under these labels, without scanning any other files."""
        paths = [
            write.path for write in self._writes.newest_first() if write.label in labels
        ]
        return self._scan(*paths) if paths else empty_table(self.spark, self.schema)

    def superseded_paths(self) -> list[str]:
        """List the folders that new readers no longer need, for a retention policy to expire."""
        active = self._live_writes()
        return sorted(
            write.path for write in self._writes.newest_first() if write not in active
        )

    def _change(self, df: DataFrame, kind: str, label: str | None) -> Write:
        if self._initial is not None:
            self._copy_marker.touch()
        write = self._writes.add(df.to(self.schema), kind, label)
        if len(self._live_writes()) >= self._max_folders:
            self.replace(self.read())
        return write

    def _live_writes(self) -> list[Write]:
        active = []
        for write in self._writes.newest_first():
            active.append(write)
            if write.kind == "full":
                break
        return active[::-1]

    def _parts(self, writes: list[Write]) -> dict[int, DataFrame]:
        parts = {write.number: self._scan(write.path) for write in writes}
        if not (writes and writes[0].kind == "full"):
            parts[0] = self._before_first_write()
        return parts

    def _before_first_write(self) -> DataFrame:
        if self._initial is not None:
            return self._initial.to(self.schema)
        if self._copy_marker.exists():
            raise ValueError(
                f"{self._copy_marker.path}: open it with the table that it copies"
            )
        return empty_table(self.spark, self.schema)

    def _scan(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*null_cols).filter(F.lit(False))


def _drop_superseded_rows(
    parts: Mapping[int, DataFrame], upserts: Mapping[int, DataFrame], key: Sequence[str]
) -> DataFrame:
    """Union ``parts``, dropping rows whose key appears in an upsert with a higher write number."""
    old_df, new_df = (
        union_all(
            df.withColumn("_number", F.lit(number)) for number, df in side.items()
        )
        for side in (parts, upserts)
    )
    latest_df = new_df.groupBy(*key).agg(F.max("_number").alias("_latest")).alias("new")
    joined_df = old_df.alias("old").join(
        latest_df, null_safe_join_condition("old", "new", key), "left"
    )
    return (
        joined_df.filter(F.col("_number") >= F.zeroifnull("_latest"))
        .select("old.*")
        .drop("_number")
    )
