"""Read the input tables with their declared schemas."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastesync.sources import schemas

# Formats whose readers take a schema and match it to the stored columns by name.
_SCHEMA_ON_READ = ("parquet", "orc", "json")
# Formats in which a table is fully defined by its data files.
_PLAIN_FILES = (*_SCHEMA_ON_READ, "csv")


class MissingColumnError(ValueError):
    """A source lacks a declared column, which Spark would otherwise silently read as nulls."""


@dataclass(frozen=True)
class Source:
    """The location and format of a table.

    ``location`` is a path for file formats, and a table name for the formats ``table`` (the
    session catalog) and ``jdbc``. ``options`` are passed to Spark's reader.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(
        self, spark: SparkSession, schema: StructType, keep_extra: bool = False
    ) -> DataFrame:
        """Read the declared columns, plus undeclared columns and fields if ``keep_extra``."""
        reader = spark.read.options(**self.options)
        if self.format == "table":
            raw_df = reader.table(self.location)
        elif self.format == "jdbc":
            raw_df = reader.load(
                format="jdbc", dbtable=self.location, preferTimestampNTZ=True
            )
        elif self.format == "csv":
            raw_df = reader.csv(self.location, header=True)
        else:
            raw_df = reader.load(self.location, self.format)

        if missing := list(_missing_fields(schema, raw_df.schema)):
            raise MissingColumnError(f"{self.location} lacks {', '.join(missing)}")
        if keep_extra:
            schema = _merge_schemas(schema, raw_df.schema)
        if self.format in _SCHEMA_ON_READ:
            return reader.schema(schema).load(self.location, self.format)
        return raw_df.select(
            *(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema)
        )

    def files(self, df: DataFrame) -> DataFrame | None:
        """List the input files of a ``read`` result, or return None if it has no plain files.

        Each row has a ``path`` and a ``stamp``, a fingerprint that changes with the file or schema.
        """
        paths = (
            list(map(unquote, df.inputFiles())) if self.format in _PLAIN_FILES else []
        )
        if not paths:
            return None
        files_df = df.sparkSession.read.load(paths, "binaryFile")
        fingerprint = F.xxhash64(
            "path", "length", "modificationTime", F.lit(df.schema.json())
        )
        return files_df.select(
            F.col("_metadata.file_path").alias("path"), fingerprint.alias("stamp")
        )


class Inputs:
    """Input tables by name, at ``<folder>/<name>.parquet`` unless overridden in ``sources``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        sources: Mapping[str, Source] | None = None,
    ):
        self.spark = spark
        self._folder = folder
        self._sources = dict(sources or {})
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return the table with all of its declared columns."""
        if name not in self._opened:
            self._opened[name] = self.read(name)
        return self._opened[name]

    def read(self, name: str, *columns: str, keep_extra: bool = False) -> DataFrame:
        """Read the table. If ``columns`` are given, only those are required."""
        declared = schemas.INPUT_SCHEMAS[name]
        required = (
            StructType([declared[column] for column in columns])
            if columns
            else declared
        )
        return self.source(name).read(self.spark, required, keep_extra)

    def stream(self, name: str) -> DataFrame:
        """Stream files as they arrive in the table's folder, using the declared schema."""
        source = self.source(name)
        reader = self.spark.readStream.options(**source.options)
        return reader.load(source.location, source.format, schemas.INPUT_SCHEMAS[name])

    def source(self, name: str) -> Source:
        if name in self._sources:
            return self._sources[name]
        if self._folder is None:
            raise ValueError(f"no location was given for {name}")
        return Source(f"{self._folder}/{name}.parquet")


def _merge_schemas(declared: StructType, stored: StructType) -> StructType:
    """Extend the declared schema with extra stored columns. Metadata keeps its stored types."""
    stored_types = {f.name.lower(): f.dataType for f in stored}
    base_types = {
        f.name: stored_types[f.name] if f.name == "metadata" else f.dataType
        for f in declared
    }
    extra_types = {
        f.name: f.dataType for f in stored if f.name.lower() not in base_types
    }
    return schemas.build_struct(**base_types, **extra_types)


def _missing_fields(
    declared: StructType, stored: StructType, prefix: str = ""
) -> Iterator[str]:
    stored_types = {f.name.lower(): f.dataType for f in stored}
    for expected in declared:
        stored_type = stored_types.get(expected.name)
        if stored_type is None:
            yield prefix + expected.name
        elif isinstance(stored_type, StructType) and isinstance(
            expected.dataType, StructType
        ):
            yield from _missing_fields(
                expected.dataType, stored_type, f"{prefix}{expected.name}."
            )
