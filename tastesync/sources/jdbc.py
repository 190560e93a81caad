"""A ``Table`` backed by a relational database."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastesync.scratch import materialize, temporary_tables
from tastesync.sources.schemas import TEXT
from tastesync.sources.tables import BatchRejectedError, empty_table

HEX_BOUNDARIES = tuple("123456789abcdef")

# The widest comparable string type, for databases where Spark's default mapping differs from it.
_TEXT_TYPES = {
    "derby": "VARCHAR(32672)",
    "db2": "VARCHAR(32672)",
    "oracle": "VARCHAR(4000)",
}

# The standard SQLSTATE classes for data exceptions and constraint violations.
_REJECTION_SQL_STATES = ("22", "23")


class JdbcTable:
    """A flat table, such as the serving table, accessed through JDBC.

    The executors load each write into its own staging table. A single database transaction then
    applies it and records its label in ``<name>_writes``, so writes are atomic for readers.
    ``options`` are passed to Spark's JDBC source.

    Reads are range-partitioned on the first column, with one task per range. ``split_at`` gives
    the partition boundaries in ascending order; the default suits UUIDs and other hexadecimal ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        schema: StructType,
        key: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
        split_at: Sequence[str] = HEX_BOUNDARIES,
    ):
        self.spark = spark
        self.name = name
        self.schema = schema
        self.key = tuple(key)
        self._split_at = split_at
        self._options = {**(options or {}), "url": url}
        self._quote = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            url
        ).quoteIdentifier

    def read(self) -> DataFrame:
        with self._connection() as connection:
            if not _table_exists(connection, self.name):
                return empty_table(self.spark, self.schema)
        predicates = _ranges(self._quote(self.schema.names[0]), self._split_at)
        properties = {"preferTimestampNTZ": "true", **self._options}
        raw_df = self.spark.read.jdbc(
            properties.pop("url"),
            self.name,
            predicates=predicates,
            properties=properties,
        )
        return raw_df.select(
            *(F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema)
        )

    def append(self, df: DataFrame, label: str | None = None) -> None:
        self._write(df, label)

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        if not self.key:
            raise ValueError("a table without a key cannot be upserted")
        key_condition = " AND ".join(
            f"s.{c} = {self.name}.{c}" for c in map(self._quote, self.key)
        )
        self._write(
            df, label, f"EXISTS (SELECT 1 FROM {{staging}} s WHERE {key_condition})"
        )

    def replace(self, df: DataFrame) -> None:
        self._write(df, None, "1 = 1")

    def _write(
        self, df: DataFrame, label: str | None, delete_where: str | None = None
    ) -> None:
        """Delete the rows matching the SQL condition ``delete_where``, then insert ``df``."""
        staging = f"{self.name}_{uuid4().hex[:16]}"
        journal = f"{self.name}_writes"
        label_sql = _quote_literal(label or uuid4().hex)
        columns = ", ".join(map(self._quote, self.schema.names))
        with self._connection() as connection, temporary_tables(), _refusals():
            stmt = connection.createStatement()
            if not _table_exists(connection, journal):
                stmt.execute(
                    f"CREATE TABLE {journal} (write_label VARCHAR(200) PRIMARY KEY)"
                )
            if stmt.executeQuery(
                f"SELECT 1 FROM {journal} WHERE write_label = {label_sql}"
            ).next():
                return

            self._load(empty_table(self.spark, self.schema), self.name, "ignore")
            # A retried task may stage its rows twice. Row ids let DISTINCT drop only those copies.
            numbered_df = df.to(self.schema).withColumn(
                "row_no", F.monotonically_increasing_id()
            )
            numbered_df = materialize(numbered_df)
            self._load(numbered_df.limit(0), staging, "errorifexists")
            try:
                self._load(numbered_df, staging, "append")
                with _transaction(connection):
                    if delete_where:
                        condition = delete_where.format(staging=staging)
                        stmt.execute(f"DELETE FROM {self.name} WHERE {condition}")
                    select_sql = (
                        f"SELECT {columns} FROM (SELECT DISTINCT * FROM {staging}) s"
                    )
                    stmt.execute(f"INSERT INTO {self.name} ({columns}) {select_sql}")
                    stmt.execute(f"INSERT INTO {journal} VALUES ({label_sql})")
            finally:
                stmt.execute(f"DROP TABLE {staging}")

    def _load(self, df: DataFrame, table: str, mode: str) -> None:
        options = {**self._options, "dbtable": table}
        if text_type := _TEXT_TYPES.get(options["url"].split(":")[1]):
            column_types = (
                f"{field.name} {text_type}"
                for field in self.schema
                if field.dataType == TEXT
            )
            options.setdefault("createTableColumnTypes", ", ".join(column_types))
        df.write.save(format="jdbc", mode=mode, **options)

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name in self._options.keys() & {"user", "password"}:
            properties.setProperty(name, self._options[name])
        connection = java.sql.DriverManager.getConnection(
            self._options["url"], properties
        )
        try:
            yield connection
        finally:
            connection.close()


def _quote_literal(text: str) -> str:
    return "'{}'".format(text.replace("'", "''"))


def _ranges(column: str, boundaries: Sequence[str]) -> list[str]:
    """Build partition predicates such that every row matches exactly one."""
    bounds = [None, *map(_quote_literal, boundaries), None]
    predicates = [
        " AND ".join(
            f"{column} {op} {bound}"
            for op, bound in zip((">=", "<"), interval)
            if bound
        )
        for interval in pairwise(bounds)
    ]
    return [f"{predicates[0] or '1 = 1'} OR {column} IS NULL", *predicates[1:]]


@contextmanager
def _refusals() -> Iterator[None]:
    """Re-raise SQL data exceptions and constraint violations as ``BatchRejectedError``."""
    try:
        yield
    except Py4JJavaError as error:
        cause = error.java_exception
        while cause is not None:
            if "getSQLState" in dir(cause) and str(cause.getSQLState()).startswith(
                _REJECTION_SQL_STATES
            ):
                raise BatchRejectedError(cause.getMessage()) from error
            cause = cause.getCause()
        raise


@contextmanager
def _transaction(connection: Any) -> Iterator[None]:
    connection.setAutoCommit(False)
    try:
        yield
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.setAutoCommit(True)


def _table_exists(connection: Any, name: str) -> bool:
    metadata = connection.getMetaData()
    if metadata.storesUpperCaseIdentifiers():
        name = name.upper()
    elif metadata.storesLowerCaseIdentifiers():
        name = name.lower()
    db_schema, _, table = name.rpartition(".")
    tables = metadata.getTables(None, db_schema or None, table, None)
    try:
        return tables.next()
    finally:
        tables.close()
