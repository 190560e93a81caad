"""Write rows from the executors to a table accessed through a client.

Rows are sent in bulk requests. If the store rejects a request, the same task retries its rows
individually. The number of Spark jobs therefore stays small and fixed however many rows are
invalid, at a cost of at most one extra request per row.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, closing, contextmanager
from itertools import batched
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tastesync.operators.ordered import number_rows
from tastesync.operators.spread import target_partition_count
from tastesync.scratch import materialize
from tastesync.sources.calls import (
    ConflictError,
    RetryingClient,
    RejectedError,
    RetryPolicy,
)
from tastesync.sources.schemas import TEXT, build_struct

Record = Mapping[str, Any]

REQUEST_BATCH_SIZE = 100

_RESULT_BATCH_SIZE = 10_000
_POSITION_COLUMN = "_position"


class RowClient(Protocol):
    """A row store client whose calls are atomic. See ``client_errors`` for its errors."""

    def upsert(self, rows: Sequence[Record]) -> None:
        """Write the rows, replacing all existing rows with the same keys."""

    def insert(self, row: Record) -> None:
        """Insert one row, or raise ``ConflictError`` if its key already exists."""


ConnectRows = Callable[[], AbstractContextManager[RowClient]]


def load_rows(
    df: DataFrame,
    key: Sequence[str],
    client_factory: ConnectRows,
    call_size: int = REQUEST_BATCH_SIZE,
    replace_singly: bool = False,
    retries: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Upsert rows with distinct keys, and return each with its ``outcome`` and a ``reason``.

    A request holds up to ``call_size`` consecutive rows that share all but the last key column.
    Rows in an accepted request are marked ``upserted``. Rows in a rejected request are retried
    individually as plain inserts or, with ``replace_singly``, as upserts. Each is then marked
    ``inserted``, or else ``exists`` or ``invalid`` with the store's error as the ``reason``.

    An insert that committed just before its task or connection failed is retried and then reported
    as ``exists``. This neither loses nor duplicates rows.
    """
    if call_size < 1:
        raise ValueError("a call holds at least one row")
    schema = build_struct(df.schema, outcome=TEXT, reason=TEXT)
    arrow_schema = to_arrow_schema(schema)

    def write_row(store: RetryingClient[RowClient], row: dict) -> dict:
        try:
            store.call(
                lambda client: (
                    client.upsert([row]) if replace_singly else client.insert(row)
                )
            )
        except RejectedError as error:
            outcome = "exists" if isinstance(error, ConflictError) else "invalid"
            return row | {"outcome": outcome, "reason": str(error)}
        return row | {"outcome": "inserted"}

    def write_batch(store: RetryingClient[RowClient], rows: list[dict]) -> list[dict]:
        try:
            store.call(lambda client: client.upsert(rows))
        except RejectedError:
            return [write_row(store, row) for row in rows]
        return [row | {"outcome": "upserted"} for row in rows]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with RetryingClient(client_factory, retries) as store:
            requests = _cut_into_calls(batches, call_size)
            results = (
                result for request in requests for result in write_batch(store, request)
            )
            for result_batch in batched(results, _RESULT_BATCH_SIZE):
                yield pa.RecordBatch.from_pylist(result_batch, arrow_schema)

    *group_cols, order_col = key
    numbered_df = number_rows(df, group_cols, [order_col], _POSITION_COLUMN)
    partitioned_df = numbered_df.repartition(
        target_partition_count(df),
        *group_cols,
        F.floor(F.col(_POSITION_COLUMN) / call_size),
    )
    return materialize(
        partitioned_df.sortWithinPartitions(*group_cols, _POSITION_COLUMN).mapInArrow(
            write_partition, schema
        )
    )


def _cut_into_calls(
    batches: Iterator[pa.RecordBatch], call_size: int
) -> Iterator[list[dict]]:
    """Split a partition's rows into requests of up to ``call_size`` rows.

    A partition holds complete requests in key order, so the store's index is traversed in order.
    """
    request = []
    for batch in batches:
        payload = batch.drop_columns([_POSITION_COLUMN])
        names = payload.column_names
        records = zip(*map(_values, payload.columns))
        for position, values in zip(
            batch[_POSITION_COLUMN].to_numpy().tolist(), records
        ):
            if position % call_size == 0 and request:
                yield request
                request = []
            request.append(dict(zip(names, values)))
    if request:
        yield request


def _values(column: pa.Array) -> list:
    """Like ``to_pylist``, but convert strings via NumPy to avoid an Arrow scalar per value."""
    if pa.types.is_string(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


@contextmanager
def sql_client(
    open_connection: Callable[[], Any],
    table: str,
    key: Sequence[str],
    marker: str = "%s",
) -> Iterator[RowClient]:
    """Yield a ``RowClient`` for any PEP 249 driver, with ``marker`` as its parameter placeholder.

    Autocommit must be disabled on the connection. Pass ``partial(sql_client, ...)`` to the loaders
    so that each task opens its own connection.
    """
    with closing(open_connection()) as connection:
        yield _SqlClient(connection, table, key, marker)


class _SqlClient:
    def __init__(self, connection: Any, table: str, key: Sequence[str], marker: str):
        self._connection = connection
        self._table = table
        self._key = key
        self._marker = marker
        self._with_key = f"FROM {table} WHERE " + " AND ".join(
            f"{c} = {marker}" for c in key
        )

    def upsert(self, rows: Sequence[Record]) -> None:
        with self._transaction() as cursor:
            cursor.executemany(
                f"DELETE {self._with_key}", list(map(self._key_of, rows))
            )
            self._add(cursor, rows)

    def insert(self, row: Record) -> None:
        """Insert one row, or raise ``ConflictError`` if its key already exists.

        The key needs no unique constraint. Other constraint violations take precedence.
        """
        with self._transaction() as cursor:
            cursor.execute(f"SELECT 1 {self._with_key}", self._key_of(row))
            key_exists = bool(cursor.fetchall())
            try:
                self._add(cursor, [row])
            except Exception as error:
                if not (key_exists and re.search("(?i)unique|duplicate", str(error))):
                    raise
            if key_exists:
                raise ConflictError("the table holds this key")

    def _add(self, cursor: Any, rows: Sequence[Record]) -> None:
        columns = ", ".join(rows[0])
        placeholders = ", ".join([self._marker] * len(rows[0]))
        statement = f"INSERT INTO {self._table} ({columns}) VALUES ({placeholders})"
        cursor.executemany(statement, [tuple(row.values()) for row in rows])

    def _key_of(self, row: Record) -> tuple:
        return tuple(row[column] for column in self._key)

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        with closing(self._connection.cursor()) as cursor:
            try:
                yield cursor
                self._connection.commit()
            except BaseException:
                self._connection.rollback()
                raise
