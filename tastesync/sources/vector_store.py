"""Read from and write to a vector store that Spark can access only through its client.

Executors send the requests, each covering one namespace and a bounded number of vectors. A vector
is a mapping with ``id``, ``embedding`` and ``metadata``. Metadata is schemaless: it may have any
keys and is serialized as JSON values, with timestamps as ISO-8601 strings. See ``client_errors``
for how client errors are classified.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import date
from itertools import batched, groupby
from operator import itemgetter
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType

from tastesync.functions.metadata import VARIANT_METADATA_TYPE, metadata_to_json
from tastesync.operators.crowding import CrowdedKeys
from tastesync.operators.ordered import number_rows
from tastesync.operators.spread import target_partition_count
from tastesync.scratch import materialize
from tastesync.sources.calls import RetryingClient, RejectedError, RetryPolicy
from tastesync.sources.schemas import (
    COUNT,
    ITEM_VECTORS,
    TEXT,
    USER_POINT_KEY,
    VECTOR_KEY,
    build_struct,
)

Vector = Mapping[str, Any]
Lookup = Callable[..., Iterable[Vector]]
Writer = Callable[[str, list[Vector]], None]
WriterFactory = Callable[[], AbstractContextManager[Writer]]


class VectorClient(Protocol):
    """A client that can upsert and delete vectors. Both operations must be idempotent."""

    def upsert(self, namespace: str, vectors: list[Vector]) -> None: ...

    def delete(self, namespace: str, ids: Sequence[str]) -> None: ...


VectorClientFactory = Callable[[], AbstractContextManager[VectorClient]]

REQUEST_BATCH_SIZE = 100

# A namespace that needs more requests than this is split across multiple tasks.
_MAX_REQUESTS_PER_TASK = 100

_LOOKUP_RESULT_SCHEMA = build_struct(ITEM_VECTORS, metadata=TEXT, found=BooleanType())
_REQUEST_LOG_SCHEMA = build_struct(
    namespace=TEXT,
    call_no=COUNT,
    n_vectors=COUNT,
    error=TEXT,
    refused_ids=ArrayType(TEXT),
)


def fetch_vectors(
    keys: DataFrame,
    lookup: Lookup,
    lookup_kwargs: Mapping[str, Any] | None = None,
    call_size: int = REQUEST_BATCH_SIZE,
    retries: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Fetch distinct ``(namespace, id)`` keys via ``lookup(namespace, ids, **lookup_kwargs)``.

    ``lookup`` may return vectors in any order and omit ids. Transient errors are retried, and any
    other error fails the job. Returns each key with its vector and a ``found`` flag. The result is
    materialized so that the store is queried only once.
    """
    arrow_schema = to_arrow_schema(_LOOKUP_RESULT_SCHEMA)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = RetryingClient(lambda: nullcontext(lookup), retries)
        for namespace, namespace_keys in groupby(
            _rows(batches), itemgetter("namespace")
        ):
            for key_batch in batched(namespace_keys, call_size):
                ids = [key["id"] for key in key_batch]
                vectors = store.call(
                    lambda fn: list(fn(namespace, ids, **(lookup_kwargs or {})))
                )
                rows_by_id = {
                    vector["id"]: vector_to_row(vector) | {"found": True}
                    for vector in vectors
                }
                rows = [
                    rows_by_id.get(key["id"], {"found": False}) | key
                    for key in key_batch
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    partitioned_df = keys.select(*VECTOR_KEY).repartitionByRange(
        target_partition_count(keys), *VECTOR_KEY
    )
    result_df = materialize(
        partitioned_df.sortWithinPartitions(*VECTOR_KEY).mapInArrow(
            fetch_partition, _LOOKUP_RESULT_SCHEMA
        )
    )
    return result_df.withColumn(
        "metadata", F.from_json("metadata", VARIANT_METADATA_TYPE)
    )


def make_vector_fetcher(
    lookup: Lookup, retries: RetryPolicy = RetryPolicy(), **lookup_kwargs: Any
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that maps a DataFrame of keys to the vectors ``lookup`` finds for them."""

    def fetch_existing(keys: DataFrame) -> DataFrame:
        return (
            fetch_vectors(keys, lookup, lookup_kwargs, retries=retries)
            .where("found")
            .drop("found")
        )

    return fetch_existing


def upload_vectors(
    vectors: DataFrame,
    writer_factory: WriterFactory,
    call_size: int = REQUEST_BATCH_SIZE,
    isolate_refusals: bool = False,
    retries: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Upload each namespace's vectors in id order, in requests of up to ``call_size`` vectors.

    Each task enters ``writer_factory()`` to get a ``write(namespace, vectors)`` function. Rejected
    requests are recorded without blocking the rest, transient errors are retried, and any other
    error fails the job. Requests may be resent, so writes must be upserts. With
    ``isolate_refusals``, a rejected request is bisected until only the invalid vectors are left out.

    Returns one row per request, or per final sub-request if bisected: ``namespace``, ``call_no``,
    ``n_vectors`` and, if rejected, ``error`` and ``refused_ids``.
    """

    def send_request(write: Writer, namespace: str, rows: list[dict]) -> None:
        write(namespace, list(map(_to_store_vector, rows)))

    return _send_requests(
        _in_calls(vectors, call_size),
        writer_factory,
        send_request,
        isolate_refusals,
        retries,
    )


def send_changes(
    changes: DataFrame,
    client_factory: VectorClientFactory,
    call_size: int = REQUEST_BATCH_SIZE,
    retries: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Like ``upload_vectors`` with ``isolate_refusals``, but a null embedding deletes the vector."""

    def send_request(client: VectorClient, namespace: str, rows: list[dict]) -> None:
        if vectors := [
            _to_store_vector(row) for row in rows if row["embedding"] is not None
        ]:
            client.upsert(namespace, vectors)
        if ids := [row["id"] for row in rows if row["embedding"] is None]:
            client.delete(namespace, ids)

    return _send_requests(
        _in_calls(changes, call_size), client_factory, send_request, True, retries
    )


def refused_vectors(request_log: DataFrame) -> DataFrame:
    """Return the ``user_id``, ``point_id`` and ``reason`` for each vector in a rejected request."""
    return request_log.select("namespace", F.explode("refused_ids"), "error").toDF(
        *USER_POINT_KEY, "reason"
    )


def build_upload_report(request_log: DataFrame) -> DataFrame:
    """Count stored and rejected vectors per user from the ``upload_vectors`` request log."""
    is_stored = F.col("error").isNull()
    return request_log.groupBy(F.col("namespace").alias("user_id")).agg(
        F.count("*").alias("n_calls"),
        F.sum(F.when(is_stored, F.col("n_vectors")).otherwise(0)).alias("n_stored"),
        F.sum(F.when(~is_stored, F.col("n_vectors")).otherwise(0)).alias("n_refused"),
        F.bool_and(is_stored).alias("succeeded"),
    )


def vector_to_row(vector: Vector) -> dict:
    """Convert a store vector to a row, serializing its metadata as a JSON string."""
    metadata = vector.get("metadata")
    metadata_json = (
        None if metadata is None else json.dumps(dict(metadata), default=_to_string)
    )
    return dict(id=vector["id"], embedding=vector["embedding"], metadata=metadata_json)


def _in_calls(vectors: DataFrame, call_size: int) -> DataFrame:
    """Assign each vector a ``call_no``, keeping each request's rows contiguous and sorted by id.

    A non-skewed namespace is shuffled once and batched by the task that sends it. A skewed one is
    batched using only its keys, then repartitioned by request to distribute it across tasks.
    """
    vectors, n_partitions = vectors.dropna(subset=VECTOR_KEY), target_partition_count(
        vectors
    )
    regular_df, skewed_df = CrowdedKeys(
        ["namespace"], _MAX_REQUESTS_PER_TASK * call_size, vectors
    ).split(vectors)
    call_no = F.floor(F.col("position") / call_size).alias("call_no")
    vector = F.struct(
        "id", "embedding", metadata_to_json(vectors).alias("metadata")
    ).alias("vector")

    position = F.row_number().over(Window.partitionBy("namespace").orderBy("id")) - 1
    numbered_df = regular_df.repartition(n_partitions, "namespace").withColumn(
        "position", position
    )
    regular_requests = numbered_df.sortWithinPartitions(*VECTOR_KEY).select(
        "namespace", call_no, vector
    )
    if skewed_df.isEmpty():
        return regular_requests
    numbered_keys = number_rows(
        skewed_df.select(*VECTOR_KEY), ["namespace"], ["id"], "position"
    )
    skewed_requests = skewed_df.join(numbered_keys, list(VECTOR_KEY)).select(
        "namespace", call_no, vector
    )
    repartitioned_df = skewed_requests.repartition(n_partitions, "namespace", "call_no")
    return regular_requests.union(
        repartitioned_df.sortWithinPartitions("namespace", "call_no", "vector.id")
    )


def _send_requests[Client](
    requests: DataFrame,
    client_factory: Callable[[], AbstractContextManager[Client]],
    send_request: Callable[[Client, str, list[dict]], None],
    isolate_refusals: bool,
    retries: RetryPolicy,
) -> DataFrame:
    arrow_schema = to_arrow_schema(_REQUEST_LOG_SCHEMA)

    def send_or_bisect(
        store: RetryingClient, namespace: str, vectors: list[dict]
    ) -> list[dict]:
        try:
            store.call(lambda client: send_request(client, namespace, vectors))
        except RejectedError as exc:
            if isolate_refusals and (middle := len(vectors) // 2):
                halves = vectors[:middle], vectors[middle:]
                return [
                    result
                    for half in halves
                    for result in send_or_bisect(store, namespace, half)
                ]
            ids = [vector["id"] for vector in vectors]
            return [dict(n_vectors=len(vectors), error=str(exc), refused_ids=ids)]
        return [dict(n_vectors=len(vectors))]

    def send_rows(store: RetryingClient, rows: Iterator[dict]) -> Iterator[dict]:
        for (namespace, call_no), request_rows in groupby(
            rows, itemgetter("namespace", "call_no")
        ):
            for result in send_or_bisect(
                store, namespace, [row["vector"] for row in request_rows]
            ):
                yield dict(namespace=namespace, call_no=call_no, **result)

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with RetryingClient(client_factory, retries) as store:
            for log_rows in batched(send_rows(store, _rows(batches)), 1000):
                yield pa.RecordBatch.from_pylist(log_rows, arrow_schema)

    return materialize(requests.mapInArrow(send_partition, _REQUEST_LOG_SCHEMA))


def _to_string(value: Any) -> str:
    return value.isoformat() if isinstance(value, date) else str(value)


def _to_store_vector(vector: dict) -> Vector:
    """Parse a vector's metadata for the writer, flattening the sink's ``extra`` field into it."""
    metadata = json.loads(vector["metadata"] or "null")
    if metadata and str(metadata.get("extra")).startswith('{"'):
        metadata |= json.loads(metadata.pop("extra"))
    return vector | {"metadata": metadata}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()
