"""A Spark data source for a hosted vector store.

Filters on ``namespace`` and ``id`` are pushed down, and the source plans one partition per id range
or id list in each matching namespace. Only vectors that pass those filters are fetched.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import Protocol
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tastesync.functions.metadata import VARIANT_METADATA_TYPE
from tastesync.scratch import materialize
from tastesync.session import overridden
from tastesync.sources.calls import RetryingClient, RetryPolicy
from tastesync.sources.schemas import ITEM_VECTORS, TEXT, VECTOR_KEY, build_struct
from tastesync.sources.vector_store import REQUEST_BATCH_SIZE, Vector, vector_to_row

_SCAN_SCHEMA = build_struct(ITEM_VECTORS, metadata=TEXT)
_FILTER_IDS_PER_TASK = 100 * REQUEST_BATCH_SIZE


class ListingClient(Protocol):
    """A client that can list a store's contents.

    ``namespaces`` and ``borders`` are called on the driver.
    """

    def namespaces(self) -> Iterable[str]: ...

    def borders(self, namespace: str) -> Sequence[str]:
        """Return the ascending boundary ids that split a large namespace into partitions."""

    def list_ids(
        self, namespace: str, after: str | None, up_to: str | None
    ) -> Sequence[str]:
        """Return the next page of ascending ids, empty when exhausted. ``None`` means unbounded."""

    def lookup(self, namespace: str, ids: Sequence[str]) -> Iterable[Vector]: ...


ListingClientFactory = Callable[[], AbstractContextManager[ListingClient]]


def scan_store(
    spark: SparkSession,
    client_factory: ListingClientFactory,
    where: Column | str | None = None,
    retries: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Read the vectors matching ``where``, which is evaluated while ``metadata`` is a JSON string.

    The result has schemaless metadata and is materialized so that the store is scanned only once.
    """
    source_name = f"vector_store_{uuid4().hex}"

    class VectorStoreSource(source.DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def reader(self, schema) -> source.DataSourceReader:
            return _StoreReader(client_factory, retries)

    spark.dataSource.register(VectorStoreSource)
    with overridden(spark, {"spark.sql.python.filterPushdown.enabled": "true"}):
        vectors = spark.read.schema(_SCAN_SCHEMA).format(source_name).load()
        matched_df = materialize(vectors if where is None else vectors.where(where))
    return matched_df.withColumn(
        "metadata", F.from_json("metadata", VARIANT_METADATA_TYPE)
    )


@dataclass
class _ScanPartition(source.InputPartition):
    """One task's input: either explicit ``ids`` from a pushed filter or an id range to list."""

    namespace: str
    ids: Sequence[str] | None = None
    after: str | None = None
    up_to: str | None = None


class _ColumnFilter:
    """The combined predicates pushed down on one column."""

    def __init__(self):
        self.named: set[str] | None = None
        self._barred: set[str] = set()
        self._prefixes: list[str] = []

    def narrow(self, condition: source.Filter, negated: bool) -> bool:
        """Add a predicate if it supports pushdown, and return whether it was accepted."""
        match condition:
            case source.EqualTo(value=value) if negated:
                self._barred.add(value)
            case _ if negated:
                return False
            case source.EqualTo(value=value):
                return self.narrow(source.In(condition.attribute, (value,)), negated)
            case source.In(value=values):
                self.named = (
                    set(values) - {None}
                    if self.named is None
                    else self.named & {*values}
                )
            case source.StringStartsWith(value=prefix):
                self._prefixes.append(prefix)
            case _:
                return isinstance(condition, source.IsNotNull)
        return True

    def among(self, values: Iterable[str]) -> list[str]:
        allowed = set(values) - self._barred
        return sorted(
            value for value in allowed if all(map(value.startswith, self._prefixes))
        )


class _StoreReader(source.DataSourceReader):
    def __init__(self, client_factory: ListingClientFactory, retries: RetryPolicy):
        self._connect = client_factory
        self._retries = retries
        self._wanted = {(column,): _ColumnFilter() for column in VECTOR_KEY}

    def pushFilters(self, filters: list[source.Filter]) -> Iterator[source.Filter]:
        for predicate in filters:
            negated = isinstance(predicate, source.Not)
            condition = predicate.child if negated else predicate
            column_filter = self._wanted.get(getattr(condition, "attribute", None))
            if not (column_filter and column_filter.narrow(condition, negated)):
                yield predicate

    def partitions(self) -> list[_ScanPartition]:
        namespace_filter, id_filter = self._wanted.values()
        with RetryingClient(self._connect, self._retries) as store:

            def plan_partitions(namespace: str) -> Iterator[_ScanPartition]:
                if id_filter.named is None:
                    bounds = store.call(lambda client: list(client.borders(namespace)))
                    return (
                        _ScanPartition(namespace, None, *pair)
                        for pair in pairwise([None, *bounds, None])
                    )
                id_batches = batched(
                    id_filter.among(id_filter.named), _FILTER_IDS_PER_TASK
                )
                return (_ScanPartition(namespace, ids) for ids in id_batches)

            namespaces = namespace_filter.named
            if namespaces is None:
                namespaces = store.call(lambda client: list(client.namespaces()))
            planned = [
                p
                for ns in namespace_filter.among(namespaces)
                for p in plan_partitions(ns)
            ]
        return planned or [_ScanPartition("", ids=())]

    def read(self, partition: _ScanPartition) -> Iterator[pa.RecordBatch]:
        arrow_schema = to_arrow_schema(_SCAN_SCHEMA)
        namespace = partition.namespace
        with RetryingClient(self._connect, self._retries) as store:
            ids = (
                self._listed(store, partition)
                if partition.ids is None
                else partition.ids
            )
            for id_batch in batched(ids, REQUEST_BATCH_SIZE):
                vectors = store.call(
                    lambda client: list(client.lookup(namespace, list(id_batch)))
                )
                rows = [
                    vector_to_row(vector) | {"namespace": namespace}
                    for vector in vectors
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    def _listed(
        self, store: RetryingClient[ListingClient], partition: _ScanPartition
    ) -> Iterator[str]:
        namespace, after, up_to = partition.namespace, partition.after, partition.up_to
        while page := store.call(
            lambda client: client.list_ids(namespace, after, up_to)
        ):
            yield from self._wanted["id",].among(page)
            after = page[-1]
