from contextlib import nullcontext

import pytest

from tastesync.loads import queries, sql
from tastesync.sources.store_scan import scan_store
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.doubles import CallLog
from tests.support.tables import embedding, read_rows, vector


class ListedVectors:
    """In-memory vector store that records every call and lists IDs in pages of three."""

    def __init__(self, vectors, log):
        self._held = {(v["namespace"], v["id"]): v for v in vectors}
        self._log = log

    def connect(self):
        return nullcontext(self)

    def namespaces(self):
        self._log.note("namespaces", None)
        return {namespace for namespace, _ in self._held}

    def borders(self, namespace):
        self._log.note("borders", namespace)
        return self._ids(namespace)[7::8]

    def list_ids(self, namespace, after, up_to):
        self._log.note("list", namespace)
        remaining_ids = (
            id for id in self._ids(namespace) if after is None or id > after
        )
        return [id for id in remaining_ids if up_to is None or id <= up_to][:3]

    def lookup(self, namespace, ids):
        self._log.note("lookup", namespace, ids)
        return [
            self._held[namespace, id] for id in ids if (namespace, id) in self._held
        ]

    def _ids(self, namespace):
        return sorted(id for ns, id in self._held if ns == namespace)


@pytest.fixture
def scan(spark, tmp_path):
    def run(predicate):
        log = CallLog(tmp_path)
        vectors = [
            vector(c, f"p{n}", embedding(n))
            for c in ("top", "bag", "")
            for n in range(20)
        ]
        result_df = scan_store(spark, ListedVectors(vectors, log).connect, predicate)
        return result_df.select("namespace", "id"), log.read()

    return run


def test_filter_on_both_key_columns_is_pushed_down_as_single_lookup(scan):
    result_df, calls = scan(
        "namespace = 'top' AND id IN ('p3', 'p11', 'unknown', NULL)"
    )
    assert_rows(result_df, [("top", "p3"), ("top", "p11")])
    assert calls == [("lookup", "top", ["p11", "p3", "unknown"])]


def test_partial_pushdown_prunes_listing_and_spark_applies_residual_filters(scan):
    result_df, calls = scan(
        "namespace <> '' AND id LIKE 'p1%' AND id > 'p15' AND embedding[0] < 18"
    )
    assert_rows(result_df, [(c, f"p{n}") for c in ("top", "bag") for n in (16, 17)])
    assert {namespace for _, namespace, *_ in calls} == {None, "top", "bag"}
    requested_ids = [
        id for method, _, *args in calls if method == "lookup" for id in args[0]
    ]
    assert sorted(requested_ids) == sorted(
        ["p1", *(f"p{n}" for n in range(10, 20))] * 2
    )


def test_filter_matching_no_namespace_fetches_no_vectors(scan):
    result_df, calls = scan("namespace LIKE 'shoe%'")
    assert result_df.isEmpty() and calls == [("namespaces", None)]


def test_backup_contains_all_vectors_in_catalog_categories(
    spark, awkward_dir, tmp_path
):
    store = ListedVectors(read_rows(awkward_dir, "item_vectors"), CallLog(tmp_path))
    backup_df = queries.hosted_index_backup(spark, awkward_dir, store.connect)
    assert_matches_sql(backup_df, sql.VECTORS_OF_CATALOG_CATEGORIES, awkward_dir)
