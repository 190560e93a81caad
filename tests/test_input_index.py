import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tastesync.sources.input_index import InputIndex
from tastesync.sources.inputs import Inputs, Source
from tastesync.sources.shards import ShardedTable
from tests.support.compare import assert_rows, file_scans
from tests.support.doubles import SinkDown

COLUMNS = ("id", "category_type")


@pytest.fixture
def catalog(tmp_path):
    return tmp_path / "the catalog"


@pytest.fixture
def land(catalog):
    """Return a function that writes a Parquet file of items to a category's partition directory."""

    def write_items(category, name, *item_ids):
        partition_dir = catalog / f"category_type={category}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.table({"id": pa.array(item_ids, pa.string())}),
            partition_dir / f"{name}.parquet",
        )

    return write_items


@pytest.fixture
def copy_of(spark, tmp_path):
    def refresh_index(location, *source_args):
        inputs = Inputs(
            spark, None, {"item_catalog": Source(str(location), *source_args)}
        )
        return InputIndex(
            inputs, "item_catalog", f"{tmp_path}/index", COLUMNS, 2, "id"
        ).current()

    return refresh_index


def test_refresh_ingests_only_new_files(catalog, land, copy_of, tmp_path, monkeypatch):
    land("top", "first", "a", "a", None)
    assert_rows(copy_of(catalog).read(), [("a", "top", 1)] * 2 + [(None, "top", 1)])
    files_before = sorted(tmp_path.rglob("*"))
    assert (
        copy_of(catalog).last_delivery() == 1
        and sorted(tmp_path.rglob("*")) == files_before
    )

    def add_and_count_files(table, rows, delivery, original_add=ShardedTable.add):
        file_counts.extend(scan.n_files for scan in file_scans(rows))
        return original_add(table, rows, delivery)

    file_counts = []
    monkeypatch.setattr(ShardedTable, "add", add_and_count_files)
    land("long coat", "second", "b")
    index = copy_of(catalog)
    assert file_counts == [1] and index.read().count() == 4
    assert_rows(index.since(1), [("b", "long coat", 2)])


def test_changed_or_missing_file_triggers_full_rebuild(catalog, land, copy_of):
    land("top", "first", "a")
    land("top", "second", "b")
    copy_of(catalog)
    land("top", "first", "c", "d")
    assert_rows(copy_of(catalog).since(1).select("id"), [("b",), ("c",), ("d",)])
    filtered_index = copy_of(catalog, "parquet", {"pathGlobFilter": "second.*"})
    assert_rows(filtered_index.read(), [("b", "top", 3)])


@pytest.mark.parametrize(("name", "items"), [("second", "abcd"), ("first", "bcd")])
def test_refresh_recovers_from_failed_write(catalog, land, copy_of, name, items):
    def failing_add(*_):
        raise SinkDown

    land("top", "first", "a")
    copy_of(catalog)
    land("top", name, "b", "c")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SinkDown):
        patch.setattr(ShardedTable, "add", failing_add)
        copy_of(catalog)
    land("top", "third", "d")
    index = copy_of(catalog)
    assert_rows(index.read().select("id"), zip(items))
    assert_rows(index.since(1).select("id"), zip("bcd"))


def test_indexes_csv_files_but_not_table_sources(spark, catalog, copy_of):
    catalog.mkdir()
    for batch_id, item in enumerate("ab"):
        (catalog / f"{item}.csv").write_text(f"id,category_type\n{item},top\n")
        assert_rows(copy_of(catalog, "csv").since(batch_id).select("id"), [(item,)])
    spark.sql("SELECT 'a' AS id, 'top' AS category_type").createOrReplaceTempView(
        "catalog_view"
    )
    assert copy_of("catalog_view", "table") is None
