from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tastesync.sources.jdbc import JdbcTable
from tastesync.sources.schemas import USER_ITEM_KEY, SERVING
from tastesync.sources.tables import BatchRejectedError, FolderTable
from tests.support.compare import assert_rows


@pytest.fixture
def rows(spark):
    """Return a factory that builds a serving DataFrame from three-character strings (user, item, point)."""
    return lambda *records: spark.createDataFrame(
        [tuple(record) for record in records], SERVING
    )


@pytest.fixture
def folder_table(spark, tmp_path):
    return lambda **kwargs: FolderTable(
        spark, str(tmp_path / "table"), SERVING, USER_ITEM_KEY, **kwargs
    )


@pytest.fixture(params=["folder", "database"])
def table(request, spark, folder_table):
    if request.param == "folder":
        return folder_table()
    jdbc_url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    return JdbcTable(spark, jdbc_url, "serving", SERVING, USER_ITEM_KEY)


def assert_holds(table, *expected_records):
    assert_rows(table.read(), map(tuple, expected_records))


def test_writes_apply_in_order(table, rows):
    assert_holds(table)
    table.append(rows("ua1", "ua1", "ub1"))
    assert_holds(table, "ua1", "ua1", "ub1")
    table.upsert(rows("ua2", "va2"))
    table.append(rows("ua3", "va3"))
    table.upsert(rows("va4"))
    assert_holds(table, "ua2", "ua3", "ub1", "va4")
    table.replace(table.read().filter("user_id = 'v'"))
    table.upsert(rows("vb5"))
    assert_holds(table, "va4", "vb5")


def test_append_with_same_label_is_idempotent(table, rows):
    table.append(rows("ua1"), "first")
    table.replace(table.read())
    table.append(rows("ua1"), "first")
    assert_holds(table, "ua1")


def test_failed_write_leaves_table_unchanged_and_can_be_retried(table, rows):
    table.append(rows("ua1"))
    failing_df = rows("ua2").withColumn(
        "point_id", F.raise_error("disk full").cast("string")
    )
    for write in (table.replace, lambda df: table.upsert(df, "change")):
        with pytest.raises(Exception, match="disk full"):
            write(failing_df)
        assert_holds(table, "ua1")
    table.upsert(rows("ua2"), "change")
    assert_holds(table, "ua2")


def test_copy_starts_with_initial_rows_and_reads_are_snapshots(folder_table, rows):
    table = folder_table(initial=rows("ua1", (None, "a", "1")))
    snapshot_df = table.read()
    table.upsert(rows("ua2"))
    assert_holds(table, "ua2", (None, "a", "1"))
    table.replace(rows("wc3"))
    assert_holds(table, "wc3")
    assert_rows(snapshot_df, [("u", "a", "1"), (None, "a", "1")])


def test_writes_are_compacted_into_one_folder(folder_table, rows):
    table = folder_table(max_folders=3)
    table.append(rows("xa0"))
    for record in ("ua1", "ub2", "ua3"):
        table.upsert(rows(record))
    assert_holds(table, "ua3", "ub2", "xa0")
    assert len(table.superseded_paths()) == 3


def test_reading_non_table_folder_raises(folder_table, rows, tmp_path):
    rows("ua1").write.parquet(str(tmp_path / "table"))
    with pytest.raises(ValueError, match="not a table folder"):
        folder_table().read()


def test_reading_copy_without_base_table_raises_until_replaced(folder_table, rows):
    table_copy = folder_table(initial=rows("ua1"))
    table_copy.append(rows("ub2"))
    with pytest.raises(ValueError, match="the table that it copies"):
        folder_table().read()
    table_copy.replace(table_copy.read())
    assert_holds(folder_table(), "ua1", "ub2")


def test_jdbc_reads_are_range_partitioned_and_data_errors_reject_batch(spark, rows):
    jdbc_url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    jdbc_options = {
        "createTableColumnTypes": ", ".join(
            f"{name} VARCHAR(3)" for name in SERVING.names
        )
    }
    table = JdbcTable(
        spark,
        jdbc_url,
        "serving",
        SERVING,
        USER_ITEM_KEY,
        jdbc_options,
        split_at=["'", "m"],
    )
    records = [(user, "a", "1") for user in (None, "", "'", "b", "m", "z")]
    table.append(rows(*records[1:]))
    # Spark cannot write a null string to Derby, so insert this row directly over JDBC.
    statement = spark._jvm.java.sql.DriverManager.getConnection(
        jdbc_url
    ).createStatement()
    statement.execute("INSERT INTO serving VALUES (NULL, 'a', '1')")
    with pytest.raises(BatchRejectedError):
        table.upsert(rows(("too long", "a", "1")))
    assert_holds(table, *records)
    assert_rows(
        table.read().groupBy(F.spark_partition_id()).count(), [(0, 2), (1, 2), (2, 2)]
    )
