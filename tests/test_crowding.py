import pytest

from tastesync.operators import crowding
from tests.support.compare import assert_rows


@pytest.fixture
def rows(spark):
    return spark.sql(
        "VALUES ('a', 1), ('a', 2), ('b', 3), ('c', 4), (NULL, 5), (NULL, 6) t(k, n)"
    )


def test_skew_detection_counts_keys_across_tables_including_nulls(spark, rows):
    unskewed_df, skewed_df = crowding.CrowdedKeys(
        ["k"], 1, rows, spark.sql("SELECT 'c' k")
    ).split(rows)
    assert_rows(unskewed_df, [("b", 3)])
    assert_rows(skewed_df, [("a", 1), ("a", 2), ("c", 4), (None, 5), (None, 6)])


def test_treats_all_rows_as_skewed_when_keys_exceed_broadcast_limit(rows, monkeypatch):
    monkeypatch.setattr(crowding, "MOST_KEYS", 1)
    assert [df.count() for df in crowding.CrowdedKeys(["k"], 1, rows).split(rows)] == [
        0,
        6,
    ]
