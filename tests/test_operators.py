import re
from collections import defaultdict
from itertools import batched, groupby

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastesync.operators.bloom import build_bloom_filter, flag_maybe_present
from tastesync.operators.components import connected_components
from tastesync.operators.joins import lookup, anti_join
from tastesync.operators.ordered import chunks, previous_values, running_totals
from tastesync.operators.ranking import first_per_key, page
from tests.support.compare import assert_rows, get_executed_plan


def make_skewed_df(spark, n_rows):
    """Return a DataFrame in which a third of the rows share one hot key."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(n_rows, numPartitions=6).withColumn("key", key)


@hypothesis_settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, "a", "b", "b", "b"]), st.none() | st.integers(-9, 9)
        ),
        min_size=12,
    )
)
def test_running_totals_and_previous_values_span_range_partitions(spark, entries):
    rows = [(group, position, value) for position, (group, value) in enumerate(entries)]
    df = spark.createDataFrame(rows, "group string, place int, value int")
    seen, totals, previous = defaultdict(list), [], []
    for group, position, value in rows:
        previous.append(
            (group, position, value, seen[group][-1] if seen[group] else None)
        )
        seen[group] += [] if value is None else [value]
        totals.append(
            (group, position, value, sum(seen[group]) if seen[group] else None)
        )

    assert_rows(running_totals(df, ["group"], ["place"], total=F.col("value")), totals)
    assert_rows(
        previous_values(df, ["group"], ["place"], before=F.col("value")), previous
    )


def test_previous_value_is_forward_filled_across_all_null_partitions(spark):
    only_first = F.when(F.col("id") == 0, "first")
    result = previous_values(spark.range(300), [], ["id"], before=only_first)
    assert_rows(result, [(0, None), *((n, "first") for n in range(1, 300))])


def test_chunks_of_a_hot_key_are_consecutive(spark):
    df = make_skewed_df(spark, 300)
    expected = [
        (key, chunk_no, [row.id for row in chunk])
        for key, group_rows in groupby(
            df.orderBy("key", "id").collect(), lambda row: row.key
        )
        for chunk_no, chunk in enumerate(batched(group_rows, 7))
    ]
    assert_rows(chunks(df, ["key"], ["id"], "id", 7), expected)


def test_lookup_allows_aqe_skew_join_between_two_aggregations(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    counts = spark.range(60_000).groupBy((F.col("id") % 50_000).alias("key")).count()
    joined = (
        lookup(make_skewed_df(spark, 60_000), counts, ["key"])
        .groupBy("key")
        .sum("id", "count")
    )
    assert "skew=true" in get_executed_plan(joined)


def test_first_per_key_applies_partial_limit_before_shuffle(spark):
    plan = get_executed_plan(first_per_key(make_skewed_df(spark, 30), ["key"], ["id"]))
    assert plan.index("Exchange") < plan.index("1, Partial")


@pytest.mark.parametrize("hot", [False, True])
def test_anti_join_never_matches_null_keys(spark, hot):
    left = spark.createDataFrame(
        [("u", "a"), ("u", None), ("u", "b")], "user string, item string"
    )
    right = left.filter(~F.col("item").eqNullSafe("b"))
    assert_rows(
        anti_join(left, right, ["item", "user"], hot), [("u", None), ("u", "b")]
    )


def test_pages_are_disjoint_and_complete(spark):
    df = spark.range(10).repartition(3)
    pages = [
        [row.id for row in page(df, ["id"], 4, page_no).collect()]
        for page_no in range(4)
    ]
    assert pages == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9], []]
    assert page(df, ["id"], None, 5).count() == page(df, ["id"], 0, 5).count() == 10
    out_of_range_page = page(df, ["id"], 1000, 2**31)
    assert out_of_range_page.isEmpty()

    # The number of rows collected in one task must stay bounded for any offset or page size.
    large_df = spark.range(50_000)
    assert "TakeOrdered" not in get_executed_plan(page(large_df, ["id"], 5000, 1))
    for page_no in (1, 12_000):
        limits = re.findall(
            r"limit=(\d+)", get_executed_plan(page(large_df, ["id"], 4, page_no))
        )
        assert max(map(int, limits)) <= 2048
    with pytest.raises(ValueError, match="negative"):
        page(df, ["id"], 4, -1)


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = [(n, n + 1) for n in range(200)]
    star = [(1000, n) for n in range(1001, 1200)]
    edges = spark.createDataFrame([*chain, *star, *star, (5000, 5000)], "a int, b int")
    groups = defaultdict(list)
    for node, component in sorted(connected_components(edges).collect()):
        groups[component].append(node)
    assert sorted(groups.values()) == [
        list(range(201)),
        list(range(1000, 1200)),
        [5000],
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = build_bloom_filter(spark.range(20_000))
    flagged = flag_maybe_present(spark.range(120_000), ["id"], bloom, "maybe").filter(
        "maybe"
    )
    assert flagged.filter("id < 20000").count() == 20_000
    assert flagged.filter("id >= 20000").count() < 300
