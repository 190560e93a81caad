from tastesync.audits import queries, sql
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    parametrize_by_job,
    to_sorted_rows,
    run_sql,
)
from tests.support.tables import embedding, interaction, vector, write_tables


@parametrize_by_job(
    (queries.interaction_outcomes, sql.PAIR_OUTCOMES),
    (queries.input_quality_report, sql.INPUT_QUALITY),
    (queries.category_vector_coverage, sql.VECTOR_COVERAGE),
    (queries.joined_key_collisions, sql.KEY_COLLISIONS),
    (queries.missing_vector_backlog, sql.MISSING_VECTORS),
    (queries.daily_backlog, sql.BACKLOG_BY_DAY),
    (queries.sink_reconciliation, sql.SINK_MISMATCHES),
    (queries.user_vector_audit, sql.COPY_STATES),
)
def test_matches_sql(spark, any_dir, job, sql):
    assert_matches_sql(job(spark, any_dir), sql, any_dir)


def test_interaction_outcome_is_first_failed_rule(spark, edge_dir):
    outcomes_df = queries.interaction_outcomes(spark, edge_dir).select(
        "item_id", "outcome"
    )
    assert dict(outcomes_df.collect()) == dict.fromkeys(
        ("a", "b", "23", "3"), "publish"
    ) | {
        "x": "not_in_catalog",
        "c": "in_ledger",
        "d": "in_serving",
        "e": "no_vector",
        "f": "no_listing",
        "g": "listing_repeat",
    }


def test_reports_expected_sink_mismatches_backlog_and_key_collisions(spark, edge_dir):
    assert_rows(
        queries.sink_reconciliation(spark, edge_dir).drop("user_id"),
        [("pc", "item", 1, 1, 0), ("pd", "item", 0, 0, 1), ("v3", "query", 0, 1, 0)],
    )
    assert_rows(
        queries.missing_vector_backlog(spark, edge_dir), [("top", "pe", 1, 1, "shoe")]
    )
    assert_rows(
        queries.joined_key_collisions(spark, edge_dir),
        [("1", "23", "123", 2, False, False), ("12", "3", "123", 2, False, False)],
    )


def test_user_vector_audit_assigns_first_matching_state(spark, tmp_path):
    copies = {
        "current": (1, "other"),
        "stale": (2, "L"),
        "mismatched": (2, ""),
        "orphan": (1, "L"),
    }
    data_dir = write_tables(
        tmp_path,
        saved=[interaction("u", "i", "stale"), interaction("u", "another", "current")],
        item_vectors=[
            vector("top", p, embedding(1), listing_id="L") for p in list(copies)[:3]
        ],
        user_vectors=[
            vector("u", point, embedding(value), listing_id=listing, item_id="i")
            for point, (value, listing) in copies.items()
        ],
    )
    expected = [("u", state, "i", state, state == "stale") for state in copies]
    assert_rows(queries.user_vector_audit(spark, data_dir), expected)


def test_empty_tables_are_reported_with_zeros(spark, empty_dir):
    report_df = queries.input_quality_report(spark, empty_dir)
    assert_rows(report_df.drop("table_name"), [(0, 0, 0, 0, 0)] * 6)


def test_approx_lag_quantiles_are_within_rank_error_bound(spark, any_dir):
    lags_by_day = dict(to_sorted_rows(run_sql(sql.SORTED_LAGS_BY_DAY, any_dir)))
    rows = queries.sync_lag_quantiles_approx(spark, any_dir).collect()
    assert sorted(row.publish_day for row in rows) == sorted(lags_by_day)
    for row in rows:
        lags = lags_by_day[row.publish_day]
        assert row.n_pairs == len(lags)
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [
                rank for rank, lag in enumerate(lags, 1) if abs(lag - estimate) < 1e-7
            ]
            assert (
                min(abs(rank - quantile * len(lags)) for rank in ranks)
                <= len(lags) / 200 + 1
            )
