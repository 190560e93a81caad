"""Audit jobs that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastesync.audits.backlog import (
    backlog_by_day,
    lag_quantiles,
    missing_vectors,
    pair_outcomes,
)
from tastesync.audits.inputs import (
    EXPECTED_KEYS,
    key_collisions,
    profile_key_quality,
    vector_coverage,
)
from tastesync.audits.sinks import copy_states, disagreements
from tastesync.operators.counts import union_all
from tastesync.plans.interactions import read_interaction_log
from tastesync.plans.queries import read_facts, read_pending_pairs
from tastesync.sources.inputs import Inputs


def interaction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the next sync will publish each logged user-item pair, or why it is skipped."""
    inputs = Inputs(spark, data_dir)
    return pair_outcomes(read_facts(inputs), inputs["ledger"])


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing keys, duplicate rows and keys with conflicting values per input table."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        profile_key_quality(inputs[name], key_cols, value_col).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, (key_cols, value_col) in EXPECTED_KEYS.items()
    )


def category_vector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the catalog's vector coverage and the number of unmatched vectors per category."""
    inputs = Inputs(spark, data_dir)
    return vector_coverage(inputs["item_catalog"], inputs["item_vectors"])


def joined_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user-item pairs that collide when their ids are concatenated without a separator."""
    inputs = Inputs(spark, data_dir)
    return key_collisions(read_interaction_log(inputs), inputs["ledger"])


def missing_vector_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing item vectors that block pending pairs, with affected user counts."""
    inputs = Inputs(spark, data_dir)
    return missing_vectors(
        read_pending_pairs(inputs, "ledger", "serving"), inputs["item_vectors"]
    )


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrived, published and pending pairs per day."""
    inputs = Inputs(spark, data_dir)
    return backlog_by_day(read_interaction_log(inputs), inputs["ledger"])


def sync_lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the lag between an interaction's arrival and its publication."""
    inputs = Inputs(spark, data_dir)
    return lag_quantiles(read_interaction_log(inputs), inputs["ledger"])


def sink_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vectors that are inconsistent across the three sinks after interrupted or retried runs."""
    inputs = Inputs(spark, data_dir)
    return disagreements(inputs["user_vectors"], inputs["ledger"], inputs["serving"])


def user_vector_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each user's copy of an item vector is current and its item id matches the logs."""
    inputs = Inputs(spark, data_dir)
    return copy_states(
        inputs["user_vectors"], inputs["item_vectors"], read_interaction_log(inputs)
    )
