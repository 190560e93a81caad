"""What waits to be published, why, and for how long."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastesync.functions.time import seconds_between
from tastesync.operators.joins import lookup
from tastesync.operators.ordered import running_totals
from tastesync.plans.batches import listing_choices
from tastesync.plans.datasets import VECTOR_JOIN_KEY
from tastesync.plans.interactions import with_ids, filter_has_point
from tastesync.scratch import materialize
from tastesync.sources.schemas import USER_ITEM_KEY, USER_LISTING_KEY

LAG_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def pair_outcomes(facts: DataFrame, ledger: DataFrame) -> DataFrame:
    """For each pair of ``pair_facts``, the first rule that stops it, or else ``publish``."""
    facts = materialize(facts)
    choices = listing_choices(facts, ledger).select(
        *USER_LISTING_KEY, "publish", F.col("item_id").alias("winner")
    )
    outcome = (
        F.when(F.col("point_id").isNull(), "no_point")
        .when(~F.col("in_catalog"), "not_in_catalog")
        .when(F.col("in_ledger"), "in_ledger")
        .when(F.col("in_serving"), "in_serving")
        .when(~F.col("has_vector"), "no_vector")
        .when(F.col("listing_id").isNull(), "no_listing")
        .when(~F.col("publish"), "listing_in_ledger")
        .when(F.col("winner") != F.col("item_id"), "listing_repeat")
        .otherwise("publish")
    )
    return lookup(facts, choices, USER_LISTING_KEY, "left").select(
        *USER_ITEM_KEY, outcome.alias("outcome")
    )


def missing_vectors(pending: DataFrame, item_vectors: DataFrame) -> DataFrame:
    """The vector addresses that pending pairs wait for, and where else each id is ``found_in``."""
    counts = ("n_pairs", "n_users")
    wanted = pending.groupBy(*VECTOR_JOIN_KEY).agg(
        F.count("*").alias("n_pairs"), F.count_distinct("user_id").alias("n_users")
    )
    homes = item_vectors.select(F.col("id").alias("point_id"), "namespace")
    return (
        wanted.join(homes, "point_id", "left")
        .groupBy(*VECTOR_JOIN_KEY, *counts)
        .agg(
            F.min("namespace").alias("found_in"),
            F.count_if(F.col("namespace") == F.col("category_type")).alias("hits"),
        )
        .filter(F.col("hits") == 0)
        .drop("hits")
    )


def backlog_by_day(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per day: the pairs that arrived, those that were published, and those waiting at its end."""
    published_at = F.when(
        F.col("recorded_at").isNotNull(), F.greatest("recorded_at", "arrived_at")
    )
    days = (
        _pair_times(filter_has_point(log), ledger)
        .select("arrived_at", published_at.alias("published_at"))
        .unpivot([], ["arrived_at", "published_at"], "event", "time")
        .dropna()
        .groupBy(F.col("time").cast("date").alias("event_day"))
        .agg(
            F.count_if(F.col("event") == "arrived_at").alias("n_arrived"),
            F.count_if(F.col("event") == "published_at").alias("n_published"),
        )
    )
    change = F.col("n_arrived") - F.col("n_published")
    return running_totals(days, [], ["event_day"], n_waiting=change)


def lag_quantiles(
    log: DataFrame, ledger: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Per day of publication: estimated quantiles of the seconds that its pairs had waited."""
    lags = _pair_times(log, ledger).select(
        F.col("recorded_at").cast("date").alias("publish_day"),
        seconds_between("arrived_at", "recorded_at").cast("double").alias("lag"),
    )
    estimates = F.percentile_approx(
        "lag", list(LAG_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        lags.filter(F.col("lag") >= 0)
        .groupBy("publish_day")
        .agg(
            F.count("*").alias("n_pairs"),
            *(estimates[place].alias(name) for place, name in enumerate(LAG_QUANTILES)),
        )
    )


def _pair_times(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each logged pair's first arrival and, if there is one, its first time in the ledger."""
    arrivals = (
        with_ids(log)
        .groupBy(*USER_ITEM_KEY)
        .agg(F.min("received_at").alias("arrived_at"))
    )
    records = ledger.groupBy(*USER_ITEM_KEY).agg(
        F.min("created_at").alias("recorded_at")
    )
    return arrivals.join(records, list(USER_ITEM_KEY), "left")
