"""Propensity model that predicts whether a user will save a clicked item."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastesync.functions.keys import null_if_empty
from tastesync.functions.time import timestamp_ntz_lit
from tastesync.learning.fitting import fit_and_reload
from tastesync.operators.joins import flag_members, lookup
from tastesync.plans.interactions import with_ids
from tastesync.scratch import checkpoint, materialize
from tastesync.sources.schemas import USER_ITEM_KEY

# Columns to target-encode by historical save rate, each with its smoothing weight (pseudo-count).
# Smoothing keeps groups with little history close to the overall rate.
RATE_GROUPS = {"user_id": 8, "item_id": 16, "category_type": 32}


def save_probabilities(
    click_out: DataFrame, saved: DataFrame, catalog: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on events before ``cutoff`` and ``score`` the pairs first clicked at or after it.

    The model is a logistic regression on the user, item and category save rates, the price, and
    the user's click count for the item. Saves at or after ``cutoff`` are never used.
    """
    pairs = materialize(_clicked_pairs(click_out, saved, catalog, cutoff))
    n_examples, n_saved, mean_log_price = (
        pairs.filter("is_example")
        .agg(F.count("*"), F.count_if("saved"), F.avg("log_price"))
        .first()
    )
    base_rate = (n_saved + 1) / (n_examples + 2)
    if n_saved in (0, n_examples):
        return pairs.filter(~F.col("is_example")).select(
            *USER_ITEM_KEY, F.lit(base_rate).alias("score")
        )

    features_df = checkpoint(
        _with_features(pairs, base_rate, mean_log_price or 0.0)
    ).withColumns(
        {
            "features": array_to_vector("features"),
            "label": F.col("saved").cast("double"),
        }
    )
    estimator = LogisticRegression(regParam=0.001, maxIter=20, tol=1e-4)
    model = fit_and_reload(estimator, features_df.filter("is_example"))
    predictions = model.transform(features_df.filter(~F.col("is_example")))
    # A pair may have been saved before its first click, in which case the outcome is already known.
    score = F.when(F.col("saved"), 1.0).otherwise(vector_to_array("probability")[1])
    return predictions.select(*USER_ITEM_KEY, score.alias("score"))


def _clicked_pairs(
    click_out: DataFrame, saved: DataFrame, catalog: DataFrame, cutoff: datetime
) -> DataFrame:
    before_cutoff = F.col("created_at") < timestamp_ntz_lit(cutoff)
    clicks = (
        with_ids(click_out).select(*USER_ITEM_KEY, "created_at").dropna().distinct()
    )
    pairs = clicks.groupBy(*USER_ITEM_KEY).agg(
        F.bool_or(before_cutoff).alias("is_example"),
        F.when(F.bool_or(before_cutoff), F.count_if(before_cutoff))
        .otherwise(F.count("*"))
        .alias("n_clicks"),
    )
    valid_price = F.when(
        (F.col("price") >= 0) & (F.col("price") < float("inf")), F.col("price")
    )
    items = catalog.groupBy(F.col("id").alias("item_id")).agg(
        F.min(null_if_empty("category_type")).alias("category_type"),
        F.log1p(F.min(valid_price)).alias("log_price"),
    )
    labeled = flag_members(pairs, saved.filter(before_cutoff), USER_ITEM_KEY, "saved")
    return lookup(labeled, items, ["item_id"], "left")


def _with_features(
    pairs: DataFrame, base_rate: float, mean_log_price: float
) -> DataFrame:
    train_df = pairs.filter("is_example")
    features = [F.log("n_clicks"), F.coalesce("log_price", F.lit(mean_log_price))]
    for group_key, smoothing in RATE_GROUPS.items():
        history = F.struct(
            F.count("*").alias("pairs"), F.count_if("saved").alias("saves")
        )
        history_column = f"{group_key}_history"
        pairs = lookup(
            pairs,
            train_df.groupBy(group_key).agg(history.alias(history_column)),
            [group_key],
            "left",
        )
        # Leave-one-out encoding: exclude each training row from its own rate to avoid label leakage.
        is_train = F.col("is_example")
        n_pairs = F.zeroifnull(f"{history_column}.pairs") - is_train.cast("int")
        n_saves = F.zeroifnull(f"{history_column}.saves") - (
            is_train & F.col("saved")
        ).cast("int")
        rate = (n_saves + smoothing * base_rate) / (n_pairs + smoothing)
        features.append(F.log(rate / (1 - rate)))
    return pairs.select(
        *USER_ITEM_KEY, "is_example", "saved", F.array(*features).alias("features")
    )
