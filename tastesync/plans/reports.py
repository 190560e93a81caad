"""What a run achieved: per user, in total, and as a progress log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastesync.operators.ordered import running_totals


def build_user_report(
    choices: DataFrame, published: DataFrame | None = None
) -> DataFrame:
    """Per user, from ``listing_choices``: the pairs pending, fetched and inserted.

    Inserted are the rows of the ``published`` batch or, before a run, all that are to be published.
    """
    if published is not None:
        inserted = published.select("user_id", F.lit(True).alias("publish"))
        choices = choices.drop("publish").unionByName(
            inserted, allowMissingColumns=True
        )
    return choices.groupBy("user_id").agg(
        F.sum("n_pending").alias("n_pending"),
        F.sum("n_fetched").alias("n_fetched"),
        F.count_if("publish").alias("n_inserted"),
    )


def build_run_summary(users: DataFrame) -> DataFrame:
    """One row of totals over a ``user_report``.

    A user was attempted if a vector was fetched for them, and succeeded if one was inserted.
    """
    totals = users.agg(*(total.alias(name) for name, total in run_totals().items()))
    return totals.withColumn(
        "success_rate", _safe_ratio("users_succeeded", "users_attempted")
    )


def run_totals() -> dict[str, Column]:
    """The counts of ``run_summary``, as aggregates over a ``user_report``."""
    return {
        "users_attempted": F.count_if(_is_attempted()),
        "users_succeeded": F.count_if(_is_successful()),
        "rows_inserted": F.coalesce(F.sum("n_inserted"), F.lit(0)),
    }


def run_progress(users: DataFrame) -> DataFrame:
    """The totals of ``run_summary`` as they stand after each user, in order of user id."""
    running = running_totals(
        users,
        [],
        ["user_id"],
        total_users=_is_attempted().cast("long"),
        total_succeeded=_is_successful().cast("long"),
        total_inserted=F.col("n_inserted"),
    )
    return running.select(
        "user_id",
        "n_inserted",
        "total_users",
        "total_inserted",
        _safe_ratio("total_succeeded", "total_users").alias("success_rate"),
    )


def _is_attempted() -> Column:
    return F.col("n_fetched") > 0


def _is_successful() -> Column:
    return F.col("n_inserted") > 0


def _safe_ratio(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))
