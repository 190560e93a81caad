"""Fit Spark ML models so that they can be serialized to executors."""

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from tastesync.scratch import new_scratch_path


def fit_and_reload(estimator: Estimator, train_df: DataFrame) -> Model:
    """Fit a model, then save and reload it through shared storage to drop its training summary.

    The summary references the SparkSession, which is not serializable once it has observed a metric
    (as every sync does). A model that kept its summary would fail in ``transform``.
    """
    model = estimator.fit(train_df)
    path = new_scratch_path(train_df.sparkSession, "model")
    model.save(path)
    return type(model).load(path)
