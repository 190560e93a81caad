"""Clustering and classification of item vectors."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, Normalizer, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastesync.functions.vectors import (
    infer_dimension,
    distance,
    divide_vector,
    is_nonzero,
    vector_sum,
)
from tastesync.learning.fitting import fit_and_reload
from tastesync.operators.joins import lookup
from tastesync.scratch import checkpoint
from tastesync.sources.schemas import VECTOR_KEY


def assign_styles(item_vectors: DataFrame, n_styles: int, seed: int = 0) -> DataFrame:
    """Return each non-zero vector's key, k-means ``cluster_id`` and L2-normalized ``direction``."""
    points = item_vectors.filter(is_nonzero("embedding")).select(
        *VECTOR_KEY, array_to_vector("embedding").alias("raw")
    )
    points = Normalizer(inputCol="raw", outputCol="features").transform(points)
    if points.isEmpty():
        assignments = points.withColumn("cluster_id", F.lit(0))
    else:
        model = KMeans(
            k=n_styles, seed=seed, maxIter=20, predictionCol="cluster_id"
        ).fit(points)
        assignments = model.transform(points)
    direction = vector_to_array("features").alias("direction")
    return checkpoint(assignments.select(*VECTOR_KEY, "cluster_id", direction))


def style_means(assignments: DataFrame) -> DataFrame:
    """Return the size and centroid (``mean``) of each cluster from ``assign_styles``."""
    totals = assignments.groupBy("cluster_id").agg(
        F.count("*").alias("n_vectors"),
        vector_sum("direction", infer_dimension(assignments, "direction")).alias(
            "total"
        ),
    )
    return totals.select(
        "cluster_id", "n_vectors", divide_vector("total", "n_vectors").alias("mean")
    )


def distances_to_means(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    return lookup(assignments, centroids, ["cluster_id"]).select(
        *VECTOR_KEY, "cluster_id", distance("direction", "mean").alias("distance")
    )


def predict_namespaces(training: DataFrame, vectors: DataFrame) -> DataFrame:
    """Fit multinomial logistic regression on embeddings and predict namespaces for ``vectors``.

    ``confidence`` is the probability of ``predicted``. Both are null if ``training`` is empty.
    """
    features = array_to_vector("embedding").alias("features")
    indexer = StringIndexer(inputCol="namespace", outputCol="label").fit(training)
    if len(indexer.labels) < 2:
        label, confidence = (indexer.labels[0], 1.0) if indexer.labels else (None, None)
        return vectors.select(
            *VECTOR_KEY,
            F.lit(label).cast("string").alias("predicted"),
            F.lit(confidence).cast("double").alias("confidence"),
        )

    # Some labels are wrong, so regularize to avoid overfitting to them.
    regression = LogisticRegression(
        family="multinomial", regParam=0.01, maxIter=25, tol=1e-4
    )
    model = fit_and_reload(
        regression, indexer.transform(training).select("label", features)
    )
    predictions = model.transform(vectors.select(*VECTOR_KEY, features))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labels
    )
    confidence = F.array_max(vector_to_array("probability")).alias("confidence")
    return label_decoder.transform(predictions).select(
        *VECTOR_KEY, "predicted", confidence
    )
