"""Spark session setup for the CLI and the tests."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Joins on potentially skewed keys are written so that AQE can split the skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Long-running streams would otherwise accumulate checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One sync compiles more classes than the default cache holds, and streams repeat their plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName("tastesync").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def dense_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Write Parquet with Zstandard within this block, unless the session sets a codec explicitly.

    Spark's default codec only compresses repeated sequences, so it does not shrink random IDs.
    """
    codec_key = "spark.sql.parquet.compression.codec"
    return overridden(spark, {codec_key: spark.conf.get(codec_key, "zstd")})
