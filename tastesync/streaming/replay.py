"""Replay stored tables through a streaming job for backfills and test runs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastesync.functions.time import timestamp_ntz_lit
from tastesync.operators.counts import union_all
from tastesync.sources.inputs import Inputs
from tastesync.streaming.job import StreamJob

_ROWS_PER_STATE_PARTITION = 1_000_000


def replay(job: StreamJob, num_deliveries: int) -> DataFrame:
    """Run a new job over its stored inputs in arrival order and return its result.

    The time range is split into ``num_deliveries`` equal intervals. Each interval is written as
    new files, and the job is then started from its checkpoint, as it would be by a scheduler.
    """
    if num_deliveries < 1:
        raise ValueError("a replay needs at least one delivery")
    tables = {name: job.inputs[name] for name in job.streamed}
    arrival_times = union_all(
        df.select(_arrival_time(name).alias("time")) for name, df in tables.items()
    )
    n_rows, min_time, max_time = arrival_times.agg(
        F.count("*"), F.min("time"), F.max("time")
    ).first()
    n_partitions = max(
        job.spark.sparkContext.defaultParallelism, n_rows // _ROWS_PER_STATE_PARTITION
    )

    landing = Inputs(job.spark, f"{job.folder}/landing")
    for delivery in range(num_deliveries):
        for name, df in tables.items():
            batch = df.filter(
                _time_bucket(_arrival_time(name), min_time, max_time, num_deliveries)
                == delivery
            )
            # The first write fails if an earlier replay already used this directory.
            batch.write.parquet(
                landing.source(name).location, "append" if delivery else "error"
            )
        streams = {name: landing.stream(name) for name in tables}
        job.start(streams, state_partitions=n_partitions).awaitTermination()
    return job.result()


def _arrival_time(table_name: str) -> Column:
    """Return the arrival time column of an input table. It is null for pre-existing rows."""
    return F.col(
        "metadata.created_at" if table_name == "item_vectors" else "received_at"
    )


def _time_bucket(
    time: Column, start: datetime | None, end: datetime | None, n_buckets: int
) -> Column:
    """Return the zero-based index of the equal-width bucket containing ``time``; 0 for nulls."""
    boundaries = (
        [start + (end - start) * i / n_buckets for i in range(1, n_buckets)]
        if start
        else []
    )
    return sum(
        (
            F.when(time > timestamp_ntz_lit(boundary), 1).otherwise(0)
            for boundary in boundaries
        ),
        F.lit(0),
    )
