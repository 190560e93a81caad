"""Download a table of URLs while enforcing per-host rate limits across the whole job.

Tasks cannot coordinate, so each rate limit is divided up front. A small host is assigned to a
single task, shared with other hosts. A host with more than one task's worth of URLs is split across
dedicated tasks, each of which gets an equal share of its rate and burst.

Keep ``spark.speculation`` disabled: two copies of a task would each use the full share.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastesync.functions import ColumnOrName
from tastesync.operators.spread import target_partition_count
from tastesync.scratch import keep, materialize, new_scratch_path
from tastesync.sources import schemas
from tastesync.sources.images import (
    HTTP_OK,
    Fetcher,
    Response,
    classify_fetch_outcome,
    http_get,
)
from tastesync.sources.pacing import (
    Clock,
    Fetch,
    RateLimitedSender,
    Politeness,
    Request,
    WallClock,
)
from tastesync.sources.photo_formats import parse_photo_header

# Per-task memory limits for buffered requests, and the per-request overhead on top of its payload.
_TASK_BYTES = 32 << 20
_WINDOW_BYTES = 4 * _TASK_BYTES
_REQUEST_BYTES = 512
_MAX_RESPONSE_BATCH_BYTES = 4 << 20

_ATTEMPTS_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "attempt_no": pa.int32(),
        "host": pa.string(),
        "status": pa.int32(),
        "sent_ms": pa.int64(),
        "is_last": pa.bool_(),
        "content": pa.binary(),
    }
)


@dataclass(frozen=True)
class PhotoCrawl:
    """Crawl results: the request log, the valid photos, and the rejected URLs with a ``reason``."""

    requests: DataFrame
    photos: DataFrame
    rejects: DataFrame


def extract_host(url: ColumnOrName) -> Column:
    """Extract the lowercased text between the first ``://`` and the next slash; empty if no match."""
    return F.lower(F.regexp_extract(url, "://([^/]*)", 1))


def download(request: Request) -> Response:
    return http_get(request["url"])


def crawl(
    urls: DataFrame,
    fetch: Fetch = download,
    clock: Callable[[], Clock] = WallClock,
    politeness: Politeness = Politeness(),
) -> DataFrame:
    """Crawl a table of distinct ``url`` values and return one row per attempt.

    The result is lazy, so write it out before reusing it. ``fetch`` receives the URL's entire row,
    so other columns can carry metadata such as an ETag. If it raises, the attempt records the
    error's HTTP status, if any. The output columns are ``url``, ``attempt_no``, ``host``,
    ``status``, ``sent_ms``, ``is_last`` and ``content``.
    """

    def crawl_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = RateLimitedSender(fetch, clock(), politeness, _WINDOW_BYTES)
        buffer, buffer_bytes = [], 0
        for attempt in sender.send_all(
            row for batch in batches for row in batch.to_pylist()
        ):
            buffer.append(attempt)
            buffer_bytes += _REQUEST_BYTES + len(attempt["content"] or b"")
            if buffer_bytes >= _MAX_RESPONSE_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _ATTEMPTS_SCHEMA)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _ATTEMPTS_SCHEMA)

    return deal_to_tasks(urls, politeness).mapInArrow(
        crawl_partition, from_arrow_schema(_ATTEMPTS_SCHEMA)
    )


def deal_to_tasks(urls: DataFrame, politeness: Politeness) -> DataFrame:
    """Add ``host``, ``weight`` and ``n_shares``, and repartition to one partition per crawl task."""
    column_sizes = (
        F.zeroifnull(F.octet_length(F.col(name).cast("string")))
        for name in urls.columns
    )
    weight = sum(column_sizes, F.lit(_REQUEST_BYTES))
    requests = materialize(
        urls.withColumns({"host": extract_host("url"), "weight": weight})
    )
    total_bytes = requests.agg(F.sum("weight")).first()[0] or 1
    bytes_per_task = min(
        math.ceil(total_bytes / target_partition_count(requests)), _TASK_BYTES
    )

    # Safe to collect: each large host exceeds one task's budget, so there are fewer of them than tasks.
    host_weights = requests.groupBy("host").agg(F.sum("weight").alias("weight"))
    large_hosts = sorted(host_weights.where(F.col("weight") > bytes_per_task).collect())
    n_tasks = n_shared_tasks = max(
        math.ceil(
            (total_bytes - sum(size for _, size in large_hosts)) / bytes_per_task
        ),
        1,
    )
    assignments = []
    for host, size in large_hosts:
        n_shares = min(math.ceil(size / bytes_per_task), politeness.rate_of(host).burst)
        assignments.append({"host": host, "first_task": n_tasks, "n_shares": n_shares})
        n_tasks += n_shares

    schema = pa.schema(
        {"host": pa.string(), "first_task": pa.int32(), "n_shares": pa.int32()}
    )
    assignments_df = urls.sparkSession.createDataFrame(
        pa.Table.from_pylist(assignments, schema)
    )
    task_id = F.coalesce(
        F.col("first_task") + F.pmod(F.hash("url"), "n_shares"),
        F.pmod(F.hash("host"), F.lit(n_shared_tasks)),
    )
    assigned = requests.join(F.broadcast(assignments_df), "host", "left").withColumn(
        "first_task", task_id
    )
    return (
        assigned.repartitionById(n_tasks, "first_task")
        .drop("first_task")
        .fillna({"n_shares": 1})
    )


def rate_limited_fetcher(
    get: Callable[[str], Response] = http_get, politeness: Politeness = Politeness()
) -> Fetcher:
    """Return a fetcher for the photo syncs that respects per-host rate limits and retries failures."""

    def fetch_final_responses(urls: DataFrame) -> DataFrame:
        attempts = crawl(
            urls, lambda request: get(request["url"]), politeness=politeness
        )
        return attempts.where("is_last").select(*schemas.IMAGE_FILES.names)

    return fetch_final_responses


def store_photos(attempts: DataFrame, out_dir: str | None = None) -> PhotoCrawl:
    """Execute a ``crawl``, validate each response body once as it arrives, and write the results.

    ``<out_dir>/requests`` is partitioned by ``outcome``. The ``outcome=ok`` partition holds the
    complete JPEG, PNG and PPM photos, with ``format``, ``width`` and ``height``. All other response
    bodies are discarded. ``<out_dir>/rejects`` has one row for each remaining URL.
    """
    spark = attempts.sparkSession
    base_path = out_dir or new_scratch_path(spark, "crawl")
    header = parse_photo_header(F.when(F.col("status") == HTTP_OK, F.col("content")))
    outcome = classify_fetch_outcome(lambda _: F.col("format").isNotNull())
    classified = (
        attempts.select("*", F.inline(F.array(header)))
        .withColumn(
            "outcome", F.when(F.col("is_last"), outcome).otherwise("tried_again")
        )
        .withColumn("content", F.when(F.col("outcome") == "ok", F.col("content")))
    )
    classified.write.partitionBy("outcome").parquet(f"{base_path}/requests")

    stored = spark.read.schema(classified.schema).parquet(f"{base_path}/requests")
    is_ok = F.col("outcome") == "ok"
    failed = stored.where(F.col("is_last") & ~is_ok).withColumnRenamed(
        "outcome", "reason"
    )
    return PhotoCrawl(
        requests=stored.select("url", "attempt_no", "host", "status", "sent_ms"),
        photos=stored.where(is_ok).select(
            "url", "format", "width", "height", "content"
        ),
        rejects=keep(failed.select("url", "status", "reason"), base_path, "rejects"),
    )
