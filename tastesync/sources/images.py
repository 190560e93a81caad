"""Download images on the executors.

A *fetcher* maps a table of distinct ``url`` values to ``(url, status, content)``, one row per
URL. The status is null if no response was received.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastesync.functions.keys import all_non_empty
from tastesync.operators.spread import target_partition_count
from tastesync.scratch import materialize
from tastesync.sources import schemas
from tastesync.sources.client_errors import get_retry_after_seconds, status_of
from tastesync.sources.photo_formats import is_whole_photo

Fetcher = Callable[[DataFrame], DataFrame]
ImageValidator = Callable[[Column], Column]
Response = tuple[int | None, bytes | None]

HTTP_OK = 200

# Sentinel status for a download aborted because it exceeded the caller's size limit.
TOO_LARGE = -413


def fetch_images(
    urls: DataFrame, fetcher: Fetcher, is_image: ImageValidator = is_whole_photo
) -> DataFrame:
    """Fetch each distinct non-empty URL in the single-column DataFrame ``urls`` once.

    Returns ``url``, ``outcome`` and ``content``, which is null unless the outcome is ``ok``. The
    result is materialized, so reusing it does not repeat the downloads.
    """
    return materialize(arriving_images(urls, fetcher, is_image))


def arriving_images(
    urls: DataFrame, fetcher: Fetcher, is_image: ImageValidator
) -> DataFrame:
    """Like ``fetch_images``, but not materialized: every action on the result downloads again."""
    distinct_urls = urls.toDF("url").filter(all_non_empty("url")).distinct()
    responses = fetcher(distinct_urls).withColumn(
        "outcome", classify_fetch_outcome(is_image)
    )
    content = F.when(F.col("outcome") == "ok", F.col("content"))
    return responses.select("url", "outcome", content.alias("content"))


def classify_fetch_outcome(is_image: ImageValidator = is_whole_photo) -> Column:
    """Classify a response as ``ok``, ``unreachable``, ``too_large``, ``http_error`` or ``bad_image``."""
    return (
        F.when(F.col("status").isNull(), "unreachable")
        .when(F.col("status") == TOO_LARGE, "too_large")
        .when(F.col("status") != HTTP_OK, "http_error")
        .when(is_image(F.col("content")), "ok")
        .otherwise("bad_image")
    )


def table_fetcher(responses: DataFrame) -> Fetcher:
    """Return a fetcher backed by recorded responses with one row per URL, such as crawl output."""
    return lambda urls: urls.join(responses, "url", "left")


def folder_fetcher(spark: SparkSession, folder: str) -> Fetcher:
    """Return a fetcher backed by the files under ``folder``. A file's URL is its path with scheme."""
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return table_fetcher(
        files.select(
            F.col("path").alias("url"), F.lit(HTTP_OK).alias("status"), "content"
        )
    )


def http_get(
    url: str,
    timeout: float = 20.0,
    max_bytes: int | None = None,
    user_agent: str = "tastesync",
) -> Response:
    """Download one URL. If ``max_bytes`` is set and the body exceeds it, the status is ``TOO_LARGE``.

    An error response with ``Retry-After`` is raised as ``HTTPError`` so the caller can back off.
    """
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError(f"not a web address: {url}")
    try:
        with urlopen(
            Request(url, headers={"User-Agent": user_agent}), timeout=timeout
        ) as response:
            if max_bytes is None:
                return response.status, response.read()
            body = response.read(max_bytes + 1)
            return (
                (response.status, body) if len(body) <= max_bytes else (TOO_LARGE, None)
            )
    except HTTPError as error:
        if get_retry_after_seconds(error):
            raise
        return error.code, None


def web_fetcher(
    get: Callable[[str], Response] = http_get,
    num_partitions: int | None = None,
    connections: int = 16,
) -> Fetcher:
    """Return a fetcher that calls ``get`` for every URL, using ``connections`` threads per partition.

    An exception from ``get`` never fails the job. If it has no HTTP status, the URL is reported as
    unreachable.
    """

    def safe_get(url: str) -> Response:
        try:
            return get(url)
        except Exception as error:
            return status_of(error), None

    def download_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk_size = 4 * connections
        with ThreadPoolExecutor(connections) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, chunk_size):
                    urls = batch["url"].slice(start, chunk_size)
                    statuses, bodies = zip(*pool.map(safe_get, urls.to_pylist()))
                    columns = [
                        urls,
                        pa.array(statuses, pa.int32()),
                        pa.array(bodies, pa.binary()),
                    ]
                    yield pa.record_batch(columns, names=schemas.IMAGE_FILES.names)

    def fetch(urls: DataFrame) -> DataFrame:
        repartitioned = urls.repartition(num_partitions or target_partition_count(urls))
        return repartitioned.mapInArrow(download_partition, schemas.IMAGE_FILES)

    return fetch
