"""Read and write WARC archives, deduplicating payloads with revisit records.

A *captures* table has ``page_id``, ``url``, ``date`` (ISO 8601), ``http_head`` and ``payload``.
Only headers are shuffled by payload digest, so even a payload shared by a third of the crawl does
not concentrate its copies in one task.
"""

import gzip
import logging
import zlib
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastesync.files import Folder
from tastesync.llm.batches import SLICE_BYTES, raw_bytes, slices
from tastesync.llm.documents import with_findings
from tastesync.llm.expressions import null_to_empty
from tastesync.llm.warc_records import parse_records, record_bytes
from tastesync.operators.joins import lookup
from tastesync.operators.ranking import first_per_key
from tastesync.scratch import materialize

logger = logging.getLogger(__name__)

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_COMPRESSION_LEVEL = 3
_MAX_CONCURRENT_RENAMES = 32
_CAPTURE_TYPES = ("response", "revisit")
# Line separator for Spark's text reader. Payloads may contain it too, so the chunks are rejoined.
_RECORD_DELIMITER = b"WARC/1."

_HEADER_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    [*_HEADER_SCHEMA, ("http_head", pa.binary()), ("payload", pa.binary())]
)


def pages_to_captures(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Convert ``page_id``, ``url`` and ``html`` rows to captures, treating null HTML as empty."""
    payload = null_to_empty("html").cast("binary")
    return pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.format_string(_HTTP_HEADER_TEMPLATE, F.length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )


def write_archives(
    captures: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    records_per_file: int = 10_000,
) -> None:
    """Write one record per capture, with new headers, to ``.warc.gz`` files in a new folder.

    Among captures with identical payloads of at least ``min_revisit_bytes``, the one with the
    largest ``page_id`` becomes the response and the rest become revisits. Null ids rank lowest;
    ties are broken by latest date, then greatest URL. Duplicate rows produce duplicate records. A
    null URL is written as ``about:blank``, extra columns are ignored, and empty input produces no
    records.

    Each record is a separate gzip member, regardless of size. Files become visible only when Spark
    commits the job, so executor loss leaves no partial files. They are then renamed, and
    ``read_archives`` rejects the folder until all renames are complete.
    """
    digest = F.sha1("payload")
    record_hash = F.sha1(
        F.to_json(F.struct("page_id", "url", "date", "payload_digest"))
    )
    uuid = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-5$3-8$4-$5"
    )
    records = (
        captures.select("page_id", "url", "date", "http_head", "payload")
        .withColumns({"url": F.make_valid_utf8("url"), "payload_digest": digest})
        .withColumn("record_id", F.concat(F.lit("urn:uuid:"), uuid))
    )
    revisits = _revisits(records.where(F.length("payload") >= min_revisit_bytes))
    (
        with_findings(records, F.col("record_id"), revisits, "revisit")
        .withColumn("original", F.col("revisit.original"))
        .drop("revisit")
        .mapInArrow(_gzip_members, "value binary")
        .select(F.col("value").cast("string"))
        .write.option("maxRecordsPerFile", records_per_file)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .text(folder, compression="none", lineSep="\0")
    )
    name_archives(captures.sparkSession, folder)


def name_archives(spark: SparkSession, folder: str) -> None:
    """Rename committed part files to ``.warc.gz``.

    This is the last step of ``write_archives``. Call it directly if that step was interrupted.
    """
    output_dir = Folder(spark, folder)
    if not (output_dir / "_SUCCESS").exists():
        raise ValueError(f"the write to {folder} was never committed")

    def rename(part: str) -> None:
        (output_dir / part).rename(output_dir / f"{part.removesuffix('.txt')}.warc.gz")

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, filter(_is_part_file, output_dir.names())))


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read response and revisit records from the folder's ``.warc`` and ``.warc.gz`` files.

    Returns the captures columns plus ``record_type``, ``record_id``, ``payload_digest`` (hex
    SHA-1, recomputed for responses) and ``payload_bytes``. Revisits have a null payload and size
    until resolved. If ``payloads`` is false, only the header columns are returned.

    Archives of any size are streamed in bounded memory. A corrupt file fails the job with an error
    naming the file, and incomplete ``write_archives`` output raises ``ValueError``.
    """
    return _read_records(spark, folder, payloads).where(
        F.col("record_type").isin(*_CAPTURE_TYPES)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's size and payload (if read) from the response with the same digest.

    The added ``refers_to`` column is that response's ``page_id``, or the largest if several match.
    It is null for responses. Revisits with no matching response keep their null values.
    """
    records = materialize(records)
    responses = records.where(F.col("record_type") == "response")
    revisits = records.where(F.col("record_type") == "revisit")
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    referenced = lookup(
        responses,
        revisits.select("payload_digest").distinct(),
        ["payload_digest"],
        "left_semi",
    )
    originals = first_per_key(
        referenced, ["payload_digest"], [F.desc_nulls_last("page_id")]
    ).select("payload_digest", *payload_cols, F.col("page_id").alias("refers_to"))
    resolved = lookup(
        revisits.drop(*payload_cols), originals, ["payload_digest"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_revisit_bytes: int = 1000
) -> dict[str, int]:
    """Rewrite the captures in ``source`` to a new ``target`` folder with deduplicated payloads.

    Other record types, such as ``request`` and ``metadata``, are skipped because they reference
    record ids that the new headers replace. They remain in ``source``, and their counts by type
    are logged and returned. Raises if a revisit has no response, since its page would be lost.
    """
    record_types = _read_records(spark, source, payloads=False).select("record_type")
    skipped = record_types.where(~F.col("record_type").isin(*_CAPTURE_TYPES))
    skipped_counts = dict(skipped.groupBy("record_type").count().collect())
    captures = resolve_revisits(read_archives(spark, source))
    if n_unresolved := captures.where(F.col("payload_bytes").isNull()).count():
        raise ValueError(f"{n_unresolved} revisits in {source} have no response")
    write_archives(captures, target, min_revisit_bytes)
    if skipped_counts:
        logger.warning(
            "records of %s that are not in %s: %s", source, target, skipped_counts
        )
    return skipped_counts


def _is_part_file(name: str) -> bool:
    return name.startswith("part-") and name.endswith(".txt")


def _read_records(spark: SparkSession, folder: str, payloads: bool) -> DataFrame:
    names = Folder(spark, folder).names()
    if "_temporary" in names or any(map(_is_part_file, names)):
        raise ValueError(f"the write to {folder} is unfinished")

    def read_chunks(pattern: str) -> DataFrame:
        return spark.read.text(
            folder, lineSep=_RECORD_DELIMITER.decode(), pathGlobFilter=pattern
        ).select(
            F.col("_metadata.file_path").alias("path"),
            F.struct(
                "_metadata.file_block_start", F.monotonically_increasing_id()
            ).alias("place"),
            F.col("value").cast("binary").alias("content"),
        )

    # Spark never splits gzipped files. Uncompressed files can span partitions and need regrouping.
    chunks = read_chunks("*.warc.gz")
    if (uncompressed := read_chunks("*.warc")).inputFiles():
        chunks = chunks.union(
            uncompressed.repartition("path").sortWithinPartitions("path", "place")
        )
    schema = _RECORD_SCHEMA if payloads else _HEADER_SCHEMA
    parse = partial(_parse_files, schema=schema)
    return chunks.drop("place").mapInArrow(parse, from_arrow_schema(schema))


def _revisits(records: DataFrame) -> DataFrame:
    """Return the id (``key``) and ``original`` header for each record with a duplicate payload."""
    header = F.struct("page_id", "date", "url", "record_id")
    headers = materialize(records.select("payload_digest", header.alias("header")))
    originals = (
        headers.groupBy("payload_digest")
        .agg(F.max("header").alias("original"), F.count("*").alias("n_records"))
        .where(F.col("n_records") > 1)
    )
    return (
        lookup(headers, originals, ["payload_digest"])
        .where(F.col("header.record_id") != F.col("original.record_id"))
        .select(F.col("header.record_id").alias("key"), "original")
        .distinct()
    )


def _gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in slices(batch, raw_bytes(batch["payload"])[1]):
            members = [
                _compress_record(record_bytes(capture))
                for capture in batch_slice.to_pylist()
            ]
            yield pa.record_batch({"value": pa.array(members, pa.binary())})


def _compress_record(record: bytes) -> bytes:
    """Gzip a record, omitting the final zero byte that Spark's writer adds as a line separator.

    A gzip member ends with the most significant byte of the uncompressed size. If that byte is
    nonzero, an empty member is appended so there is still a zero byte to omit.
    """
    member = gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _parse_files(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["path"].to_pylist(), batch["content"])
    )
    for path, file_rows in groupby(rows, itemgetter(0)):
        chunks = (
            (_RECORD_DELIMITER if i else b"") + chunk.as_py()
            for i, (_, chunk) in enumerate(file_rows)
        )
        try:
            yield from _in_batches(parse_records(chunks), schema)
        except (ValueError, KeyError, EOFError, OSError, zlib.error) as error:
            raise ValueError(f"{path} is not a sound archive: {error!r}") from error


def _in_batches(records: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for record in records:
        buffer.append(record)
        size += (
            len(record["http_head"])
            + len(record["url"])
            + record.get("payload_bytes", 0)
        )
        if size >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
