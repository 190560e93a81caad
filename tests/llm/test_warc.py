import gzip
import hashlib
import random
import zlib
from datetime import UTC, datetime

import pytest

from tastesync.files import Folder
from tastesync.llm import sql
from tastesync.llm.queries import archived_pages
from tastesync.llm.warc import (
    pages_to_captures,
    deduplicate_archives,
    name_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tastesync.llm.warc_records import parse_records
from tests.llm.support import assert_equals_sql, table, with_clashes
from tests.support.compare import assert_rows

SCHEMA = "page_id long, url string, html string"
NOON = datetime(2025, 1, 1, 12, tzinfo=UTC)

# Synthetic pages. One payload mimics a WARC record and one URL attempts header injection.
DUPLICATE_PAYLOAD = "é" * 500
FORGED_HEADER_PAYLOAD = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\0"
PAGES = [
    (1, "http://a.example/1", DUPLICATE_PAYLOAD),
    (1, "http://a.example/1", DUPLICATE_PAYLOAD),
    (7, "http://a.example/7", DUPLICATE_PAYLOAD),
    (None, None, DUPLICATE_PAYLOAD),
    (2, "http://a.example/\r\nContent-Length: 1", FORGED_HEADER_PAYLOAD),
    (3, "http://a.example/3", "x" * 999),
    (4, "http://a.example/4", "x" * 999),
    (5, "http://a.example/5", None),
    (6, "http://a.example/6", "y" * (1 << 24)),
]


def build_external_record(record_type, page_id, payload, digest=""):
    block = b"HTTP/1.1 404 Not Found\r\n\r\n" + payload
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nPage-ID: {page_id}\r\n"
        "WARC-Date: 2020-01-01T00:00:00Z\r\n"
        f"WARC-Payload-Digest:\r\n sha1:{digest}\r\nContent-Type: application/http\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "archives"
    captures_df = pages_to_captures(with_clashes(table(spark, SCHEMA, PAGES)), NOON)
    write_archives(captures_df, str(archive_dir), records_per_file=2)
    return archive_dir


def test_pages_round_trip_after_resolving_revisits(spark, archives):
    records_df = resolve_revisits(read_archives(spark, str(archives)))
    refers_to = {1: 7, None: 7}
    assert_rows(
        records_df.selectExpr("page_id", "sha1(payload)", "payload_bytes", "refers_to"),
        (
            (page_id, hashlib.sha1(body).hexdigest(), len(body), refers_to.get(page_id))
            for page_id, _, html in PAGES
            for body in [(html or "").encode()]
        ),
    )


def test_writes_one_gzip_member_per_record_and_deduplicates_payloads(archives):
    records = []
    for path in archives.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            records += filter(None, [decompressor.decompress(remaining)])
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(records) == len(PAGES)
    assert all(
        r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") for r in records
    )
    (response,) = (record for record in records if DUPLICATE_PAYLOAD.encode() in record)
    (original,) = parse_records([response])
    refers_to_header = f"WARC-Refers-To: <{original['record_id']}>".encode()
    assert sum(refers_to_header in record for record in records) == 3


def test_deduplicates_external_archives(spark, tmp_path):
    body = bytes(range(256)) * 4
    (source := tmp_path / "source").mkdir()
    request = build_external_record("request", 1, b"")
    (source / "a.warc").write_bytes(
        request + build_external_record("response", 1, body)
    )
    revisit = build_external_record("revisit", 3, b"", hashlib.sha1(body).hexdigest())
    (source / "b.warc.gz").write_bytes(
        gzip.compress(build_external_record("response", 2, body) + revisit)
    )
    skipped_counts = deduplicate_archives(
        spark, str(source), target := str(tmp_path / "target")
    )
    assert skipped_counts == {"request": 1}
    assert_rows(
        read_archives(spark, target).select("page_id", "record_type", "payload"),
        [(1, "revisit", None), (2, "revisit", None), (3, "response", body)],
    )


def test_payloads_containing_record_markers_are_read_unchanged(
    spark, settings, tmp_path
):
    rng = random.Random(5)
    fragments = [b"WARC/1.", b"WARC/", b"WA", b"W", b"\r\n", b"\xff\x00"]
    bodies = [
        b"".join(rng.choices(fragments, [1, *[200] * 5], k=60_000)) for _ in range(6)
    ]
    records = [
        build_external_record("response", n, body) for n, body in enumerate(bodies)
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records[:3])))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[3:])))
    settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.files.minPartitionNum": "1",
        }
    )
    assert_rows(
        read_archives(spark, str(tmp_path)).select("page_id", "payload"),
        enumerate(bodies),
    )


def test_reads_uncompressed_archive_in_splits_without_loading_whole_file(
    spark, settings, tmp_path
):
    rng = random.Random(6)
    bodies = [
        b"".join(rng.choices([b"WARC/1.", b"WARC/", b"\xff\n"], k=900))
        for _ in range(20)
    ]
    records = (
        build_external_record("response", n, body) for n, body in enumerate(bodies)
    )
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    settings({"spark.sql.sources.binaryFile.maxLength": "1000"})
    settings({"spark.sql.files.maxPartitionBytes": "7001"})
    assert_rows(
        read_archives(spark, str(tmp_path)).select("page_id", "payload"),
        enumerate(bodies),
    )


def test_interrupted_write_is_unreadable_until_renames_complete(spark, tmp_path):
    archive_dir = str(tmp_path / "archives")
    original_rename = Folder.rename
    call_counter = iter(range(100))

    def fail_after_first_rename(part, target):
        if next(call_counter):
            raise OSError("stopped")
        original_rename(part, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "rename", fail_after_first_rename)
        captures_df = pages_to_captures(table(spark, SCHEMA, PAGES[:8]), NOON)
        write_archives(captures_df, archive_dir, records_per_file=2)
    with pytest.raises(ValueError, match="unfinished"):
        read_archives(spark, archive_dir)
    name_archives(spark, archive_dir)
    assert read_archives(spark, archive_dir).count() == 8


def test_truncated_gzip_archive_error_includes_file_name(spark, tmp_path):
    compressed = gzip.compress(
        build_external_record("response", 1, random.Random(5).randbytes(1000))
    )
    (tmp_path / "short.warc.gz").write_bytes(compressed[:-100])
    with pytest.raises(Exception, match="short.warc.gz"):
        read_archives(spark, str(tmp_path)).collect()


def test_revisit_without_matching_response_raises(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        build_external_record("revisit", 1, b"", "0" * 40)
    )
    with pytest.raises(ValueError, match="no response"):
        deduplicate_archives(spark, str(tmp_path), str(tmp_path / "target"))


def test_truncated_record_raises():
    with pytest.raises(ValueError, match="cut off"):
        list(parse_records([build_external_record("response", 1, b"abcdefgh")[:-8]]))


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(
        pages_to_captures(table(spark, SCHEMA, []), NOON),
        archive_dir := str(tmp_path / "none"),
    )
    assert resolve_revisits(read_archives(spark, archive_dir)).collect() == []


def test_archived_pages_matches_sql(spark, corpus_dir):
    assert_equals_sql(
        archived_pages(spark, corpus_dir), sql.ARCHIVED_RECORDS, corpus_dir
    )
