import json
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tastesync.functions.images import is_web_image
from tastesync.loads import queries, sql
from tastesync.loads.exchange import import_item_vectors, load_ledger_lines
from tastesync.loads.photos import take_in_photos
from tastesync.loads.upserts import BatchRejectedError, bulk_upsert, load_serving
from tastesync.sources.inputs import Inputs
from tastesync.sources.json_lines import write_json_lines
from tastesync.sources.schemas import LEDGER, SERVING
from tastesync.sync.sinks import Sinks
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    parametrize_by_job,
    to_sorted_rows,
)
from tests.support.doubles import JsonStore
from tests.support.tables import read_rows, write_tables

# Synthetic files: a minimal JPEG whose comment segment contains an end marker, and a 1x1 PNG.
JPEG = bytes.fromhex(
    "ffd8 fffe0004ffd9 ffc0000b080003000201011100 ffda0008010100003f00 ff00 ffd9"
)
PNG = bytes.fromhex(
    "89504e470d0a1a0a 0000000d49484452 00000001000000010802000000907753de"
    "0000000c49444154 789c63606060000000040001f6173855 0000000049454e44ae426082"
)


@parametrize_by_job(
    (queries.user_vector_upsert, sql.UPSERTED_USER_VECTORS),
    (queries.serving_upsert, sql.UPSERTED_SERVING),
    (queries.serving_salvage, sql.SALVAGE_OUTCOMES),
    (queries.image_fetch, sql.FETCH_OUTCOMES),
)
def test_matches_sql(spark, any_dir, job, sql):
    assert_matches_sql(job(spark, any_dir), sql, any_dir)


@pytest.fixture
def sinks(spark, tmp_path):
    existing_df = spark.createDataFrame([("u", "a", "old")], SERVING)
    return Sinks.at(spark, str(tmp_path / "sinks"), serving=existing_df)


def test_valid_batch_upsert_is_idempotent(spark, sinks):
    batch = spark.createDataFrame([("u", "a", "new"), ("u", "b", "new")], SERVING)
    for _ in range(2):
        assert load_serving(sinks.serving, batch, sinks.rejects) == 2
        assert_rows(sinks.serving.read(), to_sorted_rows(batch))


def test_rejected_batch_falls_back_to_row_level_inserts(spark, sinks):
    rows = [("u", "a", "new"), ("u", "b", "1"), ("u", "b", "1"), ("u", "b", "2")]
    batch = spark.createDataFrame([*rows, (None, "c", "3")], SERVING)
    with pytest.raises(BatchRejectedError):
        bulk_upsert(sinks.serving, batch)

    assert load_serving(sinks.serving, batch, sinks.rejects) == 1
    assert_rows(sinks.serving.read(), [("u", "a", "old"), ("u", "b", "1")])
    reasons = sorted(row.reason for row in sinks.rejects.read().collect())
    assert reasons == ["exists", "missing_field", "repeated", "repeated"]


def test_valid_images_and_failures_are_written_separately(spark, awkward_dir, tmp_path):
    outcomes = queries.image_fetch(spark, awkward_dir, str(tmp_path))
    is_ok = F.col("outcome") == "ok"
    stored = spark.read.parquet(str(tmp_path / "images")).select(
        "url", F.length("content")
    )
    assert_rows(stored, to_sorted_rows(outcomes.filter(is_ok).select("url", "n_bytes")))
    failures = spark.read.parquet(str(tmp_path / "failures"))
    assert_rows(
        failures, to_sorted_rows(outcomes.filter(~is_ok).select("url", "outcome"))
    )


def test_client_lookup_matches_sql(spark, any_dir, tmp_path):
    store = JsonStore(tmp_path, read_rows(any_dir, "item_vectors"))
    responses = queries.vector_fetch_custom(spark, any_dir, store.lookup)
    assert_matches_sql(responses, sql.LOOKUP_ANSWERS, any_dir)


def test_upload_stores_exactly_the_accepted_vectors(spark, any_dir, tmp_path):
    store = JsonStore(tmp_path)
    report = queries.vector_upload_custom(spark, any_dir, store.connect)
    assert_matches_sql(report, sql.UPLOAD_REPORT, any_dir)
    accepted = report.filter("n_stored > 0").select("user_id", "n_stored")
    assert_rows(accepted, Counter(row["namespace"] for row in store.uploaded()).items())

    source_store = JsonStore(tmp_path, read_rows(any_dir, "user_vectors"))
    for row in store.uploaded():
        [source] = source_store.lookup(row["namespace"], [row["id"]])
        non_null = {
            name: value
            for name, value in source["metadata"].items()
            if value is not None
        }
        assert row == source | {"metadata": non_null}


def test_image_fetch_can_accept_web_formats(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        image_rows=[dict(image_location="u")],
        image_files=[dict(url="u", status=200, content=JPEG)],
    )
    assert queries.image_fetch(spark, data_dir).first().outcome == "bad_image"
    assert (
        queries.image_fetch(spark, data_dir, is_image=is_web_image).first().outcome
        == "ok"
    )


def test_ingest_photos_rejects_truncated_and_corrupt_files(spark, tmp_path):
    padded_ppm = b"P6\n" + b"0" * 100 + b"2 1\n255\nabcdef"
    valid = {"jpeg": (JPEG, 2, 3), "png": (PNG, 1, 1), "ppm": (padded_ppm, 2, 1)}
    # Every possible truncation of the valid files, plus other synthetic corrupt inputs.
    corrupt = [
        content[:size] for content, *_ in valid.values() for size in range(len(content))
    ]
    corrupt += [None, b"<html>", PNG.replace(b"IDATx", b"IDATy")]
    rows = [
        *((name, photo[0]) for name, photo in valid.items()),
        *(("bad", b) for b in corrupt),
    ]
    downloads = spark.createDataFrame(rows, "url string, content binary")
    result = take_in_photos(downloads, str(tmp_path))
    expected_valid = [
        (name, name, width, height) for name, (_, width, height) in valid.items()
    ]
    assert_rows(
        result, expected_valid + [("bad", "unreadable", None, None)] * len(corrupt)
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "photos")).select("url", "content"), rows[:3]
    )


def test_import_keeps_type_mismatched_values_in_extra(spark, tmp_path):
    # Synthetic dump with unexpected value types and malformed lines.
    metadata = {
        "a": dict(listing_id=12, created_at="2025-01-02T03:00:00Z", size=[1], new=True),
        "b": dict(listing_id=False, created_at="noon", updated_at=5),
        "c": dict(listing_id=0, updated_at=None),
        "d": None,
    }
    records = [
        dict(namespace="n", id=id, values=[1], metadata=m) for id, m in metadata.items()
    ]
    lines = map(json.dumps, records)
    (dump := tmp_path / "dump.json").write_text("\n".join([*lines, '{"id": "e"}', "{"]))
    flag = dict(name="new", flag=True)
    nested = dict(name="size", text="[1]")
    mismatches = [
        dict(name="created_at", text="noon"),
        dict(name="listing_id", flag=False),
    ]
    expected = {
        "a": ("12", datetime(2025, 1, 2, 3), [flag, nested]),
        "b": (None, None, [*mismatches, dict(name="updated_at", number=5.0)]),
        "c": (None, None, []),
        "d": (None, None, []),
    }
    defaults = dict.fromkeys(("name", "text", "number", "flag"))
    imported = import_item_vectors(spark, str(dump), str(tmp_path))
    assert_rows(
        imported.select("id", "listing_id", "created_at", "extra"),
        [
            (id, *typed, [defaults | e for e in extra])
            for id, (*typed, extra) in expected.items()
        ],
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "rejects")), [('{"id": "e"}',), ("{",)]
    )


def test_json_export_preserves_all_values(spark, any_dir):
    expected = {}
    for row in read_rows(any_dir, "user_vectors"):
        if row["metadata"] and row["metadata"]["item_id"]:
            row["values"] = row.pop("embedding")
            line = json.dumps(row, default=datetime.isoformat)
            expected[row["namespace"], row["id"]] = json.loads(line)

    exported = queries.vector_json_export(spark, any_dir).collect()
    assert sorted((row.namespace, row.id) for row in exported) == sorted(expected)
    for row in exported:
        source = expected[row.namespace, row.id]
        assert json.loads(row.record) == source | {
            "values": pytest.approx(source["values"])
        }
        assert row.embedding == source["values"]
        for name in ("item_id", "title", "created_at", "updated_at"):
            assert row[name] == source["metadata"][name]


def test_ledger_load_quarantines_malformed_lines(spark, awkward_dir, sinks, tmp_path):
    # Synthetic malformed lines.
    malformed = ['{"id": "cut"', '{"id": "a"} {"id": "b"}', '{"created_at": "noon"}']
    malformed += [
        "[1]",
        "null",
        "",
        '{"id":"a"}}',
        '{"id":"b"}} junk',
        '{"id":"c"},"x":1',
    ]
    malformed += ['{"id":"d"}]', '{"id":"e"},{"id":"f"}']
    ledger = Inputs(spark, awkward_dir)["ledger"]
    landing_dir = tmp_path / "delivery"
    write_json_lines(ledger, str(landing_dir))
    (landing_dir / "damaged.txt").write_text("\n".join(malformed) + "\n")

    for _ in range(2):
        load_ledger_lines(str(landing_dir), sinks, label="monday")
    assert_rows(sinks.ledger.read().select(*LEDGER.names), to_sorted_rows(ledger))
    assert_rows(sinks.rejects.read().select("record"), [(line,) for line in malformed])
