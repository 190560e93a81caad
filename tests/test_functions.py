import json
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tastesync.functions import images, metadata, time, vectors
from tastesync.sources.schemas import SINK_METADATA
from tastesync.functions.keys import deterministic_id, all_non_empty
from tastesync.functions.text import word_count, words
from tests.support.tables import ppm


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression for each given value of column ``x``."""

    def evaluate_expression(expression, data_type, *values):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_words_matches_python_str_split(evaluate):
    text = "".join(f"a{chr(code)}" for code in range(1, 0xD800)) + "\U0001f457 "
    assert evaluate(words("x"), "string", text, " \t", None) == [text.split(), [], None]
    assert evaluate(word_count("x"), "string", text, "") == [len(text.split()), 0]


def test_all_non_empty_never_returns_null(evaluate):
    assert evaluate(all_non_empty("x"), "string", "a", " ", "", None) == [
        True,
        True,
        False,
        False,
    ]


def test_deterministic_id_is_stable_and_unique_per_key(evaluate):
    keys = [
        ("1", "23"),
        ("12", "3"),
        ("", None),
        (None, ""),
        ("-", None),
        ("1|1:2", None),
    ]
    ids = evaluate(
        deterministic_id("k", "x.a", "x.b"), "struct<a:string,b:string>", *keys, keys[0]
    )
    assert len(set(ids)) == len(keys)
    assert ids[0] == ids[-1]


def test_format_iso_8601_matches_python_isoformat(evaluate):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    times = [datetime(2025, 1, 2, 3, 4, 5, micros) for micros in (0, 1, 120000, 999999)]
    times += [datetime(2025, 1, 2), dst_gap_time]
    formatted = evaluate(time.format_iso_8601("x"), "timestamp_ntz", *times, None)
    assert formatted == [*(value.isoformat() for value in times), None]


def test_time_arithmetic_ignores_session_time_zone(evaluate):
    times = [
        datetime(2025, 3, 9, 2, 30, 0, 7),
        datetime(2025, 11, 2, 1, 30),
        datetime(1960, 1, 1),
    ]
    micros = [(value - time.EPOCH) // timedelta(microseconds=1) for value in times]
    assert (
        evaluate(F.unix_micros(time.to_instant("x")), "timestamp_ntz", *times) == micros
    )
    assert (
        evaluate(time.from_instant(time.to_instant("x")), "timestamp_ntz", *times)
        == times
    )
    assert evaluate(time.week_start("x"), "timestamp_ntz", times[0]) == [
        date(2025, 3, 3)
    ]
    tz_aware = datetime(2025, 1, 1, 1, tzinfo=timezone(timedelta(hours=1)))
    assert evaluate(time.timestamp_ntz_lit(tz_aware), "int", 0) == [
        datetime(2025, 1, 1)
    ]


def test_is_ppm_accepts_only_complete_files(evaluate):
    # The malformed files are synthetic.
    valid = [ppm(1, 1, b"\n\n\n"), ppm(2, 1, b"\xff\xfe\x00 \t\r")]
    invalid = [
        ppm(1, 1, b"ab"),
        ppm(1, 1, b"abcd"),
        ppm(0, 1, b""),
        ppm(10**12, 10**12, b"abc"),
    ]
    invalid += [
        b"P6 1 1\n255\nabc",
        b"P6\n1 1\n65535\nabc",
        b"\nP6\n1 1\n255\nabc",
        b"",
        None,
    ]
    assert evaluate(images.is_ppm("x"), "binary", *valid, *invalid) == [True] * 2 + [
        False
    ] * len(invalid)


def test_is_web_image_checks_file_signature(evaluate):
    signatures = [
        b"\xff\xd8\xff\xe0",
        b"\x89PNG\r\n\x1a\n",
        b"GIF89a",
        b"RIFF\n\x85\0\0WEBP",
    ]
    actual = evaluate(images.is_web_image("x"), "binary", *signatures, b"<html>", None)
    assert actual == [True] * 4 + [False] * 2


def test_cosine_is_null_for_zero_vector(evaluate):
    cosine = vectors.cosine("x", F.array(F.lit(1.0), F.lit(0.0)))
    assert evaluate(cosine, "array<float>", [3.0, 4.0], [0.0, -0.0], None) == [
        0.6,
        None,
        None,
    ]


@pytest.mark.parametrize(
    "kind", ["map<string,string>", "struct<title:string,user_id:string>"]
)
def test_upsert_metadata_entries_updates_inserts_and_handles_null(spark, kind):
    df = spark.createDataFrame(
        [({"title": "t", "user_id": "old"},), (None,)], f"metadata {kind}"
    )
    metadata_col = metadata.upsert_metadata_entries(
        df, user_id=F.lit("u"), item_id=F.lit("i")
    )
    updated_df = df.withColumn("metadata", metadata_col)
    field_names = ("title", "user_id", "item_id", "absent")
    fields_df = updated_df.select(
        *(metadata.metadata_field(updated_df, name) for name in field_names)
    )
    assert fields_df.collect() == [("t", "u", "i", None), (None, "u", "i", None)]


def test_record_to_json_keeps_nulls_and_formats_only_timestamp_fields(spark):
    df = spark.sql(
        """SELECT CAST(NULL AS STRING) AS nothing, TIMESTAMP '2025-01-02 03:04:05+01:00' AS zoned,
                  named_struct('at', TIMESTAMP_NTZ '2025-01-02 03:04:05.12', 'text', 'noon') AS m"""
    )
    assert json.loads(df.select(metadata.record_to_json(df.schema)).first()[0]) == {
        "nothing": None,
        "zoned": "2025-01-02T02:04:05+00:00",
        "m": {"at": "2025-01-02T03:04:05.120000", "text": "noon"},
    }


@pytest.mark.parametrize("container", ["named_struct", "map"])
def test_conform_metadata_moves_uncastable_values_to_extra(spark, container):
    df = spark.sql(f"SELECT {container}('price', '12,50', 'title', 'coat') AS metadata")
    conformed = df.select(metadata.conform_metadata(df, SINK_METADATA)).first()[0]
    assert (conformed.price, conformed.title, conformed.extra) == (
        None,
        "coat",
        '{"price":"12,50"}',
    )


def test_numeric_zero_listing_id_is_treated_as_null(spark):
    df = spark.range(2).select(
        F.struct(F.col("id").alias("listing_id")).alias("metadata")
    )
    assert df.select(metadata.metadata_field(df, "listing_id")).collect() == [
        (None,),
        ("1",),
    ]
