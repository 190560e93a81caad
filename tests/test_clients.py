"""Tests for executor-side image and vector store clients. No test uses the network."""

from io import BytesIO
from urllib.error import HTTPError
from uuid import uuid4

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tastesync.sources import images
from tastesync.sources.calls import RetryPolicy
from tastesync.sources.vector_store import fetch_vectors
from tests.support.compare import assert_rows
from tests.support.tables import embedding, ppm

PHOTO = ppm(1, 1, b"abc")


def test_fetch_images_downloads_each_url_once_and_classifies_failures(spark, tmp_path):
    def fake_get(url):
        (tmp_path / f"{url}-{uuid4().hex}").touch()
        return {"good": (200, PHOTO), "page": (200, b"<html>"), "gone": (404, PHOTO)}[
            url
        ]

    urls = [(url,) for url in ("good", "good", "page", "gone", "raises", "", None)]
    fetched_df = images.fetch_images(
        spark.createDataFrame(urls), images.web_fetcher(fake_get)
    )
    assert fetched_df.count() == 4
    assert_rows(
        fetched_df,
        [
            ("good", "ok", PHOTO),
            ("page", "bad_image", None),
            ("gone", "http_error", None),
            ("raises", "unreachable", None),
        ],
    )
    assert len(list(tmp_path.iterdir())) == 4


def test_folder_fetcher_reads_files_by_path(spark, tmp_path):
    (tmp_path / "a.ppm").write_bytes(PHOTO)
    urls_df = spark.createDataFrame([(f"file:{tmp_path}/{name}.ppm",) for name in "ab"])
    fetched_df = images.fetch_images(
        urls_df, images.folder_fetcher(spark, str(tmp_path))
    )
    assert_rows(fetched_df.drop("url"), [("ok", PHOTO), ("unreachable", None)])


def test_http_get_limits_size_and_schemes_and_returns_status(monkeypatch):
    def fake_urlopen(request, timeout):
        if request.full_url.endswith("gone"):
            raise HTTPError(request.full_url, 404, "Not Found", None, None)
        response = BytesIO(PHOTO)
        response.status = 200
        return response

    monkeypatch.setattr(images, "urlopen", fake_urlopen)
    assert images.http_get("https://shop.example/a") == (200, PHOTO)
    assert images.http_get("https://shop.example/a", max_bytes=5) == (
        images.TOO_LARGE,
        None,
    )
    assert images.http_get("https://shop.example/gone") == (404, None)
    with pytest.raises(ValueError, match="not a web address"):
        images.http_get("file:///some/local/file")


@pytest.fixture
def keys(spark):
    namespace = F.when(F.col("id") < 25, "top").otherwise("shoe").alias("namespace")
    return spark.range(30).select(namespace, F.col("id").cast("string"))


def test_fetch_vectors_matches_results_by_id_regardless_of_order(keys):
    def lookup(namespace, ids, scale):
        assert 1 <= len(ids) <= 4
        assert all((int(id) < 25) == (namespace == "top") for id in ids)
        return [
            dict(id=id, embedding=embedding(scale * int(id)))
            for id in ids[::-1]
            if id != "7"
        ]

    vectors_df = fetch_vectors(keys, lookup, {"scale": 2}, call_size=4)
    assert_rows(
        vectors_df.select("id", "found", "embedding"),
        [(str(n), n != 7, embedding(2 * n) if n != 7 else None) for n in range(30)],
    )


def test_lookup_error_fails_job(keys):
    def lookup(namespace, ids):
        raise ConnectionError("store is down")

    with pytest.raises(PythonException, match="store is down"):
        fetch_vectors(keys, lookup, retries=RetryPolicy(first_pause=0, cool_down=0))
