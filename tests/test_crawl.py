"""Tests for the rate-limited crawler. No test uses the network; URLs and photos are synthetic."""

import threading
from collections import defaultdict
from itertools import pairwise
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F

from tastesync.sources import images
from tastesync.sources.crawl import (
    crawl,
    deal_to_tasks,
    extract_host,
    rate_limited_fetcher,
    store_photos,
)
from tastesync.sources.images import fetch_images
from tastesync.sources.pacing import (
    RateLimitedSender,
    Politeness,
    RateLimit,
    SimulatedClock,
    WallClock,
)
from tests.support.compare import assert_rows
from tests.support.tables import ppm

JPEG = bytes.fromhex(
    "ffd8 ffc0 000b 08 0002 0003 01 011100 ffda 0008 01 0100 003f00 55 ffd9"
)


def assert_respects_crawl_policy(attempts, policy):
    """Assert that each host gets between half and all of its rate limit, and retries back off."""
    by_host = defaultdict(list)
    by_url = defaultdict(list)
    for attempt in sorted(attempts, key=lambda attempt: attempt["sent_ms"]):
        by_host[attempt["host"]].append(attempt["sent_ms"])
        by_url[attempt["url"]].append(attempt)
    for host, send_times in by_host.items():
        (per_second, burst), min_excess = policy.rate_of(host), 0
        for i, sent_ms in enumerate(send_times):
            excess = 1000 * i - per_second * sent_ms
            min_excess = min(min_excess, excess)
            assert excess - min_excess <= 1000 * (burst - 1), (host, sent_ms)
        assert (
            0 <= send_times[0]
            and send_times[-1] <= 2000 * len(send_times) / per_second + 30_000
        )
    for previous, retry in (
        pair for group in by_url.values() for pair in pairwise(group)
    ):
        assert retry["attempt_no"] == previous["attempt_no"] + 1
        assert retry["sent_ms"] - previous["sent_ms"] >= 1000 * previous["attempt_no"]


def make_requests(host, count):
    return [
        dict(url=f"{host}/{n}", host=host, n_shares=1, weight=1) for n in range(count)
    ]


def test_hot_host_rate_limit_is_split_across_tasks(spark, settings):
    def fetch(request):
        url_id = int(request["url"].rpartition("/")[2])
        if url_id % 50 == 0:
            raise OSError("no route")
        return (
            (429, None)
            if url_id % 7 == 0 and request["attempt_no"] == 1
            else (200, b"")
        )

    settings({"spark.sql.shuffle.partitions": "12"})
    id_col = F.col("id")
    host = F.when(id_col % 3 == 0, "HOT").otherwise(F.concat(F.lit("h"), id_col % 40))
    urls_df = spark.range(6000).select(
        F.concat_ws("/", F.lit("https:/"), host, id_col).alias("url")
    )
    policy = Politeness(host_rates={"h1": RateLimit(0.1, 1)})
    tasks_df = (
        deal_to_tasks(urls_df, policy).select("host", F.spark_partition_id()).distinct()
    )
    assert_rows(tasks_df.groupBy("host").count().filter("count > 1"), [("hot", 5)])

    attempts = crawl(urls_df, fetch, SimulatedClock, policy).toArrow().to_pylist()
    assert_respects_crawl_policy(attempts, policy)
    statuses = defaultdict(list)
    for attempt in sorted(attempts, key=lambda attempt: attempt["attempt_no"]):
        statuses[int(attempt["url"].rpartition("/")[2])].append(attempt["status"])
    assert statuses == {
        n: [None] * 3 if n % 50 == 0 else [429, 200] if n % 7 == 0 else [200]
        for n in range(6000)
    }


def test_unresponsive_host_does_not_block_other_hosts():
    released = threading.Event()

    def fetch(request):
        return (
            (200, b"")
            if request["host"] == "quick" or released.wait(20)
            else (408, None)
        )

    policy = Politeness(RateLimit(10_000, 100), connections=3, host_connections=2)
    requests = iter(make_requests("slow", 20) + make_requests("quick", 50))
    attempts = RateLimitedSender(fetch, WallClock(), policy, 1000).send_all(requests)
    first_hosts = [next(attempts)["host"] for _ in range(50)]
    released.set()
    assert first_hosts == ["quick"] * 50
    assert [attempt["status"] for attempt in attempts] == [200] * 20


@pytest.mark.parametrize(("asked", "granted_ms"), [("20", 20_000), ("86400", 60_000)])
def test_retry_after_pauses_only_the_throttled_host(monkeypatch, asked, granted_ms):
    def raise_429(request, timeout):
        raise HTTPError(request.full_url, 429, "", {"Retry-After": asked}, None)

    def fetch(request):
        if (request["url"], request["attempt_no"]) == ("busy/4", 1):
            return images.http_get("https://busy.example/4")
        return 200, b""

    monkeypatch.setattr(images, "urlopen", raise_429)
    requests = iter(make_requests("busy", 30) + make_requests("calm", 100))
    log = list(
        RateLimitedSender(fetch, SimulatedClock(), Politeness(), 1000).send_all(
            requests
        )
    )
    [throttled_at] = (entry["sent_ms"] for entry in log if entry["status"] == 429)
    busy_ms, calm_ms = (
        [entry["sent_ms"] for entry in log if entry["host"] == h]
        for h in ("busy", "calm")
    )
    resume_offsets = [
        time - throttled_at - granted_ms for time in busy_ms if time > throttled_at
    ]
    assert resume_offsets == list(range(100, 2700, 100))
    assert calm_ms == list(range(100, 10_100, 100))


def test_sender_streams_requests_through_bounded_buffer():
    requests = iter(make_requests("host", 500))
    log = []
    sender = RateLimitedSender(
        lambda _: (503, None), SimulatedClock(), Politeness(), window_bytes=40
    )
    for attempt in sender.send_all(requests):
        log.append(attempt)
        n_read = 500 - requests.__length_hint__()
        assert n_read - sum(entry["is_last"] for entry in log) <= 40
    assert len(log) == 1500
    assert_respects_crawl_policy(log, Politeness())


def test_stores_valid_photos_and_records_reject_reasons(spark, tmp_path):
    photo = ppm(1, 2, b"abcdef")
    responses = {"ppm": (200, photo), "jpeg": (200, JPEG), "cut": (200, JPEG[:-2])}
    responses |= {"empty": (200, None), "gone": (404, photo), "busy": (503, None)}
    urls_df = spark.createDataFrame(
        [(url,) for url in [*responses, "raises"]], "url string"
    )
    attempts_df = crawl(
        urls_df, lambda request: responses[request["url"]], SimulatedClock
    )
    stored = store_photos(attempts_df, str(tmp_path))
    assert_rows(
        stored.photos, [("ppm", "ppm", 1, 2, photo), ("jpeg", "jpeg", 3, 2, JPEG)]
    )
    reasons = dict(
        cut="bad_image", empty="bad_image", gone="http_error", busy="http_error"
    )
    reasons["raises"] = "unreachable"
    assert_rows(stored.rejects.drop("status"), reasons.items())
    assert stored.requests.count() == 5 + 2 * 3

    fetcher = rate_limited_fetcher(
        responses.__getitem__, Politeness(RateLimit(1000, 1), retry_seconds=0)
    )
    outcomes_df = fetch_images(urls_df, fetcher).drop("content")
    assert_rows(outcomes_df, dict(reasons, ppm="ok", jpeg="ok").items())


def test_host_extraction_and_policy_validation(spark):
    hosts = {
        "HTTP://A.Example:80/x://y": "a.example:80",
        "x://h": "h",
        "plain": "",
        ":///": "",
    }
    urls_df = spark.createDataFrame([(url,) for url in hosts], "url string")
    assert_rows(urls_df.withColumn("host", extract_host("url")), hosts.items())
    with pytest.raises(ValueError):
        Politeness(RateLimit(10, 0))
