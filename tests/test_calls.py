import sqlite3
from contextlib import contextmanager
from urllib.error import HTTPError, URLError

import pytest

from tastesync.sources.calls import (
    ConflictError,
    RetryingClient,
    RejectedError,
    RetryPolicy,
    StoreUnavailable,
    ThrottledError,
)
from tastesync.sources.client_errors import FATAL, OUTAGE, REFUSAL, classify


def http_error(status, headers=None):
    return HTTPError("https://store.example", status, "", headers, None)


class ScriptedStore:
    """Fake store that raises the given errors in order, one per call; None means success."""

    def __init__(self, *outcomes, **policy_kwargs):
        self.left = list(outcomes)
        self.pauses = []
        self.connections = []
        self.guarded = RetryingClient(
            self._connect, RetryPolicy(sleep=self.pauses.append, **policy_kwargs)
        )

    def call(self):
        return self.guarded.call(lambda client: client())

    @contextmanager
    def _connect(self):
        self.connections.append("open")
        try:
            yield self._answer
        finally:
            self.connections[-1] = "closed"

    def _answer(self):
        if error := self.left.pop(0):
            raise error
        return "stored"


@pytest.mark.parametrize(
    ("kind", "errors"),
    [
        (
            REFUSAL,
            [
                RejectedError(),
                ConflictError(),
                http_error(400),
                sqlite3.IntegrityError(),
            ],
        ),
        (
            OUTAGE,
            [
                ThrottledError(),
                http_error(503),
                BrokenPipeError(),
                URLError("no route"),
            ],
        ),
        (FATAL, [http_error(401), http_error(404), ValueError(), FileNotFoundError()]),
    ],
)
def test_classifies_errors(kind, errors):
    assert [classify(error) for error in errors] == [kind] * len(errors)


def test_retries_outage_with_exponential_backoff_and_reconnects():
    store = ScriptedStore(
        TimeoutError(), http_error(503), ThrottledError(retry_after=40), None
    )
    with store.guarded:
        assert store.call() == "stored"
        assert store.connections == ["closed", "open"]
    first_delay, second_delay, third_delay = store.pauses
    assert 0.25 <= first_delay <= 0.5 <= second_delay <= 1 and third_delay == 40
    assert store.connections == ["closed", "closed"]


def test_does_not_retry_rejections_or_fatal_errors():
    store = ScriptedStore(http_error(409), KeyError("bug"))
    with pytest.raises(RejectedError) as exc_info:
        store.call()
    assert exc_info.value.status == ConflictError.status
    with pytest.raises(KeyError):
        store.call()
    assert store.pauses == []


def test_open_circuit_allows_one_probe_after_cooldown():
    store = ScriptedStore(
        *[ConnectionError()] * 3, None, *[ConnectionError()] * 9, attempts=3
    )
    assert store.call() == "stored" and store.pauses[-1] == 30
    with pytest.raises(StoreUnavailable):
        store.call()
    assert len(store.left) == 5


def test_raises_store_unavailable_after_max_circuit_openings():
    store = ScriptedStore(*[ConnectionError(), None] * 3, attempts=1, max_openings=2)
    assert [store.call(), store.call()] == ["stored"] * 2
    with pytest.raises(StoreUnavailable):
        store.call()


def test_rejected_connection_is_not_treated_as_row_rejection():
    def connect():
        raise http_error(400)

    with pytest.raises(HTTPError):
        RetryingClient(connect, RetryPolicy()).call(print)


def test_custom_classifier_can_mark_errors_as_rejections():
    with pytest.raises(RejectedError, match="too long"):
        ScriptedStore(ValueError("too long"), classify=lambda _: REFUSAL).call()


def test_honors_retry_after_header_up_to_max_pause():
    throttle_errors = (
        http_error(429, {"Retry-After": seconds}) for seconds in ("12", "86400")
    )
    store = ScriptedStore(*throttle_errors, None, max_pause=90)
    assert store.call() == "stored" and store.pauses == [12, 90]


def test_retries_deadlock_and_raises_conflict_on_duplicate_key():
    deadlock = Exception("deadlock detected")
    duplicate_key = Exception("key exists")
    deadlock.sqlstate, duplicate_key.sqlstate = "40P01", "23505"
    with pytest.raises(ConflictError, match="key exists"):
        ScriptedStore(deadlock, duplicate_key).call()
