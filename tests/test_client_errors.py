"""Tests using synthetic errors that mimic those of common HTTP, gRPC and database clients."""

import socket
import time
from email.utils import formatdate
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest

from tastesync.sources.client_errors import (
    FATAL,
    OUTAGE,
    REFUSAL,
    classify,
    is_conflict,
    get_retry_after_seconds,
    status_of,
)


class FailedResponse(SimpleNamespace):
    """Mimics client response objects that are falsy when they have an error status."""

    def __bool__(self):
        return False


def make_error(class_name, **attributes):
    error = type(class_name, (Exception,), {})()
    vars(error).update(attributes)
    return error


def make_http_error(status, **headers):
    return make_error(
        "HTTPError", response=FailedResponse(status_code=status, headers=headers)
    )


def make_grpc_error(code):
    return make_error("RpcError", code=lambda: SimpleNamespace(name=code))


def wrap_error(cause):
    error = RuntimeError("the call failed")
    error.__cause__ = cause
    return error


@pytest.mark.parametrize(
    ("error", "kind"),
    [
        (make_http_error(503), OUTAGE),
        (make_http_error(422), REFUSAL),
        (make_http_error(403), FATAL),
        (make_grpc_error("UNAVAILABLE"), OUTAGE),
        (make_grpc_error("INVALID_ARGUMENT"), REFUSAL),
        (make_grpc_error("UNAUTHENTICATED"), FATAL),
        (make_error("APIError", code="23502"), REFUSAL),
        (make_error("APIError", code="22P02", status=500), REFUSAL),
        (make_error("APIError", code="42703", status=400), FATAL),
        (make_error("DeadlockDetected", pgcode="40P01"), OUTAGE),
        (make_error("OperationalError", sqlstate="28P01"), FATAL),
        (make_error("OperationalError", sqlstate=None), OUTAGE),
        (make_error("MaxRetryError", status=0), OUTAGE),
        (socket.gaierror(), OUTAGE),
        (KeyError("a bug"), FATAL),
    ],
)
def test_classifies_direct_and_wrapped_errors_by_code(error, kind):
    assert classify(error) == classify(wrap_error(wrap_error(error))) == kind


def test_error_in_outage_handler_and_cyclic_cause_chain_are_fatal():
    handler_error = KeyError()
    cyclic_error = RuntimeError()
    handler_error.__context__, cyclic_error.__cause__ = ConnectionError(), cyclic_error
    assert classify(handler_error) == classify(cyclic_error) == FATAL


def test_only_duplicate_key_errors_are_conflicts():
    duplicate_key_errors = [
        make_http_error(409),
        make_grpc_error("ALREADY_EXISTS"),
        wrap_error(make_error("APIError", code="23505")),
    ]
    foreign_key_error = make_error("APIError", code="23503", status=409)
    assert all(map(is_conflict, duplicate_key_errors))
    assert not any(
        map(is_conflict, [make_http_error(400), foreign_key_error, ValueError()])
    )


def test_only_http_errors_have_status_code():
    errors = [
        wrap_error(make_http_error(429)),
        make_grpc_error("UNAVAILABLE"),
        TimeoutError(),
    ]
    assert list(map(status_of, errors)) == [429, None, None]


@pytest.mark.parametrize(
    ("header", "seconds"),
    [("7", 7), (" 0.5", 0.5), ("Wed, 21 Oct 2015 07:28:00 GMT", 0)]
    + [(invalid_header, 0) for invalid_header in ("", "soon", "-3", "nan", "inf")],
)
def test_parses_retry_after_header(header, seconds):
    urllib_error = HTTPError(
        "https://store.example", 503, "", {"Retry-After": header}, None
    )
    assert (
        get_retry_after_seconds(urllib_error)
        == get_retry_after_seconds(make_http_error(429, **{"retry-after": header}))
        == seconds
    )


def test_retry_after_accepts_http_date():
    date = formatdate(time.time() + 100, usegmt=True)
    assert get_retry_after_seconds(
        wrap_error(make_http_error(429, **{"Retry-After": date}))
    ) == pytest.approx(100, abs=5)
