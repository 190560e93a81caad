"""Classify errors raised by third-party client libraries.

There are three categories. ``REFUSAL`` means the store rejected the rows in a request, so retrying
would not help. ``OUTAGE`` is a potentially transient failure unrelated to the rows. Anything else,
such as invalid credentials or a client bug, is ``FATAL`` and fails the job immediately.

No client library is imported. An error is classified by its HTTP status, gRPC code or SQLSTATE,
falling back to its class name. If none of these is informative, its ``__cause__`` is inspected
instead.
"""

import math
import re
import time
from collections.abc import Iterator
from contextlib import suppress
from email.utils import mktime_tz, parsedate_tz

REFUSAL = "refusal"
OUTAGE = "outage"
FATAL = "fatal"

# HTTP statuses, gRPC codes, SQLSTATE classes, and exception class names from the standard
# library, PEP 249 and common HTTP clients.
_REJECTION_CODES = {
    *(400, 409, 413, 422),
    *("INVALID_ARGUMENT", "ALREADY_EXISTS", "OUT_OF_RANGE"),
    *("22", "23"),
    *("IntegrityError", "DataError"),
}
_TRANSIENT_ERROR_CODES = {
    *(408, 425, 429, *range(500, 600)),
    *("DEADLINE_EXCEEDED", "RESOURCE_EXHAUSTED", "ABORTED", "INTERNAL", "UNAVAILABLE"),
    *("08", "40", "53", "57"),
    *(
        "ConnectionError",
        "TimeoutError",
        "gaierror",
        "URLError",
        "IncompleteRead",
        "SSLEOFError",
    ),
    "OperationalError",
    *(
        "Timeout",
        "TimeoutException",
        "NetworkError",
        "RemoteProtocolError",
        "MaxRetryError",
    ),
    *("ChunkedEncodingError", "ClientConnectionError"),
}
# Duplicate-key codes for HTTP, gRPC and SQL.
_CONFLICT_CODES = {409, "ALREADY_EXISTS", "23505"}

_SQL_STATE = re.compile(r"\d{2}[0-9A-Z]{3}")
_MAX_CAUSE_DEPTH = 8


def classify(error: BaseException) -> str:
    """Return ``REFUSAL``, ``OUTAGE`` or ``FATAL``. Error codes take precedence over class names."""
    for cause in _causes(error):
        code = _code(cause)
        if code is None:
            keys = {cls.__name__ for cls in type(cause).__mro__}
        else:
            keys = {code[:2] if _is_sql_state(code) else code}
        category = (
            REFUSAL
            if keys & _REJECTION_CODES
            else OUTAGE if keys & _TRANSIENT_ERROR_CODES else FATAL
        )
        if code is not None or category != FATAL:
            return category
    return FATAL


def status_of(error: BaseException) -> int | None:
    """Return the first HTTP status in the error's cause chain, if any."""
    return next(filter(None, map(_http_status, _causes(error))), None)


def is_conflict(error: BaseException) -> bool:
    """Return whether the error reports a duplicate key."""
    return next(filter(None, map(_code, _causes(error))), None) in _CONFLICT_CODES


def get_retry_after_seconds(error: BaseException) -> float:
    """Return the delay from ``retry_after`` or a ``Retry-After`` header; 0 if missing or invalid."""
    for cause in _causes(error):
        if retry_after := getattr(cause, "retry_after", None) or _get_header(
            cause, "retry-after"
        ):
            return _seconds(str(retry_after))
    return 0.0


def _causes(error: BaseException | None) -> Iterator[BaseException]:
    for _ in range(_MAX_CAUSE_DEPTH):
        if error is None:
            return
        yield error
        error = error.__cause__


def _attributes(error: BaseException, *names: str) -> list:
    """Return the values of the named attributes on the error and on its ``response``."""
    sources = error, getattr(error, "response", None)
    return [getattr(source, name, None) for source in sources for name in names]


def _http_status(error: BaseException) -> int | None:
    values = _attributes(error, "status", "status_code", "code")
    return next((int(v) for v in values if isinstance(v, int) and 300 <= v < 600), None)


def _code(error: BaseException) -> int | str | None:
    """Return the most specific error code.

    SQLSTATE is checked first because a database behind an HTTP API sends it along with a status.
    """
    if sql_state := next(
        filter(_is_sql_state, _attributes(error, "sqlstate", "pgcode", "code")), None
    ):
        return sql_state
    if callable(grpc_code := getattr(error, "code", None)):
        return getattr(grpc_code(), "name", None)
    return _http_status(error)


def _is_sql_state(code: object) -> bool:
    return isinstance(code, str) and bool(_SQL_STATE.fullmatch(code))


def _get_header(error: BaseException, header_name: str) -> str | None:
    mappings = (
        mapping
        for mapping in _attributes(error, "headers")
        if hasattr(mapping, "items")
    )
    headers = (header for mapping in mappings for header in mapping.items())
    return next((value for name, value in headers if name.lower() == header_name), None)


def _seconds(value: str) -> float:
    """Parse a ``Retry-After`` value, either a number of seconds or an HTTP date, into seconds."""
    with suppress(ValueError, OverflowError):
        date = parsedate_tz(value)
        seconds = mktime_tz(date) - time.time() if date else float(value)
        if 0 < seconds < math.inf:
            return seconds
    return 0.0
