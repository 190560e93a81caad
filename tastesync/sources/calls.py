"""Retry and circuit breaker logic for calls from a task to a remote store.

``client_errors`` classifies each error as a row rejection, an outage or a fatal error.
"""

import logging
import random
import time
from collections.abc import Callable
from contextlib import AbstractContextManager, ExitStack, suppress
from dataclasses import dataclass
from itertools import count

from tastesync.sources.client_errors import (
    OUTAGE,
    REFUSAL,
    classify,
    is_conflict,
    get_retry_after_seconds,
    status_of,
)

logger = logging.getLogger(__name__)


class RejectedError(Exception):
    """Raised by a client when the store rejects the rows in a request."""

    status = 422


class ConflictError(RejectedError):
    """Raised by a client when a plain insert fails on a duplicate key."""

    status = 409


class ThrottledError(Exception):
    """Raised by a client when the store rate limits it for ``retry_after`` seconds."""

    status = 429

    def __init__(self, message: str = "too many requests", retry_after: float = 0.0):
        super().__init__(message)
        self.retry_after = retry_after


class StoreUnavailable(RuntimeError):
    """Raised when the store is down. It is unknown whether unsent rows would be accepted."""


@dataclass(frozen=True)
class RetryPolicy:
    """Retry and circuit breaker settings for store outages. Durations are in seconds.

    A call is attempted up to ``attempts`` times, with jittered exponential backoff starting from
    ``first_pause``. The task's circuit breaker then opens for ``cool_down``, followed by one final
    attempt. If that also fails, or if the circuit has already opened ``max_openings`` times, the
    task stops retrying. A longer delay requested by the store is honored, up to ``max_pause``.
    """

    attempts: int = 5
    first_pause: float = 0.5
    cool_down: float = 30.0
    max_openings: int = 3
    classify: Callable[[Exception], str] = classify
    sleep: Callable[[float], None] = time.sleep
    max_pause: float = 300.0


class RetryingClient[Client](AbstractContextManager):
    """A per-task connection to a store, with retries and a circuit breaker.

    The ``connect()`` context is entered before the first call, and again after a connection failure.
    """

    def __init__(
        self, connect: Callable[[], AbstractContextManager[Client]], policy: RetryPolicy
    ):
        self._connect = connect
        self._policy = policy
        self._connection = ExitStack()
        self._client: Client | None = None
        self._openings = 0

    def call[Answer](self, request: Callable[[Client], Answer]) -> Answer:
        """Return the result of ``request(client)``, retrying on outages.

        ``request`` must be idempotent. A rejection raises ``RejectedError`` with the store's
        message and status, or ``ConflictError`` for a duplicate key. Exhausting the retries raises
        ``StoreUnavailable``. Fatal errors propagate unchanged.
        """
        for attempt in count(1):
            try:
                if self._client is None:
                    self._client = self._connection.enter_context(self._connect())
                return request(self._client)
            except Exception as error:
                if self._client is not None and self._needs_no_reading(error):
                    raise
                error_type = self._policy.classify(error)
                if error_type == REFUSAL and self._client is not None:
                    if is_conflict(error):
                        raise ConflictError(str(error)) from error
                    rejected_error = RejectedError(str(error))
                    rejected_error.status = status_of(error) or RejectedError.status
                    raise rejected_error from error
                if error_type != OUTAGE:
                    raise
                self._wait_out(error, attempt)

    def __exit__(self, *exc_info) -> None:
        self._connection.__exit__(*exc_info)

    def _needs_no_reading(self, error: Exception) -> bool:
        """Return whether ``error`` can be re-raised without classification.

        With the default classifier, classifying a plain ``RejectedError`` or ``ConflictError``
        (no instance attributes or cause) would only produce an equivalent exception.
        """
        is_plain = type(error) in (RejectedError, ConflictError) and not (
            vars(error) or error.__cause__
        )
        return is_plain and self._policy.classify is classify

    def _wait_out(self, error: Exception, failure_count: int) -> None:
        policy = self._policy
        if status_of(error) is None:
            self._client = None
            with suppress(Exception):
                self._connection.close()
        if failure_count < policy.attempts:
            delay = (
                policy.first_pause * 2 ** (failure_count - 1) * random.uniform(0.5, 1)
            )
        elif failure_count == policy.attempts and self._openings < policy.max_openings:
            self._openings += 1
            delay = policy.cool_down
            logger.warning(
                "%d calls failed in a row; pausing for %.0f s", failure_count, delay
            )
        else:
            raise StoreUnavailable(
                f"gave up after {failure_count} calls: {error!r}"
            ) from error
        policy.sleep(max(delay, min(get_retry_after_seconds(error), policy.max_pause)))
