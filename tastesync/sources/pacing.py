"""Send a task's requests to many hosts concurrently, with per-host rate limiting.

All clock values are in milliseconds.
"""

import heapq
import math
import time
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import dataclass, field
from itertools import count
from typing import Any, NamedTuple, Protocol

from tastesync.sources.client_errors import get_retry_after_seconds, status_of

# A request is a row of the caller's table, with ``url``, ``host`` and ``attempt_no``.
Request = Mapping[str, Any]
Fetch = Callable[[Request], tuple[int | None, bytes | None]]

_TOO_MANY_REQUESTS = 429


class RateLimit(NamedTuple):
    """At most ``burst + per_second * t`` requests in any window of ``t`` seconds."""

    per_second: float = 10.0
    burst: int = 10


@dataclass(frozen=True)
class Politeness:
    """Rate limit, retry and concurrency settings for crawling.

    Each host is limited to ``rate``, unless overridden in ``host_rates``. A request that is
    throttled, hits a server error or gets no response is tried up to ``attempts`` times, backing
    off at least n times ``retry_seconds`` after the n-th attempt. A task has up to ``connections``
    requests in flight, of which a slow host can tie up at most ``host_connections``.

    If a host responds with ``Retry-After``, the task pauses requests to it for that long, capped
    at ``max_rest_seconds``. Requests to other hosts continue in the meantime.
    """

    rate: RateLimit = RateLimit()
    host_rates: Mapping[str, RateLimit] = field(default_factory=dict)
    attempts: int = 3
    retry_seconds: float = 1.0
    connections: int = 64
    host_connections: int = 4
    max_rest_seconds: float = 60.0

    def __post_init__(self):
        if any(
            r.per_second <= 0 or r.burst < 1
            for r in (self.rate, *self.host_rates.values())
        ):
            raise ValueError(
                "a rate must be positive and allow at least one request at a time"
            )
        if min(self.attempts, self.connections, self.host_connections) < 1:
            raise ValueError("there must be at least one attempt and one connection")

    def rate_of(self, host: str) -> RateLimit:
        return self.host_rates.get(host, self.rate)


class Clock(Protocol):
    def now(self) -> int: ...

    def wait(self, futures: Collection[Future], deadline: float) -> None:
        """Block until a future completes or ``deadline``, which may be infinite, is reached."""


class WallClock:
    """Monotonic time since the Unix epoch, unaffected by system clock adjustments."""

    def __init__(self):
        self._offset = time.time() - time.monotonic()

    def now(self) -> int:
        return int(1000 * (time.monotonic() + self._offset))

    def wait(self, futures: Collection[Future], deadline: float) -> None:
        timeout_seconds = (
            None if deadline == math.inf else max(deadline - self.now(), 0) / 1000
        )
        if futures:
            wait(futures, timeout_seconds, FIRST_COMPLETED)
        else:
            time.sleep(timeout_seconds)


class SimulatedClock:
    """A clock for dry runs that starts at 0, treats responses as instant and never sleeps."""

    def __init__(self):
        self._now = 0

    def now(self) -> int:
        return self._now

    def wait(self, futures: Collection[Future], deadline: float) -> None:
        if futures:
            wait(futures)
        else:
            self._now = math.ceil(deadline)


class TokenBucket:
    """A token bucket for one of ``n_shares`` equal shares of a rate limit.

    Its state is the time at which it was last empty. It starts empty, so that a task replacing a
    failed one does not send a second burst.
    """

    def __init__(self, rate: RateLimit, n_shares: int, now: int):
        self._refill_time = 1000 * n_shares / rate.per_second
        self._capacity = rate.burst // n_shares
        self._empty_at = float(now)

    def next_token_at(self) -> float:
        return self._empty_at + self._refill_time

    def take(self, now: int) -> None:
        min_empty_at = now - self._capacity * self._refill_time
        self._empty_at = max(self._empty_at, min_empty_at) + self._refill_time

    def rest_until(self, resume_at: float) -> None:
        """Issue no tokens before ``resume_at``, and accumulate none for a burst afterwards."""
        self._empty_at = max(self._empty_at, resume_at)


@dataclass
class _HostState:
    bucket: TokenBucket
    waiting: list[tuple[float, int, dict]] = field(default_factory=list)
    n_under_way: int = 0
    due_at: float = math.inf


class RateLimitedSender:
    """Sends requests, each with a ``host``, that host's ``n_shares`` and a ``weight`` in bytes.

    Read-ahead is limited to ``window_bytes``, so memory stays bounded however many requests a
    host has.
    """

    def __init__(
        self, fetch: Fetch, clock: Clock, politeness: Politeness, window_bytes: int
    ):
        self._fetch = fetch
        self._clock = clock
        self._politeness = politeness
        self._room = window_bytes
        self._hosts: dict[str, _HostState] = {}
        self._due: list[tuple[float, int, _HostState]] = []
        self._under_way: dict[Future, dict] = {}
        self._tickets = count()

    def send_all(self, requests: Iterator[dict]) -> Iterator[dict]:
        """Yield every attempt with its ``sent_ms``, ``status``, ``content`` and ``is_last``."""
        with ThreadPoolExecutor(self._politeness.connections) as pool:
            while True:
                while self._room > 0 and (request := next(requests, None)):
                    self._room -= request["weight"]
                    self._enqueue(request | {"attempt_no": 1}, self._clock.now())
                next_due = self._send_due(pool)
                if not self._under_way and next_due == math.inf:
                    return
                self._clock.wait(self._under_way.keys(), next_due)
                yield from map(self._finish, [f for f in self._under_way if f.done()])

    def _enqueue(self, request: dict, not_before: float) -> None:
        if request["host"] not in self._hosts:
            rate = self._politeness.rate_of(request["host"])
            bucket = TokenBucket(rate, request["n_shares"], self._clock.now())
            self._hosts[request["host"]] = _HostState(bucket)
        host = self._hosts[request["host"]]
        heapq.heappush(host.waiting, (not_before, next(self._tickets), request))
        self._reschedule(host)

    def _reschedule(self, host: _HostState) -> None:
        due_at = math.inf
        if host.waiting and host.n_under_way < self._politeness.host_connections:
            due_at = max(host.bucket.next_token_at(), host.waiting[0][0])
        if due_at < host.due_at:
            host.due_at = due_at
            heapq.heappush(self._due, (due_at, next(self._tickets), host))

    def _send_due(self, pool: ThreadPoolExecutor) -> float:
        """Submit all due requests and return the next due time.

        Returns infinity if nothing is queued or sending more requires a response first.
        """
        while self._due and len(self._under_way) < self._politeness.connections:
            if self._due[0][0] > (now := self._clock.now()):
                return self._due[0][0]
            due_at, _, host = heapq.heappop(self._due)
            if due_at == host.due_at:
                request = heapq.heappop(host.waiting)[-1] | {"sent_ms": now}
                self._under_way[pool.submit(self._fetch, request)] = request
                host.bucket.take(now)
                host.n_under_way += 1
                host.due_at = math.inf
                self._reschedule(host)
        return math.inf

    def _finish(self, future: Future) -> dict:
        request = self._under_way.pop(future)
        error = future.exception()
        status, content = future.result() if error is None else (status_of(error), None)
        host = self._hosts[request["host"]]
        attempt_no = request["attempt_no"]
        host.n_under_way -= 1
        is_retryable = status in (None, _TOO_MANY_REQUESTS) or 500 <= status < 600
        if (
            is_retryable
            and error is not None
            and (retry_after := get_retry_after_seconds(error))
        ):
            cooldown_ms = 1000 * min(retry_after, self._politeness.max_rest_seconds)
            host.bucket.rest_until(self._clock.now() + cooldown_ms)
            host.due_at = math.inf
        is_last = not is_retryable or attempt_no == self._politeness.attempts
        if is_last:
            self._room += request["weight"]
            self._reschedule(host)
        else:
            backoff_ms = 1000 * self._politeness.retry_seconds * attempt_no
            self._enqueue(
                request | {"attempt_no": attempt_no + 1}, self._clock.now() + backoff_ms
            )
        return request | {"status": status, "content": content, "is_last": is_last}
