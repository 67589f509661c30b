"""Per-host rate limiting and request scheduling for one task in a host queue round.

Rows are partitioned by host, so a single task decides when each host is next called and the request
rate is independent of the number of tasks. Each task processes its hosts concurrently.
"""

import heapq
import json
import math
import time
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa

from recordflow.operators.enrich import AsyncCallPool, CallRecorder, CallResult

# HTTP statuses that trigger a backoff: Too Many Requests and Service Unavailable.
THROTTLE_CODES = ("429", "503")
# A task loads additional hosts only while it has fewer than this many DOIs buffered.
MOST_HELD = 100_000

# Row kinds in a round, in order: host state, a pending DOI, a request whose DOI was requeued,
# a request that produced its DOI's final result, and a reference to a batch of deferred DOIs.
HOST = "host"
WAITING = "waiting"
INTERIM = "interim"
FINAL = "final"
TICKET = "ticket"
ROUND_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "host": pa.string(),
        "not_before": pa.int64(),
        "tranches": pa.int64(),
        "lot": pa.int64(),
        "doi": pa.string(),
        "attempt": pa.int32(),
        "request": pa.string(),
        "sent_ms": pa.int64(),
        "answer": pa.map_(pa.string(), pa.string()),
        "error": pa.string(),
        "pause_seconds": pa.int32(),
    }
)

# Resolves a request's host without sending it anything, or raises `HostUnreachableError`.
HostProbe = Callable[[Mapping], None]


class HostUnreachableError(Exception):
    """Raised when a call fails before sending anything, so it consumes no rate limit slot."""


class Clock:
    """A wall clock in epoch milliseconds, so backoffs stay valid across tasks and restarts."""

    def now(self, min_ms: int = 0) -> int:
        return max(time.time_ns() // 1_000_000, min_ms)

    def seconds_until(self, timestamp_ms: int) -> float:
        return max(timestamp_ms - self.now(), 0) / 1000


class OfflineClock(Clock):
    """A virtual clock for replay: starts at 0, calls take no time, and waits only advance it."""

    def now(self, min_ms: int = 0) -> int:
        return min_ms

    def seconds_until(self, timestamp_ms: int) -> float:
        return 0


@dataclass(frozen=True)
class Pacing:
    """Cluster-wide rate limit and retry settings, applied per host.

    Requests to a host start `spacing_ms` apart, unless overridden in `spacings`, with at most
    `connections` in flight. A throttled response triggers a backoff of its Retry-After value, or
    `default_pause` seconds, capped at `longest_pause`. The DOI is requeued, for up to `attempts`
    attempts in total.

    All state is persisted after each round of `shift_seconds`. No round starts more than
    `time_limit` seconds into a run; any remaining DOIs stay pending.
    """

    spacing_ms: int = 100
    attempts: int = 3
    connections: int = 1
    default_pause: int = 60
    longest_pause: int = 86_400
    shift_seconds: float = 300.0
    time_limit: float = math.inf
    spacings: Mapping[str, int] = field(default_factory=dict)
    clock: Clock = Clock()

    def __post_init__(self):
        settings = (
            self.spacing_ms,
            self.attempts,
            self.connections,
            *self.spacings.values(),
        )
        if min(*settings, self.shift_seconds) <= 0:
            raise ValueError(
                f"Spacings, attempts, connections and shifts must be positive: {self}"
            )

    def pause_for(self, retry_after: str) -> int:
        backoff_seconds = (
            int(retry_after) if retry_after.isdecimal() else self.default_pause
        )
        return min(backoff_seconds, self.longest_pause)

    @property
    def per_shift(self) -> int:
        """The maximum number of requests to a single host in one round."""
        min_spacing_ms = min([self.spacing_ms, *self.spacings.values()])
        return math.ceil(1000 * self.shift_seconds / min_spacing_ms)


@dataclass
class _HostBacklog:
    """Pending DOIs and rate limit state for one host."""

    state: dict
    waiting: deque
    free_at: int
    paused_until: int = 0
    in_flight: int = 0


class RoundScheduler:
    """Schedules requests for a task's hosts and emits the request rows and resulting queue state.

    A response with `next_host` and `next_request` is a redirect. Its DOI is requeued under the
    target host, so redirect targets are rate limited like any other host.

    `on_complete` is called with each completed request, the DOI's requeued row (if any), and the
    time at which the host is next available.
    """

    def __init__(
        self,
        window: AsyncCallPool,
        pacing: Pacing,
        record_call: CallRecorder,
        on_complete: Callable[[dict, dict | None, int], None] = lambda *_: None,
    ):
        self._window = window
        self._pacing = pacing
        self._clock = pacing.clock
        self._note = record_call
        self._record = on_complete
        self._lines: dict[str, _HostBacklog] = {}
        self._turns: list[tuple[int, str]] = []
        self._ends = time.monotonic() + pacing.shift_seconds
        self._has_sent = False
        self._held = 0

    def work(self, rows: Iterator[dict]) -> Iterator[dict]:
        """Run one round. `rows` must be grouped by host, with each host's state row first."""
        for host, host_rows in groupby(rows, itemgetter("host")):
            state = next(host_rows)
            pending = deque(islice(host_rows, 3 * self._pacing.per_shift))
            yield from host_rows
            self._lines[host] = _HostBacklog(state, pending, state["not_before"])
            self._held += len(pending)
            yield from self._review(host)
            while self._held >= MOST_HELD:
                yield from self._advance()
        while self._lines:
            yield from self._advance()

    def _advance(self) -> Iterator[dict]:
        """Send the requests that are due, then wait for a response or the next scheduled slot."""
        timeout = None
        while self._turns and self._window.has_room() and not timeout:
            scheduled_ms, host = heapq.heappop(self._turns)
            backlog = self._lines.get(host)
            if backlog is None or backlog.free_at != scheduled_ms:
                continue
            if self._may_ask(backlog):
                timeout = self._clock.seconds_until(scheduled_ms) or self._send(
                    host, backlog
                )
            yield from self._review(host)
        for (entry, sent_ms), outcome in self._window.ended(timeout):
            yield from self._receive(entry, sent_ms, outcome)
            yield from self._review(entry["host"])

    def _may_ask(self, backlog: _HostBacklog) -> bool:
        delay = self._clock.seconds_until(backlog.free_at)
        fits_in_round = delay < self._ends - time.monotonic() or not (
            delay or self._has_sent
        )
        return (
            bool(backlog.waiting)
            and backlog.in_flight < self._pacing.connections
            and fits_in_round
        )

    def _review(self, host: str) -> Iterator[dict]:
        """Schedule the host's next request or, if it is done for this round, emit its state."""
        backlog = self._lines[host]
        if self._may_ask(backlog):
            heapq.heappush(self._turns, (backlog.free_at, host))
        elif not backlog.in_flight:
            self._held -= len(self._lines.pop(host).waiting)
            yield backlog.state | {"not_before": backlog.free_at}
            yield from backlog.waiting

    def _send(self, host: str, backlog: _HostBacklog) -> None:
        entry = backlog.waiting.popleft()
        sent_ms = self._clock.now(backlog.free_at)
        backlog.free_at, backlog.in_flight = (
            sent_ms + self._spacing(host),
            backlog.in_flight + 1,
        )
        self._held, self._has_sent = self._held - 1, True
        self._window.start(json.loads(entry["request"]), (entry, sent_ms))

    def _receive(
        self, entry: dict, sent_ms: int, outcome: CallResult
    ) -> Iterator[dict]:
        backlog = self._lines[entry["host"]]
        response = outcome.answer or {}
        backoff_seconds = 0
        next_entry = None
        backlog.in_flight -= 1
        if response.get("code") in THROTTLE_CODES:
            backoff_seconds = self._pacing.pause_for(response.get("retry_after", ""))
            backlog.paused_until = max(
                backlog.paused_until, self._clock.now(sent_ms) + 1000 * backoff_seconds
            )
            if entry["attempt"] < self._pacing.attempts:
                next_entry = entry | {"attempt": entry["attempt"] + 1}
        elif "next_host" in response:
            next_entry = entry | {
                "host": response["next_host"],
                "request": response["next_request"],
            }
        elif isinstance(outcome.cause, HostUnreachableError):
            if backlog.free_at == sent_ms + self._spacing(entry["host"]):
                backlog.free_at = sent_ms
        backlog.free_at = max(backlog.free_at, backlog.paused_until)

        outcome_fields = {
            "answer": outcome.answer,
            "error": outcome.error,
            "pause_seconds": backoff_seconds,
        }
        request_row = (
            entry
            | outcome_fields
            | {"kind": INTERIM if next_entry else FINAL, "sent_ms": sent_ms}
        )
        self._record(request_row, next_entry, backlog.free_at)
        yield request_row
        if not next_entry:
            self._note(entry["doi"], outcome.error)
        elif next_entry["host"] == entry["host"]:
            backlog.waiting.append(next_entry)
            self._held += 1
        else:
            yield next_entry

    def _spacing(self, host: str) -> int:
        return self._pacing.spacings.get(host, self._pacing.spacing_ms)
