"""Live progress reporting for a running harvest.

Spark only reports a task to the driver once it finishes, which can take minutes. Each task
therefore writes its counts to a small file in a shared folder, and a driver thread sums them. Once
a batch is stored, its exact counts replace these estimates.
"""

import json
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import partial, reduce
from threading import Event, Lock, Thread
from typing import NamedTuple

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.enrich import ProgressTracker
from recordflow.plans.harvest.frontier import format_error_message, latest_error
from recordflow.sources.filesystem import read_files, write_file

REPORT_INTERVAL_SECONDS = 5.0

# PyArrow may be unable to access the folder, or a file may be read mid-write. Counts then lag.
_PROGRESS_IO_ERRORS = (OSError, ValueError)
_REPORT_SCHEMA = """
    total bigint, processed bigint, errors bigint, error_pct double, elapsed_seconds double,
    dois_per_hour double, last_error string,
    reports array<struct<elapsed_seconds double, processed bigint, errors bigint>>
"""


@dataclass(frozen=True)
class HarvestProgress:
    """A snapshot of how many `due` DOIs have been fetched and how many of those are `stored`."""

    due: int
    processed: int = 0
    errors: int = 0
    last_error: str = ""
    stored: int = 0
    seconds: float = 0.0

    @property
    def per_hour(self) -> float:
        return 3600 * self.processed / self.seconds if self.seconds else 0.0

    @property
    def error_pct(self) -> float:
        return 100 * self.errors / self.processed if self.processed else 0.0

    def __str__(self) -> str:
        return (
            f"{self.processed} of {self.due} DOIs in {self.seconds:.0f} s, {self.stored} stored, "
            f"{self.per_hour:.0f} per hour, {self.error_pct:.1f}% failed. {self.last_error}"
        ).strip()


def reports_to_dataframe(
    spark: SparkSession, reports: Sequence[HarvestProgress]
) -> DataFrame:
    """Return a single-row DataFrame with the latest report and the full report history."""
    latest = reports[-1]
    history = [(report.seconds, report.processed, report.errors) for report in reports]
    counts = (latest.due, latest.processed, latest.errors)
    timing = (latest.seconds, latest.per_hour)
    return spark.createDataFrame(
        [(*counts, latest.error_pct, *timing, latest.last_error, history)],
        _REPORT_SCHEMA,
    )


class _Counts(NamedTuple):
    processed: int = 0
    errors: int = 0
    last_error: str = ""

    def plus(self, other: "_Counts") -> "_Counts":
        last_error = other.last_error or self.last_error
        return _Counts(
            self.processed + other.processed, self.errors + other.errors, last_error
        )


class Monitor:
    """Reports progress at startup, every `interval` seconds, and after each stored batch."""

    def __init__(
        self,
        total: int,
        folder: str,
        report: Callable[[HarvestProgress], None],
        interval: float,
    ):
        self._due = total
        self._folder = folder
        self._report = report
        self._interval = interval
        self._instalment = 0
        self._stored = _Counts()
        self._under_way = {}
        self._started = time.monotonic()
        self._lock = Lock()

    @contextmanager
    def running(self) -> Iterator["Monitor"]:
        self._tell()
        with _run_periodically(self._interval, self._tell):
            yield self

    def watcher(self) -> ProgressTracker:
        """Return the tracker that tasks in the current batch use to count their fetches."""
        return partial(
            _track_task_counts, f"{self._folder}/{self._instalment}", self._interval / 2
        )

    def note_stored(self, results: DataFrame) -> None:
        exact_counts = results.agg(
            F.count("*"), F.count("error"), latest_error(format_error_message())
        ).first()
        with self._lock:
            self._stored, self._under_way = (
                self._stored.plus(_Counts(*exact_counts)),
                {},
            )
            self._instalment += 1
        self._tell()

    def _tell(self) -> None:
        with self._lock:
            with suppress(*_PROGRESS_IO_ERRORS):
                self._read_tasks()
            counts = reduce(_Counts.plus, self._under_way.values(), self._stored)
            elapsed_seconds = time.monotonic() - self._started
            self._report(
                HarvestProgress(
                    self._due, *counts, self._stored.processed, elapsed_seconds
                )
            )

    def _read_tasks(self) -> None:
        for task_file, content in read_files(f"{self._folder}/{self._instalment}"):
            # A retried task restarts from zero, so keep the highest counts seen.
            with suppress(*_PROGRESS_IO_ERRORS):
                previous_counts = self._under_way.get(task_file, _Counts())
                self._under_way[task_file] = max(
                    previous_counts, _Counts(*json.loads(content))
                )


@contextmanager
def _track_task_counts(
    folder: str, interval: float
) -> Iterator[Callable[[str, str | None], None]]:
    path, counts = f"{folder}/{TaskContext.get().partitionId()}", _Counts()

    def record_call(doi: str, error: str | None) -> None:
        nonlocal counts
        counts = counts.plus(
            _Counts(1) if error is None else _Counts(1, 1, f"DOI {doi}: {error}")
        )

    def write_counts() -> None:
        with suppress(*_PROGRESS_IO_ERRORS):
            write_file(path, json.dumps(counts).encode())

    with _run_periodically(interval, write_counts):
        yield record_call
    write_counts()


@contextmanager
def _run_periodically(interval: float, action: Callable[[], None]) -> Iterator[None]:
    def run_until_stopped() -> None:
        while not stop_event.wait(interval):
            action()

    stop_event = Event()
    thread = Thread(target=run_until_stopped, daemon=True)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
