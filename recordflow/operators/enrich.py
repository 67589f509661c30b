"""Batch keys and enrich rows by calling a slow external service from the executors."""

import math
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from contextlib import AbstractContextManager, closing, nullcontext
from dataclasses import dataclass
from itertools import islice
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from recordflow.scratch import checkpointed

BATCHES_PER_BUCKET = 100
ROWS_PER_CHUNK = 1000
TIMEOUT_ERROR = "timeout"

ServiceResponse = Mapping[str, Any]
ServiceCall = Callable[[Mapping[str, Any], float], ServiceResponse]
# Opened once per task, then invoked with the key and error (if any) of each completed call.
CallRecorder = Callable[[str, str | None], None]
ProgressTracker = Callable[[], AbstractContextManager[CallRecorder]]


class CallResult(NamedTuple):
    """The result of a call: a string-valued `answer`, or an `error` and its underlying exception."""

    answer: dict[str, str] | None = None
    error: str | None = None
    cause: Exception | None = None


@dataclass(frozen=True)
class CallLimits:
    """Concurrency and timeout limits for service calls.

    At most `tasks` * `batch_size` calls are in flight, each for at most `timeout` seconds. `tasks`
    defaults to one per cluster core. A timed-out call cannot be cancelled and keeps its thread. A
    task with more than `most_abandoned` such calls waits for them, and fails if they don't finish
    so that Spark retries it.
    """

    batch_size: int = 30
    tasks: int | None = None
    timeout: float = 60.0
    most_abandoned: int = 300

    def task_count(self, requests_df: DataFrame) -> int:
        return self.tasks or requests_df.sparkSession.sparkContext.defaultParallelism


def assign_batches(keys_df: DataFrame, key: str, batch_size: int) -> DataFrame:
    """Assign distinct keys to batches of at most `batch_size`, adding `batch_id` and `batch_size`.

    Keys are hashed into buckets of about 100 batches and numbered within each bucket. This avoids
    a global sort, leaves at most one partial batch per bucket, and produces the same batches
    regardless of input partitioning.
    """
    keys_df = checkpointed(keys_df)
    num_buckets = max(1, math.ceil(keys_df.count() / (batch_size * BATCHES_PER_BUCKET)))
    bucket = F.col("_bucket")
    position = F.row_number().over(Window.partitionBy(bucket).orderBy(key)) - 1
    return (
        keys_df.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(num_buckets)))
        .withColumn("batch_id", F.floor(position / batch_size) * num_buckets + bucket)
        .withColumn(
            "batch_size", F.count("*").over(Window.partitionBy(bucket, "batch_id"))
        )
        .select(*keys_df.columns, "batch_id", F.col("batch_size").cast("int"))
    )


def unwatched() -> AbstractContextManager[CallRecorder]:
    return nullcontext(lambda key, error: None)


def call_in_batches(
    requests_df: DataFrame,
    key: str,
    connect: Callable[[], ServiceCall],
    limits: CallLimits = CallLimits(),
    tracker: ProgressTracker = unwatched,
) -> DataFrame:
    """Make one call per request and return its string `key` with an `answer` map or an `error`.

    Each task runs `connect()` once and invokes the returned callable with a request's columns and
    the timeout. It keeps one batch of calls in flight and replaces each as soon as it completes,
    so a slow call does not block the others. An exception or timeout fails only that call. Calls
    are repeated every time the result is evaluated, so materialize it before use.
    """
    schema = pa.schema(
        {
            key: pa.string(),
            "answer": pa.map_(pa.string(), pa.string()),
            "error": pa.string(),
        }
    )

    def process_partition(rows: Iterator[dict]) -> Iterator[dict]:
        with closing(
            AsyncCallPool(connect(), limits)
        ) as pool, tracker() as record_call:
            for row, result in pool.slide_over(rows):
                record_call(row[key], result.error)
                yield {key: row[key], "answer": result.answer, "error": result.error}

    partitioned_df = requests_df.repartition(limits.task_count(requests_df), key)
    return map_partitions(partitioned_df, process_partition, schema)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    """Apply `func` to each partition, streaming its rows as dictionaries."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in batches for row in batch.to_pylist())
        while chunk := list(islice(results, ROWS_PER_CHUNK)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return df.mapInArrow(process_batches, from_arrow_schema(schema))


class AsyncCallPool:
    """A per-task pool of at most `batch_size` in-flight calls, each with its own deadline."""

    def __init__(self, call: ServiceCall, limits: CallLimits):
        self._call, self._limits = call, limits
        self._pool = ThreadPoolExecutor(limits.batch_size + limits.most_abandoned)
        self._running: dict[Future, tuple[float, Any]] = {}
        self._abandoned: set[Future] = set()

    def has_room(self) -> bool:
        return len(self._running) < self._limits.batch_size

    def start(self, request: Mapping[str, Any], context: Any) -> None:
        """Submit a call. `context` is returned alongside its result."""
        self._free_a_thread()
        deadline = time.monotonic() + self._limits.timeout
        self._running[self._pool.submit(self._attempt, request)] = deadline, context

    def ended(self, max_wait: float | None = None) -> list[tuple[Any, CallResult]]:
        """Return completed or timed-out calls, waiting up to `max_wait` seconds for the first."""
        if not self._running:
            time.sleep(max_wait or 0)
            return []
        time_left = next(iter(self._running.values()))[0] - time.monotonic()
        wait(
            self._running,
            time_left if max_wait is None else min(time_left, max_wait),
            FIRST_COMPLETED,
        )
        now, results = time.monotonic(), []
        for future, (deadline, context) in list(self._running.items()):
            if future.done():
                results.append((context, future.result()))
            elif deadline <= now:
                results.append((context, CallResult(error=TIMEOUT_ERROR)))
                self._abandoned.add(future)
            else:
                continue
            del self._running[future]
        return results

    def slide_over(self, requests: Iterable[dict]) -> Iterator[tuple[dict, CallResult]]:
        """Yield each request with its result, in completion order."""
        for request in requests:
            while not self.has_room():
                yield from self.ended()
            self.start(request, request)
        while self._running:
            yield from self.ended()

    def close(self) -> None:
        self._pool.shutdown(wait=False)

    def _free_a_thread(self) -> None:
        if len(self._abandoned) > self._limits.most_abandoned:
            self._abandoned = {
                future for future in self._abandoned if not future.done()
            }
        if len(self._abandoned) > self._limits.most_abandoned:
            self._abandoned = wait(self._abandoned, self._limits.timeout).not_done
        if len(self._abandoned) > self._limits.most_abandoned:
            raise RuntimeError(
                f"{len(self._abandoned)} calls of one task ignore their timeout."
            )

    def _attempt(self, request: Mapping[str, Any]) -> CallResult:
        try:
            fields = self._call(request, self._limits.timeout).items()
            return CallResult(
                {name: str(value) for name, value in fields if value is not None}
            )
        except TimeoutError as error:
            return CallResult(None, TIMEOUT_ERROR, error)
        except Exception as error:
            return CallResult(
                None, str(error) if error.args else type(error).__name__, error
            )
