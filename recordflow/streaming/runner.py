"""Helpers to start streaming queries, await their termination and collect their metrics."""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from recordflow.scratch import COMPRESSION
from recordflow.session import default_settings
from recordflow.sources.filesystem import Location
from recordflow.sources.store import Warehouse
from recordflow.sources.tables import Pace
from recordflow.streaming.metrics import MetricsListener, recover_batch_metrics

# Stream defaults, unless overridden in the Spark session. Most state never expires, so it is kept
# off-heap; session windows are merged within each partition before a hot key's rows are shuffled.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# Timeouts for each poll of a query, and for its final progress report after it terminates.
POLL_SECONDS, REPORT_SECONDS = 1, 60

_START_LOCK = Lock()


@dataclass
class StreamStage:
    """A running query and the listener that stores its metrics."""

    query: StreamingQuery
    recorder: MetricsListener
    on_end: Callable[[], None] = lambda: None

    def poll(self) -> bool:
        """Wait briefly and return whether the query has terminated. Raises if the query failed."""
        terminated = self.query.awaitTermination(POLL_SECONDS)
        if terminated:
            self.recorder.has_ended.wait(REPORT_SECONDS)
            self.on_end()
        return terminated


@dataclass(frozen=True)
class Streams:
    """Starts streaming queries, each checkpointed in the warehouse under its own name."""

    warehouse: Warehouse
    pace: Pace = Pace()

    def append(self, name: str, stream_df: DataFrame) -> StreamStage:
        """Append each row exactly once to the Parquet table `name`, which other streams can read."""
        writer = stream_df.writeStream.format("parquet").option(
            "path", self.warehouse.path(name)
        )
        return StreamStage(
            *self._start(name, stream_df, writer.option("compression", COMPRESSION))
        )

    def each_portion(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame], None],
        mode: str = "append",
    ) -> StreamStage:
        """Call `process_batch` on each micro-batch. It must be idempotent, as batches can be replayed.

        If the stream has never had any input, it is called with an empty batch so its tables exist.
        """
        spark = self.warehouse.spark

        def handle_empty_stream() -> None:
            if not Location(spark, self.warehouse.progress_of(name)).glob(
                "commits/[0-9]*"
            ):
                process_batch(spark.createDataFrame([], stream_df.schema))

        writer = stream_df.writeStream.outputMode(mode).foreachBatch(
            lambda batch_df, _: process_batch(batch_df)
        )
        return StreamStage(*self._start(name, stream_df, writer), handle_empty_stream)

    def _start(
        self, name: str, stream_df: DataFrame, writer: DataStreamWriter
    ) -> tuple[StreamingQuery, MetricsListener]:
        recover_batch_metrics(self.warehouse, name, stream_df)
        spark = self.warehouse.spark
        checkpoint_dir = self.warehouse.progress_of(name)
        configured_writer = writer.queryName(checkpoint_dir).option(
            "checkpointLocation", checkpoint_dir
        )
        listener = MetricsListener(self.warehouse, name)
        with _START_LOCK, default_settings(spark, STATE_STORE_SETTINGS):
            spark.streams.addListener(listener)
            try:
                return (
                    configured_writer.trigger(**self.pace.trigger_options()).start(),
                    listener,
                )
            except Exception:
                spark.streams.removeListener(listener)
                raise


def await_stages(*stages: StreamStage) -> dict[str, int]:
    """Await all stages and return this run's failure counts per rule. If a stage fails, stop all."""
    running = list(stages)
    try:
        while running:
            running = [stage for stage in running if not stage.poll()]
    finally:
        for stage in running:
            stage.query.stop()
    failure_counts = Counter()
    for stage in stages:
        failure_counts.update(stage.recorder.failures)
    return dict(failure_counts)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream of flat, narrow rows, emitting the first occurrence of each."""
    return deduplicate_before_shuffle(df).dropDuplicates()


def deduplicate_before_shuffle(df: DataFrame) -> DataFrame:
    """Deduplicate flat, narrow rows within each Arrow batch of a task.

    Streaming `dropDuplicates` has no map-side partial aggregation, so all duplicates of a row would
    otherwise be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
