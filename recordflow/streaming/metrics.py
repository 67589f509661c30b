"""Persistent streaming metrics: one small file per micro-batch, named by batch ID.

A batch replayed after a restart overwrites its own file, so it is counted once in any total.
Spark reports a batch's progress just after committing it. If a job is killed in between, the
missing metrics are recovered the next time the stream starts; see `recover_batch_metrics`.
"""

import json
import logging
import uuid
from collections import Counter
from threading import Event
from urllib.parse import unquote

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import (
    StreamingQueryListener,
    StreamingQueryProgress,
)

from recordflow.scratch import temporary_folder
from recordflow.sources.filesystem import Location
from recordflow.sources.store import Warehouse

METRICS_FOLDER = "stream_metrics"
# Observation names a query can use to report rule failure counts and a warning message to log.
FAILURES, WARNINGS = "failures", "warnings"

_BATCH_METRICS_SCHEMA = """
    stream string, portion bigint, started_at timestamp, seconds double, input_rows bigint,
    state_rows bigint, watermark timestamp, failures map<string, bigint>
"""

logger = logging.getLogger(__name__)


class MetricsListener(StreamingQueryListener):
    """Persists the batch metrics of the stream `name` and accumulates this run's `failures`."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._warehouse = warehouse
        self._name = name
        self._run = None
        self.failures: Counter[str] = Counter()
        self.has_ended = Event()

    def onQueryStarted(self, event) -> None:
        if self._run is None and event.name == self._warehouse.progress_of(self._name):
            self._run = event.runId

    def onQueryProgress(self, event) -> None:
        if (
            event.progress.runId == self._run
            and "addBatch" in event.progress.durationMs
        ):
            self.record(event.progress)

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run:
            self._warehouse.spark.streams.removeListener(self)
            self.has_ended.set()

    def record(self, progress: StreamingQueryProgress) -> None:
        observed = progress.observedMetrics
        failures = observed[FAILURES].asDict() if FAILURES in observed else {}
        self.failures.update(failures)
        if any(failures.values()):
            logger.warning("%s: failures per rule: %s", self._name, failures)
        if WARNINGS in observed and observed[WARNINGS][0]:
            logger.warning("%s", observed[WARNINGS][0])
        metrics = {
            "started_at": progress.timestamp,
            "seconds": progress.batchDuration / 1000,
            "input_rows": progress.numInputRows,
            "state_rows": sum(state.numRowsTotal for state in progress.stateOperators),
            "watermark": progress.eventTime.get("watermark"),
            "failures": failures,
        }
        _store(self._warehouse, self._name, progress.batchId, metrics)


def recover_batch_metrics(
    warehouse: Warehouse, name: str, stream_df: DataFrame
) -> None:
    """Write the metrics of the last committed micro-batch of `stream_df` if they are missing.

    The batch is replayed from a copy of the checkpoint into a no-op sink, so its counts are exact
    but its timings are those of the replay. If its input files are gone, or the stream is stateful
    (a replay would have to copy all its state), the batch is recorded without counts.
    """
    spark = warehouse.spark
    checkpoint_dir = warehouse.progress_of(name)
    commit_paths = Location(spark, checkpoint_dir).glob("commits/[0-9]*")
    last_batch_id = max(
        (int(path.rpartition("/")[2]) for path in commit_paths), default=None
    )
    if last_batch_id is None:
        return
    metrics_file = _batch_metrics_file(warehouse, name, last_batch_id)
    if metrics_file.exists() and metrics_file.size():
        return
    if not Location(spark, f"{checkpoint_dir}/state").exists():
        try:
            MetricsListener(warehouse, name).record(
                _replay_batch(stream_df, checkpoint_dir, last_batch_id)
            )
            return
        except (StreamingQueryException, FileNotFoundError) as error:
            logger.warning(
                "%s: portion %d can't be read again: %s", name, last_batch_id, error
            )
    _store(warehouse, name, last_batch_id, {})


def read_batch_metrics(warehouse: Warehouse) -> DataFrame:
    """Return one row per micro-batch processed by any stream in the warehouse."""
    metrics_dir = Location(warehouse.spark, warehouse.path(METRICS_FOLDER))
    if not metrics_dir.exists():
        return warehouse.spark.createDataFrame([], _BATCH_METRICS_SCHEMA)
    metrics_df = warehouse.spark.read.json(
        metrics_dir.uri, _BATCH_METRICS_SCHEMA, recursiveFileLookup=True
    )
    return metrics_df.dropna(subset="portion")


def stream_totals(warehouse: Warehouse) -> DataFrame:
    """Aggregate each stream's runs: batches, duration, input and failed rows, and latest state.

    `uncounted` is the number of batches whose counts are unrecoverable and so missing from the sums.
    """
    failed_rows = F.aggregate(
        F.map_values("failures"), F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    by_stream = read_batch_metrics(warehouse).groupBy("stream")
    return by_stream.agg(
        F.count("*").alias("portions"),
        F.count_if(F.col("input_rows").isNull()).alias("uncounted"),
        F.sum("seconds").alias("seconds"),
        F.sum("input_rows").alias("input_rows"),
        F.sum(failed_rows).alias("failed_rows"),
        *(
            F.max_by(name, "portion").alias(name)
            for name in ("state_rows", "watermark")
        ),
    )


def _replay_batch(
    stream_df: DataFrame, checkpoint_dir: str, batch_id: int
) -> StreamingQueryProgress:
    """Rerun the last batch, `batch_id`, from a copy of the checkpoint that omits its commit."""
    spark = stream_df.sparkSession
    with temporary_folder(spark, "replay") as temp_dir:
        for subpath in ("offsets", "sources", f"commits/{batch_id - 1}"):
            if (original := Location(spark, f"{checkpoint_dir}/{subpath}")).exists():
                original.copy(f"{temp_dir}/{subpath}")
        query_metadata = json.dumps({"id": str(uuid.uuid4())})
        Location(spark, f"{temp_dir}/metadata").write(query_metadata.encode())
        # Trigger.Once stops after the uncommitted batch; other triggers would continue to new input.
        writer = stream_df.writeStream.format("noop").trigger(once=True)
        query = writer.start(checkpointLocation=temp_dir)
        query.awaitTermination()
    _require_batch_files(spark, checkpoint_dir, query.lastProgress)
    return query.lastProgress


def _require_batch_files(
    spark: SparkSession, checkpoint_dir: str, progress: StreamingQueryProgress
) -> None:
    """Raise if an input file of the batch is missing, since Spark skips it and undercounts rows."""
    for source_index, source in enumerate(json.loads(progress.json)["sources"]):
        end_offset = source["endOffset"]
        if (
            end_offset != source["startOffset"]
            and isinstance(end_offset, dict)
            and "logOffset" in end_offset
        ):
            log_offset = end_offset["logOffset"]
            log_glob = f"{checkpoint_dir}/sources/{source_index}/{{{log_offset},{log_offset}.compact}}"
            files_df = spark.read.json(log_glob, "path string, batchId long").filter(
                f"batchId = {log_offset}"
            )
            for file in files_df.toLocalIterator():
                if not Location(spark, unquote(file["path"])).exists():
                    raise FileNotFoundError(file["path"])


def _store(warehouse: Warehouse, name: str, batch_id: int, metrics: dict) -> None:
    payload = {"stream": name, "portion": batch_id, **metrics}
    _batch_metrics_file(warehouse, name, batch_id).write(json.dumps(payload).encode())


def _batch_metrics_file(warehouse: Warehouse, name: str, batch_id: int) -> Location:
    return Location(
        warehouse.spark, warehouse.path(f"{METRICS_FOLDER}/{name}/{batch_id}.json")
    )
