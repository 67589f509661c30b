"""Helpers for order-independent row comparison and for running the SQL specs in DuckDB."""

import json
import math
from collections import Counter
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from recordflow.specs import sql_spec


def to_dicts(rows) -> list[dict]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that column names, column order and values match, ignoring row order.

    Floats are compared to nine significant digits.
    """
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, to_dicts(rows))) for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:2]}\nmissing: {missing[:2]}"


def input_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(
    statement: str, data_dir: str | None = None, **tables: pa.Table
) -> pa.Table:
    """Run SQL against the Parquet tables in `data_dir`; `tables` adds to or overrides them."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet") if data_dir else ():
            if path.stem not in tables:
                conn.read_parquet(str(path)).create_view(path.stem)
        for name, table in tables.items():
            conn.from_arrow(table).create(name)
        return conn.sql(statement).to_arrow_table()


def run_sql_spec(
    name: str, data_dir: str | None = None, **tables: pa.Table
) -> pa.Table:
    return run_sql(sql_spec(name), data_dir, **tables)


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Return the number of rows that tasks read from storage while `job` runs."""
    return _sum_task_metric(spark, job, "Input Metrics", "Records Read")


def rows_written(spark: SparkSession, job: Callable[[], object]) -> int:
    return _sum_task_metric(spark, job, "Output Metrics", "Records Written")


def rows_shuffled(spark: SparkSession, job: Callable[[], object]) -> int:
    return _sum_task_metric(
        spark, job, "Shuffle Write Metrics", "Shuffle Records Written"
    )


def bytes_shuffled(spark: SparkSession, job: Callable[[], object]) -> int:
    return _sum_task_metric(
        spark, job, "Shuffle Write Metrics", "Shuffle Bytes Written"
    )


def _sum_task_metric(
    spark: SparkSession, job: Callable[[], object], group: str, name: str
) -> int:
    """Sum a metric across all tasks, using an event log recorded only while `job` runs."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        log_location_args = jvm.scala.Option.empty(), jvm.java.net.URI(
            Path(log_dir).as_uri()
        )
        listener_class = jvm.org.apache.spark.scheduler.EventLoggingListener
        listener = listener_class(
            "events", *log_location_args, conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty(120_000)
        sc.addSparkListener(listener)
        try:
            job()
            sc.listenerBus().waitUntilEmpty(120_000)
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        with open(Path(log_dir, "events"), encoding="utf-8") as events:
            tasks = [
                json.loads(line)
                for line in events
                if "SparkListenerTaskEnd" in line[:40]
            ]
    task_metrics = (task["Task Metrics"] for task in tasks if "Task Metrics" in task)
    return sum(metrics[group][name] for metrics in task_metrics)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple((name, _normalize_value(item)) for name, item in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value
