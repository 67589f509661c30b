"""Tests for streams that crash between committing a micro-batch and reporting its metrics."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recordflow.sources.tables import Pace
from recordflow.streaming.metrics import FAILURES, MetricsListener, stream_totals
from recordflow.streaming.runner import Streams, await_stages


@pytest.fixture
def deliver(spark, warehouse, tmp_path, monkeypatch):
    """Return a helper that writes a file of keys, streams it to a table and counts null keys."""
    input_dir = tmp_path / "in"
    input_dir.mkdir()

    def run_stream(filename, keys, simulate_crash=False, transform=lambda df: df):
        pq.write_table(
            pa.table({"key": pa.array(keys, pa.int64())}), input_dir / filename
        )
        stream_df = spark.readStream.schema("key long").parquet(str(input_dir))
        observed_df = stream_df.observe(
            FAILURES, F.count_if(F.col("key").isNull()).alias("has_key")
        )
        with monkeypatch.context() as patch:
            if simulate_crash:
                patch.setattr(MetricsListener, "onQueryProgress", lambda *_: None)
            return await_stages(
                Streams(warehouse, Pace()).append("keys", transform(observed_df))
            )

    return run_stream


def collect_stream_totals(warehouse) -> tuple:
    count_columns = "portions", "uncounted", "input_rows", "failed_rows"
    return tuple(stream_totals(warehouse).select(*count_columns).first())


def test_restart_recovers_metrics_without_duplicating_rows(spark, warehouse, deliver):
    deliver("first", [1, None, None], simulate_crash=True)
    assert stream_totals(warehouse).isEmpty()
    deliver("second", [2, 3, 4, None], simulate_crash=True)
    assert collect_stream_totals(warehouse) == (1, 0, 3, 2)
    assert deliver("third", [5, None]) == {"has_key": 1}
    assert collect_stream_totals(warehouse) == (3, 0, 9, 4)
    assert spark.read.parquet(warehouse.path("keys")).count() == 9


def test_batch_with_deleted_files_is_marked_uncounted_and_stream_continues(
    warehouse, deliver, tmp_path
):
    deliver("first", [1, None], simulate_crash=True)
    (tmp_path / "in" / "first").unlink()
    deliver("second", [2, 3, None])
    assert collect_stream_totals(warehouse) == (2, 1, 3, 1)


def test_stateful_stream_preserves_state_and_marks_batch_uncounted(
    spark, warehouse, deliver
):
    deliver(
        "first", [1, 1], simulate_crash=True, transform=lambda df: df.dropDuplicates()
    )
    deliver("second", [1, 2], transform=lambda df: df.dropDuplicates())
    assert collect_stream_totals(warehouse) == (2, 1, 2, 0)
    assert spark.read.parquet(warehouse.path("keys")).count() == 2
