"""Tests for scheduled feeds: the run log, and consistency across restarts and micro-batches."""

import os
from collections import defaultdict
from contextlib import suppress
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from recordflow.plans.works import FEEDS, REGISTRY
from recordflow.plans.works.queries import feed_run_log
from recordflow.plans.works.schedule import ScheduledFeed
from recordflow.plans.works.upkeep import read_stored_works
from recordflow.sources.store import Table
from recordflow.sources.tables import Pace
from recordflow.streaming.feeds import read_landing
from tests.brute_force import assign_record_ids, build_landing_rows
from tests.support import assert_same_rows, to_dicts, input_rows, run_sql_spec


def weekly_runs(data_dir: str) -> list[dict]:
    file_tables = []
    record_tables = {}
    file_ids_by_feed = {}
    for feed in FEEDS:
        feed_files = pq.read_table(f"{data_dir}/{feed.table('files')}.parquet")
        file_tables.append(
            feed_files.append_column("feed", pa.repeat(feed.name, len(feed_files)))
        )
        landing_rows = build_landing_rows(to_dicts(feed_files), feed.files)
        undated_records = assign_record_ids(landing_rows).append_column(
            "landed_at", pa.nulls(len(landing_rows))
        )
        record_tables[feed.table("records")] = undated_records
        file_ids_by_feed[feed.name] = landing_rows["file_id"].to_pylist()
    delivered_records = [
        row
        | {
            "feed": row["source"],
            "file_id": file_ids_by_feed[row["source"]][row["record_id"]],
        }
        for row in to_dicts(run_sql_spec("arrivals", **record_tables))
    ]
    tables = {"delivered_files": pa.concat_tables(file_tables)}
    tables["delivered_records"] = pa.Table.from_pylist(delivered_records)
    return to_dicts(run_sql_spec("weekly_runs", **tables))


def test_run_log_matches_sql_spec_on_sample_data(spark, sample_dir):
    assert_same_rows(feed_run_log(spark, sample_dir), weekly_runs(sample_dir))


def test_results_are_unaffected_by_restarts_batching_and_old_mtimes(
    warehouse, odd_dir, tmp_path, monkeypatch
):
    def write_then_interrupt(table, df, label, layout):
        """Interrupt the job once per table after a write, starting with the second micro-batch."""
        path = original_write(table, df, label, layout)
        if (
            label != "compacted"
            and table.version() > 1
            and table.path not in interrupted_paths
        ):
            interrupted_paths.add(table.path)
            raise InterruptedError
        return path

    original_write = Table._write
    interrupted_paths = set()
    files_by_week = defaultdict(list)
    monkeypatch.setattr(Table, "_write", write_then_interrupt)
    monkeypatch.setattr(Table, "tidy", Table.compact)
    files = input_rows(odd_dir, "registry_files")
    for file in files:
        files_by_week[
            file["arrived_at"].date() - timedelta(file["arrived_at"].weekday())
        ].append(file)

    scheduled_feed = ScheduledFeed(REGISTRY, warehouse, Pace(files=5))
    for week_index, week_start in enumerate(sorted(files_by_week)):
        (tmp_path / "in" / str(week_start)).mkdir(parents=True)
        for file in files_by_week[week_start]:
            path = tmp_path / "in" / str(week_start) / f"{file['file_id']}.json"
            path.write_bytes(file["body"].encode())
            os.utime(path, (0, 10**9 - week_index * 10**8))
        while True:
            with suppress(InterruptedError):
                scheduled_feed.run(str(tmp_path / "in"), str(week_start))
                break
    scheduled_feed.run(str(tmp_path / "in"), "nothing new")

    assert len(interrupted_paths) == 6 and warehouse.table(
        "registry_log"
    ).read().count() > len(files_by_week)
    assert all(
        warehouse.table(f"registry_{name}").superseded() for name in ("seen", "log")
    )
    expected_runs = [
        list(run.values()) for run in weekly_runs(odd_dir) if run["feed"] == "registry"
    ]
    assert sorted(scheduled_feed.log().collect()) == sorted(
        (str(run[1]), *run[2:]) for run in expected_runs
    )
    landing_rows = build_landing_rows(files, REGISTRY.files)
    assert_same_rows(read_landing(REGISTRY, warehouse).drop("landed_at"), landing_rows)
    expected_works = run_sql_spec(
        "registry_works", registry_records=assign_record_ids(landing_rows)
    )
    assert_same_rows(read_stored_works(REGISTRY, warehouse), expected_works)
