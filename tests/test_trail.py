"""Test recovery from interrupted harvest rounds, using synthetic hosts and recorded pages."""

import json
import uuid
from collections import Counter
from contextlib import closing
from dataclasses import replace
from itertools import takewhile

import pyarrow as pa
import pytest

from recordflow.operators.enrich import CallLimits, AsyncCallPool
from recordflow.plans.harvest.fetchers import RecordedPages
from recordflow.plans.harvest.pacing import OfflineClock, Pacing, RoundScheduler
from recordflow.plans.harvest.runs import RESULTS_TABLE, Harvester
from recordflow.plans.harvest.trail import TaskJournal
from tests.support import assert_same_rows, run_sql_spec
from tests.test_host_queue import compute_request_delays


def test_retried_task_preserves_backoff_without_duplicate_requests(tmp_path):
    def fake_fetch(request, timeout):
        call_counts[request["doi"]] += 1
        if request["doi"] == "moved":
            return {"code": 302, "next_host": "other", "next_request": "{}"}
        return (
            {"code": 429, "retry_after": "120"}
            if request["doi"] == "busy"
            else {"code": 200}
        )

    def record_completion(doi, error):
        completed_dois.append(doi)

    def run_task():
        rows = [{"kind": "host", "host": "h", "not_before": 0}]
        base_entry = {"kind": "waiting", "host": "h", "attempt": 1}
        rows += [
            base_entry | {"doi": doi, "request": json.dumps({"doi": doi})}
            for doi in dois
        ]
        # Leave the journal unclosed to simulate losing the executor.
        journal = TaskJournal(str(tmp_path))
        rate_limit = Pacing(clock=OfflineClock())
        with closing(AsyncCallPool(fake_fetch, CallLimits())) as pool:
            yield from journal.replayed(record_completion)
            yield from RoundScheduler(
                pool, rate_limit, record_completion, journal.add
            ).work(journal.remaining(iter(rows)))

    dois = ["first", "moved", "busy", "last"]
    call_counts = Counter()
    completed_dois = []
    list(takewhile(lambda row: not row.get("pause_seconds"), run_task()))
    assert call_counts == {"first": 1, "moved": 1, "busy": 1}
    (tmp_path / "cut-off.json").write_text('{"request": {"doi": "last", "ho')

    completed_dois.clear()
    rows = list(run_task())
    requests = [row for row in rows if "sent_ms" in row]
    assert call_counts == {"first": 1, "moved": 1, "busy": 3, "last": 1}
    assert Counter(row["doi"] for row in requests) == call_counts and set(
        compute_request_delays(requests)
    ) == {0}
    final_dois = [row["doi"] for row in rows if row["kind"] == "final"]
    assert final_dois == completed_dois and sorted(final_dois) == [
        "busy",
        "first",
        "last",
    ]
    pending = [(row["doi"], row["host"]) for row in rows if row["kind"] == "waiting"]
    assert pending == [("moved", "other")]


def test_job_interrupted_mid_round_sends_and_logs_each_request_exactly_once(
    spark, warehouse, odd_tables, tmp_path
):
    class CountingFetcher(RecordedPages):
        def connector(self):
            connect = super().connector()

            def counting_fetch(request, timeout):
                (tmp_path / f"call-{uuid.uuid4().hex}").touch()
                return connect()(request, timeout)

            return lambda: counting_fetch

    class FailingClock(OfflineClock):
        def __init__(self, fail_at_ms):
            self.moment = fail_at_ms

        def now(self, at_least=0):
            if at_least >= self.moment:
                raise InterruptedError("stopped halfway")
            return at_least

    pages = [
        {
            "doi": f"d{i}",
            "final_url": f"x://host{i % 3}.example/",
            "status": 429 if i % 4 == 1 else 200,
            "headers": [("retry-after", "7")],
        }
        for i in range(30)
    ]
    rows_by_table = {
        "publisher_pages": pages,
        "registry_records": pages,
        "harvest_results": [],
    }
    tables = {
        name: pa.Table.from_pylist(rows_by_table[name], odd_tables[name].schema)
        for name in rows_by_table
    }
    pages_df, registry_df = (
        spark.createDataFrame(tables[name]) for name in list(rows_by_table)[:2]
    )
    results_table = warehouse.table(RESULTS_TABLE)
    rate_limit = Pacing(clock=OfflineClock())
    harvester = Harvester(
        CountingFetcher(pages_df), CallLimits(tasks=3), pacing=rate_limit
    )

    for round_id, fail_at_ms in enumerate((7_000, 20_000)):
        limits = CallLimits(batch_size=1, tasks=1)
        rate_limit = Pacing(clock=FailingClock(fail_at_ms))
        with pytest.raises(Exception, match="stopped halfway"):
            replace(harvester, limits=limits, pacing=rate_limit).work_off_backlog(
                registry_df, results_table
            )
        (journal_dir,) = tmp_path.glob(f"warehouse/*_queue/trails/{round_id}/*")
        (journal_dir / "cut-off.json").write_text(
            '{"request": {"doi": "d29", "host": "x"}, "aga'
        )
    assert 0 < results_table.read().count() < len(pages)
    harvester.work_off_backlog(registry_df, results_table)

    requests_df = harvester.queue_of(results_table).requests()
    assert_same_rows(
        requests_df.drop("sent_ms"), run_sql_spec("queued_requests", **tables)
    )
    assert set(compute_request_delays(requests_df)) == {0}
    assert len(list(tmp_path.glob("call-*"))) == requests_df.count()
    results_df = results_table.read().drop("s3_path", "last_harvested")
    assert_same_rows(results_df, run_sql_spec("frontier_fetches", **tables))
