"""Tests for the persistent per-host request queue, using synthetic responses and pages."""

import io
import json
import time
import uuid
from collections import defaultdict
from contextlib import closing
from dataclasses import replace
from email import message_from_string
from itertools import pairwise
from threading import Event
from urllib.request import HTTPSHandler, build_opener
from urllib.response import addinfourl

import pyarrow as pa
import pytest

from recordflow.operators.enrich import CallLimits, AsyncCallPool
from recordflow.plans.harvest import pacing as pacing_module
from recordflow.plans.harvest.fetchers import (
    PLACEHOLDER_RESOLVER,
    HttpFetcher,
    RecordedPages,
)
from recordflow.plans.harvest.frontier import frontier
from recordflow.plans.harvest.pacing import (
    Clock,
    OfflineClock,
    Pacing,
    RoundScheduler,
    HostUnreachableError,
)
from recordflow.plans.harvest.queries import harvest_host_queue
from recordflow.plans.harvest.runs import CONTENT_TABLE, RESULTS_TABLE, Harvester
from recordflow.sources.store import Table
from tests.support import assert_same_rows, to_dicts, run_sql_spec
from tests.test_harvest import collect_sorted_dois, stop_once_stored, works


def compute_request_delays(requests_df) -> list[int]:
    """Return the milliseconds between each request's host becoming available and its send time."""
    available_at = defaultdict(int)
    attempts = defaultdict(int)
    delays = []
    for request in sorted(
        to_dicts(requests_df), key=lambda request: request["sent_ms"]
    ):
        delays.append(request["sent_ms"] - available_at[request["host"]])
        available_at[request["host"]] = request["sent_ms"] + max(
            100, 1000 * request["pause_seconds"]
        )
        assert request["attempt"] >= attempts[request["doi"]]
        attempts[request["doi"]] = request["attempt"]
    return delays


def make_rate_limited_resolver(log_dir, num_rejections: int, retry_after: str):
    """Return a fetcher whose fake resolver responds with 429 at first, then redirects.

    Each request's arrival time is recorded in its own file under `log_dir`.
    """
    log_dir.mkdir()

    class FakeHTTPSHandler(HTTPSHandler):
        def https_open(self, request):
            status, headers = 200, ""
            if request.host == "doi.example":
                status = 302
                headers = f"location: https://site{request.selector[-1]}.example/"
                if len(list(log_dir.glob("doi.example-*"))) < num_rejections:
                    status = 429
                    headers = f"retry-after: {retry_after}"
            (log_dir / f"{request.host}-{uuid.uuid4().hex}").write_text(
                str(time.time())
            )
            response = addinfourl(
                io.BytesIO(), message_from_string(headers), "", status
            )
            response.msg = ""
            return response

    return HttpFetcher(
        f"{log_dir}/pages",
        PLACEHOLDER_RESOLVER,
        opener=lambda: build_opener(FakeHTTPSHandler),
    )


def run_shift(call, queue_sizes: dict, policy: Pacing):
    def generate_rows():
        for host, size in queue_sizes.items():
            yield {"kind": "host", "host": host, "not_before": 0}
            entry = {"kind": "waiting", "host": host, "attempt": 1}
            for i in range(size):
                yield entry | {
                    "doi": f"{host}/{i}",
                    "request": json.dumps({"host": host}),
                }

    with closing(AsyncCallPool(call, CallLimits())) as pool:
        yield from RoundScheduler(pool, policy, lambda *_: None).work(generate_rows())


def test_sample_requests_follow_per_host_rate_limits(spark, sample_dir):
    requests_df = harvest_host_queue(spark, sample_dir)
    assert_same_rows(
        requests_df.drop("sent_ms"), run_sql_spec("queued_requests", sample_dir)
    )
    assert set(compute_request_delays(requests_df)) == {0}


def test_interrupted_queue_resumes_with_attempt_counts_and_backoff(
    spark, warehouse, odd_tables, monkeypatch
):
    def make_page(index):
        retry_after = [None, "0", "7", "soon", "999999"][index % 5]
        return {
            "doi": f"d{index}",
            "final_url": ["x://Hot.example/a", "x://hot.example:1", "x://b", None][
                index % 4
            ],
            "status": [200, 429, 200, 503, 404, None, 200][index % 7],
            "headers": [("retry-after", retry_after)],
            "failure": "reset" if index % 11 == 0 else None,
        }

    def fail_tagged_append(table, df, tag=None):
        if tag:
            raise InterruptedError
        return original_append(table, df, tag)

    rows = {
        "publisher_pages": list(map(make_page, range(64))),
        "registry_records": [{"doi": f"D{i}"} for i in range(66)],
        "harvest_results": [],
    }
    tables = {
        name: pa.Table.from_pylist(rows[name], odd_tables[name].schema) for name in rows
    }
    pages_df, works_df = (
        spark.createDataFrame(tables[name]) for name in list(rows)[:2]
    )
    policy = Pacing(shift_seconds=1, clock=OfflineClock())
    harvester = Harvester(RecordedPages(pages_df), CallLimits(tasks=2), pacing=policy)
    results = warehouse.table(RESULTS_TABLE)
    original_append = Table.append

    with pytest.raises(InterruptedError):
        harvester.work_off_backlog(works_df, results, report=stop_once_stored)
    requested_dois = set(collect_sorted_dois(harvester.queue_of(results).requests()))
    assert (
        set(collect_sorted_dois(results.read())) <= requested_dois
        and 0 < len(requested_dois) < 66
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", fail_tagged_append)
        harvester.work_off_backlog(works_df, results)
    replace(harvester, limits=CallLimits(tasks=3)).work_off_backlog(works_df, results)

    requests_df = harvester.queue_of(results).requests()
    assert_same_rows(
        requests_df.drop("sent_ms"), run_sql_spec("queued_requests", **tables)
    )
    assert set(compute_request_delays(requests_df)) == {0}
    stored_df = results.read().drop("s3_path", "last_harvested")
    assert_same_rows(stored_df, run_sql_spec("frontier_fetches", **tables))


def test_long_backoff_drops_no_dois_and_rate_limit_holds_across_tasks(
    spark, warehouse, tmp_path
):
    class AcceleratedClock(Clock):
        """Clock that runs 60 times faster than real time."""

        def now(self, at_least=0):
            return max(int(60_000 * time.time()), at_least)

        def seconds_until(self, moment):
            return max(moment - self.now(), 0) / 60_000

    dois = [f"{i}-{i % 2}" for i in range(40)]
    results = warehouse.table("results")
    fetcher = make_rate_limited_resolver(tmp_path / "web", 1, "120")
    policy = Pacing(spacing_ms=1_800, clock=AcceleratedClock())
    harvester = Harvester(fetcher, CallLimits(tasks=8), pacing=policy)
    fetched_df = harvester.run(works(spark, *dois), results, name="nightly")
    assert sorted(fetched_df.select("doi", "code").collect()) == [
        (doi, 200) for doi in sorted(dois)
    ]
    assert_same_rows(
        harvester.run(works(spark, "new"), results, name="nightly"), results.read()
    )

    def read_arrival_times(host):
        return sorted(
            float(path.read_text()) for path in (tmp_path / "web").glob(f"{host}-*")
        )

    rejected_at, *resolved_times = read_arrival_times("doi.example")
    assert resolved_times[0] - rejected_at >= 1.99 and len(resolved_times) == 40
    request_log = to_dicts(harvester.queue_of(results).requests().orderBy("sent_ms"))
    for host in ("doi.example", "site0.example", "site1.example"):
        send_times = [
            request["sent_ms"] for request in request_log if request["host"] == host
        ]
        assert all(later - earlier >= 1_800 for earlier, later in pairwise(send_times))
        # Skip the first arrival: a task's first request also starts a thread and may be late.
        _, *arrivals = read_arrival_times(host)
        assert len(arrivals) == len(send_times) - 1
        assert arrivals[-1] - arrivals[0] >= 0.03 * (len(arrivals) - 2)


def test_paused_host_leaves_dois_pending_and_keeps_old_content(
    spark, warehouse, tmp_path
):
    fetcher = make_rate_limited_resolver(
        tmp_path / "web", 99, "Fri, 01 Jan 2100 00:00:00 GMT"
    )
    harvester = Harvester(fetcher, CallLimits(tasks=1), pacing=Pacing(time_limit=600))
    works_df = works(spark, "a1", "b1", "c1")
    results = warehouse.table(RESULTS_TABLE)
    content = warehouse.table(CONTENT_TABLE)
    assert harvester.work_off_backlog(works_df, results).isEmpty()
    assert frontier(works_df, results.read()).count() == 3

    content.replace(works(spark, "old"))
    for _ in range(2):
        harvester.refresh_content(works_df, content)
    assert collect_sorted_dois(content.read()) == ["old"]
    assert harvester.queue_of(content).requests().select("pause_seconds").collect() == [
        (86_400,)
    ]


def test_slow_call_and_paused_host_do_not_block_other_hosts():
    other_hosts_done = Event()

    def call(request, timeout):
        is_in_time = request["host"] != "slow" or other_hosts_done.wait(20)
        return {
            "code": 429 if request["host"] == "busy" else 200 if is_in_time else 500
        }

    rows = []
    for row in run_shift(
        call, {"busy": 5, "slow": 2, "quick": 30}, Pacing(10, shift_seconds=50)
    ):
        rows.append(row)
        if row.get("doi") == "quick/29":
            other_hosts_done.set()
    completed = [row for row in rows if row["kind"] == "final"]
    assert [row["host"] for row in completed] == ["quick"] * 30 + ["slow"] * 2
    assert {row["answer"]["code"] for row in completed} == {"200"}
    assert all(b["sent_ms"] - a["sent_ms"] >= 10 for a, b in pairwise(completed[:30]))
    assert sorted(row["attempt"] for row in rows if row["kind"] == "waiting") == [
        1,
        1,
        1,
        1,
        2,
    ]


def test_task_loads_hosts_as_capacity_allows_and_requeues_unsent_requests(monkeypatch):
    monkeypatch.setattr(pacing_module, "MOST_HELD", 7)
    queue_sizes = {"hot": 100} | {f"host{i}": 3 for i in range(50)}
    policy = Pacing(10_000, shift_seconds=100, clock=OfflineClock())
    kinds = [
        row["kind"] for row in run_shift(lambda *_: {"code": 200}, queue_sizes, policy)
    ]
    assert [kinds.count(kind) for kind in ("host", "final", "waiting")] == [51, 180, 70]


def test_unreachable_host_fails_without_rate_limit_delay():
    def call(request, timeout):
        raise HostUnreachableError("unknown name")

    rows = list(run_shift(call, {"nowhere": 5}, Pacing(clock=OfflineClock())))
    assert [(row["sent_ms"], row["error"]) for row in rows[:5]] == [
        (0, "unknown name")
    ] * 5
