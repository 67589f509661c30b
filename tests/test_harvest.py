import gzip
import io
import time
import uuid
from collections import Counter
from contextlib import closing
from dataclasses import dataclass
from email import message_from_string
from itertools import islice, pairwise
from pathlib import Path
from threading import Barrier, Event
from urllib.request import HTTPSHandler, build_opener
from urllib.response import addinfourl

import pytest

from recordflow.cli import discover_queries
from recordflow.operators.enrich import CallLimits, AsyncCallPool, call_in_batches
from recordflow.plans.harvest import queries
from recordflow.plans.harvest.fetchers import (
    PLACEHOLDER_RESOLVER,
    Fetcher,
    FetchError,
    HttpFetcher,
)
from recordflow.plans.harvest.runs import CONTENT_TABLE, RESULTS_TABLE, Harvester
from tests.support import assert_same_rows, to_dicts, run_sql_spec

QUERIES = discover_queries()


@dataclass(frozen=True)
class RecordingStub(Fetcher):
    """Stub fetcher that records each call in a file and fails for DOIs ending in 3."""

    folder: Path

    def connector(self):
        folder = self.folder

        def fetch(request, timeout):
            (folder / uuid.uuid4().hex).write_text(request["doi"])
            if request["doi"].endswith("3"):
                raise FetchError("refused")
            return {"code": 200, "elapsed": "fast"}

        return lambda: fetch

    def calls(self):
        return Counter(path.read_text() for path in self.folder.iterdir())


@pytest.fixture
def tally(tmp_path_factory):
    return RecordingStub(tmp_path_factory.mktemp("calls"))


@pytest.fixture
def results(warehouse):
    return warehouse.table(RESULTS_TABLE)


def works(spark, *dois):
    return spark.createDataFrame([(doi,) for doi in dois], "doi string")


def stop_once_stored(progress):
    if progress.stored:
        raise InterruptedError


def make_fake_opener(responses):
    """Return an opener factory that serves canned responses in order for each URL or host."""

    class FakeHTTPSHandler(HTTPSHandler):
        def https_open(self, request):
            queued = responses.get(request.full_url) or responses.get(request.host)
            if not queued:
                raise ConnectionResetError("reset")
            status, headers, body = queued.pop(0) if len(queued) > 1 else queued[0]
            response = addinfourl(
                io.BytesIO(body), message_from_string(headers), request.full_url, status
            )
            response.msg = ""
            return response

    return lambda: build_opener(FakeHTTPSHandler)


def collect_sorted_dois(df):
    return sorted(row.doi for row in df.collect())


@pytest.mark.parametrize(
    "name, statement",
    [
        ("harvest_capped_run", "frontier_fetches"),
        ("harvest_backlog", "frontier_fetches"),
        ("harvest_stream", "frontier_fetches"),
        ("harvest_with_retries", "retry_fetches"),
        ("harvested_content", "registry_fetches"),
    ],
)
def test_replayed_harvest_returns_one_result_per_doi(spark, data_dir, name, statement):
    rows = to_dicts(QUERIES[name](spark, data_dir))
    for row in rows:
        for column in ("s3_path", "last_harvested"):
            assert (row.pop(column) is None) == (row["error"] is not None)
    assert_same_rows(rows, run_sql_spec(statement, data_dir))


def test_batches_cover_the_frontier(spark, data_dir):
    batches = QUERIES["frontier_batches"](spark, data_dir)
    assert_same_rows(batches.select("doi"), run_sql_spec("harvest_frontier", data_dir))


def test_capped_runs_fetch_next_dois_and_named_runs_are_idempotent(
    spark, results, tally
):
    works_df = works(spark, "D5", "d4", "d3", "d2", "d1", "D1", None)
    harvester = Harvester(tally)
    assert collect_sorted_dois(
        harvester.run(works_df, results, limit=3, name="first")
    ) == ["d1", "d2", "d3"]
    assert collect_sorted_dois(
        harvester.run(works_df, results, limit=3, name="first")
    ) == ["d1", "d2", "d3"]
    assert collect_sorted_dois(harvester.run(works_df, results, limit=3)) == [
        "d4",
        "d5",
    ]
    assert collect_sorted_dois(harvester.run(works_df, results, limit=3)) == []
    assert (
        tally.calls()
        == Counter(collect_sorted_dois(results.read()))
        == Counter(["d1", "d2", "d3", "d4", "d5"])
    )
    assert collect_sorted_dois(
        Harvester(tally, retry_failed=True).run(works_df, results)
    ) == ["d3"]


def test_interrupted_backlog_resumes_without_refetching(spark, results, tally):
    dois = [f"d{i}" for i in range(40)]
    harvester = Harvester(tally, CallLimits(batch_size=4, tasks=2))
    reports = []
    with pytest.raises(InterruptedError):
        harvester.work_off_backlog(
            works(spark, *dois), results, instalment_size=14, report=stop_once_stored
        )
    stored_dois = collect_sorted_dois(results.read())
    resumed_df = harvester.work_off_backlog(
        works(spark, *dois), results, 14, reports.append
    )

    assert 0 < len(stored_dois) < len(dois) and sorted(
        stored_dois + collect_sorted_dois(resumed_df)
    ) == sorted(dois)
    assert tally.calls() == Counter(dois)
    last = reports[-1]
    assert len(reports) > 1 and last.processed == last.due == len(dois) - len(
        stored_dois
    )
    assert (
        last.errors
        == sum(doi.endswith("3") for doi in collect_sorted_dois(resumed_df))
        > 0
    )
    assert last.per_hour > 0 and str(last).endswith("3: refused")
    assert harvester.work_off_backlog(works(spark, *dois), results).isEmpty()


def test_batch_calls_run_concurrently_and_fail_independently(spark):
    def connect():
        all_started = Barrier(4, timeout=5)

        def call(request, timeout):
            all_started.wait()
            if request["doi"] == "hangs":
                time.sleep(30)
            return {"inverse": 1 / len(request["doi"]), "unknown": None}

        return call

    limits = CallLimits(batch_size=4, tasks=1, timeout=2)
    responses_df = call_in_batches(
        works(spark, "a", "bb", "", "hangs"), "doi", connect, limits
    )
    assert {row.doi: row.answer or row.error for row in responses_df.collect()} == {
        "a": {"inverse": "1.0"},
        "bb": {"inverse": "0.5"},
        "": "division by zero",
        "hangs": "timeout",
    }


def test_http_fetcher_follows_redirects_and_stores_pages(spark, tmp_path):
    # Canned responses replace real network calls.
    responses = {
        "https://doi.example/10.1/a%23b": (
            302,
            "location: https://site.example/a",
            b"",
        ),
        "https://site.example/a": (200, "content-type: text/html", b"<p>A paper</p>"),
        "https://doi.example/10.1/blocked": (403, "", b"Solve the CAPTCHA"),
        "https://doi.example/10.1/file": (302, "location: file:///some/file", b""),
        "https://doi.example/10.1/loop": (301, "location: loop", b""),
    }

    opener = make_fake_opener({url: [response] for url, response in responses.items()})
    fetcher = HttpFetcher(str(tmp_path), PLACEHOLDER_RESOLVER, opener=opener)
    works_df = works(
        spark, "10.1/a#b", "10.1/blocked", "10.1/down", "10.1/file", "10.1/loop"
    )
    paper, blocked, down, file, loop = sorted(
        Harvester(fetcher).fetch(works_df).collect()
    )

    assert (paper.code, paper.resolved_url) == (200, "https://site.example/a")
    assert (paper.content_type, paper.is_soft_block, paper.error) == (
        "text/html",
        False,
        None,
    )
    assert gzip.decompress(Path(paper.s3_path).read_bytes()) == b"<p>A paper</p>"
    assert (blocked.code, blocked.is_soft_block, blocked.error) == (403, True, None)
    assert (down.code, down.s3_path, down.last_harvested, down.error) == (
        None,
        None,
        None,
        "reset",
    )
    assert (
        file.error.startswith("redirected off the web")
        and loop.error == "too many redirects"
    )


def test_live_harvest_stores_a_page_for_every_pending_doi(
    spark, odd_dir, tmp_path, settings, monkeypatch
):
    monkeypatch.delattr(Harvester, "run")
    settings(
        {
            queries.RESOLVER_SETTING: "https://own.example/",
            queries.PAGES_SETTING: str(tmp_path),
        }
    )
    opener = make_fake_opener({"own.example": [(200, "", b"A paper")]})
    fetched_df = queries.live_page_harvest(spark, odd_dir, opener)
    assert_same_rows(
        fetched_df.select("doi"), run_sql_spec("harvest_frontier", odd_dir)
    )
    pages = [Path(row.s3_path) for row in fetched_df.collect()]
    assert sorted(pages) == sorted(tmp_path.glob("*/*.html.gz"))
    assert {gzip.decompress(page.read_bytes()) for page in pages} == {b"A paper"}


def test_slow_call_in_every_batch_does_not_block_other_calls():
    release_slow_calls = Event()

    def call(request, timeout):
        return {"in_time": request["number"] % 30 > 0 or release_slow_calls.wait(20)}

    with closing(AsyncCallPool(call, CallLimits())) as pool:
        completed = pool.slide_over({"number": i} for i in range(600))
        assert all(request["number"] % 30 for request, _ in islice(completed, 580))
        release_slow_calls.set()
        assert [outcome.answer for _, outcome in completed] == [
            {"in_time": "True"}
        ] * 20


def test_task_fails_when_hung_calls_exceed_limit(spark):
    limits = CallLimits(batch_size=2, tasks=1, timeout=0.1, most_abandoned=3)
    hanging_df = call_in_batches(
        works(spark, *"abcdef"), "doi", lambda: lambda *_: time.sleep(5), limits
    )
    with pytest.raises(Exception, match="4 calls of one task ignore their timeout"):
        hanging_df.collect()


def test_interrupted_refresh_keeps_old_content_and_resumes(spark, warehouse, tally):
    content = warehouse.table(CONTENT_TABLE)
    harvester = Harvester(tally, CallLimits(tasks=2))
    dois = [f"D{i}" for i in range(20)]
    harvester.refresh_content(works(spark, "old"), content)
    with pytest.raises(InterruptedError):
        harvester.refresh_content(works(spark, *dois), content, 10, stop_once_stored)
    assert (
        collect_sorted_dois(content.read()) == ["old"]
        and 1 < tally.calls().total() < 21
    )
    harvester.refresh_content(works(spark, *dois), content)
    assert collect_sorted_dois(content.read()) == sorted(dois)
    assert tally.calls() == Counter([*dois, "old"])


def test_progress_is_reported_while_batch_is_running(spark, results, tmp_path):
    release_file, reports = tmp_path / "release", []

    class BlockingFetcher(Fetcher):
        def connector(self):
            def fetch(request, timeout):
                while request["doi"] == "slow" and not release_file.exists():
                    time.sleep(0.05)
                return {"code": 1 // len(request["doi"])}

            return lambda: fetch

    def on_progress(progress):
        reports.append(progress)
        if progress.processed == 2:
            release_file.touch()

    harvester = Harvester(BlockingFetcher(), CallLimits(tasks=1), report_seconds=0.2)
    harvester.work_off_backlog(
        works(spark, "a", "", "slow"), results, report=on_progress
    )
    counts = [(report.processed, report.errors, report.stored) for report in reports]
    assert counts == sorted(counts) and (counts[0], counts[-1]) == (
        (0, 0, 0),
        (3, 1, 3),
    )
    assert reports[counts.index((2, 1, 0))].last_error.startswith("DOI : ")
    time.sleep(0.5)
    assert len(reports) == len(counts)


def test_final_progress_report_is_exact(spark, odd_dir):
    (last,) = queries.harvest_live_progress(spark, odd_dir).collect()
    fetches = to_dicts(run_sql_spec("frontier_fetches", odd_dir))
    failures = {
        f"DOI {row['doi']}: {row['error']}"
        for row in fetches
        if row["error"] is not None
    }
    assert (last.total, last.processed, last.errors) == (
        len(fetches),
        len(fetches),
        len(failures),
    )
    assert (
        last.last_error in failures
        and last.error_pct == 100 * last.errors / last.processed
    )
    assert last.dois_per_hour == 3600 * last.processed / last.elapsed_seconds
    assert last.reports[0][1:] == (0, 0) and last.reports[-1] == (
        last.elapsed_seconds,
        *last[1:3],
    )
    assert all(
        0 <= later[0] - earlier[0] <= 10 for earlier, later in pairwise(last.reports)
    )
