"""Tests that an unreachable host fails fast and is still rate limited after it recovers."""

import json
import socket
from itertools import pairwise

import pytest

from recordflow.operators.enrich import CallLimits
from recordflow.plans.harvest.fetchers import PLACEHOLDER_RESOLVER, Fetcher, HttpFetcher
from recordflow.plans.harvest.outage import probe_unreachable_hosts
from recordflow.plans.harvest.pacing import OfflineClock, Pacing, HostUnreachableError
from recordflow.plans.harvest.runs import RESULTS_TABLE, Harvester

TEN_REQUESTS_PER_SHIFT = Pacing(1000, shift_seconds=10, clock=OfflineClock())


class UnreachableHost(Fetcher):
    """Fake fetcher whose host is unreachable until the file at `recovery_marker` exists."""

    def __init__(self, recovery_marker):
        self.mended = recovery_marker

    def connector(self):
        recovery_marker = self.mended

        def fetch(request, timeout=None):
            if not recovery_marker.exists():
                raise HostUnreachableError(f"no way to {request['doi']}")
            return {"code": 200}

        return lambda: fetch

    def locator(self):
        return self.connector()


def harvest(spark, warehouse, fetcher, num_dois, **options):
    dois_df = spark.range(num_dois).selectExpr("'10.1/' || id AS doi")
    results_table = warehouse.table(RESULTS_TABLE)
    harvester = Harvester(fetcher, CallLimits(tasks=3), pacing=TEN_REQUESTS_PER_SHIFT)
    rows = harvester.work_off_backlog(dois_df, results_table, **options).collect()
    assert sorted(row.doi for row in rows) == sorted(
        row.doi for row in dois_df.collect()
    )
    return rows, results_table, harvester.queue_of(results_table).requests().collect()


def test_unreachable_host_fails_fast_and_every_doi_is_attempted(
    spark, warehouse, tmp_path
):
    rows, results_table, _ = harvest(
        spark, warehouse, UnreachableHost(tmp_path / "mended"), 300
    )
    assert all(row.error == f"no way to {row.doi}" for row in rows)
    assert results_table.version() <= 5


def test_recovered_host_is_rate_limited(spark, warehouse, tmp_path):
    def restore_host(progress):
        if progress.stored:
            (tmp_path / "mended").touch()

    rows, _, requests = harvest(
        spark, warehouse, UnreachableHost(tmp_path / "mended"), 40, report=restore_host
    )
    send_times = sorted(request.sent_ms for request in requests if request.code == 200)
    assert (
        20
        < len(send_times)
        == sum(row.code == 200 for row in rows)
        < 40
        == len(requests)
    )
    assert {later - earlier for earlier, later in pairwise(send_times)} == {1000}


def test_probe_returns_rows_unchanged_from_first_success_onward():
    def resolve_host(request):
        if request["doi"] != "b":
            raise HostUnreachableError("unknown name")

    rows = [
        {"host": "h", "doi": doi, "request": json.dumps({"doi": doi})} for doi in "abc"
    ]
    first, *rest = probe_unreachable_hosts(
        iter(rows), resolve_host, TEN_REQUESTS_PER_SHIFT, lambda *_: None
    )
    assert (first["kind"], first["error"], rest) == ("final", "unknown name", rows[1:])


def test_dns_lookup_and_http_request_raise_same_error(tmp_path, monkeypatch):
    def raise_dns_error(*_):
        raise socket.gaierror(-2, "Name or service not known")

    monkeypatch.setattr(socket, "getaddrinfo", raise_dns_error)
    for name in ("http_proxy", "https_proxy"):
        monkeypatch.setenv(name, "")
    fetcher = HttpFetcher(str(tmp_path), PLACEHOLDER_RESOLVER)
    request = {"doi": "10.1/a"}
    with pytest.raises(HostUnreachableError) as request_error:
        fetcher.connector()()(request, 5)
    with pytest.raises(HostUnreachableError) as lookup_error:
        fetcher.locator()()(request)
    assert str(lookup_error.value) == str(request_error.value)

    monkeypatch.setenv("https_proxy", "http://proxy.example")
    assert fetcher.locator()()(request) is None
