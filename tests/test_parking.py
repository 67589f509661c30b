"""Tests for deferring requests to backlogged hosts, using synthetic registrants and publishers."""

import json
import uuid
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pytest

from recordflow.operators.enrich import CallLimits
from recordflow.plans.harvest.fetchers import Fetcher
from recordflow.plans.harvest.pacing import ROUND_SCHEMA, OfflineClock, Pacing
from recordflow.plans.harvest.parking import DEFERRED_BATCH_KEYS, DeferredStore
from recordflow.plans.harvest.runs import RESULTS_TABLE, Harvester
from tests.support import to_dicts


def make_redirecting_fetcher(call_log_dir) -> Fetcher:
    """Build a fake fetcher whose registrants redirect each DOI to the publisher named in it.

    A DOI ending in 0 gets one HTTP 429 before the redirect. Each request creates a file in
    `call_log_dir`.
    """
    call_log_dir.mkdir()

    def fetch(request, timeout):
        _, publisher, number = request["doi"].split("/")
        is_first_request = not any(call_log_dir.glob(f"{number}-*"))
        (call_log_dir / f"{number}-{uuid.uuid4().hex}").touch()
        if "is_referred" in request:
            return {"code": 200}
        if is_first_request and number.endswith("0"):
            return {"code": 429, "retry_after": 0}
        next_request = json.dumps(request | {"is_referred": True})
        return {"code": 302, "next_host": publisher, "next_request": next_request}

    class RedirectingFetcher(Fetcher):
        def connector(self):
            return lambda: fetch

    return RedirectingFetcher()


def test_backlogged_publisher_is_processed_in_batches_across_restart(
    spark, warehouse, tmp_path
):
    class InterruptingClock(OfflineClock):
        """Clock that interrupts the job at a host's 18th request."""

        def now(self, at_least=0):
            if at_least >= 170_000:
                raise InterruptedError("stopped halfway")
            return at_least

    dois = [
        f"r{number % 5}/{'large' if number % 4 else 'small'}/{number}"
        for number in range(60)
    ]
    dois_df = spark.createDataFrame(pa.table({"doi": dois}))
    results_table = warehouse.table(RESULTS_TABLE)
    policy = Pacing(10_000, shift_seconds=100, clock=OfflineClock())
    harvester = Harvester(
        make_redirecting_fetcher(tmp_path / "calls"), CallLimits(tasks=2), pacing=policy
    )
    interrupting_policy = replace(policy, clock=InterruptingClock())
    with pytest.raises(Exception, match="stopped halfway"):
        replace(harvester, limits=CallLimits(1, 1), pacing=interrupting_policy).run(
            dois_df, results_table
        )
    journal = warehouse.section(f"{RESULTS_TABLE}_queue").table("journal")
    assert any(tmp_path.glob(f"warehouse/*_queue/trails/{journal.version()}/*"))
    harvester.run(dois_df, results_table)

    expected = Counter()
    for doi in dois:
        registrant, publisher, _ = doi.split("/")
        attempt = 2 if doi.endswith("0") else 1
        expected.update([(doi, 1, registrant, 429)] * (attempt - 1))
        expected.update(
            [(doi, attempt, registrant, 302), (doi, attempt, publisher, 200)]
        )
    requests = harvester.queue_of(results_table).requests().collect()
    assert (
        Counter((row.doi, row.attempt, row.host, row.code) for row in requests)
        == expected
    )
    assert len(list((tmp_path / "calls").iterdir())) == len(requests)
    send_times = sorted(row.sent_ms for row in requests if row.host == "large")
    assert send_times == list(range(0, 450_000, 10_000))
    stored_rows = results_table.read().select("doi", "code").collect()
    assert sorted(stored_rows) == [(doi, 200) for doi in sorted(dois)]

    # After the shift that redirected the DOIs, only the rest of the interrupted batch is rewritten.
    assert (
        0
        < journal.appended_since(1).filter("kind = 'waiting'").count()
        < 2 * policy.per_shift
    )


def test_deferred_batch_with_uncommitted_ticket_is_never_loaded(spark, warehouse):
    base_row = {"kind": "waiting", "attempt": 2, "request": "{}"}
    rows = [
        base_row | {"host": "large" if n < 9 else "small", "doi": f"d{n}"}
        for n in range(17)
    ]
    pending_df = spark.createDataFrame(pa.Table.from_pylist(rows, ROUND_SCHEMA))
    host_counts_df = pending_df.groupBy("host").count().toDF("host", "waiting")
    deferred_store = DeferredStore(warehouse, lot_size=2)
    deferred_store.park(pending_df, host_counts_df)
    queue_df = spark.createDataFrame(
        deferred_store.park(pending_df, host_counts_df).toArrow()
    )

    kind_counts = Counter((row["host"], row["kind"]) for row in to_dicts(queue_df))
    assert kind_counts.pop(("small", "waiting")) == 8 and list(kind_counts) == [
        ("large", "ticket")
    ]
    loaded_df, remaining_df = deferred_store.call_up(
        queue_df, queue_df.select(DEFERRED_BATCH_KEYS).dropna()
    )
    assert (
        sorted(to_dicts(loaded_df), key=lambda row: row["doi"]) == rows[:9]
        and remaining_df.isEmpty()
    )

    retained_df, new_df = deferred_store.carry_over(
        pending_df, pending_df.select("doi")
    )
    assert (
        retained_df.isEmpty()
        and new_df.count() == 17
        and warehouse.table("parked").read().isEmpty()
    )
