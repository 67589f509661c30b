"""A persistent queue that rate limits each host cluster-wide and retries throttled requests.

Work runs in rounds of a few minutes. Each round is a single journal write containing its requests
and the state needed by the next round: the pending DOIs with their attempt counts, and the earliest
time each host may be called again. The running round also writes task journals (see `trail`), so
backoffs survive job interruptions and task failures. A DOI only gets a result from a request that
was actually made.

Each host's DOIs are stored in chunks (the `tranche` column) of about one round's requests. A round
reads only the next chunk per host, so a skewed host with a third of all DOIs neither overloads a
task nor gets rescanned every round. The same applies to DOIs redirected to a host; see `parking`.
Unreachable hosts need no rate limit, so their chunks are spread across all tasks; see `outage`.
"""

import logging
import time
from collections.abc import Iterator
from contextlib import closing

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from recordflow.operators.enrich import (
    CallLimits,
    AsyncCallPool,
    ProgressTracker,
    map_partitions,
    unwatched,
)
from recordflow.operators.joins import skew_join, semi_join, anti_join
from recordflow.operators.unions import union_all
from recordflow.plans.harvest.fetchers import Fetcher, to_harvest_results
from recordflow.plans.harvest.outage import GROWTH_FACTOR, probe_unreachable_hosts
from recordflow.plans.harvest.pacing import (
    FINAL,
    HOST,
    MOST_HELD,
    ROUND_SCHEMA,
    WAITING,
    Pacing,
    RoundScheduler,
)
from recordflow.plans.harvest.parking import DEFERRED_BATCH_KEYS, DeferredStore
from recordflow.plans.harvest.progress import Monitor
from recordflow.plans.harvest.trail import TaskJournal, recover_interrupted_round
from recordflow.scratch import temporary_folder, materialize_to_parquet
from recordflow.sources.filesystem import Location, is_task_accessible
from recordflow.sources.store import Table, Warehouse

_CHUNK_KEYS = ["host", "tranche"]

logger = logging.getLogger(__name__)


class HostQueue:
    """A per-host request queue backed by tables in `warehouse`. Supports one job at a time."""

    def __init__(
        self,
        warehouse: Warehouse,
        fetcher: Fetcher,
        pacing: Pacing,
        limits: CallLimits = CallLimits(),
    ):
        self._state = warehouse
        self._fetcher = fetcher
        self._pacing = pacing
        self._limits = limits
        self._journal = warehouse.table("journal")
        self._backlog = warehouse.table("backlog", "struct(host, tranche)")
        self._parking = DeferredStore(warehouse, pacing.per_shift)

    def work_off(
        self, dois: DataFrame, results: Table, monitor: Monitor | None = None
    ) -> bool:
        """Fetch distinct DOIs, append each one's final result, and return whether all completed.

        Attempt counts of pending DOIs and host backoffs carry over from earlier runs.
        """
        if self._trails().exists():
            self._journal.append(
                recover_interrupted_round(self._trails().uri, self._last_shift())
            )
        deadline = time.monotonic() + self._pacing.time_limit
        last_round = self._last_shift()
        if self._journal.exists() and not self._receipt().exists():
            dois = anti_join(dois, self._settle(last_round, results), ["doi"])
        if not results.exists():
            results.append(to_harvest_results(last_round.limit(0)))

        queue_state = self._enqueue(dois, last_round)
        while True:
            with temporary_folder(self._state.spark, "shift") as temp_dir:
                hosts = materialize_to_parquet(
                    _summarise_host_state(queue_state), temp_dir
                )
                pending_hosts = hosts.where("tranches + waiting > 0 OR lot IS NOT NULL")
                aggregates = F.min("not_before"), F.max("waiting"), F.max("unreached")
                next_ready_ms, max_pending, max_unreachable = pending_hosts.agg(
                    *aggregates
                ).first()
                if next_ready_ms is None:
                    return True
                delay = self._pacing.clock.seconds_until(next_ready_ms)
                if time.monotonic() + delay > deadline:
                    logger.warning(
                        "DOIs stay queued; the next host is free in %.0f s.", delay
                    )
                    return False
                if max_pending > self._parking.most_waiting:
                    queue_state = self._parking.park(queue_state, hosts)
                    hosts = materialize_to_parquet(
                        _summarise_host_state(queue_state), temp_dir
                    )
                time.sleep(self._pacing.clock.seconds_until(next_ready_ms))
                tracker = monitor.watcher() if monitor else unwatched
                build_round = (
                    self._outage_shift
                    if max_unreachable and self._fetcher.locator()
                    else self._shift
                )
                queue_state = self._journal.append(
                    build_round(hosts, queue_state, tracker)
                )
            stored_results = self._settle(queue_state, results)
            if monitor:
                monitor.note_stored(stored_results)

    def requests(self) -> DataFrame:
        """Return every request so far, with its send time and the backoff its response required."""
        rounds = self._journal.read() if self._journal.exists() else self._last_shift()
        code = F.col("answer")["code"].try_cast("int").alias("code")
        sent_requests = rounds.where(F.col("sent_ms").isNotNull())
        return sent_requests.select(
            "doi", "attempt", "host", "sent_ms", code, "error", "pause_seconds"
        )

    def _last_shift(self) -> DataFrame:
        if not self._journal.exists():
            return self._state.spark.createDataFrame(
                [], from_arrow_schema(ROUND_SCHEMA)
            ).limit(0)
        return self._journal.appended_since(self._journal.version() - 1)

    def _enqueue(self, dois: DataFrame, last_round: DataFrame) -> DataFrame:
        """Write new DOIs to the backlog in chunks and return the first round's input state."""
        pending = semi_join(last_round.where(F.col("kind") == WAITING), dois, ["doi"])
        deferred, new_dois = self._parking.carry_over(
            last_round, anti_join(dois, pending, ["doi"])
        )
        requests = self._fetcher.requests(new_dois)
        request_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias(
            "request"
        )
        with temporary_folder(self._state.spark, "enqueue") as temp_dir:
            host = self._fetcher.host().alias("host")
            entries = materialize_to_parquet(
                requests.select(host, "doi", request_json), temp_dir
            )
            num_chunks = F.greatest(
                F.floor(F.count("*") / self._pacing.per_shift), F.lit(1)
            )
            with_counts = skew_join(
                entries,
                entries.groupBy("host").agg(num_chunks.alias("count")),
                ["host"],
            )
            chunk_id = F.pmod(F.xxhash64("doi"), "count").alias("tranche")
            self._backlog.replace(
                with_counts.select("host", chunk_id, "doi", "request")
            )
        chunk_counts = self._backlog.read().select(
            "host", (F.col("tranche") + 1).alias("tranches")
        )
        backoffs = last_round.where(F.col("kind") == HOST).select("host", "not_before")
        return union_all([pending, deferred, backoffs, chunk_counts])

    def _shift(
        self, hosts: DataFrame, queue_state: DataFrame, tracker: ProgressTracker
    ) -> DataFrame:
        client_factory = self._fetcher.connector()
        pacing = self._pacing
        limits = self._limits
        task_journal_dir = (
            self._trails().uri if is_task_accessible(self._trails().uri) else None
        )

        def fetch_partition(rows: Iterator[dict]) -> Iterator[dict]:
            task_journal = TaskJournal(
                task_journal_dir
                and f"{task_journal_dir}/{TaskContext.get().partitionId()}"
            )
            pool = AsyncCallPool(client_factory(), limits)
            with closing(pool), closing(task_journal), tracker() as record_call:
                yield from task_journal.replayed(record_call)
                yield from RoundScheduler(
                    pool, pacing, record_call, task_journal.add
                ).work(task_journal.remaining(rows))

        # Refill a short host queue from its oldest deferred batch or, if none, its next chunk.
        needs_refill = F.col("waiting") < pacing.per_shift
        batches = hosts.where(needs_refill).select(DEFERRED_BATCH_KEYS).dropna()
        restored, batch_refs = self._parking.call_up(queue_state, batches)
        needs_chunk = needs_refill & F.col("lot").isNull() & (F.col("tranches") > 0)
        remaining_chunks = F.col("tranches") - needs_chunk.cast("int")
        chunks_to_load = hosts.where(needs_chunk).select(
            "host", remaining_chunks.alias("tranche")
        )
        new_entries = self._backlog.matching(chunks_to_load, _CHUNK_KEYS).drop(
            "tranche"
        )
        host_states = hosts.select(
            "host", "not_before", remaining_chunks.alias("tranches")
        )
        rows = union_all(
            [
                host_states.withColumn("kind", F.lit(HOST)),
                queue_state.where(F.col("kind") == WAITING),
                restored,
                new_entries.withColumns({"kind": F.lit(WAITING), "attempt": F.lit(1)}),
            ]
        )
        partitioned = rows.repartition(limits.task_count(rows), "host")
        sort_keys = ["host", F.col("kind") != HOST, F.desc("attempt"), "doi"]
        return map_partitions(
            partitioned.sortWithinPartitions(*sort_keys), fetch_partition, ROUND_SCHEMA
        ).unionByName(batch_refs)

    def _outage_shift(
        self, hosts: DataFrame, queue_state: DataFrame, tracker: ProgressTracker
    ) -> DataFrame:
        """Build a round that also probes extra chunks of unreachable hosts across all tasks."""
        probe_factory = self._fetcher.locator()
        pacing = self._pacing
        num_tasks = self._limits.task_count(hosts)

        def probe_partition(rows: Iterator[dict]) -> Iterator[dict]:
            with tracker() as record_call:
                yield from probe_unreachable_hosts(
                    rows, probe_factory(), pacing, record_call
                )

        chunk_budget = (
            F.least(GROWTH_FACTOR * F.col("unreached"), F.lit(num_tasks * MOST_HELD))
            / pacing.per_shift
        )
        remaining_chunks = F.greatest(
            F.col("tranches") - F.ceil(chunk_budget), F.lit(0)
        )
        chunk_id = F.explode(F.sequence(remaining_chunks, F.col("tranches") - 1)).alias(
            "tranche"
        )
        chunks_to_load = hosts.where(remaining_chunks < F.col("tranches")).select(
            "host", chunk_id
        )
        new_entries = self._backlog.matching(chunks_to_load, _CHUNK_KEYS).drop(
            "tranche"
        )
        pending = new_entries.withColumns({"kind": F.lit(WAITING), "attempt": F.lit(1)})
        probed = map_partitions(
            pending.repartition(num_tasks, "doi"), probe_partition, ROUND_SCHEMA
        )
        return self._shift(
            hosts.withColumn("tranches", remaining_chunks), queue_state, tracker
        ).unionByName(probed)

    def _settle(self, last_round: DataFrame, results: Table) -> DataFrame:
        """Idempotently append the last round's final results and return them."""
        final_results = to_harvest_results(last_round.where(F.col("kind") == FINAL))
        stored_results = results.append(
            final_results, tag=f"shift{self._journal.version()}"
        )
        self._receipt().touch()
        return stored_results

    def _trails(self) -> Location:
        """Return the task journal directory for the round after the last committed one."""
        return Location(
            self._state.spark, self._state.path(f"trails/{self._journal.version()}")
        )

    def _receipt(self) -> Location:
        return Location(
            self._state.spark, self._state.path(f"settled/{self._journal.version()}")
        )


def _summarise_host_state(queue_state: DataFrame) -> DataFrame:
    """Return each host's earliest send time, chunk and pending DOI counts, and next deferred batch.

    `unreached` is the host's call count if those calls drained its queue, got no response and did
    not consume its rate limit slot. Otherwise it is 0.
    """
    max_columns = (
        F.coalesce(F.max(name), F.lit(0)).alias(name)
        for name in ("not_before", "tranches")
    )
    pending_count = F.count_if(F.col("kind") == WAITING).alias("waiting")
    is_drained = (F.count_if(F.col("kind") == WAITING) == 0) & (F.count("lot") == 0)
    is_unreachable = (F.count("answer") == 0) & (
        F.max("sent_ms") >= F.max("not_before")
    )
    unreachable_count = (
        F.when(is_drained & is_unreachable, F.count("sent_ms"))
        .otherwise(0)
        .alias("unreached")
    )
    return queue_state.groupBy("host").agg(
        *max_columns, pending_count, F.min("lot").alias("lot"), unreachable_count
    )
