"""Harvest runs: fetch pending DOIs on the executors and store one result per DOI.

The tasks that fetch also write the results, so reading a DataFrame twice never triggers a second
fetch. A retried task repeats its own fetches, but its rows are still stored exactly once.

When hosts need rate limiting, as in live harvests, every kind of run goes through a `HostQueue`
stored next to its target table.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.enrich import (
    CallLimits,
    ProgressTracker,
    call_in_batches,
    unwatched,
)
from recordflow.operators.ranking import take_lowest_by_key
from recordflow.plans.harvest.fetchers import Fetcher, to_harvest_results
from recordflow.plans.harvest.frontier import frontier, get_target_dois
from recordflow.plans.harvest.host_queue import HostQueue
from recordflow.plans.harvest.pacing import Pacing
from recordflow.plans.harvest.progress import (
    REPORT_INTERVAL_SECONDS,
    Monitor,
    HarvestProgress,
)
from recordflow.scratch import checkpointed, temporary_folder
from recordflow.sources.schemas import HARVEST_RESULT_SCHEMA
from recordflow.sources.store import Table, Warehouse

RESULTS_TABLE = "harvest_results"
CONTENT_TABLE = "harvested_content"
# Number of DOIs per scheduled run, and per committed batch of a longer run.
RUN_LIMIT = 100_000
COMMIT_BATCH_SIZE = 50_000

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Harvester:
    """Runs a fetcher within call limits. `works` can be any DataFrame with a `doi` column.

    `pacing` overrides the fetcher's rate limit policy. With `looks_up`, stored results are looked
    up by key instead of joining the full table, which is cheaper when `works` is small.
    """

    fetcher: Fetcher
    limits: CallLimits = CallLimits()
    retry_failed: bool = False
    report_seconds: float = REPORT_INTERVAL_SECONDS
    pacing: Pacing | None = None
    looks_up: bool = False

    def fetch(self, dois: DataFrame) -> DataFrame:
        """Return one typed result per DOI. A failed fetch has only `doi` and `error` set."""
        if not self._pacing():
            return self._answer(self.fetcher.requests(dois))
        return self.append(
            dois, Warehouse.for_session(dois.sparkSession).table(RESULTS_TABLE)
        )

    def append(self, dois: DataFrame, results_table: Table) -> DataFrame:
        """Fetch distinct DOIs, append their results and return the appended rows."""
        if not self._pacing():
            return results_table.append(self.fetch(dois))
        start_version = results_table.version()
        self.queue_of(results_table).work_off(checkpointed(dois), results_table)
        return results_table.appended_since(start_version)

    def queue_of(self, table: Table) -> HostQueue:
        """Return the host queue that a rate-limited harvester uses to populate `table`."""
        state_store = Warehouse(table.spark, f"{table.path}_queue")
        return HostQueue(state_store, self.fetcher, self._pacing(), self.limits)

    def run(
        self,
        works: DataFrame,
        results_table: Table,
        limit: int = RUN_LIMIT,
        name: str | None = None,
    ) -> DataFrame:
        """Fetch the first `limit` pending DOIs in sort order, then append and return the results.

        `name` is an idempotency key: repeating a completed run returns its rows without fetching.
        """
        # A rate-limited run appends once per round, so its name and rows are recorded at the end.
        runs_table = (
            Table(results_table.spark, f"{results_table.path}_runs")
            if self._pacing()
            else results_table
        )
        previous_results = runs_table.appended(name) if name else None
        if previous_results is not None:
            return previous_results
        pending = take_lowest_by_key(self._due(works, results_table), "doi", limit)
        return runs_table.append(
            (
                self.append(pending, results_table)
                if self._pacing()
                else self.fetch(pending)
            ),
            name,
        )

    def work_off_backlog(
        self,
        works: DataFrame,
        results_table: Table,
        instalment_size: int = COMMIT_BATCH_SIZE,
        report: Callable[[HarvestProgress], None] = logger.info,
    ) -> DataFrame:
        """Fetch all pending DOIs in batches and return the appended results.

        Each batch is committed before the next starts, so an interruption loses at most one batch;
        the host queue loses only its last few seconds of work. Progress is reported at the start,
        every few seconds, and after each batch or round.
        """
        start_version = results_table.version()
        self._fetch_all(
            self._due(works, results_table),
            results_table,
            results_table,
            instalment_size,
            report,
        )
        return results_table.appended_since(start_version)

    def refresh_content(
        self,
        works: DataFrame,
        content_table: Table,
        instalment_size: int = COMMIT_BATCH_SIZE,
        report: Callable[[HarvestProgress], None] = logger.info,
    ) -> None:
        """Fully refresh the table by fetching every DOI, without normalizing or skipping any.

        Batches accumulate in a staging table, from which an interrupted refresh resumes. The table
        is replaced only once all results are staged, so never while a host is still paused.
        """
        staging_table = Table(
            content_table.spark,
            f"{content_table.path}_instalments/after{content_table.version()}",
        )
        target_dois = works.select("doi").dropna().distinct()
        is_resumed = staging_table.exists()
        pending = (
            target_dois.join(staging_table.read(), "doi", "left_anti")
            if is_resumed
            else target_dois
        )
        if self._fetch_all(
            checkpointed(pending), staging_table, content_table, instalment_size, report
        ):
            fetched = staging_table.read()
            content_table.replace(
                fetched.join(target_dois, "doi", "left_semi") if is_resumed else fetched
            )

    def _pacing(self) -> Pacing | None:
        return self.pacing or self.fetcher.pacing()

    def _fetch_all(
        self,
        pending: DataFrame,
        output_table: Table,
        target_table: Table,
        batch_size: int,
        report: Callable[[HarvestProgress], None],
    ) -> bool:
        """Append results to `output_table` and return whether every pending DOI was processed.

        `target_table` is the final destination and determines which host queue is used.
        """
        pending_count = pending.count()
        with temporary_folder(output_table.spark, "harvest") as temp_dir:
            monitor = Monitor(pending_count, temp_dir, report, self.report_seconds)
            if self._pacing():
                with monitor.running():
                    return self.queue_of(target_table).work_off(
                        pending, output_table, monitor
                    )
            batches = _deal(
                self.fetcher.requests(pending),
                max(1, math.ceil(pending_count / batch_size)),
                temp_dir,
            )
            with monitor.running():
                for batch in batches:
                    monitor.note_stored(
                        output_table.append(self._answer(batch, monitor.watcher()))
                    )
        return True

    def _due(self, works: DataFrame, results_table: Table) -> DataFrame:
        stored_results = read_stored_results(
            results_table, get_target_dois(works) if self.looks_up else None
        )
        return checkpointed(frontier(works, stored_results, self.retry_failed))

    def _answer(
        self, requests: DataFrame, tracker: ProgressTracker = unwatched
    ) -> DataFrame:
        connect = self.fetcher.connector()
        return to_harvest_results(
            call_in_batches(requests, "doi", connect, self.limits, tracker)
        )


def read_stored_results(
    results_table: Table, near: DataFrame | None = None
) -> DataFrame:
    """Read the stored results, or return an empty DataFrame if the table does not exist yet.

    With `near`, the read may be pruned but includes at least the results for those DOIs.
    """
    if not results_table.exists():
        return results_table.spark.createDataFrame([], HARVEST_RESULT_SCHEMA)
    return results_table.read(near=near)


def _deal(requests: DataFrame, num_batches: int, temp_dir: str) -> list[DataFrame]:
    """Hash-partition the requests evenly in one pass, so each batch reads only its own files."""
    if num_batches == 1:
        return [requests]
    path = f"{temp_dir}/requests"
    batched = requests.withColumn(
        "instalment", F.pmod(F.xxhash64("doi"), F.lit(num_batches))
    )
    batched.hint("rebalance", "instalment").write.partitionBy("instalment").parquet(
        path
    )
    stored = requests.sparkSession.read.schema(batched.schema).parquet(path)
    return [
        stored.filter(F.col("instalment") == n).drop("instalment")
        for n in range(num_batches)
    ]
