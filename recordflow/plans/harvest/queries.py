"""Harvest runs replayed from recorded pages, and queries on the fetch log."""

import logging
import uuid
from collections.abc import Callable
from urllib.request import OpenerDirector, build_opener

from pyspark.sql import DataFrame, SparkSession

from recordflow.operators.enrich import CallLimits, assign_batches
from recordflow.operators.maps import MAX_COLUMNS, map_to_columns, map_to_rows
from recordflow.plans.harvest import frontier, reports
from recordflow.plans.harvest.doi_index import DoiIndex
from recordflow.plans.harvest.fetchers import (
    PLACEHOLDER_RESOLVER,
    HttpFetcher,
    RecordedPages,
)
from recordflow.plans.harvest.headers import extract_declared_headers
from recordflow.plans.harvest.pacing import OfflineClock, Pacing
from recordflow.plans.harvest.progress import HarvestProgress, reports_to_dataframe
from recordflow.plans.harvest.runs import CONTENT_TABLE, RUN_LIMIT, Harvester
from recordflow.plans.inputs import Inputs
from recordflow.plans.works import BIOMED, REGISTRY
from recordflow.sources.store import Warehouse

RESOLVER_SETTING = "spark.recordflow.harvest.resolver"
PAGES_SETTING = "spark.recordflow.harvest.pages"

logger = logging.getLogger(__name__)


def harvest_capped_run(
    spark: SparkSession,
    data_dir: str,
    limit: int = RUN_LIMIT,
    limits: CallLimits = CallLimits(),
) -> DataFrame:
    """Fetch up to `limit` unharvested DOIs in one scheduled run and return the appended results."""
    inputs = Inputs(spark, data_dir)
    results_table = inputs.copy_of_results(Warehouse.for_session(spark))
    harvester = Harvester(RecordedPages(inputs.pages()), limits)
    return harvester.run(inputs.records(REGISTRY), results_table, limit)


def harvest_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every unharvested DOI, logging progress, and return the appended results."""
    inputs = Inputs(spark, data_dir)
    results_table = inputs.copy_of_results(Warehouse.for_session(spark))
    harvester = Harvester(RecordedPages(inputs.pages()))
    return harvester.work_off_backlog(inputs.records(REGISTRY), results_table)


def harvest_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the backlog and retry every DOI whose fetches all failed or were blocked."""
    inputs = Inputs(spark, data_dir)
    results_table = inputs.copy_of_results(Warehouse.for_session(spark))
    harvester = Harvester(RecordedPages(inputs.pages()), retry_failed=True)
    return harvester.work_off_backlog(inputs.records(REGISTRY), results_table)


def harvested_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the page of every registry DOI and store the responses in one typed table."""
    inputs = Inputs(spark, data_dir)
    content_table = Warehouse.for_session(spark).table(CONTENT_TABLE)
    harvester = Harvester(RecordedPages(inputs.pages()))
    harvester.refresh_content(inputs.records(REGISTRY), content_table)
    return content_table.read()


def harvest_live_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the backlog, logging progress every five seconds, and return the last report."""
    inputs = Inputs(spark, data_dir)
    progress_reports = []

    def record_progress(progress: HarvestProgress) -> None:
        logger.info("%s", progress)
        progress_reports.append(progress)

    results_table = inputs.copy_of_results(Warehouse.for_session(spark))
    harvester = Harvester(RecordedPages(inputs.pages()))
    harvester.work_off_backlog(
        inputs.records(REGISTRY), results_table, report=record_progress
    )
    return reports_to_dataframe(spark, progress_reports)


def harvest_host_queue(
    spark: SparkSession,
    data_dir: str,
    rate_limit: Pacing = Pacing(clock=OfflineClock()),
    limits: CallLimits = CallLimits(),
) -> DataFrame:
    """Process the backlog with per-host rate limits and return the request log.

    Requests that a host rejects are deferred. `sent_ms` is measured from the start of the run, on a
    simulated clock that advances without sleeping.
    """
    inputs = Inputs(spark, data_dir)
    results_table = inputs.copy_of_results(Warehouse.for_session(spark))
    harvester = Harvester(RecordedPages(inputs.pages()), limits, pacing=rate_limit)
    harvester.work_off_backlog(inputs.records(REGISTRY), results_table)
    return harvester.queue_of(results_table).requests()


def live_page_harvest(
    spark: SparkSession,
    data_dir: str,
    opener_factory: Callable[[], OpenerDirector] = build_opener,
) -> DataFrame:
    """Resolve every unharvested DOI over HTTP, store its page, and return the appended results.

    Set `spark.recordflow.harvest.resolver` to the resolver URL, such as https://doi.org/, and
    `spark.recordflow.harvest.pages` to the directory for the pages. Calling a real service is
    opt-in: without a resolver, the placeholder URL is used and every fetch is recorded as failed.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.for_session(spark)
    resolver = spark.conf.get(RESOLVER_SETTING, PLACEHOLDER_RESOLVER)
    fetcher = HttpFetcher(
        spark.conf.get(PAGES_SETTING, warehouse.path("pages")),
        resolver,
        opener=opener_factory,
    )
    return Harvester(fetcher).work_off_backlog(
        inputs.records(REGISTRY), inputs.copy_of_results(warehouse)
    )


def harvest_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry DOIs that have never been harvested."""
    inputs = Inputs(spark, data_dir)
    return frontier.frontier(inputs.records(REGISTRY), inputs.results())


def doi_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every DOI with its sources and harvest state, using bucketed tables."""
    inputs = Inputs(spark, data_dir)
    index = DoiIndex.open(Warehouse.for_session(spark), f"doi_index_{uuid.uuid4().hex}")
    index.add_registry(inputs.records(REGISTRY))
    index.add_biomed(inputs.records(BIOMED))
    index.add_results(inputs.results())
    return index.ledger()


def harvest_retry_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry DOIs that were attempted but never fetched successfully."""
    inputs = Inputs(spark, data_dir)
    return frontier.build_retry_frontier(inputs.records(REGISTRY), inputs.results())


def frontier_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the unharvested DOIs to deterministic, nearly full fetch batches."""
    return assign_batches(
        harvest_frontier(spark, data_dir), "doi", CallLimits().batch_size
    )


def harvest_latest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the fetch log to the latest result per DOI."""
    return frontier.get_latest_results(Inputs(spark, data_dir).results())


def harvest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the DOI count, hourly throughput, error rate, duration and last error of each run."""
    return reports.summarise_runs(Inputs(spark, data_dir).results())


def harvest_host_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return success, error and latency metrics for each publisher host."""
    return reports.summarise_host_health(Inputs(spark, data_dir).results())


def harvest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each publisher's works by fetch state: fresh, stale, failed or never tried."""
    inputs = Inputs(spark, data_dir)
    return reports.compute_coverage(inputs.works(REGISTRY), inputs.results())


def fetch_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail fetch latency of each host, for setting timeouts."""
    return reports.estimate_time_quantiles(Inputs(spark, data_dir).results())


def response_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each page's response headers into one row per header."""
    header_rows = map_to_rows(
        Inputs(spark, data_dir).pages(), "headers", "header_name", "header_value"
    )
    return header_rows.select("doi", "header_name", "header_value", "status")


def response_header_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's declared response headers into typed columns."""
    return extract_declared_headers(Inputs(spark, data_dir).pages())


def response_header_discovery(
    spark: SparkSession, data_dir: str, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Pivot the response headers into one column per distinct header name.

    The column list must fit on the driver. With more than `max_columns` names, the query fails
    rather than dropping any; raise the limit or use `response_header_rows`.
    """
    headers = Inputs(spark, data_dir).pages().select("doi", "headers")
    return map_to_columns(headers, "headers", max_columns)
