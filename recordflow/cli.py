"""Command-line interface: `python -m recordflow JOB ...` runs a job on a persistent warehouse."""

import logging
import math
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from importlib import import_module
from inspect import getmembers, isfunction
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from recordflow.operators.enrich import CallLimits
from recordflow.plans.catalogue.additions import add_works
from recordflow.plans.catalogue.merge import get_catalogue_table, merge_works
from recordflow.plans.catalogue.update import MERGED_FEEDS
from recordflow.plans.harvest.doi_index import DoiIndex
from recordflow.plans.harvest.fetchers import (
    PUBLIC_RESOLVER,
    HTTP_CONNECTIONS,
    HttpFetcher,
    RecordedPages,
)
from recordflow.plans.harvest.frontier import RESULT_KEY
from recordflow.plans.harvest.pacing import Clock, OfflineClock, Pacing
from recordflow.plans.harvest.runs import (
    CONTENT_TABLE,
    COMMIT_BATCH_SIZE,
    RESULTS_TABLE,
    RUN_LIMIT,
    Harvester,
)
from recordflow.plans.inputs import Inputs
from recordflow.plans.organisations.register import (
    ORGANISATIONS_TABLE,
    load_release,
    resync,
)
from recordflow.plans.publishing.export import get_latest_export_path
from recordflow.plans.publishing.jobs import export_catalogue, publish_catalogue
from recordflow.plans.publishing.tables import PUBLISHED_TABLES
from recordflow.plans.publishing.work_ids import WORK_IDS_TABLE, add_releases
from recordflow.plans.quality.records import screen
from recordflow.plans.works import BIOMED, FEEDS, REGISTRY, REPOSITORY
from recordflow.plans.works.backfill import backfill_registry
from recordflow.plans.works.directory import load_directory
from recordflow.plans.works.schedule import ScheduledFeed
from recordflow.plans.works.upkeep import versions_table, works_table
from recordflow.session import build_session
from recordflow.sources.store import Table, Warehouse
from recordflow.sources.tables import Pace
from recordflow.streaming import catalogue, monitors
from recordflow.streaming.feeds import read_raw_records, run_feed
from recordflow.streaming.harvest import start_harvest_stream, start_index_streams
from recordflow.streaming.metrics import stream_totals
from recordflow.streaming.runner import Streams, await_stages
from recordflow.streaming.withdrawals import WithdrawalTables, start_withdrawals_stream

QUERY_PACKAGES = (
    "plans.works",
    "plans.catalogue",
    "plans.organisations",
    "plans.citations",
    "plans.harvest",
    "plans.quality",
    "plans.learning",
    "plans.publishing",
    "streaming",
)

_FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
# Maps each `follow` target to its job and input feeds. Jobs with no feeds read harvest results.
_STREAM_CONSUMERS = {
    "catalogue": (catalogue.keep_catalogue, MERGED_FEEDS),
    "doi-links": (catalogue.keep_doi_links, MERGED_FEEDS),
    "feed-volume": (monitors.watch_feed_volume, FEEDS),
    "harvest-progress": (monitors.watch_harvest_progress, ()),
    "block-episodes": (monitors.watch_block_episodes, ()),
}

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("recordflow").setLevel(logging.INFO)
    arguments.job(arguments, Warehouse(spark or build_session(), arguments.warehouse))


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the `queries` modules, keyed by name."""
    modules = [
        import_module(f"recordflow.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _feed(arguments: Namespace, warehouse: Warehouse) -> None:
    """Ingest a source's new files into its landing, versions and works tables."""
    feed = _FEEDS_BY_NAME[arguments.name]
    runner = Streams(warehouse, _build_trigger_config(arguments))
    dropped = run_feed(feed, arguments.files, runner, arguments.watermark)
    logger.info("Records dropped: %s", dropped)


def _feed_run(arguments: Namespace, warehouse: Warehouse) -> None:
    """Run a scheduled feed once as a batch job and record the result in its run log."""
    scheduled_feed = ScheduledFeed(
        _FEEDS_BY_NAME[arguments.name], warehouse, _build_trigger_config(arguments)
    )
    run_name = arguments.run_name or datetime.now(UTC).isoformat(timespec="seconds")
    scheduled_feed.run(arguments.files, run_name)
    log_df = scheduled_feed.log()
    logger.info(
        "%s",
        log_df.filter(log_df["run"] == run_name).first() or "There were no new files.",
    )


def _directory(arguments: Namespace, warehouse: Warehouse) -> None:
    """Overwrite the directory's articles with those from a new dump."""
    load_directory(arguments.files, warehouse)


def _organisations(arguments: Namespace, warehouse: Warehouse) -> None:
    """Upsert the changed rows from a release of the organisation register."""
    snapshot_df = warehouse.spark.read.parquet(arguments.snapshot)
    table = warehouse.table(ORGANISATIONS_TABLE)
    if arguments.resync and table.exists():
        logger.info("Organisations repaired: %d", resync(snapshot_df, table).count())
    else:
        load_release(snapshot_df, table, arguments.inclusive)


def _merge(arguments: Namespace, warehouse: Warehouse) -> None:
    """Rebuild the merged catalogue from the biomedical and registry works."""
    works_dfs = map(_build_inputs(arguments, warehouse).works, MERGED_FEEDS)
    get_catalogue_table(warehouse).replace(merge_works(*works_dfs))


def _refresh(arguments: Namespace, warehouse: Warehouse) -> None:
    """Ingest new registry and biomedical files on top of the landed records, then merge."""
    feed_dirs = {REGISTRY: arguments.registry_files, BIOMED: arguments.biomed_files}
    runner = Streams(warehouse, _build_trigger_config(arguments))
    dropped = catalogue.refresh_catalogue(
        _get_source_path(arguments), feed_dirs, runner
    )
    logger.info("Records dropped: %s", dropped)


def _additions(arguments: Namespace, warehouse: Warehouse) -> None:
    """Store works found only in repositories or the directory, along with their locations."""
    inputs = _build_inputs(arguments, warehouse)
    location_dfs = inputs.works(REPOSITORY), inputs.directory_articles()
    add_works(inputs.catalogue_outline(), *location_dfs, warehouse)


def _withdrawals(arguments: Namespace, warehouse: Warehouse) -> None:
    """Stream the repository records and erase those that have been withdrawn."""
    inputs = _build_inputs(arguments, warehouse, "withdrawals")
    record_stream = inputs.stream(REPOSITORY.table("records"))
    await_stages(
        start_withdrawals_stream(record_stream, Streams(warehouse, inputs.pace))
    )
    for path in WithdrawalTables(warehouse).purge() if arguments.purge else ():
        print(path)


def _index(arguments: Namespace, warehouse: Warehouse) -> None:
    """Add new records and harvest results to the bucketed DOI index."""
    index = _update_doi_index(arguments, warehouse)
    if arguments.compact:
        index.compact(arguments.buckets)
        for path in index.superseded():
            print(path)


def _update_doi_index(arguments: Namespace, warehouse: Warehouse) -> DoiIndex:
    index = DoiIndex.open(warehouse, arguments.index, arguments.buckets)
    inputs = _build_inputs(arguments, warehouse, "index")
    await_stages(
        *start_index_streams(
            inputs, index, Streams(warehouse, Pace(arguments.files_at_once))
        )
    )
    if index.is_cluttered():
        index.compact()
    return index


def _metrics(arguments: Namespace, warehouse: Warehouse) -> None:
    """Print metrics for each stream in the warehouse, aggregated across all runs."""
    for totals in stream_totals(warehouse).orderBy("stream").toJSON().toLocalIterator():
        print(totals)


def _screen(arguments: Namespace, warehouse: Warehouse) -> None:
    """Split the landed records into accepted and quarantined sets, and store the counts."""
    inputs = _build_inputs(arguments, warehouse)
    counts_df = screen({feed: inputs.records(feed) for feed in FEEDS}, warehouse)
    warehouse.table("expectation_report").replace(counts_df)


def _harvest(arguments: Namespace, warehouse: Warehouse) -> None:
    """Fetch landing pages as a capped run, a full backlog run, a full refresh or a stream."""
    inputs = _build_inputs(arguments, warehouse, "harvest")
    harvester = _build_harvester(arguments, warehouse)
    results_table = warehouse.table(RESULTS_TABLE, RESULT_KEY)
    content_table = warehouse.table(CONTENT_TABLE)

    def load_candidates() -> DataFrame:
        if arguments.index:
            return _update_doi_index(arguments, warehouse).frontier(
                arguments.retry_failed
            )
        return inputs.works(REGISTRY)

    if arguments.scope == "run":
        harvester.run(
            load_candidates(), results_table, arguments.limit, arguments.run_name
        )
    elif arguments.scope == "backlog":
        harvester.work_off_backlog(
            load_candidates(), results_table, arguments.instalment_size
        )
    elif arguments.scope == "content":
        harvester.refresh_content(
            inputs.works(REGISTRY), content_table, arguments.instalment_size
        )
    else:
        runner = Streams(warehouse, inputs.pace)
        await_stages(
            start_harvest_stream(inputs.record_stream(REGISTRY), harvester, runner)
        )


def _follow(arguments: Namespace, warehouse: Warehouse) -> None:
    """Incrementally update a table from streams of landed records or harvest results."""
    inputs = _build_inputs(arguments, warehouse, arguments.table)
    job, feeds = _STREAM_CONSUMERS[arguments.table]
    stream_input = inputs.record_streams(feeds) if feeds else inputs.result_stream()
    await_stages(job(stream_input, Streams(warehouse, inputs.pace)))


def _import(arguments: Namespace, warehouse: Warehouse) -> None:
    """Create a warehouse table by copying an existing table, such as earlier harvest results."""
    table = _get_keyed_table(arguments.table, warehouse)
    if table.exists():
        raise FileExistsError(f"The warehouse already has a table {arguments.table}.")
    table.replace(_build_inputs(arguments, warehouse).table(arguments.table))


def _backfill(arguments: Namespace, warehouse: Warehouse) -> None:
    """Backfill licences, links and issue dates on registry works from the retained raw records."""
    backfill_registry(read_raw_records(REGISTRY, warehouse), warehouse)


def _publish(arguments: Namespace, warehouse: Warehouse) -> None:
    """Publish tables to a Spark catalog database so any Spark session can read them by name."""
    inputs = _build_inputs(arguments, warehouse)
    report_df = publish_catalogue(
        inputs, arguments.database, warehouse, arguments.tables
    )
    for row in report_df.take(len(PUBLISHED_TABLES)):
        logger.info("%s has %d rows.", row.full_name, row.row_count)


def _export(arguments: Namespace, warehouse: Warehouse) -> None:
    """Export the catalogue as gzipped JSON Lines with a manifest, and print the export path."""
    target_dir = arguments.target or warehouse.path("exports")
    export_catalogue(_build_inputs(arguments, warehouse), target_dir)
    print(get_latest_export_path(warehouse.spark, target_dir))


def _release(arguments: Namespace, warehouse: Warehouse) -> None:
    """Assign permanent ids to works in the monthly releases that do not have one yet."""
    inputs = _build_inputs(arguments, warehouse)
    records_by_feed = {feed: inputs.records(feed) for feed in MERGED_FEEDS}
    add_releases(records_by_feed, warehouse.table(WORK_IDS_TABLE))


def _query(arguments: Namespace, warehouse: Warehouse) -> None:
    """Run a query on the input tables and store its result under the query's name."""
    result_df = discover_queries()[arguments.name](
        warehouse.spark, _get_source_path(arguments)
    )
    warehouse.table(f"results/{arguments.name}").replace(result_df)


def _compact(arguments: Namespace, warehouse: Warehouse) -> None:
    """Compact a table's many small writes into a single directory."""
    _get_keyed_table(arguments.table, warehouse).compact()


def _superseded(arguments: Namespace, warehouse: Warehouse) -> None:
    """Print a table's superseded directories so that a retention policy can remove them."""
    for path in warehouse.table(arguments.table).superseded():
        print(path)


def _get_keyed_table(name: str, warehouse: Warehouse) -> Table:
    """Return the named table, with the lookup key used by the feeds or the harvester, if any."""
    feed_tables = (
        get_table(feed, warehouse)
        for get_table in (works_table, versions_table)
        for feed in FEEDS
    )
    tables_by_path = {
        table.path: table
        for table in (*feed_tables, warehouse.table(RESULTS_TABLE, RESULT_KEY))
    }
    return tables_by_path.get(warehouse.path(name)) or warehouse.table(name)


def _get_source_path(arguments: Namespace) -> str:
    return arguments.source or arguments.warehouse


def _build_trigger_config(arguments: Namespace) -> Pace:
    return Pace(files=arguments.files_at_once, interval=arguments.every)


def _build_inputs(
    arguments: Namespace, warehouse: Warehouse, stream_name: str | None = None
) -> Inputs:
    bookmarks = stream_name and warehouse.progress_of(f"bookmarks/{stream_name}")
    return Inputs(
        warehouse.spark,
        _get_source_path(arguments),
        _build_trigger_config(arguments),
        bookmarks,
    )


def _build_harvester(arguments: Namespace, warehouse: Warehouse) -> Harvester:
    if arguments.recorded_pages:
        fetcher = RecordedPages(warehouse.spark.read.parquet(arguments.recorded_pages))
    else:
        fetcher = HttpFetcher(arguments.page_store, arguments.resolver)
    limits = CallLimits(arguments.batch_size, arguments.tasks, arguments.timeout)
    rate_limit_policy = (
        _pacing(arguments) if arguments.page_store or arguments.paced else None
    )
    return Harvester(
        fetcher,
        limits,
        arguments.retry_failed,
        pacing=rate_limit_policy,
        looks_up=bool(arguments.index),
    )


def _pacing(arguments: Namespace) -> Pacing:
    resolver_host = urlsplit(arguments.resolver).hostname
    return Pacing(
        spacing_ms=math.ceil(1000 / arguments.host_rate),
        attempts=arguments.attempts,
        connections=arguments.host_connections if arguments.page_store else 1,
        time_limit=arguments.time_limit,
        spacings={
            resolver_host: math.ceil(
                1000 / (arguments.resolver_rate or arguments.host_rate)
            )
        },
        clock=Clock() if arguments.page_store else OfflineClock(),
    )


def _days(text: str) -> timedelta:
    return timedelta(days=float(text))


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="recordflow", description="Build a catalogue of scholarly works."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(
        name: str, job: Callable, has_source: bool = False, streaming: bool = False
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, files_at_once=None, every=None)
        add = subparser.add_argument
        add("--warehouse", required=True, help="folder of the tables that are written")
        if has_source:
            add(
                "--source",
                help="folder or catalog:DATABASE of the input; default: the warehouse",
            )
        if streaming:
            add(
                "--files-at-once",
                type=int,
                help="most files in one portion of the stream",
            )
            add(
                "--every",
                help="keep running and look for input this often, e.g. '5 minutes'",
            )
        return add

    add = add_job("feed", _feed, streaming=True)
    add("name", choices=_FEEDS_BY_NAME)
    add("--files", required=True, help="folder that the source delivers to")
    add(
        "--watermark",
        type=_days,
        metavar="DAYS",
        help="remember recent versions in stream state",
    )

    add = add_job("feed-run", _feed_run)
    add("name", choices=_FEEDS_BY_NAME)
    add("--files", required=True, help="folder that the source delivers to")
    add("--files-at-once", type=int, help="most files in one portion of the run")
    add("--run-name", help="what the log calls this run; default: the time")

    add = add_job("directory", _directory)
    add("--files", required=True, help="folder of the XML dump")

    add = add_job("organisations", _organisations)
    add("--snapshot", required=True, help="Parquet path of one release")
    add(
        "--inclusive",
        action="store_true",
        help="also take rows dated at the last load's mark",
    )
    add(
        "--resync",
        action="store_true",
        help="compare every row, and delete what has vanished",
    )

    add_job("merge", _merge, has_source=True)
    add_job("additions", _additions, has_source=True)
    add_job("screen", _screen, has_source=True)
    add_job("release", _release, has_source=True)
    add_job("backfill", _backfill)
    add_job("metrics", _metrics)

    add = add_job("withdrawals", _withdrawals, has_source=True, streaming=True)
    add(
        "--purge",
        action="store_true",
        help="rewrite tables; print folders with erased content",
    )

    add = add_job("index", _index, has_source=True)
    add("index", metavar="DATABASE", help="name for the index in the session's catalog")
    add("--buckets", type=int, help="buckets of a new or compacted index")
    add(
        "--compact",
        action="store_true",
        help="rewrite it, and print the folders it supersedes",
    )

    add = add_job("publish", _publish, has_source=True)
    add("--database", required=True, help="database of the session's catalog")
    add(
        "--tables",
        nargs="+",
        choices=PUBLISHED_TABLES,
        default=list(PUBLISHED_TABLES),
        help="default: all",
    )

    add = add_job("export", _export, has_source=True)
    add("--target", help="folder of the exports; default: exports in the warehouse")

    add = add_job("refresh", _refresh, has_source=True, streaming=True)
    add("--registry-files", required=True, help="folder of the registry's JSON files")
    add("--biomed-files", required=True, help="folder of the biomedical XML files")

    add = add_job("harvest", _harvest, has_source=True, streaming=True)
    add("scope", choices=["run", "backlog", "content", "stream"])
    add("--limit", type=int, default=RUN_LIMIT, help="most DOIs in one run")
    add(
        "--instalment-size",
        type=int,
        default=COMMIT_BATCH_SIZE,
        help="DOIs stored at a time",
    )
    add(
        "--host-rate",
        type=float,
        default=10.0,
        help="requests a second to a host, from all tasks",
    )
    add(
        "--resolver-rate",
        type=float,
        help="the same for the resolver, if it allows another",
    )
    add(
        "--host-connections",
        type=int,
        default=HTTP_CONNECTIONS,
        help="requests at once to a host",
    )
    add(
        "--attempts",
        type=int,
        default=Pacing.attempts,
        help="for a DOI whose host is busy",
    )
    add(
        "--time-limit",
        type=float,
        default=math.inf,
        help="seconds until the rest is left queued",
    )
    add(
        "--paced",
        action="store_true",
        help="send recorded pages through the host queue too",
    )
    add(
        "--index",
        metavar="DATABASE",
        help="update the DOI index and take the frontier from it",
    )
    add(
        "--buckets",
        type=int,
        help="buckets of a new index; default: the shuffle partitions",
    )
    add("--run-name", help="repeating a finished run under its name fetches nothing")
    add(
        "--batch-size",
        type=int,
        default=CallLimits.batch_size,
        help="concurrent fetches per task",
    )
    add("--tasks", type=int, help="tasks that fetch; default: one per core")
    add(
        "--timeout",
        type=float,
        default=CallLimits.timeout,
        help="seconds allowed for one DOI",
    )
    add(
        "--retry-failed",
        action="store_true",
        help="also fetch DOIs that have no good result",
    )
    add("--resolver", default=PUBLIC_RESOLVER, help="address that DOIs are resolved at")
    fetcher_group = subparsers.choices["harvest"].add_mutually_exclusive_group(
        required=True
    )
    fetcher_group.add_argument(
        "--page-store", help="fetch from the web and store the pages in this folder"
    )
    fetcher_group.add_argument(
        "--recorded-pages", help="answer offline from this Parquet table"
    )

    add = add_job("follow", _follow, has_source=True, streaming=True)
    add("table", choices=_STREAM_CONSUMERS)

    add = add_job("query", _query, has_source=True)
    add(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )

    add = add_job("import", _import, has_source=True)
    add("table", help="name of a table in the source")

    for name, job in {"compact": _compact, "superseded": _superseded}.items():
        add = add_job(name, job)
        add("table", help="name of a table in the warehouse")
    return parser
