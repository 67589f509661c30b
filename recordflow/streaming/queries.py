"""Query wrappers for the streaming jobs: each processes all available input and returns its table.

Every function takes a session and the input table directory, and runs in a new warehouse scoped to
that session. The CLI runs the same jobs against a persistent warehouse.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.unions import union_with_label, union_all
from recordflow.plans.catalogue.merge import MERGED_TABLE
from recordflow.plans.catalogue.update import MERGED_FEEDS
from recordflow.plans.harvest.fetchers import RecordedPages
from recordflow.plans.harvest.frontier import RESULT_KEY
from recordflow.plans.harvest.runs import Harvester
from recordflow.plans.inputs import Inputs
from recordflow.plans.works import BIOMED, FEEDS, REGISTRY, REPOSITORY, Feed
from recordflow.plans.works.backfill import backfill_registry, get_backfill_column_names
from recordflow.plans.works.upkeep import read_stored_works, versions_table
from recordflow.session import run_concurrently
from recordflow.sources.store import Warehouse
from recordflow.streaming import catalogue, feeds, monitors
from recordflow.streaming.harvest import start_harvest_stream
from recordflow.streaming.metrics import stream_totals
from recordflow.streaming.runner import Streams, await_stages
from recordflow.streaming.withdrawals import WithdrawalTables, start_withdrawals_stream


def registry_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest registry JSON files as typed nested rows, one per record in each envelope."""
    return _run_landing_stream(spark, data_dir, REGISTRY)


def biomed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest biomedical XML files as typed nested rows, one per article."""
    return _run_landing_stream(spark, data_dir, BIOMED)


def repository_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest namespaced repository XML files as typed nested rows, one per record."""
    return _run_landing_stream(spark, data_dir, REPOSITORY)


def delivery_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record in the three feeds' landing tables with its original raw text."""
    inputs = Inputs(spark, data_dir)
    streams = _create_stream_runner(spark)

    def ingest_raw_records(feed: Feed) -> tuple[str, DataFrame]:
        await_stages(
            feeds.start_landing_stream(
                feed, inputs.restored_archive(feed.name, feed.files), streams
            )
        )
        records = feeds.read_raw_records(feed, streams.warehouse)
        record_key = feed.key().cast("string").alias("record_key")
        return feed.name, records.select(
            "file_id", "record_no", record_key, "raw_record"
        )

    return union_with_label(
        dict(run_concurrently(spark, ingest_raw_records, FEEDS)), "feed"
    )


def registry_field_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the registry feed, then backfill licences, links and other fields from the raw records."""
    inputs = Inputs(spark, data_dir)
    streams = _create_stream_runner(spark)
    feeds.run_feed(
        REGISTRY, inputs.restored_archive(REGISTRY.name, REGISTRY.files), streams
    )
    raw_records = feeds.read_raw_records(REGISTRY, streams.warehouse)
    backfilled_df = backfill_registry(raw_records, streams.warehouse)
    return backfilled_df.select("doi", "indexed_date", *get_backfill_column_names())


def registry_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the registry stream and return each version with its retained record ID."""
    return _run_versions_stream(spark, data_dir, REGISTRY)


def biomed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the biomedical stream and return each version with its retained record ID."""
    return _run_versions_stream(spark, data_dir, BIOMED)


def repository_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the repository stream and return each version with its retained record ID."""
    return _run_versions_stream(spark, data_dir, REPOSITORY)


def registry_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a directory of JSON files and return the current registry works."""
    return _feed(spark, data_dir, REGISTRY)


def biomed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a directory of XML files and return the current biomedical works."""
    return _feed(spark, data_dir, BIOMED)


def repository_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a directory of namespaced XML files and return the current repository works."""
    return _feed(spark, data_dir, REPOSITORY)


def registry_works_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed records that arrive out of order and return the current registry works."""
    inputs = Inputs(spark, data_dir)
    streams = _create_stream_runner(spark)
    await_stages(
        feeds.start_works_stream(REGISTRY, inputs.record_stream(REGISTRY), streams)
    )
    return read_stored_works(REGISTRY, streams.warehouse)


def feed_stream_totals(
    spark: SparkSession, data_dir: str, watermark: timedelta = timedelta(days=7)
) -> DataFrame:
    """Stream each feed's records, with a watermark on its versions, and reconcile the totals.

    `records` and `dropped` come from the streams' stored metrics, the rest from the stored tables.
    """
    inputs = Inputs(spark, data_dir)
    streams = _create_stream_runner(spark)

    def compute_feed_totals(feed: Feed) -> tuple[str, DataFrame]:
        records = inputs.record_stream(feed)
        warehouse = streams.warehouse
        versions_stage = feeds.start_versions_stream(
            feed, records, streams, watermark=watermark
        )
        await_stages(feeds.start_works_stream(feed, records, streams), versions_stage)
        metrics_df = stream_totals(warehouse).filter(
            F.col("stream") == feed.table("records_to_works")
        )
        count_dfs = [
            metrics_df.selectExpr("input_rows AS records", "failed_rows AS dropped"),
            versions_table(feed, warehouse).read().agg(F.count("*").alias("versions")),
            read_stored_works(feed, warehouse).agg(F.count("*").alias("works")),
        ]
        return feed.name, union_all(count_dfs)

    counts_df = union_with_label(
        dict(run_concurrently(spark, compute_feed_totals, FEEDS)), "feed"
    )
    totals_df = counts_df.groupBy("feed").agg(
        *(F.sum(name).alias(name) for name in counts_df.columns[1:])
    )
    return totals_df.filter("records > 0")


def repository_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each withdrawn identifier, its deleted record count and whether it was reinstated."""
    inputs = Inputs(spark, data_dir)
    streams = _create_stream_runner(spark)
    await_stages(
        start_withdrawals_stream(inputs.stream(REPOSITORY.table("records")), streams)
    )
    return WithdrawalTables(streams.warehouse).register().read()


def catalogue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both sources' new files on top of the landed records and rebuild the catalogue."""
    inputs = Inputs(spark, data_dir)
    streams = _create_stream_runner(spark)
    feed_dirs = {
        feed: inputs.restored_archive(feed.name, feed.files) for feed in MERGED_FEEDS
    }
    catalogue.refresh_catalogue(data_dir, feed_dirs, streams)
    return streams.warehouse.table(MERGED_TABLE).read()


def merged_works_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the catalogue incrementally from the registry and biomedical record streams."""
    inputs = Inputs(spark, data_dir)
    streams = _create_stream_runner(spark)
    await_stages(catalogue.keep_catalogue(inputs.record_streams(MERGED_FEEDS), streams))
    return streams.warehouse.table(MERGED_TABLE).read()


def doi_links_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link between a pmid and a registry DOI, with the time by which both had landed."""
    inputs = Inputs(spark, data_dir)
    streams = _create_stream_runner(spark)
    await_stages(catalogue.keep_doi_links(inputs.record_streams(MERGED_FEEDS), streams))
    return streams.warehouse.table(catalogue.LINKS_TABLE).read()


def harvest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each DOI once, when it first lands, and return the appended results."""
    inputs = Inputs(spark, data_dir)
    streams = _create_stream_runner(spark)
    results_table = inputs.copy_of_results(streams.warehouse, RESULT_KEY)
    start_version = results_table.version()
    harvester = Harvester(RecordedPages(inputs.pages()))
    await_stages(
        start_harvest_stream(inputs.record_stream(REGISTRY), harvester, streams)
    )
    return results_table.appended_since(start_version)


def feed_volume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily record and distinct version counts for the three feeds, by version date."""
    inputs = Inputs(spark, data_dir)
    streams = _create_stream_runner(spark)
    await_stages(monitors.watch_feed_volume(inputs.record_streams(FEEDS), streams))
    return streams.warehouse.table(monitors.VOLUME_TABLE).read()


def harvest_progress_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return harvest throughput and error rate in one-hour windows that slide every 15 minutes."""
    inputs = Inputs(spark, data_dir)
    streams = _create_stream_runner(spark)
    await_stages(monitors.watch_harvest_progress(inputs.result_stream(), streams))
    return streams.warehouse.table(monitors.PROGRESS_TABLE).read()


def host_block_episodes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the episodes during which a publisher host blocked the harvester."""
    inputs = Inputs(spark, data_dir)
    streams = _create_stream_runner(spark)
    await_stages(monitors.watch_block_episodes(inputs.result_stream(), streams))
    return streams.warehouse.table(monitors.EPISODES_TABLE).read()


def _run_landing_stream(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    streams = _create_stream_runner(spark)
    await_stages(
        feeds.start_landing_stream(
            feed, inputs.restored_archive(feed.name, feed.files), streams
        )
    )
    return feeds.read_landing(feed, streams.warehouse).drop("landed_at")


def _run_versions_stream(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    streams = _create_stream_runner(spark)
    await_stages(feeds.start_versions_stream(feed, inputs.record_stream(feed), streams))
    versions_df = versions_table(feed, streams.warehouse).read()
    return versions_df.select(feed.key_name, feed.version_name, "record_id")


def _feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    streams = _create_stream_runner(spark)
    feeds.run_feed(feed, inputs.restored_archive(feed.name, feed.files), streams)
    return read_stored_works(feed, streams.warehouse)


def _create_stream_runner(spark: SparkSession) -> Streams:
    return Streams(Warehouse.for_session(spark))
