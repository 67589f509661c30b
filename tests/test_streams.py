"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

import gzip
import json
import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recordflow.plans.catalogue.merge import MERGED_TABLE
from recordflow.plans.catalogue.update import MERGED_FEEDS
from recordflow.plans.harvest.fetchers import RecordedPages
from recordflow.plans.harvest.runs import RESULTS_TABLE, Harvester
from recordflow.plans.inputs import Inputs
from recordflow.plans.works import BIOMED, FEEDS, REGISTRY
from recordflow.plans.works.upkeep import read_stored_works, versions_table, works_table
from recordflow.sources.store import Table
from recordflow.sources.tables import Pace, stream_table
from recordflow.streaming import catalogue, feeds, monitors, queries, watermark
from recordflow.streaming.harvest import start_harvest_stream
from recordflow.streaming.metrics import read_batch_metrics, stream_totals
from recordflow.streaming.runner import Streams, await_stages
from recordflow.streaming.withdrawals import WithdrawalTables, start_withdrawals_stream
from tests.brute_force import assign_record_ids, build_landing_rows
from tests.support import assert_same_rows, to_dicts, run_sql_spec

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)
parametrize_feeds = pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)


def delete_last_commits(warehouse):
    """Simulate each stream stopping just before committing its last micro-batch."""
    for commits_dir in Path(warehouse.root).glob("streams/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def drip(spark, odd_tables, warehouse, tmp_path):
    """Run a streaming job on its input tables, shuffled and split into three files each. The job
    restarts after the first micro-batch, replays it, then processes the rest one file at a time.
    """

    def run(start_job, *table_names):
        runner = Streams(warehouse, Pace(files=1))
        failure_counts = []
        for batch_ids in ([0], [1, 2]):
            for name in table_names:
                table = odd_tables[name]
                input_dir = tmp_path / name
                input_dir.mkdir(exist_ok=True)
                row_order = Random(name).sample(range(len(table)), len(table))
                for batch_id in batch_ids:
                    pq.write_table(
                        table.take(row_order[batch_id::3]),
                        input_dir / f"{batch_id}.parquet",
                    )
            delete_last_commits(warehouse)
            inputs = [
                stream_table(spark, str(tmp_path), name, runner.pace)
                for name in table_names
            ]
            failure_counts.append(await_stages(start_job(inputs, runner)))
        return failure_counts[-1]

    return run


def record_table_names(source_feeds):
    return [feed.table("records") for feed in source_feeds]


def assert_one_record_per_version(feed, versions_df, arrivals):
    version_keys = {
        row["record_id"]: (row["record_key"], row["version_time"])
        for row in to_dicts(arrivals)
        if row["source"] == feed.name
    }
    version_rows = to_dicts(versions_df)
    assert sorted(
        (version_keys[row["record_id"]] for row in version_rows), key=str
    ) == sorted(set(version_keys.values()), key=str)
    assert all(
        str(row[feed.key_name]) == str(version_keys[row["record_id"]][0])
        for row in version_rows
    )


@parametrize_feeds
def test_versions_stream_deduplicates_records(
    drip, warehouse, odd_dir, odd_tables, feed
):
    drip(
        lambda inputs, runner: feeds.start_versions_stream(feed, *inputs, runner),
        feed.table("records"),
    )
    versions_df = versions_table(feed, warehouse).read()
    assert_one_record_per_version(feed, versions_df, run_sql_spec("arrivals", odd_dir))

    stored_records = to_dicts(versions_df.select("record_id", "record.*"))
    source_by_id = {
        row["record_id"]: row for row in to_dicts(odd_tables[feed.table("records")])
    }
    assert_same_rows(
        stored_records, [source_by_id[row["record_id"]] for row in stored_records]
    )


@parametrize_feeds
def test_versions_query_deduplicates_sample_data(spark, sample_dir, feed):
    versions_df = getattr(queries, feed.table("versions"))(spark, sample_dir)
    assert_one_record_per_version(
        feed, versions_df, run_sql_spec("arrivals", sample_dir)
    )


def test_works_stream_matches_spec_and_reports_metrics(
    drip, warehouse, odd_dir, odd_tables
):
    failure_counts = drip(
        lambda inputs, runner: feeds.start_works_stream(REGISTRY, *inputs, runner),
        "registry_records",
    )
    assert_same_rows(
        read_stored_works(REGISTRY, warehouse), run_sql_spec("registry_works", odd_dir)
    )
    records = odd_tables["registry_records"]
    assert failure_counts == {"valid_DOI": records["doi"].null_count}
    totals_df = stream_totals(warehouse).select("portions", "input_rows", "failed_rows")
    assert totals_df.collect() == [(3, len(records), records["doi"].null_count)]


def test_versions_stream_deduplicates_with_watermark(drip, warehouse, odd_dir):
    def start_job(inputs, runner):
        return feeds.start_versions_stream(
            BIOMED, *inputs, runner, watermark=timedelta(days=400)
        )

    drip(start_job, "biomed_records")
    versions_df = versions_table(BIOMED, warehouse).read()
    assert_one_record_per_version(
        BIOMED, versions_df, run_sql_spec("arrivals", odd_dir)
    )


def test_watermark_bounds_state_and_only_late_versions_are_looked_up(
    spark, warehouse, odd_tables, tmp_path, monkeypatch, settings
):
    def spy_unstored(feed, versions, table):
        looked_up_dois.extend(row.doi for row in versions.select("doi").collect())
        return original_unstored(feed, versions, table)

    def write_daily_file(day):
        # Ten versions for this day, duplicates of the previous day's, and two very late records.
        version_keys = [(f"d{i}", day - age) for i in range(10) for age in (0, 1)]
        version_keys += [("late", -100), (f"late{day}", -100)]
        rows = [
            {"doi": doi, "indexed": {"date_time": NEW_YEAR + timedelta(day_offset)}}
            for doi, day_offset in version_keys
        ]
        table = pa.Table.from_pylist(rows, odd_tables["registry_records"].schema)
        pq.write_table(table, tmp_path / "records" / f"{day}.parquet")
        os.utime(tmp_path / "records" / f"{day}.parquet", (0, time.time() - 100 + day))
        written_keys.update(version_keys)

    looked_up_dois = []
    written_keys = set()
    original_unstored = watermark.unstored
    monkeypatch.setattr(watermark, "unstored", spy_unstored)
    settings({"spark.sql.shuffle.partitions": "2"})
    (tmp_path / "records").mkdir()
    runner = Streams(warehouse, Pace(files=1))
    for days in (range(8), [8]):
        assert all(doi.startswith("late") for doi in looked_up_dois)
        for day in days:
            write_daily_file(day)
        records_df = stream_table(spark, str(tmp_path), "records", runner.pace)
        await_stages(
            feeds.start_versions_stream(
                REGISTRY, records_df, runner, watermark=timedelta(hours=12)
            )
        )

    assert (
        versions_table(REGISTRY, warehouse).read().count() == len(written_keys) == 110
    )
    assert (
        0
        < max(metrics.state_rows for metrics in read_batch_metrics(warehouse).collect())
        <= 32
    )
    assert read_batch_metrics(warehouse).filter("input_rows > 0").count() == 9


def test_withdrawals_stream_deletes_withdrawn_records(
    drip, warehouse, odd_dir, odd_tables
):
    drip(
        lambda inputs, runner: start_withdrawals_stream(*inputs, runner),
        "repository_records",
    )
    tables = WithdrawalTables(warehouse)
    expected = run_sql_spec("repository_withdrawals", odd_dir)
    assert_same_rows(tables.register().read(), expected)
    withdrawn_ids = {
        row["identifier"] for row in to_dicts(expected) if row["status"] == "withdrawn"
    }
    works = to_dicts(run_sql_spec("repository_works", odd_dir))
    stored_df = tables.works().read().select(list(works[0]))
    assert_same_rows(
        stored_df, [work for work in works if work["identifier"] not in withdrawn_ids]
    )
    deleted_count = sum(expected["erased_records"].to_pylist())
    assert (
        tables.landing().read().count()
        == len(odd_tables["repository_records"]) - deleted_count
    )


def test_withdrawal_survives_failure_and_late_records_until_newer_version(
    spark, warehouse, odd_tables, monkeypatch
):
    def apply_batch(*records):
        rows = [
            {
                "record_id": record_id,
                "header": {
                    "identifier": "a",
                    "datestamp": day and NEW_YEAR + timedelta(day),
                },
                "metadata": title and {"dc": {"title": [title]}},
            }
            for record_id, day, title in records
        ]
        schema = odd_tables["repository_records"].schema
        tables.apply(spark.createDataFrame(pa.Table.from_pylist(rows, schema)))
        landed_ids = sorted(row.record_id for row in tables.landing().read().collect())
        titles = [work.title for work in tables.works().read().collect()]
        return (
            landed_ids,
            titles,
            [row[2:] for row in tables.register().read().collect()],
        )

    def failing_merge(table, *args, **kwargs):
        if table.path.endswith("works"):
            raise InterruptedError
        original_merge(table, *args, **kwargs)

    tables = WithdrawalTables(warehouse)
    original_merge = Table.merge
    assert apply_batch((1, 1, "first")) == ([1], ["first"], [])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "merge", failing_merge)
        apply_batch((2, 5, None))
    assert apply_batch((2, 5, None)) == ([2], [], [("withdrawn", 1, 0, None)])
    late_and_new_records = (
        (3, 5, "tied"),
        (4, None, "undated"),
        (6, 6, "again"),
        (5, 6, "back"),
    )
    assert apply_batch(*late_and_new_records) == (
        [2, 5, 6],
        ["back"],
        [("reinstated", 3, 2, 5)],
    )

    stale_dirs = {Path(uri.removeprefix("file:")) for uri in tables.purge()}
    (active_dir,) = set(Path(tables.landing().path).iterdir()) - stale_dirs
    assert spark.read.parquet(str(active_dir)).count() == 3


@pytest.mark.parametrize(
    "job, sources, table, statement",
    [
        (catalogue.keep_catalogue, MERGED_FEEDS, MERGED_TABLE, "merged_works"),
        (
            catalogue.keep_doi_links,
            MERGED_FEEDS,
            catalogue.LINKS_TABLE,
            "first_doi_links",
        ),
        (monitors.watch_feed_volume, FEEDS, monitors.VOLUME_TABLE, "feed_volume"),
    ],
)
def test_multi_feed_jobs_match_spec(
    drip, warehouse, odd_dir, job, sources, table, statement
):
    drip(
        lambda inputs, runner: job(dict(zip(sources, inputs)), runner),
        *record_table_names(sources),
    )
    assert_same_rows(warehouse.table(table).read(), run_sql_spec(statement, odd_dir))


@pytest.mark.parametrize(
    "job, table",
    [
        (monitors.watch_harvest_progress, monitors.PROGRESS_TABLE),
        (monitors.watch_block_episodes, monitors.EPISODES_TABLE),
    ],
)
def test_harvest_monitors_match_spec(drip, warehouse, odd_dir, job, table):
    drip(lambda inputs, runner: job(*inputs, runner), RESULTS_TABLE)
    assert_same_rows(warehouse.table(table).read(), run_sql_spec(table, odd_dir))


def test_harvest_stream_matches_spec(spark, drip, warehouse, odd_dir):
    input_data = Inputs(spark, odd_dir)
    results_table = input_data.copy_of_results(warehouse)
    harvester = Harvester(RecordedPages(input_data.pages()))
    start_version = results_table.version()
    drip(
        lambda inputs, runner: start_harvest_stream(*inputs, harvester, runner),
        "registry_records",
    )
    appended_df = results_table.appended_since(start_version).drop(
        "s3_path", "last_harvested"
    )
    assert_same_rows(appended_df, run_sql_spec("frontier_fetches", odd_dir))


@parametrize_feeds
def test_file_feed_populates_landing_works_and_versions(
    warehouse, odd_dir, odd_tables, tmp_path, feed
):
    input_dir = tmp_path / "deliveries"
    input_dir.mkdir()
    files = sorted(
        to_dicts(odd_tables[feed.table("files")]), key=lambda file: -file["file_id"]
    )
    for age_seconds, new_files in ((0, files[:7]), (40 * 86_400, files[7:])):
        for file in new_files:
            path = input_dir / f"{file['file_id']}.{feed.files.extension}"
            path.write_bytes(file["body"].encode())
            os.utime(path, (0, path.stat().st_mtime - age_seconds))
        delete_last_commits(warehouse)
        feeds.run_feed(feed, str(input_dir), Streams(warehouse, Pace(files=7)))

    landing_rows = build_landing_rows(files, feed.files)
    spec_tables = {feed.table("records"): assign_record_ids(landing_rows)}
    assert_same_rows(
        feeds.read_landing(feed, warehouse).drop("landed_at"), landing_rows
    )
    assert_same_rows(
        read_stored_works(feed, warehouse),
        run_sql_spec(feed.table("works"), **spec_tables),
    )
    version_keys_df = (
        feeds.read_landing(feed, warehouse)
        .select(feed.key(), feed.version())
        .distinct()
    )
    versions_df = (
        versions_table(feed, warehouse).read().select(feed.key_name, feed.version_name)
    )
    assert_same_rows(versions_df, version_keys_df.toDF(*versions_df.columns))


def article(pmid):
    return f"<PubmedArticle><MedlineCitation><PMID>{pmid}</PMID></MedlineCitation></PubmedArticle>"


def test_skips_file_deleted_after_listing(warehouse, tmp_path, monkeypatch):
    input_dir = tmp_path / "deliveries"
    input_dir.mkdir()
    for pmid in (1, 2, 3):
        (input_dir / f"{pmid}.xml").write_text(article(pmid))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped once listed"
    ):
        patch.setattr(
            feeds, "is_record", lambda: F.raise_error("stopped once listed").isNull()
        )
        feeds.run_feed(BIOMED, str(input_dir), Streams(warehouse))
    (input_dir / "3.xml").unlink()
    assert feeds.run_feed(BIOMED, str(input_dir), Streams(warehouse)) == {
        "valid_pmid": 0
    }
    assert sorted(
        work.pmid for work in read_stored_works(BIOMED, warehouse).collect()
    ) == [1, 2]


def test_truncated_archive_yields_complete_records_and_is_logged(
    warehouse, tmp_path, caplog
):
    input_dir = tmp_path / "deliveries"
    input_dir.mkdir()
    # A synthetic archive, truncated partway through its third record.
    compressed = gzip.compress(
        f"<all>{article(1)}{article(2)}{article(3)}</all>".encode(), 0
    )
    (input_dir / "1.xml.gz").write_bytes(compressed[:-40])
    (input_dir / "2.xml").write_text(article(4))
    feeds.run_feed(BIOMED, str(input_dir), Streams(warehouse))
    assert sorted(
        work.pmid for work in read_stored_works(BIOMED, warehouse).collect()
    ) == [1, 2, 4]
    assert "1.xml.gz can't be unpacked" in caplog.text and "2.xml" not in caplog.text


def test_stored_table_streams_committed_rows_exactly_once(spark, warehouse):
    table = warehouse.table("numbers", lookup_key="id")
    consumed_rows = {"early": [], "late": []}

    def consume_available(name):
        bookmarks = warehouse.progress_of(f"bookmarks/{name}")
        stream_df = stream_table(spark, warehouse.root, "numbers", bookmarks=bookmarks)
        await_stages(
            Streams(warehouse).each_portion(
                name,
                stream_df,
                lambda batch_df: consumed_rows[name].extend(batch_df.collect()),
            )
        )
        return sorted(row_id for (row_id,) in consumed_rows[name])

    table.replace(spark.range(5))
    table.append(spark.range(5, 10))
    table.compact()
    table.append(spark.range(100, 105))
    max(Path(table.path).glob("*/_SUCCESS")).unlink()
    assert consume_available("early") == list(range(10))

    table.append(spark.range(10, 12))
    for uri in table.superseded():
        shutil.rmtree(uri.removeprefix("file:"))
    assert consume_available("early") == consume_available("late") == list(range(12))


def test_feed_without_files_has_empty_tables(warehouse, tmp_path):
    (tmp_path / "none").mkdir()
    feeds.run_feed(REGISTRY, str(tmp_path / "none"), Streams(warehouse))
    assert feeds.read_landing(REGISTRY, warehouse).isEmpty()
    assert versions_table(REGISTRY, warehouse).read().isEmpty()
    assert read_stored_works(REGISTRY, warehouse).isEmpty()


def test_feed_with_trigger_interval_ingests_files_until_stopped(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "deliveries"
    table = works_table(REGISTRY, warehouse)
    input_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        runner = Streams(warehouse, Pace(interval="1 second"))
        future = pool.submit(feeds.run_feed, REGISTRY, str(input_dir), runner)
        try:
            for file_number in (1, 2):
                (tmp_path / "upload").write_text(
                    json.dumps({"items": [{"DOI": str(file_number)}]})
                )
                (tmp_path / "upload").rename(input_dir / f"{file_number}.json")
                deadline = time.monotonic() + 180
                while not table.exists() or table.read().count() < file_number:
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.5)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result() == {"valid_DOI": 0}
