"""Scheduled batch ingestion of a file feed, with a persistent audit log of each run.

A run lists its folder on the executors and anti-joins the listing with a table of seen files. Each
file is therefore ingested once, regardless of its timestamp, and the driver never holds the listing.

New files are claimed in a single write and assigned to numbered batches (the `portion` column).
Every write for a batch is tagged with its ID, which makes it idempotent, and the log entry is
written last. A run first resumes any claimed batches that have no log entry, with identical counts.

The run metadata tables are compacted as writes accumulate, so a run opens a bounded number of
folders regardless of how many runs preceded it.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from recordflow.operators.totals import add_prefix_sums
from recordflow.operators.unions import union_all
from recordflow.operators.upsert import IGNORED, INSERTED, UPDATED, classify_changes
from recordflow.plans.works.feed import Feed
from recordflow.plans.works.upkeep import (
    filter_superseding_works,
    unstored,
    versions_table,
    works_table,
)
from recordflow.scratch import temporary_folder, materialize_to_parquet
from recordflow.session import run_concurrently
from recordflow.sources.filesystem import Location
from recordflow.sources.formats import RAW_RECORD_COLUMNS, is_record
from recordflow.sources.listing import list_files
from recordflow.sources.splits import SPLIT_BYTES, extract_from_listed_files
from recordflow.sources.store import Table, Warehouse
from recordflow.sources.tables import Pace

COUNT_COLUMNS = ("files", "records", "dropped", "new_versions", INSERTED, UPDATED)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScheduledFeed:
    """Maintains a feed's landing, versions and works tables, plus three run metadata tables.

    `<feed>_seen` records each file with its run and batch, `<feed>_changes` each key that a batch
    inserted or updated, and `<feed>_log` the counts for each batch.
    """

    feed: Feed
    warehouse: Warehouse
    pace: Pace = Pace()
    split_bytes: int = SPLIT_BYTES

    def run(self, folder: str, name: str) -> None:
        """Ingest the unseen files in `folder` and log them under the given run name."""
        spark = self.warehouse.spark
        seen_table = self._table("seen")
        if Location(spark, f"{self._table('landing').path}/_spark_metadata").exists():
            raise ValueError(
                f"The {self.feed.name} feed of this warehouse runs as a stream."
            )
        start_batch_id = _next_batch_id(self._table("log"))
        with temporary_folder(spark, "listing") as scratch_dir:
            end_batch_id = self._claim(
                list_files(spark, folder, scratch_dir), name, scratch_dir
            )
        for batch_id in range(start_batch_id, end_batch_id):
            with temporary_folder(spark, "portion") as scratch_dir:
                self._apply(
                    seen_table.read().filter(F.col("portion") == batch_id),
                    batch_id,
                    scratch_dir,
                )
        # Compact last: a batch needs its tagged folders until its log entry has been written.
        for stage in ("seen", "changes", "log"):
            self._table(stage).tidy()

    def log(self) -> DataFrame:
        """Return one row per run that found files, with its counts and the running total of `works`.

        `records` counts landed records and `dropped` those with a null key. `new_versions` counts
        (key, version) pairs that no earlier run saw. A key is `inserted` if no earlier run saw it,
        and otherwise `updated` if its latest version has advanced.
        """
        if not self._table("log").exists():
            columns = "".join(f", {name} bigint" for name in (*COUNT_COLUMNS, "works"))
            return self.warehouse.spark.createDataFrame([], f"run string{columns}")
        sums = (F.sum(name).alias(name) for name in COUNT_COLUMNS)
        runs = (
            self._table("log")
            .read()
            .groupBy("run")
            .agg(F.max("portion").alias("last"), *sums)
        )
        # An unpartitioned window is safe here because there is only one row per run.
        return runs.withColumn(
            "works", F.sum(INSERTED).over(Window.orderBy("last"))
        ).drop("last")

    def _table(self, stage: str) -> Table:
        return self.warehouse.table(self.feed.table(stage))

    def _claim(self, files: DataFrame, name: str, scratch_dir: str) -> int:
        """Assign unseen files to this run's batches and return the next unused batch ID."""
        seen_table = self._table("seen")
        if seen_table.exists():
            files = materialize_to_parquet(
                files.join(seen_table.read(), "file_path", "left_anti"), scratch_dir
            )
        weight = F.lit(1) if self.pace.files else F.col("size")
        batch_limit = self.pace.files or self.pace.size
        first_batch_id = _next_batch_id(seen_table)
        file_count, total_weight = files.agg(F.count("*"), F.sum(weight)).first()
        if not file_count:
            return first_batch_id
        batch_id = F.lit(first_batch_id).cast("bigint")
        if total_weight > batch_limit:
            # Cap each file's weight at the batch limit so that batch IDs have no gaps.
            weights = {"before": F.least(weight, F.lit(batch_limit))}
            files = add_prefix_sums(
                files, ["file_id", "file_path"], weights, scratch_dir
            )
            batch_id += F.expr(f"before div {batch_limit}")
        claim_columns = F.lit(name).alias("run"), batch_id.alias("portion")
        seen_table.append(files.select("file_id", "file_path", "size", *claim_columns))
        return (
            _next_batch_id(seen_table)
            if total_weight > batch_limit
            else first_batch_id + 1
        )

    def _apply(self, files: DataFrame, batch_id: int, scratch_dir: str) -> None:
        feed, tag = self.feed, f"portion{batch_id}"
        run_name = files.first()["run"]
        records = self._land(files, tag, scratch_dir).drop(*RAW_RECORD_COLUMNS)

        def write_versions() -> DataFrame:
            table = versions_table(feed, self.warehouse)
            versions = feed.versions(records)
            versions = (
                materialize_to_parquet(versions, scratch_dir)
                if table.exists()
                else versions
            )
            return table.append(unstored(feed, versions, table), tag)

        def write_works() -> DataFrame:
            return self._upsert(
                materialize_to_parquet(feed.traced_works(records), scratch_dir),
                run_name,
                tag,
            )

        steps = [write_versions, write_works]
        versions, changes = run_concurrently(
            self.warehouse.spark, lambda step: step(), steps
        )
        labeled_dfs = [
            _marks(files, F.lit("files")),
            _marks(records, F.lit("records")),
            _marks(records.filter(feed.key().isNull()), F.lit("dropped")),
            _marks(versions, F.lit("new_versions")),
            _marks(changes.filter("is_first_in_run"), F.col("outcome")),
        ]
        log_entry = union_all(labeled_dfs).agg(
            F.lit(run_name).alias("run"),
            F.lit(batch_id).cast("bigint").alias("portion"),
            F.current_timestamp().alias("finished_at"),
            *(F.count_if(F.col("mark") == name).alias(name) for name in COUNT_COLUMNS),
        )
        self._table("log").append(log_entry, tag)

    def _land(self, files: DataFrame, tag: str, scratch_dir: str) -> DataFrame:
        landing_table = self._table("landing")
        file_format = self.feed.files
        corruption_metrics = Observation()
        if (landed := landing_table.appended(tag)) is not None:
            return landed
        sample_error = F.min(F.concat("file_path", F.lit(" "), "damage")).alias(
            "example"
        )
        extracted = extract_from_listed_files(
            files, file_format, scratch_dir, self.split_bytes
        )
        observed = extracted.observe(
            corruption_metrics, F.count("damage").alias("files"), sample_error
        )
        records = file_format.parsed(observed.filter(is_record())).drop(
            "file_path", "damage"
        )
        landed = landing_table.append(
            records.withColumn("landed_at", F.current_timestamp()), tag
        )
        if corruption_metrics.get["files"]:
            logger.warning(
                "Damaged files: %(files)d. For example, %(example)s",
                corruption_metrics.get,
            )
        return landed

    def _upsert(self, works: DataFrame, run_name: str, tag: str) -> DataFrame:
        """Upsert the works and return their changes.

        The changes are persisted before the merge because they cannot be detected afterwards.
        """
        feed = self.feed
        keys = [self.feed.key_name]
        changes_table = self._table("changes")
        table = works_table(feed, self.warehouse)
        existing = table.matching(works, keys) if table.exists() else works.limit(0)
        classified = classify_changes(existing, works, keys, [feed.work_version_name])
        changes = classified.filter(F.col("outcome") != IGNORED).select(
            *keys, "outcome"
        )

        # Count each key once per run, even if several batches change it.
        prior_changes = (
            changes_table.read().filter(F.col("run") == run_name)
            if changes_table.exists()
            else changes.limit(0)
        )
        prior_keys = prior_changes.select(
            *keys, F.lit(False).alias("is_first_in_run")
        ).distinct()
        flagged = changes.join(prior_keys, keys, "left").fillna(
            {"is_first_in_run": True}
        )
        stored_changes = changes_table.append(
            flagged.withColumn("run", F.lit(run_name)), tag
        )
        table.merge(filter_superseding_works(feed, works, existing), keys)
        return stored_changes


def _next_batch_id(table: Table) -> int:
    last_batch_id = (
        table.last_write().agg(F.max("portion")).first()[0] if table.exists() else -1
    )
    return last_batch_id + 1


def _marks(df: DataFrame, label: Column) -> DataFrame:
    return df.select(label.alias("mark"))
