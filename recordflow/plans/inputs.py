"""Query inputs, read from a directory of input tables or from a warehouse populated by jobs."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.unions import union_all
from recordflow.plans.catalogue.merge import MERGED_TABLE, merge_works
from recordflow.plans.catalogue.outline import merge_slim_works
from recordflow.plans.harvest.runs import RESULTS_TABLE
from recordflow.plans.organisations.register import ORGANISATIONS_TABLE, load_releases
from recordflow.plans.works import BIOMED, REGISTRY, Feed
from recordflow.plans.works.directory import ARTICLES_TABLE, articles
from recordflow.plans.works.feed import PROVENANCE, add_provenance_columns
from recordflow.scratch import create_session_dir
from recordflow.session import spread
from recordflow.sources.deliveries import restore_raw_files
from recordflow.sources.formats import RAW_RECORD_COLUMNS, FileFormat
from recordflow.sources.store import Table, Warehouse
from recordflow.sources.tables import Pace, has_table, read_table, stream_table

# Default cutoff for incremental queries: records that landed at or after this time count as new.
NEW_SINCE = datetime(2024, 6, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Inputs:
    """Access to the tables in `data_dir`. Tables that are not stored are derived on the fly.

    Derived works are not materialized, so a query computes only the columns it uses.
    """

    spark: SparkSession
    data_dir: str
    pace: Pace = Pace()
    bookmarks: str | None = None

    def has(self, name: str) -> bool:
        return has_table(self.spark, self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.data_dir, name, self.pace, self.bookmarks)

    def records(self, feed: Feed) -> DataFrame:
        """Return all landed records. Feed-ingested ones have a `file_id` but a null `record_id`."""
        return _to_records(map(self.table, self._record_tables(feed)))

    def records_split_at(
        self, feed: Feed, cutoff: datetime
    ) -> tuple[DataFrame, DataFrame]:
        """Split the records into those that landed before `cutoff` and those at or after it."""
        records = self.records(feed)
        is_before_cutoff = F.col("landed_at") < F.lit(cutoff)
        return records.filter(is_before_cutoff), records.filter(~is_before_cutoff)

    def record_stream(self, feed: Feed) -> DataFrame:
        return _to_records(map(self.stream, self._record_tables(feed)))

    def record_streams(self, feeds: Iterable[Feed]) -> dict[Feed, DataFrame]:
        return {feed: self.record_stream(feed) for feed in feeds}

    def works(self, feed: Feed) -> DataFrame:
        """Return the current works. Stored works cover only the records their feed ingested."""
        if not self.has(feed.table("works")):
            return feed.works(self.records(feed))
        works = self.table(feed.table("works"))
        if self.has(feed.table("records")):
            works = feed.latest_works(
                union_all([works, feed.traced_works(self.records(feed))])
            )
        return works.drop(*PROVENANCE)

    def catalogue(self) -> DataFrame:
        if self.has(MERGED_TABLE):
            return self.table(MERGED_TABLE)
        return merge_works(self.works(BIOMED), self.works(REGISTRY))

    def catalogue_outline(self) -> DataFrame:
        """Return the catalogue for queries that only check whether abstracts and authors exist."""
        if self.has(MERGED_TABLE) or self.has(REGISTRY.table("works")):
            return self.catalogue()
        return merge_slim_works(self.records(BIOMED), self.records(REGISTRY))

    def directory_articles(self) -> DataFrame:
        if self.has(ARTICLES_TABLE):
            return self.table(ARTICLES_TABLE)
        return articles(self.archive("directory"))

    def archive(self, source: str) -> DataFrame:
        """Return one row per raw file of a source, spread across all cores as parsing is costly."""
        return spread(self.table(f"{source}_files"))

    def restored_archive(self, source: str, file_format: FileFormat) -> str:
        """Restore a source's archived raw files to a shared directory and return its path."""
        output_dir = create_session_dir(self.spark, "deliveries")
        restore_raw_files(
            self.table(f"{source}_files"), output_dir, file_format.extension
        )
        return output_dir

    def snapshots(self) -> DataFrame:
        return self.table("organisation_snapshots")

    def organisations(self) -> DataFrame:
        if self.has(ORGANISATIONS_TABLE):
            return self.table(ORGANISATIONS_TABLE)
        table = Warehouse.for_session(self.spark).table(ORGANISATIONS_TABLE)
        load_releases(self.snapshots(), table)
        return table.read()

    def pages(self) -> DataFrame:
        return self.table("publisher_pages")

    def results(self) -> DataFrame:
        return self.table(RESULTS_TABLE)

    def result_stream(self) -> DataFrame:
        return self.stream(RESULTS_TABLE)

    def copy_of_results(
        self, warehouse: Warehouse, lookup_key: str | None = None
    ) -> Table:
        """Return a writable results table seeded with the existing fetch results."""
        table = warehouse.table(RESULTS_TABLE, lookup_key)
        table.replace(self.results())
        return table

    def _record_tables(self, feed: Feed) -> list[str]:
        table_names = [feed.table("records"), feed.table("landing")]
        return [name for name in table_names if self.has(name)] or table_names[:1]


def _to_records(dfs: Iterable[DataFrame]) -> DataFrame:
    records = union_all(dfs).drop(*RAW_RECORD_COLUMNS)
    return (
        records if "record_id" in records.columns else add_provenance_columns(records)
    )
