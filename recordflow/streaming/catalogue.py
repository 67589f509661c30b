"""Incremental maintenance of the merged catalogue and its DOI links from both sources."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.joins import skew_join, semi_join
from recordflow.operators.unions import union_all
from recordflow.plans.catalogue.merge import MERGED_TABLE, rebuild_catalogue
from recordflow.plans.catalogue.update import (
    MERGED_FEEDS,
    build_catalogue,
    is_built,
    update_catalogue,
)
from recordflow.plans.works import BIOMED, REGISTRY, Feed
from recordflow.scratch import temporary_folder, materialize_to_parquet
from recordflow.session import run_concurrently
from recordflow.sources.store import Table, Warehouse
from recordflow.sources.tables import has_table, stream_table
from recordflow.streaming.feeds import start_works_stream, run_feed
from recordflow.streaming.runner import StreamStage, Streams, await_stages

DOI_OCCURRENCES_TABLE = "doi_sightings"
LINKS_TABLE = "doi_links"

_LINK_KEYS = ["pmid", "doi"]


def refresh_catalogue(
    source: str, feed_dirs: Mapping[Feed, str], streams: Streams
) -> dict[str, int]:
    """Ingest new landed records from `source` and files from `feed_dirs`, then rebuild the catalogue.

    Each stage resumes from its own checkpoint, so an interrupted job can simply be rerun. Returns
    the number of records dropped by each feed's key rule.
    """
    if streams.pace.interval:
        raise ValueError(
            "A refresh merges once both feeds are done, so they must come to an end."
        )
    spark = streams.warehouse.spark

    def ingest_feed(feed: Feed) -> tuple[str, int]:
        failure_counts = Counter()
        if has_table(spark, source, feed.table("records")):
            bookmarks = streams.warehouse.progress_of("bookmarks/refresh")
            records = stream_table(
                spark, source, feed.table("records"), streams.pace, bookmarks
            )
            failure_counts.update(
                await_stages(start_works_stream(feed, records, streams))
            )
        failure_counts.update(run_feed(feed, feed_dirs[feed], streams))
        return feed.key_rule_name, failure_counts[feed.key_rule_name]

    dropped_counts = dict(run_concurrently(spark, ingest_feed, MERGED_FEEDS))
    rebuild_catalogue(streams.warehouse.root, streams.warehouse)
    return dropped_counts


def keep_catalogue(records: Mapping[Feed, DataFrame], streams: Streams) -> StreamStage:
    """Maintain the catalogue and its dedicated works tables from the two record streams.

    Both run in one query so that each table has a single writer. The first micro-batch triggers a
    full build; later ones update only the affected works. The feed jobs may share the warehouse.
    """
    warehouse = streams.warehouse

    def process_batch(batch_df: DataFrame) -> None:
        records_by_feed = {
            feed: _select_feed_records(feed, batch_df) for feed in records
        }
        if is_built(warehouse):
            update_catalogue(records_by_feed, warehouse)
        else:
            build_catalogue(records_by_feed, warehouse)

    combined_df = union_all(
        df.select(F.struct("*").alias(feed.name)) for feed, df in records.items()
    )
    return streams.each_portion(MERGED_TABLE, combined_df, process_batch)


def keep_doi_links(records: Mapping[Feed, DataFrame], streams: Streams) -> StreamStage:
    """Upsert a link between a pmid and a registry DOI once any version of each has landed."""
    columns_by_feed = {
        BIOMED: [BIOMED.key().alias("pmid"), BIOMED.doi().alias("doi")],
        REGISTRY: [F.lower(REGISTRY.key()).alias("doi")],
    }
    occurrences_df = union_all(
        records[feed].select(*columns, "landed_at").dropna()
        for feed, columns in columns_by_feed.items()
    )
    return streams.each_portion(
        LINKS_TABLE,
        occurrences_df,
        lambda batch_df: _upsert_doi_links(batch_df, streams.warehouse),
    )


def _select_feed_records(feed: Feed, combined_df: DataFrame) -> DataFrame:
    return combined_df.dropna(subset=feed.name).select(f"{feed.name}.*")


def _upsert_doi_links(batch_df: DataFrame, warehouse: Warehouse) -> None:
    """Upsert links and the earliest occurrence of each (pmid, DOI) and registry DOI (null pmid).

    Links are written before occurrences, so an interrupted batch is still treated as new on retry.
    """
    occurrences_table = warehouse.table(DOI_OCCURRENCES_TABLE, "doi")
    links_table = warehouse.table(LINKS_TABLE)
    with temporary_folder(warehouse.spark, "sightings") as temp_dir:
        updates_df = related_df = materialize_to_parquet(
            _get_earliest_occurrences(batch_df), temp_dir
        )
        if occurrences_table.exists():
            updates_df = materialize_to_parquet(
                _filter_earlier_than_stored(updates_df, occurrences_table), temp_dir
            )
            related_df = _get_earliest_occurrences(
                _find_cross_source_matches(updates_df, occurrences_table).unionByName(
                    updates_df
                )
            )
        links_table.merge(_links(related_df), _LINK_KEYS)
        occurrences_table.merge(updates_df, _LINK_KEYS)


def _get_earliest_occurrences(occurrences_df: DataFrame) -> DataFrame:
    return occurrences_df.groupBy(*_LINK_KEYS).agg(
        F.min("landed_at").alias("landed_at")
    )


def _filter_earlier_than_stored(occurrences_df: DataFrame, table: Table) -> DataFrame:
    stored_df = table.matching(occurrences_df, _LINK_KEYS)
    return _get_earliest_occurrences(stored_df.unionByName(occurrences_df)).subtract(
        stored_df.select(*occurrences_df.columns)
    )


def _find_cross_source_matches(updates_df: DataFrame, table: Table) -> DataFrame:
    """Return the stored occurrences of the same DOIs from the other source."""
    in_registry = F.col("pmid").isNull()
    lookup_keys_df = updates_df.select(
        "doi", (~in_registry).alias("in_registry")
    ).distinct()

    def filter_matches(stored_df: DataFrame) -> DataFrame:
        flagged_df = stored_df.withColumn("in_registry", in_registry)
        return semi_join(flagged_df, lookup_keys_df, lookup_keys_df.columns).drop(
            "in_registry"
        )

    return table.read(filter_matches, table.keys_of(updates_df))


def _links(occurrences_df: DataFrame) -> DataFrame:
    in_registry = F.col("pmid").isNull()
    biomed_df = occurrences_df.filter(~in_registry).withColumnRenamed(
        "landed_at", "biomed_first"
    )
    registry_df = occurrences_df.filter(in_registry).selectExpr(
        "doi", "landed_at AS registry_first"
    )
    first_seen_columns = ["biomed_first", "registry_first"]
    return skew_join(biomed_df, registry_df, ["doi"]).select(
        *_LINK_KEYS,
        *first_seen_columns,
        F.greatest(*first_seen_columns).alias("linked_at"),
    )
