"""Assign stable surrogate IDs to the works in the monthly catalogue releases.

A work's natural key is its DOI, falling back to its pmid, so a work that gains, loses or changes
its DOI counts as a new work. The old ID stays in the table and redirects to the work that its
pmid now belongs to.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.dates import utc_day
from recordflow.operators.joins import skew_join
from recordflow.operators.ranking import iter_distinct_sorted, best_per_key
from recordflow.operators.totals import add_prefix_sums
from recordflow.operators.unions import union_all
from recordflow.operators.upsert import filter_effective_changes, classify_changes
from recordflow.plans.catalogue.links import doi_key
from recordflow.plans.catalogue.merge import select_best_links, build_feed_scored_keys
from recordflow.plans.catalogue.outline import to_slim_records
from recordflow.plans.works import BIOMED, REGISTRY, Feed
from recordflow.plans.works.feed import precedence_columns
from recordflow.scratch import COMPRESSION, temporary_folder, materialize_to_parquet
from recordflow.session import run_concurrently
from recordflow.sources.filesystem import Location
from recordflow.sources.store import Table, Warehouse

WORK_IDS_TABLE = "work_ids"
# `last_pmid` is the work's pmid in its last release, used to redirect its ID once it drops out.
WORK_IDS_SCHEMA = """
    work_id bigint, doi string, pmid bigint, first_release date, last_release date,
    current_id bigint, last_pmid bigint
"""


def add_releases(records: Mapping[Feed, DataFrame], table: Table) -> None:
    """Add a release for each month with landed records, resuming from the last month started.

    That month is reprocessed because it may have been incomplete. Records from then on are read
    once, however many months they span. They are upserted into state tables next to the ID table,
    which hold only the columns needed for linking (about 100 bytes per work).

    Later months are upserted into the state tables only after their IDs are written, so any
    missing release can be rebuilt after an interrupted run.
    """
    spark = table.spark
    state = Warehouse(table.spark, f"{table.path}_state")
    if not table.exists():
        table.replace(spark.createDataFrame([], WORK_IDS_SCHEMA).limit(0))
    start_markers = Location(spark, state.path("begun")).glob("[0-9]*")
    if start_markers:
        since = _month_start(date.fromisoformat(start_markers[-1].rpartition("/")[2]))
        records = {
            feed: df.filter(F.col("landed_at") >= since) for feed, df in records.items()
        }
    months = list(
        iter_distinct_sorted(union_all(df.select(_month()) for df in records.values()))
    )
    if not months:
        return
    first_month, last_month = months[0], months[-1]

    Location(spark, state.path(f"begun/{first_month}")).touch()
    with temporary_folder(spark, "releases") as temp_dir:

        def init_key_store(feed: Feed) -> _ScoredKeyStore:
            monthly_keys = _stage_monthly_keys(feed, records[feed], temp_dir)
            store = _ScoredKeyStore(
                state.table(feed.table("keys"), monthly_keys.columns[0]),
                monthly_keys,
                first_month,
            )
            store.upsert(monthly_keys.filter(F.col("month") == first_month))
            return store

        stores = run_concurrently(spark, init_key_store, [BIOMED, REGISTRY])
        earlier_releases = [
            materialize_to_parquet(
                _get_release_works(*(store.as_of(month) for store in stores), month),
                temp_dir,
            )
            for month in months[:-1]
        ]
        latest_keys = run_concurrently(
            spark,
            lambda store: materialize_to_parquet(store.as_of(last_month), temp_dir),
            stores,
        )
        add_release(*latest_keys, last_month, table, earlier_releases)
        if last_month > first_month:
            pending_keys = {
                store: df.filter(F.col("month") > first_month)
                for store, df in zip(stores, latest_keys)
            }
            run_concurrently(
                spark, lambda store: store.upsert(pending_keys[store]), stores
            )
            Location(spark, state.path(f"begun/{last_month}")).touch()


def add_release(
    biomed_keys: DataFrame,
    registry_keys: DataFrame,
    month: date,
    table: Table,
    earlier_releases: Sequence[DataFrame] = (),
) -> None:
    """Assign IDs to a release's new works and redirect the IDs of works missing from it.

    The release's works are passed as scored keys (see `build_scored_keys`), which are read more
    than once. Works in `earlier_releases` are assigned IDs in the same step. Those releases need
    no redirects, because only the latest release determines an ID's redirect target.
    """
    existing_ids = table.read()
    id_count, latest_release = existing_ids.agg(
        F.count("*"), F.max("last_release")
    ).first()
    if latest_release and month < latest_release:
        return
    release_works = union_all(
        [*earlier_releases, _get_release_works(biomed_keys, registry_keys, month)]
    )
    if latest_release:
        release_works = release_works.filter(F.col("release") >= latest_release)
    release_ranges = release_works.groupBy("work").agg(
        F.min("release").alias("first"),
        F.max("release").alias("last"),
        F.max_by("pmid", "release").alias("pmid"),
    )
    existing_works = existing_ids.withColumn(
        "work", _work_key_struct(F.col("doi"))
    ).drop("doi", "pmid")
    last_pmid = F.when(F.col("last").isNotNull(), F.col("pmid")).otherwise(
        F.col("last_pmid")
    )
    works = existing_works.join(release_ranges, "work", "full").select(
        "work_id",
        "work.*",
        F.coalesce("first_release", "first").alias("first_release"),
        F.coalesce("last", "last_release").alias("last_release"),
        F.col("last").eqNullSafe(month).alias("is_held"),
        last_pmid.alias("last_pmid"),
    )
    with temporary_folder(table.spark, "release") as temp_dir:
        with_ids = materialize_to_parquet(
            _assign_work_ids(
                materialize_to_parquet(works, temp_dir), id_count, temp_dir
            ),
            temp_dir,
        )
        successors = _find_successor_ids(
            with_ids.filter("is_held"), biomed_keys, registry_keys
        )
        with_successors = skew_join(with_ids, successors, ["last_pmid"], "left")
        current_id = F.coalesce(
            F.when(~F.col("is_held"), F.col("successor")), "work_id"
        )
        table.replace(
            with_successors.withColumn("current_id", current_id).select(
                existing_ids.columns
            )
        )


@dataclass(frozen=True, eq=False)
class _ScoredKeyStore:
    """A feed's scored keys: persisted in `table` through month `first`, staged in `monthly`."""

    table: Table
    monthly: DataFrame
    first: date

    def as_of(self, month: date) -> DataFrame:
        """Return a month-end snapshot of all works' keys. Persisted keys have a null `month`."""
        stored_keys = self.table.read().withColumn("month", F.lit(None).cast("date"))
        if month == self.first:
            return stored_keys
        staged_keys = self.monthly.filter(
            (F.col("month") > self.first) & (F.col("month") <= month)
        )
        order_by = [F.desc("standing"), F.asc_nulls_first("month")]
        return best_per_key(
            stored_keys.unionByName(staged_keys), [self.table.lookup_key], order_by
        )

    def upsert(self, updates: DataFrame) -> None:
        updates = updates.drop("month")
        key_cols = [self.table.lookup_key]
        if self.table.exists():
            updates = filter_effective_changes(
                classify_changes(
                    self.table.matching(updates, key_cols),
                    updates,
                    key_cols,
                    ["standing"],
                )
            )
        self.table.merge(updates, key_cols)


def _stage_monthly_keys(feed: Feed, records: DataFrame, temp_dir: str) -> DataFrame:
    """Stage the scored keys of each work's latest record per month, partitioned by month."""

    def best_per_month(
        df: DataFrame, key_cols: Sequence, order_by: Sequence
    ) -> DataFrame:
        return best_per_key(df, [*key_cols, "month"], order_by)

    slim_records = to_slim_records(feed, records).withColumn("month", _month())
    precedence = F.struct(*precedence_columns(F.col(feed.work_version_name))).alias(
        "standing"
    )
    works = feed.traced_works(slim_records, best_per_month, more=["month"])
    scored_keys = build_feed_scored_keys(feed, works, precedence, F.col("month"))
    path = f"{temp_dir}/{feed.name}"
    scored_keys.write.parquet(path, partitionBy="month", compression=COMPRESSION)
    return records.sparkSession.read.schema(scored_keys.schema).parquet(path)


def _get_release_works(
    biomed_keys: DataFrame, registry_keys: DataFrame, month: date
) -> DataFrame:
    """Return the works in a month's release, each with its pmid."""
    links = select_best_links(
        *(df.drop("standing", "month") for df in (biomed_keys, registry_keys))
    )
    return links.select(
        _work_key_struct(doi_key()), "pmid", F.lit(month).alias("release")
    )


def _month_start(month: date) -> datetime:
    return datetime(month.year, month.month, 1, tzinfo=UTC)


def _month() -> Column:
    return F.trunc(utc_day(F.col("landed_at")), "month").alias("month")


def _work_key_struct(doi: Column) -> Column:
    pmid = F.when(doi.isNull(), F.col("pmid"))
    return F.struct(doi.alias("doi"), pmid.alias("pmid")).alias("work")


def _assign_work_ids(works: DataFrame, id_offset: int, temp_dir: str) -> DataFrame:
    is_new = F.col("work_id").isNull()
    order_by = ["first_release", F.asc_nulls_last("doi"), "pmid"]
    new_works = add_prefix_sums(
        works.filter(is_new), order_by, {"before": F.lit(1)}, temp_dir
    )
    new_works = new_works.withColumn("work_id", F.col("before") + id_offset + 1).drop(
        "before"
    )
    return works.filter(~is_new).unionByName(new_works)


def _find_successor_ids(
    active_works: DataFrame, biomed_keys: DataFrame, registry_keys: DataFrame
) -> DataFrame:
    """Map each pmid to the lowest ID among its linked works, falling back to its own work ID."""
    ids_by_doi = (
        active_works.select("doi", "work_id").dropna().toDF("biomed_key", "by_doi")
    )
    unmatched_registry = registry_keys.withColumnRenamed(
        "registry_key", "biomed_key"
    ).join(biomed_keys.select("biomed_key").distinct(), "biomed_key", "left_anti")
    title_groups = unmatched_registry.join(ids_by_doi, "biomed_key").groupBy(
        F.col("registry_title").alias("biomed_title")
    )
    ids_by_title = title_groups.agg(F.min("by_doi").alias("by_title"))
    ids_by_pmid = active_works.select("pmid", F.col("work_id").alias("alone")).dropna()
    for id_lookup in (ids_by_doi, ids_by_title, ids_by_pmid):
        biomed_keys = skew_join(biomed_keys, id_lookup, id_lookup.columns[:1], "left")
    successor = F.coalesce("by_doi", "by_title", "alone")
    return biomed_keys.select(
        F.col("pmid").alias("last_pmid"), successor.alias("successor")
    )
