"""Incremental updates of the stored catalogue, without a full re-merge.

A changed work can only affect catalogue rows connected to its old or new DOI and title. That scope
is found by traversing a narrow table of edges between keys. The works in scope are then looked up,
re-merged and diffed against the stored rows, and only the differences are written. Every lookup
reads only the buckets that contain its keys.

The job keeps its own works tables as state, holding the works the catalogue was built from. A
record therefore counts as new until it reaches the catalogue, regardless of what the feeds have
stored in the meantime.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.identifiers import work_key
from recordflow.operators.joins import anti_join
from recordflow.operators.unions import union_all
from recordflow.operators.upsert import differences
from recordflow.plans.catalogue.links import (
    biomed_match_columns,
    registry_match_columns,
)
from recordflow.plans.catalogue.merge import (
    MERGED_COLUMNS,
    get_catalogue_table,
    merge_works,
)
from recordflow.plans.works import BIOMED, REGISTRY, Feed
from recordflow.plans.works.upkeep import (
    upsert_works,
    select_works_to_upsert,
    works_table,
)
from recordflow.scratch import temporary_folder, materialize_to_parquet
from recordflow.session import run_concurrently
from recordflow.sources.store import Table, Warehouse

CHANGES_TABLE = "merged_works_changes"
STATE_SECTION = "merged_works_state"
TIES_TABLE = "ties"
MERGED_FEEDS = (BIOMED, REGISTRY)

_ROW_KEYS = ["doi", "pmid"]
_EXCLUDED_COLUMNS = ("references", "funder")


def is_built(warehouse: Warehouse) -> bool:
    """Return whether `build_catalogue` has completed in this warehouse, so updates can run."""
    return _get_key_edges_table(warehouse).exists()


def build_catalogue(records: Mapping[Feed, DataFrame], warehouse: Warehouse) -> Table:
    """Store both feeds' works and key edges, and overwrite the catalogue with the merged works."""
    state = warehouse.section(STATE_SECTION)
    catalogue = get_catalogue_table(warehouse)

    def upsert_and_read(feed: Feed) -> DataFrame:
        upsert_works(feed, records[feed], state)
        return works_table(feed, state).read()

    works = run_concurrently(warehouse.spark, upsert_and_read, MERGED_FEEDS)
    catalogue.replace(merge_works(*works, dealt=True), dealt=True)
    _get_key_edges_table(warehouse).replace(_build_key_edges(*works))
    return catalogue


def update_catalogue(
    records: Mapping[Feed, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Apply new records from both feeds to an existing catalogue and its works tables.

    Returns the changes, which are also appended to the change feed: `work_key`, `change_type`, a
    summary of the `old` row and the full `new` row. If the job fails, retry it with the same
    records. The works tables are written last, so the retry still treats the records as new, and
    the change feed accepts only one batch of changes per catalogue version.
    """
    catalogue = get_catalogue_table(warehouse)
    change_feed = warehouse.table(CHANGES_TABLE)
    edges_table = _get_key_edges_table(warehouse)
    with temporary_folder(warehouse.spark, "update") as scratch_dir:

        def prepare_upsert(feed: Feed) -> _PendingUpsert:
            table = works_table(feed, warehouse.section(STATE_SECTION))
            upserts = materialize_to_parquet(
                select_works_to_upsert(feed, records[feed], table, scratch_dir),
                scratch_dir,
            )
            return _PendingUpsert(table, feed.key_name, upserts)

        biomed, registry = run_concurrently(
            warehouse.spark, prepare_upsert, MERGED_FEEDS
        )
        edges_table.append(_build_key_edges(biomed.winners, registry.winners))
        scope, affected_biomed, affected_registry = _find_affected_scope(
            biomed, registry, edges_table, scratch_dir
        )
        row_keys = materialize_to_parquet(
            _get_row_keys_in_scope(scope, affected_biomed), scratch_dir
        )
        changes = _diff_catalogue(
            catalogue, merge_works(affected_biomed, affected_registry), row_keys
        )
        published_changes = change_feed.append(
            changes, tag=f"after{catalogue.version()}"
        )
        _apply(published_changes, catalogue)
        run_concurrently(warehouse.spark, _PendingUpsert.store, [biomed, registry])
    return published_changes


@dataclass(frozen=True, eq=False)
class _PendingUpsert:
    """A works table and the rows (`winners`) waiting to be upserted into it."""

    table: Table
    key: str
    winners: DataFrame

    def current(self, lookup_keys: DataFrame, scratch_dir: str) -> DataFrame:
        """Return the post-upsert works for `lookup_keys`, which must cover the pending rows."""
        unchanged = anti_join(
            _read_by_keys(self.table, lookup_keys), self.winners, [self.key]
        ).drop(*_EXCLUDED_COLUMNS)
        return materialize_to_parquet(unchanged, scratch_dir).unionByName(
            self.winners.drop(*_EXCLUDED_COLUMNS)
        )

    def store(self) -> None:
        if not self.winners.isEmpty():
            self.table.merge(self.winners, [self.key], dealt=True)


def _get_key_edges_table(warehouse: Warehouse) -> Table:
    """Return the append-only key edges table. A stale edge only widens the scope slightly."""
    return warehouse.section(STATE_SECTION).table(TIES_TABLE, lookup_key="key")


def _build_key_edges(biomed: DataFrame, registry: DataFrame) -> DataFrame:
    """Build bidirectional edges between each DOI and its title, and each pmid and its join key."""
    pmid = _prefixed_key("pmid", F.col("pmid"))
    doi, title = map(_prefixed_key, ("doi", "title"), registry_match_columns())
    edges = (
        biomed.select(pmid, _biomed_join_key())
        .union(registry.select(doi, title))
        .toDF("key", "other")
    )
    reverse_edge = F.struct(F.col("other").alias("key"), F.col("key").alias("other"))
    return edges.select(
        F.inline(F.array(F.struct("key", "other"), reverse_edge))
    ).dropna(subset="key")


def _find_affected_scope(
    biomed: _PendingUpsert,
    registry: _PendingUpsert,
    edges_table: Table,
    scratch_dir: str,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the keys of rows that may change, and the biomedical and registry works to re-merge.

    A changed DOI matches or unmatches its registry works, which affects works with the same titles.
    A changed title affects the DOIs of the registry works with that title. Changes propagate no
    further, but re-merging those DOIs also requires the title matches of all their case variants.

    `edges_table` must already contain the edges of the pending rows. Each key's edges are looked up
    at most once.
    """

    def find_neighbours(keys: DataFrame, *extra_keys: DataFrame) -> DataFrame:
        neighbours = _read_by_keys(edges_table, keys).select(
            F.col("other").alias("key")
        )
        return materialize_to_parquet(
            union_all([neighbours, *extra_keys]).dropna().distinct(), scratch_dir
        )

    doi, title = map(_prefixed_key, ("doi", "title"), registry_match_columns())
    pmids = biomed.winners.select(_prefixed_key("pmid", F.col("pmid")).alias("key"))
    changed_keys = find_neighbours(pmids, registry.winners.select(doi.alias("key")))
    doi_neighbours = find_neighbours(
        _filter_by_key_type("doi", changed_keys),
        _filter_by_key_type("title", changed_keys),
    )
    titles = _filter_by_key_type("title", doi_neighbours)
    title_neighbours = find_neighbours(titles, _filter_by_key_type("doi", changed_keys))
    dois = _filter_by_key_type("doi", title_neighbours)

    affected_registry = registry.current(_extract_key_values("doi", dois), scratch_dir)
    registry_keys = dois.union(affected_registry.select(title)).dropna().distinct()
    unvisited_keys = materialize_to_parquet(
        anti_join(
            registry_keys,
            _filter_by_key_type("doi", changed_keys).union(titles),
            ["key"],
        ),
        scratch_dir,
    )
    candidate_keys = find_neighbours(
        unvisited_keys,
        pmids,
        _filter_by_key_type("pmid", doi_neighbours),
        _filter_by_key_type("pmid", title_neighbours),
    )
    affected_biomed = biomed.current(
        _extract_key_values("pmid", candidate_keys, "bigint"), scratch_dir
    )
    return union_all([pmids, dois, titles]), affected_biomed, affected_registry


def _get_row_keys_in_scope(scope: DataFrame, biomed: DataFrame) -> DataFrame:
    """Return the DOIs in scope and the pmids whose current join key is in scope."""
    pmid = _prefixed_key("pmid", F.col("pmid"))
    biomed_in_scope = biomed.join(
        scope, F.coalesce(_biomed_join_key(), pmid) == F.col("key"), "left_semi"
    )
    return _filter_by_key_type("doi", scope).union(biomed_in_scope.select(pmid))


def _diff_catalogue(catalogue: Table, merged: DataFrame, scope: DataFrame) -> DataFrame:
    columns = [F.expr(catalogue.lookup_key).alias("key"), *MERGED_COLUMNS]
    old_rows = _read_by_keys(catalogue, scope).select(columns)
    new_rows = _filter_by_keys(merged, catalogue.lookup_key, scope).select(columns)
    latest_row = F.coalesce("new", "old")
    summary_columns = (
        f"old.{name}" for name in (*_ROW_KEYS, "match_type", "quality_score")
    )
    return differences(old_rows, new_rows, ["key"]).select(
        work_key(latest_row["doi"], latest_row["pmid"]).alias("work_key"),
        F.col("change").alias("change_type"),
        F.when(F.col("old").isNotNull(), F.struct(*summary_columns)).alias("old"),
        "new",
    )


def _apply(changes: DataFrame, catalogue: Table) -> None:
    new_rows = changes.filter(F.col("new").isNotNull()).select("new.*")
    old_rows = changes.filter(F.col("old").isNotNull()).select("old.*")
    catalogue.merge(
        new_rows, _ROW_KEYS, delete=anti_join(old_rows, new_rows, _ROW_KEYS)
    )


def _prefixed_key(kind: str, value: Column) -> Column:
    """Prefix a value with its key type, so DOIs, titles and pmids can share one key column."""
    return F.concat(F.lit(f"{kind}:"), value.cast("string"))


def _biomed_join_key() -> Column:
    return F.coalesce(*map(_prefixed_key, ("doi", "title"), biomed_match_columns()))


def _filter_by_key_type(kind: str, keys: DataFrame) -> DataFrame:
    return keys.filter(_has_key_type("key", kind))


def _has_key_type(column: str, *kinds: str) -> Column:
    return F.substring_index(column, ":", 1).isin(*kinds)


def _extract_key_values(
    kind: str, keys: DataFrame, data_type: str = "string"
) -> DataFrame:
    value = F.substr(F.col("key"), F.lit(len(kind) + 2)).try_cast(data_type)
    return _filter_by_key_type(kind, keys).select(value)


def _read_by_keys(table: Table, lookup_keys: DataFrame) -> DataFrame:
    return table.read(
        lambda df: _filter_by_keys(df, table.lookup_key, lookup_keys), lookup_keys
    )


def _filter_by_keys(df: DataFrame, key_expr: str, lookup_keys: DataFrame) -> DataFrame:
    return df.join(
        lookup_keys.toDF("_wanted"), F.expr(key_expr) == F.col("_wanted"), "left_semi"
    )
