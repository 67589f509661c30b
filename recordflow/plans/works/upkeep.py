"""Apply a batch of records to a source's versions and works tables.

Both steps compare against the stored data, so reapplying a batch is idempotent. They read only the
pages that hold the batch's keys and write only new or changed rows.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.joins import anti_join
from recordflow.operators.sieve import HashPrefilter
from recordflow.operators.upsert import (
    IGNORED,
    filter_effective_changes,
    classify_changes,
)
from recordflow.plans.works.feed import PROVENANCE, Feed, precedence_columns
from recordflow.scratch import temporary_folder, materialize_to_parquet
from recordflow.sources.dealing import dealt_best
from recordflow.sources.store import Table, Warehouse

# Maximum number of stale work keys to broadcast directly (a few megabytes). Larger sets use a hash
# prefilter, which has to be built first and scans the works twice.
FEW_BEATEN = 2**16


def works_table(feed: Feed, warehouse: Warehouse) -> Table:
    return warehouse.table(feed.table("works"), feed.lookup_key())


def versions_table(feed: Feed, warehouse: Warehouse) -> Table:
    """Return the versions table, partitioned by version month so recent records skip the history."""
    lookup_key = f"struct({feed.key_name}, {feed.version_name})"
    return warehouse.table(
        feed.table("versions"), lookup_key, month_of=feed.version_name
    )


def read_stored_works(feed: Feed, warehouse: Warehouse) -> DataFrame:
    return works_table(feed, warehouse).read().drop(*PROVENANCE)


def append_versions(feed: Feed, records: DataFrame, warehouse: Warehouse) -> None:
    """Append one full record for each (key, version) pair that is not stored yet."""
    table = versions_table(feed, warehouse)
    if not table.exists():
        load_versions(feed, records, table)
        return
    with temporary_folder(warehouse.spark, "versions") as scratch_dir:
        table.append(
            unstored(
                feed, materialize_to_parquet(feed.versions(records), scratch_dir), table
            )
        )


def load_versions(feed: Feed, records: DataFrame, table: Table) -> None:
    """Run the initial load of a versions table. Records are read, shuffled and written once."""
    keys = [feed.key_name, feed.version_name]
    deduplicate = partial(dealt_best, names=keys, lookup_key=table.lookup_key)
    table.replace(feed.versions(records, deduplicate), dealt=True)


def unstored(feed: Feed, versions: DataFrame, table: Table) -> DataFrame:
    """Return the versions missing from the table. `versions` is evaluated more than once."""
    keys = [feed.key_name, feed.version_name]
    return (
        anti_join(versions, table.matching(versions, keys), keys)
        if table.exists()
        else versions
    )


def upsert_works(feed: Feed, records: DataFrame, warehouse: Warehouse) -> None:
    """Upsert the works in `records`, except where the stored work takes precedence."""
    table = works_table(feed, warehouse)
    with temporary_folder(warehouse.spark, "upsert") as scratch_dir:
        table.merge(
            select_works_to_upsert(feed, records, table, scratch_dir),
            [feed.key_name],
            dealt=True,
        )


def select_works_to_upsert(
    feed: Feed, records: DataFrame, table: Table, scratch_dir: str
) -> DataFrame:
    """Return the works that are new or supersede a stored work, pre-partitioned for the table.

    Only keys and versions are compared, so the selected rows need no second shuffle.
    """
    keys = [feed.key_name]
    deduplicate = partial(dealt_best, names=keys, lookup_key=feed.lookup_key())
    works = feed.traced_works(records, deduplicate)
    if not table.exists():
        return works
    works = materialize_to_parquet(works, scratch_dir)
    classified = _judged(feed, works, table.matching(works, keys))
    stale_keys = materialize_to_parquet(
        classified.filter(F.col("outcome") == IGNORED).select(keys), scratch_dir
    )
    stale_count = stale_keys.count()
    if not stale_count:
        return works
    if stale_count <= FEW_BEATEN:
        return anti_join(works, F.broadcast(stale_keys), keys)
    key_hash = F.xxhash64(*keys)
    prefilter = HashPrefilter(stale_keys.select(key_hash))
    false_positives = anti_join(prefilter.suspects(works, key_hash), stale_keys, keys)
    return prefilter.cleared(works, key_hash).union(false_positives)


def filter_superseding_works(
    feed: Feed, works: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return the works, with provenance, that are new or take precedence over the existing row."""
    return filter_effective_changes(_judged(feed, works, existing))


def apply_changes(feed: Feed, changes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert a batch into existing works, where only a strictly newer version replaces a row.

    Returns every work after the merge, with its `outcome` (inserted, updated, ignored or untouched)
    and its number of `changes`.
    """
    table = works_table(feed, warehouse)
    key = feed.key_name
    latest_works = materialize_to_parquet(feed.traced_works(changes))
    classified = classify_changes(
        table.matching(latest_works, [key]),
        latest_works,
        [key],
        [feed.work_version_name],
    )
    table.merge(filter_effective_changes(classified), [key])

    change_counts = changes.groupBy(feed.key().alias(key)).agg(
        F.count("*").alias("changes")
    )
    outcomes = classified.select(key, "outcome").join(change_counts, key)
    return (
        table.read()
        .join(outcomes, key, "left")
        .fillna({"outcome": "untouched", "changes": 0})
    )


def _judged(feed: Feed, works: DataFrame, existing: DataFrame) -> DataFrame:
    return classify_changes(
        existing,
        works,
        [feed.key_name],
        precedence_columns(F.col(feed.work_version_name)),
    )
