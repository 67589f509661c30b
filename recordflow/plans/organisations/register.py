"""Keep the organisations table in sync with the releases of the register."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.arrays import first_item, find_first
from recordflow.operators.joins import skew_join
from recordflow.operators.ranking import iter_distinct_sorted
from recordflow.operators.upsert import (
    map_change_labels,
    changed_fields,
    filter_by_watermark,
    differences,
    split_upserts_and_deletes,
)
from recordflow.scratch import checkpointed, materialize_to_parquet
from recordflow.sources.store import Table

ORGANISATIONS_TABLE = "organisations"

# Maps each location column of the table to its source field in `geonames_details`.
PLACE_FIELDS = {
    "country_code": "country_code",
    "country_name": "country_name",
    "location_name": "name",
    "latitude": "lat",
    "longitude": "lng",
}
COPIED_FIELDS = ("types", "relationships", "links", "established", "external_ids")
COMPARED_FIELDS = tuple(sorted(("admin", "locations", "names", *COPIED_FIELDS)))


def iter_release_dates(snapshots: DataFrame) -> Iterator[date]:
    """Iterate over the distinct release dates, oldest first."""
    return iter_distinct_sorted(snapshots.select("snapshot_date"))


def release(snapshots: DataFrame, snapshot_date: date) -> DataFrame:
    return snapshots.filter(F.col("snapshot_date") == F.lit(snapshot_date))


def get_latest_release(snapshots: DataFrame) -> DataFrame:
    return release(snapshots, snapshots.agg(F.max("snapshot_date")).first()[0])


def organisations(snapshot: DataFrame) -> DataFrame:
    """Flatten a release to one row per organisation, using its label name and first location."""
    return _flatten(snapshot).dropDuplicates(["id"])


def load_release(snapshot: DataFrame, table: Table, inclusive: bool = False) -> None:
    """Load the first release in full; for later ones, upsert rows modified since the last load.

    Deletes are not applied, and changes with an old or null date are missed; `resync` repairs
    both. The write is skipped if there are no newer rows.
    """
    if not table.exists():
        table.replace(organisations(snapshot))
        return
    changed = filter_by_watermark(
        _flatten(snapshot), table.read(), "updated_date", inclusive
    )
    if not changed.isEmpty():
        table.merge(changed.dropDuplicates(["id"]), ["id"])


def load_releases(snapshots: DataFrame, table: Table) -> None:
    """Load each release in date order. If there are none, the table is created empty."""
    for snapshot_date in iter_release_dates(snapshots):
        load_release(release(snapshots, snapshot_date), table)
    if not table.exists():
        load_release(snapshots.limit(0), table)


def resync(snapshot: DataFrame, table: Table) -> DataFrame:
    """Reconcile the table with a release by writing only the differences, and return them."""
    changes = checkpointed(differences(table.read(), organisations(snapshot), ["id"]))
    if not changes.isEmpty():
        upserts, deletes = split_upserts_and_deletes(changes, ["id"])
        table.merge(upserts, ["id"], delete=deletes)
    return changes.select(
        "id",
        map_change_labels("insert", "update", "delete").alias("operation"),
        F.col("old.updated_date").alias("target_updated_date"),
        F.col("new.updated_date").alias("snapshot_updated_date"),
    )


def diff_releases(snapshots: DataFrame) -> DataFrame:
    """Find organisations added, removed or changed between consecutive releases, in one join."""
    # An unpartitioned window is safe here: it holds at most one row per calendar day.
    date_window = Window.orderBy("snapshot_date")
    adjacent_dates = {
        "previous": F.lag("snapshot_date"),
        "next": F.lead("snapshot_date"),
    }
    dates = snapshots.select("snapshot_date").distinct()
    dates = materialize_to_parquet(
        dates.withColumns(
            {name: column.over(date_window) for name, column in adjacent_dates.items()}
        )
    )
    keys = ["snapshot_date", "id"]
    records = skew_join(
        snapshots.select(*keys, *COMPARED_FIELDS), dates, ["snapshot_date"]
    )
    old_df = records.withColumn("snapshot_date", F.col("next")).dropna(subset=keys)
    old_df, new_df = (
        df.drop(*adjacent_dates) for df in (old_df, records.dropna(subset="previous"))
    )
    return differences(
        old_df.dropDuplicates(keys), new_df.dropDuplicates(keys), keys
    ).select(
        *keys,
        map_change_labels("added", "changed", "removed").alias("change_type"),
        changed_fields(F.col("old"), F.col("new"), COMPARED_FIELDS).alias(
            "changed_fields"
        ),
    )


def _flatten(snapshot: DataFrame) -> DataFrame:
    label = find_first("names", lambda name: F.array_contains(name["types"], "label"))
    location = first_item("locations")
    return snapshot.select(
        "id",
        label["value"].alias("name"),
        *(
            location["geonames_details"][field].alias(name)
            for name, field in PLACE_FIELDS.items()
        ),
        location["geonames_id"].alias("geonames_id"),
        *COPIED_FIELDS,
        F.col("admin.created.date").alias("created_date"),
        F.col("admin.last_modified.date").alias("updated_date"),
    )
