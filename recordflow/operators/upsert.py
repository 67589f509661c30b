"""Change detection for upserts into keyed tables. The table itself handles the writes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
IGNORED = "ignored"


def classify_changes(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[Column | str],
) -> DataFrame:
    """Add an `outcome` (inserted, updated or ignored) to `changes`, which has one row per key.

    A change replaces the stored row only if its `precedence` values are greater, compared in
    order with nulls lowest. This makes the upsert idempotent and safe for out-of-order changes.
    `stored` only needs to contain the rows whose keys appear in `changes`.
    """
    version = F.struct(*precedence)
    stored_versions = stored.select(*keys, version.alias("_rival"))
    outcome = (
        F.when(F.col("_rival").isNull(), INSERTED)
        .when(version > F.col("_rival"), UPDATED)
        .otherwise(IGNORED)
    )
    joined = changes.join(stored_versions, list(keys), "left")
    return joined.select(*changes.columns, outcome.alias("outcome"))


def filter_effective_changes(classified: DataFrame) -> DataFrame:
    """Return the rows from `classify_changes` that need to be written."""
    return classified.filter(F.col("outcome") != IGNORED).drop("outcome")


def filter_by_watermark(
    source: DataFrame, stored: DataFrame, column: str, inclusive: bool = False
) -> DataFrame:
    """Return source rows whose `column` exceeds its stored maximum, or all rows if there is none.

    `inclusive` also keeps rows at the watermark, which may have changed since the last load.
    """
    watermark = stored.agg(F.max(column)).first()[0]
    if watermark is None:
        return source
    return source.filter(
        F.col(column) >= watermark if inclusive else F.col(column) > watermark
    )


def differences(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Diff two keyed tables, returning one row per key that differs.

    Each row has the keys, a `change` (inserted, updated or deleted) and each side's remaining
    columns as the structs `old` and `new`, null where that side lacks the key. The comparison is
    deep and null-safe, and array order is significant.
    """
    values = F.struct(*(column for column in new.columns if column not in keys))
    joined = old.select(*keys, values.alias("old")).join(
        new.select(*keys, values.alias("new")), list(keys), "full"
    )
    before, after = F.col("old"), F.col("new")
    change = (
        F.when(before.isNull(), INSERTED)
        .when(after.isNull(), DELETED)
        .otherwise(UPDATED)
    )
    return joined.filter(~before.eqNullSafe(after)).withColumn("change", change)


def split_upserts_and_deletes(
    changes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the result of `differences` into the rows to upsert and the keys to delete."""
    is_deleted = F.col("change") == DELETED
    upserts = changes.filter(~is_deleted).select(*keys, "new.*")
    return upserts, changes.filter(is_deleted).select(*keys)


def map_change_labels(inserted: str, updated: str, deleted: str) -> Column:
    """Map the `change` column from `differences` to the given labels."""
    change = F.col("change")
    return (
        F.when(change == INSERTED, inserted)
        .when(change == DELETED, deleted)
        .otherwise(updated)
    )


def changed_fields(old: Column, new: Column, names: Sequence[str]) -> Column:
    """Return the field `names` that differ between two structs; empty if either struct is null."""
    both_present = old.isNotNull() & new.isNotNull()
    changed = (
        F.when(both_present & ~old[name].eqNullSafe(new[name]), name) for name in names
    )
    return F.array_compact(F.array(*changed))
