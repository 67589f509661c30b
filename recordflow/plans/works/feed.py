"""Shared logic for versioned sources: deduplicate records by key and version into works."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.expectations import (
    Expectation,
    OnFailure,
    enforce_expectations,
)
from recordflow.operators.ranking import best_per_key
from recordflow.sources.formats import FileFormat

# Identifies a record's origin: a landed table row or a raw file. Stored works keep both columns
# so that ties between equal versions are broken deterministically, regardless of arrival order.
PROVENANCE = ("record_id", "file_id")

# A function that keeps the first row per key under a given ordering, such as `best_per_key`.
Ranker = Callable[
    [DataFrame, Sequence[Column | str], Sequence[Column | str]], DataFrame
]


class Feed(ABC):
    """Base class for a source of versioned records, shared by batch and streaming jobs."""

    name: str
    files: FileFormat
    key_name: str
    key_rule_name: str
    version_name: str
    """Name of the version column in the versions table."""
    work_version_name: str
    """Name of the version column in the works table."""

    @abstractmethod
    def key(self) -> Column:
        """Return the key of the work that a landed record describes."""

    @abstractmethod
    def version(self) -> Column:
        """Return the timestamp or date when the source last modified the record."""

    @abstractmethod
    def title(self) -> Column:
        """Return the record's main title."""

    @abstractmethod
    def work_columns(self) -> list[Column | str]:
        """Return the columns that flatten and normalise a record into a work."""

    def version_time(self) -> Column:
        """Return the version as a timestamp."""
        return self.version()

    def lookup_key(self) -> str:
        """Return the SQL expression used for the works table's data layout and key lookups."""
        return self.key_name

    def table(self, stage: str) -> str:
        """Return the table name for a stage: 'files', 'records', 'landing', 'versions', 'works'."""
        return f"{self.name}_{stage}"

    def key_rule(self) -> Expectation:
        return Expectation(self.key_rule_name, self.key().isNotNull(), OnFailure.DROP)

    def latest_records(
        self, records: DataFrame, ranker: Ranker = best_per_key
    ) -> DataFrame:
        """Return the latest full record for each key, dropping records with a null key."""
        valid_records = enforce_expectations(
            add_provenance_columns(records), [self.key_rule()]
        )
        order_by = [column.desc() for column in precedence_columns(self.version())]
        return ranker(valid_records, [self.key()], order_by)

    def works(self, records: DataFrame) -> DataFrame:
        """Return one work per key, with every column taken from its latest record."""
        return self.latest_records(records).select(*self.work_columns())

    def traced_works(
        self,
        records: DataFrame,
        ranker: Ranker = best_per_key,
        more: Sequence[str] = (),
    ) -> DataFrame:
        """Return `works` with provenance columns, as stored, plus the record columns in `more`."""
        return self.latest_records(records, ranker).select(
            *self.work_columns(), *PROVENANCE, *more
        )

    def latest_works(self, works: DataFrame) -> DataFrame:
        """Deduplicate a union of `traced_works` results, keeping the latest work per key."""
        order_by = [
            column.desc()
            for column in precedence_columns(F.col(self.work_version_name))
        ]
        return best_per_key(works, [self.key_name], order_by)

    def versions(self, records: DataFrame, ranker: Ranker = best_per_key) -> DataFrame:
        """Return one full `record` per distinct key and version, treating nulls as equal."""
        with_provenance = add_provenance_columns(records)
        versioned_records = with_provenance.select(
            self.key().alias(self.key_name),
            self.version().alias(self.version_name),
            *PROVENANCE,
            F.struct(*with_provenance.drop(*PROVENANCE).columns).alias("record"),
        )
        order_by = [F.asc_nulls_last(name) for name in PROVENANCE]
        return ranker(versioned_records, [self.key_name, self.version_name], order_by)


def precedence_columns(version: Column) -> list[Column]:
    """Return the sort keys for deduplication. Higher values take precedence; nulls rank lowest.

    Prefer the later version, then a landed record over one read from a file, then the lower ID.
    """
    return [version, *(F.bitwise_not(name) for name in PROVENANCE)]


def add_provenance_columns(records: DataFrame) -> DataFrame:
    missing_cols = [name for name in PROVENANCE if name not in records.columns]
    return records.select(
        "*", *(F.lit(None).cast("bigint").alias(name) for name in missing_cols)
    )
