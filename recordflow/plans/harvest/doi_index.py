"""Three narrow catalog tables, co-bucketed on the lower-cased DOI so they join without a shuffle.

Computing the frontier compares every known DOI with every harvested one, and reconciling the
sources does the same for registry and biomedical DOIs. Run against the raw records, each of these
jobs shuffles the full history. Here a DOI is shuffled once, on insert; later joins are bucketed.

Each batch is first aggregated to one row per DOI, so hot DOIs cause no skew. Every value column is
a min or max, so inserts are idempotent and order-independent as far as query results go.

Each insert adds one file per bucket. Compaction writes the next generation of the tables, with one
file per bucket, one row per DOI and a bucket count that fits their size. A generation is committed
by its `_SUCCESS` marker, so an interrupted compaction leaves the index unchanged. Views point to
the current tables.
"""

import math
import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.unions import union_all
from recordflow.plans.harvest.frontier import is_successful_fetch, result_key
from recordflow.plans.works import BIOMED, REGISTRY
from recordflow.session import get_target_parallelism
from recordflow.sources.filesystem import Location
from recordflow.sources.store import Warehouse

REGISTERED = "registry_dois"
INDEXED = "biomed_dois"
HARVESTED = "harvested_dois"
# Target bucket size, then the growth factor and files per bucket above which compaction is due.
BUCKET_BYTES = 2**27
SPARE_GROWTH = 4
MANY_FILES = 64
# Each table's columns besides the DOI, with their data type and aggregate function.
_COLUMNS = {
    REGISTERED: {"last_indexed": ("timestamp", F.max)},
    INDEXED: {"first_pmid": ("bigint", F.min)},
    HARVESTED: {"last_harvested": ("timestamp", F.max), "has_page": ("boolean", F.max)},
}
_CREATE_TABLE_SQL = """
    CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) (doi string, {columns}) USING parquet
    CLUSTERED BY (doi) SORTED BY (doi) INTO {buckets} BUCKETS LOCATION :folder
"""


class _Generation(NamedTuple):
    number: int
    buckets: int


@dataclass(frozen=True)
class DoiIndex:
    """A warehouse's DOI index, registered as a database in the Spark catalog."""

    warehouse: Warehouse
    database: str

    @classmethod
    def open(
        cls, warehouse: Warehouse, database: str, buckets: int | None = None
    ) -> "DoiIndex":
        """Create the tables, or register the warehouse's existing ones if the catalog lacks them.

        `buckets` sets the bucket count of a new index, and so the number of tasks per join. It
        defaults to the cluster's target parallelism, and only `compact` changes it afterwards.
        """
        spark = warehouse.spark
        index = cls(warehouse, database)
        sql_args = {"database": database, "folder": index._root().uri}
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :folder",
            sql_args,
        )
        if (
            Location(spark, spark.catalog.getDatabase(database).locationUri).uri
            != sql_args["folder"]
        ):
            raise ValueError(
                f"The database {database} is not the index of this warehouse."
            )
        if not index._generations():
            index._finish(
                index._next_generation(buckets or get_target_parallelism(spark))
            )
        index._point_views()
        return index

    @property
    def buckets(self) -> int:
        return self._current().buckets

    def add_registry(self, records: DataFrame) -> None:
        self._add(REGISTERED, records, F.lower(REGISTRY.key()), REGISTRY.version())

    def add_biomed(self, records: DataFrame) -> None:
        keyed_records = records.filter(BIOMED.key().isNotNull())
        self._add(INDEXED, keyed_records, BIOMED.doi(), BIOMED.key())

    def add_results(self, results: DataFrame) -> None:
        self._add(
            HARVESTED,
            results,
            result_key(),
            F.col("last_harvested"),
            is_successful_fetch(),
        )

    def frontier(self, retry_failed: bool = False) -> DataFrame:
        """Return registry DOIs with no fetch result, or no successful one if `retry_failed`."""
        completed = self._table(HARVESTED).filter(
            F.col("has_page") | (not retry_failed)
        )
        return (
            self._table(REGISTERED)
            .select("doi")
            .distinct()
            .join(completed, "doi", "left_anti")
        )

    def ledger(self) -> DataFrame:
        """Return every DOI seen in a record or result, with its sources and harvest status."""
        registered = self._combined(REGISTERED).withColumn("in_registry", F.lit(True))
        tables = [registered, self._combined(INDEXED), self._combined(HARVESTED)]
        # Chained full outer joins would lose the bucketing, so each table contributes only the DOIs
        # that are missing from all earlier tables.
        parts = []
        for i, df in enumerate(tables):
            for earlier in tables[:i]:
                df = df.join(earlier, "doi", "left_anti")
            for later in tables[i + 1 :]:
                df = df.join(later, "doi", "left")
            parts.append(df)
        harvest_status = F.when(F.col("has_page"), "good").when(
            ~F.col("has_page"), "failed"
        )
        return union_all(parts).select(
            "doi",
            F.col("in_registry").isNotNull().alias("in_registry"),
            "last_indexed",
            "first_pmid",
            harvest_status.otherwise("never_tried").alias("harvest"),
            "last_harvested",
        )

    def is_cluttered(self) -> bool:
        """Return whether any table needs compaction due to oversized buckets or too many files."""
        max_file_count = max(folder.file_count() for folder in self._table_folders())
        needs_more_buckets = self._buckets_needed() > SPARE_GROWTH * self.buckets
        return needs_more_buckets or max_file_count > MANY_FILES * self.buckets

    def compact(self, buckets: int | None = None) -> None:
        """Rewrite the tables without changing query results. Not safe with concurrent inserts.

        `buckets` defaults to the current bucket count, or more if the table size requires it.
        """
        generation = self._next_generation(
            buckets or max(self.buckets, self._buckets_needed())
        )
        for name in _COLUMNS:
            self._insert(name, self._table(name), generation)
        self._finish(generation)
        self._point_views()

    def superseded(self) -> list[str]:
        """Return the folders of earlier generations, for a retention policy to remove."""
        current = self._current()
        generations = self._generations(finished_only=False)
        return [self._folder(gen) for gen in generations if gen.number < current.number]

    def _add(self, name: str, df: DataFrame, *values: Column) -> None:
        entries = df.select(*values).toDF("doi", *_COLUMNS[name]).dropna(subset="doi")
        self._insert(name, entries, self._current())

    def _insert(self, name: str, entries: DataFrame, generation: _Generation) -> None:
        # Repartition to match the table's bucketing, so each task writes to one bucket.
        repartitioned = _aggregate_by_doi(name, entries).repartition(
            generation.buckets, "doi"
        )
        repartitioned.write.insertInto(self._entered(name, generation))

    def _combined(self, name: str) -> DataFrame:
        return _aggregate_by_doi(name, self._table(name))

    def _table(self, name: str) -> DataFrame:
        table = self._entered(name, self._current())
        self.warehouse.spark.catalog.refreshTable(table)
        return self.warehouse.spark.table(table)

    def _entered(self, name: str, generation: _Generation) -> str:
        """Return the qualified name of this generation's table, creating the table if needed."""
        spark = self.warehouse.spark
        table = f"`{self.database}`.{name}_{generation.number}"
        if not spark.catalog.tableExists(table):
            columns_ddl = ", ".join(
                f"{column} {data_type}"
                for column, (data_type, _) in _COLUMNS[name].items()
            )
            sql_args = {"table": table, "folder": f"{self._folder(generation)}/{name}"}
            Location(spark, f"{sql_args['folder']}/_SUCCESS").touch()
            spark.sql(
                _CREATE_TABLE_SQL.format(
                    columns=columns_ddl, buckets=generation.buckets
                ),
                sql_args,
            )
        return table

    def _point_views(self) -> None:
        for name in _COLUMNS:
            view = f"`{self.database}`.{name}"
            table = self._entered(name, self._current())
            self.warehouse.spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {table}"
            )

    def _buckets_needed(self) -> int:
        return math.ceil(
            max(folder.size() for folder in self._table_folders()) / BUCKET_BYTES
        )

    def _table_folders(self) -> list[Location]:
        folder = self._folder(self._current())
        return [Location(self.warehouse.spark, f"{folder}/{name}") for name in _COLUMNS]

    def _generations(self, finished_only: bool = True) -> list[_Generation]:
        paths = self._root().glob("*/_SUCCESS" if finished_only else "*")
        matches = (re.search(r"/(\d+)-(\d+)(?:/_SUCCESS)?\Z", path) for path in paths)
        return [_Generation(int(match[1]), int(match[2])) for match in matches if match]

    def _current(self) -> _Generation:
        return max(self._generations())

    def _next_generation(self, buckets: int) -> _Generation:
        all_generations = self._generations(finished_only=False)
        return _Generation(
            1 + max((gen.number for gen in all_generations), default=0), buckets
        )

    def _finish(self, generation: _Generation) -> None:
        Location(self.warehouse.spark, f"{self._folder(generation)}/_SUCCESS").touch()

    def _folder(self, generation: _Generation) -> str:
        return f"{self._root().uri}/{generation.number:010d}-{generation.buckets}"

    def _root(self) -> Location:
        return Location(self.warehouse.spark, self.warehouse.path("doi_index"))


def _aggregate_by_doi(name: str, df: DataFrame) -> DataFrame:
    aggregates = (
        agg_func(column).alias(column)
        for column, (_, agg_func) in _COLUMNS[name].items()
    )
    return df.groupBy("doi").agg(*aggregates)
