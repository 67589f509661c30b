"""Backfill the registry works table with fields that exist only in the retained raw records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.arrays import first_item
from recordflow.functions.dates import year_or_day
from recordflow.operators.ranking import best_per_key
from recordflow.plans.works.feed import PROVENANCE
from recordflow.plans.works.registry import REGISTRY
from recordflow.plans.works.upkeep import works_table
from recordflow.sources.store import Warehouse

# Schema of the fields to backfill, using the registry's original field names.
UNDECLARED_FIELDS = """
    `is-referenced-by-count` int, `update-policy` string,
    license array<struct<URL string>>, link array<struct<URL string>>,
    issued struct<`date-parts` array<array<int>>>
"""


def backfill_registry(raw_records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the backfill columns to the works table and return the updated works.

    Values come from the first raw record matching the work's DOI and version, and are null if no
    file contains a match. Works upserted later have nulls until the backfill is rerun.
    """
    table = works_table(REGISTRY, warehouse)
    columns = _backfill_columns()
    parsed_records = raw_records.select(
        F.struct("doi", REGISTRY.version().alias("indexed_date")).alias("version"),
        F.from_json("raw_record", UNDECLARED_FIELDS).alias("raw"),
        "file_id",
        "record_no",
    )
    first_records = best_per_key(
        parsed_records, ["version"], [F.asc_nulls_last("file_id"), "record_no"]
    )
    works = (
        table.read()
        .drop(*columns)
        .withColumn("version", F.struct("doi", "indexed_date"))
    )
    backfilled = works.join(
        first_records.select("version", "raw"), "version", "left"
    ).withColumns(columns)
    table.replace(backfilled.drop("version", "raw"))
    return table.read().drop(*PROVENANCE)


def get_backfill_column_names() -> list[str]:
    return list(_backfill_columns())


def _backfill_columns() -> dict[str, Column]:
    raw = F.col("raw")
    date_parts = first_item(raw["issued"]["date-parts"])
    month, day = (F.coalesce(F.get(date_parts, index), F.lit(1)) for index in (1, 2))
    return {
        "is_referenced_by_count": raw["is-referenced-by-count"],
        "update_policy": raw["update-policy"],
        "license_urls": raw["license"]["URL"],
        "link_urls": raw["link"]["URL"],
        "issued_date": year_or_day(
            F.format_string("%04d-%02d-%02d", first_item(date_parts), month, day)
        ),
    }
