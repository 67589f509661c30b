"""Publish tables to the Spark catalog so that readers can query them by name.

Each publish writes to a new directory and then points the catalog entry at it. Readers see the
previous data until the write completes, and no files are deleted while they are being read.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.unions import union_all
from recordflow.session import run_concurrently
from recordflow.sources.filesystem import Location
from recordflow.sources.store import Warehouse


@dataclass(frozen=True)
class TableMetadata:
    comment: str
    key: str
    quality: str | None = None


PUBLISHED_TABLES = {
    "registry_works": TableMetadata(
        "The current version of each registry work", "doi", "silver"
    ),
    "biomed_works": TableMetadata(
        "The current version of each biomedical work", "pmid", "silver"
    ),
    "repository_works": TableMetadata(
        "The current repository records", "identifier", "silver"
    ),
    "merged_works": TableMetadata(
        "The catalogue: one merged row per work", "doi", "gold"
    ),
    "directory_articles": TableMetadata(
        "The articles of the open-access directory", "article_id"
    ),
    "organisations": TableMetadata("The register of research organisations", "id"),
    "harvest_results": TableMetadata("Every fetch of a landing page", "doi"),
}


def publish(
    tables: Mapping[str, DataFrame], database: str, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the given `PUBLISHED_TABLES` in `database` and return their read-back stats."""
    spark = warehouse.spark
    section = warehouse.section(f"published/{database}")
    sql_args = {"database": database, "folder": Location(spark, section.root).uri}
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :folder", sql_args
    )

    def publish_table(name: str) -> DataFrame:
        path = Location(spark, section.table(name).replace(tables[name])).uri
        _register_external_table(
            spark, f"{database}.{name}", path, PUBLISHED_TABLES[name]
        )
        return _report(spark, database, name)

    return union_all(run_concurrently(spark, publish_table, list(tables)))


def _register_external_table(
    spark: SparkSession, table: str, path: str, metadata: TableMetadata
) -> None:
    schema = spark.read.parquet(path).schema
    sql_args = {"table": table, "folder": path}
    exists = spark.catalog.tableExists(table)
    if exists and spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(
            f"{table} was not published from here, and replacing it would lose it."
        )
    if exists and spark.table(table).dtypes == spark.read.parquet(path).dtypes:
        spark.sql("ALTER TABLE IDENTIFIER(:table) SET LOCATION :folder", sql_args)
        spark.catalog.refreshTable(table)
    else:
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", sql_args)
        spark.catalog.createTable(table, path, "parquet", schema, metadata.comment)
    if metadata.quality:
        set_quality_sql = (
            "ALTER TABLE IDENTIFIER(:table) SET TBLPROPERTIES ('quality' = :quality)"
        )
        spark.sql(set_quality_sql, {"table": table, "quality": metadata.quality})


def _report(spark: SparkSession, database: str, name: str) -> DataFrame:
    full_name = f"{database}.{name}"
    df = spark.table(full_name)
    properties = spark.sql(
        "SHOW TBLPROPERTIES IDENTIFIER(:table)", {"table": full_name}
    )
    quality_row = properties.filter("key = 'quality'").first()
    return df.agg(
        F.lit(name).alias("table_name"),
        F.lit(full_name).alias("full_name"),
        F.lit(quality_row and quality_row.value).cast("string").alias("quality"),
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        F.count_distinct(PUBLISHED_TABLES[name].key).alias("key_count"),
    )
