"""The publishing jobs exposed as queries. Each writes to a shared, session-scoped directory."""

from pyspark.sql import DataFrame, SparkSession

from recordflow.plans.catalogue.update import MERGED_FEEDS
from recordflow.plans.inputs import Inputs
from recordflow.plans.publishing.jobs import export_catalogue, publish_catalogue
from recordflow.plans.publishing.work_ids import WORK_IDS_TABLE, add_releases
from recordflow.scratch import create_session_dir
from recordflow.sources.store import Warehouse

SESSION_DATABASE = "recordflow_session"


def catalogue_publish(
    spark: SparkSession, data_dir: str, database: str = SESSION_DATABASE
) -> DataFrame:
    """Publish the catalogue and six related tables by name, and return their row counts."""
    return publish_catalogue(
        Inputs(spark, data_dir), database, Warehouse.for_session(spark)
    )


def catalogue_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each work as a JSON document with its citations and locations, and read them back."""
    return export_catalogue(
        Inputs(spark, data_dir), create_session_dir(spark, "export")
    )


def stable_work_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stable id for each work in any monthly release, and the id it now resolves to."""
    inputs = Inputs(spark, data_dir)
    table = Warehouse.for_session(spark).table(WORK_IDS_TABLE)
    add_releases({feed: inputs.records(feed) for feed in MERGED_FEEDS}, table)
    return table.read().drop("last_pmid")
