"""Queries on the register of research organisations."""

from pyspark.sql import DataFrame, SparkSession

from recordflow.plans.inputs import Inputs
from recordflow.plans.organisations import hierarchy, register
from recordflow.plans.organisations.affiliations import link_by_name
from recordflow.plans.organisations.collaborations import compute_collaborations
from recordflow.plans.works import BIOMED, REGISTRY
from recordflow.sources.store import Table, Warehouse


def organisation_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest release of the register, flattened to one row per organisation."""
    return register.organisations(_newest(spark, data_dir))


def organisation_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the organisations table after a full load and an incremental merge per release."""
    return _load_each_release(spark, data_dir).read()


def organisation_resync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the changes that the incremental merges missed, and return them."""
    return register.resync(
        _newest(spark, data_dir), _load_each_release(spark, data_dir)
    )


def organisation_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the organisations added, removed or changed between consecutive releases."""
    return register.diff_releases(Inputs(spark, data_dir).snapshots())


def organisation_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ancestor of each organisation, at any depth."""
    return hierarchy.ancestors(_newest(spark, data_dir))


def organisation_output_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each organisation's works, both on its own and including its descendants."""
    records = Inputs(spark, data_dir).records(REGISTRY)
    return hierarchy.roll_up_work_counts(_newest(spark, data_dir), records)


def organisation_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of organisations that co-author works, with work counts and weights."""
    return compute_collaborations(
        _newest(spark, data_dir), Inputs(spark, data_dir).records(REGISTRY)
    )


def affiliation_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the affiliation texts from both sources to organisations by exact name match."""
    inputs = Inputs(spark, data_dir)
    works = inputs.works(REGISTRY), inputs.works(BIOMED)
    return link_by_name(_newest(spark, data_dir), *works)


def _newest(spark: SparkSession, data_dir: str) -> DataFrame:
    return register.get_latest_release(Inputs(spark, data_dir).snapshots())


def _load_each_release(spark: SparkSession, data_dir: str) -> Table:
    table = Warehouse.for_session(spark).table(register.ORGANISATIONS_TABLE)
    register.load_releases(Inputs(spark, data_dir).snapshots(), table)
    return table
