"""Data quality queries for the source feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.sketches import estimate_overlaps
from recordflow.operators.unions import union_with_label, union_all
from recordflow.plans.harvest.frontier import get_attempted_dois
from recordflow.plans.inputs import Inputs
from recordflow.plans.quality.files import (
    profile_files,
    profile_fields,
    mark_duplicate_files,
)
from recordflow.plans.quality.records import arrivals, summarise_late_arrivals, screen
from recordflow.plans.works import BIOMED, FEEDS, REGISTRY, REPOSITORY
from recordflow.plans.works.directory import ARTICLE_PATHS
from recordflow.sources.formats import DIRECTORY_FORMAT, REGISTRY_FORMAT
from recordflow.sources.store import Warehouse


def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landed records, quarantine those with a null key and count failures per rule."""
    inputs = Inputs(spark, data_dir)
    records = {feed: inputs.records(feed) for feed in FEEDS}
    return screen(records, Warehouse.for_session(spark))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, updated, duplicate and out-of-order records per feed and day."""
    inputs = Inputs(spark, data_dir)
    return summarise_late_arrivals(
        union_all(arrivals(feed, inputs.records(feed)) for feed in FEEDS)
    )


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw file's parse status, record counts and whether it is a duplicate."""
    inputs = Inputs(spark, data_dir)
    source_specs = {feed.name: (feed.files, feed.key()) for feed in FEEDS}
    source_specs["directory"] = (DIRECTORY_FORMAT, F.col(ARTICLE_PATHS["article_id"]))
    profiles = {
        name: profile_files(inputs.archive(name), *spec)
        for name, spec in source_specs.items()
    }
    return mark_duplicate_files(union_with_label(profiles, "feed"))


def registry_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields in the registry files, including those ingestion would silently drop."""
    return profile_fields(
        Inputs(spark, data_dir).archive(REGISTRY.name), REGISTRY_FORMAT
    )


def source_overlap_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct DOI count per source and the overlap between each pair of sources."""
    inputs = Inputs(spark, data_dir)
    dois = {
        "biomed": inputs.records(BIOMED).select(BIOMED.doi()),
        "harvest": get_attempted_dois(inputs.results()),
        "registry": inputs.records(REGISTRY).select(F.lower(REGISTRY.key())),
        "repository": inputs.records(REPOSITORY).select(REPOSITORY.doi()),
    }
    return estimate_overlaps(dois).toDF(
        "source_a", "source_b", "dois_a", "dois_b", "dois_either", "dois_both"
    )
