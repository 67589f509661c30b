"""Queries on the records and works of individual sources."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.dates import utc_day
from recordflow.functions.identifiers import clean_doi
from recordflow.functions.titles import normalize_title
from recordflow.operators.ranking import iter_distinct_sorted
from recordflow.operators.unions import union_with_label
from recordflow.plans.inputs import NEW_SINCE, Inputs
from recordflow.plans.works import BIOMED, FEEDS, REGISTRY, REPOSITORY, Feed
from recordflow.plans.works.directory import load_directory
from recordflow.plans.works.registry import build_version_history
from recordflow.plans.works.repository import select_best_copies
from recordflow.plans.works.schedule import ScheduledFeed
from recordflow.plans.works.upkeep import apply_changes, upsert_works
from recordflow.scratch import temporary_folder
from recordflow.session import run_concurrently
from recordflow.sources.deliveries import restore_raw_files
from recordflow.sources.formats import DIRECTORY_FORMAT
from recordflow.sources.store import Warehouse


def registry_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each DOI in the registry, flattened and normalised."""
    return REGISTRY.works(Inputs(spark, data_dir).records(REGISTRY))


def biomed_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each pmid in the biomedical index, flattened and normalised."""
    return BIOMED.works(Inputs(spark, data_dir).records(BIOMED))


def repository_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each repository record, flattened and normalised."""
    return REPOSITORY.works(Inputs(spark, data_dir).records(REPOSITORY))


def directory_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the XML dump of the open-access directory into a flat table of articles."""
    input_dir = Inputs(spark, data_dir).restored_archive("directory", DIRECTORY_FORMAT)
    return load_directory(input_dir, Warehouse.for_session(spark)).read()


def normalize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title match key for every landed record in the three feeds."""
    inputs = Inputs(spark, data_dir)
    titles = {
        feed.name: inputs.records(feed).select("record_id", feed.title().alias("title"))
        for feed in FEEDS
    }
    match_key = normalize_title(F.col("title")).alias("normalized_title")
    return union_with_label(titles, "source").select("source", "record_id", match_key)


def biomed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each biomedical record's publication, created and updated dates; null if invalid."""
    return Inputs(spark, data_dir).records(BIOMED).select("record_id", *BIOMED.dates())


def biomed_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each biomedical record's identifiers by type from its article IDs."""
    return (
        Inputs(spark, data_dir)
        .records(BIOMED)
        .select("record_id", *BIOMED.identifiers())
    )


def repository_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host repository and DOI of each repository record."""
    host = REPOSITORY.host().alias("repository")
    doi = REPOSITORY.doi().alias("doi")
    return Inputs(spark, data_dir).records(REPOSITORY).select("record_id", host, doi)


def doi_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's candidate DOI strings with their cleaned form and occurrence count."""
    inputs = Inputs(spark, data_dir)
    doi_fields = {
        "registry": (REGISTRY, F.array("doi")),
        "reference": (REGISTRY, F.col("reference.doi")),
        "biomed": (BIOMED, BIOMED.article_ids("doi")),
        "repository": (REPOSITORY, F.col("metadata.dc.identifier")),
    }
    raw_dois = {
        source: inputs.records(feed)
        .select(F.explode(values).alias("raw_text"))
        .dropna()
        for source, (feed, values) in doi_fields.items()
    }
    return (
        union_with_label(raw_dois, "source")
        .groupBy("source", "raw_text")
        .agg(
            clean_doi(F.col("raw_text")).alias("clean_doi"),
            F.count("*").alias("occurrences"),
        )
    )


def best_repository_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most complete repository copy of each DOI, with copy and repository counts."""
    return select_best_copies(Inputs(spark, data_dir).works(REPOSITORY))


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registry work's version history, with validity periods and changed fields."""
    return build_version_history(Inputs(spark, data_dir).records(REGISTRY))


def registry_upsert(
    spark: SparkSession, data_dir: str, since: datetime = NEW_SINCE
) -> DataFrame:
    """Upsert newly landed records into the existing works and return the outcome for each DOI."""
    initial_records, changes = Inputs(spark, data_dir).records_split_at(REGISTRY, since)
    warehouse = Warehouse.for_session(spark)
    upsert_works(REGISTRY, initial_records, warehouse)
    outcomes = apply_changes(REGISTRY, changes, warehouse)
    return outcomes.select(
        "doi", "outcome", "record_id", "indexed_date", "title", "changes"
    )


def feed_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each feed's archived files as weekly runs and return the stored run log."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.for_session(spark)
    week = F.trunc(utc_day(F.col("arrived_at")), "week")

    def replay_feed(feed: Feed) -> tuple[str, DataFrame]:
        archive = inputs.table(feed.table("files"))
        scheduled_feed = ScheduledFeed(feed, warehouse)
        with temporary_folder(spark, "deliveries") as input_dir:
            for week_start in iter_distinct_sorted(archive.select(week)):
                restore_raw_files(
                    archive.filter(week == week_start), input_dir, feed.files.extension
                )
                scheduled_feed.run(input_dir, week_start.isoformat())
        return feed.name, scheduled_feed.log()

    runs = union_with_label(dict(run_concurrently(spark, replay_feed, FEEDS)), "feed")
    return runs.withColumn("run", F.col("run").cast("date")).withColumnRenamed(
        "run", "run_week"
    )
