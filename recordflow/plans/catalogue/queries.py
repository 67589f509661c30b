"""Queries on the links between the sources and on the merged catalogue."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.plans.catalogue import clusters, links, merge, reports
from recordflow.plans.catalogue.additions import add_works
from recordflow.plans.catalogue.alignment import align_authors
from recordflow.plans.catalogue.fuzzy import link_by_fuzzy_title
from recordflow.plans.catalogue.lineage import trace
from recordflow.plans.catalogue.locations import classify_access_status, locate
from recordflow.plans.catalogue.update import (
    MERGED_FEEDS,
    build_catalogue,
    update_catalogue,
)
from recordflow.plans.inputs import NEW_SINCE, Inputs
from recordflow.plans.works import BIOMED, REGISTRY, REPOSITORY, Feed
from recordflow.scratch import checkpointed
from recordflow.session import run_concurrently
from recordflow.sources.store import Warehouse


def merged_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalogue: link works by DOI, then title, and keep the most complete row each."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.for_session(spark)

    def materialize(table_name: str, df: DataFrame) -> DataFrame:
        return spark.read.schema(df.schema).parquet(
            warehouse.table(table_name).replace(df)
        )

    def materialize_works(feed: Feed) -> DataFrame:
        return materialize(feed.table("works"), feed.works(inputs.records(feed)))

    works = run_concurrently(spark, materialize_works, MERGED_FEEDS)
    return materialize(merge.MERGED_TABLE, merge.merge_works(*works))


def merged_works_changes(
    spark: SparkSession, data_dir: str, since: datetime = NEW_SINCE
) -> DataFrame:
    """Update a stored catalogue with the newly landed records, and return the changed works."""
    inputs = Inputs(spark, data_dir)
    initial_records, new_records = {}, {}
    for feed in MERGED_FEEDS:
        initial_records[feed], new_records[feed] = inputs.records_split_at(feed, since)
    warehouse = Warehouse.for_session(spark)
    build_catalogue(initial_records, warehouse)
    return update_catalogue(new_records, warehouse).select(
        "work_key",
        "change_type",
        *(
            F.col(side)["match_type"].alias(f"{side}_match_type")
            for side in ("old", "new")
        ),
        *(
            F.col(side)["quality_score"].alias(f"{side}_score")
            for side in ("old", "new")
        ),
    )


def biomed_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current biomedical works, conformed to the schema shared with registry works."""
    return merge.conform_biomed(Inputs(spark, data_dir).works(BIOMED))


def doi_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile both sources on DOI only, returning matched pairs and single-source works."""
    status = (
        F.when(F.col("pmid").isNull(), "registry_only")
        .when(F.col("registry_doi").isNull(), "biomed_only")
        .otherwise("both")
    )
    return links.link_by_doi(*_load_link_keys(spark, data_dir)).select(
        "pmid",
        "registry_doi",
        links.doi_key().alias("doi_lower"),
        status.alias("status"),
    )


def match_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair linked by DOI or, failing that, by title, and every unmatched work."""
    return links.link(*_load_link_keys(spark, data_dir)).select(
        "pmid", "registry_doi", "match_type"
    )


def merge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every link with its merged fields and score, before selecting the best per work."""
    return merge.candidates(*_load_works(spark, data_dir))


def ambiguous_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the DOIs and titles duplicated within a source, which cause join fan-out."""
    return links.find_duplicate_keys(*_load_works(spark, data_dir))


def identifier_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every DOI, pmid and PMC id to its work, including ids that the merge discards."""
    return links.build_crosswalk(*_load_works(spark, data_dir))


def fuzzy_title_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of unlinked works with near-duplicate titles, and their exact similarity."""
    return link_by_fuzzy_title(*_load_works(spark, data_dir))


def source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field conflicts between works linked by DOI, which the merge would hide."""
    return reports.find_field_conflicts(*_load_works(spark, data_dir))


def merge_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size, completeness and share of the catalogue by year, source and match type."""
    return reports.build_quality_report(Inputs(spark, data_dir).catalogue_outline())


def authorships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per author of each merged work."""
    return reports.explode_authors(Inputs(spark, data_dir).catalogue())


def match_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of merged works for curators, equal in size per match type."""
    return reports.draw_review_sample(Inputs(spark, data_dir).catalogue_outline())


def work_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link repository copies and directory articles to their merged works."""
    inputs = Inputs(spark, data_dir)
    return locate(
        inputs.catalogue_outline(),
        inputs.works(REPOSITORY),
        inputs.directory_articles(),
    )


def open_access_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open-access status and the number of known copies of each merged work."""
    inputs = Inputs(spark, data_dir)
    catalogue = checkpointed(inputs.catalogue_outline().select("doi", "pmid", "title"))
    locations = locate(catalogue, inputs.works(REPOSITORY), inputs.directory_articles())
    return classify_access_status(catalogue, locations)


def catalogue_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the works found only in repositories or the directory, with their copy counts."""
    inputs = Inputs(spark, data_dir)
    locations = inputs.works(REPOSITORY), inputs.directory_articles()
    return add_works(
        inputs.catalogue_outline(), *locations, Warehouse.for_session(spark)
    ).read()


def author_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the authors of linked works to recover their registry ORCIDs and affiliations."""
    return align_authors(*_load_works(spark, data_dir))


def record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and work keys of each landed registry and biomedical record."""
    return trace(*map(Inputs(spark, data_dir).records, MERGED_FEEDS))


def work_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the works of all three feeds by shared DOIs or titles."""
    biomed, registry = _load_works(spark, data_dir)
    return clusters.cluster_works(
        registry, biomed, Inputs(spark, data_dir).works(REPOSITORY)
    )


def journal_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group print, electronic and former ISSNs into journals."""
    return clusters.cluster_journals(*_load_works(spark, data_dir))


def _load_works(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.works(BIOMED), inputs.works(REGISTRY)


def _load_link_keys(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    biomed, registry = _load_works(spark, data_dir)
    return links.select_biomed_keys(biomed), links.select_registry_keys(registry)
