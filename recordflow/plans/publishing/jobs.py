"""Publish and export jobs, which read from the input tables or from a warehouse."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from recordflow.plans.catalogue.locations import locate
from recordflow.plans.catalogue.merge import MERGED_TABLE, merge_works
from recordflow.plans.citations.graph import CitationGraph
from recordflow.plans.harvest.runs import RESULTS_TABLE
from recordflow.plans.inputs import Inputs
from recordflow.plans.organisations.register import ORGANISATIONS_TABLE
from recordflow.plans.publishing.export import documents, export
from recordflow.plans.publishing.tables import PUBLISHED_TABLES, publish
from recordflow.plans.works import BIOMED, FEEDS, REGISTRY, REPOSITORY
from recordflow.plans.works.directory import ARTICLES_TABLE
from recordflow.scratch import temporary_folder, materialize_to_parquet
from recordflow.session import run_concurrently
from recordflow.sources.store import Warehouse


def publish_catalogue(
    inputs: Inputs,
    database: str,
    warehouse: Warehouse,
    names: Iterable[str] = PUBLISHED_TABLES,
) -> DataFrame:
    """Publish the named tables to a database in the session catalog, and report on each."""
    loaders = {feed.table("works"): partial(inputs.works, feed) for feed in FEEDS} | {
        MERGED_TABLE: inputs.catalogue,
        ARTICLES_TABLE: inputs.directory_articles,
        ORGANISATIONS_TABLE: inputs.organisations,
        RESULTS_TABLE: inputs.results,
    }
    return publish({name: loaders[name]() for name in names}, database, warehouse)


def export_catalogue(inputs: Inputs, target: str) -> DataFrame:
    """Export a fresh merge, so the works are consistent with their citations, and read it back."""
    with temporary_folder(inputs.spark, "export") as temp_dir:
        biomed, registry = run_concurrently(
            inputs.spark,
            lambda feed: materialize_to_parquet(inputs.works(feed), temp_dir),
            [BIOMED, REGISTRY],
        )
        catalogue = materialize_to_parquet(merge_works(biomed, registry), temp_dir)
        edges = materialize_to_parquet(
            CitationGraph.of(registry, biomed).edges(), temp_dir
        )
        locations = locate(
            catalogue, inputs.works(REPOSITORY), inputs.directory_articles()
        )
        return export(documents(catalogue, edges, locations), catalogue.count(), target)
