"""Queries on citations and on the output of authors and funders."""

from pyspark.sql import DataFrame, SparkSession

from recordflow.plans.catalogue.clusters import cluster_journals
from recordflow.plans.citations import journals, profiles, references, related
from recordflow.plans.citations.graph import CitationGraph
from recordflow.plans.inputs import Inputs
from recordflow.plans.works import BIOMED, REGISTRY


def citation_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the reference lists of both sources into citation edges between known works."""
    return _build_citation_graph(spark, data_dir).edges()


def citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming and outgoing citations of every known work."""
    return _build_citation_graph(spark, data_dir).counts()


def citation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of every known work in the citation graph."""
    return _build_citation_graph(spark, data_dir).ranks()


def citation_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each registry work's citation percentile within its year, from 0 to 1."""
    counts = citation_counts(spark, data_dir)
    return profiles.citation_percentiles(
        Inputs(spark, data_dir).works(REGISTRY), counts
    )


def missing_cited_dois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find DOIs that are cited by registry works but missing from the registry feed."""
    return references.find_missing_dois(Inputs(spark, data_dir).works(REGISTRY))


def most_cited_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find DOIs that account for at least 0.1% of all references, with approximate counts."""
    return references.estimate_most_cited(Inputs(spark, data_dir).works(REGISTRY))


def reference_title_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve title-only references to a DOI where exactly one other work has that title."""
    return references.link_references_by_title(Inputs(spark, data_dir).works(REGISTRY))


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the work count, active years, citations and h-index per ORCID."""
    counts = citation_counts(spark, data_dir)
    return profiles.author_profiles(Inputs(spark, data_dir).works(REGISTRY), counts)


def funder_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the works and awards that acknowledge each funder, per year."""
    return profiles.build_funder_profiles(Inputs(spark, data_dir).works(REGISTRY))


def related_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each work's top ten related works by shared references, requiring at least two."""
    return related.related_works(citation_edges(spark, data_dir))


def journal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each journal's yearly work count and citations to its previous two years' works."""
    inputs = Inputs(spark, data_dir)
    clusters = cluster_journals(inputs.works(BIOMED), inputs.works(REGISTRY))
    return journals.impact(
        inputs.catalogue_outline(), clusters, citation_edges(spark, data_dir)
    )


def _build_citation_graph(spark: SparkSession, data_dir: str) -> CitationGraph:
    inputs = Inputs(spark, data_dir)
    return CitationGraph.of(inputs.works(REGISTRY), inputs.works(BIOMED))
