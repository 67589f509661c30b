"""Queries that train a model on the input tables and apply it to them."""

from pyspark.sql import DataFrame, SparkSession

from recordflow.plans.inputs import Inputs
from recordflow.plans.learning.affiliations import match_affiliations
from recordflow.plans.learning.authors import SIGNATURE_SIZE, disambiguate_authors
from recordflow.plans.learning.free_text import resolve_citations
from recordflow.plans.learning.record_matcher import score_reviews
from recordflow.plans.learning.soft_blocks import score_pages
from recordflow.plans.learning.subjects import tag_subjects
from recordflow.plans.works import BIOMED, REGISTRY


def learned_record_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the match probability of the record pair in each held-out or undecided review."""
    inputs = Inputs(spark, data_dir)
    records = inputs.records(BIOMED), inputs.records(REGISTRY)
    return score_reviews(inputs.table("match_reviews"), *records)


def learned_affiliation_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the organisation for each affiliation text, training on publisher-asserted ids."""
    inputs = Inputs(spark, data_dir)
    snapshots = inputs.snapshots()
    return match_affiliations(inputs.records(REGISTRY), snapshots)


def soft_block_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each page is a bot check, training on earlier harvests."""
    inputs = Inputs(spark, data_dir)
    pages = inputs.pages()
    return score_pages(pages, inputs.results())


def subject_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a main subject heading for every work from both sources."""
    inputs = Inputs(spark, data_dir)
    return tag_subjects(inputs.records(BIOMED), inputs.works(REGISTRY))


def author_disambiguation(
    spark: SparkSession, data_dir: str, signature_size: int | None = SIGNATURE_SIZE
) -> DataFrame:
    """Cluster registry author mentions by person. `signature_size=None` uses every co-author."""
    return disambiguate_authors(Inputs(spark, data_dir).works(REGISTRY), signature_size)


def free_text_reference_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each free-text citation to the registry work it refers to."""
    inputs = Inputs(spark, data_dir)
    return resolve_citations(inputs.works(REGISTRY), inputs.works(BIOMED))
