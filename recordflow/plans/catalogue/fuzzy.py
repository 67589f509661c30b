"""Candidate matches for a third linking pass, using fuzzy title matching to tolerate typos."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.joins import skew_join
from recordflow.operators.similarity import find_similar_texts
from recordflow.plans.catalogue.links import (
    select_biomed_keys,
    select_registry_keys,
    unlinked,
)
from recordflow.scratch import checkpointed

MIN_SIMILARITY = 0.8


def link_by_fuzzy_title(
    biomed_works: DataFrame,
    registry_works: DataFrame,
    threshold: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return pairs of unlinked works with similar title keys, where the biomedical DOI is null."""
    unmatched = checkpointed(
        unlinked(select_biomed_keys(biomed_works), select_registry_keys(registry_works))
    )
    biomed = unmatched.select("pmid", F.col("biomed_title").alias("left")).dropna()
    registry = unmatched.select(
        "registry_doi", F.col("registry_title").alias("right")
    ).dropna()
    title_pairs = find_similar_texts(
        biomed.select("left"), registry.select("right"), threshold
    )
    work_pairs = skew_join(
        skew_join(title_pairs, biomed, ["left"]), registry, ["right"]
    )
    return work_pairs.select("pmid", "registry_doi", "similarity")
