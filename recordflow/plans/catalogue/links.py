"""Record linkage between biomedical and registry works.

Linking needs only ids, DOIs and title keys, so only these narrow columns are shuffled here.
Abstracts and author lists are joined in later, for the links that need them.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.identifiers import work_key
from recordflow.functions.titles import distinctive
from recordflow.operators.joins import skew_join
from recordflow.operators.linking import MatchPass, link_in_passes
from recordflow.operators.ranking import best_per_key
from recordflow.operators.unions import union_all
from recordflow.scratch import checkpointed

DOI_MATCH = "doi_match"
TITLE_MATCH = "title_match"
SINGLE_SOURCE = "single_source"


def biomed_match_columns() -> tuple[Column, Column]:
    """Return the biomedical DOI and title join keys. A work with a DOI is never linked by title."""
    doi = F.lower("ids.doi")
    return doi, F.when(doi.isNull(), distinctive(F.col("normalized_title")))


def registry_match_columns() -> tuple[Column, Column]:
    """Return the registry DOI and title join keys."""
    return F.lower("doi"), distinctive(F.col("normalized_title"))


def select_biomed_keys(works: DataFrame, *extra_cols: Column | str) -> DataFrame:
    doi, title = biomed_match_columns()
    return works.select(
        "pmid", doi.alias("biomed_key"), title.alias("biomed_title"), *extra_cols
    )


def select_registry_keys(works: DataFrame, *extra_cols: Column | str) -> DataFrame:
    doi, title = registry_match_columns()
    original_doi = F.col("doi").alias("registry_doi")
    return works.select(
        original_doi,
        doi.alias("registry_key"),
        title.alias("registry_title"),
        *extra_cols
    )


def doi_key() -> Column:
    """Return a link's lower-cased DOI; null for an unmatched biomedical work without a DOI."""
    return F.coalesce("biomed_key", "registry_key")


def link_by_doi(biomed: DataFrame, registry: DataFrame) -> DataFrame:
    """Link the keys of both sources on DOI only."""
    return link_in_passes(biomed, registry, _build_match_passes()[:1], SINGLE_SOURCE)


def link(
    biomed: DataFrame,
    registry: DataFrame,
    prune_candidates: Callable[[DataFrame, str], DataFrame] | None = None,
) -> DataFrame:
    """Link the keys of both sources on DOI, then the remainder on title. Keep unmatched works."""
    return link_in_passes(
        biomed, registry, _build_match_passes(), SINGLE_SOURCE, prune_candidates
    )


def unlinked(biomed: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the keys of the works that `link` leaves unmatched, without generating any pairs."""
    return link(biomed, registry).filter(F.col("match_type") == SINGLE_SOURCE)


def find_duplicate_keys(
    biomed_works: DataFrame, registry_works: DataFrame
) -> DataFrame:
    """Return the DOIs and titles duplicated within a source, with their possible pair counts."""

    def explode_keys(works: DataFrame, doi_col: str, is_biomed: bool) -> DataFrame:
        title = distinctive(F.col("normalized_title"))
        keys_by_type = F.create_map(
            F.lit("doi"), F.lower(doi_col), F.lit("title"), title
        )
        source_flag = F.lit(is_biomed).alias("is_biomed")
        return works.select(
            F.explode(keys_by_type).alias("key_type", "key_value"), source_flag
        ).dropna()

    keys = explode_keys(biomed_works, "ids.doi", True).union(
        explode_keys(registry_works, "doi", False)
    )
    counts = keys.groupBy("key_type", "key_value").agg(
        F.count_if("is_biomed").alias("biomed_count"),
        F.count_if(~F.col("is_biomed")).alias("registry_count"),
    )
    duplicates = counts.filter(F.greatest("biomed_count", "registry_count") > 1)
    return duplicates.withColumn(
        "possible_pairs", F.col("biomed_count") * F.col("registry_count")
    )


def build_crosswalk(biomed_works: DataFrame, registry_works: DataFrame) -> DataFrame:
    """Map each DOI, pmid and PMC id to its works, flagging ids with several works as ambiguous.

    Works that share a DOI map to that DOI's work regardless of their matches, so linking one of
    them is enough to mark the registry works as matched, and the other pairs are never generated.
    """
    biomed = checkpointed(select_biomed_keys(biomed_works, "ids.pmcid"))
    with_doi = biomed.filter(F.col("biomed_key").isNotNull())
    without_doi = biomed.filter(F.col("biomed_key").isNull())
    deduplicated = best_per_key(with_doi, ["biomed_key"], ["pmid"]).union(without_doi)
    links = union_all(
        [link(deduplicated, select_registry_keys(registry_works)), with_doi]
    )

    id_cols = {
        "doi": doi_key(),
        "pmid": F.col("pmid").cast("string"),
        "pmcid": F.col("pmcid"),
    }
    ids_by_type = F.map_from_arrays(F.lit(list(id_cols)), F.array(*id_cols.values()))
    crosswalk = links.select(
        F.explode(ids_by_type).alias("id_type", "id_value"),
        work_key(doi_key(), F.col("pmid")).alias("work_key"),
    )
    crosswalk = checkpointed(crosswalk.dropna().distinct())
    ambiguity_flags = crosswalk.groupBy("id_type", "id_value").agg(
        (F.count("*") > 1).alias("ambiguous")
    )
    ambiguous_ids = ambiguity_flags.filter(F.col("ambiguous"))
    return skew_join(crosswalk, ambiguous_ids, ["id_type", "id_value"], "left").fillna(
        {"ambiguous": False}
    )


def _build_match_passes() -> list[MatchPass]:
    return [
        MatchPass(DOI_MATCH, F.col("biomed_key"), F.col("registry_key")),
        MatchPass(TITLE_MATCH, F.col("biomed_title"), F.col("registry_title")),
    ]
