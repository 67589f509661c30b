"""Author matching across linked works, to recover the registry author data that the merge drops.

Every pass matches only within one work and family name. The entries are therefore shuffled once,
on those two keys, and lists with thousands of authors are never compared pairwise.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.text import fold_case_and_accents
from recordflow.operators.joins import skew_join
from recordflow.plans.catalogue.merge import select_best_links, build_scored_keys
from recordflow.scratch import checkpointed


def align_authors(biomed_works: DataFrame, registry_works: DataFrame) -> DataFrame:
    """Return each author of a catalogue row that has both sources, with their registry match.

    Names are compared on letters only, ignoring case and accents. Three passes match entries by
    'full_name', by family name and 'initial', and by 'family' name alone, the last only if a given
    name is missing. A pass accepts only one-to-one matches among the still unmatched entries. An
    author gets the ORCID of their match, whose affiliations are appended to their own.
    """
    best_links = select_best_links(*build_scored_keys(biomed_works, registry_works))
    pairs = checkpointed(
        best_links.select("registry_key", "pmid", "registry_doi").dropna()
    )
    biomed = skew_join(pairs, biomed_works.select("pmid", "authors"), ["pmid"])
    registry = pairs.join(
        registry_works.selectExpr("doi registry_doi", "authors"), "registry_doi"
    )
    all_authors = _explode_authors(biomed, F.lit(None)).union(
        _explode_authors(registry, F.col("author.orcid"), True)
    )

    authors = all_authors.repartition("doi", "family").withColumn(
        "partner", F.lit(None)
    )
    passes = {
        "full_name": F.col("given"),
        "initial": F.left("given", F.lit(1)),
        "family": None,
    }
    for pass_name, match_key in passes.items():
        authors = authors.withColumn(
            "partner", F.coalesce("partner", _find_unique_match(pass_name, match_key))
        )

    registry_affiliations = F.coalesce("partner.affiliations", F.array())
    return authors.filter("NOT in_registry").select(
        "doi",
        "author_no",
        F.col("partner.author_no").alias("registry_author_no"),
        "partner.matched_by",
        "partner.orcid",
        F.array_distinct(
            F.array_compact(F.concat("affiliations", registry_affiliations))
        ).alias("affiliations"),
    )


def _explode_authors(
    works: DataFrame, orcid: Column, in_registry: bool = False
) -> DataFrame:
    def normalize_name(field: str) -> Column:
        letters_only = F.regexp_replace(
            fold_case_and_accents(F.col("author")[field]), r"[^\p{L}]+", ""
        )
        return F.coalesce(letters_only, F.lit("")).alias(field)

    return works.select(
        "registry_key", F.posexplode("authors").alias("index", "author")
    ).select(
        F.col("registry_key").alias("doi"),
        F.lit(in_registry).alias("in_registry"),
        (F.col("index") + 1).alias("author_no"),
        normalize_name("family"),
        normalize_name("given"),
        orcid.cast("string").alias("orcid"),
        F.coalesce("author.affiliations", F.array()).alias("affiliations"),
    )


def _find_unique_match(pass_name: str, match_key: Column | None) -> Column:
    """Return the registry entry if each source has exactly one unmatched entry for the key."""
    window = Window.partitionBy(
        "doi", "family", *([] if match_key is None else [match_key])
    )
    is_unmatched = F.col("partner").isNull()
    in_registry = F.col("in_registry")
    is_unique = [
        F.count_if(is_unmatched & side).over(window) == 1
        for side in (in_registry, ~in_registry)
    ]
    is_match = is_unique[0] & is_unique[1] & (F.col("family") != "")
    if match_key is None:
        is_match &= F.count_if(is_unmatched & (F.col("given") == "")).over(window) > 0
    candidate = F.struct(
        "author_no", F.lit(pass_name).alias("matched_by"), "orcid", "affiliations"
    )
    return F.when(
        is_match, F.max(F.when(is_unmatched & in_registry, candidate)).over(window)
    )
