"""Build the merged catalogue: link works, select the most complete link per work, populate fields.

Links are ranked on narrow rows, using bitmasks of each work's non-null fields. The wide rows are
then read once, to populate the selected links.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.dates import utc_day, utc_midnight
from recordflow.functions.identifiers import work_key
from recordflow.functions.text import full_name
from recordflow.operators.linking import CompletenessScorer, apply_survivorship
from recordflow.operators.ranking import best_per_key
from recordflow.plans.catalogue.links import (
    select_biomed_keys,
    doi_key,
    link,
    select_registry_keys,
)
from recordflow.plans.works import BIOMED, REGISTRY, Feed
from recordflow.sources.dealing import dealt_left_join
from recordflow.sources.store import Table, Warehouse
from recordflow.sources.tables import read_table

MERGED_TABLE = "merged_works"

# The weight of each non-null field in a work's quality score.
QUALITY_SCORER = CompletenessScorer(
    {
        "doi": 2,
        "pmid": 2,
        "title": 1,
        "abstract": 1,
        "authors": 1,
        "publication_date": 1,
    }
)
# The `primary_source` values for the biomedical index and the registry.
BIOMED_LABEL = "pubmed"
REGISTRY_LABEL = "crossref"

MERGED_COLUMNS = (
    "pmid",
    "doi",
    "pmc_id",
    "title",
    "abstract",
    "work_type",
    "authors",
    "source_name",
    "source_issns",
    "volume",
    "issue",
    "publication_date",
    "last_updated_date",
    "primary_source",
    "match_type",
    "quality_score",
)


def conform_biomed(works: DataFrame) -> DataFrame:
    """Flatten the ids of biomedical works and conform their authors to the registry schema."""
    conformed = works.withColumn("authors", _conform_authors())
    id_cols = [F.col("ids.doi").alias("doi"), F.col("ids.pmcid").alias("pmc_id")]
    return conformed.select("pmid", *id_cols, *conformed.drop("pmid", "ids").columns)


def candidates(biomed_works: DataFrame, registry_works: DataFrame) -> DataFrame:
    """Return a merged and scored row for every linked pair and every unlinked work."""
    links = link(*build_scored_keys(biomed_works, registry_works))
    return _populate_merged_columns(links, biomed_works, registry_works).select(
        "registry_doi", *MERGED_COLUMNS
    )


def merge_works(
    biomed_works: DataFrame, registry_works: DataFrame, dealt: bool = False
) -> DataFrame:
    """Return the best of the `candidates` per lower-cased DOI, or per pmid if there is no DOI.

    With `dealt`, the final join partitions the rows to match the layout of `get_catalogue_table`.
    """
    best_links = select_best_links(*build_scored_keys(biomed_works, registry_works))
    return _populate_merged_columns(
        best_links, biomed_works, registry_works, dealt
    ).select(*MERGED_COLUMNS)


def get_catalogue_table(warehouse: Warehouse) -> Table:
    """Return the catalogue table, laid out for lookups by DOI with pmid as the fallback."""
    return warehouse.table(
        MERGED_TABLE, "coalesce('doi:' || lower(doi), 'pmid:' || pmid)"
    )


def rebuild_catalogue(source_dir: str, warehouse: Warehouse) -> Table:
    """Overwrite the catalogue table with the merge of the two works tables in `source_dir`."""
    biomed = read_table(warehouse.spark, source_dir, BIOMED.table("works"))
    registry = read_table(warehouse.spark, source_dir, REGISTRY.table("works"))
    table = get_catalogue_table(warehouse)
    table.replace(merge_works(biomed, registry, dealt=True), dealt=True)
    return table


def merged_work_key() -> Column:
    """Return the `work_key` of a catalogue row."""
    return work_key(F.col("doi"), F.col("pmid")).alias("work_key")


def build_scored_keys(
    biomed_works: DataFrame, registry_works: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the join keys of both sources, with a bitmask of each work's non-null fields."""
    return build_feed_scored_keys(BIOMED, biomed_works), build_feed_scored_keys(
        REGISTRY, registry_works
    )


def build_feed_scored_keys(
    feed: Feed, works: DataFrame, *extra_cols: Column
) -> DataFrame:
    if feed is BIOMED:
        return select_biomed_keys(
            works,
            _completeness_mask(_biomed_fields()).alias("biomed_filled"),
            *extra_cols
        )
    return select_registry_keys(
        works,
        _completeness_mask(_registry_fields()).alias("registry_filled"),
        *extra_cols
    )


def _completeness_mask(fields: dict[str, Column]) -> Column:
    # `authors.family` is null exactly when `authors` is, and is much cheaper to read.
    return QUALITY_SCORER.mask(fields | {"authors": F.col("authors.family")})


def select_best_links(biomed: DataFrame, registry: DataFrame) -> DataFrame:
    """Select the highest-scoring link per work, breaking ties by lowest pmid and registry DOI.

    Among biomedical works with the same key and completeness mask, only the lowest pmid can be
    selected. Pruning the rest leaves at most 16 per key, so the number of pairs stays linear.
    """

    def prune_candidates(works: DataFrame, join_key: str) -> DataFrame:
        return best_per_key(works, [join_key, "biomed_filled"], ["pmid"])

    group_keys = [doi_key(), F.when(doi_key().isNull(), F.col("pmid"))]
    order_by = [
        _score().desc(),
        F.asc_nulls_last("pmid"),
        F.asc_nulls_last("registry_doi"),
    ]
    return best_per_key(link(biomed, registry, prune_candidates), group_keys, order_by)


def _populate_merged_columns(
    links: DataFrame,
    biomed_works: DataFrame,
    registry_works: DataFrame,
    dealt: bool = False,
) -> DataFrame:
    """Populate the merged columns of each link, preferring non-null biomedical values."""
    source = F.when(F.col("pmid").isNotNull(), BIOMED_LABEL).otherwise(REGISTRY_LABEL)
    metadata_cols = [
        source.alias("primary_source"),
        "match_type",
        _score().alias("quality_score"),
    ]
    registry_work_key = F.concat(F.lit("doi:"), F.lower("registry_doi"))
    biomed_work_keys = F.concat(F.lit("doi:"), "lone_doi"), F.concat(
        F.lit("pmid:"), "pmid"
    )
    link_work_key = F.coalesce(registry_work_key, *biomed_work_keys)
    partitioned_join = partial(
        dealt_left_join, left_key=link_work_key, right_key=registry_work_key
    )
    unmatched_doi = F.when(F.col("registry_doi").isNull(), doi_key()).alias("lone_doi")
    return apply_survivorship(
        links.select("pmid", "registry_doi", unmatched_doi, *metadata_cols),
        {
            "pmid": _project(biomed_works, _biomed_fields()),
            "registry_doi": _project(registry_works, _registry_fields()),
        },
        {"registry_doi": partitioned_join} if dealt else None,
    )


def _score() -> Column:
    return QUALITY_SCORER.score(F.col("biomed_filled"), F.col("registry_filled"))


def _biomed_fields() -> dict[str, Column]:
    """Map each merged column to its biomedical source expression."""
    return {
        "pmid": F.col("pmid"),
        "doi": F.col("ids.doi"),
        "pmc_id": F.col("ids.pmcid"),
        "title": F.col("title"),
        "abstract": F.col("abstract"),
        "work_type": F.col("type"),
        "authors": _conform_authors(),
        "source_name": F.col("source_title"),
        "source_issns": F.col("source_issns"),
        "volume": F.col("volume"),
        "issue": F.col("issue"),
        "publication_date": F.col("publication_date"),
        "last_updated_date": utc_midnight(F.col("updated_date")),
    }


def _registry_fields() -> dict[str, Column]:
    """Map the registry id, followed by each merged column, to its registry source expression."""
    return {
        "registry_doi": F.col("doi"),
        "doi": F.col("doi"),
        "title": F.col("title"),
        "abstract": F.col("abstract"),
        "work_type": F.col("type"),
        "authors": F.col("authors"),
        "source_name": F.col("source_name"),
        "source_issns": F.col("source_issns"),
        "volume": F.col("volume"),
        "issue": F.col("issue"),
        "publication_date": utc_day(F.col("created_date")),
        "last_updated_date": F.col("indexed_date"),
    }


def _conform_authors() -> Column:
    def conform_author(author: Column) -> Column:
        return F.struct(
            author["given"].alias("given"),
            author["family"].alias("family"),
            full_name(author).alias("name"),
            F.lit(None).cast("string").alias("orcid"),
            author["affiliations"].alias("affiliations"),
        )

    return F.transform("authors", conform_author)


def _project(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return df.select(*(column.alias(name) for name, column in columns.items()))
