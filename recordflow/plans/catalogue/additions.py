"""Deduplicated works found only in repositories or the directory, such as theses and reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.identifiers import clean_doi, first_normalised_doi
from recordflow.functions.titles import distinctive, normalize_title, title_key
from recordflow.operators.joins import skew_join
from recordflow.operators.ranking import best_per_key
from recordflow.operators.unions import union_with_label
from recordflow.scratch import temporary_folder, materialize_to_parquet
from recordflow.sources.store import Table, Warehouse

ADDED_TABLE = "added_works"
ADDED_LOCATIONS_TABLE = "added_work_locations"

_LOCATION_KEYS = ["source", "location_id"]
_METADATA_COLUMNS = ["title", "authors", "publisher", "type"]


def add_works(
    catalogue: DataFrame,
    repository_works: DataFrame,
    articles: DataFrame,
    warehouse: Warehouse,
) -> Table:
    """Overwrite the added works table and the table that maps locations to those works.

    A location is a repository work or directory article whose title contains a letter. It is new
    unless it matches the catalogue by DOI or, if it has no DOI, by distinctive title. A new
    location without a DOI inherits one from those with the same title, if they agree on it.
    Locations are then grouped into works by DOI, falling back to distinctive title and then to
    their own key. Each work takes its metadata from its top-ranked location: those with authors
    first, then by source and id.
    """
    with temporary_folder(warehouse.spark, "additions") as temp_dir:
        catalogue_keys = catalogue.select(
            F.lower("doi"), title_key(F.col("title"))
        ).toDF("doi", "title_key")
        locations = _build_locations(repository_works, articles)
        unmatched = materialize_to_parquet(
            _filter_unmatched_locations(
                locations, materialize_to_parquet(catalogue_keys, temp_dir)
            ),
            temp_dir,
        )
        members = materialize_to_parquet(_assign_work_keys(unmatched), temp_dir)

        best_locations = best_per_key(
            members, ["work"], [F.col("authors").isNull(), *_LOCATION_KEYS]
        )
        copy_counts = members.groupBy("work").agg(F.count("*").alias("copies"))
        works = materialize_to_parquet(
            best_locations.join(copy_counts, "work"), temp_dir
        )
        canonical_ids = works.select(
            "work", *(F.col(name).alias(f"work_{name}") for name in _LOCATION_KEYS)
        )
        membership = skew_join(
            members.select("work", *_LOCATION_KEYS), canonical_ids, ["work"]
        ).drop("work")
        warehouse.table(ADDED_LOCATIONS_TABLE).replace(membership)
        table = warehouse.table(ADDED_TABLE)
        table.replace(
            works.select(*_LOCATION_KEYS, "doi", *_METADATA_COLUMNS, "copies")
        )
    return table


def _build_locations(repository_works: DataFrame, articles: DataFrame) -> DataFrame:
    def select_valid_locations(
        df: DataFrame, id_col: str, doi: Column, key: Column, *extra_cols: str
    ) -> DataFrame:
        # Wrap the expensive key in a generator so that the filter does not recompute it.
        key = F.explode(F.array(key)).alias("key")
        key_cols = F.col(id_col).alias("location_id"), doi.alias("doi"), key
        projected = df.dropna(subset=id_col).select(
            *key_cols, *_METADATA_COLUMNS, *extra_cols
        )
        return projected.filter("key != ''")

    doi, key = clean_doi(F.col("ids.doi")), F.col("normalized_title")
    repository_df = select_valid_locations(repository_works, "identifier", doi, key)
    doi, key = first_normalised_doi(F.col("identifiers")), normalize_title(
        F.col("title")
    )
    article_versions = select_valid_locations(
        articles, "article_id", doi, key, "datestamp"
    )
    latest_first = list(map(F.desc, ["datestamp", "doi", *_METADATA_COLUMNS]))
    directory_df = best_per_key(article_versions, ["location_id"], latest_first).drop(
        "datestamp"
    )
    locations = union_with_label(
        {"repository": repository_df, "directory": directory_df}, "source"
    )
    return locations.withColumn("title_key", distinctive(F.col("key"))).drop("key")


def _filter_unmatched_locations(
    locations: DataFrame, catalogue_keys: DataFrame
) -> DataFrame:
    """Anti-join on DOI or else title key. Title keys contain no colon, so one join covers both."""
    prefixed_doi = F.concat(F.lit("doi:"), "doi")
    match_keys = catalogue_keys.select(
        F.explode(F.array(prefixed_doi, "title_key")).alias("match")
    ).distinct()
    keyed_locations = locations.withColumn(
        "match", F.coalesce(prefixed_doi, "title_key")
    )
    return skew_join(
        keyed_locations, match_keys, ["match"], "left_anti", _LOCATION_KEYS
    ).drop("match")


def _assign_work_keys(locations: DataFrame) -> DataFrame:
    unique_doi = F.when(F.min("doi") == F.max("doi"), F.min("doi")).alias("lent")
    doi_by_title = locations.groupBy("title_key").agg(unique_doi).dropna()
    joined = skew_join(locations, doi_by_title, ["title_key"], "left", _LOCATION_KEYS)
    doi = F.coalesce("doi", "lent")
    # DOIs and title keys contain no spaces, so the fallback key cannot collide with them.
    group_key = F.coalesce(doi, "title_key", F.concat_ws(" ", *_LOCATION_KEYS))
    return joined.withColumns({"work": group_key, "doi": doi}).drop("lent", "title_key")
