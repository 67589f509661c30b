"""Work locations: the copies of a work in repositories and in the open-access directory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.identifiers import first_normalised_doi
from recordflow.functions.titles import distinctive, title_key
from recordflow.operators.joins import skew_join
from recordflow.operators.unions import union_with_label
from recordflow.plans.catalogue.links import DOI_MATCH, TITLE_MATCH
from recordflow.plans.catalogue.merge import merged_work_key


def locate(
    catalogue: DataFrame, repository_works: DataFrame, articles: DataFrame
) -> DataFrame:
    """Link each copy to a work by DOI if it has one, otherwise by a title unique to one work."""
    repository_cols = _location_columns(
        "identifier", F.col("ids.doi"), distinctive(F.col("normalized_title"))
    )
    directory_cols = _location_columns(
        "article_id",
        first_normalised_doi(F.col("identifiers")),
        title_key(F.col("title")),
    )
    sources = {
        "repository": repository_works.select(repository_cols),
        "directory": articles.select(directory_cols),
    }
    copies = union_with_label(sources, "source")
    keyed_copies = copies.filter(F.col("location_id").isNotNull()).select(
        "source",
        "location_id",
        F.when(F.col("doi").isNotNull(), DOI_MATCH)
        .otherwise(TITLE_MATCH)
        .alias("link_type"),
        F.coalesce("doi", "title").alias("key"),
    )
    joined = skew_join(
        keyed_copies, _get_unambiguous_keys(catalogue), ["link_type", "key"], "left"
    )
    link_type = F.when(F.col("work_key").isNull(), "unlinked").otherwise(
        F.col("link_type")
    )
    locations = joined.select(
        "source", "location_id", link_type.alias("link_type"), "work_key"
    )
    return locations.distinct()


def classify_access_status(catalogue: DataFrame, locations: DataFrame) -> DataFrame:
    """Label each work 'gold' if in the directory, 'green' if only in a repository, or 'closed'."""
    linked = locations.select("work_key", "source", "location_id").dropna().distinct()
    counts = linked.groupBy("work_key").agg(
        F.count_if(F.col("source") == "directory").alias("directory_articles"),
        F.count_if(F.col("source") == "repository").alias("repository_copies"),
    )
    status = (
        F.when(F.col("directory_articles") > 0, "gold")
        .when(F.col("repository_copies") > 0, "green")
        .otherwise("closed")
    )
    works = catalogue.select(merged_work_key())
    return works.join(counts, "work_key", "left").fillna(0).withColumn("status", status)


def _location_columns(id_col: str, doi: Column, title: Column) -> list[Column]:
    return [F.col(id_col).alias("location_id"), doi.alias("doi"), title.alias("title")]


def _get_unambiguous_keys(catalogue: DataFrame) -> DataFrame:
    """Return the DOIs and distinctive titles that map to exactly one work."""
    keys_by_type = F.create_map(
        F.lit(DOI_MATCH), F.lower("doi"), F.lit(TITLE_MATCH), title_key(F.col("title"))
    )
    return (
        catalogue.select(
            F.explode(keys_by_type).alias("link_type", "key"), merged_work_key()
        )
        .filter(F.col("key").isNotNull())
        .groupBy("link_type", "key")
        .agg(F.min("work_key").alias("work_key"), F.count("*").alias("works"))
        .filter(F.col("works") == 1)
    )
