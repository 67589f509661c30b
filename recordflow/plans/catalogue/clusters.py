"""Clustering by connected components: works linked by shared keys, ISSNs linked by shared works."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.arrays import clean_distinct
from recordflow.functions.titles import distinctive
from recordflow.operators.graphs import add_component_id
from recordflow.operators.joins import skew_join
from recordflow.operators.unions import union_all
from recordflow.plans.works import BIOMED, REGISTRY, REPOSITORY, Feed
from recordflow.scratch import checkpointed


def cluster_works(
    registry: DataFrame, biomed: DataFrame, repository: DataFrame
) -> DataFrame:
    """Assign each work of the three feeds to a cluster connected by shared DOIs and titles.

    Works that share a key are never joined pairwise. Each title is mapped to its minimum DOI,
    which reduces the graph to the DOIs that share a title with another DOI.
    """
    members = checkpointed(
        _build_cluster_members(REGISTRY, registry, "doi")
        .union(_build_cluster_members(BIOMED, biomed, "ids.doi"))
        .union(_build_cluster_members(REPOSITORY, repository, "ids.doi"))
    )
    doi_by_title = (
        members.dropna().groupBy("title").agg(F.min("doi").alias("doi_of_title"))
    )
    vertex_key = F.coalesce("doi", "doi_of_title", "title", "member_id").alias("key")
    joined = skew_join(members, doi_by_title, ["title"], "left")
    keyed_members = checkpointed(
        joined.select("member_id", "doi", "doi_of_title", vertex_key)
    )
    edges = keyed_members.select("doi", "doi_of_title").toDF("source", "target")
    with_component = checkpointed(
        add_component_id(keyed_members.drop("doi_of_title"), "key", edges).drop("key")
    )
    clusters = with_component.groupBy("component").agg(
        F.min("member_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.count_distinct("doi").alias("cluster_dois"),
    )
    return skew_join(with_component.drop("doi"), clusters, ["component"]).drop(
        "component"
    )


def cluster_journals(*works: DataFrame) -> DataFrame:
    """Assign each ISSN to a journal: a connected component of ISSNs that co-occur on works.

    Works are first counted per distinct ISSN list, and each list links its ISSNs to its minimum.
    """
    work_issns = union_all(df.select(clean_issns().alias("issns")) for df in works)
    list_counts = work_issns.groupBy("issns").count()
    exploded = checkpointed(
        list_counts.select(
            F.array_min("issns").alias("least"),
            "count",
            F.explode("issns").alias("issn"),
        )
    )
    count_on_min_issn = F.when(F.col("issn") == F.col("least"), F.col("count"))
    vertices = exploded.groupBy("issn").agg(F.sum(count_on_min_issn).alias("works"))
    edges = exploded.select("issn", "least").toDF("source", "target")
    with_component = checkpointed(add_component_id(vertices, "issn", edges))
    journals = with_component.groupBy("component").agg(
        F.min("issn").alias("journal_id"),
        F.count("*").alias("journal_issns"),
        F.sum("works").alias("journal_works"),
    )
    return skew_join(with_component.drop("works"), journals, ["component"]).drop(
        "component"
    )


def clean_issns() -> Column:
    """Return a work's distinct ISSNs, trimmed and upper-cased."""
    return clean_distinct(
        F.transform("source_issns", lambda issn: F.upper(F.trim(issn)))
    )


def _build_cluster_members(feed: Feed, works: DataFrame, doi_col: str) -> DataFrame:
    return works.select(
        F.concat(F.lit(f"{feed.name}:"), F.col(feed.key_name).cast("string")).alias(
            "member_id"
        ),
        F.concat(F.lit("doi:"), F.lower(doi_col)).alias("doi"),
        F.concat(F.lit("title:"), distinctive(F.col("normalized_title"))).alias(
            "title"
        ),
    )
