"""The parent-child hierarchy of organisations. Multiple parents and cycles are allowed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.arrays import flat_map
from recordflow.operators.graphs import compute_transitive_closure
from recordflow.operators.joins import skew_join
from recordflow.plans.organisations.register import organisations
from recordflow.plans.works import REGISTRY


def build_parent_edges(snapshot: DataFrame) -> DataFrame:
    """Return child-to-parent edges between known organisations, declared by either side."""
    relationships = snapshot.select(
        F.col("id").alias("declarer"), F.inline("relationships")
    )
    relationships = relationships.filter(F.col("type").isin("parent", "child"))
    valid_relationships = skew_join(
        relationships, snapshot.select("id").distinct(), ["id"], "left_semi"
    )
    is_parent = F.col("type") == "parent"
    return valid_relationships.select(
        F.when(is_parent, F.col("declarer")).otherwise(F.col("id")).alias("source"),
        F.when(is_parent, F.col("id")).otherwise(F.col("declarer")).alias("target"),
    )


def ancestors(snapshot: DataFrame) -> DataFrame:
    """Return every ancestor of each organisation, with its minimum `depth` and `is_root` flag."""
    paths = compute_transitive_closure(build_parent_edges(snapshot))
    non_roots = paths.select(
        F.col("source").alias("target"), F.lit(False).alias("is_root")
    )
    return skew_join(paths, non_roots.distinct(), ["target"], "left").select(
        F.col("source").alias("organisation_id"),
        F.col("target").alias("ancestor_id"),
        F.col("steps").alias("depth"),
        F.coalesce("is_root", F.lit(True)).alias("is_root"),
    )


def extract_asserted_organisations(registry_records: DataFrame) -> DataFrame:
    """Return one row per `work` and organisation `id` that its publisher asserted for an author."""
    affiliations = flat_map("author", lambda author: author["affiliation"])
    asserted_ids = F.array_distinct(
        flat_map(affiliations, lambda affiliation: affiliation["id"]["id"])
    )
    return REGISTRY.latest_records(registry_records).select(
        F.lower("doi").alias("work"), F.explode(asserted_ids).alias("id")
    )


def roll_up_work_counts(snapshot: DataFrame, registry_records: DataFrame) -> DataFrame:
    """Count each organisation's distinct works, both on its own and including its descendants."""
    nodes = organisations(snapshot).select(F.col("id").alias("organisation_id"), "name")
    self_edges = nodes.select(
        F.col("organisation_id").alias("source"), "organisation_id"
    )
    closure = self_edges.union(
        compute_transitive_closure(build_parent_edges(snapshot)).select(
            "source", "target"
        )
    )

    works = extract_asserted_organisations(registry_records).withColumnRenamed(
        "id", "source"
    )
    counts = (
        skew_join(works, closure, ["source"])
        .groupBy("organisation_id", "work")
        .agg(F.max(F.col("source") == F.col("organisation_id")).alias("is_own"))
        .groupBy("organisation_id")
        .agg(F.count_if("is_own").alias("own_works"), F.count("*").alias("total_works"))
    )
    return nodes.join(counts, "organisation_id", "left").fillna(0)
