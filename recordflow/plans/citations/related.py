"""Related works, ranked by the overlap of their reference lists (bibliographic coupling).

Works are self-joined only on rare references, never on popular ones. Works that share only popular
references are compared as groups with identical sets of popular references, and only the first few
works of a group can appear in any work's top k. Both paths count every reference, so the result is
exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.operators.joins import skew_join
from recordflow.operators.ranking import best_per_key
from recordflow.scratch import create_session_dir, materialize_to_parquet

RELATED, LEAST_SHARED = 10, 2
# A reference cited by more works than this is considered popular.
POPULARITY_THRESHOLD = 200


def related_works(
    edges: DataFrame, top_k: int = RELATED, popular: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Return each citing work's `top_k` works by shared references; ties go to the lowest key."""
    scratch_dir = create_session_dir(edges.sparkSession, "related")
    edges = materialize_to_parquet(
        edges.select(F.col("citing_key").alias("work_key"), "cited_key"), scratch_dir
    )
    citation_counts = edges.groupBy("cited_key").count().filter("count > 1")
    edges_with_counts = materialize_to_parquet(
        skew_join(edges, citation_counts, ["cited_key"]), scratch_dir
    )
    popular_refs = edges_with_counts.filter(F.col("count") > popular).groupBy(
        "work_key"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "cited_key")))[
        "cited_key"
    ]
    popular_refs = materialize_to_parquet(
        popular_refs.agg(rarest_first.alias("popular")), scratch_dir
    )

    pairs = _pair_by_rare_references(
        edges_with_counts.filter(F.col("count") <= popular), popular_refs
    )
    pairs = pairs.unionByName(
        _pair_by_popular_references(popular_refs, top_k + 1)
    ).filter("work_key != related_key")
    scored = pairs.groupBy("work_key", "related_key").agg(
        F.max("shared").alias("shared_references")
    )
    rank_window = Window.partitionBy("work_key").orderBy(
        F.desc("shared_references"), "related_key"
    )
    rank = F.row_number().over(rank_window).alias("related_rank")
    ranked = scored.select("work_key", "related_key", rank, "shared_references")
    return ranked.filter(F.col("related_rank") <= top_k)


def _pair_by_rare_references(edges: DataFrame, popular_refs: DataFrame) -> DataFrame:
    """Return pairs of works that share a rare reference, with their total shared references."""
    related_edges = edges.select(F.col("work_key").alias("related_key"), "cited_key")
    pairs = edges.join(related_edges, "cited_key").filter("work_key < related_key")
    pairs = pairs.groupBy("work_key", "related_key").agg(F.count("*").alias("rare"))
    pairs = skew_join(pairs, popular_refs, ["work_key"], "left")
    pairs = skew_join(
        pairs, popular_refs.toDF("related_key", "theirs"), ["related_key"], "left"
    )
    shared_count = F.col("rare") + F.coalesce(
        F.array_size(F.array_intersect("popular", "theirs")), F.lit(0)
    )
    symmetric_pairs = F.array(
        *(
            F.struct(F.col(left).alias("work_key"), F.col(right).alias("related_key"))
            for left, right in (
                ("work_key", "related_key"),
                ("related_key", "work_key"),
            )
        )
    )
    return pairs.filter(shared_count >= LEAST_SHARED).select(
        F.inline(symmetric_pairs), shared_count.alias("shared")
    )


def _pair_by_popular_references(popular_refs: DataFrame, top_k: int) -> DataFrame:
    """Return each work's `top_k` works by number of shared popular references."""
    representatives = best_per_key(popular_refs, ["popular"], ["work_key"], top_k)
    groups = representatives.groupBy("popular").agg(
        F.collect_list("work_key").alias("firsts")
    )
    # Prefix filtering: if two groups share enough references, the rarest is in both prefixes.
    prefix = F.slice("popular", 1, F.array_size("popular") - LEAST_SHARED + 1)
    left = groups.withColumn("through", F.explode(prefix))
    right = left.withColumnRenamed("popular", "theirs")
    shared_refs = F.array_intersect("popular", "theirs")
    group_pairs = skew_join(left.drop("firsts"), right, ["through"])
    group_pairs = group_pairs.filter(
        (F.get(shared_refs, 0) == F.col("through"))
        & (F.array_size(shared_refs) >= LEAST_SHARED)
    )
    candidates = group_pairs.select(
        "popular",
        F.explode("firsts").alias("related_key"),
        F.array_size(shared_refs).alias("shared"),
    )
    top_candidates = best_per_key(
        candidates, ["popular"], [F.desc("shared"), "related_key"], top_k
    )
    return skew_join(popular_refs, top_candidates, ["popular"]).drop("popular")
