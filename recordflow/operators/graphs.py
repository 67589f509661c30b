"""Graph algorithms on edge DataFrames with `source` and `target` columns.

Every iteration is checkpointed to shared storage, so losing an executor costs at most the current
iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.joins import skew_join
from recordflow.operators.unions import union_with_label
from recordflow.scratch import (
    checkpointed,
    create_session_dir,
    temporary_folder,
    materialize_to_parquet,
)

TARGETS_PER_SHARD = 10_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another node with its `component`'s representative.

    Uses iterative graph contraction: every node merges into the highest-degree node among itself
    and its neighbours, with ties broken by a new hash in each iteration (based on Bögeholz, Brand
    and Todor, "In-database connected component analysis", 2020). A hub absorbs its neighbours in
    one iteration, a chain shrinks by a constant fraction per iteration, and fully contracted
    components drop out. A node's neighbours are never collected in a single task.
    """
    mappings = []
    with temporary_folder(edges.sparkSession, "components") as scratch_dir:
        for iteration in count():
            edges = materialize_to_parquet(_to_undirected_edges(edges), scratch_dir)
            if mappings and edges.isEmpty():
                break
            mappings.append(checkpointed(_select_representatives(edges, iteration)))
            for endpoint in ("source", "target"):
                representatives = mappings[-1].withColumnRenamed("node", endpoint)
                edges = skew_join(edges, representatives, [endpoint]).drop(endpoint)
                edges = edges.withColumnRenamed("component", endpoint)

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        labels = skew_join(mapping, final_labels, ["component"], "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def add_component_id(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the `component` of each row's node. A node without edges is its own component."""
    labels = connected_components(edges).withColumnRenamed("node", node_col)
    labelled_df = skew_join(df, labels, [node_col], "left")
    return labelled_df.withColumn("component", F.coalesce("component", node_col))


def compute_transitive_closure(edges: DataFrame) -> DataFrame:
    """Pair each `source` with every other reachable `target` and the shortest distance in `steps`.

    The maximum path length doubles in each iteration: any shortest path longer than the current
    maximum starts with a shortest path of exactly that length.
    """
    scratch_dir = create_session_dir(edges.sparkSession, "paths")
    not_self_loop = F.col("source") != F.col("target")
    direct_edges = edges.select("source", "target").filter(not_self_loop).distinct()
    paths = materialize_to_parquet(
        direct_edges.withColumn("steps", F.lit(1)), scratch_dir
    )
    max_steps = 1
    while not (frontier := paths.filter(F.col("steps") == max_steps)).isEmpty():
        prefixes = frontier.select("source", F.col("target").alias("via"))
        joined_df = skew_join(
            prefixes, paths.withColumnRenamed("source", "via"), ["via"]
        )
        extended_paths = joined_df.filter(not_self_loop).select(
            "source", "target", F.col("steps") + max_steps
        )
        pairs = paths.union(extended_paths).groupBy("source", "target")
        paths = materialize_to_parquet(
            pairs.agg(F.min("steps").alias("steps")), scratch_dir
        )
        max_steps = 2 * max_steps
    return paths


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each `node`'s PageRank `score` after a fixed number of iterations.

    Nodes and edges must be distinct. Each iteration gives all nodes the same base score, from
    teleportation and dangling nodes, and propagates existing scores one step along the edges. The
    final score is therefore a sum over iterations: the base score times the flow that reaches the
    node when one unit starts at every node and propagates for the remaining steps. Only this unit
    flow is iterated. It needs no global aggregation between steps, and quickly becomes sparse in a
    graph with few cycles.
    """
    edges = checkpointed(edges)
    out_degrees = edges.groupBy(F.col("source").alias("node")).agg(
        F.count("*").alias("degree")
    )
    num_shards = F.ceil(F.coalesce("degree", F.lit(0)) / TARGETS_PER_SHARD).cast("int")
    indexed_nodes = nodes.join(out_degrees, "node", "left").withColumn(
        "id", F.monotonically_increasing_id()
    )
    indexed_nodes = materialize_to_parquet(
        indexed_nodes.withColumn("shards", num_shards)
    )

    with temporary_folder(edges.sparkSession, "rank") as scratch_dir:
        adjacency = materialize_to_parquet(
            _build_adjacency_lists(edges, indexed_nodes, damping), scratch_dir
        )
        adjacency = (
            adjacency.repartition("id", "shard")
            .sortWithinPartitions("id", "shard")
            .persist()
        )
        try:
            flows = _propagate_unit_flows(adjacency, iterations)
        finally:
            adjacency.unpersist()

    initial_flow = indexed_nodes.select("id", F.lit(1.0).alias("flow"))
    all_flows = union_with_label(dict(enumerate([initial_flow, *flows])), "steps")
    flow_totals = dict(
        all_flows.groupBy("steps").agg(F.sum("flow")).take(iterations + 1)
    )
    base_score = F.lit(_compute_base_scores(flow_totals, iterations))[F.col("steps")]
    score = F.sum(F.col("flow") * base_score).alias("score")
    return indexed_nodes.join(all_flows.groupBy("id").agg(score), "id").select(
        "node", "score"
    )


def _build_adjacency_lists(
    edges: DataFrame, indexed_nodes: DataFrame, damping: float
) -> DataFrame:
    """Build each node's list of target IDs, split into shards of bounded size."""
    targets = indexed_nodes.select(
        F.col("node").alias("target"), F.struct("id", "shards").alias("to")
    )
    sources = indexed_nodes.withColumnRenamed("node", "source")
    return (
        skew_join(skew_join(edges, targets, ["target"]), sources, ["source"])
        .groupBy("id", F.pmod(F.xxhash64("to.id"), "shards").cast("int").alias("shard"))
        .agg(
            (damping / F.max("degree")).alias("weight"),
            F.collect_list("to").alias("targets"),
        )
    )


def _propagate_unit_flows(adjacency: DataFrame, num_steps: int) -> list[DataFrame]:
    """Return each node's inflow after 1, 2, ... steps, without shuffling the adjacency lists."""
    outflow_cols = [
        F.inline("targets"),
        (F.col("flow") * F.col("weight")).alias("flow"),
    ]
    flow_per_shard = F.posexplode(F.array_repeat("flow", "shards")).alias(
        "shard", "flow"
    )
    flows = []
    senders = adjacency.withColumn("flow", F.lit(1.0))
    for _ in range(num_steps):
        inflows = senders.select(outflow_cols).groupBy("id", "shards")
        flows.append(checkpointed(inflows.agg(F.sum("flow").alias("flow"))))
        senders = adjacency.hint("merge").join(
            flows[-1].select("id", flow_per_shard), ["id", "shard"]
        )
    return flows


def _compute_base_scores(flow_totals: dict[int, float], iterations: int) -> list[float]:
    """Derive the base scores 0, 1, ... iterations before the end from each step's total flow.

    Scores always sum to 1, so each base score is an equal share of what remains after subtracting
    the mass still propagating from earlier iterations.
    """
    base_scores: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            score * flow_totals.get(step, 0.0)
            for step, score in enumerate(base_scores, start=1)
        )
        base_scores.insert(0, (1 - propagated_mass) / flow_totals.get(0, 1.0))
    return base_scores


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("source") != F.col("target"))
    endpoints = F.least("source", "target"), F.greatest("source", "target")
    return non_loop_edges.select(*endpoints).toDF("source", "target").distinct()


def _select_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    symmetric_edges = edges.union(edges.select("target", "source")).toDF(
        "node", "neighbour"
    )
    degrees = symmetric_edges.groupBy("neighbour").agg(F.count("*").alias("degree"))
    self_loops = degrees.withColumn("node", F.col("neighbour"))
    candidates = skew_join(symmetric_edges, degrees, ["neighbour"]).unionByName(
        self_loops
    )
    priority = F.struct(
        "degree", F.xxhash64("neighbour", F.lit(iteration)), "neighbour"
    )
    return candidates.groupBy("node").agg(
        F.max(priority)["neighbour"].alias("component")
    )
