"""Graph algorithms built on joins and aggregations, without collecting adjacency lists."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup, lookup_materialized
from tillbook.workspace import checkpoint, get_target_parallelism

STEPS_PER_CHECKPOINT = 6
LINKS_PER_LANE = 100_000
EDGES_PER_TASK = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in (`node_a`, `node_b`) with its smallest reachable node as `component`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so that even long chains converge in a few iterations.
    """
    oriented = edges.selectExpr(
        "greatest(node_a, node_b) AS high", "least(node_a, node_b) AS low"
    )
    current_edges = checkpoint(oriented.filter("high > low").distinct())
    while not _is_star_forest(current_edges):
        current_edges = checkpoint(_small_star(checkpoint(_large_star(current_edges))))
    return current_edges.selectExpr(
        "stack(2, high, low, low, low) AS (node, component)"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, links_down)"
    )
    is_invalid = F.bool_or("links_down") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_invalid.alias("offending"))
        .filter("offending")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = lookup(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = lookup(edges, min_neighbours, ["high"])
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from (`source`, `target`, `weight`) edges.

    Dangling nodes (no outgoing edges) distribute their score over all nodes. Scores sum to 1, and
    iteration stops when the L1 norm of their change falls below `tolerance`.

    Edges are partitioned once and cached, so each iteration shuffles only scores. Edges from
    high-degree nodes are salted, and the node's score is replicated to each salt bucket (`lane`).
    """
    transitions = checkpoint(_build_transitions(nodes, edges))
    edge_count, node_count, dangling_count, max_salt_buckets = transitions.selectExpr(
        "count(*)", "count(lanes)", "count_if(dead_end)", "max(lanes)"
    ).first()
    scores = transitions.filter("lanes IS NOT NULL").select(
        "node", "lanes", F.lit(1 / max(node_count, 1)).alias("score")
    )
    if not node_count:
        return scores.drop("lanes")

    # Without salting, each iteration's output is already partitioned by the next join key.
    keys = ["node", "lane"] if max_salt_buckets > 1 else ["node"]
    num_partitions = max(
        get_target_parallelism(nodes.sparkSession), edge_count // EDGES_PER_TASK
    )
    partitioned = transitions.repartition(num_partitions, *keys).persist()
    try:
        # Spark uses a cache's partitioning only after the cache is materialized.
        partitioned.count()
        dangling_share = dangling_count / node_count
        # The error shrinks by at least the damping factor per iteration, which bounds the loop.
        for _ in range(
            2 * math.ceil(math.log(tolerance, damping) / STEPS_PER_CHECKPOINT)
        ):
            # The teleport term only scales the solution, so it can be fixed between normalizations.
            teleport_score = (1 - damping + damping * dangling_share) / node_count
            for _ in range(STEPS_PER_CHECKPOINT):
                contribs = partitioned.join(
                    _salt_scores(scores, num_partitions, keys), keys
                )
                scores = _aggregate_contributions(contribs, damping, teleport_score)
            raw_scores = checkpoint(scores)
            total_mass, dangling_mass, l1_delta = raw_scores.selectExpr(
                "sum(score)",
                "sum(if(dead_end, score, 0))",
                "sum(abs(score - previous))",
            ).first()
            scores = raw_scores.withColumn("score", F.col("score") / total_mass)
            dangling_share = dangling_mass / total_mass
            if l1_delta < tolerance:
                break
    finally:
        partitioned.unpersist()
    return scores.select("node", "score")


def _build_transitions(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each edge's `node`, salt (`lane`), `target` and transition probability (`share`).

    Every node gets a zero-weight self-loop so it is scored even without incoming edges. Only that
    row carries the node's salt bucket count (`lanes`) and dangling-node flag (`dead_end`).
    """
    buckets = F.ceil(F.count("*") / LINKS_PER_LANE).alias("lanes")
    outgoing = checkpoint(
        edges.groupBy("source").agg(F.sum("weight").alias("out_weight"), buckets)
    )
    transitions = lookup_materialized(edges, outgoing, ["source"]).selectExpr(
        "source AS node",
        "pmod(xxhash64(target), lanes) AS lane",
        "target",
        "weight / out_weight AS share",
    )
    self_loops = (
        nodes.toDF("source")
        .join(outgoing, "source", "left")
        .selectExpr(
            "source AS node",
            "0L AS lane",
            "source AS target",
            "0D AS share",
            "nvl(lanes, 1) AS lanes",
            "out_weight IS NULL AS dead_end",
        )
    )
    return self_loops.unionByName(transitions, allowMissingColumns=True)


def _salt_scores(scores: DataFrame, num_partitions: int, keys: list[str]) -> DataFrame:
    """Replicate scores across salt buckets and co-partition them with the edges.

    No partition has more scores than edges, which bounds the build side of the hash join.
    """
    salted = scores.selectExpr(
        "node", "score", "explode(sequence(0, lanes - 1)) AS lane"
    )
    return (
        salted.select(*keys, "score")
        .repartition(num_partitions, *keys)
        .hint("shuffle_hash")
    )


def _aggregate_contributions(
    df: DataFrame, damping: float, teleport_score: float
) -> DataFrame:
    return df.groupBy(F.col("target").alias("node")).agg(
        F.expr(f"{teleport_score!r}D + {damping!r}D * sum(score * share) AS score"),
        F.expr("max(if(node = target, score, 0)) AS previous"),
        F.expr("max(lanes) AS lanes"),
        F.expr("bool_or(dead_end) AS dead_end"),
    )
