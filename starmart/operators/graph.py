"""Graph algorithms as joins and aggregations. No task collects all edges of a high-degree node."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from starmart.operators.joins import lookup
from starmart.scratch import stage, stage_and_count

# Iterations between score checkpoints. Limits plan size and recomputation after executor loss.
_CHECKPOINT_INTERVAL = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of undirected edges (`a`, `b`) to its component's representative, `leader`.

    Each iteration contracts every node into its lowest-hash neighbour, using a new hash seed. The
    graph is expected to shrink by a constant factor per iteration regardless of its shape, so even
    a chain takes O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020).
    """
    edges, edge_count = stage_and_count(edges)
    contractions = []
    while edge_count or not contractions:
        contractions.append(
            stage(_find_min_hash_neighbours(edges, seed=len(contractions)))
        )
        edges, edge_count = stage_and_count(_merge_nodes(edges, contractions[-1]))

    leaders = contractions.pop()
    while contractions:
        leaders = _relabel_nodes(contractions.pop(), "leader", leaders)
    return leaders


def group_by_shared_keys(
    df: DataFrame, member_column: str, keys: Sequence[str]
) -> DataFrame:
    """Group members that are directly or transitively connected by shared keys.

    Returns each member connected to at least one other, with its group's lowest member as
    `group_id`, and the `group_size`. Members that share a key are linked to one anchor member
    rather than pairwise.
    """
    anchors = (
        df.groupBy(*keys)
        .agg(F.min(member_column).alias("a"), F.max(member_column).alias("_last"))
        .where("a < _last")
    )
    edges = lookup(df, anchors, keys, how="inner").select(
        "a", col(member_column).alias("b")
    )
    components = stage(connected_components(edges.where("a != b")))
    groups = components.groupBy("leader").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return lookup(components, groups, ["leader"]).select(
        col("node").alias(member_column), "group_id", "group_size"
    )


def personalized_pagerank(
    edges: DataFrame, num_iterations: int, restart_prob: float
) -> DataFrame:
    """Run personalized PageRank on distinct bipartite edges (`source`, `target`, `base`).

    Each source starts with its `base` score. In each iteration, sources distribute their scores
    evenly to their targets, and targets distribute theirs back. A source's new score weights its
    base by `restart_prob` and the received score by the remainder. Returns each `target` with its
    `degree` and final `score`.
    """
    edges = stage(edges)
    sources = edges.groupBy("source").agg((F.max("base") / count("*")).alias("share"))
    targets = _propagate_to_targets(edges, sources)
    for iteration in range(1, num_iterations):
        target_contribs = targets.selectExpr("target", "score / degree AS share")
        if iteration % _CHECKPOINT_INTERVAL == 0:
            target_contribs = stage(target_contribs)
        score = restart_prob * F.max("base") + (1 - restart_prob) * F.sum("share")
        edge_contribs = lookup(edges, target_contribs, ["target"], how="inner")
        sources = edge_contribs.groupBy("source").agg(
            (score / count("*")).alias("share")
        )
        targets = _propagate_to_targets(edges, sources)
    return targets


def _propagate_to_targets(edges: DataFrame, sources: DataFrame) -> DataFrame:
    edge_contribs = lookup(edges, sources, ["source"], how="inner")
    return edge_contribs.groupBy("target").agg(
        count("*").alias("degree"), F.sum("share").alias("score")
    )


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str):
        return xxhash64(lit(seed), column)

    min_hash_node = when(hash_node("a") <= hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", hash_node("offer")).alias("leader")
    )


def _merge_nodes(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    relabeled = _relabel_nodes(_relabel_nodes(edges, "a", leaders), "b", leaders)
    return (
        relabeled.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    joined_df = lookup(df, leaders.toDF("_node", "_leader"), {column: "_node"})
    return joined_df.withColumn(column, coalesce("_leader", column)).drop("_leader")
