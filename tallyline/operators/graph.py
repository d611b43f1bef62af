"""Iterative graph algorithms on edge DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyline.operators.skew import HotKeys
from tallyline.sources.scratch import cached, materialize, materialize_with_metric

_STEPS_PER_HASH = 3


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with ``source``, ``target`` and ``weight``.

    The edges are partitioned once and cached; each iteration shuffles and materializes only the scores.
    The edges of high-degree nodes are salted across several tasks.
    """
    node_count = max(nodes.count(), 1)

    def compute_scores(contribs: DataFrame, total_contrib: float | None) -> DataFrame:
        # Scores sum to 1, so any mass not propagated along an edge is distributed evenly over all nodes.
        base_score = (1 - (total_contrib or 0.0)) / node_count
        return contribs.select("source", (col("received") + base_score).alias("score"))

    edges = materialize(edges)
    hot_keys = HotKeys(edges, "source")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    damped_weight = col("weight") / col("total") * damping
    transitions = hot_keys.join(edges, out_weights).select(
        "source", "target", damped_weight.alias("share")
    )
    # Zero-weight self-loops retain nodes that have no incoming edges.
    transitions = transitions.union(nodes.select("node", "node", lit(0.0)))

    contribs, total_contrib = (
        nodes.select(col("node").alias("source"), lit(0.0).alias("received")),
        0.0,
    )
    with cached(
        hot_keys.spread(transitions)
        .repartition(*hot_keys.join_columns)
        .sortWithinPartitions("target")
    ) as graph:
        for _ in range(iterations):
            scores = hot_keys.replicate(compute_scores(contribs, total_contrib)).hint(
                "shuffle_hash"
            )
            by_target = graph.join(scores, hot_keys.join_columns).groupBy(
                col("target").alias("source")
            )
            sums = by_target.agg(F.sum(col("score") * col("share")).alias("received"))
            contribs, total_contrib = materialize_with_metric(sums, F.sum("received"))
    return compute_scores(contribs, total_contrib).withColumnRenamed("source", "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and an opaque ``component`` id for each endpoint of the undirected bigint edges ``a``, ``b``.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). In each step, every node
    merges into the member of its neighbourhood with the smallest hash. The graph shrinks by a constant
    fraction, so even a long path needs only a logarithmic number of steps, and no step collects the members
    of a large component. ``xxhash64`` is a bijection on a single bigint, so the hash can serve as the merged
    node's label without collisions. Labels are rehashed only every few steps: in between, a node that has
    absorbed many others keeps its low label, so all its neighbours merge into it at once. The edges of
    such high-degree nodes are salted across several tasks.
    """
    both_directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    graph, edge_count = materialize_with_metric(
        edges.select(inline(both_directions)), count("*")
    )
    steps = []
    while edge_count or not steps:
        label_fn = col if len(steps) % _STEPS_PER_HASH else xxhash64
        min_label = least(label_fn("a"), F.min(label_fn("b")))
        labels = materialize(graph.groupBy("a").agg(min_label).toDF("node", "into"))
        steps.append((labels, edge_count))
        # Edges are stored in both directions, so reversing them lets both endpoint joins use the same hot keys.
        hot_keys = HotKeys(graph, "a", at_most=edge_count)
        transposed = (
            hot_keys.join(graph, labels.toDF("a", "new_b"))
            .select("b", "a", "new_b")
            .toDF("a", "b", "new_b")
        )
        relabelled = hot_keys.join(transposed, labels.toDF("a", "new_a"))
        contracted = relabelled.filter(col("new_a") != col("new_b")).select(
            "new_a", "new_b"
        )
        graph, edge_count = materialize_with_metric(
            contracted.toDF("a", "b").distinct(), count("*")
        )
    return _resolve_merged_nodes(steps)


def _resolve_merged_nodes(steps: list[tuple[DataFrame, int]]) -> DataFrame:
    """Resolve each node to its final representative, given each step's label mapping and edge count."""
    components = None
    for depth, (labels, edge_count) in reversed(list(enumerate(steps))):
        component = struct(lit(depth).alias("depth"), "into")
        if components is not None:
            labels = HotKeys(labels, "into", at_most=edge_count).join(
                labels, components.toDF("into", "later"), "left"
            )
            component = coalesce("later", component)
        components = labels.select("node", component.alias("component"))
    return components
