"""PageRank and shortest paths over edges with a ``source``, a ``target`` and a ``weight``.

Both iteratively join with the edges and aggregate, checkpointing each round to shared storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from meterhouse.folders import checkpoint_to_storage
from meterhouse.operators.sizes import broadcast_if_small

STEPS_PER_ROUND = 8
# A path's rank packs its cost, hop count and an is-new flag into one integer, in that sort order.
LEG_UNIT, COST_UNIT = 2, 1 << 21


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score``, a random walk's stationary probability.

    With probability ``damping`` the walk follows an edge, chosen by weight. Otherwise, and
    always from a dangling node, it teleports to a random node. Rounds of several steps are
    repeated until the L1 change in scores over a round is at most ``tolerance``.
    """
    transitions = checkpoint_to_storage(
        _transition_probabilities(nodes.toDF("node"), edges, damping)
    )
    scores = transitions.filter("source IS NULL").selectExpr(
        "target AS node", "chance AS score"
    )
    total_delta = float("inf")
    while total_delta > tolerance:
        prev_scores = scores
        for _ in range(STEPS_PER_ROUND):
            joined = scores.join(
                broadcast_if_small(transitions), expr("node <=> source")
            )
            by_target = joined.groupBy(expr("target AS node"))
            scores = by_target.agg(expr("sum(score * chance) AS score"))
        scores = checkpoint_to_storage(scores)
        deltas = (
            scores.union(prev_scores.selectExpr("node", "-score"))
            .groupBy("node")
            .sum("score")
        )
        (total_delta,) = deltas.select(F.sum(F.abs(deltas[1]))).first()

    node_scores = scores.filter("node IS NOT NULL")
    (total,) = node_scores.selectExpr("sum(score)").first()
    return node_scores.withColumn("score", col("score") / total)


def _transition_probabilities(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return the random walk's transitions, with their probabilities in ``chance``.

    Teleports are routed through a virtual null node. This preserves the relative scores of the
    real nodes and avoids a global sum at each step.
    """
    out_weights = edges.groupBy("source").agg(expr("sum(weight) AS total"))
    edge_transitions = edges.join(out_weights, "source").selectExpr(
        "source", "target", f"{damping}D * weight / total AS chance"
    )
    to_virtual = nodes.join(out_weights, expr("node = source"), "left").selectExpr(
        "node", "NULL", f"nvl2(total, 1 - {damping}D, 1D)"
    )
    from_virtual = nodes.selectExpr(
        "NULL", "node", f"{damping}D / {max(nodes.count(), 1)}"
    )
    self_loop = nodes.sparkSession.range(1).selectExpr(
        "NULL", "NULL", f"1 - {damping}D"
    )
    return edge_transitions.union(to_virtual).union(from_virtual).union(self_loop)


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``source``, ``target``, ``cost`` and ``legs`` for all connected pairs of nodes.

    Weights must be positive integers. ``cost`` is the minimum total weight of a path between
    two distinct nodes, and ``legs`` the minimum hop count among paths of that cost. Each round
    extends the paths improved in the previous round by one edge, until none improves.
    """
    length_sql = f"bigint(weight) * {COST_UNIT} + {LEG_UNIT}"
    next_hops = checkpoint_to_storage(
        edges.filter("source != target").selectExpr(
            "source AS target", "target AS next_stop", f"{length_sql} AS length"
        )
    )
    paths = next_hops.selectExpr(
        "target AS source", "next_stop AS target", "length + 1 AS rank"
    )
    while not (frontier := paths.filter("rank % 2 = 1")).isEmpty():
        extended = (
            frontier.repartition("source")
            .join(broadcast_if_small(next_hops), "target")
            .filter("source != next_stop")
            .selectExpr("source", "next_stop", "rank + length")
        )
        candidates = paths.withColumn("rank", expr("rank - rank % 2")).union(extended)
        paths = checkpoint_to_storage(
            candidates.groupBy("source", "target").agg(expr("min(rank) AS rank"))
        )
    legs_sql = f"int(rank % {COST_UNIT} DIV {LEG_UNIT}) AS legs"
    return paths.selectExpr(
        "source", "target", f"rank DIV {COST_UNIT} AS cost", legs_sql
    )
