"""Louvain community detection on a weighted graph (Blondel et al., J. Stat. Mech. 2008).

Each iteration finds every node's best move by joining with the edges, then moves a fraction of
the nodes at once. Concurrent moves can conflict, so an iteration is accepted only if modularity
increases, and is otherwise retried with a smaller fraction. The best move is always included, so
the search converges, and only at a local optimum. Communities are merged by running the same
search on a coarsened graph with one node per community.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from meterhouse.folders import checkpoint_to_storage
from meterhouse.operators.components import relabel
from meterhouse.operators.sizes import broadcast_if_small

MIN_GAIN = 1e-10


class _CommunityAssignment(NamedTuple):
    """Each ``node`` with its ``strength``, ``community``, ``best`` move and modularity ``gain``."""

    nodes: DataFrame
    modularity: float
    best_gain: float
    best_mover: int


def find_communities(
    edges_df: DataFrame, seed_df: DataFrame, min_gain: float = MIN_GAIN
) -> DataFrame:
    """Return ``node``, ``strength``, ``community`` and ``modularity`` for each node with an edge.

    Edges are undirected. No single node move or merge of two communities would raise modularity
    by more than ``min_gain``. The second column of ``seed_df`` assigns each node a baseline group,
    and the result's modularity is at least as high. A community's id is its smallest node.
    """
    both_directions = "stack(2, source, target, target, source) AS (source, target)"
    links_df = _sum_edge_weights(
        edges_df.filter("source != target").selectExpr(both_directions, "weight")
    )
    (total_weight,) = links_df.selectExpr("double(sum(weight))").first()
    search = _CommunitySearch(links_df, total_weight or 1.0, min_gain)
    assignment = search.improve(search.apart())

    seeded_df = assignment.nodes["node", "strength"].join(
        seed_df.toDF("node", "guess"), "node", "left"
    )
    baseline = search.weigh(seeded_df.withColumn("community", xxhash64("guess")))
    if baseline.modularity > assignment.modularity:
        assignment = search.improve(baseline)

    labels_df = assignment.nodes.groupBy("community").agg(expr("min(node) AS name"))
    labeled_df = relabel(
        assignment.nodes["node", "strength", "community"], "community", labels_df
    )
    return labeled_df.withColumn("modularity", lit(assignment.modularity))


class _CommunitySearch(NamedTuple):
    """Modularity search given symmetric ``links``, their ``total`` weight and a gain threshold."""

    links: DataFrame
    total: float
    min_gain: float

    def apart(self) -> _CommunityAssignment:
        """Assign each node to a singleton community."""
        nodes_df = self.links.groupBy(expr("source AS node")).agg(
            expr("sum(weight) AS strength")
        )
        return self.weigh(nodes_df.withColumn("community", col("node")))

    def improve(self, assignment: _CommunityAssignment) -> _CommunityAssignment:
        """Move nodes and merge communities until neither increases modularity."""
        while True:
            assignment = self.move_nodes(assignment)
            labels_df = assignment.nodes["node", "community"]
            coarse_links_df = _sum_edge_weights(
                relabel(relabel(self.links, "source", labels_df), "target", labels_df)
            )
            coarse_search = self._replace(links=coarse_links_df)
            if (singletons := coarse_search.apart()).best_gain <= self.min_gain:
                return assignment
            merged_df = coarse_search.move_nodes(singletons).nodes["node", "community"]
            assignment = self.weigh(relabel(assignment.nodes, "community", merged_df))

    def move_nodes(self, assignment: _CommunityAssignment) -> _CommunityAssignment:
        """Move nodes to their highest-gain community until no gain exceeds ``min_gain``."""
        move_fraction = 0.5
        while assignment.best_gain > self.min_gain:
            random_value = pmod(
                xxhash64("node", lit(assignment.modularity)), 1 << 30
            ) / (1 << 30)
            is_sampled = (col("gain") > self.min_gain) & (random_value < move_fraction)
            should_move = is_sampled | (col("node") == assignment.best_mover)
            community = when(should_move, col("best")).otherwise(col("community"))
            candidate = self.weigh(assignment.nodes.withColumn("community", community))
            if candidate.modularity >= assignment.modularity + assignment.best_gain / 2:
                assignment = candidate
                move_fraction = min(1.5 * move_fraction, 1)
            else:
                move_fraction /= 2
        return assignment

    def weigh(self, nodes_df: DataFrame) -> _CommunityAssignment:
        """Compute the modularity of an assignment and each node's best move.

        A node's surplus in a community is its edge weight to the other members minus the weight
        expected under the null model. Its actual and expected self-loop weights move with it.
        """
        nodes_df = nodes_df["node", "strength", "community"]
        membership_df = broadcast_if_small(
            nodes_df.selectExpr("node AS target", "community AS option")
        )
        weights_df = (
            self.links.union(nodes_df.selectExpr("node", "node", "0"))
            .join(membership_df, "target")
            .groupBy(expr("source AS node"), "option")
            .agg(
                expr("sum(weight) weight"),
                expr("sum(if(source = target, weight, 0)) loop"),
            )
        )
        strengths_df = nodes_df.groupBy(expr("community AS option")).agg(
            expr("sum(strength) AS size")
        )
        expected_weight = (
            f"strength / {self.total}D * (size - if(option = community, strength, 0))"
        )
        moves_df = (
            weights_df.join(broadcast_if_small(strengths_df), "option")
            .join(broadcast_if_small(nodes_df), "node")
            .withColumn(
                "surplus", expr(f"(weight - loop - {expected_weight}) / {self.total}D")
            )
        )
        current_surplus = "sum(if(option = community, surplus, 0))"
        self_loop_term = f"sum(loop) / {self.total}D - pow(strength / {self.total}D, 2)"
        scored_df = checkpoint_to_storage(
            moves_df.groupBy("node", "strength", "community").agg(
                expr("max(struct(surplus, option)).option AS best"),
                expr(f"2 * (max(surplus) - {current_surplus}) AS gain"),
                expr(f"{current_surplus} + {self_loop_term} AS part"),
            )
        )
        modularity, best_move = scored_df.selectExpr(
            "sum(part)", "max(struct(gain, node))"
        ).first()
        return _CommunityAssignment(
            scored_df, round(modularity or 0.0, 13), *(best_move or (0.0, None))
        )


def _sum_edge_weights(edges_df: DataFrame) -> DataFrame:
    return checkpoint_to_storage(
        edges_df.groupBy("source", "target").agg(expr("sum(weight) AS weight"))
    )
