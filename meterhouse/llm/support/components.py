"""Connected components by hooking and pointer jumping (based on Liu and Tarjan, SOSA 2019).

Most edges between duplicates already point to the smallest node in their cluster. Such star graphs
converge in one iteration regardless of size, and each iteration halves the length of a long chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.support.steps import Materializer, broadcast_if_small


def find_connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Given edges ``(a, b)``, map each non-root ``node`` to the ``smallest`` node in its component."""
    while True:
        oriented_edges = edges.filter("a != b").selectExpr(
            "greatest(a, b) AS a", "least(a, b) AS b"
        )
        edges = materialize(oriented_edges.distinct())
        parents = broadcast_if_small(materialize(edges.groupBy("a").agg(F.min("b"))))
        with_a_parent = edges.join(parents.toDF("a", "of_a"), "a")
        with_parents = with_a_parent.join(parents.toDF("b", "of_b"), "b", "left")
        if with_parents.filter("b != of_a OR of_b IS NOT NULL").isEmpty():
            return edges.toDF("node", "smallest")
        # Redirect parent edges to the grandparent, and all other edges to their endpoints' parents.
        edges = with_parents.selectExpr(
            "if(b = of_a, a, of_a) AS a", "coalesce(of_b, b) AS b"
        )
