"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from meterhouse.folders import checkpoint_to_storage


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the edges ``a``, ``b``, ignoring self-loops.

    Each iteration contracts every node into the lowest-hash member of its neighbourhood. This is
    expected to remove at least a quarter of the nodes for any topology, so even a long chain takes
    a logarithmic number of iterations. Each iteration is checkpointed to shared storage.
    """
    edges_df = checkpoint_to_storage(_normalize_edges(edges_df))
    contractions: list[DataFrame] = []
    while not edges_df.isEmpty():
        neighbours_df = edges_df.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        representative = expr(
            f"min(struct(xxhash64(other, {len(contractions)}), other)).other AS component"
        )
        mapping_df = checkpoint_to_storage(
            neighbours_df.groupBy("node").agg(representative)
        )
        contractions.append(mapping_df)
        edges_df = checkpoint_to_storage(
            _normalize_edges(
                relabel(relabel(edges_df, "a", mapping_df), "b", mapping_df)
            )
        )

    labels_df = (
        contractions.pop() if contractions else edges_df.toDF("node", "component")
    )
    for mapping_df in reversed(contractions):
        labels_df = relabel(mapping_df, "component", labels_df)
    return labels_df


def relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels; nodes without a label are unchanged."""
    joined_df = df.join(labels_df.toDF(column, "new_label"), column, "left")
    return joined_df.withColumn(column, coalesce("new_label", column)).select(
        *df.columns
    )


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
