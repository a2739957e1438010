"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with its ``component``, ignoring self-loops.

    Each iteration maps every node to a representative: the lowest-hashing of itself and its neighbours, using a
    new seed. That removes at least a quarter of the nodes on average, so even a long chain needs only a
    logarithmic number of iterations, each on a smaller graph. The label is an arbitrary node of the component.
    """
    symmetric_edges = edges.filter("a != b").selectExpr(
        "stack(2, a, b, b, a) AS (a, b)"
    )
    graph = materialize(symmetric_edges.distinct())
    mappings = []
    while not graph.isEmpty():
        min_rank = F.least(
            _hash_rank("a", len(mappings)), _hash_rank("b", len(mappings))
        )
        mapping_df = (
            graph.groupBy("a").agg(F.min(min_rank)["node"]).toDF("node", "name")
        )
        mappings.append(mapping_df)
        relabelled_edges = graph.join(mapping_df.toDF("a", "new_a"), "a").join(
            mapping_df.toDF("b", "new_b"), "b"
        )
        graph = materialize(
            relabelled_edges.filter("new_a != new_b")
            .selectExpr("new_a AS a", "new_b AS b")
            .distinct()
        )

    # Compose the mappings in reverse to avoid skew: a large component is never a single join key.
    labels_df = graph.toDF("node", "component")
    for mapping_df in reversed(mappings):
        joined_df = mapping_df.join(labels_df.toDF("name", "component"), "name", "left")
        labels_df = joined_df.select(
            "node", F.coalesce("component", "name").alias("component")
        )
    return labels_df


def _hash_rank(node_col: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(seed), node_col).alias("rank"), F.col(node_col).alias("node")
    )
