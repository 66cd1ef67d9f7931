"""Connected components of a graph with 64-bit node IDs, computed by iterative contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonnecast.operators.joins import salted_join
from tonnecast.session import materialize, materialize_narrow


def _distinct_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.distinct()


def _replace_with_roots(
    df: DataFrame, node_column: str, roots: DataFrame, salt_column: str
) -> DataFrame:
    """Replace each node in ``node_column`` with its root, leaving unmatched nodes unchanged."""
    lookup = roots.select(
        F.col("node").alias(node_column), F.col("root").alias("followed")
    )
    joined = salted_join(df, lookup, [node_column], salt_column, "left")
    return joined.withColumn(node_column, F.coalesce("followed", node_column)).drop(
        "followed"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` connected to another by an ``a``-``b`` edge to the ``root`` node of its component.

    Each iteration maps every node to the node with the smallest hash among itself and its neighbours,
    then rewrites the edges between those roots. Hashing shrinks even a long chain by a constant factor
    per iteration. Each iteration is materialized to shared storage, and joins are salted on hot keys.
    """
    iterations = []
    edges = materialize(_distinct_edges(edges))
    while n_edges := edges.count():
        min_hash_node = F.when(F.xxhash64("a") < F.xxhash64("b"), F.col("a")).otherwise(
            F.col("b")
        )
        candidate_roots = edges.select(
            min_hash_node.alias("root"), F.explode(F.array("a", "b")).alias("node")
        )
        min_hash_roots = candidate_roots.groupBy("node").agg(
            F.min_by("root", F.xxhash64("root")).alias("root")
        )
        roots = materialize_narrow(min_hash_roots, n_edges)
        partly_contracted = materialize_narrow(
            _replace_with_roots(edges, "a", roots, "b").distinct(), n_edges
        )
        edges = materialize_narrow(
            _distinct_edges(_replace_with_roots(partly_contracted, "b", roots, "a")),
            n_edges,
        )
        iterations.append((roots, n_edges))
    roots = iterations.pop()[0] if iterations else edges.toDF("node", "root")
    for previous_roots, n_edges in reversed(iterations):
        roots = materialize_narrow(
            _replace_with_roots(previous_roots, "root", roots, "node"), n_edges
        )
    return roots.select("node", "root")
