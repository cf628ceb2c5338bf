"""Connected components of a graph with integer node IDs."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by, xxhash64

from fraudlens.operators.skew import lookup_side
from fraudlens.workspace import checkpoint_and_measure

_EDGES_PER_TASK = 50_000


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to its connected component's root (``leader``).

    Roots have no row of their own. Each iteration contracts the graph: every node merges into the
    minimum-rank node among itself and its neighbours, and self-loops are dropped. Ranks are
    hashes, so even a long chain of consecutive IDs shrinks by a constant factor per iteration.
    The merge mappings are then composed in reverse, starting from the last and smallest.
    """
    iterations = []
    edges, edge_count = checkpoint_and_measure(edges.filter(col("a") != col("b")))
    while edge_count or not iterations:
        num_tasks = max(math.ceil(edge_count / _EDGES_PER_TASK), 1)
        adjacency = edges.selectExpr(
            "stack(2, a, b, b, a) AS (node, neighbour)"
        ).coalesce(num_tasks)
        candidates = adjacency.groupBy("node").agg(
            min_by("neighbour", rank("neighbour")).alias("leader")
        )
        merges = lookup_side(
            candidates.filter(rank("leader") < rank("node")).coalesce(num_tasks)
        )
        iterations.append((merges, num_tasks))
        edges, edge_count = checkpoint_and_measure(
            replace_with_roots(
                replace_with_roots(edges.coalesce(num_tasks), "a", merges), "b", merges
            )
            .filter(col("a") != col("b"))
            .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
            .distinct()
            .coalesce(num_tasks)
        )

    roots, _ = iterations.pop()
    for merges, num_tasks in reversed(iterations):
        unmatched = roots.join(merges, "node", "left_anti")
        roots = lookup_side(
            replace_with_roots(merges, "leader", roots)
            .unionByName(unmatched)
            .coalesce(num_tasks)
        )
    return roots


def rank(node_col: str) -> Column:
    """Return a pseudorandom rank with no ties, since the hash is bijective on 64-bit integers."""
    return xxhash64(col(node_col).cast("bigint"))


def replace_with_roots(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace node IDs in ``column`` with their roots, leaving unmapped nodes unchanged."""
    lookup = mapping.select(col("node").alias(column), col("leader").alias("_moved_to"))
    remapped = df.join(lookup, column, "left").withColumn(
        column, coalesce("_moved_to", column)
    )
    return remapped.select(*df.columns)
