"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
converges in few iterations even on long chains, and no task ever holds a whole component.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barvault.operators.joins import splittable_join
from barvault.scratch import ScratchTables, materialize


def connected_components(edges: DataFrame, graph_key: Sequence[str] = ()) -> DataFrame:
    """Label each connected node with the minimum node of its component.

    `edges` has the endpoint columns `node` and `other`, and the `graph_key` columns identify
    independent graphs. Returns the `graph_key` columns, `node` and `component`. The minimum node
    of a component has no output row: like an isolated node, it is its own label.
    """
    directed_edges = edges.filter(F.col("node") != F.col("other")).select(
        *graph_key,
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other")
    )
    with ScratchTables() as scratch:
        directed_edges = scratch.table(directed_edges.distinct())
        while not _has_converged(directed_edges, graph_key):
            directed_edges = scratch.table(
                _small_star(_large_star(directed_edges, graph_key), graph_key)
            )
        return materialize(directed_edges.withColumnRenamed("other", "component"))


def _min_neighbours(edges: DataFrame, graph_key: Sequence[str]) -> DataFrame:
    return edges.groupBy(*graph_key, "node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame, graph_key: Sequence[str]) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    targets = _min_neighbours(edges, graph_key).withColumnRenamed("node", "other")
    joined = splittable_join(edges, targets, [*graph_key, "other"], "left")
    return joined.select(
        *graph_key, "node", F.coalesce("least", "other").alias("other")
    ).distinct()


def _small_star(edges: DataFrame, graph_key: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = splittable_join(
        edges, _min_neighbours(edges, graph_key), [*graph_key, "node"]
    )
    node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return joined.select(
        *graph_key, node.alias("node"), F.col("least").alias("other")
    ).distinct()


def _has_converged(edges: DataFrame, graph_key: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    upper_endpoints = edges.select(*graph_key, "node", F.lit(True).alias("is_upper"))
    endpoints = upper_endpoints.union(edges.select(*graph_key, "other", F.lit(False)))
    not_converged = (F.bool_or("is_upper") & (F.count("*") > 1)).alias("unsettled")
    return (
        endpoints.groupBy(*graph_key, "node")
        .agg(not_converged)
        .filter("unsettled")
        .isEmpty()
    )
