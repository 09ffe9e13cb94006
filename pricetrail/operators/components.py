"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). In practice the
number of iterations is logarithmic in the path length, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.joins import add_group_aggregates
from pricetrail.sources.workspace import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Return `(node, root)` for a two-column edge list, where root is the component's minimum node.

    Root nodes have no row of their own.
    """
    endpoint_columns = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("root"),
    )
    edges = materialize(edges.filter(F.col("node") != F.col("root")).distinct())
    steps = [_large_star, _small_star]
    while not _is_star_forest(edges):
        edges = materialize(steps[0](edges))
        steps.reverse()
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct("node", F.col("root").alias("other"))
    backward = F.struct(F.col("root").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(forward, backward)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    is_unconverged = F.bool_or(F.col("other") < F.col("node")) & (F.count("*") > 1)
    return (
        edges_by_node.agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        add_group_aggregates(
            _symmetrize_edges(edges), ["node"], F.min("other").alias("least")
        )
        .filter(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), F.least("node", "least").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        add_group_aggregates(edges, ["node"], F.min("root").alias("least"))
        .select(source_node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )
