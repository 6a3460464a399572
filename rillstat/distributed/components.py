"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014.
Each step reconnects a node's neighbours to its minimum neighbour. Long chains halve with every
step and the edge count never increases. A step is a per-node min aggregation followed by a lookup
join, so the neighbours of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from rillstat.distributed.joins import lookup_join
from rillstat.distributed.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given undirected edges ``a, b``, map each ``node`` to ``root``, the minimum node in its component.

    Roots, including isolated nodes, have no row of their own in the result.
    """
    edges = input_edges.filter("a != b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``smallest``, the minimum neighbour of the node in ``endpoint_col``, or null if no neighbour is smaller."""
    min_neighbours = edges.groupBy(col("node").alias("owner")).agg(
        F.min("root").alias("smallest")
    )
    return lookup_join(
        edges, min_neighbours.withColumnRenamed("owner", endpoint_col), [endpoint_col]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    return _with_min_neighbour(edges, "root").select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return (
        _with_min_neighbour(edges, "node")
        .select(source.alias("node"), col("smallest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to exactly one root and no root has an outgoing edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, outgoing)")
    degrees = endpoints.groupBy("id").agg(
        F.sum("outgoing").alias("outgoing"), count("*").alias("degree")
    )
    return degrees.filter("outgoing > 0 AND degree > 1").isEmpty()
