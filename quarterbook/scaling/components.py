"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond" (2014).
The iteration count grows logarithmically with path length, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from quarterbook.scaling.joins import lookup_join
from quarterbook.storage import materialize, release_scratch_tables


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of a graph given as edges `(high, low)` with `high > low`.

    The result maps each node (`high`) to its component's minimum node (`low`). Minimum nodes have no row of their own.
    """
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        previous_edges = edges
        large_star_edges = materialize(_large_star_step(edges), "edges")
        edges = materialize(_small_star_step(large_star_edges).distinct(), "edges")
        release_scratch_tables(previous_edges, large_star_edges)
    return edges


def _with_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    """Add `lowest`: the minimum of the node in `node_col` and all its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")
    return lookup_join(edges, min_neighbours, [node_col], "left").withColumn(
        "lowest", coalesce("lowest", node_col)
    )


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of that node and its neighbours."""
    return _with_min_neighbour(edges, "low").select("high", col("lowest").alias("low"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other smaller neighbours to that minimum."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _with_min_neighbour(edges, "high").select(
        new_high.alias("high"), col("lowest").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_high").alias("down"), count("*").alias("degree")
    )
    return degrees.filter((col("down") > 0) & (col("degree") > 1)).isEmpty()
