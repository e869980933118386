"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, posexplode

from worthcast.llm.dataflow import aggregate_by_key, store


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the minimum reachable node id. The minimum nodes themselves are omitted.

    ``input_edges`` must have two non-null integer columns. The iteration count is logarithmic in the longest path.
    Neighbours are reduced to their minimum before each shuffle and never collected, so nodes may have any degree.
    """
    non_loop_edges = input_edges.toDF("one", "other").filter("one <> other")
    edges = non_loop_edges.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    edges = store(edges.distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_by_key(edges, "high", F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges), "high")
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    is_unconverged = ((F.max("is_high") == 1) & (count("*") > 1)).alias("unsettled")
    return (
        endpoints.groupBy("node").agg(is_unconverged).filter("unsettled").count() == 0
    )
