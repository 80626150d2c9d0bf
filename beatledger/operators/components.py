"""Connected components of a graph represented as an edge DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from beatledger.operators.relational import lookup
from beatledger.workspace import staged


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return lookup(edges, min_neighbours, "low").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    return lookup(edges, min_neighbours, "high").select(
        when(col("low") == col("lowest"), col("high"))
        .otherwise(col("low"))
        .alias("high"),
        col("lowest").alias("low"),
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edges."""
    endpoint_array = array(
        struct(col("high").alias("node"), lit(True).alias("points")),
        struct(col("low").alias("node"), lit(False).alias("points")),
    )
    endpoints = edges.select(inline(endpoint_array))
    nodes = endpoints.groupBy("node").agg(
        (bool_or("points") & (count("*") > 1)).alias("tangled")
    )
    return nodes.filter(col("tangled")).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Link each node to its component's minimum, given edges ``(high, low)`` with high > low.

    Uses the alternating large-star/small-star algorithm (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). The iteration count is logarithmic in the longest path, the edge
    count never grows, and no adjacency list is collected into a single task.
    """
    while True:
        # A checkpoint would retain the plan's size estimate, whose digit count grows exponentially.
        edges = staged(_large_star(_small_star(edges)).distinct(), "edges")
        if _is_star_forest(edges):
            return edges
