"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from pricetide.llm.documents import LookupTable
from pricetide.runtime import checkpoint


def _canonicalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    ordered = edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    return checkpoint(ordered.filter("high <> low").distinct())


def _find_inner_nodes(edges: DataFrame) -> LookupTable:
    """Find the nodes that prevent the graph from being a star forest, with their smallest neighbour as ``parent``."""
    adjacency = edges.toDF("node", "neighbor").union(edges.select("low", "high"))
    nodes = adjacency.groupBy("node").agg(
        F.min("neighbor").alias("parent"), count("*").alias("degree")
    )
    return LookupTable(nodes.filter("parent < node and degree > 1").drop("degree"))


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in ``input_edges`` (left, right).

    The root is the smallest node in the component. Each iteration redirects a node's parent edge to its grandparent
    and moves every other edge to the parents of its endpoints (Liu and Tarjan, 2019). Path lengths halve per
    iteration, and the edge count never grows. A node's neighbours are only ever aggregated to their minimum, so a
    very large component does not overload a single task.
    """
    edges = _canonicalize_edges(input_edges, col("left"), col("right"))
    while (inner_nodes := _find_inner_nodes(edges)).size:
        for endpoint in ("high", "low"):
            edges = inner_nodes.onto(
                edges, [endpoint], node=endpoint, parent=f"above_{endpoint}"
            )
        new_high = when(col("above_high") != col("low"), col("above_high")).otherwise(
            col("high")
        )
        edges = _canonicalize_edges(edges, new_high, coalesce("above_low", "low"))
    return edges.toDF("node", "root")
