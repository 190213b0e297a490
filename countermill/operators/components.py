"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node minimum and a join, so high-degree nodes are handled by map-side aggregation
and Spark's skew join. Neither step builds adjacency lists or increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countermill.storage import ScratchSpace


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node that it is connected to.

    ``edges`` has two columns of the same orderable type. The result omits isolated nodes and the
    smallest node of each component. Null endpoints, self-loops and duplicate edges are ignored.
    The number of iterations is logarithmic in the longest path.
    """
    valid_edges = edges.toDF("a", "b").filter("a != b")
    edges = scratch.store(
        valid_edges.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS component"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = scratch.store(_small_star(_large_star(edges)))
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "component")
    return edges.join(min_neighbours, "component", "left").selectExpr(
        "node", "coalesce(smallest, component) AS component"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    return (
        edges.join(_find_min_neighbours(edges), "node")
        .selectExpr(
            "if(component = smallest, node, component) AS node", "smallest AS component"
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, component, false) AS (node, is_upper)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_upper) AND count(*) > 1 AS is_inner")
    )
    return degrees.filter("is_inner").count() == 0
