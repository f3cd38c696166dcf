"""Connected components of a graph stored as a DataFrame of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from spendsieve.runtime import materialize, materialize_with_metrics


def _orient_edges(df: DataFrame, src: str, dst: str) -> DataFrame:
    edges = df.selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    )
    return materialize(edges.filter("high != low").distinct())


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component. ``edge_list`` has two columns.

    A node's parent is its smallest neighbour, if smaller than the node itself. Each iteration redirects parent edges to
    the grandparent and all other edges to the parents of their endpoints (Liu and Tarjan, 2019), until every component
    is a star. Long paths halve in each iteration. Neighbours are only aggregated, so node degree is not limited.
    """
    edges = _orient_edges(edge_list, *edge_list.columns)
    while True:
        endpoints = edges.selectExpr(
            "inline(array((high AS node, low AS lower), (low AS node, bigint(NULL) AS lower)))"
        )
        nodes = endpoints.groupBy("node").agg(
            F.min("lower").alias("parent"), count("*").alias("degree")
        )
        parents, metrics = materialize_with_metrics(
            nodes.filter("parent IS NOT NULL"),
            expr("count_if(degree > 1) AS unsettled"),
        )
        if not metrics["unsettled"]:
            return parents.selectExpr("node", "parent AS root")
        high_parents, low_parents = (
            parents.selectExpr(f"node AS {end}", f"parent AS above_{end}")
            for end in ("high", "low")
        )
        joined_df = edges.join(high_parents, "high").join(low_parents, "low", "left")
        edges = _orient_edges(
            joined_df,
            "if(low = above_high, high, above_high)",
            "coalesce(above_low, low)",
        )
