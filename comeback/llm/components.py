"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.operators.joins import lookup_join
from comeback.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Input edges point from a ``node`` to a smaller ``root``. A component's smallest node has no
    output row. The number of iterations is logarithmic in component size. Each iteration is
    materialized, and none collects all of a node's neighbours in one task.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges


def _min_root_per_node(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min(edges["root"]).alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its root's smallest neighbour, if that is smaller than the root."""
    joined = lookup_join(edges, _min_root_per_node(edges, "root"), "root")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined = lookup_join(edges, _min_root_per_node(edges, "node"), "node", "inner")
    return joined.selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (vertex, is_leaf)"
    )
    flags = endpoints.groupBy("vertex").agg(
        F.expr("bool_or(is_leaf) AND count(*) > 1 AS tangled")
    )
    return flags.filter("tangled").isEmpty()
