"""Distributed connected components for graphs that do not fit in a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.operators.skew import join_lookup
from candleflow.runtime import checkpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every non-root node of a two-column edge list.

    A component's root is its smallest node. Large-star and small-star steps alternate until each
    component is a star, which takes a logarithmic number of steps and never adds edges.
    """
    endpoint_cols = edge_list.columns
    edges = checkpoint(
        edge_list.select(
            F.greatest(*endpoint_cols).alias("node"),
            F.least(*endpoint_cols).alias("root"),
        )
        .filter(F.col("node") != F.col("root"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def merge_components(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Update a :func:`connected_components` result with ``new_edges`` between its roots."""
    merged_roots = connected_components(new_edges)
    joined = join_lookup(
        components,
        merged_roots.toDF("root", "new_root"),
        ["root"],
        "left",
        spread_by=["node"],
    )
    return joined.select("node", F.coalesce("new_root", "root").alias("root")).union(
        merged_roots
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return join_lookup(
        edges, min_neighbours, ["root"], "left", spread_by=["node"]
    ).select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        join_lookup(edges, _find_min_neighbours(edges), ["node"], spread_by=["root"])
        .select(node.alias("node"), F.col("smallest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = F.stack(F.lit(2), "node", F.lit(True), "root", F.lit(False))
    return not (
        edges.select(endpoints.alias("node", "has_root"))
        .groupBy("node")
        .agg((F.bool_or("has_root") & (F.count("*") > 1)).alias("is_unsettled"))
        .filter("is_unsettled")
        .count()
    )
