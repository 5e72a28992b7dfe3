"""Connected components by alternating star contraction (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from streamlens.operators.skew import with_group_totals
from streamlens.sources.staging import keep, workspace


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return `node, component` rows for a two-column `edge_list`, using each component's smallest node as its id.

    That node itself is omitted from the result. The iteration count grows logarithmically with the longest path,
    and no single task has to hold all of a node's edges.
    """
    endpoint_cols = edge_list.columns
    oriented_edges = edge_list.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("other")
    )
    with workspace(edge_list.sparkSession, "components") as stage:
        edges = stage(oriented_edges.filter(col("node") != col("other")).distinct())
        while not _is_star_forest(edges):
            edges = stage(_small_star(stage(_large_star(edges))))
        return keep(edges.withColumnRenamed("other", "component"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(
        edges.select(col("other").alias("node"), col("node").alias("other"))
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(
        edges, ["node"], ["other"], least=(F.min, least("node", "other"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        col("other") > col("node")
    )
    return larger_neighbours.select(
        col("other").alias("node"), col("least").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    return (
        _with_min_neighbour(edges)
        .select(source_node.alias("node"), col("least").alias("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("least"))
    )
    return nodes.filter((col("degree") > 1) & (col("least") < col("node"))).count() == 0
