"""Pairwise audience overlap and community detection for streams that share viewers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from streamlens.operators.components import connected_components
from streamlens.operators.presence import is_join
from streamlens.operators.skew import join_lookup, with_group_totals
from streamlens.session import materialize, shuffle_partitions

# Viewers and streams with a degree above this are salted across multiple tasks.
_BLOCK_SIZE = 256


def _memberships(events: DataFrame) -> DataFrame:
    """Return distinct viewer-stream pairs, with counts of `streams` per viewer and `viewers` per stream."""
    pairs = materialize(events.filter(is_join()).select("sid", "stream_id").distinct())
    viewer_degrees = pairs.groupBy("sid").agg(count("*").alias("streams"))
    stream_degrees = pairs.groupBy("stream_id").agg(count("*").alias("viewers"))
    # Drop single-stream viewers: they are the majority and cannot link two streams.
    multi_stream_pairs = join_lookup(
        pairs, viewer_degrees.filter(col("streams") > 1), ["sid"]
    )
    return join_lookup(multi_stream_pairs, stream_degrees, ["stream_id"])


def audience_overlap(events: DataFrame) -> DataFrame:
    """Compute the shared viewer count and Jaccard similarity for every pair of streams with a common viewer.

    Every pair of a viewer's streams appears in the result, so no pairs can be pruned.
    """
    memberships = _memberships(events).withColumn(
        "blocks", ceil(col("streams") / _BLOCK_SIZE)
    )
    left = memberships.select(
        "sid",
        pmod(xxhash64("stream_id"), "blocks").alias("block"),
        col("stream_id").alias("stream_a"),
        col("viewers").alias("viewers_a"),
    )
    right = memberships.select(
        "sid",
        explode(sequence(lit(0), col("blocks") - 1)).alias("block"),
        col("stream_id").alias("stream_b"),
        col("viewers").alias("viewers_b"),
    )
    intersection_size = count("*")
    union_size = F.max(col("viewers_a") + col("viewers_b")) - intersection_size
    # The join's input is small relative to its output, so AQE must not coalesce its partitions.
    return (
        left.repartition(shuffle_partitions(events.sparkSession), "sid", "block")
        .join(right.hint("merge"), ["sid", "block"])
        .filter(col("stream_a") < col("stream_b"))
        .groupBy("stream_a", "stream_b")
        .agg(
            intersection_size.alias("shared_viewers"),
            (intersection_size / union_size).alias("jaccard"),
        )
    )


def _find_two_hop_paths(
    first_hops: DataFrame, edges: DataFrame, start_col: str, via_col: str
) -> DataFrame:
    """Extend `first_hops` from `start_col` through `via_col` to each `other` node with a lower (degree, id) than the start.

    Edges of high-degree `via_col` nodes are salted, and the few paths that reach them are replicated to every salt.
    """
    n_salts = least(
        ceil(col(f"{via_col}.degree") / _BLOCK_SIZE),
        lit(shuffle_partitions(edges.sparkSession)),
    )
    second_hops = edges.select(
        via_col,
        pmod(xxhash64(start_col), n_salts).alias("salt"),
        col(start_col).alias("other"),
    )
    paths = first_hops.withColumn("salt", explode(sequence(lit(0), n_salts - 1))).join(
        second_hops, [via_col, "salt"]
    )
    return paths.filter(col("other") < col(start_col))


def _build_edges(memberships: DataFrame) -> DataFrame:
    """Build edges with the same connected components as linking all streams that share two or more viewers.

    Two streams and two shared viewers form a 4-cycle. Each cycle is found from its highest-degree node (Chiba and
    Nishizeki, 1985), which avoids enumerating all pairs of a crawler's streams or a popular stream's viewers.
    """
    stream = struct(col("viewers").alias("degree"), col("stream_id").alias("id")).alias(
        "stream"
    )
    viewer = struct(col("streams").alias("degree"), col("sid").alias("id")).alias(
        "viewer"
    )
    edges = memberships.select(stream, viewer)
    starts_at_stream = col("stream.degree") >= col("viewer.degree")
    edges_from_streams = (
        _find_two_hop_paths(edges.filter(starts_at_stream), edges, "stream", "viewer")
        .groupBy(col("stream.id").alias("a"), col("other.id").alias("b"))
        .count()
        .filter(col("count") > 1)
    )
    shared_streams = _find_two_hop_paths(
        edges.filter(~starts_at_stream), edges, "viewer", "stream"
    ).select(
        col("viewer.id").alias("viewer"),
        col("other.id").alias("other"),
        col("stream.id").alias("a"),
    )
    edges_from_viewers = with_group_totals(
        shared_streams, ["viewer", "other"], ["a"], b=(F.min, "a")
    )
    return edges_from_streams.drop("count").union(edges_from_viewers.select("a", "b"))


def audience_communities(events: DataFrame) -> DataFrame:
    """Label each stream with the smallest stream id in its community. Streams sharing at least two viewers are linked."""
    streams = events.filter(is_join()).select("stream_id").distinct()
    components = connected_components(
        _build_edges(_memberships(events))
    ).withColumnRenamed("node", "stream_id")
    community_id = coalesce("component", "stream_id").alias("community_id")
    members = materialize(
        streams.join(components, "stream_id", "left").select("stream_id", community_id)
    )
    sizes = members.groupBy("community_id").agg(count("*").alias("community_size"))
    return join_lookup(members, sizes, ["community_id"]).select(
        *members.columns, "community_size"
    )
