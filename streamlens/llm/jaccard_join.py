"""Exact Jaccard similarity self-join of documents on word shingles, using parity sketches.

1. Sketch each shingle set for its size bands. Identical sets are represented by the one with the smallest id.
2. Bucket the sets by their rarest blocks. By the pigeonhole principle, similar sets share at least one of them.
3. Merge buckets with the same leader (the member whose blocks are most frequent) into one neighbourhood, so a text is
   shuffled a few times instead of once per block. Large neighbourhoods are split into tiles.
4. Within each tile, prune most pairs by sketch Hamming distance and verify the rest by exact Jaccard similarity.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from streamlens.llm import arrays, corpus, parity_sketch
from streamlens.llm.recurring import find_duplicate_key_entries
from streamlens.operators.components import connected_components
from streamlens.operators.skew import with_group_totals
from streamlens.sources.staging import Stage, keep, workspace

_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, spare array<long>, n_entries long, entries binary"
_EDGE_SCHEMA = (
    "leader long, doc_id long, other long, similarity double, reaches_leader boolean"
)
# Fixed cost per set, added to its shingle count when sizing tiles. This bounds the number of small sets in a tile.
_SET_OVERHEAD = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Texts match if their `words`-word shingle sets have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace, A-Z are lowercased, and shingles are compared by 64-bit hashes. A text with
    fewer words forms one shingle. `tile_shingles` sets the workload per comparison task and does not affect results.
    """

    words: int = 5
    threshold: float = 0.8
    tile_shingles: int = 500_000

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must lie in (0, 1]."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_similarity_components(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Label each document with its connected component in the similarity graph.

    Returns `doc_id, n_shingles, component_id`, where `component_id` is the smallest id in the component.

    Pairs already known to be connected are skipped, so a large cluster of near-duplicates takes linear time. Null or
    blank texts have no shingles and never match. Rows with a null id are dropped, extra columns are ignored, and empty
    input returns no rows. Duplicate rows are preserved in the result.
    """
    texts = corpus.utf8_texts(documents)
    with workspace(documents.sparkSession, "jaccard") as stage:
        members, edges = _similarity_join(texts, config, stage, every_link=False)
        duplicate_edges = members.select("doc_id", col("representative").alias("other"))
        components = connected_components(
            edges.select("doc_id", "other").unionByName(duplicate_edges)
        )
        labelled = members.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        return keep(
            labelled.select(
                "doc_id",
                "n_shingles",
                coalesce("component", "doc_id").alias("component_id"),
            )
        )


def find_similar_pairs(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, and map each document to its set's representative.

    Returns `left_id, right_id, similarity` with the smaller id on the left, and `doc_id, n_shingles, representative`.
    Nulls, duplicates and other edge cases are handled as in `find_similarity_components`.
    """
    with workspace(documents.sparkSession, "jaccard") as stage:
        members, edges = _similarity_join(
            corpus.utf8_texts(documents), config, stage, every_link=True
        )
        id_cols = least("doc_id", "other").alias("left_id"), greatest(
            "doc_id", "other"
        ).alias("right_id")
        return keep(edges.select(*id_cols, "similarity").distinct()), keep(members)


def _similarity_join(
    texts: DataFrame, config: SimilarityConfig, stage: Stage, every_link: bool
) -> tuple[DataFrame, DataFrame]:
    with workspace(texts.sparkSession, "sketches") as temp_stage:
        sketches = temp_stage(
            texts.mapInArrow(
                lambda batches: _compute_sketches(batches, config), _SKETCH_SCHEMA
            )
        )
        sets = stage(_with_representatives(sketches))
        neighbours = stage(_build_neighbourhoods(sketches, sets, temp_stage))
    neighbours = stage(_with_tile_count(neighbours, lit(True), "tiles", config))
    candidates = stage(texts.join(neighbours, "doc_id", "semi"))

    def find_edges(cells: DataFrame) -> DataFrame:
        grouped = cells.join(candidates, "doc_id").groupBy(
            "leader", "tile", "visiting_tile"
        )
        return stage(
            grouped.applyInArrow(
                lambda cell: _find_cell_edges(cell, config, every_link), _EDGE_SCHEMA
            )
        )

    edges = find_edges(_build_intra_tile_cells(neighbours))
    multi_tile_neighbours = neighbours.filter(col("tiles") > 1)
    if not multi_tile_neighbours.isEmpty():
        edges = edges.unionByName(
            find_edges(
                _build_cross_tile_cells(multi_tile_neighbours, edges, config, stage)
            )
        )
    return sets.select("doc_id", "n_shingles", "representative"), edges


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    bands = parity_sketch.SizeBands(config.ratio)
    for batch in arrays.slice_batches(batches, "text"):
        rows = []
        for shingles in parity_sketch.shingle_sets(batch["text"], config.words):
            skip_counts, entries = [0, 0], b""
            for band, keys, n_skippable in bands.sketches(shingles):
                skip_counts[band % 2], entries = n_skippable, entries + keys.tobytes()
            rows.append(
                (
                    len(shingles),
                    hashlib.sha256(shingles).digest()[:16],
                    skip_counts,
                    len(entries) // 8,
                    entries,
                )
            )
        names = ["doc_id", "n_shingles", "digest", "spare", "n_entries", "entries"]
        yield pa.record_batch([batch["doc_id"], *map(pa.array, zip(*rows))], names)


def _with_representatives(sketches: DataFrame) -> DataFrame:
    sets = sketches.select("doc_id", "n_shingles", "digest", "spare")
    with_min_id = with_group_totals(
        sets, ["digest"], ["doc_id"], first=(F.min, "doc_id")
    )
    representative = when(col("n_shingles") > 0, col("first")).otherwise(col("doc_id"))
    return with_min_id.select(
        "doc_id", "n_shingles", "spare", representative.alias("representative")
    )


def _build_neighbourhoods(
    sketches: DataFrame, sets: DataFrame, stage: Stage
) -> DataFrame:
    """Return `leader, doc_id, n_shingles` rows such that any two similar representatives share a leader."""
    parity = col("key").bitwiseAND(1).cast("int")
    sketch_window = Window.partitionBy("doc_id", parity)
    blocks = find_duplicate_key_entries(sketches, np.dtype([("key", "i8")]))
    blocks = blocks.join(sets.filter(col("doc_id") == col("representative")), "doc_id")
    blocks = blocks.select(
        "doc_id", "n_shingles", "key", col("spare")[parity].alias("spare")
    )
    with_shared_count = blocks.withColumn("shared", count("*").over(sketch_window))
    blocks = stage(
        with_shared_count.filter(col("shared") > col("spare")).drop("shared")
    )

    with_frequency = with_group_totals(
        blocks, ["key"], ["doc_id"], sets=(F.sum, lit(1))
    ).filter(col("sets") > 1)
    frequency_window = sketch_window.orderBy(desc("sets"), "key")
    unbounded_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_cols = {
        "rank": row_number().over(frequency_window),
        "typical": F.sum("sets").over(unbounded_window),
    }
    ranked = with_frequency.withColumns(rank_cols)
    rarest_blocks = stage(
        ranked.filter(col("rank") > col("spare")).select(
            "key", "doc_id", "n_shingles", "typical"
        )
    )

    aggregations = {
        "sets": (F.sum, lit(1)),
        "best": (F.max, struct("typical", "doc_id")),
    }
    buckets = with_group_totals(
        rarest_blocks, ["key"], ["doc_id"], **aggregations
    ).filter(col("sets") > 1)
    return buckets.select(
        col("best.doc_id").alias("leader"), "doc_id", "n_shingles"
    ).distinct()


def _with_tile_count(
    neighbours: DataFrame, condition: Column, output_col: str, config: SimilarityConfig
) -> DataFrame:
    """Add the number of tiles each neighbourhood needs for its members that satisfy `condition`."""
    # Cap the load: an oversized set cannot be split, so extra tiles for it would stay empty.
    load = least(col("n_shingles") + _SET_OVERHEAD, lit(config.tile_shingles / 2))
    weight = when(condition, load).otherwise(0)
    with_total_load = with_group_totals(
        neighbours, ["leader"], ["doc_id"], **{output_col: (F.sum, weight)}
    )
    return with_total_load.withColumn(
        output_col, ceil(col(output_col) / config.tile_shingles)
    )


def _explode_tiles(count_col: str, replicate: Column) -> Column:
    """Emit one row per tile if `replicate` is true, otherwise one row for the document's hash-assigned tile."""
    assigned_tile = array(pmod(xxhash64("doc_id"), col(count_col)))
    return explode(
        when(replicate, sequence(lit(0), col(count_col) - 1)).otherwise(assigned_tile)
    )


def _build_intra_tile_cells(neighbours: DataFrame) -> DataFrame:
    """Build cells that compare the documents within each tile, replicating the leader to every tile."""
    tile = _explode_tiles("tiles", col("doc_id") == col("leader")).alias("tile")
    role_cols = {"visiting_tile": lit(0), "visits": lit(True), "hosts": lit(True)}
    return neighbours.select("leader", "doc_id", tile).withColumns(role_cols)


def _build_cross_tile_cells(
    neighbours: DataFrame, edges: DataFrame, config: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Build cells that compare members not yet connected to their leader against every tile."""
    connected = edges.filter("reaches_leader").select(
        "leader", "doc_id", lit(False).alias("loose")
    )
    members = stage(
        neighbours.join(connected, ["leader", "doc_id"], "left").fillna({"loose": True})
    )
    members = _with_tile_count(members, col("loose"), "loose_tiles", config).filter(
        col("loose_tiles") > 0
    )
    with_roles = members.withColumn(
        "visits", explode(array_distinct(array(lit(False), "loose")))
    )
    cells = with_roles.withColumn("hosts", ~col("visits")).withColumn(
        "tile", _explode_tiles("tiles", col("visits"))
    )
    probe_tile = _explode_tiles("loose_tiles", col("hosts")).alias("visiting_tile")
    return cells.select("leader", "doc_id", "tile", probe_tile, "visits", "hosts")


def _find_cell_edges(
    cell: pa.Table, config: SimilarityConfig, every_link: bool
) -> pa.Table:
    """Compare a cell's probe rows (`visits`) with its candidate rows (`hosts`).

    Returns all matching edges if `every_link` is set, otherwise one edge from each document to the smallest id in its
    connected component within the cell.
    """
    sets = parity_sketch.shingle_sets(cell["text"], config.words)
    sizes = np.array([len(shingles) for shingles in sets])
    sketches = parity_sketch.folded_sketches(sets)
    ids = cell["doc_id"].to_numpy()
    leader = cell["leader"][0].as_py()
    numerator, denominator = config.ratio.as_integer_ratio()
    labels, is_pending, edges = ids.copy(), cell["hosts"].to_numpy().copy(), []
    for probe in sorted(
        np.flatnonzero(cell["visits"].to_numpy()), key=lambda row: ids[row] != leader
    ):
        is_pending[probe] = False
        candidates = np.flatnonzero(is_pending & (labels != labels[probe]))
        distances = np.bitwise_count(sketches[candidates] ^ sketches[probe]).sum(
            axis=1, dtype=np.int64
        )
        for candidate in candidates[
            distances * (denominator + numerator)
            <= (sizes[candidates] + sizes[probe]) * (denominator - numerator)
        ]:
            if labels[candidate] == labels[probe]:
                continue
            intersection = len(
                np.intersect1d(sets[probe], sets[candidate], assume_unique=True)
            )
            union = sizes[probe] + sizes[candidate] - intersection
            if not intersection or intersection * denominator < union * numerator:
                continue
            if every_link:
                edges.append(
                    (leader, ids[probe], ids[candidate], intersection / union, False)
                )
            else:
                min_label, max_label = sorted((labels[probe], labels[candidate]))
                labels[labels == max_label] = min_label
    if not every_link:
        reaches_leader = np.isin(labels, labels[ids == leader])
        edges = [
            (leader, doc_id, label, None, is_connected)
            for doc_id, label, is_connected in zip(ids, labels, reaches_leader)
        ]
    types = {
        "leader": "int64",
        "doc_id": "int64",
        "other": "int64",
        "similarity": "double",
        "reaches_leader": "bool",
    }
    return pa.table(
        {
            name: pa.array([edge[i] for edge in edges], types[name])
            for i, name in enumerate(types)
        }
    )
