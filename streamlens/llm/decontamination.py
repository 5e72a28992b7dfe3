"""Detect benchmark contamination in documents, using only built-in Spark functions.

A lossless prefix filter (Chaudhuri et al., 2006) finds where a document contains one of an item's rarest shingles.
There, windows of the item's length get SimHash fingerprints (Charikar, 2002) and are compared with the item. Candidates
are verified by the weighted Jaccard similarity of their shingles. If a Hamming radius is set, windows of every item
length are instead looked up in a multi-index of the item fingerprints (Norouzi et al., 2012).

Only benchmark shingles contribute to a fingerprint. A document therefore reduces to its few hits (occurrences of those
shingles), and a window's SimHash bit weights are the difference of two prefix sums. Only windows that start at a hit
and have enough hits to reach the threshold are evaluated. No text is shuffled, and duplicate documents are
fingerprinted and verified once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    array_remove,
    array_repeat,
    arrays_zip,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from streamlens.llm import corpus
from streamlens.session import shuffle_partitions, temporary_settings
from streamlens.sources.staging import Stage, keep, workspace

_FINGERPRINT_BITS = 64
# Weights are fixed-point integers in units of 1 / _MAX_WEIGHT, so sums are exact in any order.
_MAX_WEIGHT = 1000
_TILE_POSITIONS = 1024
_WINDOW_KEY = ["content", "start", "size"]
# Whole-stage codegen would fuse the 64 fingerprint terms into one method too large for the JVM to compile.
_CODEGEN_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# Spark estimates exploded output to be no larger than its input, but one tile can have thousands of windows. Only
# tables that `corpus.join_lookup_table` has counted are therefore safe to broadcast.
_NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@dataclass(frozen=True)
class MatchConfig:
    """Matching settings. A window matches an item if their similarity is at least `min_similarity`.

    Words are lowercased runs of letters and digits, and each shingle has `words` words. A shingle that occurs in n
    items has weight 1 / (1 + ln n), which down-weights shared instructions.

    If `radius` is set, the fingerprints must also be within that Hamming distance. This reduces recall, since the
    similarity does not bound the distance. `blocks` tunes the index for the radius and does not affect results.
    """

    words: int = 3
    min_similarity: float = 0.6
    radius: int | None = None
    blocks: int = 5


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best matching window for each document and benchmark item.

    The output columns are `doc_id, item_id, similarity, hamming, start_word, n_words`. Ties go to the earliest window.
    Texts that are null or shorter than a shingle never match. Rows with a null id are dropped, duplicate rows count
    once, extra columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    with workspace(spark, "contamination") as stage, temporary_settings(
        spark, _CODEGEN_LIMIT_CONF | _NO_AUTO_BROADCAST_CONF
    ):
        features, items = _build_item_features(benchmark, matching, stage)
        sizes = sorted(
            row.size for row in items.select("size").distinct().collect()
        ) or [1]
        vocabulary = stage(features.select("shingle", "weight").distinct())
        texts = documents.filter(col("doc_id").isNotNull()).select(
            col("doc_id").cast("long"), "text"
        )
        hits = corpus.join_lookup_table(
            _explode_shingles(texts, matching), vocabulary, ["shingle"], ["doc_id"]
        )
        doc_tiles = stage(_build_candidate_tiles(hits, sizes, matching))
        tiles = stage(doc_tiles.drop("doc_id").distinct())
        if matching.radius is None:
            rare_hits = stage(
                _locate_rare_shingles(
                    tiles, stage(_select_rare_shingles(features, items, matching))
                )
            )
            sizes_by_tile = rare_hits.groupBy("content").agg(
                sort_array(collect_set("size")).alias("sizes")
            )
            windows = _window_fingerprints(
                tiles.join(sizes_by_tile, "content"), sizes, matching
            )
            candidates = stage(_match_by_rare_shingles(windows, rare_hits))
        else:
            windows = _window_fingerprints(
                tiles.withColumn("sizes", lit(sizes)), sizes, matching
            )
            candidates = stage(
                _match_within_hamming_radius(
                    windows, stage(_build_multi_index(items, matching)), matching
                )
            )
        verified = _with_weighted_jaccard(candidates, tiles, features).filter(
            col("similarity") >= matching.min_similarity
        )
        matches = stage(_select_best_windows(verified, "content"))
        doc_matches = corpus.join_lookup_table(
            doc_tiles.select("doc_id", "content"), matches, ["content"], ["doc_id"]
        )
        span_cols = col("start").alias("start_word"), (
            col("size") + matching.words - 1
        ).alias("n_words")
        return keep(
            _select_best_windows(doc_matches, "doc_id").select(
                "doc_id", "item_id", "similarity", "hamming", *span_cols
            )
        )


def _select_best_windows(windows: DataFrame, group_col: str) -> DataFrame:
    """Select the most similar window per `group_col` and item, breaking ties by earliest start."""
    match_struct = struct("similarity", "hamming", "start", "size")
    sort_key = struct("similarity", -col("start"), "size")
    return (
        windows.groupBy(group_col, "item_id")
        .agg(max_by(match_struct, sort_key).alias("best"))
        .select(group_col, "item_id", "best.*")
    )


def _repartition_by_content(rows: DataFrame) -> DataFrame:
    """Repartition by `content` at full parallelism. The rows will be exploded, so their size understates the work."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), "content")


def _explode_shingles(texts: DataFrame, matching: MatchConfig) -> DataFrame:
    """Explode `text` into one `position, shingle` row per shingle."""
    tokenized = texts.withColumn(
        "words", array_remove(split(lower("text"), r"[^\p{L}\p{N}]+"), "")
    )
    n_shingles = greatest(F.size("words") - matching.words + 1, lit(0))
    offsets = range(matching.words)
    ngrams = arrays_zip(
        *(
            F.slice("words", offset + 1, n_shingles).alias(f"word{offset}")
            for offset in offsets
        )
    )
    exploded = tokenized.select(
        *texts.drop("text").columns, posexplode(ngrams).alias("position", "shingle")
    )
    return exploded.withColumn(
        "shingle", xxhash64(*(f"shingle.word{offset}" for offset in offsets))
    )


def _simhash_bit_weight(bit: int) -> Column:
    """Return a shingle's signed contribution to one SimHash bit."""
    return expr(f"weight * (2 * getbit(shingle, {bit}) - 1)")


def _build_fingerprint(
    is_set: Callable[[int], Column], bits: range = range(_FINGERPRINT_BITS)
) -> Column:
    if len(bits) == 1:
        return shiftleft(is_set(bits[0]).cast("long"), bits[0])
    return _build_fingerprint(is_set, bits[::2]).bitwiseOR(
        _build_fingerprint(is_set, bits[1::2])
    )


def _build_item_features(
    benchmark: DataFrame, matching: MatchConfig, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return features (`item, shingle, in_item, weight`) and items (`item, item_id, size, item_weight, item_print`)."""
    texts = (
        benchmark.filter(col("item_id").isNotNull())
        .select(col("item_id").cast("long"), "text")
        .distinct()
    )
    shingles = _explode_shingles(
        texts.withColumn("item", xxhash64("item_id", "text")), matching
    )
    shingle_counts = stage(
        shingles.groupBy("item", "item_id", "shingle").agg(count("*").alias("in_item"))
    )
    weights = stage(
        shingle_counts.groupBy("shingle").agg(
            ceil(_MAX_WEIGHT / (1 + log(count("*")))).alias("weight")
        )
    )
    features = stage(
        corpus.join_lookup_table(shingle_counts, weights, ["shingle"], ["item"])
    )
    items = features.groupBy("item", "item_id").agg(
        F.sum("in_item").cast("int").alias("size"),
        F.sum(col("in_item") * col("weight")).alias("item_weight"),
        _build_fingerprint(
            lambda bit: F.sum(col("in_item") * _simhash_bit_weight(bit)) > 0
        ).alias("item_print"),
    )
    return features, stage(items)


def _tile_length(sizes: list[int]) -> int:
    return max(_TILE_POSITIONS, sizes[-1])


def _candidate_window_starts(
    size: Column, sizes: list[int], matching: MatchConfig
) -> Column:
    """Return the indices of the hits at which a window of `size` shingles can start and still reach the threshold.

    Hits in the overlap with the next tile are not used as starts. Shingles absent from the benchmark have the maximum
    weight, so the fraction of hits is an upper bound on the similarity.
    """
    min_hits = greatest(floor(size * matching.min_similarity), lit(1)).cast("int")
    positions = col("positions")
    tile_end = (col("tile") + 1) * _tile_length(sizes)
    indices = when(
        F.size(positions) >= min_hits, sequence(lit(0), F.size(positions) - min_hits)
    )
    return F.filter(
        indices,
        lambda i: (positions[i + min_hits - 1] < positions[i] + size)
        & (positions[i] < tile_end),
    )


def _build_candidate_tiles(
    hits: DataFrame, sizes: list[int], matching: MatchConfig
) -> DataFrame:
    """Group each document's hits into tiles, keep those with a candidate window, and add their hash as `content`.

    Tiles are position ranges that overlap by the length of the longest item.
    """
    tile_ids = (
        floor(greatest(col("position") - lookback, lit(0)) / _tile_length(sizes))
        for lookback in (0, sizes[-1])
    )
    tiled = hits.withColumn("tile", explode(array_distinct(array(*tile_ids))))
    tiles = tiled.groupBy("doc_id", "tile").agg(
        sort_array(collect_set(struct("position", "shingle", "weight"))).alias("hits")
    )
    # Wrap the positions in a generator so Spark extracts them once instead of on every access.
    tiles = tiles.withColumn("positions", explode(array("hits.position")))
    candidate_tiles = tiles.filter(
        exists(
            lit(sizes),
            lambda size: F.size(_candidate_window_starts(size, sizes, matching)) > 0,
        )
    )
    return candidate_tiles.withColumn("content", xxhash64("tile", "hits"))


def _window_fingerprints(
    tiles: DataFrame, sizes: list[int], matching: MatchConfig
) -> DataFrame:
    """Return `content, start, size, print` for each tile's candidate windows, at every length in its `sizes` column."""
    cumulative_window = (
        Window.partitionBy("content")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = (
        _repartition_by_content(tiles)
        .select("content", "tile", "sizes", inline("hits"))
        .withColumn(
            "sums",
            array(
                *(
                    F.sum(_simhash_bit_weight(bit)).over(cumulative_window)
                    for bit in range(_FINGERPRINT_BITS)
                )
            ),
        )
    )
    hits = sort_array(collect_list(struct("position", "sums"))).alias("hits")
    hits_by_tile = prefix_sums.groupBy("content", "tile", "sizes").agg(hits)
    positions = col("positions")
    sums = col("sums")
    size = col("size")

    def forward_fill_hit_count(position: Column, index: Column) -> Column:
        return array_repeat(
            index + 1, coalesce(get(positions, index + 1) - position, lit(sizes[-1]))
        )

    # `sums[n]` totals the bit weights of the first n hits. `hits_so_far` gives n for each position from the first hit on.
    indexed_tiles = hits_by_tile.withColumn(
        "positions", explode(array("hits.position"))
    ).select(
        "content",
        "tile",
        "sizes",
        positions,
        array_prepend(
            "hits.sums", array_repeat(lit(0).cast("long"), _FINGERPRINT_BITS)
        ).alias("sums"),
        flatten(transform(positions, forward_fill_hit_count)).alias("hits_so_far"),
    )

    def build_window(start_index: Column) -> Column:
        end_index = col("hits_so_far")[positions[start_index] - positions[0] + size - 1]
        return struct(
            positions[start_index].alias("start"),
            sums[start_index].alias("before"),
            sums[end_index].alias("after"),
        )

    tiles_with_size = indexed_tiles.withColumn("size", explode("sizes"))
    candidate_windows = transform(
        _candidate_window_starts(size, sizes, matching), build_window
    )
    windows = tiles_with_size.select("content", size, inline(candidate_windows))
    return windows.select(
        *_WINDOW_KEY,
        _build_fingerprint(lambda bit: expr(f"after[{bit}] > before[{bit}]")).alias(
            "print"
        ),
    )


def _select_rare_shingles(
    features: DataFrame, items: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Select enough of each item's rarest shingles that the rest cannot reach the threshold alone (prefix filtering)."""
    rarest_last = Window.partitionBy("item").orderBy("weight", "shingle")
    cumulative_weight = (
        F.sum(col("in_item") * col("weight")).over(rarest_last).alias("so_far")
    )
    ranked = features.select("item", "shingle", cumulative_weight).join(items, "item")
    return ranked.filter(
        col("so_far") / col("item_weight") >= matching.min_similarity
    ).drop("so_far")


def _locate_rare_shingles(tiles: DataFrame, rare_shingles: DataFrame) -> DataFrame:
    """Join each tile to the items whose rare shingles it contains, collecting their positions as `places`."""
    hits = corpus.join_lookup_table(
        _repartition_by_content(tiles).select("content", inline("hits")),
        rare_shingles,
        ["shingle"],
        ["content"],
    )
    return hits.groupBy("content", *rare_shingles.drop("shingle").columns).agg(
        collect_list("position").alias("places")
    )


def _match_by_rare_shingles(windows: DataFrame, rare_hits: DataFrame) -> DataFrame:
    """Pair each window with the items of the same size that have a rare shingle inside it."""
    has_rare_hit = exists(
        "places", lambda position: (position - col("start")).between(0, col("size") - 1)
    )
    return _as_candidates(
        windows.join(rare_hits, ["content", "size"]).filter(has_rare_hit)
    )


def _as_candidates(pairs: DataFrame) -> DataFrame:
    hamming = bit_count(col("print").bitwiseXOR(col("item_print")))
    return pairs.select(
        *_WINDOW_KEY, "item", "item_id", "item_weight", hamming.alias("hamming")
    )


def _block_width(matching: MatchConfig) -> int:
    return -(-_FINGERPRINT_BITS // matching.blocks)


def _blocks(fingerprint_col: str, matching: MatchConfig) -> Column:
    width = _block_width(matching)
    values = (
        shiftrightunsigned(fingerprint_col, shift).bitwiseAND((1 << width) - 1)
        for shift in range(0, _FINGERPRINT_BITS, width)
    )
    return posexplode(array(*values)).alias("block", "value")


def _build_multi_index(items: DataFrame, matching: MatchConfig) -> DataFrame:
    """Index each item by every value within radius // blocks bits of one of its fingerprint blocks.

    Two fingerprints within the radius must have a block that differs in at most that many bits.
    """
    bits = [1 << bit for bit in range(_block_width(matching))]
    distances = range(matching.radius // matching.blocks + 1)
    flip_masks = [
        sum(flipped_bits)
        for distance in distances
        for flipped_bits in combinations(bits, distance)
    ]
    blocks = items.select("*", _blocks("item_print", matching)).withColumn(
        "flip", explode(lit(flip_masks))
    )
    return blocks.withColumn("value", col("value").bitwiseXOR(col("flip"))).drop("flip")


def _match_within_hamming_radius(
    windows: DataFrame, index: DataFrame, matching: MatchConfig
) -> DataFrame:
    probes = windows.select("*", _blocks("print", matching))
    pairs = corpus.join_lookup_table(
        probes, index, ["size", "block", "value"], ["content"]
    )
    return _as_candidates(pairs).filter(col("hamming") <= matching.radius).distinct()


def _with_weighted_jaccard(
    candidates: DataFrame, tiles: DataFrame, features: DataFrame
) -> DataFrame:
    """Add the weighted Jaccard similarity between the shingle multisets of the window and the item."""
    window_hits = F.filter(
        "hits", lambda hit: (hit.position - col("start")).between(0, col("size") - 1)
    )
    shingles = (
        _repartition_by_content(candidates)
        .join(tiles, "content")
        .select(*candidates.columns, inline(window_hits))
    )
    window_counts = shingles.groupBy(*candidates.columns, "shingle", "weight").agg(
        count("*").alias("in_window")
    )
    item_counts = features.select("item", "shingle", "in_item")
    joined = corpus.join_lookup_table(
        window_counts, item_counts, ["item", "shingle"], ["content"], "left"
    )
    intersection_weight = F.sum(
        col("weight") * least("in_window", coalesce("in_item", lit(0)))
    )
    discount = F.sum((_MAX_WEIGHT - col("weight")) * col("in_window"))
    window_weight = col("size").cast("long") * _MAX_WEIGHT - discount
    similarity = intersection_weight / (
        window_weight + col("item_weight") - intersection_weight
    )
    return joined.groupBy(*candidates.columns).agg(similarity.alias("similarity"))
