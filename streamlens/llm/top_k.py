"""Exact top-k inner product search using branch and bound over columnar vectors (de Vries et al., 2002)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from streamlens.llm import arrays

_DIMENSION_BLOCKS = 8
_PAIR_BATCH_SIZE = 1 << 19
_COMPONENT_BATCH_SIZE = 1 << 16
# Above this fraction of unpruned pairs, a dense matrix product is cheaper than scoring pairs individually.
_DENSITY_THRESHOLD = 1 / 16
# Candidates are split round-robin into this many groups per rank, so that few of the top k share a group.
_GROUPS_PER_RANK = 4
# Relative margin that widens the bounds by far more than any floating-point rounding error.
_ROUNDING_MARGIN = 1e-5
# If the product of two norms is below this, no partial sum of the inner product overflows int64.
_MAX_SAFE_PRODUCT = 9e18
# Above this, the squared terms in the bounds could overflow a double.
_MAX_BOUNDED_VALUE = 1e140
# A score that overflows int64 is null, and is sorted by its signed byte length (`bytes`) and then by `digits`.
_RESULT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("query_id", "vec_id", "score", "bytes"), pa.int64()),
        "digits": pa.binary(),
    }
)


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantize `vec_id, embedding` to `vec_id, vector`, mapping each component x to floor(scale * x).

    Drops rows with a null id, a null vector, or a null or non-finite component. The integers are stored losslessly
    as doubles. Raises an error if scale * x overflows a double, which cannot happen for a 32-bit x.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        # Every double with a magnitude of at least 2 ** 53 is already an integer.
        floored = when(F.abs(scaled) < 2.0**53, floor(scaled).cast("double")).when(
            is_finite(scaled), scaled
        )
        return floored.otherwise(
            raise_error("A scaled component does not fit a double.")
        )

    def is_finite(x: Column) -> Column:
        return F.abs(x.cast("double")) < np.inf

    valid_embeddings = embeddings.where(
        col("vec_id").isNotNull() & forall("embedding", is_finite)
    )
    return valid_embeddings.select(
        col("vec_id").cast("long"),
        transform("embedding", quantize_component).alias("vector"),
    )


def search_top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 20, block_rows: int = 16_384
) -> DataFrame:
    """Return `query_id, rank, vec_id, score` for each query's top `k` candidates, excluding its own id.

    Both inputs must be in the format returned by `quantize`. They are hash-partitioned into blocks of about
    `block_rows`, and each pair of blocks is one task that emits `k` rows per query, so neither input has to fit in
    memory. Ties are broken by the smaller id, shorter vectors are zero-padded, rows are deduplicated, other columns
    are ignored, and empty input returns no rows. A score that overflows int64 is ranked exactly but returned as null.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    queries, candidates = (
        df.select("vec_id", "vector") for df in (queries, candidates)
    )
    block_counts = {
        "query_block": queries.count() // block_rows + 1,
        "candidate_block": candidates.count() // block_rows + 1,
    }

    def assign_block_pairs(
        df: DataFrame, hash_col: str, replicate_col: str
    ) -> DataFrame:
        bucketed = df.distinct().withColumn(
            hash_col, pmod(xxhash64("vec_id"), lit(block_counts[hash_col]))
        )
        return bucketed.withColumn(
            replicate_col,
            explode(
                sequence(lit(0).cast("long"), lit(block_counts[replicate_col] - 1))
            ),
        )

    query_blocks = assign_block_pairs(queries, "query_block", "candidate_block").toDF(
        "query_id", "query", *block_counts
    )
    candidate_blocks = assign_block_pairs(candidates, "candidate_block", "query_block")
    cogrouped = query_blocks.groupBy(*block_counts).cogroup(
        candidate_blocks.groupBy(*block_counts)
    )
    local_top_k = cogrouped.applyInArrow(
        lambda left, right: _search_cell(left, right, k),
        from_arrow_schema(_RESULT_SCHEMA),
    )
    sort_keys = *map(desc, ("bytes", "score", "digits")), "vec_id"
    rank = row_number().over(Window.partitionBy("query_id").orderBy(*sort_keys))
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _search_cell(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        columns = _to_columnar(
            pa.concat_arrays([*queries["query"].chunks, *candidates["vector"].chunks])
        )
        index = ColumnIndex(candidates["vec_id"].to_numpy(), columns[:, len(queries) :])
        ids = queries["query_id"].to_numpy()
        batch_size = max(_PAIR_BATCH_SIZE // len(candidates), 1)
        for batch in np.split(
            np.arange(len(ids)), range(batch_size, len(ids), batch_size)
        ):
            results.append(index.best(ids[batch], columns[:, batch], k))
    query_ids, vec_ids, scores = np.concatenate(results, axis=1)
    return pa.table(
        [
            query_ids.astype(np.int64),
            vec_ids.astype(np.int64),
            *_encode_sortable_scores(scores),
        ],
        schema=_RESULT_SCHEMA,
    )


def _encode_sortable_scores(scores: np.ndarray) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Encode arbitrary-precision integers as the sortable columns `score, bytes, digits`."""
    is_overflow = (scores < np.iinfo(np.int64).min) | (scores > np.iinfo(np.int64).max)
    signed_sizes = np.zeros(len(scores), np.int64)
    digits = np.full(len(scores), None)
    for i in np.flatnonzero(is_overflow):
        size = scores[i].bit_length() // 8 + 1
        signed_sizes[i], digits[i] = size if scores[i] > 0 else -size, scores[
            i
        ].to_bytes(size, "big", signed=True)
    int64_scores = np.where(is_overflow, 0, scores).astype(np.int64)
    return (
        pa.array(int64_scores, mask=is_overflow),
        pa.array(signed_sizes),
        pa.array(digits, pa.binary()),
    )


def _to_columnar(vectors: pa.Array) -> np.ndarray:
    """Return a matrix with one row per dimension and one column per vector, zero-padded to full dimension blocks."""
    lengths = vectors.value_lengths().to_numpy()
    vector_idx, dimension_idx = arrays.expand_counts(lengths)
    columns = np.zeros(
        (
            max(-(-lengths.max() // _DIMENSION_BLOCKS), 1) * _DIMENSION_BLOCKS,
            len(vectors),
        )
    )
    columns[dimension_idx, vector_idx] = vectors.flatten().to_numpy()
    return columns


def _clip(columns: np.ndarray, limit: float = _MAX_BOUNDED_VALUE) -> np.ndarray:
    return np.clip(columns, -limit, limit)


def _to_int64(vectors: np.ndarray) -> np.ndarray:
    return _clip(vectors, _MAX_SAFE_PRODUCT).astype(np.int64)


class ColumnIndex:
    """Columnar candidate index, with dimensions in descending sum-of-squares order and residual norms per block."""

    def __init__(self, ids: np.ndarray, columns: np.ndarray):
        self._ids = ids
        self._order = np.argsort(-np.square(_clip(columns)).sum(axis=1))
        self._lengths = np.linalg.norm(_clip(columns), axis=0)
        self._largest = np.abs(columns).max()
        self._blocks, self._remaining = self._in_blocks(_clip(columns[self._order]))
        # Row-major copy for fetching the few candidates that are scored in full.
        self._rows = np.ascontiguousarray(columns[self._order].T)
        # The block after which pruning starts. It advances until the bounds prune most pairs.
        self._first_cut = 0
        self._heads = self._with_rest(self._blocks, self._remaining, 0)

    def best(self, query_ids: np.ndarray, columns: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top `k` candidates as three rows: query ids, candidate ids and exact scores."""
        query_idx, candidate_idx = self.survivors(query_ids, columns, k)
        scores = self._scores(columns[self._order], query_idx, candidate_idx)
        sort_order = np.lexsort((self._ids[candidate_idx], -scores, query_idx))
        top_idx = sort_order[arrays.expand_counts(np.bincount(query_idx))[1] < k]
        return np.stack(
            [
                query_ids[query_idx[top_idx]],
                self._ids[candidate_idx[top_idx]],
                scores[top_idx],
            ]
        )

    def survivors(
        self, query_ids: np.ndarray, columns: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and candidate indices of the pairs that remain after pruning.

        The unprocessed dimensions can add at most the product of the two residual norms (Cauchy-Schwarz). A pair is
        pruned once this upper bound falls below a score that `k` candidates are known to reach.
        """
        queries = columns[self._order]
        if max(self._largest, np.abs(queries).max()) > _MAX_BOUNDED_VALUE:
            return np.nonzero(query_ids[:, None] != self._ids)
        blocks, residual_norms = self._in_blocks(queries)
        for last_block in range(self._first_cut, _DIMENSION_BLOCKS):
            if last_block > self._first_cut:
                self._first_cut, self._heads = last_block, self._with_rest(
                    self._blocks, self._remaining, last_block
                )
            bounds = self._with_rest(blocks, residual_norms, last_block).T @ self._heads
            thresholds = self._reached_by_leaders(query_ids, queries, bounds, k)
            keep_mask = bounds >= thresholds[:, None]
            if np.count_nonzero(keep_mask) <= _DENSITY_THRESHOLD * keep_mask.size:
                break
        query_idx, candidate_idx = np.divmod(np.flatnonzero(keep_mask), len(self._ids))
        ids_differ = query_ids[query_idx] != self._ids[candidate_idx]
        query_idx = query_idx[ids_differ]
        candidate_idx = candidate_idx[ids_differ]
        partial_scores = (
            bounds[query_idx, candidate_idx]
            - residual_norms[last_block][query_idx]
            * self._remaining[last_block][candidate_idx]
        )
        for block in range(last_block + 1, _DIMENSION_BLOCKS):
            partial_scores += np.einsum(
                "dp,dp->p",
                blocks[block].take(query_idx, 1),
                self._blocks[block].take(candidate_idx, 1),
            )
            keep_mask = (
                partial_scores
                + residual_norms[block][query_idx]
                * self._remaining[block][candidate_idx]
                >= thresholds[query_idx]
            )
            query_idx = query_idx[keep_mask]
            candidate_idx = candidate_idx[keep_mask]
            partial_scores = partial_scores[keep_mask]
        return query_idx, candidate_idx

    def _scores(
        self, queries: np.ndarray, query_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> np.ndarray:
        """Compute each pair's exact score, in int64 where the norms allow and in arbitrary precision otherwise."""
        pairs = self._pairs(_to_int64(queries), query_idx, candidate_idx)
        scores = np.concatenate(
            [np.vecdot(left, _to_int64(right)) for left, right in pairs]
        )
        may_overflow = (
            np.linalg.norm(_clip(queries), axis=0)[query_idx]
            * self._lengths[candidate_idx]
            >= _MAX_SAFE_PRODUCT
        )
        if may_overflow.any():
            query_idx, candidate_idx, to_int = (
                query_idx[may_overflow],
                candidate_idx[may_overflow],
                np.frompyfunc(int, 1, 1),
            )
            products = (
                to_int(left[query_idx]) * to_int(right[candidate_idx])
                for left, right in zip(queries, self._rows.T)
            )
            scores = scores.astype(object)
            scores[may_overflow] = sum(products)
        return scores

    def _reached_by_leaders(
        self, query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a lower bound on each query's k-th best score, excluding self-matches, minus a rounding margin.

        Only the candidate with the highest upper bound in each group is scored, which takes one pass over the
        bounds and avoids sorting them.
        """
        if len(self._ids) <= k:
            return np.full(len(bounds), -np.inf)
        n_groups = min(_GROUPS_PER_RANK * k, len(self._ids))
        grouped_bounds = bounds[:, : len(self._ids) // n_groups * n_groups].reshape(
            len(bounds), -1, n_groups
        )
        best_idx = grouped_bounds.argmax(axis=1) * n_groups + np.arange(n_groups)
        pairs = self._pairs(
            queries, np.arange(len(bounds)).repeat(n_groups), best_idx.ravel()
        )
        scores = np.concatenate(
            [np.vecdot(left, right) for left, right in pairs]
        ).reshape(best_idx.shape)
        scores = (
            scores
            - _ROUNDING_MARGIN
            * np.linalg.norm(queries, axis=0)[:, None]
            * self._lengths[best_idx]
        )
        return np.sort(
            np.where(self._ids[best_idx] == query_ids[:, None], -np.inf, scores)
        )[:, -k]

    def _pairs(
        self, queries: np.ndarray, query_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of query and candidate vectors, with one row per pair."""
        query_rows = np.ascontiguousarray(queries.T)
        batch_size = max(_COMPONENT_BATCH_SIZE // len(queries), 1)
        for batch in np.split(
            np.arange(len(query_idx)), range(batch_size, len(query_idx), batch_size)
        ):
            yield query_rows[query_idx[batch]], self._rows[candidate_idx[batch]]

    @staticmethod
    def _with_rest(
        blocks: np.ndarray, residual_norms: np.ndarray, last_block: int
    ) -> np.ndarray:
        """Stack the blocks through `last_block` with the residual norm, so inner products give score upper bounds."""
        return np.vstack([*blocks[: last_block + 1], residual_norms[last_block]])

    @staticmethod
    def _in_blocks(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        blocks = columns.astype(float).reshape(_DIMENSION_BLOCKS, -1, columns.shape[1])
        suffix_norms = np.sqrt(np.square(blocks).sum(axis=1)[::-1].cumsum(axis=0)[::-1])
        return (
            blocks,
            np.vstack([suffix_norms[1:], np.zeros(columns.shape[1])])
            + _ROUNDING_MARGIN * suffix_norms[0],
        )
