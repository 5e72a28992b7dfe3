"""Tests comparing top-k vector search with brute-force pairwise scoring."""

import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from streamlens.llm import corpus, queries, top_k
from tests.llm.corpora import with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force(rows, is_query, k):
    vectors = {
        vec_id: [math.floor(64 * x) for x in embedding] for vec_id, embedding in rows
    }
    expected = []
    for query_id in filter(is_query, vectors):
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], v)), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        expected += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(
        (*row[:3], row[3] if -(2**63) <= row[3] < 2**63 else None) for row in expected
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = (
        corpus.read(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert sorted(queries.nearest_vectors(spark, sample_dir).collect()) == brute_force(
        rows, lambda i: i % 20 == 0, 20
    )


@pytest.mark.parametrize(("k", "block_rows"), [(3, 150), (500, 1000)])
def test_handles_ties_and_ragged_or_invalid_vectors(spark, k, block_rows):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 11)) * 0.6 ** np.arange(11)).tolist()
    vectors += [vectors[0]] * 100 + [
        [0.0] * 11,
        [],
        [1.0],
        [-0.001] * 20,
        [3e7, 1 / 64],
        [3e7, 2 / 64],
    ]
    valid_rows = [*enumerate(vectors, -40), (904, [1e30])]
    invalid_rows = [
        (None, [1.0]),
        (900, None),
        (901, [1.0, None]),
        (902, [math.nan]),
        (903, [-math.inf]),
    ]
    quantized = top_k.quantize(
        with_conflicting_columns(
            spark.createDataFrame(
                valid_rows + valid_rows[:5] + invalid_rows, EMBEDDINGS_SCHEMA
            )
        )
    )
    actual = top_k.search_top_k(
        quantized, with_conflicting_columns(quantized), k, block_rows
    )
    assert sorted(actual.collect()) == brute_force(valid_rows, lambda _: True, k)


@pytest.mark.parametrize(
    ("k", "block_rows", "largest"), [(3, 1000, 3e38), (3, 30, 1e300), (100, 30, 3e38)]
)
def test_large_magnitude_vectors_are_ranked_exactly(spark, k, block_rows, largest):
    vectors = np.random.default_rng(3).normal(size=(60, 3)).tolist() + [
        [0.0],
        [1 / 64],
        [1.0, -1.0, 1.0],
    ]
    for component in (5e7, -5e7, 2.0**57, -(2.0**57), 1e20, largest, -largest):
        vectors += [
            [component],
            [component, component, 1 / 64],
            [component, component, 2 / 64],
            [component, -component, 1.0],
        ]
    rows = list(enumerate(vectors))
    quantized = top_k.quantize(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    assert sorted(
        top_k.search_top_k(quantized, quantized, k, block_rows).collect()
    ) == brute_force(rows, lambda _: True, k)


def test_quantize_raises_on_overflow(spark):
    with pytest.raises(SparkRuntimeException, match="does not fit a double"):
        top_k.quantize(
            spark.createDataFrame([(0, [1e308])], EMBEDDINGS_SCHEMA)
        ).collect()


def test_bounds_prune_nearly_all_candidates():
    columns = np.random.default_rng(2).integers(-20, 20, (64, 4000))
    query_indices, _ = top_k.ColumnIndex(np.arange(4000), columns).survivors(
        np.arange(10), columns[:, :10], 20
    )
    assert 10 * 20 <= len(query_indices) < 10 * 60


def test_later_batches_skip_ineffective_pruning_passes(monkeypatch):
    passes_per_batch = []
    original_method = top_k.ColumnIndex._reached_by_leaders

    def count_calls(*args):
        passes_per_batch[-1] += 1
        return original_method(*args)

    monkeypatch.setattr(top_k.ColumnIndex, "_reached_by_leaders", count_calls)
    columns = np.random.default_rng(2).integers(-20, 20, (64, 4000))
    index = top_k.ColumnIndex(np.arange(4000), columns)
    for batch in np.split(np.arange(200), 20):
        passes_per_batch.append(0)
        index.best(batch, columns[:, batch], 20)
    assert passes_per_batch[0] > 1 and sum(passes_per_batch) < len(passes_per_batch) + 8


@pytest.mark.parametrize(
    ("count", "decay"), [(6, 1.0), (19, 1.0), (47, 1.0), (1003, 1.0), (1003, 0.7)]
)
def test_batched_search_is_exact_with_duplicates_and_zero_vectors(count, decay):
    rng = np.random.default_rng(4)
    columns = np.floor(
        rng.normal(size=(24, count))
        * rng.lognormal(3, size=count)
        * decay ** np.arange(24)[:, None]
    )
    columns[:, ::20], columns[:, count // 2] = columns[:, [1]], 0
    ids = rng.integers(0, count // 2, count)
    index = top_k.ColumnIndex(ids, columns)
    for batch in np.array_split(np.arange(count), 5):
        expected = []
        for query_id, scores in zip(ids[batch], columns[:, batch].T @ columns):
            ranked = np.lexsort((ids, -scores))
            expected += [
                [query_id, ids[i], scores[i]]
                for i in ranked[ids[ranked] != query_id][:5]
            ]
        assert index.best(ids[batch], columns[:, batch], 5).T.tolist() == expected


def test_returns_no_rows_for_empty_input_or_self_match(spark):
    single_vector = top_k.quantize(
        spark.createDataFrame([(0, [1.0])], EMBEDDINGS_SCHEMA)
    )
    for query_vectors, candidates in [
        (single_vector, single_vector),
        (single_vector.limit(0), single_vector),
        (single_vector, single_vector.limit(0)),
    ]:
        assert top_k.search_top_k(query_vectors, candidates).collect() == []
