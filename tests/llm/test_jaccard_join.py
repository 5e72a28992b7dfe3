"""Test the parity-sketch join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streamlens.llm import arrays, parity_sketch
from streamlens.llm.jaccard_join import (
    SimilarityConfig,
    find_similar_pairs,
    find_similarity_components,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    index_by_id,
    apply_random_edits,
    generate_words,
    generate_corpus_with_duplicates,
    with_conflicting_columns,
    split_words,
)


def extract_shingles(text, shingle_size):
    words = tuple(split_words((text or "").encode().lower().decode()))
    return frozenset(
        words[pos : pos + shingle_size]
        for pos in range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    )


def brute_force(rows, config):
    shingle_sets = {
        doc_id: extract_shingles(text, config.words) for doc_id, text in sorted(rows)
    }
    pairs = (
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a] and shingle_sets[b]
    )
    similarities = {
        (a, b): Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    }
    edges = {
        pair: float(jaccard)
        for pair, jaccard in similarities.items()
        if jaccard >= config.ratio
    }
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in edges:
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in labels.items()
        }
    return shingle_sets, edges, labels


def generate_near_duplicates(seed):
    """Generate a corpus with borderline near duplicates, a chain of small edits and a pair exactly at each threshold."""
    rng = random.Random(seed)
    base_words = generate_words(rng, 120)
    edit_chain = [generate_words(rng, 80)]
    boundary_words = generate_words(rng, 104, vocabulary=10**6)
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = [
        apply_random_edits(rng, base_words, rng.randrange(1, 7)) for _ in range(90)
    ] + edit_chain
    texts += [
        boundary_words,
        boundary_words[:84],
        boundary_words[::-1][:103],
        boundary_words[::-1][:88],
    ]
    ids = rng.sample(range(20_000, 30_000), len(texts))
    return generate_corpus_with_duplicates(seed) + [
        (doc_id, " ".join(words)) for doc_id, words in zip(ids, texts)
    ]


@settings(deadline=None)
@given(
    st.integers(1, 600),
    st.integers(0, 10**6),
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
def test_similar_sets_share_a_block_key_after_pruning(num_shared, seed, threshold):
    num_differing = int(num_shared / threshold) - num_shared
    hashes = arrays.mix64(np.arange(num_shared + num_differing) + (seed << 20))
    split = seed % (num_differing + 1)
    hash_sets = np.sort(hashes[: num_shared + split]), np.sort(
        np.delete(hashes, np.arange(num_shared, num_shared + split))
    )
    bands = parity_sketch.SizeBands(threshold)
    left_keys, right_keys = (
        {
            key
            for _, keys, num_skippable in bands.sketches(hash_set)
            for key in sorted(keys)[num_skippable:]
        }
        for hash_set in hash_sets
    )
    sketches = parity_sketch.folded_sketches(hash_sets)
    assert (
        left_keys & right_keys
        and np.bitwise_count(sketches[0] ^ sketches[1]).sum() <= num_differing
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(4, 0.85), SimilarityConfig(5, 0.8, tile_shingles=4000)],
    ids=str,
)
def test_connected_components_match_brute_force(spark, similarity):
    rows = generate_near_duplicates(seed=similarity.words)
    shingle_sets, _, labels = brute_force(rows, similarity)
    documents_df = with_conflicting_columns(
        spark.createDataFrame([*rows, (None, "no id")], DOCUMENTS_SCHEMA)
    )
    actual = index_by_id(find_similarity_components(documents_df, similarity))
    assert {doc_id: row[1:] for doc_id, row in actual.items()} == {
        i: (len(shingle_sets[i]), labels[i]) for i in shingle_sets
    }


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = generate_near_duplicates(seed=9)
    config = SimilarityConfig(tile_shingles=6000)
    shingle_sets, edges, _ = brute_force(rows, config)
    representatives = {
        doc_id: (
            min(i for i in shingle_sets if shingle_sets[i] == shingles)
            if shingles
            else doc_id
        )
        for doc_id, shingles in shingle_sets.items()
    }
    pairs_df, members_df = find_similar_pairs(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), config
    )
    assert {
        doc_id: row.representative for doc_id, row in index_by_id(members_df).items()
    } == representatives
    expected = [
        (a, b, jaccard)
        for (a, b), jaccard in edges.items()
        if representatives[a] == a and representatives[b] == b
    ]
    assert sorted(map(tuple, pairs_df.collect())) == sorted(expected)


def test_handles_empty_table_and_duplicate_rows(spark):
    assert (
        find_similarity_components(
            spark.createDataFrame([], DOCUMENTS_SCHEMA)
        ).collect()
        == []
    )
    long_text = " ".join(generate_words(random.Random(1), 100_000, vocabulary=10**6))
    rows = [
        (5, "a b"),
        (5, "a b"),
        (3, "A  B"),
        (1, None),
        (2, None),
        (8, long_text),
        (7, long_text + " end"),
    ]
    actual = sorted(
        map(
            tuple,
            find_similarity_components(
                spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
            ).collect(),
        )
    )
    assert actual == [
        (1, 0, 1),
        (2, 0, 2),
        (3, 1, 3),
        (5, 1, 3),
        (5, 1, 3),
        (7, 99_997, 7),
        (8, 99_996, 7),
    ]
