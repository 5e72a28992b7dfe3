"""Tests comparing word- and byte-level substring deduplication, and their indexes, with brute force."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streamlens.llm import arrays, corpus, shards
from streamlens.llm.fm_index import FMIndex
from streamlens.llm.substring_dedup import remove_repeated_passages
from streamlens.llm.suffix_dedup import remove_repeated_bytes
from streamlens.llm.suffix_sort import sort_suffixes
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    index_by_id,
    generate_words,
    generate_corpus_with_duplicates,
    with_conflicting_columns,
    split_words,
)


def remove_spans(items, starts, length):
    removed_positions = {
        pos for start in starts for pos in range(start, start + length)
    }
    runs = [
        list(run)
        for is_removed, run in groupby(
            range(len(items)), removed_positions.__contains__
        )
        if is_removed
    ]
    remaining = [item for pos, item in enumerate(items) if pos not in removed_positions]
    return (
        len(items),
        len(removed_positions),
        [(run[0], run[-1] + 1) for run in runs],
        remaining,
    )


def without_earlier_passages(rows, length):
    first_seen, expected = {}, {}
    for doc_id, text in sorted(rows):
        words = tuple(split_words(text))
        positions = range(len(words) - length + 1)
        duplicate_starts = [
            pos
            for pos in positions
            if first_seen.setdefault(words[pos : pos + length], (doc_id, pos))
            != (doc_id, pos)
        ]
        *stats, remaining = remove_spans(words, duplicate_starts, length)
        expected[doc_id] = (*stats, " ".join(remaining))
    return expected


def without_repeated_bytes(rows, length):
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    counts = Counter(
        text[pos : pos + length]
        for text in texts.values()
        for pos in range(len(text) - length + 1)
    )
    expected = {}
    for doc_id, text in texts.items():
        *stats, remaining = remove_spans(
            text,
            [pos for pos in range(len(text)) if counts[text[pos : pos + length]] > 1],
            length,
        )
        expected[doc_id] = (*stats, bytes(remaining))
    return expected


def index_results_by_id(rows):
    return {
        doc_id: (row[1], row.n_removed, list(map(tuple, row.spans)), row.kept)
        for doc_id, row in index_by_id(rows).items()
    }


OPERATORS = [
    pytest.param(remove_repeated_passages, without_earlier_passages, 20, id="words"),
    pytest.param(remove_repeated_bytes, without_repeated_bytes, 200, id="bytes"),
]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 255]), min_size=1, max_size=200).map(bytes),
    st.integers(9, 250),
)
def test_suffixes_are_sorted_to_requested_depth(text, depth):
    suffix_array = sort_suffixes(
        arrays.sliding_uint64(np.frombuffer(text, np.uint8), ">").astype(np.uint64),
        8,
        depth,
    )
    prefixes = [text[pos : pos + depth].ljust(depth, b"\0") for pos in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )


def test_suffix_sort_reuses_buckets_refined_in_earlier_groups():
    rng = random.Random(1)
    chunks = [bytes(rng.choices(b"abc", k=300)) for _ in range(40)]
    text = b"".join(rng.choices(chunks, k=400))
    suffix_array = sort_suffixes(
        arrays.sliding_uint64(np.frombuffer(text, np.uint8), ">").astype(np.uint64),
        8,
        200,
    )
    prefixes = [text[pos : pos + 200] for pos in suffix_array]
    assert prefixes == sorted(prefixes)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([0, 1, 1, 1, 2, 5, 6, 7, 9]), min_size=1, max_size=150
    ).map(bytes),
    st.lists(st.sampled_from([0, 1, 1, 1, 2, 3, 5, 12]), min_size=1, max_size=30).map(
        bytes
    ),
    st.integers(1, 2),
)
def test_matching_statistics_match_brute_force(text, query, min_occurrences):
    query += text[-12:]
    index = FMIndex(np.frombuffer(text, np.uint8), 6)
    ends = np.arange(len(query) + 1)
    lengths, _ = index.matching_statistics(
        np.frombuffer(query, np.uint8), ends, min_occurrences
    )

    def has_min_occurrences(substring):
        return (
            not substring
            or sum(text.startswith(substring, pos) for pos in range(len(text)))
            >= min_occurrences
        )

    assert list(lengths) == [
        max(
            n
            for n in range(min(end, 6) + 1)
            if has_min_occurrences(query[end - n : end])
        )
        for end in ends
    ]


def test_index_of_skewed_text_is_smaller_than_fixed_width_codes():
    text = np.unique(np.random.default_rng(0).zipf(1.3, 200_000), return_inverse=True)[
        1
    ]
    assert FMIndex(text, 20).nbytes * 8 < len(text) * int(text.max()).bit_length()


@pytest.mark.parametrize(("operator", "brute_force", "length"), OPERATORS)
def test_deduplication_matches_brute_force(spark, operator, brute_force, length):
    rows = generate_corpus_with_duplicates(seed=1)
    documents = with_conflicting_columns(
        spark.createDataFrame([*rows, (None, rows[3][1])], DOCUMENTS_SCHEMA)
    )
    assert index_results_by_id(operator(documents)) == brute_force(rows, length)


@pytest.mark.parametrize(("operator", "brute_force", "length"), OPERATORS)
def test_splitting_hot_anchors_preserves_results(
    spark, operator, brute_force, length, monkeypatch
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", 3)
    rows = generate_corpus_with_duplicates(seed=2, size=120)
    actual = operator(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), length - 7, shard_bytes=600
    )
    assert index_results_by_id(actual) == brute_force(rows, length - 7)


def test_line_shared_by_all_documents_does_not_cause_oversized_shards(spark):
    rng = random.Random(3)
    shared_line = generate_words(rng, 19)
    rows = [
        (
            doc_id,
            " ".join(generate_words(rng, 15) + shared_line + generate_words(rng, 15)),
        )
        for doc_id in range(1500)
    ]
    texts = corpus.utf8_texts(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))

    def check_size_and_flag_duplicates(shard):
        assert len(shard.symbols) < 15_000
        return shard.copies > 1

    assert shards.with_covered_ranges(
        texts, shards.WindowConfig(20, True, 20_000), check_size_and_flag_duplicates
    ).count() == len(rows)


def test_fragmented_duplicate_passages_are_merged_into_few_ranges(spark):
    rng = random.Random(6)
    passage = generate_words(rng, 60)
    rows = [
        (doc_id, " ".join(generate_words(rng, 25) + passage + generate_words(rng, 25)))
        for doc_id in range(800)
    ]
    documents = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    window_config = shards.WindowConfig(200, False, 20_000)
    texts_with_ranges = shards.with_covered_ranges(
        corpus.utf8_texts(documents), window_config, lambda shard: shard.copies > 1
    )
    assert sum(len(row.covered) for row in texts_with_ranges.collect()) < 10 * len(rows)
    assert index_results_by_id(
        remove_repeated_bytes(documents, shard_bytes=20_000)
    ) == without_repeated_bytes(rows, 200)


@pytest.mark.parametrize(("operator", "brute_force", "length"), OPERATORS)
def test_very_long_text(spark, operator, brute_force, length):
    words = generate_words(random.Random(4), 90_000)
    rows = [(1, " ".join(words + words[500:600])), (2, " ".join(words[-20_000:]))]
    assert index_results_by_id(
        operator(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    ) == brute_force(rows, length)


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_table_and_null_text(spark, operator):
    assert operator(spark.createDataFrame([], DOCUMENTS_SCHEMA)).collect() == []
    assert [
        row[:4]
        for row in operator(
            spark.createDataFrame([(1, None)], DOCUMENTS_SCHEMA)
        ).collect()
    ] == [(1, 0, 0, [])]


def test_duplicate_rows(spark):
    text = " ".join(generate_words(random.Random(5), 60))
    documents = spark.createDataFrame([(1, text), (1, text), (1, "")], DOCUMENTS_SCHEMA)
    assert sorted(
        row.kept for row in remove_repeated_passages(documents).collect()
    ) == ["", text, text]
    assert [row.kept for row in remove_repeated_bytes(documents).collect()] == [b""] * 3


@pytest.mark.parametrize(("operator", "brute_force", "length"), OPERATORS)
def test_empty_text_with_duplicate_id_does_not_change_removed_count(
    spark, operator, brute_force, length
):
    rows = generate_corpus_with_duplicates(seed=1)
    documents = spark.createDataFrame(
        [*rows, *((doc_id, "") for doc_id, _ in rows)], DOCUMENTS_SCHEMA
    )
    removed_counts = operator(documents).groupBy("doc_id").max("n_removed")
    assert dict(removed_counts.collect()) == {
        doc_id: row[1] for doc_id, row in brute_force(rows, length).items()
    }
