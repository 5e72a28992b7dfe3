"""Test benchmark matching against a brute-force comparison of every window with every item."""

import random
import re
from collections import Counter
from itertools import takewhile
from math import ceil, log

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from streamlens.llm import corpus, decontamination, queries
from streamlens.llm.decontamination import MatchConfig, find_contamination
from streamlens.sources import staging
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    index_by_id,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def extract_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(words, words[1:], words[2:]))


def brute_force(spark, documents, benchmark, config):
    items = {
        item_id: Counter(extract_shingles(text))
        for item_id, text in benchmark
        if extract_shingles(text)
    }
    item_frequencies = Counter(shingle for item in items.values() for shingle in item)
    weights = {
        shingle: ceil(1000 / (1 + log(n))) for shingle, n in item_frequencies.items()
    }
    hashed_df = spark.createDataFrame(
        list(weights), "a string, b string, c string"
    ).select("*", xxhash64("a", "b", "c"))
    bit_weights = {
        row[:3]: weights[row[:3]] * (2 * (row[3] >> np.arange(64) & 1) - 1)
        for row in hashed_df.collect()
    }

    def compute_simhash(counts):
        return (
            sum(
                n * bit_weights[shingle]
                for shingle, n in counts.items()
                if shingle in bit_weights
            )
            > 0
        )

    def sum_weights(counts):
        return sum(n * weights.get(shingle, 1000) for shingle, n in counts.items())

    best_matches = {}
    for doc_id, text in documents:
        doc_shingles = extract_shingles(text)
        candidates = {
            item_id: item
            for item_id, item in items.items()
            if not item.keys().isdisjoint(doc_shingles)
        }
        for start in (
            pos for pos, shingle in enumerate(doc_shingles) if shingle in weights
        ):
            for item_id, item in candidates.items():
                window = Counter(doc_shingles[start : start + item.total()])
                window["beyond the end"] = item.total() - window.total()
                similarity = sum_weights(window & item) / sum_weights(window | item)
                if (
                    similarity >= config.min_similarity
                    and similarity > best_matches.get((doc_id, item_id), (0,))[0]
                ):
                    hamming = int(
                        (compute_simhash(window) != compute_simhash(item)).sum()
                    )
                    if config.radius is None or hamming <= config.radius:
                        best_matches[doc_id, item_id] = (
                            similarity,
                            hamming,
                            start,
                            item.total() + 2,
                        )
    return best_matches


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(radius=14)])
@pytest.mark.parametrize("broadcast_rows", [0, corpus.BROADCAST_ROWS])
def test_matches_equal_brute_force(spark, monkeypatch, broadcast_rows, matching):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(broadcast_rows)
    instruction = generate_words(rng, 8)
    items = [
        instruction * (n % 2) + generate_words(rng, rng.randrange(8, 50))
        for n in range(12)
    ] + [["la"] * 9]
    benchmark = [
        *enumerate(map(" ".join, items)),
        (20, None),
        (21, "too short"),
        (22, " ".join(items[0])),
    ]
    texts = [
        None,
        "",
        " ".join(instruction),
        ", ".join(items[2]).upper(),
        " ".join(items[4][:-2]),
        "la " * 1100,
    ]
    for prefix_length in [*range(1000, 1030, 3), *range(70)]:
        words = (
            generate_words(rng, prefix_length)
            + apply_random_edits(rng, rng.choice(items), rng.randrange(5))
            + generate_words(rng, prefix_length % 7)
        )
        texts.append(" ".join(words))
    documents = list(enumerate(texts))

    actual = find_contamination(
        with_conflicting_columns(
            spark.createDataFrame(
                [*documents, documents[3], (None, texts[3])], DOCUMENTS_SCHEMA
            )
        ),
        with_conflicting_columns(
            spark.createDataFrame(
                [*benchmark, benchmark[1], (None, texts[2])], BENCHMARK_SCHEMA
            )
        ),
        matching,
    ).collect()
    expected = brute_force(spark, documents, benchmark, matching)
    assert sorted((row[:2], row[2:]) for row in actual) == sorted(expected.items())
    assert (
        expected[3, 2][:2] == (1.0, 0)
        and max(match[1] for match in expected.values()) > 10
    )


def generate_near_duplicate_items(all_shingles_vote):
    """Return documents and a benchmark, where each document contains a lightly edited copy of the item with its ID."""
    # All items and edits are synthetic.
    rng = random.Random(5)
    documents = []
    benchmark = []
    for item_id, (length, num_edits) in enumerate([(15, 1), (39, 3), (59, 4)] * 30):
        words = generate_words(rng, length)
        benchmark.append((item_id, " ".join(words)))
        for pos in range(5, 5 + 9 * num_edits, 9):
            words[pos] = f"changed{item_id}"
            if all_shingles_vote:
                benchmark.append(
                    (
                        -len(benchmark),
                        " ".join(words[pos - 2 : pos + 3] + generate_words(rng, 9)),
                    )
                )
        documents.append(
            (item_id, " ".join(generate_words(rng, 4) + words + generate_words(rng, 4)))
        )
    return documents, benchmark


@pytest.mark.parametrize("all_shingles_vote", [False, True])
def test_finds_all_items_meeting_similarity_threshold(spark, all_shingles_vote):
    documents, benchmark = generate_near_duplicate_items(all_shingles_vote)
    actual_df = find_contamination(
        spark.createDataFrame(documents, DOCUMENTS_SCHEMA),
        spark.createDataFrame(benchmark, BENCHMARK_SCHEMA),
    )
    expected = brute_force(spark, documents, benchmark, MatchConfig(radius=None))
    assert sorted(expected) == [(doc_id, doc_id) for doc_id, _ in documents]
    assert max(match[1] for match in expected.values()) > 14
    assert sorted((row[:2], row[2:]) for row in actual_df.collect()) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("broadcast_rows", [0, corpus.BROADCAST_ROWS])
def test_duplicate_passages_match_all_items_at_correct_offsets(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    first_item = "which of these made up answers is right"
    second_item = "name the longest river on an invented map"
    prefix_lengths = dict(enumerate([0, 5, 1024, 1029] * 150))
    rows = [
        (doc_id, f"filler{doc_id} " * prefix_length + f"{first_item} or {second_item}")
        for doc_id, prefix_length in prefix_lengths.items()
    ]
    benchmark_df = spark.createDataFrame(
        [(1, first_item), (2, second_item)], BENCHMARK_SCHEMA
    )
    actual_df = find_contamination(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), benchmark_df
    )
    item_offsets = [(1, 0), (2, 9)]
    expected = [
        (doc_id, item_id, 1.0, 0, prefix_length + offset, 8)
        for doc_id, prefix_length in prefix_lengths.items()
        for item_id, offset in item_offsets
    ]
    assert sorted(actual_df.collect()) == expected


def extract_broadcast_subplans(plan):
    """Yield the subtree under each BroadcastExchange in a printed query plan."""
    lines = plan.splitlines()
    for index, line in enumerate(lines):
        if (indent := line.find("BroadcastExchange")) >= 0:
            yield "\n".join(
                takewhile(re.compile(f"[ :]{{{indent}}}").match, lines[index + 1 :])
            )


@pytest.mark.parametrize("broadcast_rows", [0, corpus.BROADCAST_ROWS])
def test_exploded_rows_are_never_broadcast(spark, monkeypatch, capsys, broadcast_rows):
    original_write = staging._written

    def explain_and_write(df, path):
        df.explain()
        return original_write(df, path)

    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(staging, "_written", explain_and_write)
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    documents, benchmark = generate_near_duplicate_items(all_shingles_vote=False)
    actual_df = find_contamination(
        spark.createDataFrame(documents, DOCUMENTS_SCHEMA),
        spark.createDataFrame(benchmark, BENCHMARK_SCHEMA),
    )
    plans = capsys.readouterr().out
    assert "Generate" in plans and not any(
        "Generate" in subplan for subplan in extract_broadcast_subplans(plans)
    )
    assert actual_df.count() == len(documents)
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == original_threshold


def test_unmatched_items_generate_no_windows(spark, monkeypatch):
    original_window_fingerprints = decontamination._window_fingerprints
    window_sizes = set()

    def fingerprint_and_record_sizes(*args):
        windows_df = original_window_fingerprints(*args)
        window_sizes.update(row.size for row in windows_df.collect())
        return windows_df

    monkeypatch.setattr(
        decontamination, "_window_fingerprints", fingerprint_and_record_sizes
    )
    # Generate one synthetic item of each length, with no words in common.
    items = {
        length: " ".join(f"item{length}word{pos}" for pos in range(length))
        for length in range(10, 50)
    }
    documents_df = spark.createDataFrame(
        [(1, f"see {items[40]} or {items[12]}")], DOCUMENTS_SCHEMA
    )
    actual_df = find_contamination(
        documents_df, spark.createDataFrame(list(items.items()), BENCHMARK_SCHEMA)
    )
    assert sorted(actual_df.collect()) == [
        (1, 12, 1.0, 0, 42, 12),
        (1, 40, 1.0, 0, 1, 40),
    ]
    assert window_sizes == {10, 38}


def test_handles_empty_tables_and_very_long_text(spark):
    item = "which of these made up answers is the right one"
    documents_df = spark.createDataFrame(
        [(1, " ".join(generate_words(random.Random(1), 300_000)) + " " + item)],
        DOCUMENTS_SCHEMA,
    )
    benchmark_df = spark.createDataFrame([(7, item)], BENCHMARK_SCHEMA)
    assert find_contamination(documents_df, benchmark_df).collect() == [
        (1, 7, 1.0, 0, 300_000, 10)
    ]
    assert find_contamination(documents_df.limit(0), benchmark_df).collect() == []
    assert find_contamination(documents_df, benchmark_df.limit(0)).collect() == []


def test_query_flags_contaminated_documents(spark, sample_dir):
    items = {
        row.item_id: set(extract_shingles(row.text))
        for row in corpus.read(spark, sample_dir, "benchmark").collect()
    }
    actual = index_by_id(queries.benchmark_contamination(spark, sample_dir))
    for doc_id, document in index_by_id(
        corpus.read(spark, sample_dir, "documents")
    ).items():
        doc_shingles = set(extract_shingles(document.text))
        assert actual[doc_id].item_ids == sorted(
            item_id
            for item_id, item in items.items()
            if len(item & doc_shingles) > 0.8 * len(item)
        )
    assert any(row.contaminated for row in actual.values())
