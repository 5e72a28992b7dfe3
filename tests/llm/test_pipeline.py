"""Tests for each stage of the corpus pipeline on synthetic documents."""

import hashlib
import random

import pytest

import corpus_pipeline
from streamlens.llm import bpe, corpus
from streamlens.sources.staging import keep
from tests.llm.corpora import with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_text(seed, length=120):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["ka", "lo", "mi", "tur", "sen", "da"], k=3))
        for _ in range(length)
    )


BENCHMARK_ITEM = generate_text("item", 25)
TEXTS = {
    1: generate_text(1),
    2: generate_text(1),
    3: generate_text(1) + " kalomi",
    4: f"{generate_text(4)} {BENCHMARK_ITEM} {generate_text(5)}",
    5: generate_text(6) + " made.up@example.org",
    6: "совсем другой язык " * 9,
    7: None,
    8: "",
    9: generate_text(9, 50_000),
}


def write_data_dir(spark, data_dir, rows):
    with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    ).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        (doc_id, text, None if doc_id == 6 else "xx", None, len(text or ""))
        for doc_id, text in TEXTS.items()
    ]
    return write_data_dir(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*rows, rows[0], (None, generate_text(10), "xx", "a", 1)],
    )


def test_each_stage_produces_expected_output(spark, folder):
    docs = original = corpus.read(spark, folder, "documents")
    expected_ids_per_stage = [[1, 1, 2, 3, 4, 5, 9], [1, 4, 5, 9], [1, 5, 9], [1, 5, 9]]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_per_stage):
        docs = keep(stage(spark, docs, folder))
        assert docs.dtypes == original.dtypes
        assert sorted(row.doc_id for row in docs.collect()) == expected_ids
        assert all(
            row.n_chars == len(row.text) and row.spans == "extra"
            for row in docs.collect()
        )

    decoded = bpe.decode(
        corpus_pipeline.encode_tokens(spark, docs, folder), bpe.read_ranks()
    ).collect()
    expected_texts = {1: TEXTS[1], 5: generate_text(6) + " [EMAIL]", 9: TEXTS[9]}
    assert {row.doc_id: row.decoded.decode() for row in decoded} == expected_texts
    assert all(
        row.text_sha256 == hashlib.sha256(row.decoded).hexdigest() for row in decoded
    )


def test_empty_corpus(spark, tmp_path):
    tokens = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, []))
    assert (
        tokens.columns == ["doc_id", "n_tokens", "token_ids", "text_sha256"]
        and tokens.collect() == []
    )
