"""Test the pre-tokenizer against its reference regex, and the encoder against tiktoken."""

import hashlib
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from streamlens.llm import arrays, bpe, corpus, queries
from streamlens.llm.pretokenizer import Pretokenizer
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    index_by_id,
    generate_words,
    with_conflicting_columns,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [
    *"'' \n\t\x1c\x85\xa0　strevmldS09²Ⅷ.!é中😀́\x00",
    "'ll",
    "'re",
    "  ",
    "the",
]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
    min_size=1,
    max_size=6,
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def pretokenizer():
    return Pretokenizer()


def pretokenize(pretokenizer, texts):
    data, offsets = arrays.flatten(pa.array(texts))
    return arrays.binary_array(data, pretokenizer.piece_offsets(data, offsets))


@settings(deadline=None, max_examples=1000)
@given(EDGE_CASE_TEXTS)
def test_pretokenizer_matches_reference_regex(pretokenizer, texts):
    expected = [
        piece.encode()
        for text in texts
        for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]
    assert pretokenize(pretokenizer, texts).to_pylist() == expected


@pytest.mark.parametrize(
    ("pattern", "member"), [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\t")]
)
def test_character_classes_match_tiktoken_for_all_code_points(
    pretokenizer, pattern, member
):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    pieces = (
        pretokenize(pretokenizer, [member + character for character in characters])
        .cast(pa.string())
        .to_pylist()
    )
    assert (
        "".join(piece[1:] for piece in pieces)
        == bytes(matcher.encode_ordinary("".join(characters))).decode()
    )


def test_merging_with_small_cache_matches_tiktoken(pretokenizer, ranks, library):
    rng = random.Random(1)
    cache = bpe.MergeCache(bpe.Vocabulary(ranks), capacity=20)
    for alphabet in ["ab", "etaoin", "éü中", "01", "=-", "\n", "etaoin", "a"]:
        text = " ".join(
            "".join(rng.choices(alphabet, k=rng.choice([1, 3, 9, 63, 64, 300])))
            for _ in range(200)
        )
        assert cache.token_ids(
            pretokenize(pretokenizer, [text])
        ).tolist() == library.encode_ordinary(text)


def test_round_trip_preserves_edge_case_rows(spark, ranks, library):
    texts = [
        None,
        "",
        " ",
        "<|endoftext|> isn't special",
        "x" * 20_000,
        " ".join(generate_words(random.Random(2), 300_000)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    documents_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    )
    actual = bpe.decode(bpe.encode(documents_df, ranks), ranks).collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(actual, rows):
        ids = library.encode_ordinary(text or "")
        assert (row.n_tokens, row.token_ids, row.decoded) == (
            len(ids),
            ids,
            (text or "").encode(),
        )
        assert (
            row.token_ends
            == np.cumsum(
                [len(token) for token in library.decode_tokens_bytes(ids)]
            ).tolist()
        )


def test_handles_empty_table_invalid_utf8_and_unknown_token_ids(spark, ranks, library):
    assert (
        bpe.decode(
            bpe.encode(spark.createDataFrame([], DOCUMENTS_SCHEMA), ranks), ranks
        ).collect()
        == []
    )
    invalid_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF' AS STRING) AS text")
    assert bpe.encode(invalid_df, ranks).first().token_ids == library.encode_ordinary(
        "a�"
    )
    token_ids_df = spark.createDataFrame(
        [(None,), ([ranks[b"a"], None, 50_256, -3, 10**9],)], "token_ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(token_ids_df, ranks).collect()] == [
        b"",
        b"a",
    ]


def test_query_digests_match_tiktoken(spark, sample_dir, library):
    actual = index_by_id(queries.token_round_trip(spark, sample_dir))
    for doc_id, document in index_by_id(
        corpus.read(spark, sample_dir, "documents")
    ).items():
        ids = np.array(library.encode_ordinary(document.text), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (ids, document.text.encode())
        )
        assert actual[doc_id] == (doc_id, len(ids), *digests)
