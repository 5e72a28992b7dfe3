"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from streamlens.llm import corpus, pii, pii_labelers, queries, weak_supervision
from tests.llm.corpora import DOCUMENTS_SCHEMA, index_by_id, with_conflicting_columns

TEXT_FRAGMENTS = [
    *"a.@-+ ()_é\n",
    "1",
    "25",
    "256",
    "0001",
    "1.2",
    ".3.4",
    "a@b.c",
    "4111 1111",
    "11111111",
    "+1 5550100",
]
PII_CASES = {
    "Call 415-555-0132 today.": ("phone", "415-555-0132"),
    "My SSN is 123-45-6789.": ("national_id", "123-45-6789"),
    "Pay DE89 3704 0044 0532 0130 00 now": ("iban", "DE89 3704 0044 0532 0130 00"),
    'set token = "0123456789abcdef0123456789abcdef" here': (
        "secret",
        "0123456789abcdef0123456789abcdef",
    ),
    "é😀 AKIA" + "X" * 16: ("secret", "AKIA" + "X" * 16),
    "log in with password=made4up and go": ("secret", "made4up"),
    "seat 12 4111111111111111 was used": ("card", "4111111111111111"),
    "ring +1 (415) 555-0132 1234567 times": ("phone", "+1 (415) 555-0132"),
    "Ask Dr. Quill Fenwick about it": ("name", "Quill Fenwick"),
    "We met Sarah Fenwick there": ("name", "Sarah Fenwick"),
    "They live at 12 Quince Street now": ("address", "12 Quince Street"),
    "write to quill [at] example [dot] org please": (
        "email",
        "quill [at] example [dot] org",
    ),
}
NON_PII_TEXTS = [
    "See commit 0123456789abcdef0123456789abcdef01234567 for it",
    "Fly to Paul Airport tomorrow",
    "order 9807915762804491 has shipped",
    "version 300.12.1.7 is out",
    "It rose by +1.25 in 2019",
    "The key: patience, and token = next_token()",
    "Plain prose without anything in it.",
]


def find_expected_spans(text):
    def extract_digits(match):
        return [int(character) for character in match if character.isdigit()]

    def passes_luhn_check(match):
        doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
        return (
            sum(
                doubled[d] if i % 2 else d
                for i, d in enumerate(extract_digits(match)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and passes_luhn_check(match),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16).map("".join),
        min_size=1,
        max_size=10,
    )
)
def test_candidates_marked_certain_match_reference_regexes(texts):
    actual = {
        row: [candidate[:3] for candidate in candidates if candidate.certain]
        for row, _, candidates in pii_labelers.find_candidates(pa.array(texts))
    }
    assert [sorted(actual.get(row, [])) for row in range(len(texts))] == [
        sorted(find_expected_spans(text)) for text in texts
    ]


def test_labeler_reliabilities_are_estimated_without_ground_truth():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array(
        [[0.95, 0.6, 0.8, 0.7, 0.9], [0.6, 0.95, 0.8, 0.9, 0.7]]
    )
    groups = rng.integers(2, size=40_000)
    labels = rng.choice([-1, 1], (40_000, 1))
    votes = (
        labels
        * np.where(rng.random((40_000, 5)) < true_reliabilities[groups], 1, -1)
        * (rng.random((40_000, 5)) < 0.7)
    )
    patterns, counts = np.unique(
        np.column_stack([groups, votes]), axis=0, return_counts=True
    )
    estimates = weak_supervision.estimate_reliabilities(
        patterns[:, 0], patterns[:, 1:], counts < 0, counts, 2
    )
    assert np.abs(estimates - true_reliabilities).max() < 0.02
    weighted_predictions = np.sign(
        weak_supervision.vote_log_odds(votes, estimates[groups])
    )
    assert (weighted_predictions == labels[:, 0]).mean() > (
        np.sign(votes.sum(axis=1) + 0.5) == labels[:, 0]
    ).mean() + 0.02


def test_classifier_labels_held_out_spans_when_all_labelers_abstain(spark):
    rng = random.Random(1)

    def generate_texts(prefix, suffix):
        numbers = (
            f"0{rng.randrange(20, 99)} {rng.randrange(100, 999)} 0{rng.randrange(100, 999)}"
            for _ in range(60)
        )
        return [f"{prefix} {number} {suffix}" for number in numbers]

    training = spark.createDataFrame(
        list(
            enumerate(
                generate_texts("call", "evenings") + generate_texts("invoice", "paid")
            )
        ),
        DOCUMENTS_SCHEMA,
    )
    held_out = spark.createDataFrame(
        list(
            enumerate(generate_texts("try", "evenings") + generate_texts("try", "paid"))
        ),
        DOCUMENTS_SCHEMA,
    )
    assert [
        len(row.spans) for row in pii.redact(held_out, pii.fit(training)).collect()
    ] == [1] * 60 + [0] * 60


def test_redacts_extended_pii_types_and_preserves_non_pii_text(spark):
    texts = [*PII_CASES, *NON_PII_TEXTS]
    documents = spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)
    for text, row in zip(
        texts, pii.redact(documents, pii.fit(documents)).collect(), strict=True
    ):
        expected = [PII_CASES[text]] if text in PII_CASES else []
        assert [
            (span.kind, text[span.start : span.end]) for span in row.spans
        ] == expected
        assert row.text == (
            text.replace(expected[0][1], f"[{expected[0][0].upper()}]")
            if expected
            else text
        )


def test_redaction_handles_edge_cases(spark):
    long_text = "a" * 500_000 + " " + "7" * 500_000 + ".1.1.1 @ a@b.cd"
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b.cd"),
        (3, "+1.2.3.4 55501"),
        (3, "+1.2.3.4 55501"),
        (4, long_text),
    ]
    documents = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    actual = pii.redact(documents, pii.fit(documents)).collect()
    assert [row.text for row in actual] == [
        None,
        "",
        "[EMAIL]",
        "[PHONE]",
        "[PHONE]",
        long_text[:-6] + "[EMAIL]",
    ]
    assert [span.kind for span in actual[3].spans] == ["phone", "ip"] and actual[
        0
    ].score == "extra"
    empty = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    assert pii.redact(empty, pii.fit(empty)).collect() == []


def test_query_reports_regex_matches_and_additional_pii(spark, sample_dir):
    actual = index_by_id(queries.personal_data(spark, sample_dir))
    for doc_id, document in index_by_id(
        corpus.read(spark, sample_dir, "documents")
    ).items():
        expected_spans = [
            ":".join(map(str, span)) for span in find_expected_spans(document.text)
        ]
        counts = [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert actual[doc_id][1:6] == (
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert set(expected_spans) <= set(actual[doc_id].spans.split(","))
        assert ("secret" in actual[doc_id].spans) == bool(
            re.search(r'(?i:token = "|password=)|AKIA', document.text)
        )
        assert not actual[doc_id].spans or re.search(r"\d|AKIA", document.text)
