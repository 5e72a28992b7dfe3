"""PII detection and redaction using weak supervision, with no hand-labelled spans required."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, make_valid_utf8, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from streamlens.llm import arrays, weak_supervision
from streamlens.llm.pii_labelers import KINDS, LABELERS, Candidate, find_candidates
from streamlens.sources.staging import workspace

_EXAMPLE_SCHEMA = "kind int, votes array<int>, certain boolean, buckets array<int>, doc_id long, start long"
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, certain: boolean, probability: double>>"
_VOTE_PATTERN_COLUMNS = ["kind", "votes", "certain"]


class Span(NamedTuple):
    """A PII span from code point offset `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int
    certain: bool
    probability: float


@dataclass(frozen=True)
class SpanClassifier:
    """Scores PII candidates using span feature weights and the reliability of each of `LABELERS` per PII kind."""

    reliabilities: np.ndarray
    weights: np.ndarray

    def probability(self, candidate: Candidate) -> float:
        """Return the probability that the candidate is PII."""
        if candidate.certain:
            return 1.0
        reliabilities = self.reliabilities[KINDS.index(candidate.kind)]
        vote_log_odds = weak_supervision.vote_log_odds(
            np.array(candidate.votes), reliabilities
        )
        feature_log_odds = self.weights[
            weak_supervision.feature_buckets(candidate.kind, candidate.features)
        ].sum()
        return float(weak_supervision.sigmoid(vote_log_odds + feature_log_odds))


def fit(documents: DataFrame, sample_spans: int = 50_000) -> SpanClassifier:
    """Train a span classifier from the labelers' votes on a corpus.

    Labeler reliabilities are estimated from the counts of all vote patterns, of which there are at most a few
    thousand. The classifier is then trained on up to roughly `sample_spans` spans, stratified evenly by vote pattern.
    If there are no candidates, e.g. for empty input, it falls back to a majority vote.
    """
    schema = to_arrow_schema(StructType.fromDDL(_EXAMPLE_SCHEMA))

    def extract_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "text"):
            doc_ids = batch["doc_id"].to_pylist()
            records = [
                _to_training_example(candidate, doc_ids[row])
                for row, _, candidates in find_candidates(batch["text"])
                for candidate in candidates
            ]
            yield pa.RecordBatch.from_pylist(records, schema)

    with workspace(documents.sparkSession, "pii") as stage:
        texts = documents.select(
            col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
        )
        examples = stage(texts.mapInArrow(extract_examples, _EXAMPLE_SCHEMA))
        pattern_counts = stage(
            examples.groupBy(*_VOTE_PATTERN_COLUMNS).agg(count("*").alias("spans"))
        )
        pattern_rows = sorted(pattern_counts.collect())
        is_sampled = pmod(
            xxhash64("doc_id", "start", "buckets"), col("spans")
        ) < sample_spans / max(len(pattern_rows), 1)
        sampled = examples.join(broadcast(pattern_counts), _VOTE_PATTERN_COLUMNS).where(
            is_sampled
        )
        sample_rows = sampled.orderBy(*examples.columns).take(2 * sample_spans)

    counts = np.array([row.spans for row in pattern_rows], float)
    reliabilities = weak_supervision.estimate_reliabilities(
        *_vote_arrays(pattern_rows), counts, len(KINDS)
    )
    kinds, votes, certain = _vote_arrays(sample_rows)
    log_odds = weak_supervision.vote_log_odds(votes, reliabilities[kinds])
    targets = np.where(certain, 1, weak_supervision.sigmoid(log_odds))
    weights = weak_supervision.train_classifier(
        [row.buckets for row in sample_rows], log_odds, targets
    )
    return SpanClassifier(reliabilities, weights)


def redact(
    documents: DataFrame,
    classifier: SpanClassifier,
    min_probability: float = 0.6,
    spans_column: str = "spans",
) -> DataFrame:
    """Replace PII in `text` with placeholders such as `[EMAIL]`, and add or overwrite `spans_column` with the spans.

    Email addresses, IPv4 addresses, card numbers and international phone numbers that pass validation are `certain`
    and always reported, even if they overlap. The classifier adds non-overlapping spans, resolving conflicts by
    highest probability. Spans are sorted by start and kind. Null text stays null and has no spans; invalid UTF-8 is
    replaced with U+FFFD. Rows are processed independently, so other columns, null ids and duplicate rows pass through.
    """
    sanitized = documents.drop(spans_column).withColumn("text", make_valid_utf8("text"))
    spans_field = StructField(spans_column, DataType.fromDDL(_SPANS_TYPE))
    spans_type = to_arrow_type(spans_field.dataType)
    text_index = sanitized.columns.index("text")

    def redact_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "text"):
            texts = batch["text"].to_pylist()
            spans = [[]] * len(batch)
            for row, text, candidates in find_candidates(batch["text"]):
                spans[row] = _select_spans(
                    candidates, len(text), classifier, min_probability
                )
                texts[row] = _mask_spans(text, spans[row])
            redacted = batch.set_column(
                text_index, "text", pa.array(texts, batch["text"].type)
            )
            yield redacted.append_column(spans_column, pa.array(spans, spans_type))

    return sanitized.mapInArrow(
        redact_batches, StructType([*sanitized.schema, spans_field])
    )


def _to_training_example(candidate: Candidate, doc_id: int | None) -> dict[str, object]:
    buckets = weak_supervision.feature_buckets(candidate.kind, candidate.features)
    return candidate._asdict() | {
        "kind": KINDS.index(candidate.kind),
        "buckets": buckets,
        "doc_id": doc_id,
    }


def _vote_arrays(rows: Sequence[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    votes = np.array([row.votes for row in rows], int).reshape(-1, len(LABELERS))
    return (
        np.array([row.kind for row in rows], int),
        votes,
        np.array([row.certain for row in rows], bool),
    )


def _select_spans(
    candidates: list[Candidate],
    text_length: int,
    classifier: SpanClassifier,
    min_probability: float,
) -> list[Span]:
    scored = [
        Span(
            candidate.kind,
            candidate.start,
            candidate.end,
            candidate.certain,
            classifier.probability(candidate),
        )
        for candidate in candidates
    ]
    covered = np.zeros(text_length, bool)
    selected = []
    for span in sorted(
        scored, key=lambda span: (not span.certain, -span.probability, span.start)
    ):
        if span.certain or (
            span.probability >= min_probability
            and not covered[span.start : span.end].any()
        ):
            covered[span.start : span.end] = True
            selected.append(span)
    return sorted(selected, key=lambda span: (span.start, KINDS.index(span.kind)))


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
