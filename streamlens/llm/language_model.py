"""Per-language text likelihoods, estimated from hashed byte trigram counts in a labelled corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
)
from pyspark.sql.types import StructType

from streamlens.llm import arrays

UNDETERMINED = "und"

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_MAX_LANGUAGES = 256
# Expected fraction of a language's trigrams that come from other languages.
_FOREIGN_SHARE = 0.01
# Byte lookup table that maps ASCII non-letters to zero, since they carry no language signal.
_LETTERS = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else 0 for byte in range(256)],
    np.uint32,
)


@dataclass(frozen=True)
class TextModel:
    """Log probabilities of trigram buckets. The last language is `und`, which has a uniform distribution."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def primary_tag(tag: Column) -> Column:
    """Return the lowercase primary language subtag of a tag such as `de-AT`, or null if there is none."""
    return nullif(regexp_extract(lower(tag), r"^\s*([a-z]{2,8})(?![a-z])", 1), lit(""))


def fit(documents: DataFrame) -> TextModel:
    """Fit a trigram model on the `text, lang` rows that have a language label. Supports up to 256 languages."""
    labelled = documents.select(
        make_valid_utf8("text").alias("text"), primary_tag(col("lang")).alias("lang")
    )
    labelled = labelled.filter(col("lang") != UNDETERMINED)
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(_MAX_LANGUAGES + 1)
    )
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {_MAX_LANGUAGES} languages.")

    def count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * _BUCKETS, np.int64)
        for batch in arrays.slice_batches(batches, "text"):
            buckets, offsets = _hash_trigrams(batch["text"])
            language_indices = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            np.add.at(
                counts,
                np.repeat(language_indices * _BUCKETS, np.diff(offsets)) + buckets,
                1,
            )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    sparse_counts = (
        labelled.mapInArrow(count_trigrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.full((len(languages) + 1, _BUCKETS), 1 / _BUCKETS)
    counts.reshape(-1)[sparse_counts["cell"].to_numpy()] += sparse_counts[
        "n"
    ].to_numpy()
    probabilities = (1 - _FOREIGN_SHARE) * counts / counts.sum(
        axis=1, keepdims=True
    ) + _FOREIGN_SHARE / _BUCKETS
    return TextModel(
        (*languages, UNDETERMINED), np.log(probabilities).astype(np.float32)
    )


def score(documents: DataFrame, model: TextModel) -> DataFrame:
    """Replace `text` with `trigrams` (the trigram count) and `log_likelihoods` (one entry per language)."""
    log_prob_matrix = model.log_probabilities

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "text"):
            buckets, offsets = _hash_trigrams(batch["text"])
            nonempty_rows = np.flatnonzero(np.diff(offsets))
            sums = np.zeros((len(batch), len(log_prob_matrix)))
            for language_index, log_probabilities in enumerate(log_prob_matrix):
                sums[nonempty_rows, language_index] = np.add.reduceat(
                    log_probabilities.take(buckets), offsets[nonempty_rows]
                )
            log_likelihoods = arrays.list_array(
                sums.ravel(), np.arange(len(batch) + 1) * len(log_prob_matrix)
            )
            with_counts = batch.drop_columns("text").append_column(
                "trigrams", pa.array(np.diff(offsets))
            )
            yield with_counts.append_column("log_likelihoods", log_likelihoods)

    score_schema = StructType.fromDDL("trigrams long, log_likelihoods array<double>")
    sanitized = documents.withColumn("text", make_valid_utf8("text"))
    return sanitized.mapInArrow(
        score_batches, StructType([*documents.drop("text").schema, *score_schema])
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and each text's offset into the buckets."""
    data, offsets = arrays.flatten(pc.utf8_lower(texts))
    middle = _LETTERS.take(data)
    starts = offsets[offsets < len(data)]
    before = np.roll(middle, 1)
    after = np.roll(middle, -1)
    before[starts], after[starts - 1] = 0, 0
    hashes = (before << 16 | middle << 8 | after) * np.uint32(0x9E3779B1) >> (
        32 - _BUCKET_BITS
    )
    letter_indices = np.flatnonzero(middle > 0)
    return hashes.take(letter_indices).astype(np.int64), np.searchsorted(
        letter_indices, offsets
    )
