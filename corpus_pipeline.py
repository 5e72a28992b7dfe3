"""From raw documents to token ids: filter by language, deduplicate, decontaminate, redact, and encode.

Each stage takes `(spark, docs, sf_dir)`. Every stage except the last preserves the input columns.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from streamlens.llm import (
    bpe,
    corpus,
    decontamination,
    jaccard_join,
    language_id,
    language_model,
    pii,
)
from streamlens.session import build_session
from streamlens.sources.staging import keep, workspace

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured, because executors retain the buffers they allocate."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages, contain no letters, or have no id."""
    _configure_arrow_batch_size(spark)
    model = language_model.fit(corpus.read(spark, sf_dir, "documents"))
    predictions = language_id.identify_languages(
        language_id.extract_document_evidence(docs), model
    )
    return corpus.exclude_documents(docs, predictions.filter(~col("accepted")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by id and keep the smallest id per connected component (Jaccard threshold 0.8, 5-word shingles)."""
    _configure_arrow_batch_size(spark)
    components = jaccard_join.find_similarity_components(
        docs, jaccard_join.SimilarityConfig(words=5, threshold=0.8)
    )
    return corpus.exclude_documents(
        corpus.deduplicate_by_id(docs),
        components.filter(col("doc_id") != col("component_id")),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or have no id."""
    return corpus.exclude_documents(
        docs,
        decontamination.find_contamination(
            docs, corpus.read(spark, sf_dir, "benchmark")
        ),
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` for redacted documents. No rows are dropped."""
    _configure_arrow_batch_size(spark)
    spans_column = corpus.unique_column_name(docs, "spans")
    redacted = pii.redact(docs, pii.fit(docs), spans_column=spans_column)
    n_chars = when(size(spans_column) > 0, length("text")).otherwise(col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).drop(spans_column)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id, n_tokens, token_ids` and the `text_sha256` of the decoded tokens. Null text has no tokens."""
    _configure_arrow_batch_size(spark)
    encoded = bpe.encode(docs, bpe.read_ranks(), decoded=True)
    return encoded.select(
        "doc_id", "n_tokens", "token_ids", sha2("decoded", 256).alias("text_sha256")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared staging directory."""
    docs = corpus.read(spark, sf_dir, "documents")
    with workspace(spark, "corpus") as materialize:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep(STAGES[-1][1](spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with the tables documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="where to write the token ids")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
