"""Predefined queries that each apply one operator to full tables in a data directory and hash long outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from streamlens.llm import (
    bpe,
    chat_format,
    corpus,
    decontamination,
    jaccard_join,
    language_id,
    language_model,
    pii,
    substring_dedup,
    suffix_dedup,
    top_k,
)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of `certain` PII spans, plus all spans as `kind:start:end`."""
    documents = corpus.read(spark, data_dir, "documents").select("doc_id", "text")
    certain_spans = F.filter("spans", lambda span: span.certain)

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii.redact(documents, pii.fit(documents)).select(
        "doc_id",
        *(count_spans(kind) for kind in ("email", "ip", "card", "phone")),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping first occurrences, and return per-document word counts and a digest."""
    deduplicated = substring_dedup.remove_repeated_passages(
        corpus.read(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components using four-word shingles and a Jaccard threshold of 0.85."""
    config = jaccard_join.SimilarityConfig(words=4, threshold=0.85)
    return jaccard_join.find_similarity_components(
        corpus.read(spark, data_dir, "documents"), config
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    ranks = bpe.read_ranks()
    encoded = bpe.encode(corpus.read(spark, data_dir, "documents"), ranks, packed=True)
    return bpe.decode(encoded.drop("token_ends"), ranks).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and web page. Each row has either a `doc_id` or a `page_id`."""
    documents = corpus.read(spark, data_dir, "documents")
    pages = corpus.read(spark, data_dir, "pages")
    evidence = language_id.extract_document_evidence(documents).unionByName(
        language_id.extract_page_evidence(pages), True
    )
    keyed = evidence.withColumn("ids", struct("doc_id", "page_id"))
    return (
        language_id.identify_languages(keyed, language_model.fit(documents), key="ids")
        .select("ids.*", "*")
        .drop("ids")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark item ids and highest match similarity."""
    documents = corpus.read(spark, data_dir, "documents")
    matches = decontamination.find_contamination(
        documents, corpus.read(spark, data_dir, "benchmark")
    )
    matches_by_doc = matches.groupBy("doc_id").agg(
        sort_array(collect_list("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    return (
        documents.select("doc_id")
        .join(matches_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            col("item_ids").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("similarity", lit(0.0)).alias("similarity"),
        )
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by quantized inner product for each vector whose id is divisible by 20."""
    vectors = top_k.quantize(corpus.read(spark, data_dir, "embeddings"))
    return top_k.search_top_k(vectors.filter(col("vec_id") % 20 == 0), vectors)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of duplicate 200-byte substrings and return per-document counts and a digest."""
    deduplicated = suffix_dedup.remove_repeated_bytes(
        corpus.read(spark, data_dir, "documents")
    )
    n_spans = size("spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the resulting windows, and hash each conversation's turns and loss targets.

    Partial digests cannot be merged, so unlike the formatting step, this check collects each conversation into one row.
    """
    windows = chat_format.parse_windows(chat_format.format_conversations(turns))
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    part = struct(
        "first_turn",
        array_join(lines, "").alias("turns"),
        array_join("targets", "").alias("loss"),
    )
    conversations = windows.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        sort_array(collect_list(part)).alias("parts"),
        F.sum(length("text")).alias("formatted_chars"),
        count("*").alias("n_windows"),
    )
    loss_text = array_join("parts.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.turns", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )
