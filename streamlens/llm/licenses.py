"""Detect each file's license from its own notices, falling back to the nearest license file up the directory tree."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    format_string,
    get,
    lit,
    log,
    lower,
    max_by,
    md5,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
)

from streamlens.llm import corpus
from streamlens.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from streamlens.operators.skew import salted_join
from streamlens.sources.staging import Stage, keep, workspace

UNRECOGNIZED = "NOASSERTION"

# Substrings that indicate license text, and the pattern for license file names.
_LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "public domain",
    "permission",
    "redistribut",
    "version ",
    "cc by",
)
_LICENSE_FILE_PATTERN = (
    r"(?i)^(?:(?:un)?licen[sc]e|copying)(?:-[\w.-]+)?(?:\.(?:lesser|md|rst|txt))?$"
)
# Lines with no words, though they may still contain comment markers.
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}]*\n"
# A block comment, docstring or run of line comments. The possessive quantifier avoids stack overflow on long runs.
_COMMENT_PATTERN = (
    r"(?s:/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z)|(\x22{3}|'{3}).*?(?:\1|\z))"
    r"|(?m:^[ \t]*(?:#|//|--|;|%).*\R?)++"
)
_MAX_TEMPLATE_CHARACTERS = 20_000_000


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.6,
) -> DataFrame:
    """Return `doc_id, path, license, cosine, origin, license_path` for each row of `doc_id, path, text`.

    Candidate notices are extracted from anywhere in the text, along with their enclosing paragraphs and comments. The
    full text of a license file is also a candidate. Candidates are matched against the `(license, text)` templates by
    cosine similarity of TF-IDF vectors over word unigrams and bigrams. Within a file, license grants rank above a
    plain "all rights reserved"; ties are broken by match weight, then license name, both descending.

    `origin` is `notice`, `inherited`, or null if no license is found. An unrecognized license file marks its folder as
    `NOASSERTION`, so that the folder does not inherit a parent's license. Null texts and paths are treated as empty,
    and a file without a path inherits nothing. Rows with a null id are dropped, duplicate rows are preserved, other
    columns are ignored, and empty input returns no rows.
    """
    if sum(len(text) for _, text in templates) > _MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Templates are broadcast, and may have {_MAX_TEMPLATE_CHARACTERS} characters in all."
        )
    path_parts = array_remove(
        array_remove(split(corpus.null_to_empty("path"), "/"), ""), "."
    )
    normalized = files.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        "path",
        lower(corpus.null_to_empty("text")).alias("text"),
        when(size(path_parts) > 0, F.slice(path_parts, 1, size(path_parts) - 1)).alias(
            "folder"
        ),
        coalesce(
            try_element_at(path_parts, lit(-1)).rlike(_LICENSE_FILE_PATTERN), lit(False)
        ).alias("is_license_file"),
    )
    with workspace(files.sparkSession, "licenses") as stage:
        notices = stage(
            _extract_notices(
                normalized, max((len(text.split()) for _, text in templates), default=1)
            )
        )
        matches = stage(
            _match_best_templates(notices, templates, stage).filter(
                col("cosine") >= min_cosine
            )
        )
        rank = struct(
            (col("license") != ALL_RIGHTS_RESERVED).alias("grants"),
            "weight",
            "license",
            "cosine",
        )
        file_matches = salted_join(
            notices.select("doc_id", "notice"), matches, ["notice"], ["doc_id"]
        )
        best_matches = file_matches.groupBy("doc_id").agg(F.max(rank).alias("own"))
        return keep(
            _inherit_folder_licenses(
                stage(normalized.drop("text").join(best_matches, "doc_id", "left"))
            )
        )


def _has_license_keyword(text: Column) -> Column:
    return array_contains(
        array(*(text.contains(keyword) for keyword in _LICENSE_KEYWORDS)), True
    )


def _extract_passages(segments: Column) -> Column:
    """Return the single-line segments that contain a keyword: individually, in consecutive runs, and all joined."""
    keyword_segments = transform(
        segments,
        lambda segment: when(_has_license_keyword(segment), segment).otherwise(""),
    )
    joined = array_join(keyword_segments, "\n")
    return concat(keyword_segments, split(joined, "\n\n+"), array(joined))


def _extract_keyword_spans(lines: Column, context_words: int) -> Column:
    """Return the lines that contain a keyword plus `context_words` words on each side, merging overlapping spans."""

    def trim_to_context(segment: Column) -> Column:
        words = _tokenize(segment)
        head_and_tail = (
            array_join(F.slice(words, start, context_words), " ")
            for start in (1, -context_words)
        )
        return when(
            _has_license_keyword(segment) | (size(words) <= 2 * context_words), segment
        ).otherwise(concat_ws("\n", *head_and_tail))

    delimited_lines = transform(
        lines,
        lambda line: when(
            _has_license_keyword(line), format_string("\n%s\n", line)
        ).otherwise(line),
    )
    segments = split(array_join(delimited_lines, " "), "\n")
    return split(array_join(transform(segments, trim_to_context), " "), "\n")


def _extract_notices(files: DataFrame, context_words: int) -> DataFrame:
    """Extract candidate notices: lines, paragraphs, comments and spans with a keyword, plus entire license files.

    Keywords only locate a notice: the words that distinguish two licenses may wrap onto lines without a keyword.
    `context_words` is the word count of the longest template.
    """
    paragraphs = transform(
        split("text", _PARAGRAPH_BREAK_PATTERN),
        lambda paragraph: replace(paragraph, lit("\n"), lit(" ")),
    )
    candidate_files = files.filter(
        col("is_license_file") | _has_license_keyword(col("text"))
    ).withColumns({"lines": split("text", "\n"), "paragraphs": paragraphs})
    blocks = concat(
        regexp_extract_all("text", lit(_COMMENT_PATTERN), 0),
        _extract_keyword_spans(col("lines"), context_words),
    )
    full_text = when(col("is_license_file"), col("text"))
    passages = _extract_passages(col("lines")), _extract_passages(col("paragraphs"))
    notice_texts = array_distinct(
        concat(*passages, F.filter(blocks, _has_license_keyword), array(full_text))
    )
    notices = candidate_files.select(
        "doc_id",
        explode(array_distinct(transform(notice_texts, _tokenize))).alias("words"),
    )
    return notices.filter(size("words") > 0).withColumn(
        "notice", md5(array_join("words", " "))
    )


def _tokenize(lower_case: Column) -> Column:
    return regexp_extract_all(lower_case, lit(r"\p{L}+|[0-9]+(?:\.[0-9]+)?"), 0)


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Return one row per distinct unigram and bigram in each text, with its log-scaled term frequency."""
    bigrams = transform(
        "words", lambda word, i: concat(word, lit(" "), get("words", i + 1))
    )
    terms = texts.select(
        *keys, explode(concat("words", array_compact(bigrams))).alias("term")
    )
    return terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("frequency"))


def _match_best_templates(
    notices: DataFrame, templates: Sequence[tuple[str, str]], stage: Stage
) -> DataFrame:
    """Return the best `notice, license, cosine, weight` for each distinct notice that shares a term with a template."""
    template_rows = [
        (template_id, *template) for template_id, template in enumerate(templates)
    ]
    templates_df = notices.sparkSession.createDataFrame(
        template_rows, "template int, license string, text string"
    )
    template_terms = stage(
        _term_frequencies(
            templates_df.withColumn("words", _tokenize(lower("text"))),
            "template",
            "license",
        )
    )
    notice_terms = stage(
        _term_frequencies(notices.select("notice", "words").distinct(), "notice")
    )

    # Templates and corpus notices contribute equally to a term's IDF, regardless of how many there are of each.
    template_doc_freqs = template_terms.groupBy("term").agg(
        (count("*") / len(templates)).alias("of_templates")
    )
    num_notices = notice_terms.select("notice").distinct().count() + len(templates)
    notice_counts = (
        notice_terms.join(broadcast(template_doc_freqs), "term", "semi")
        .groupBy("term")
        .count()
    )
    doc_freq = (col("of_templates") + coalesce("count", lit(0)) / num_notices) / 2
    idf = stage(
        template_doc_freqs.join(notice_counts, "term", "left").select(
            "term", (1 - log(doc_freq)).alias("rarity")
        )
    )

    def compute_tfidf(frequencies: DataFrame, key: str) -> DataFrame:
        # Terms that appear in no template, such as names and years, get the minimum IDF.
        tfidf = col("frequency") * coalesce("rarity", lit(1.0))
        norm = sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy(key)))
        with_idf = frequencies.join(broadcast(idf), "term", "left")
        return with_idf.withColumns(
            {f"{key}_unit": tfidf / norm, f"{key}_length": norm}
        ).drop("frequency", "rarity")

    shared_terms = compute_tfidf(notice_terms, "notice").join(
        broadcast(compute_tfidf(template_terms, "template")), "term"
    )
    similarities = shared_terms.groupBy(
        "notice", "notice_length", "template", "license"
    ).agg(F.round(F.sum(col("notice_unit") * col("template_unit")), 6).alias("cosine"))
    weight = F.round(col("cosine") * col("notice_length"), 6).alias("weight")
    best_matches = similarities.groupBy("notice").agg(
        F.max(struct("cosine", "license", weight)).alias("best")
    )
    return best_matches.select("notice", "best.*")


def _inherit_folder_licenses(files: DataFrame) -> DataFrame:
    license_files = files.filter("is_license_file").groupBy(
        col("folder").alias("ancestor")
    )
    folder_licenses = license_files.agg(F.max(struct("own", "path")).alias("source"))
    ancestors = transform(
        sequence(lit(0), size("folder")), lambda depth: F.slice("folder", 1, depth)
    )
    folder_ancestors = (
        files.select("folder").distinct().withColumn("ancestor", explode(ancestors))
    )
    ancestor_licenses = salted_join(
        folder_ancestors, folder_licenses, ["ancestor"], ["folder"]
    )
    nearest_licenses = ancestor_licenses.groupBy("folder").agg(
        max_by("source", size("ancestor")).alias("source")
    )

    has_own_license = col("own").isNotNull()
    has_folder_license = col("source").isNotNull()
    return salted_join(files, nearest_licenses, ["folder"], ["doc_id"], "left").select(
        "doc_id",
        "path",
        coalesce(
            "own.license", "source.own.license", when(has_folder_license, UNRECOGNIZED)
        ).alias("license"),
        coalesce("own.cosine", "source.own.cosine").alias("cosine"),
        when(has_own_license, "notice")
        .when(has_folder_license, "inherited")
        .alias("origin"),
        when(has_own_license, col("path"))
        .otherwise(col("source.path"))
        .alias("license_path"),
    )
