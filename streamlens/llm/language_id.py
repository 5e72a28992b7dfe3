"""Language identification that combines a page's text, declared language tag and host.

    P(language | all)  ~  P(text | language) * P(declared tag | language) * P(language | host)

The host prior uses hierarchical smoothing over corpus, top-level domain (TLD), domain and host: each level uses its
parent as a prior and updates it with its own counts. All counts are soft predictions from the text model, so no labels
are needed. Each level excludes the child being estimated (leave-one-out), so a page never contributes to its own prior.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sqrt,
    substring_index,
    transform,
    when,
    zip_with,
)

from streamlens.llm import corpus, language_model
from streamlens.llm.language_model import UNDETERMINED, TextModel
from streamlens.operators.skew import salted_join
from streamlens.sources.staging import keep, workspace

# Country-code TLDs, grouped by primary language.
_COUNTRY_SUFFIXES = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}
# Pseudo-count, in pages, given to the parent prior of a suffix, domain or host.
_SMOOTHING_PAGES = 10.0
# Weight of the uniform distribution mixed into the prior, since any host may have a page in any language.
_UNIFORM_PRIOR_WEIGHT = 0.01
_DOMAIN_PATTERN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.(?=[a-z]{2}$))?[^.]+)$"
_BOILERPLATE_PATTERN = r"(?is)<(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w{1,32};"
_DECLARED_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([\w-]+)""",
    r"""(?i)<meta\b[^<>]*?content-language[^<>]*?\bcontent\s*=\s*["']?([\w-]+)""",
)


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Extract `page_id, text, declared, host` from `page_id, url, html`, stripping markup, menus and footers."""
    tags = (
        nullif(regexp_extract("html", pattern, 1), lit(""))
        for pattern in _DECLARED_LANGUAGE_PATTERNS
    )
    return pages.select(
        "page_id",
        regexp_replace("html", _BOILERPLATE_PATTERN, " ").alias("text"),
        coalesce(*tags).alias("declared"),
        regexp_extract(
            "url", r"^\s*(?:(?:[\w+.-]+:)?//)?(?:[^/?#@]*@)?([^/?#:\s]{0,255})", 1
        ).alias("host"),
    )


def extract_document_evidence(documents: DataFrame) -> DataFrame:
    """Return `doc_id, text, declared, host` for plain documents, with a null tag and `source` as the host."""
    null_tag = lit(None).cast("string").alias("declared")
    return documents.select("doc_id", "text", null_tag, col("source").alias("host"))


def identify_languages(
    evidence: DataFrame,
    model: TextModel,
    key: str = "doc_id",
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return `key, language, confidence, text_language, accepted` for each row of `key, text, declared, host`.

    `text_language` is the text-only prediction. Text that matches no known language is labelled `und`. Text that is
    null, empty or has no letters is `und` with confidence 0. A row is accepted if its language is not `und` and its
    confidence is at least `min_confidence`. Ties are broken alphabetically by language. Null tags are ignored, and
    null hosts are grouped as one host. Null keys and duplicate rows pass through, other columns are ignored, and
    empty input returns no rows.
    """
    num_languages = len(model.languages)
    with workspace(evidence.sparkSession, "languages") as stage:
        scored = stage(_score_texts(evidence, model, key))
        host_counts = stage(
            scored.groupBy("host").agg(
                _sum_vectors("by_text", num_languages).alias("in_host")
            )
        )
        tag_counts = dict(
            scored.groupBy("tag").agg(_sum_vectors("by_text", num_languages)).collect()
        )
        scored = salted_join(
            scored,
            _host_priors(
                host_counts, model, sum(tag_counts.values(), np.zeros(num_languages))
            ),
            ["host"],
            ["id"],
        )

        prior = _dirichlet_smooth(col("above_host"), col("in_host"), col("by_text"))
        mixed_prior = transform(
            prior,
            lambda prob: (1 - _UNIFORM_PRIOR_WEIGHT) * prob
            + _UNIFORM_PRIOR_WEIGHT / num_languages,
        )
        joint = _elementwise_product(
            _elementwise_product(col("by_text"), mixed_prior),
            lit(_tag_likelihoods(tag_counts, num_languages))[col("tag")],
        )
        joint_scores = scored.select("id", "trigrams", "by_text", joint.alias("joint"))

        def argmax_language(scores_column: str) -> Column:
            best = lit(list(model.languages))[
                array_position(scores_column, array_max(scores_column)).cast("int") - 1
            ]
            return when(col("trigrams") > 0, best).otherwise(UNDETERMINED)

        confidence = when(
            col("trigrams") > 0,
            F.round(array_max("joint") / _array_sum(col("joint")), 6),
        )
        predictions = joint_scores.select(
            col("id").alias(key),
            argmax_language("joint").alias("language"),
            confidence.otherwise(0.0).alias("confidence"),
            argmax_language("by_text").alias("text_language"),
        )
        accepted = (col("language") != UNDETERMINED) & (
            col("confidence") >= min_confidence
        )
        return keep(predictions.withColumn("accepted", accepted))


def _score_texts(evidence: DataFrame, model: TextModel, key: str) -> DataFrame:
    """Return each row's host, tag (1-based language index, or 0 if missing) and text-only language probabilities."""
    declared = language_model.primary_tag(col("declared"))
    language_index = array_position(lit(list(model.languages)), declared)
    tag = (
        when(declared.isNull(), 0)
        .when(language_index > 0, language_index)
        .otherwise(len(model.languages))
        .cast("int")
    )
    host = regexp_replace(lower(corpus.null_to_empty("host")), r"^www\.|\.$", "")
    normalized = evidence.select(
        col(key).alias("id"), "text", tag.alias("tag"), host.alias("host")
    )
    scored = language_model.score(normalized, model)
    # Trigrams overlap and words repeat, so the evidence only grows with the square root of the trigram count.
    temperature = sqrt(col("trigrams") + 9)
    max_log_likelihood = array_max("log_likelihoods")
    tempered = transform(
        "log_likelihoods", lambda value: exp((value - max_log_likelihood) / temperature)
    )
    with_odds = scored.withColumn("odds", tempered)
    text_probs = transform("odds", lambda odds: odds / _array_sum(col("odds")))
    return with_odds.select(
        "id", "host", "tag", "trigrams", text_probs.alias("by_text")
    )


def _tag_likelihoods(
    tag_counts: dict[int, list[float]], num_languages: int
) -> list[list[float]]:
    """Estimate P(tag | language), indexed by tag. Tags that are often declared incorrectly are down-weighted."""
    pseudo_counts = _SMOOTHING_PAGES * (
        0.8 * np.eye(num_languages) + 0.2 / num_languages
    )
    smoothed_counts = pseudo_counts + np.array(
        [
            tag_counts.get(tag, [0.0] * num_languages)
            for tag in range(1, num_languages + 1)
        ]
    )
    return [
        [1.0] * num_languages,
        *(smoothed_counts / smoothed_counts.sum(axis=0)).tolist(),
    ]


def _host_priors(
    hosts: DataFrame, model: TextModel, corpus_counts: np.ndarray
) -> DataFrame:
    """Return `host, in_host, above_host`: each host's language counts and the prior from its parent levels."""
    num_languages = len(model.languages)
    domain = coalesce(
        nullif(regexp_extract("host", _DOMAIN_PATTERN, 1), lit("")), "host"
    )
    hosts = hosts.withColumns(
        {"domain": domain, "suffix": substring_index("host", ".", -1)}
    )
    domains = hosts.groupBy("suffix", "domain").agg(
        _sum_vectors("in_host", num_languages).alias("in_domain")
    )
    suffixes = hosts.groupBy("suffix").agg(
        _sum_vectors("in_host", num_languages).alias("in_suffix")
    )

    corpus_prior = _dirichlet_smooth(
        lit([1 / num_languages] * num_languages),
        lit(corpus_counts.tolist()),
        col("in_suffix"),
    )
    is_country_language = [
        col("suffix").isin(_COUNTRY_SUFFIXES.get(language, "").split())
        for language in model.languages
    ]
    country_mask = array(*(flag.cast("double") for flag in is_country_language))
    suffix_prior = zip_with(
        corpus_prior,
        country_mask,
        lambda prob, flag: (prob + 2 * flag) / (1 + 2 * _array_sum(country_mask)),
    )
    suffixes = suffixes.withColumn("above_suffix", suffix_prior)

    domains = salted_join(domains, suffixes, ["suffix"], ["domain"])
    domain_prior = _dirichlet_smooth(
        col("above_suffix"), col("in_suffix"), col("in_domain")
    )
    domains = domains.select("domain", "in_domain", domain_prior.alias("above_domain"))
    hosts = salted_join(hosts, domains, ["domain"], ["host"])
    host_prior = _dirichlet_smooth(
        col("above_domain"), col("in_domain"), col("in_host")
    )
    return hosts.select("host", "in_host", host_prior.alias("above_host"))


def _dirichlet_smooth(prior: Column, counts: Column, excluded_counts: Column) -> Column:
    """Return the Dirichlet posterior mean for prior mean `prior`, given `counts` minus `excluded_counts`."""
    remaining_counts = zip_with(
        counts,
        excluded_counts,
        lambda count, excluded: greatest(count - excluded, lit(0.0)),
    )
    normalizer = _array_sum(remaining_counts) + _SMOOTHING_PAGES
    return zip_with(
        remaining_counts,
        prior,
        lambda count, prob: (count + _SMOOTHING_PAGES * prob) / normalizer,
    )


def _sum_vectors(column: str, size: int) -> Column:
    return array(*(F.sum(col(column)[i]) for i in range(size)))


def _array_sum(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda total, value: total + value)


def _elementwise_product(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a * b)
