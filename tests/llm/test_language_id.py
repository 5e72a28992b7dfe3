"""Test the held-out accuracy of language identification and the contribution of each type of evidence."""

import pytest
from pyspark.sql.functions import col

from streamlens.llm import corpus, language_id, language_model, queries
from tests.llm.corpora import index_by_id, with_conflicting_columns

EVIDENCE_SCHEMA = "doc_id long, text string, declared string, host string"
# Two synthetic languages of equal size share one word, so that word is ambiguous without other evidence.
GERMAN = "zug hund taxi"
FRENCH = "oui ciel taxi"
EITHER = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(GERMAN, "de-AT"), (FRENCH, "FR"), ("unlabelled", None), (None, "de")] * 20
    return language_model.fit(spark.createDataFrame(rows, "text string, lang string"))


def test_held_out_accuracy(spark, sample_dir):
    documents_df = corpus.read(spark, sample_dir, "documents")
    held_out_df = documents_df.filter(col("doc_id") % 3 == 0)
    model = language_model.fit(documents_df.filter(col("doc_id") % 3 != 0))
    predictions = index_by_id(
        language_id.identify_languages(
            language_id.extract_document_evidence(held_out_df), model
        )
    )
    is_correct = [
        predictions[doc_id].accepted and predictions[doc_id].language == row.lang
        for doc_id, row in index_by_id(held_out_df).items()
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_query_covers_documents_and_pages(spark, sample_dir):
    predictions_df = queries.languages(spark, sample_dir)
    pages = index_by_id(corpus.read(spark, sample_dir, "pages"), "page_id")
    page_predictions = index_by_id(
        predictions_df.filter("page_id IS NOT NULL"), "page_id"
    )
    assert (
        predictions_df.count()
        == len(pages) + corpus.read(spark, sample_dir, "documents").count()
    )
    assert sum(
        f'lang="{page_predictions[page_id].text_language}"' in page.html
        for page_id, page in pages.items()
    ) >= 0.95 * len(pages)


def test_metadata_resolves_ambiguous_text_without_overriding_unambiguous_text(
    spark, model
):
    background_rows = [
        (GERMAN * 9, "de", "a.one.com"),
        (FRENCH * 9, "fr", "b.two.com"),
        (FRENCH * 9, None, "c.one.com"),
    ] * 30
    background_rows += [(GERMAN * 9, None, "three.com")] * 30
    cases = [
        (EITHER, None, "a.one.com", "de"),
        (EITHER, None, "C.one.com.", "fr"),
        (EITHER, None, "new.two.com", "fr"),
        (EITHER, None, "www.three.com", "de"),
        (EITHER, None, "unseen.fr", "fr"),
        (EITHER, None, "unseen.at", "de"),
        (EITHER, "fr-CA", "unseen.org", "fr"),
        (EITHER, "de", "unseen.net", "de"),
        (GERMAN * 30, "fr", "b.two.com", "de"),
    ]
    rows = [(doc_id, *row[:3]) for doc_id, row in enumerate(cases + background_rows)]
    predictions = index_by_id(
        language_id.identify_languages(
            spark.createDataFrame(rows, EVIDENCE_SCHEMA), model
        )
    )
    assert [predictions[doc_id].language for doc_id in range(len(cases))] == [
        case[3] for case in cases
    ]
    assert all(predictions[doc_id].confidence > 0.7 for doc_id in range(len(cases)))


def test_extracts_page_evidence(spark):
    html = "<HTML class=x LANG='de-CH'><script>var a='<p>'</script><nav>menu</nav><!-- no --><p>zug&amp;hund</p>"
    meta_html = (
        '<meta http-equiv="Content-Language" content="fr">oui <style>never closed'
    )
    rows = [
        (1, "https://me@Shop.example.co.uk:8080/a?b", html),
        (2, "example.fr/x", meta_html),
        (3, None, None),
    ]
    actual = language_id.extract_page_evidence(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    ).collect()
    expected = [
        (["zug", "hund"], "de-CH", "Shop.example.co.uk"),
        (["oui"], "fr", "example.fr"),
        (None, None, None),
    ]
    assert [
        (row.text and row.text.split(), row.declared, row.host) for row in actual
    ] == expected


def test_handles_edge_case_rows(spark, model):
    texts = [None, "", "123 !!!", "совсем другой язык " * 5, (GERMAN + " ") * 200_000]
    rows = [(doc_id, text, "de", None) for doc_id, text in enumerate(texts)] + [
        (None, FRENCH, None, None)
    ] * 2
    predictions_df = language_id.identify_languages(
        with_conflicting_columns(spark.createDataFrame(rows, EVIDENCE_SCHEMA)), model
    )
    expected = [("fr", True)] * 2 + [("und", False)] * 4 + [("de", True)]
    assert [
        (row.language, row.accepted)
        for row in predictions_df.orderBy("doc_id").collect()
    ] == expected


def test_handles_empty_table(spark):
    documents_df = spark.createDataFrame(
        [], "doc_id long, text string, lang string, source string"
    )
    assert (
        language_id.identify_languages(
            language_id.extract_document_evidence(documents_df),
            language_model.fit(documents_df),
        ).collect()
        == []
    )
