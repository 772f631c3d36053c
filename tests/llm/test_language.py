"""Tests for language identification. All pages and URLs are synthetic."""

import pytest
from pyspark.sql.functions import col, trim

from deedbook.llm.language import evidence
from deedbook.llm.language.fusion import identify_languages, filter_by_language
from deedbook.llm.language.text_model import fit_text_model
from deedbook.llm.tables import CORPUS_SCHEMAS, read_corpus
from tests.builders import frame
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
)

# Both texts have the same letter count, so "taxi" is equally likely in either language.
ENGLISH_TEXT = "the weather was very good that day taxi"
GERMAN_TEXT = "ich möchte nicht zurück fliegenn taxi"


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        {"text": ENGLISH_TEXT, "lang": "en"},
        {"text": GERMAN_TEXT, "lang": "de"},
        {"text": "x"},
    ]
    return fit_text_model(frame(spark, examples, DOCUMENTS_SCHEMA))


def collect_language_predictions(spark, model, pages: list[tuple]) -> list:
    pages_df = frame(
        spark, [(n, *page) for n, page in enumerate(pages)], CORPUS_SCHEMAS["pages"]
    )
    predictions_df = identify_languages(
        evidence.extract_page_evidence(pages_df), ["page_id"], model
    )
    return predictions_df.orderBy("page_id").collect()


def test_extracts_evidence_from_html_and_url(spark):
    pages = [
        (
            1,
            "http://me@WWW.Shop.co.uk:80/a.de",
            "<HTML xml:lang='EN-gb'><style>p{}</style>a&lt;b",
        ),
        (
            2,
            "//a.b.example.de./",
            '<meta content="fr" http-equiv="Content-Language">c<script>d',
        ),
        (3, "no address", '<html data-lang="de"><!-- e --><p lang="es">1 < 2'),
        (4, None, None),
    ]
    evidence_df = evidence.extract_page_evidence(
        frame(spark, pages, CORPUS_SCHEMAS["pages"])
    )
    host = col("host")
    columns = (
        trim("text"),
        "declared",
        evidence.extract_domain(host),
        evidence.language_from_tld(host),
    )
    assert collect_sorted_rows(evidence_df, "page_id", *columns) == [
        (1, "a b", "en", "shop.co.uk", "en"),
        (2, "c", "fr", "example.de", "de"),
        (3, "1 < 2", None, None, None),
        (4, None, None, None, None),
    ]


def test_each_evidence_type_resolves_ambiguous_text(spark, model, as_if_large):
    cases = [
        ("http://new.org", "taxi", "en"),
        ("http://a.german.org", "taxi", "de"),
        ("http://b.german.org", "taxi", "de"),
        ("http://new.de", "taxi", "de"),
        ("http://other.org", "<html lang=de>taxi", "de"),
        ("http://a.german.org", "123", "de"),
        ("http://a.german.org", f"<html lang=de>{ENGLISH_TEXT}", "en"),
        (None, "погода была очень хорошая в тот день", "und"),
    ]
    background_pages = [("http://a.german.org", GERMAN_TEXT)] * 20 + [
        ("http://english.org", ENGLISH_TEXT)
    ] * 40
    predictions = collect_language_predictions(
        spark, model, [case[:2] for case in cases] + background_pages
    )
    assert [row.language for row in predictions[: len(cases)]] == [
        case[2] for case in cases
    ]


def test_host_prior_matches_manual_calculation(spark, model):
    pages = [
        ("http://a.x.org", ""),
        ("http://a.x.org", GERMAN_TEXT),
        ("http://b.x.org", GERMAN_TEXT),
    ]
    prediction = collect_language_predictions(
        spark, model, [*pages, ("http://y.org", ENGLISH_TEXT)]
    )[0]
    corpus_prior = (2 + 1) / (3 + 3)
    domain_prior = (1 + 10 * corpus_prior) / (1 + 10)
    assert (prediction.language, prediction.text_language) == ("de", None)
    assert prediction.confidence == pytest.approx((1 + 10 * domain_prior) / (1 + 10))


def test_language_declared_by_every_page_is_downweighted(spark, model):
    background_pages = [
        (None, f"<html lang=en>{text}")
        for text in [GERMAN_TEXT] * 300 + [ENGLISH_TEXT] * 200
    ]
    assert (
        collect_language_predictions(
            spark, model, [(None, "<html lang=en>taxi"), *background_pages]
        )[0].language
        == "de"
    )


def test_identifies_language_of_held_out_documents(spark, sample_folder):
    docs = read_corpus(spark, sample_folder)
    trained_model = fit_text_model(
        docs.where("doc_id % 2 = 0"), examples_per_language=40
    )
    held_out_df = docs.where("doc_id % 2 = 1")
    predictions_df = identify_languages(
        evidence.extract_document_evidence(held_out_df), ["doc_id"], trained_model
    )
    comparison_pdf = (
        predictions_df.join(held_out_df, "doc_id").select("language", "lang").toPandas()
    )
    assert (
        len(comparison_pdf) == held_out_df.count()
        and (comparison_pdf.language == comparison_pdf.lang).mean() >= 0.99
    )


def test_filter_keeps_only_confident_predictions_in_requested_languages(spark, model):
    docs = documents(
        spark, ENGLISH_TEXT, GERMAN_TEXT, "taxi", "12 34", "日本語の文章です"
    )
    assert collect_sorted_rows(filter_by_language(docs, model), "doc_id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(
        filter_by_language(docs, model, wanted=["de"]), "doc_id"
    ) == [(2,)]


def test_filter_preserves_edge_case_rows_with_known_letters(spark):
    docs = create_edge_case_documents(spark)
    filtered_df = filter_by_language(
        docs, fit_text_model(docs), ["en", "ja", "und"], min_confidence=0
    )
    assert filtered_df.columns == docs.columns
    expected = [row for row in EDGE_CASE_ROWS if (row[1] or "").strip()]
    assert_same_rows(collect_sorted_rows(filtered_df, *docs.columns[:5]), expected)
