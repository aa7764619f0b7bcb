import numpy as np
import pytest

from tests.compare import assert_rows_equal, records
from tests.llm.corpus import with_conflicting_columns
from tremorlake.llm import queries
from tremorlake.llm.dataset import read_table
from tremorlake.llm.language import identify_languages, extract_page_evidence
from tremorlake.llm.ngrams import TrigramModel

PAGES = "page_id long, url string, html string"
# The sentences and URLs are synthetic test data.
ENGLISH = "the weather is fine and the children are playing with their friends"
GERMAN = "das wetter ist schön und die kinder spielen mit ihren freunden"


@pytest.fixture(scope="module")
def model(spark) -> TrigramModel:
    training_rows = [
        (ENGLISH, "en"),
        (GERMAN, "DE"),
        (None, "fr"),
        ("", "fr"),
        ("text", None),
    ]
    return TrigramModel.fit(
        spark.createDataFrame(training_rows, "text string, lang string")
    )


def test_classifies_held_out_documents_from_text_alone(spark, data_dir):
    docs = read_table(spark, data_dir, "documents").dropna()
    held_out_df = docs.where("hash(doc_id) % 2 != 0").selectExpr(
        "doc_id AS page_id", "'' url", "text AS html", "lang"
    )
    result_df = identify_languages(
        held_out_df, TrigramModel.fit(docs.where("hash(doc_id) % 2 = 0"))
    )
    assert (
        np.mean(
            [
                row["language"] == row["lang"]
                for row in records(result_df.join(held_out_df, "page_id"))
            ]
        )
        >= 0.97
    )


def test_language_id_query_classifies_every_page(spark, data_dir, table):
    result_rows = records(queries.language_id(spark, data_dir))
    assert sorted(row["page_id"] for row in result_rows) == sorted(
        row["page_id"] for row in table("pages")
    )
    assert (
        np.mean(
            [
                row["text_language"] == row["declared_language"] == row["language"]
                for row in result_rows
            ]
        )
        >= 0.9
    )


def test_falls_back_to_weaker_evidence_when_stronger_is_missing(spark, model):
    background_pages = [("http://de.shop.com/", f"<html lang=de>{GERMAN}")] * 20
    background_pages += [(f"http://{n}.verein.org/", GERMAN) for n in range(10)]
    background_pages += [
        (f"http://site{n}.{'com' if n % 2 else 'org'}/", f"<html lang=en>{ENGLISH}")
        for n in range(30)
    ]
    cases = [
        ("http://new.com/", "", "en"),
        ("https://user@DE.shop.com:8080/x", None, "de"),
        ("http://neu.verein.org/", "<p></p>", "de"),
        ("http://neu.de/", "", "de"),
        ("http://other.com/", "<HTML class=x xml:lang='de-AT'>", "de"),
        (
            "http://other.com/",
            '<meta content="de" http-equiv="Content-Language">',
            "de",
        ),
        (
            "http://de.shop.com/",
            f"<html lang=de><script>{GERMAN * 9}</script><!-- {GERMAN * 9} -->{ENGLISH}",
            "en",
        ),
    ]
    pages = [(None, *page) for page in background_pages] + [
        (n, url, html) for n, (url, html, _) in enumerate(cases)
    ]
    result_df = identify_languages(spark.createDataFrame(pages, PAGES), model).where(
        "page_id IS NOT NULL"
    )
    assert_rows_equal(
        result_df.select("page_id", "language"),
        [(n, language) for n, (_, _, language) in enumerate(cases)],
    )


def test_parses_urls_into_host_domain_and_suffix(spark, model):
    expected_by_url = {
        "http://a.b.example.co.uk./x": ("a.b.example.co.uk", "example.co.uk", "uk"),
        "//www.example.com?q=http://other.org": (
            "www.example.com",
            "example.com",
            "com",
        ),
        "http://localhost": ("localhost", "localhost", "localhost"),
        "no address": ("", "", ""),
    }
    evidence_df = extract_page_evidence(
        spark.createDataFrame([(0, url, "") for url in expected_by_url], PAGES), model
    )
    assert_rows_equal(
        evidence_df.select("host", "domain", "suffix"), expected_by_url.values()
    )


def test_handles_edge_case_rows(spark, model):
    edge_cases = [
        (1, None, GERMAN * 20_000 + "<" * 10**5),
        (2, "", f"<html lang=zz>{ENGLISH}"),
        (None, "?", ENGLISH),
    ] * 2
    pages_df = with_conflicting_columns(
        spark.createDataFrame(edge_cases, PAGES), "host", "votes", "language"
    )
    result_df = identify_languages(pages_df, model).select(
        "page_id", "language", "declared_language"
    )
    assert_rows_equal(
        result_df, [(1, "de", None), (2, "en", "zz"), (None, "en", None)] * 2
    )
    assert identify_languages(pages_df.limit(0), model).count() == 0


def test_handles_tied_scores_and_empty_model(spark, model):
    page_df = spark.createDataFrame([(1, None, None)], PAGES)
    assert_rows_equal(
        identify_languages(page_df, model), [(1, "de", 0.5, None, None, "", "de")]
    )
    empty_model = TrigramModel.fit(
        spark.createDataFrame([], "text string, lang string")
    )
    assert_rows_equal(
        identify_languages(page_df, empty_model),
        [(1, None, None, None, None, "", None)],
    )
