"""Tests for language identification. Both languages, the pages and their URLs are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_records, create_df, with_conflicting_columns
from tillwise.llm import jobs
from tillwise.llm.language import (
    PRIOR_VOTES,
    fit_text_model,
    identify_languages,
    extract_visible_text,
)

SYLLABLES = {
    "de": ["sch", "ung", "keit", "ü", "ge"],
    "fr": ["eau", "oi", "é", "ment", "ç"],
}


def random_language_text(language: str, num_words: int = 40, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


def make_html_page(language: str | None, declared_language: str | None = None) -> str:
    lang_attribute = f' lang="{declared_language}"' if declared_language else ""
    return f"<html{lang_attribute}><p>{random_language_text(language) if language else ''}</p></html>"


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, page_id="int64", url="string", html="string"), "language"
    )


def fit(spark, rows):
    return fit_text_model(
        create_df(spark, rows, doc_id="int64", lang="string", text="string")
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, "fr", random_language_text("fr")),
        (50, None, "unlabelled"),
        (51, "DE", None),
    ]
    return fit(
        spark,
        [
            (n, language, random_language_text(language, seed=n))
            for n in range(20)
            for language in SYLLABLES
        ]
        + edge_case_rows,
    )


def identify_languages_by_page(spark, model, rows) -> dict[int, dict]:
    result = collect_records(identify_languages(create_pages_df(spark, rows), model))
    assert len(result) == len(rows)
    return {row["page_id"]: row for row in result}


def test_falls_back_to_weaker_signals_when_stronger_are_missing(spark, model):
    crawl_pages = [
        (100 + n, f"http://big{n}.example/", make_html_page("de", "de"))
        for n in range(60)
    ]
    crawl_pages += [
        (200 + n, f"https://me@WWW.shop.example:8080/{n}", make_html_page("fr", "fr"))
        for n in range(20)
    ]
    query_pages = [
        (1, "http://www.shop.example/a", make_html_page("de", "fr")),
        (2, "http://www.shop.example/b", make_html_page(None)),
        (3, "http://new.shop.example/", make_html_page(None)),
        (4, "http://unseen.fr/", make_html_page(None)),
        (5, "http://unseen.example/", make_html_page(None, "FR-ca")),
        (
            6,
            "http://unseen.example/",
            "<meta content='fr' http-equiv=Content-Language>",
        ),
        (7, "http://unseen.example/", make_html_page(None, "xx")),
    ]
    result = identify_languages_by_page(spark, model, crawl_pages + query_pages)
    assert [result[n]["language"] for n, *_ in query_pages] == [
        "de",
        "fr",
        "fr",
        "fr",
        "fr",
        "fr",
        "de",
    ]
    assert [
        result[1][f"{source}_language"] for source in ("text", "declared", "host")
    ] == ["de", "fr", "fr"]

    french_probability = (21 + 1 - 1) / (81 + 2)
    for french_votes, total_votes in ((0, 60), (0, 0), (20, 21)):
        french_probability = (french_votes + PRIOR_VOTES * french_probability) / (
            total_votes + PRIOR_VOTES
        )
    assert result[2]["confidence"] == pytest.approx(french_probability)


def test_overrides_declared_language_contradicted_by_crawl(spark, model):
    crawl_pages = [
        (
            10 + n,
            f"http://site{n}.example/",
            make_html_page("fr" if n % 4 else "de", "de"),
        )
        for n in range(80)
    ]
    assert (
        identify_languages_by_page(
            spark, model, [*crawl_pages, (1, None, make_html_page(None, "de"))]
        )[1]["language"]
        == "fr"
    )


def test_extracts_only_visible_text_outside_navigation():
    markup = (
        '<!-- a --><NAV><a href="b">c</a></nav><script>d="</p>"</script>caf&eacute; 1 < 2<br>&#'
        + "9" * 5000
    )
    assert extract_visible_text(pa.array([f"{markup}<style>e"]))[0].as_py().split() == [
        "café",
        "1",
        "<",
        "2",
    ]


def test_handles_edge_case_pages(spark, model):
    mostly_french = f"<p>{random_language_text('de', 2000)}</p><p>{random_language_text('fr', 90_000)}</p>"
    rows = [
        (1, None, None),
        (2, "", ""),
        *[(3, "not a url", mostly_french)] * 2,
        *[(None, "http://", make_html_page("de"))] * 2,
    ]
    result = identify_languages_by_page(spark, model, rows)
    assert {
        n: (row["language"], row["confidence"], row["host"])
        for n, row in result.items()
    } == {
        1: ("de", 0.5, None),
        2: ("de", 0.5, None),
        3: ("fr", 1, None),
        None: ("de", 1, None),
    }


def test_handles_empty_pages_or_training_data(spark, model):
    assert identify_languages_by_page(spark, model, []) == {}
    (row,) = identify_languages_by_page(
        spark, fit(spark, []), [(1, "http://a.fr/", make_html_page("fr", "fr"))]
    ).values()
    assert (row["language"], row["confidence"], row["declared_language"]) == (
        None,
        None,
        "fr",
    )


def test_text_only_holdout_accuracy_and_job_accuracy(spark, medium_dir):
    documents = jobs.read_corpus(spark, medium_dir)
    holdout_df = documents.filter(jobs.is_holdout()).selectExpr(
        "lang AS page_id", "NULL AS url", "text AS html"
    )
    text_only_df = identify_languages(
        holdout_df, fit_text_model(documents.filter(~jobs.is_holdout()))
    )
    assert text_only_df.agg(F.expr("avg(int(language = page_id))")).first()[0] >= 0.95
    all_signals_df = jobs.page_languages(spark, medium_dir)
    assert (
        all_signals_df.agg(F.expr("avg(int(language = declared_language))")).first()[0]
        >= 0.95
    )
