"""Language ID falls back to weaker signals when stronger ones are absent. Pages are synthetic."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql import functions as F
from pytest import approx

from clickloom.llm.language_id import identify_languages
from clickloom.llm.language_model import fit_language_model
from clickloom.llm.queries import page_languages, read_documents
from clickloom.plans.reshape import create_local_df
from tests.llm.made_up import documents, add_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
ENGLISH = (
    "the weather is nice and they are walking through the woods with their children "
)
GERMAN = (
    "das wetter ist schön und sie gehen mit ihren kindern durch den wald spazieren "
)


@pytest.fixture(scope="module")
def model(spark):
    texts = [(ENGLISH, "en-GB"), (GERMAN, "DE")]
    texts += [(None, "de"), ("", "en"), (GERMAN, None), (ENGLISH, "?")]
    rows = [(1, text, lang, None, None) for text, lang in texts]
    return fit_language_model(add_conflicting_columns(documents(spark, rows)))


def test_identifies_held_out_documents_from_text_alone(spark, medium_dir):
    docs = read_documents(spark, medium_dir)
    held_out = docs.where("doc_id % 3 = 0").withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )
    model = fit_language_model(docs.where("doc_id % 3 > 0"))
    predictions = identify_languages(held_out.withColumn("url", F.lit(None)), model)
    assert (
        predictions.join(held_out, ["page_id", "lang"]).count()
        > 0.98 * held_out.count()
    )


def test_predictions_match_declared_languages(spark, small_dir):
    predictions = page_languages(spark, small_dir).toPandas()
    assert len(predictions) == spark.read.parquet(f"{small_dir}/pages.parquet").count()
    assert (predictions["lang"] == predictions["declared_lang"]).mean() > 0.95


def test_signal_precedence_is_text_then_markup_then_weak_prior(spark, model):
    crawl = [(0, "http://news.blatt.example/a", f'<html lang="de">{GERMAN}')] * 8
    crawl += [
        (0, f"http://site{i}.example", f"<HTML LANG=en-US>{ENGLISH}") for i in range(30)
    ]
    cases = [
        (
            "de",
            "http://site1.example/",
            f'<html lang="en"><script>{ENGLISH * 9}</script>{GERMAN}',
        ),
        ("de", None, "<html class='x' lang='de-AT'>12:30"),
        ("de", None, '<meta content="de" http-equiv="Content-Language">'),
        ("de", "https://user@NEWS.blatt.example:8080/x", "<p>12:30</p>"),
        ("de", "http://shop.blatt.example/", None),
        ("de", "http://made-up.co.at/", ""),
        ("en", "http://unseen.example/", '<html lang="xx">'),
        (
            "en",
            "http://news.blatt.example/b",
            f"<p>{GERMAN * 3000}</p><p>{ENGLISH * 9000}",
        ),
        ("und", "not an address", "<!-- nothing"),
    ]
    rows = crawl + [(i, url, html) for i, (_, url, html) in enumerate(cases, 1)]
    pages = add_conflicting_columns(
        create_local_df(spark, [*rows, (None, None, None)], PAGE_SCHEMA)
    )
    null_row, *predictions = (
        identify_languages(pages, model).orderBy("page_id").collect()
    )
    assert null_row == (None, "und", 0.0, None, None, None)
    assert [row.lang for row in predictions[len(crawl) :]] == [
        lang for lang, _, _ in cases
    ]


def test_extracts_text_after_custom_elements_and_unclosed_tags(spark, model):
    prefixes = [
        f"<{tag}-bar>the</{tag}-bar>" for tag in ("nav", "footer", "script", "style")
    ]
    prefixes += ["<nav>", "<FOOTER class=x>", "<nav>" * 20_000, '<script src="a.js"/>']
    prefixes += [
        f"<script>{ENGLISH * 9}</script/>",
        f"<footer><nav>{ENGLISH * 9}</Footer >",
    ]
    prefixes += [f"<nav>{ENGLISH * 9}<nav>the</nav>{ENGLISH * 9}</nav>"]
    suffixes = ["", f"<nav>{ENGLISH * 9}</nav>", f"<script>{ENGLISH * 9}"]
    html_docs = [
        f"the woods {prefix}<p>{GERMAN * 3}</p>{suffix}"
        for prefix in prefixes
        for suffix in suffixes
    ]
    pages = create_local_df(
        spark, [(i, None, html) for i, html in enumerate(html_docs)], PAGE_SCHEMA
    )
    predictions = identify_languages(pages, model).collect()
    assert sum(row.text_lang == "de" for row in predictions) == len(html_docs)


def test_model_retains_rarest_of_many_languages(spark):
    # The three-letter language codes are synthetic.
    codes = ["".join(letters) for letters in product("abcdef", repeat=3)]
    rows = [(1, ENGLISH, code, None, None) for code in codes] * 2 + [
        (2, GERMAN, "de", None, None)
    ]
    model = fit_language_model(documents(spark, rows))
    assert model.languages == sorted([*codes, "de"])
    pages = create_local_df(
        spark, [(1, None, f'<html lang="de">{GERMAN}')], PAGE_SCHEMA
    )
    assert identify_languages(pages, model).first().lang == "de"


def test_breaks_ties_by_language_code_and_handles_empty_inputs(spark, model):
    pages = create_local_df(spark, [(1, "http://a.example", "")], PAGE_SCHEMA)
    assert identify_languages(pages, model).first()[:3] == (1, "de", approx(0.5))
    assert identify_languages(pages.limit(0), model).isEmpty()
    assert (
        identify_languages(pages, fit_language_model(documents(spark, []))).first().lang
        == "und"
    )
