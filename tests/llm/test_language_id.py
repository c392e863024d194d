"""All pages and URLs defined in these tests are synthetic."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import regexp_replace

from starmart.llm import jobs
from starmart.llm.language_id import (
    HintWeights,
    detect_page_languages,
    detect_text_languages,
)
from starmart.llm.text_languages import TrigramModel, fit_trigram_model, log_likelihoods
from starmart.sources.inline import create_inline_table
from tests.llm.support import (
    PAGES_SCHEMA,
    collect_by_key,
    read_records,
    with_conflicting_columns,
)
from tests.support import sort_nulls_last, collect_rows

ENGLISH = "the weather was thought to be worth the wait "
GERMAN = "die schönen Zeitungen sind nicht schlecht geschrieben "


@pytest.fixture(scope="module")
def model(spark) -> TrigramModel:
    training_rows = [
        ("en", ENGLISH),
        ("DE", GERMAN),
        (None, "unlabelled"),
        ("fr", None),
        ("es", "123"),
    ]
    return fit_trigram_model(
        create_inline_table(spark, training_rows, "lang string, text string")
    )


def test_model_only_includes_labels_with_alphabetic_text(model):
    assert model.languages == ["de", "en"]
    assert np.exp(model.log_probabilities).sum(axis=1) == pytest.approx(
        [1, 1], abs=1e-4
    )


def test_returns_one_row_per_page_and_document(spark, corpus_dir):
    doc_keys = [(doc["doc_id"], None) for doc in read_records(corpus_dir, "documents")]
    page_keys = [(None, page["page_id"]) for page in read_records(corpus_dir, "pages")]
    detected_df = jobs.identify_languages(spark, corpus_dir)
    assert collect_rows(detected_df, "doc_id", "page_id") == sort_nulls_last(
        doc_keys + page_keys
    )


def test_detects_language_of_held_out_documents(spark, sample_dir):
    docs_df = jobs.read_table(spark, sample_dir, "documents")
    held_out_df = docs_df.filter("doc_id % 2 = 1").selectExpr(
        "lang AS truth", "source AS host", "string(NULL) AS declared_lang", "text"
    )
    detected_df = detect_text_languages(
        held_out_df, fit_trigram_model(docs_df.filter("doc_id % 2 = 0")), key="truth"
    )
    assert (
        np.mean(
            [
                truth == lang
                for truth, lang in collect_rows(detected_df, "truth", "lang")
            ]
        )
        > 0.98
    )


def test_detects_page_language_without_lang_attribute(spark, sample_dir):
    model = fit_trigram_model(jobs.read_table(spark, sample_dir, "documents"))
    pages_df = jobs.read_table(spark, sample_dir, "pages")
    stripped_df = pages_df.withColumn(
        "html", regexp_replace("html", "<html[^>]*>", "<html>")
    )
    actual = collect_by_key(detect_page_languages(stripped_df, model), "page_id")
    is_correct = [
        actual[page["page_id"]]["lang"] == re.search('lang="(..)"', page["html"])[1]
        for page in read_records(sample_dir, "pages")
    ]
    assert np.mean(is_correct) > 0.95


def test_extracts_text_after_unclosed_boilerplate_tags_and_custom_elements(
    table, model
):
    prefixes = ["<nav>", "<footer class='x'>", "<nav/>", "<nav>" * 20_000]
    prefixes += [
        f"<{tag}-bar></{tag}-bar>" for tag in ("nav", "footer", "script", "style")
    ]
    suffixes = [
        "",
        f"<NAV id='x'>{GERMAN * 2_000}</nav ><footer>{GERMAN * 50}</footer>",
    ]
    html_pages = [
        f"{GERMAN}{prefix}<p>{ENGLISH * 10}{suffix}"
        for prefix in prefixes
        for suffix in suffixes
    ]
    detected_df = detect_page_languages(
        table(PAGES_SCHEMA, *((i, None, html) for i, html in enumerate(html_pages))),
        model,
    )
    assert collect_rows(detected_df, "text_lang").count(("en",)) == 16


def test_prefers_text_and_falls_back_to_hints(table, model):
    german_text = GERMAN * 50
    boilerplate = f"<script>'</p>{german_text}'</script><!-- {german_text} --><nav>{german_text}</nav>"
    pages_df = table(
        PAGES_SCHEMA,
        (
            1,
            "https://a.example.de/",
            f"<html lang='de'>{boilerplate}<p>{ENGLISH * 5_000}",
        ),
        (2, "https://b.example.com/", f"<p>{GERMAN * 3}"),
        (3, None, '<HTML class="x" LANG="de-AT"><p>123'),
        (4, None, '<meta content="en" http-equiv="Content-Language">'),
        (5, "HTTP://user@Shop.Example.AT.:80/x.uk", None),
        (6, "example.co.uk", ""),
    )
    detected_df = detect_page_languages(with_conflicting_columns(pages_df), model)
    assert collect_rows(
        detected_df, "page_id", "lang", "text_lang", "declared_lang", "host"
    ) == [
        (1, "en", "en", "de", "a.example.de"),
        (2, "de", "de", None, "b.example.com"),
        (3, "de", None, "de", None),
        (4, "en", None, "en", None),
        (5, "de", None, None, "shop.example.at"),
        (6, "en", None, None, "example.co.uk"),
    ]


def test_posteriors_match_reference_implementation(table, model, either_size):
    host_texts = [("a.x.org", GERMAN)] * 4 + [
        ("a.x.org", "e"),
        ("b.x.org", ""),
        ("y.org", "th"),
    ]
    host_texts += [("z.com", ENGLISH)] * 9 + [("z.com", "en"), ("w.de", "s")]
    pages_df = table(
        PAGES_SCHEMA,
        *((i, f"//{host}/", text) for i, (host, text) in enumerate(host_texts)),
    )
    log_scores = np.array(
        [
            scores
            for _, scores in collect_rows(
                pages_df.select("page_id", log_likelihoods("html", model))
            )
        ]
    )
    likelihoods = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
    votes = (
        likelihoods
        / likelihoods.sum(axis=1, keepdims=True)
        * log_scores.any(axis=1, keepdims=True)
    )

    actual = collect_by_key(
        detect_page_languages(pages_df, model, HintWeights(prior_pages=2)), "page_id"
    )
    reversed_hosts = [host.split(".")[::-1] for host, _ in host_texts]
    for page_id, host_parts in enumerate(reversed_hosts):
        shared_levels = np.array(
            [
                sum(other[:depth] == host_parts[:depth] for depth in (1, 2, 9))
                for other in reversed_hosts
            ]
        )
        shared_levels[page_id], prior = -1, np.array([0.5, 0.5])
        for level in range(4):
            prior = votes[shared_levels == level].sum(axis=0) + 2 * prior
            prior /= prior.sum()
        joint = prior * likelihoods[page_id] * ([5, 1] if host_parts[0] == "de" else 1)
        assert actual[page_id]["lang"] == model.languages[joint.argmax()]
        assert actual[page_id]["confidence"] == pytest.approx(joint.max() / joint.sum())
    assert (actual[5]["lang"], actual[5]["host_lang"]) == ("de", "de")


def test_defaults_to_first_language_without_evidence(table, model):
    pages_df = table(PAGES_SCHEMA, (None, None, None), (1, "", ""), (1, "", ""))
    actual = collect_rows(
        detect_page_languages(pages_df, model), "page_id", "lang", "confidence"
    )
    assert actual == [(1, "de", 0.5)] * 2 + [(None, "de", 0.5)]


def test_empty_model_returns_nulls(table):
    model = fit_trigram_model(table("lang string, text string"))
    detected_df = detect_page_languages(
        table(PAGES_SCHEMA, (1, "http://a.de", ENGLISH)), model
    )
    assert collect_rows(detected_df, "lang", "confidence") == [(None, None)]
