"""Language identification for web pages by Bayesian fusion of text and metadata signals.

    P(lang | page) ~ P(lang | host) P(suffix | lang) P(declared | lang) P(text | lang)

The host prior is estimated from the text-based predictions for the host's other pages, with
hierarchical smoothing: the host towards the rest of its domain, the domain towards the rest of its
suffix, and the suffix towards all other pages. The text likelihood therefore dominates for long
texts, while short texts depend more on the prior.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    exp,
    get,
    greatest,
    lit,
    log,
    lower,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from starmart.functions.text import column
from starmart.llm.batches import configure_arrow_batch_size
from starmart.llm.expressions import let
from starmart.llm.text_languages import TrigramModel, log_likelihoods
from starmart.operators.columns import with_pushdown_barrier
from starmart.operators.joins import join_lookup
from starmart.sources.scratch import materialize

# Primary language of selected country-code TLDs.
TLD_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "id": "id",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "th": "th",
    "tr": "tr",
    "tw": "zh",
    "ua": "uk",
    "uk": "en",
    "vn": "vi",
}

# Matches comments, script/style elements, nav/footer boilerplate, other tags and common entities.
# Unclosed comments, scripts and styles extend to the end of the input, as in a browser. For an
# unclosed nav or footer, only the tag is matched.
_MARKUP_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)(?=[\s/>]).*?(?:</\1\s*>|\z)"
    r"|(nav|footer)(?=[\s/>])(?>.*?(?=</?\2[\s/>]))</\2\s*>|[/!?a-z][^<>]*>)"
    r"|&(?:amp|apos|copy|gt|lt|nbsp|quot);"
)
_HTML_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)
_META_LANG_PATTERN = r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:]*?)\.?(?:[/?#:]|$)"
)
# Grouping levels, from finest to coarsest.
_HOST_LEVELS = ("host", "domain", "suffix")


@dataclass(frozen=True)
class HintWeights:
    """Weights of the metadata hints.

    A page is `declared_odds` times as likely to declare its true language as any given other one,
    and `suffix_odds` times as likely to use the TLD of a country that speaks it. `prior_pages` is
    the smoothing strength: the pseudo-count, in pages, given to the parent level's prior.
    """

    declared_odds: float = 20.0
    suffix_odds: float = 5.0
    prior_pages: float = 5.0


def detect_page_languages(
    pages: DataFrame, model: TrigramModel, hint_weights: HintWeights = HintWeights()
) -> DataFrame:
    """Run `detect_text_languages` on pages with columns `page_id, url, html`.

    Uses each page's visible text, excluding navigation and footer. A null or malformed `url` yields
    a null host, and a null `html` yields a null text and declared language.
    """

    def extract_or_null(text: Column, pattern: str) -> Column:
        return let(
            regexp_extract(text, pattern, 1), lambda match: when(match != "", match)
        )

    html = col("html")
    texts = pages.select(
        "page_id",
        extract_or_null(lower("url"), _HOST_PATTERN).alias("host"),
        coalesce(
            extract_or_null(html, _HTML_LANG_PATTERN),
            extract_or_null(html, _META_LANG_PATTERN),
        ).alias("declared_lang"),
        regexp_replace(html, _MARKUP_PATTERN, " ").alias("text"),
    )
    return detect_text_languages(texts, model, hint_weights, key="page_id")


def detect_text_languages(
    texts: DataFrame,
    model: TrigramModel,
    hint_weights: HintWeights = HintWeights(),
    *,
    key: str = "doc_id",
) -> DataFrame:
    """Return `key` and `lang, confidence, text_lang, declared_lang, host, host_lang` for each row.

    `texts` has the key column and `host, declared_lang, text`. `lang` is the most probable of the
    model's languages, and `confidence` is its posterior probability. `text_lang` and `host_lang`
    are the predictions from the text alone and the prior alone. Ties are broken alphabetically.

    A null or empty text has a null `text_lang` and is classified from the other signals. A row
    without a host gets a prior estimated from all other rows. Long texts are not truncated. Rows
    with null or duplicate keys are counted and returned like any other. A model without languages
    yields nulls. Extra columns are ignored, and empty input produces empty output.
    """
    configure_arrow_batch_size(texts.sparkSession)
    features_df = materialize(_extract_features(texts, model, key))
    num_languages = len(model.languages)
    hint_log_probs = [
        _hint_log_likelihoods(
            col("declared_lang"), model.languages, hint_weights.declared_odds
        ),
        _hint_log_likelihoods(
            _lookup_tld_language(), model.languages, hint_weights.suffix_odds
        ),
    ]
    log_joint = transform("prior", lambda prob: log(prob))
    for log_probs in (col("logs"), *hint_log_probs):
        log_joint = zip_with(log_joint, log_probs, lambda acc, x: acc + x)
    posterior_df = with_pushdown_barrier(
        _with_priors(features_df, num_languages, hint_weights.prior_pages),
        odds=_softmax(log_joint),
    )

    def argmax_language(scores_col: str) -> Column:
        index = array_position(scores_col, array_max(scores_col)).cast("int") - 1
        return get(lit(model.languages).cast("array<string>"), index)

    return posterior_df.select(
        col("key").alias(key),
        argmax_language("odds").alias("lang"),
        array_max("odds").alias("confidence"),
        when(array_min("logs") < 0, argmax_language("logs")).alias("text_lang"),
        "declared_lang",
        "host",
        argmax_language("prior").alias("host_lang"),
    )


def _extract_features(texts: DataFrame, model: TrigramModel, key: str) -> DataFrame:
    """Extract per-row features. `vote` is the text-only posterior, or zeros if there is no text."""
    host = col("host")
    scored_df = texts.select(
        column(key).alias("key"),
        host,
        lower("declared_lang").alias("declared_lang"),
        log_likelihoods("text", model).alias("logs"),
    )
    log_probs = col("logs")
    return scored_df.withColumns(
        {
            "domain": substring_index(host, ".", -2),
            "suffix": substring_index(host, ".", -1),
            "vote": when(array_min(log_probs) < 0, _softmax(log_probs)).otherwise(
                log_probs
            ),
        }
    )


def _with_priors(
    features_df: DataFrame, num_languages: int, prior_pages: float
) -> DataFrame:
    """Add each page's `prior`. Each level excludes the finer level's votes to avoid double counting."""

    def sum_elementwise(col_name: str) -> Column:
        sums = [
            coalesce(F.sum(col(col_name)[i]), lit(0.0)) for i in range(num_languages)
        ]
        return array(*sums).cast("array<double>")

    host_votes_df = materialize(
        features_df.groupBy(*_HOST_LEVELS).agg(sum_elementwise("vote").alias("of_host"))
    )
    (global_votes,) = host_votes_df.agg(sum_elementwise("of_host")).first()
    lookup_df = host_votes_df
    for level in _HOST_LEVELS[1:]:
        level_votes_df = host_votes_df.groupBy(level).agg(
            sum_elementwise("of_host").alias(f"of_{level}")
        )
        lookup_df = join_lookup(lookup_df, level_votes_df, [level])
    joined_df = join_lookup(
        features_df, materialize(lookup_df.drop(*_HOST_LEVELS[1:])), ["host"]
    )

    votes = [lit(global_votes).cast("array<double>")]
    votes += [coalesce(f"of_{level}", "vote") for level in reversed(_HOST_LEVELS)]
    prior = array_repeat(lit(1 / max(num_languages, 1)), num_languages)
    for parent_votes, child_votes in zip(votes, [*votes[1:], col("vote")]):
        sibling_votes = zip_with(
            parent_votes,
            child_votes,
            lambda parent, child: greatest(parent - child, lit(0)),
        )
        prior = _normalize_weights(
            zip_with(
                sibling_votes, prior, lambda count, prob: count + prior_pages * prob
            )
        )
    return with_pushdown_barrier(joined_df, prior=prior)


def _lookup_tld_language() -> Column:
    tld_map = map_from_arrays(lit([*TLD_LANGUAGES]), lit([*TLD_LANGUAGES.values()]))
    return try_element_at(tld_map, "suffix")


def _hint_log_likelihoods(
    hinted_lang: Column, languages: list[str], odds: float
) -> Column:
    """Return log-likelihoods that favour `hinted_lang`, or all zeros if it is null or unknown."""
    log_odds = [
        when(hinted_lang == language, math.log(odds)).otherwise(0.0)
        for language in languages
    ]
    return array(*log_odds).cast("array<double>")


def _normalize_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, value: acc + value)
        return let(
            total,
            lambda denominator: transform(values, lambda value: value / denominator),
        )

    return let(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def stable_exp(values: Column) -> Column:
        return let(
            array_max(values),
            lambda max_logit: transform(values, lambda x: exp(x - max_logit)),
        )

    return _normalize_weights(let(logits, stable_exp))
