"""Language identification for web pages by Bayesian fusion of four signals.

    P(language | page) ~ P(text | language) P(declared | language) P(language | host, suffix)

The text likelihood dominates for pages with enough text. For short pages, the language declared in
the markup is weighted by its reliability across the crawl, and the rest of the site supplies a
hierarchical prior. Each level is smoothed towards the next: the host's other pages, the domain's
other hosts, the suffix's other domains, and the crawl-wide distribution weighted by country TLD.

Pages are scanned once. Priors are sums by host, so partial aggregation collapses even a very large
host before any shuffle.
"""

from __future__ import annotations

import html
import re
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.batches import map_texts
from clickloom.llm.documents import text_or_empty
from clickloom.llm.language_model import (
    UNDETERMINED,
    LanguageModel,
    compute_likelihoods,
    primary_language,
)
from clickloom.plans.lookup import lookup_join
from clickloom.plans.scratch import materialize, materialize_to_parquet

# Country-code TLDs where each language is commonly used.
COUNTRY_TLDS_BY_LANGUAGE = {
    "de": ("de", "at", "ch", "li"),
    "en": ("uk", "us", "au", "nz", "ie", "ca"),
    "es": ("es", "mx", "ar", "cl", "pe", "uy", "ve"),
    "fr": ("fr", "be", "ch", "ca", "lu", "sn"),
    "it": ("it", "ch", "sm"),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl", "be"),
    "pl": ("pl",),
    "pt": ("pt", "br"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw", "hk"),
}
_COUNTRY_TLD_ODDS = 20.0

# Weight of the parent prior at each level of the hierarchy, as a pseudo-count of pages.
_PRIOR_PAGES = 5.0

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$"
_DECLARED_LANG_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]+)""",
)
# As in a browser, an unclosed script, style or comment extends to the end of the page.
_HIDDEN_CONTENT_PATTERN = re.compile(
    r"<(script|style)(?=[\s/>])(?![^<>]*/>).*?(?:</\1(?=[\s/>])[^<>]*>|\Z)|<!--.*?(?:-->|\Z)",
    re.I | re.S,
)
_NAV_FOOTER_TAG_PATTERN = re.compile(r"<(/?)(nav|footer)(?=[\s/>])[^<>]*>", re.I)
_TAG_PATTERN = re.compile(r"<[^<>]*>")


def identify_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``page_id``, ``lang`` and its posterior ``confidence`` for each row of
    ``(page_id, url, html)``, along with the signals ``text_lang``, ``declared_lang`` and ``host``.

    Missing or unparseable signals are ignored, as are declared languages the model does not
    support. A page with no signals is labelled ``und`` with confidence 0. Ties go to the first
    language code. Duplicate rows each count towards their host's prior and are each returned.
    """
    languages = F.lit(model.languages)
    signals = materialize_to_parquet(
        _extract_language_signals(pages, model)
    ).withColumn(
        "declared_no",
        F.array_position(languages, F.col("declared_lang")).cast("int") - 1,
    )
    n_languages = len(model.languages)
    page_counts, reliability = _compute_crawl_statistics(signals, n_languages)

    zeros, ones = (F.array_repeat(F.lit(value), n_languages) for value in (0.0, 1.0))
    has_host = F.col("host") != ""
    page_votes = signals.withColumn(
        "votes", F.coalesce(F.when(has_host, F.col("text")), zeros)
    )
    host_priors = _compute_host_priors(page_votes, model.languages, page_counts)

    def apply_declared_likelihood(value: Column, lang_index: Column) -> Column:
        mismatch_prob = (1 - reliability) / max(1, n_languages - 1)
        return value * F.when(
            lang_index == F.col("declared_no"), reliability
        ).otherwise(mismatch_prob)

    def get_top_language(column: str) -> Column:
        return F.get(
            languages, F.array_position(column, F.array_max(column)).cast("int") - 1
        )

    prior = _smooth_leave_one_out("host_votes", "votes", "domain_prior")
    joint = F.zip_with(prior, F.coalesce("text", ones), lambda a, b: a * b)
    has_signal = F.col("text").isNotNull() | (F.col("declared_no") >= 0) | has_host
    confidence = F.array_max("joint") / _sum_array(F.col("joint"))
    return (
        lookup_join(page_votes, host_priors, ["host"])
        .withColumn("joint", F.transform(joint, apply_declared_likelihood))
        .select(
            "page_id",
            F.when(has_signal, get_top_language("joint"))
            .otherwise(UNDETERMINED)
            .alias("lang"),
            F.when(has_signal, confidence).otherwise(0.0).alias("confidence"),
            get_top_language("text").alias("text_lang"),
            "declared_lang",
            F.nullif("host", F.lit("")).alias("host"),
        )
    )


def _extract_language_signals(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Extract each page's ``host``, ``declared_lang`` and visible-text likelihoods (``text``)."""
    broadcast_log_probs = pages.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def score_batch(batch: list[str]) -> list[list]:
        return [
            [
                compute_likelihoods(
                    broadcast_log_probs.value, _extract_visible_text(markup)
                )
                for markup in batch
            ]
        ]

    markup = text_or_empty("html")
    lang_tags = (
        primary_language(F.regexp_extract(markup, pattern, 1))
        for pattern in _DECLARED_LANG_PATTERNS
    )
    parsed_pages = pages.select(
        "page_id",
        "html",
        F.regexp_extract(F.lower(text_or_empty("url")), _HOST_PATTERN, 1).alias("host"),
        F.coalesce(*lang_tags).alias("declared_lang"),
    )
    passthrough_columns = ["page_id", "host", "declared_lang"]
    return map_texts(
        parsed_pages, score_batch, "text array<double>", passthrough_columns, markup
    )


def _extract_visible_text(markup: str) -> str:
    """Extract a page's visible text, dropping ``nav`` and ``footer`` elements that are closed."""
    first, *rest = _NAV_FOOTER_TAG_PATTERN.split(
        _HIDDEN_CONTENT_PATTERN.sub(" ", markup)
    )
    fragments = [first]
    open_tags = {"nav": [], "footer": []}
    for is_closing, tag_name, fragment in batched(rest, 3):
        starts = open_tags[tag_name.lower()]
        if not is_closing:
            starts.append(len(fragments))
        elif starts:
            del fragments[starts[-1] :]
            # Closing an element also closes any elements still open inside it.
            for stack in open_tags.values():
                while stack and stack[-1] >= len(fragments):
                    stack.pop()
        fragments.append(fragment)
    return html.unescape(_TAG_PATTERN.sub(" ", " ".join(fragments)))


def _compute_crawl_statistics(
    signals: DataFrame, n_languages: int
) -> tuple[list[float], float]:
    """Return page counts per language and the declared/text agreement rate, both smoothed."""
    agreement = F.get("text", F.col("declared_no"))
    page_counts, total_agreement, n_declared = signals.agg(
        _sum_elementwise("text", n_languages), F.sum(agreement), F.count(agreement)
    ).first()
    return [(n or 0) + 1.0 for n in page_counts], ((total_agreement or 0) + 3) / (
        n_declared + 4
    )


def _compute_host_priors(
    page_votes: DataFrame, languages: list[str], page_counts: list[float]
) -> DataFrame:
    """Return each ``host`` with its summed ``host_votes`` and leave-one-out ``domain_prior``."""
    host = F.col("host")
    hosts = materialize(
        page_votes.groupBy("host")
        .agg(_sum_elementwise("votes", len(languages)).alias("host_votes"))
        .withColumn(
            "domain",
            F.regexp_extract(host, rf"(?:^|\.)((?:[^.]+\.)?{_SUFFIX_PATTERN})", 1),
        )
        .withColumn("suffix", F.substring_index(host, ".", -1))
    )
    enriched_hosts = hosts
    for level in ("domain", "suffix"):
        votes = _sum_elementwise("host_votes", len(languages)).alias(f"{level}_votes")
        enriched_hosts = lookup_join(
            enriched_hosts, hosts.groupBy(level).agg(votes), [level]
        )

    tld_matches = (
        F.col("suffix").isin(*COUNTRY_TLDS_BY_LANGUAGE.get(language, ()))
        for language in languages
    )
    weights = F.array(
        *(
            F.when(is_match, n * _COUNTRY_TLD_ODDS).otherwise(n)
            for is_match, n in zip(tld_matches, page_counts)
        )
    )
    return (
        enriched_hosts.withColumn("country_prior", _normalise_array(weights))
        .withColumn(
            "suffix_prior",
            _smooth_leave_one_out("suffix_votes", "domain_votes", "country_prior"),
        )
        .withColumn(
            "domain_prior",
            _smooth_leave_one_out("domain_votes", "host_votes", "suffix_prior"),
        )
        .select("host", "host_votes", "domain_prior")
    )


def _smooth_leave_one_out(
    total_votes: str, own_votes: str, parent_prior: str
) -> Column:
    """Return a level's smoothed distribution, excluding ``own_votes`` to avoid double counting."""
    other_votes = F.zip_with(
        total_votes, own_votes, lambda total, own: F.greatest(total - own, F.lit(0.0))
    )
    return _normalise_array(
        F.zip_with(other_votes, parent_prior, lambda n, prob: n + _PRIOR_PAGES * prob)
    )


def _sum_elementwise(column: str, length: int) -> Column:
    return F.array(*(F.sum(F.col(column)[i]) for i in range(length)))


def _sum_array(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _normalise_array(values: Column) -> Column:
    return F.aggregate(
        values,
        F.lit(0.0),
        lambda total, value: total + value,
        lambda total: F.transform(values, lambda value: value / total),
    )
