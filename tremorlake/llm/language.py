"""Language identification for web pages by Bayesian fusion of text, markup and URL evidence.

    P(language | page) ~ P(text | language) * P(declared language | language) * P(language | host)

The reliability of declared languages and each host's language distribution are both estimated from the
input pages by summing their text-only language probabilities.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    btrim,
    coalesce,
    col,
    expr,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from tremorlake.llm.frames import checkpoint
from tremorlake.llm.ngrams import TrigramModel
from tremorlake.operators.joins import Lookup

# Country-code top-level domains (TLDs), grouped by their dominant language.
SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc"),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}
# Prior probabilities that the country-code TLD and the declared language match a page's actual language.
SUFFIX_TRUST = 0.7
DECLARATION_TRUST = 0.9

_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"
_DOMAIN_PATTERN = (
    r"(?<![^.])([^.]++(?:\.(?:ac|co|com|edu|gov|net|org)(?=\.[a-z]{2}$))?\.[^.]++)$"
)


def identify_languages(
    pages: DataFrame, model: TrigramModel, smoothing: float = 4.0
) -> DataFrame:
    """Predict the most probable of the model's languages for each ``(page_id, url, html)`` row.

    Returns ``page_id``, ``language``, ``confidence`` (its posterior probability), ``text_language``,
    ``declared_language``, ``host`` and ``host_language``. ``smoothing`` is the pseudo-count
    that each level of :func:`with_host_priors` assigns to its parent level.

    Pages are never truncated. A page with null or empty text has a null ``text_language``, is classified from
    the remaining evidence, and does not contribute to the estimates. Pages without a usable URL share the
    empty host. Declared languages unknown to the model are ignored, and a model with no languages produces
    nulls. Ties are broken alphabetically. Duplicate rows are each counted and returned; ids are only passed
    through. Other columns are ignored, and empty input produces empty output.
    """
    language_codes = lit(list(model.languages)).cast("array<string>")
    evidence = checkpoint(extract_page_evidence(pages, model))
    scored = with_host_priors(evidence, model.languages, smoothing)
    scored = scored.withColumn(
        "markup", declaration_likelihoods(evidence, model.languages, smoothing)
    )
    log_joint = expr(
        "transform(log_likelihoods, (value, n) -> value + ln(markup[n]) + ln(prior[n]))"
    )
    scored = _with_softmax(
        scored.withColumn("log_joint", log_joint), "log_joint", "posterior"
    )

    def argmax_language(probs_col: str) -> Column:
        return get(
            language_codes,
            array_position(probs_col, array_max(probs_col)).cast("int") - 1,
        )

    return scored.select(
        "page_id",
        argmax_language("posterior").alias("language"),
        array_max("posterior").alias("confidence"),
        when(array_max("votes") > 0, argmax_language("votes")).alias("text_language"),
        col("declared").alias("declared_language"),
        "host",
        argmax_language("prior").alias("host_language"),
    )


def extract_page_evidence(pages: DataFrame, model: TrigramModel) -> DataFrame:
    """Extract each page's text, markup and URL features. ``votes`` holds the text-only language probabilities."""
    declared = [
        nullif(regexp_extract("html", pattern, 1), lit(""))
        for pattern in _DECLARATION_PATTERNS
    ]
    host = btrim(
        regexp_extract(lower(coalesce("url", lit(""))), _HOST_PATTERN, 1), lit(".")
    )
    text = btrim(regexp_replace("html", _MARKUP_PATTERN, " "), lit(" \t\r\n"))
    evidence = pages.select(
        "page_id",
        host.alias("host"),
        lower(coalesce(*declared)).alias("declared"),
        model.log_likelihoods(text).alias("log_likelihoods"),
    )
    return _with_softmax(evidence, "log_likelihoods", "votes").withColumns(
        {
            "votes": expr(
                "if(array_min(log_likelihoods) < 0, votes, array_repeat(0D, size(votes)))"
            ),
            "domain": coalesce(
                nullif(regexp_extract("host", _DOMAIN_PATTERN, 1), lit("")), "host"
            ),
            "suffix": substring_index("host", ".", -1),
        }
    )


def with_host_priors(
    evidence: DataFrame, languages: tuple[str, ...], smoothing: float
) -> DataFrame:
    """Add a leave-one-out language ``prior`` to each page, using hierarchical smoothing.

    The estimate from the host's other pages is smoothed towards the domain's other hosts, then the TLD's other
    domains, and finally a mixture of the corpus distribution and the TLD's dominant language.

    Hosts are weighted equally within a domain, and domains within a TLD, so large sites cannot dominate.
    """

    def aggregate_votes(df: DataFrame, *keys: str) -> DataFrame:
        totals = df.groupBy(*keys).agg(_sum_votes(languages).alias("tally"))
        return checkpoint(_with_normalized_weights(totals, "tally", "votes"))

    def propagate_prior(
        children: DataFrame, parents: DataFrame, join_key: str
    ) -> DataFrame:
        parent_lookup = Lookup.of(
            parents.selectExpr(join_key, "tally AS peers", "prior AS base"),
            f"{16 * len(languages) + 64}",
        )
        weights_sql = f"transform(peers, (peer, n) -> greatest(peer - votes[n], 0) + {smoothing}D * base[n])"
        weighted = parent_lookup.join(children, [join_key]).withColumn(
            "weights", expr(weights_sql)
        )
        return _with_normalized_weights(weighted, "weights", "prior").drop(
            "peers", "base", "weights"
        )

    hosts = aggregate_votes(evidence, "suffix", "domain", "host")
    domains = aggregate_votes(hosts, "suffix", "domain")
    suffixes = aggregate_votes(domains, "suffix")

    corpus_prior = np.array(hosts.agg(_sum_votes(languages)).first()[0]) + 1
    corpus_prior /= corpus_prior.sum()
    suffix_priors = {
        suffix: (1 - SUFFIX_TRUST) * corpus_prior
        + SUFFIX_TRUST * (np.array(languages) == language)
        for language in languages
        for suffix in SUFFIXES.get(language, ())
    }
    suffixes = suffixes.withColumn(
        "prior", _lookup_array("suffix", suffix_priors, corpus_prior)
    )
    return propagate_prior(
        evidence,
        propagate_prior(hosts, propagate_prior(domains, suffixes, "suffix"), "domain"),
        "host",
    )


def declaration_likelihoods(
    evidence: DataFrame, languages: tuple[str, ...], smoothing: float
) -> Column:
    """Return an array column of P(the page's declared language | language), with one entry per language."""
    declared_pages = evidence.where(col("declared").isin(list(languages)))
    observed = dict(
        declared_pages.groupBy("declared").agg(_sum_votes(languages)).collect()
    )
    n_languages = len(languages)
    prior = DECLARATION_TRUST * np.eye(n_languages) + (1 - DECLARATION_TRUST) / max(
        n_languages, 1
    )
    counts = smoothing * prior + np.reshape(
        [observed.get(name, [0] * n_languages) for name in languages],
        (n_languages, n_languages),
    )
    return _lookup_array(
        "declared",
        dict(zip(languages, counts / counts.sum(axis=0))),
        np.ones(n_languages),
    )


def _lookup_array(
    key_col: str, arrays: dict[str, np.ndarray], default: np.ndarray
) -> Column:
    def to_array_literal(values: np.ndarray) -> Column:
        return expr(f"array({', '.join(f'{value}D' for value in values)})").cast(
            "array<double>"
        )

    cases = [
        when(col(key_col) == key, to_array_literal(values))
        for key, values in arrays.items()
    ]
    return coalesce(*cases, to_array_literal(default))


def _sum_votes(languages: tuple[str, ...]) -> Column:
    sums_sql = ", ".join(
        f"coalesce(sum(votes[{index}]), 0)" for index in range(len(languages))
    )
    return expr(f"array({sums_sql})").cast("array<double>")


def _with_normalized_weights(
    df: DataFrame, weights_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with ``weights_col`` normalized to sum to 1. All-zero weights remain zero."""
    normalize_sql = (
        f"total -> transform({weights_col}, part -> if(total > 0, part / total, 0D))"
    )
    return df.withColumn(
        output_col,
        expr(
            f"aggregate({weights_col}, 0D, (total, part) -> total + part, {normalize_sql})"
        ),
    )


def _with_softmax(df: DataFrame, logits_col: str, output_col: str) -> DataFrame:
    exp_sql = f"transform(array(array_max({logits_col})), top -> transform({logits_col}, value -> exp(value - top)))[0]"
    return _with_normalized_weights(
        df.withColumn(output_col, expr(exp_sql)), output_col, output_col
    )
