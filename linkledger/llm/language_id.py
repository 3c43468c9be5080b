"""Identify the language of web pages by Bayesian fusion of their text, HTML markup and URL.

    P(language | page)  ∝  P(text | language) · P(declared language | language) · P(language | host)

Only the text model is pretrained. The other two terms are estimated from the input pages: each page contributes a
soft vote, its text-based language probabilities weighted by text length. This down-weights declarations from
templates that specify English regardless of content. Votes are smoothed hierarchically: host towards domain, domain
towards suffix (TLD), and suffix towards its country's languages and the global distribution. Each level's prior is a
leave-one-out estimate, so no vote is counted twice.

The HTML is read once and never shuffled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.llm.columns import let, text_or_empty, with_struct_fields
from linkledger.llm.language_text import TextModel, parse_language_code
from linkledger.llm.urls import extract_host
from linkledger.operators.joins import salted_join
from linkledger.operators.scratch import materialize

# Country-code TLDs in which each language is widely used.
SUFFIXES = {
    "ar": "ae eg jo ma sa",
    "cs": "cz",
    "da": "dk",
    "de": "at ch de li",
    "el": "cy gr",
    "en": "au ca ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fi": "fi",
    "fr": "be ca ch fr lu",
    "he": "il",
    "hu": "hu",
    "it": "ch it",
    "ja": "jp",
    "ko": "kr",
    "nl": "be nl",
    "no": "no",
    "pl": "pl",
    "pt": "br pt",
    "ro": "md ro",
    "ru": "by ru",
    "sv": "se",
    "th": "th",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn hk tw",
}

# Prior probabilities that a country-code TLD and a language declaration indicate the correct language.
SUFFIX_CONFIDENCE = 0.8
DECLARATION_CONFIDENCE = 0.9

# Letter count at which a page's vote has weight 0.5. Empty text has weight 0.
HALF_VOTE_LETTERS = 20

# Ads and consent notices are localized for the visitor, so their language often differs from the page's. They are
# detected by the first word of an element's class or id.
_AD_OR_CONSENT_PATTERN = r"""(?=[^<>]*?\s(?:class|id)\s*=\s*["']?(?:ads?|advert\w*|sponsor\w*|cookie\w*|consent)(?![a-z]))"""
_BOILERPLATE_PATTERN = rf"<(script|style|nav|footer|aside|(?:div|section){_AD_OR_CONSENT_PATTERN})\b.*?(?:</\1\s*>|\z)"
_NON_CONTENT_PATTERN = (
    rf"(?is)<!--.*?(?:-->|\z)|{_BOILERPLATE_PATTERN}|<[^<>]*+>|&#?\w{{1,10}};"
)
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]*)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([\w-]*)""",
)
_DOMAIN_PATTERN = (
    r"(?<![^.])[^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.\d][^.]*+)\z"
)


def identify_languages(
    pages: DataFrame, model: TextModel, strength: float = 4.0
) -> DataFrame:
    """Predict the language of each row of ``page_id``, ``url`` and ``html``. Other input columns are dropped.

    Returns ``page_id``, ``host``, ``suffix``, ``declared_lang``, ``text_lang``, ``lang`` and its posterior
    probability ``confidence``. Missing evidence is neutral: a page without text has a null ``text_lang`` and is
    classified by its markup and host, and a page with no evidence gets the most common language. Declared languages
    that the model does not support are ignored. Ties go to the code that sorts first. Duplicate rows each
    contribute a vote. If the model has no languages, ``lang`` and ``confidence`` are null.

    Args:
        strength: the weight of the prior in each estimate, as a pseudo-count of votes.
    """
    if strength <= 0:
        raise ValueError("strength must be positive")
    evidence = materialize(_evidence(pages, model))
    declaration_votes = materialize(
        evidence.groupBy("declared").agg(_elementwise_sum("vote", model).alias("votes"))
    )
    global_prior = 1 + _collect_vote_totals(declaration_votes, model)
    global_prior = _to_double_array(global_prior / global_prior.sum())
    hosts = _host_priors(evidence, model, global_prior, strength)
    declarations = _declaration_likelihoods(
        declaration_votes.filter("declared IS NOT NULL"), model, strength
    )
    joined = salted_join(
        salted_join(evidence, declarations, ["declared"], "left"),
        hosts,
        ["host"],
        "left",
    )
    prior = F.coalesce(
        _leave_one_out_mean(F.col("votes"), F.col("vote"), F.col("prior"), strength),
        global_prior,
    )
    context_scores = F.coalesce(
        F.zip_with(prior, "likelihoods", lambda a, b: a * b), prior
    )
    posterior = _softmax(
        F.zip_with(
            "log_likelihoods",
            context_scores,
            lambda log_lik, score: log_lik + F.log(score),
        )
    )
    return joined.withColumn("posterior", posterior).select(
        *("page_id", "host", "suffix", "declared_lang"),
        F.when(
            F.col("n_letters") > 0, _argmax_language(F.col("log_likelihoods"), model)
        ).alias("text_lang"),
        _argmax_language(F.col("posterior"), model).alias("lang"),
        F.array_max("posterior").alias("confidence"),
    )


def _evidence(pages: DataFrame, model: TextModel) -> DataFrame:
    html = text_or_empty("html")
    parsed = pages.select(
        "page_id",
        F.nullif(
            F.regexp_replace(
                extract_host(text_or_empty("url")), r"^.*@|\.?(?::\d*)?\z", ""
            ),
            F.lit(""),
        ).alias("host"),
        F.coalesce(
            *(
                parse_language_code(F.regexp_extract(html, pattern, 1))
                for pattern in _DECLARATION_PATTERNS
            )
        ).alias("declared_lang"),
        F.regexp_replace(html, _NON_CONTENT_PATTERN, " ").alias("content"),
    )
    weight = F.col("n_letters") / (F.col("n_letters") + HALF_VOTE_LETTERS)
    return (
        with_struct_fields(parsed, model.evidence(F.col("content")))
        .drop("content")
        .withColumns(
            {
                "domain": F.coalesce(
                    F.regexp_substr("host", F.lit(_DOMAIN_PATTERN)), "host"
                ),
                "suffix": F.regexp_extract("host", r"\.([^.\d][^.]*+)\z", 1),
                "declared": F.when(
                    F.col("declared_lang").isin(model.languages), F.col("declared_lang")
                ),
                "vote": F.transform(
                    _softmax(F.col("log_likelihoods")), lambda prob: prob * weight
                ),
            }
        )
    )


def _host_priors(
    evidence: DataFrame, model: TextModel, global_prior: Column, strength: float
) -> DataFrame:
    """Return each ``host`` with its total page ``votes`` and a ``prior`` estimated from all other hosts.

    Each host contributes a total weight below 1 to its domain, as does each domain to its suffix, so large sites
    cannot dominate the prior.
    """

    def aggregate_votes(df: DataFrame, *keys: str) -> DataFrame:
        totals = df.groupBy(*keys).agg(_elementwise_sum("vote", model).alias("votes"))
        return materialize(
            totals.withColumn(
                "vote", _scale(F.col("votes"), 1 / (_array_sum(F.col("votes")) + 1))
            )
        )

    def propagate_prior(
        children: DataFrame, parents: DataFrame, join_key: str
    ) -> DataFrame:
        parent_stats = parents.select(
            join_key, F.col("votes").alias("all_votes"), "prior"
        )
        prior = _leave_one_out_mean(
            F.col("all_votes"), F.col("vote"), F.col("prior"), strength
        )
        return salted_join(children, parent_stats, [join_key]).withColumn(
            "prior", prior
        )

    hosts = aggregate_votes(
        evidence.filter("host IS NOT NULL"), "suffix", "domain", "host"
    )
    domains = aggregate_votes(hosts, "suffix", "domain")
    country_mask = _to_double_array(
        [
            F.col("suffix").isin(SUFFIXES.get(code, "").split()).cast("double")
            for code in model.languages
        ]
    )
    country_prior = F.zip_with(
        _normalize(country_mask),
        global_prior,
        lambda a, b: SUFFIX_CONFIDENCE * a + (1 - SUFFIX_CONFIDENCE) * b,
    )
    suffixes = aggregate_votes(domains, "suffix").withColumn(
        "prior",
        F.when(_array_sum(country_mask) > 0, country_prior).otherwise(global_prior),
    )
    return propagate_prior(
        hosts, propagate_prior(domains, suffixes, "suffix"), "domain"
    ).select("host", "votes", "prior")


def _declaration_likelihoods(
    votes_df: DataFrame, model: TextModel, strength: float
) -> DataFrame:
    """Estimate the ``likelihoods`` P(declared | language) from the ``votes`` for each ``declared`` language."""
    chance_prob = (1 - DECLARATION_CONFIDENCE) / max(len(model.languages), 1)

    def add_pseudo_counts(votes: Column, code: Column) -> Column:
        return votes + strength * (
            chance_prob
            + DECLARATION_CONFIDENCE * (code == F.col("declared")).cast("double")
        )

    counts = F.zip_with("votes", _language_codes(model), add_pseudo_counts)
    totals = _to_double_array(_collect_vote_totals(votes_df, model) + strength)
    return votes_df.select(
        "declared", F.zip_with(counts, totals, lambda a, b: a / b).alias("likelihoods")
    )


def _collect_vote_totals(votes_df: DataFrame, model: TextModel) -> np.ndarray:
    """Sum ``votes`` per language and collect the totals to the driver."""
    return np.array(
        [
            votes or 0.0
            for votes in votes_df.agg(_elementwise_sum("votes", model)).first()[0]
        ]
    )


def _leave_one_out_mean(
    votes: Column, own_vote: Column, prior: Column, strength: float
) -> Column:
    """Return the Dirichlet posterior mean given ``votes``, excluding ``own_vote``."""
    other_votes = F.zip_with(
        votes, own_vote, lambda total, own: F.greatest(total - own, F.lit(0.0))
    )
    return _normalize(
        F.zip_with(other_votes, prior, lambda count, prob: count + strength * prob)
    )


def _to_double_array(values: list | np.ndarray) -> Column:
    return F.array(*map(F.lit, values)).cast("array<double>")


def _elementwise_sum(col_name: str, model: TextModel) -> Column:
    return _to_double_array(
        [F.sum(F.col(col_name)[i]) for i in range(len(model.languages))]
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _scale(values: Column, factor: Column) -> Column:
    return let(
        factor,
        lambda bound_factor: F.transform(values, lambda value: value * bound_factor),
    )


def _normalize(values: Column) -> Column:
    return let(
        values,
        lambda bound_values: _scale(
            bound_values, F.try_divide(F.lit(1), _array_sum(bound_values))
        ),
    )


def _softmax(logits: Column) -> Column:
    def shifted_exp(bound_logits: Column) -> Column:
        return let(
            F.array_max(bound_logits),
            lambda max_logit: F.transform(bound_logits, lambda x: F.exp(x - max_logit)),
        )

    return _normalize(let(logits, shifted_exp))


def _language_codes(model: TextModel) -> Column:
    return F.lit(model.languages).cast("array<string>")


def _argmax_language(scores: Column, model: TextModel) -> Column:
    return F.get(
        _language_codes(model),
        F.array_position(scores, F.array_max(scores)).cast("int") - 1,
    )
