"""Language identification by Bayesian fusion of text and source metadata.

The posterior of a language is the product of three factors:

- the text likelihood, which dominates for long texts;
- the likelihood of the language declared in the markup, estimated from the agreement between
  declarations and texts across the corpus, so a template's default "en" carries little weight;
- the host prior, smoothed hierarchically: host towards domain, domain towards top-level domain
  (TLD), and TLD towards the corpus distribution and the language of the TLD's country.

All priors are sums of text-only posteriors from one grouped aggregation. To avoid double counting,
each level excludes the counts of the level below it, and the host level excludes the current row.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    exp,
    from_json,
    greatest,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract,
    transform,
    when,
    zip_with,
)

from playmart.llm.addresses import (
    extract_registered_domain,
    normalize_host,
    extract_tld,
)
from playmart.llm.batches import (
    to_list_array,
    map_text_batches,
    named,
    broadcast_with_code,
)
from playmart.llm.trigram_model import UNDETERMINED, TrigramModel
from playmart.operators.skew import spread_join
from playmart.warehouse.scratch import Scratch

# Country-code TLDs, grouped by their dominant language.
COUNTRY_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

# Prior probabilities that a page is in its country's language and that a declaration is correct.
COUNTRY_LANGUAGE_PRIOR = 0.8
DECLARATION_ACCURACY = 0.9
# Pseudocount: the number of rows a level needs to carry as much weight as its parent level.
PRIOR_STRENGTH = 5.0

_HOST_LEVELS = ("suffix", "domain", "site")
_DECLARATION_PATTERNS = (
    r"""<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)


def declared_language(html: Column) -> Column:
    """Return the language code (without region) from ``<html>``, else from a meta tag, or null."""
    codes = (
        regexp_extract(html, f"(?i){pattern}", 1) for pattern in _DECLARATION_PATTERNS
    )
    return lower(coalesce(*(nullif(code, lit("")) for code in codes)))


def identify_languages(
    df: DataFrame,
    model: TrigramModel,
    *,
    keep: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    host_column: str | None = None,
    declared_column: str | None = None,
) -> DataFrame:
    """Predict the language of each row.

    Return the ``keep`` columns, ``language``, its posterior as ``confidence``, and the prediction
    from each signal alone: ``text_language``, ``declared_language`` and ``host_language``.

    Texts are not truncated. Null signals, texts without letters and declared languages unknown to
    the model are ignored; a row with no signal is ``UNDETERMINED``, with null confidence. Ties are
    broken alphabetically. Duplicate rows are each scored and counted. Other columns are ignored.
    """
    scratch = Scratch(df.sparkSession)
    languages = list(model.languages)
    keep_aliases = [f"kept_{i}" for i in range(len(keep))]

    def lowercase_or_null(column: str | None) -> Column:
        return lower((named(column) if column else lit(None)).cast("string"))

    declared = lowercase_or_null(declared_column)
    inputs = df.select(
        *map(named, keep),
        normalize_host(coalesce(lowercase_or_null(host_column), lit(""))),
        when(declared.isin(languages), declared),
        named(text_column).cast("string"),
    ).toDF(*keep_aliases, "site", "declared", "text")
    evidence = scratch.keep(_with_likelihoods(inputs, model))
    counts = scratch.keep(_grouped_counts(evidence, len(languages)))
    counts_by_declared = dict(
        counts.filter("suffix IS NULL").select("declared", "counts").collect()
    )
    host_priors = scratch.keep(_host_priors(counts, languages, counts_by_declared))

    joined = spread_join(
        evidence, host_priors, ["site"], spread_by=[*keep_aliases, "text_scores"]
    )
    leave_one_out = when(
        col("site") != "", _subtract_counts("counts", "own")
    ).otherwise(col("above"))
    with_prior = joined.withColumn(
        "prior", _posterior_mean(leave_one_out, col("above"))
    )
    weights = zip_with(
        "prior",
        _declared_likelihoods(languages, counts_by_declared),
        lambda a, b: a * b,
    )
    weights = zip_with(
        weights, "text_scores", lambda weight, score: weight * exp(score)
    )
    scored = with_prior.withColumn("weights", weights)

    def argmax_language(scores_column: str) -> Column:
        position = array_position(scores_column, array_max(scores_column)).cast("int")
        return element_at(lit(languages), position)

    has_text = col("n_trigrams") > 0
    has_host = col("site") != ""
    has_evidence = has_text | has_host | col("declared").isNotNull()
    return scored.select(
        *(col(alias).alias(name) for alias, name in zip(keep_aliases, keep)),
        when(has_evidence, argmax_language("weights"))
        .otherwise(UNDETERMINED)
        .alias("language"),
        when(has_evidence, array_max("weights") / _array_sum("weights")).alias(
            "confidence"
        ),
        when(has_text, argmax_language("text_scores")).alias("text_language"),
        col("declared").alias("declared_language"),
        when(has_host, argmax_language("prior")).alias("host_language"),
    )


def _with_likelihoods(df: DataFrame, model: TrigramModel) -> DataFrame:
    """Replace the text with its trigram count, log-likelihoods and text-only posteriors (``own``)."""
    broadcast_model = broadcast_with_code(df.sparkSession, model)

    def score_batch(texts):
        scores, n_trigrams = broadcast_model.value.log_likelihoods(texts)
        posteriors = (
            np.exp(scores) * ((n_trigrams > 0) / np.exp(scores).sum(axis=1))[:, None]
        )
        offsets = np.arange(len(texts) + 1) * scores.shape[1]
        return {
            "n_trigrams": n_trigrams,
            "text_scores": to_list_array(scores.ravel(), offsets),
            "own": to_list_array(posteriors.ravel(), offsets),
        }

    ddl = "n_trigrams bigint, text_scores array<double>, own array<double>"
    return map_text_batches(df, lambda: score_batch, ddl)


def _grouped_counts(evidence: DataFrame, n_languages: int) -> DataFrame:
    """Sum the text-only posteriors per TLD, domain and host, and per declared language."""
    site = col("site")
    with_levels = evidence.withColumns(
        {"suffix": extract_tld(site), "domain": extract_registered_domain(site)}
    )
    grouping_sets = [_HOST_LEVELS[:1], _HOST_LEVELS[:2], _HOST_LEVELS, ["declared"]]
    counts = array(*(F.sum(col("own")[i]) for i in range(n_languages)))
    return with_levels.groupingSets(grouping_sets, *_HOST_LEVELS, "declared").agg(
        counts.alias("counts")
    )


def _host_priors(
    counts: DataFrame, languages: list[str], counts_by_declared: dict
) -> DataFrame:
    """Return each ``site`` with its ``counts`` and the prior from its parent levels (``above``)."""
    totals = sum(map(np.array, counts_by_declared.values()), np.ones(len(languages)))
    corpus_prior = totals / totals.sum()
    prior = lit(corpus_prior.tolist())
    for language, one_hot in zip(languages, np.eye(len(languages))):
        if language in COUNTRY_SUFFIXES:
            country_prior = lit(
                (
                    corpus_prior + COUNTRY_LANGUAGE_PRIOR * (one_hot - corpus_prior)
                ).tolist()
            )
            suffixes = COUNTRY_SUFFIXES[language].split()
            prior = when(col("suffix").isin(suffixes), country_prior).otherwise(prior)

    suffixes = counts.filter("suffix IS NOT NULL AND domain IS NULL")
    domains = counts.filter("domain IS NOT NULL AND site IS NULL")
    hosts = counts.filter("site IS NOT NULL")
    for level, level_counts in (("domain", domains), ("suffix", suffixes)):
        lookup = level_counts.select(level, col("counts").alias(f"in_{level}"))
        hosts = spread_join(hosts, lookup, [level], spread_by=["site"])
    suffix_prior = _posterior_mean(_subtract_counts("in_suffix", "in_domain"), prior)
    hosts = hosts.withColumn(
        "above", when(col("suffix") != "", suffix_prior).otherwise(prior)
    )
    domain_prior = _posterior_mean(
        _subtract_counts("in_domain", "counts"), col("above")
    )
    return hosts.select("site", "counts", domain_prior.alias("above"))


def _declared_likelihoods(languages: list[str], counts_by_declared: dict) -> Column:
    """Return P(row's declared language | true language) for each language."""
    n_languages = len(languages)
    prior = np.where(
        np.eye(n_languages),
        DECLARATION_ACCURACY,
        (1 - DECLARATION_ACCURACY) / max(n_languages - 1, 1),
    )
    observed = np.array(
        [
            counts_by_declared.get(declared, [0.0] * n_languages)
            for declared in languages
        ]
    )
    likelihoods = observed + PRIOR_STRENGTH * prior
    likelihoods /= likelihoods.sum(axis=0)
    matrix = from_json(lit(str(likelihoods.tolist())), "array<array<double>>")
    row_likelihoods = map_from_arrays(lit(languages), matrix)[col("declared")]
    return coalesce(row_likelihoods, lit([1.0] * n_languages))


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _subtract_counts(counts_column: str, excluded_column: str) -> Column:
    return zip_with(
        counts_column, excluded_column, lambda a, b: greatest(a - b, lit(0.0))
    )


def _posterior_mean(counts: Column, prior: Column) -> Column:
    """Return the Dirichlet posterior mean, given observed ``counts`` and prior mean ``prior``."""
    weights = zip_with(counts, prior, lambda count, mean: count + PRIOR_STRENGTH * mean)
    return aggregate(
        weights,
        lit(0.0),
        lambda total, weight: total + weight,
        lambda total: transform(weights, lambda weight: weight / total),
    )
