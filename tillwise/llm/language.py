"""Identify the language of web pages from their text, markup and URL.

    P(language | page)  ~  P(text | language) * P(declared language | language) * P(language | host)

Each page with a high-confidence text prediction casts a vote, and aggregated vote counts estimate the other
two factors. Priors are smoothed hierarchically: host towards domain, domain towards suffix (TLD), and suffix
towards the crawl-wide distribution and its country's main language. As a result, the text dominates for long
pages, short and empty pages fall back on the host prior, and a declared language is weighted by how reliable
declarations are across the crawl.
"""

import html
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.concurrency import map_concurrently
from tillwise.llm.frames import broadcast_model, constant, apply_text_udf, sanitize_text
from tillwise.llm.words import Words, chunk_batches, mark_run_starts, windows
from tillwise.operators.joins import lookup
from tillwise.scratch import materialize

# The text model has one weight per language and hashed byte trigram, so it stays within 64 MB.
FEATURE_BITS, MAX_LANGUAGES = 16, 256
# Mixture weight of the trigram distribution pooled over all languages, which accounts for names, quotations and noise.
FOREIGN_LANGUAGE_SHARE = 0.1
# Minimum text-only probability required for a page to vote for a language.
MIN_VOTE_CONFIDENCE = 0.99
# Pseudo-count for the parent-level and declaration priors, and the assumed fraction of correct declarations.
PRIOR_VOTES, DECLARED_TRUST = 5.0, 0.9
# Main language of selected country-code TLDs.
TLD_LANGUAGES = {
    **dict.fromkeys(["at", "de", "li"], "de"),
    **dict.fromkeys(["au", "ie", "nz", "uk", "us"], "en"),
    **dict.fromkeys(["ar", "cl", "es", "mx", "pe"], "es"),
    **dict.fromkeys(["br", "pt"], "pt"),
    **dict.fromkeys(["cn", "tw"], "zh"),
    **{
        "cz": "cs",
        "dk": "da",
        "gr": "el",
        "jp": "ja",
        "kr": "ko",
        "se": "sv",
        "ua": "uk",
        "vn": "vi",
    },
    **{
        suffix: suffix
        for suffix in ["fi", "fr", "hu", "it", "nl", "no", "pl", "ro", "ru", "tr"]
    },
}

_NON_CONTENT_PATTERN = "|".join(
    rf"<{tag}[\s>].*?(?:</{tag}\s*>|$)"
    for tag in ("script", "style", "nav", "footer", "aside")
)
_MARKUP_PATTERN = rf"(?is)<!--.*?(?:-->|$)|{_NON_CONTENT_PATTERN}|<[a-z/!?][^<>]*>"
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]*[^/?#:.\s])"
# Matches the last two hostname labels, or three under second-level registries such as co.uk.
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model over byte trigrams, with one row of log-probabilities for each of the sorted ``languages``."""

    languages: list[str]
    weights: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return one row of log-likelihoods per text, divided by 3 because each byte appears in three trigrams."""
        text_indices, features = _extract_trigrams(texts)
        text_starts = np.flatnonzero(mark_run_starts(text_indices))
        totals = np.zeros((len(texts), len(self.languages)))
        for language_index, weights in enumerate(self.weights):
            totals[text_indices[text_starts], language_index] = np.add.reduceat(
                weights.take(features), text_starts, dtype=np.float64
            )
        return totals / 3


def fit_text_model(
    documents: DataFrame, examples_per_language: int = 2_000
) -> TextModel:
    """Train on about ``examples_per_language`` full texts per ``lang``, sampled by the hash of ``doc_id``.

    Rows without a language are skipped. Only aggregated counts are collected to the driver.
    """
    labelled_df = documents.select(
        "doc_id",
        F.lower(sanitize_text("lang")).alias("lang"),
        sanitize_text("text").alias("text"),
    )
    doc_counts = dict(
        labelled_df.filter("lang != ''").groupBy("lang").count().take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} language labels.")
    languages = sorted(doc_counts)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            text_indices, features = _extract_trigrams(chunk["text"])
            labels = pc.index_in(chunk["lang"], pa.array(languages)).to_numpy()
            flat_indices, counts = np.unique(
                labels[text_indices] << FEATURE_BITS | features, return_counts=True
            )
            yield pa.record_batch({"cell": flat_indices, "n": counts})

    sample_fractions = constant(
        {name: examples_per_language / count for name, count in doc_counts.items()},
        "map<string, double>",
    )
    sample_df = labelled_df.filter(
        F.xxhash64("doc_id") / 2.0**64 + 0.5
        <= F.try_element_at(sample_fractions, F.col("lang"))
    )
    sparse_counts = (
        sample_df.mapInArrow(count_trigrams, "cell int, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(languages), 2**FEATURE_BITS))
    counts.flat[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    trigram_probs = counts / np.maximum(1, counts.sum(axis=1, keepdims=True))
    pooled_probs = (trigram_probs.sum(axis=0) + 2.0**-FEATURE_BITS) / (
        len(languages) + 1
    )
    return TextModel(
        languages,
        np.log(
            (1 - FOREIGN_LANGUAGE_SHARE) * trigram_probs
            + FOREIGN_LANGUAGE_SHARE * pooled_probs
        ).astype(np.float32),
    )


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Predict a ``language`` and its ``confidence`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    The output also includes the ``host`` and the prediction from each signal alone: ``text_language``,
    ``declared_language`` and ``host_language``. All visible text outside navigation is used, without truncation.
    Missing signals are neutral, so a page with null html and url gets the crawl's most common language, with
    that language's share as its confidence. Ties are broken alphabetically, and a model with no languages
    returns nulls. Duplicate rows each vote, extra columns are ignored, and empty input gives empty output.
    """
    signals_df = materialize(_extract_language_signals(pages, model))
    votes_df = materialize(
        signals_df.groupBy("suffix", "domain", "host", "declared", "vote").agg(
            F.count("*").alias("n")
        )
    )
    crawl_prior, declaration_probs = _compute_crawl_statistics(
        votes_df, len(model.languages)
    )
    with_priors_df = lookup(
        signals_df,
        _compute_host_priors(votes_df, model.languages, crawl_prior),
        ["host"],
    )

    # Exclude the page's own vote (leave-one-out) so that its text is not counted twice.
    other_page_votes = F.expr(
        "transform(host_votes, (n, language) -> n - int(host != '' AND language <=> vote))"
    )
    declaration_scores = F.get(
        constant(np.log(declaration_probs).tolist(), "array<array<double>>"),
        F.col("declared"),
    )
    log_likelihoods = F.zip_with(
        "text_scores",
        declaration_scores,
        lambda text_score, declared_score: text_score + declared_score,
    )
    scored_df = with_priors_df.withColumn(
        "prior", _dirichlet_smooth(other_page_votes, F.col("prior"))
    ).withColumn(
        "scores",
        F.zip_with(log_likelihoods, "prior", lambda score, prior: score + F.log(prior)),
    )
    language_names = constant(model.languages, "array<string>")
    return scored_df.select(
        "page_id",
        F.get(language_names, _argmax("scores")).alias("language"),
        _max_probability("scores").alias("confidence"),
        F.nullif("host", F.lit("")).alias("host"),
        F.when(
            F.array_min("text_scores") < 0,
            F.get(language_names, _argmax("text_scores")),
        ).alias("text_language"),
        "declared_language",
        F.get(language_names, _argmax("prior")).alias("host_language"),
    )


def extract_visible_text(pages: pa.Array) -> pa.Array:
    """Extract the text from HTML pages, removing markup, scripts, styles and navigation."""
    stripped = pc.replace_substring_regex(pages, _MARKUP_PATTERN, " ")
    # Drop oversized numeric character references: they are invalid, and Python cannot parse thousands of digits.
    stripped = pc.replace_substring_regex(stripped, r"&#[0-9]{9,}", " ")
    return pa.array(map(html.unescape, stripped.to_pylist()), pa.string())


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hashed feature index of each byte trigram over the terms and their trailing spaces."""
    terms = Words.terms(texts).spaced()
    text_indices, starts, _ = windows(
        np.append(terms.starts, len(terms.data))[terms.offsets], 3
    )
    data = terms.data.astype(np.uint32)
    trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[starts]
    return text_indices, (trigrams * np.uint32(0x9E3779B1) >> (32 - FEATURE_BITS)).view(
        np.int32
    )


def _argmax(scores: str) -> Column:
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def _max_probability(scores: str) -> Column:
    """Return the maximum softmax probability of an array of unnormalized log-probabilities."""
    shifted_scores = F.zip_with(
        scores,
        F.array_repeat(F.array_max(scores), F.size(scores)),
        lambda score, max_score: score - max_score,
    )
    return F.try_divide(
        F.lit(1.0),
        F.aggregate(shifted_scores, F.lit(0.0), lambda acc, x: acc + F.exp(x)),
    )


def _dirichlet_smooth(votes: Column, parent_prior: Column) -> Column:
    """Return the posterior mean given vote counts and a Dirichlet prior centered on ``parent_prior``."""
    totals = F.array_repeat(
        F.aggregate(votes, F.lit(PRIOR_VOTES), lambda acc, n: acc + n), F.size(votes)
    )
    return F.zip_with(
        F.zip_with(votes, parent_prior, lambda n, p: n + PRIOR_VOTES * p),
        totals,
        lambda n, total: n / total,
    )


def _extract_language_signals(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract all per-page signals in one pass. ``declared`` is a 1-based language index, or 0 if absent or unknown."""
    model_broadcast = broadcast_model(pages.sparkSession, model)

    def score_batch(markup: pa.Array) -> pa.Array:
        scores = model_broadcast.value.log_likelihoods(extract_visible_text(markup))
        return pa.ListArray.from_arrays(
            np.arange(len(scores) + 1) * scores.shape[1], scores.ravel()
        )

    declarations = [
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in _LANG_DECLARATION_PATTERNS
    ]
    parsed_df = pages.select(
        "page_id",
        sanitize_text("url").alias("url"),
        sanitize_text("html").alias("html"),
    ).select(
        "page_id",
        F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1).alias("host"),
        F.lower(F.coalesce(*declarations)).alias("declared_language"),
        apply_text_udf(score_batch, "array<double>", "html").alias("text_scores"),
    )
    is_confident = (F.array_min("text_scores") < 0) & (
        _max_probability("text_scores") >= MIN_VOTE_CONFIDENCE
    )
    declared_index = F.array_position(
        constant(model.languages, "array<string>"), F.col("declared_language")
    )
    return parsed_df.withColumns(
        {
            "domain": F.coalesce(
                F.nullif(F.regexp_extract("host", _DOMAIN_PATTERN, 1), F.lit("")),
                "host",
            ),
            "suffix": F.substring_index("host", ".", -1),
            "declared": F.zeroifnull(declared_index).cast("int"),
            "vote": F.when(is_confident, _argmax("text_scores")),
        }
    )


def _compute_crawl_statistics(
    votes_df: DataFrame, num_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the crawl-wide language prior and the P(declared | language) matrix, with one row per declaration."""
    counts = np.zeros((num_languages + 1, num_languages))
    for declared, vote, n in (
        votes_df.filter("vote IS NOT NULL")
        .groupBy("declared", "vote")
        .sum("n")
        .collect()
    ):
        counts[declared, vote] = n
    declaration_prior = DECLARED_TRUST * np.eye(num_languages) + (
        1 - DECLARED_TRUST
    ) / max(1, num_languages)
    declared = (counts[1:] + PRIOR_VOTES * declaration_prior) / (
        counts[1:].sum(axis=0) + PRIOR_VOTES
    )
    return (counts.sum(axis=0) + 1) / (counts.sum() + num_languages), np.vstack(
        [np.ones(num_languages), declared]
    )


def _compute_host_priors(
    votes_df: DataFrame, languages: list[str], crawl_prior: np.ndarray
) -> DataFrame:
    """Return each host's vote counts and a ``prior`` estimated from the other hosts in its domain and suffix."""
    language_indices = constant(list(range(len(languages))), "array<int>")

    def aggregate_votes(keys: tuple[str, ...]) -> DataFrame:
        counts_df = votes_df.groupBy(*keys, "vote").agg(
            F.expr("sum(if(host = '', 0, n)) AS n")
        )
        vote_map = F.expr(
            "map_from_entries(collect_list(struct(coalesce(vote, -1), n))) AS entries"
        )
        dense_counts = F.transform(
            language_indices,
            lambda index: F.zeroifnull(F.try_element_at("entries", index)),
        )
        return materialize(
            counts_df.groupBy(*keys)
            .agg(vote_map)
            .select(*keys, dense_counts.alias(f"{keys[-1]}_votes"))
        )

    def subtract_child_votes(parent: str, child: str) -> Column:
        return F.zip_with(
            f"{parent}_votes",
            f"{child}_votes",
            lambda parent_count, child_count: parent_count - child_count,
        )

    country_priors = {
        suffix: ((crawl_prior + [name == language for name in languages]) / 2).tolist()
        for suffix, language in TLD_LANGUAGES.items()
        if language in languages
    }
    country_prior = F.try_element_at(
        constant(country_priors, "map<string, array<double>>"), F.col("suffix")
    )
    suffix_prior = _dirichlet_smooth(
        subtract_child_votes("suffix", "domain"),
        F.coalesce(country_prior, constant(crawl_prior.tolist(), "array<double>")),
    )
    grouping_keys = [("suffix", "domain", "host"), ("domain",), ("suffix",)]
    hosts_df, domains_df, suffixes_df = map_concurrently(
        votes_df.sparkSession, aggregate_votes, grouping_keys
    )
    hosts_df = lookup(lookup(hosts_df, domains_df, ["domain"]), suffixes_df, ["suffix"])
    return materialize(
        hosts_df.select(
            "host",
            "host_votes",
            _dirichlet_smooth(
                subtract_child_votes("domain", "host"), suffix_prior
            ).alias("prior"),
        )
    )
