"""Language identification that combines a text with its host and its declared language.

For each language, the posterior is the product of three terms:

- the likelihood of the text, from ``language_profiles``;
- the likelihood of the declared language, which is learned, as many pages declare a wrong one;
- a hierarchical prior from the host's other texts, smoothed towards the rest of its domain, then
  the rest of its top-level domain (``suffix``), then the whole corpus.

The last two are estimated from soft counts (``votes``): text-only posteriors, summed by group.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    struct,
    xxhash64,
)

from playlore.functions.vectors import vector
from playlore.llm.arrays import matrix_to_lists, lists_to_matrix
from playlore.llm.corpus import DOC_KEY, with_doc_key, unpack_row
from playlore.llm.language_profiles import LanguageProfiles
from playlore.operators.joins import lookup_join
from playlore.scratch import materialize_and_clean_up, materialize
from playlore.session import configure

# Pseudo-count: each level's prior has the weight of this many texts at the level below.
SMOOTHING = 5.0
# Prior probability that a declared language is correct, before any votes are counted.
TRUST = 0.8
# Fraction of the prior spread uniformly over all languages, however skewed the host is.
DOUBT = 0.01

# Main language of selected country-code TLDs. It adds ``SMOOTHING`` votes at the suffix level.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cn": "zh",
    "de": "de",
    "es": "es",
    "fr": "fr",
    "it": "it",
    "jp": "ja",
    "mx": "es",
    "nl": "nl",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "uk": "en",
}

_HOST_LEVELS = ("suffix", "domain", "host")
_RESULT_SCHEMA = (
    "language string, confidence double, accepted boolean, text_language string"
)


def page_evidence() -> list[Column]:
    """Return the ``text, host, declared`` columns for a page with ``url`` and ``html``."""
    hidden_pattern = r"<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
    markup_pattern = rf"(?is){hidden_pattern}|<[^<>]*+>|&#?\w++;"
    lang_pattern = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
    host_pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
    return [
        regexp_replace("html", markup_pattern, " ").alias("text"),
        regexp_extract(lower("url"), host_pattern, 1).alias("host"),
        nullif(lower(regexp_extract("html", lang_pattern, 1)), lit("")).alias(
            "declared"
        ),
    ]


def document_evidence(source: str = "source") -> list[Column]:
    """Return a document's ``text``, its source as ``host``, and a null ``declared`` column."""
    return [col("text"), col(source).alias("host"), expr("string(NULL) AS declared")]


def identify_languages(
    evidence: DataFrame, profiles: LanguageProfiles, min_confidence: float = 0.5
) -> DataFrame:
    """Replace ``text`` with ``language, confidence, accepted`` and the text-only ``text_language``.

    ``evidence`` has ``text, host, declared``; a null in any of them contributes no evidence. All
    other columns are kept. A row is accepted if a known language has at least ``min_confidence``.
    A text without letters is undetermined, with confidence 0. Ties are broken alphabetically, and
    duplicate rows each count as a vote. Very long texts are not truncated, but still count as one
    vote. Empty input gives empty output.
    """
    spark = configure(evidence.sparkSession)
    languages = profiles.languages
    host = coalesce(lower(col("host").cast("string")), lit(""))
    domain_pattern = r"([^.]*\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]*))$"
    declared_position = array_position(lit(languages), col("declared"))
    features = evidence.select(
        struct("*").dropFields("text").alias("row"),
        regexp_extract(host, r"\.([^.]*)$", 1).alias("suffix"),
        regexp_extract(host, rf"(?:^|\.){domain_pattern}", 1).alias("domain"),
        host.alias("host"),
        coalesce(pmod(declared_position - 1, lit(len(languages))), lit(-1)).alias(
            "claim"
        ),
        profiles.log_likelihoods(spark, col("text").cast("string")).alias("logs"),
    )
    features = materialize(
        features.withColumn(
            "votes", arrow_udf(_compute_votes_arrow, "array<double>")("logs")
        )
    )

    vote_sum = expr(vector("sum(votes[{k}])", len(languages))).alias("votes")
    # Vote totals by declared language. The last row (index -1) is for texts that declare none.
    votes_by_declared = np.zeros((len(languages) + 1, len(languages)))
    for declared_index, votes in features.groupBy("claim").agg(vote_sum).collect():
        votes_by_declared[declared_index] = votes
    hosts = host_votes = materialize(
        features.filter("host != ''").groupBy(*_HOST_LEVELS).agg(vote_sum)
    )
    for level in _HOST_LEVELS[:-1]:
        level_totals = host_votes.groupBy(level).agg(vote_sum.alias(f"{level}_votes"))
        hosts = lookup_join(hosts, level_totals, [level])
    hosts = hosts.select(
        "host", concat("suffix_votes", "domain_votes", "votes").alias("around")
    )

    combine = partial(_combine_evidence, languages, votes_by_declared, min_confidence)

    def classify(
        logs: pa.Array, around: pa.Array, suffix: pa.Array, declared_index: pa.Array
    ) -> pa.Array:
        return combine(
            lists_to_matrix(logs),
            lists_to_matrix(around),
            suffix.to_pylist(),
            declared_index.to_numpy(),
        )

    level_votes = coalesce(
        "around", array_repeat(lit(0.0), len(_HOST_LEVELS) * len(languages))
    )
    classified = lookup_join(features, hosts, ["host"], "left").withColumn(
        "result",
        arrow_udf(classify, _RESULT_SCHEMA)("logs", level_votes, "suffix", "claim"),
    )
    field_names = classified.schema["result"].dataType.names
    return unpack_row(classified, {name: col("result")[name] for name in field_names})


def keep_identified(
    docs: DataFrame, profiles: LanguageProfiles, min_confidence: float = 0.5
) -> DataFrame:
    """Return the rows of ``doc_id, text, source`` that ``identify_languages`` accepts, unchanged.

    Only the rejected keys are joined back, so if there are few of them no text is shuffled.
    """
    keyed_docs = with_doc_key(docs).withColumn("key_source", xxhash64("row.source"))
    join_keys = [*DOC_KEY, "key_source"]

    def find_rejected_keys() -> DataFrame:
        evidence = keyed_docs.select(*join_keys, *document_evidence("row.source"))
        classified = identify_languages(evidence, profiles, min_confidence)
        return classified.filter("NOT accepted").select(join_keys)

    return unpack_row(
        keyed_docs.join(
            materialize_and_clean_up(docs.sparkSession, find_rejected_keys),
            join_keys,
            "left_anti",
        )
    )


def _softmax(logs: np.ndarray) -> np.ndarray:
    weights = np.exp(logs - logs.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _compute_votes(logs: np.ndarray) -> np.ndarray:
    return _softmax(logs) * logs.any(axis=1, keepdims=True)


def _compute_votes_arrow(logs: pa.Array) -> pa.Array:
    return matrix_to_lists(_compute_votes(lists_to_matrix(logs)))


def _combine_evidence(
    languages: list[str],
    by_claim: np.ndarray,
    min_confidence: float,
    logs: np.ndarray,
    around: np.ndarray,
    suffixes: list[str],
    claims: np.ndarray,
) -> pa.Array:
    labels = np.array(languages)
    own_votes = _compute_votes(logs)
    suffix, domain, host = np.split(around, len(_HOST_LEVELS), axis=1)
    is_suffix_language = (
        np.array([SUFFIX_LANGUAGES.get(tld, "") for tld in suffixes])[:, None] == labels
    )

    # To avoid double counting, each level excludes the next level's votes and the text's own vote.
    prior = np.full(len(labels), 1 / len(labels))
    corpus = by_claim.sum(axis=0) - np.maximum(suffix, own_votes)
    for votes in (
        corpus,
        suffix - domain + SMOOTHING * is_suffix_language,
        domain - host,
        host - own_votes,
    ):
        votes = np.maximum(votes, 0)
        prior = (votes + SMOOTHING * prior) / (
            votes.sum(axis=1, keepdims=True) + SMOOTHING
        )
    prior = (1 - DOUBT) * prior + DOUBT / len(labels)

    is_declared = claims[:, None] == np.arange(len(labels))
    declared_prior = np.where(is_declared, TRUST, (1 - TRUST) / max(len(labels) - 1, 1))
    same_declared_votes = np.maximum(by_claim[claims] - own_votes, 0)
    all_declared_votes = np.maximum(by_claim[:-1].sum(axis=0) - own_votes, 0)
    declared_likelihood = (same_declared_votes + SMOOTHING * declared_prior) / (
        all_declared_votes + SMOOTHING
    )
    declared_likelihood[claims < 0] = 1

    posterior = _softmax(logs + np.log(prior * declared_likelihood))
    has_letters = logs.any(axis=1)
    undetermined = len(labels) - 1
    predicted, text_predicted = (
        np.where(has_letters, x.argmax(axis=1), undetermined) for x in (posterior, logs)
    )
    confidence = posterior.max(axis=1) * has_letters
    columns = {
        "language": labels[predicted],
        "confidence": confidence,
        "accepted": (predicted != undetermined) & (confidence >= min_confidence),
        "text_language": labels[text_predicted],
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
