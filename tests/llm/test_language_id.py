"""Tests for language identification. All pages and URLs are synthetic."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playlore.llm import queries
from playlore.llm.language_id import (
    document_evidence,
    identify_languages,
    keep_identified,
    page_evidence,
)
from playlore.llm.language_profiles import train_profiles
from tests.llm.samples import (
    SYLLABLES,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, collect_sorted_rows, table

PAGES_SCHEMA = "name string, url string, html string"
# This word occurs equally often in every language's training data.
AMBIGUOUS_WORD = "xkx"
LABELS_SCHEMA = "text string, lang string"
LABELLED_ROWS = [
    (f"{generate_text(n, 60, lang)} {AMBIGUOUS_WORD}", lang)
    for lang in SYLLABLES
    for n in range(30)
]


@pytest.fixture(scope="module")
def profiles(spark):
    return train_profiles(
        table(spark, [*LABELLED_ROWS, (None, "en"), ("a", None)], LABELS_SCHEMA)
    )


def make_page(text, declared_lang=None):
    return (
        f"<HTML class=x lang='{declared_lang}'>" if declared_lang else "<html>"
    ) + f"<p>{text}</p>"


def test_metadata_resolves_ambiguous_text_but_does_not_override_clear_text(
    spark, profiles
):
    def make_site_rows(host, language):
        return [
            (None, f"http://{host}/{n}", make_page(generate_text(n, 40, language)))
            for n in range(20)
        ]

    rows = (
        make_site_rows("a.example.com", "fr")
        + make_site_rows("b.example.com", "de")
        + make_site_rows("m.sample.org", "fr")
    )
    rows += [
        row
        for host in ("c.test", "d.test", "e.test")
        for row in make_site_rows(host, "en")
    ]
    cases = {
        "nothing": (None, make_page(AMBIGUOUS_WORD), "en"),
        "host": ("https://user@B.example.com:80/x", make_page(AMBIGUOUS_WORD), "de"),
        "domain": ("http://new.sample.org", make_page(AMBIGUOUS_WORD), "fr"),
        "learned suffix": ("http://unseen.org", make_page(AMBIGUOUS_WORD), "fr"),
        "country suffix": ("http://example.de/", make_page(AMBIGUOUS_WORD), "de"),
        "markup": (None, make_page(AMBIGUOUS_WORD, "DE-at"), "de"),
        "text": (
            "http://b.example.com/",
            make_page(generate_text(1, 40, "fr"), "de"),
            "fr",
        ),
        "script": (
            None,
            f"<script>{generate_text(1, 400, 'de')}</script>{generate_text(1, 20, 'fr')}",
            "fr",
        ),
        "foreign": ("http://c.test/", make_page("это совсем другой язык"), "und"),
        "null": ("not a url", None, "und"),
    }
    rows += [(name, url, html) for name, (url, html, _) in cases.items()]
    pages = table(spark, rows, PAGES_SCHEMA)
    result = identify_languages(pages.select("name", *page_evidence()), profiles)
    expected = [(name, language) for name, (_, _, language) in cases.items()]
    assert_rows(result.filter("name IS NOT NULL").select("name", "language"), expected)


def hash_trigrams(text):
    words = re.findall(rb"[a-z\x80-\xff]+", (text or "").lower().encode())
    trigrams = (
        (b"\0%b\0" % word)[i : i + 3] for word in words for i in range(len(word))
    )
    return [
        int.from_bytes(trigram, "big") * 0x9E3779B1 % 2**32 >> 15
        for trigram in trigrams
    ]


def normalise_weights(weights):
    return {
        language: weight / sum(weights.values()) for language, weight in weights.items()
    }


def reference_posteriors(rows):
    """Yield the posterior for each ``(text, host, declared)`` row, using leave-one-out vote counts."""
    counts = {language: Counter() for language in sorted(SYLLABLES)}
    for text, language in LABELLED_ROWS:
        counts[language].update(hash_trigrams(text))

    def likelihood(text, trigram_counts):
        ratios = (
            0.98 * trigram_counts[gram] * 2**17 / trigram_counts.total() + 0.02
            for gram in hash_trigrams(text)
        )
        return math.prod(ratio ** (1 / 3) for ratio in ratios)

    def count_shared_suffixes(*hosts):
        first, second = ((host or "").split(".") for host in hosts)
        return sum(first[n:] == second[n:] for n in range(3)) if all(hosts) else 0

    all_odds = [
        {lang: likelihood(row[0], c) for lang, c in counts.items()} | {"und": 1}
        for row in rows
    ]
    for row_odds, (_, host, declared) in zip(all_odds, rows):
        other_rows = [
            (normalise_weights(odds), *row[1:])
            for odds, row in zip(all_odds, rows)
            if odds is not row_odds
        ]
        prior = dict.fromkeys(row_odds, 1 / 4)
        for level in range(4):
            votes = Counter(de=5 * (level == 1 and (host or "").endswith(".de")))
            for vote, other_host, _ in other_rows:
                votes.update(
                    vote if count_shared_suffixes(host, other_host) == level else {}
                )
            prior = normalise_weights(
                {lang: votes[lang] + 5 * prob for lang, prob in prior.items()}
            )

        def declared_likelihood(lang):
            matching_votes = sum(
                vote[lang]
                for vote, _, other_declared in other_rows
                if other_declared == declared
            )
            total_votes = sum(
                vote[lang] for vote, _, other_declared in other_rows if other_declared
            )
            declared_prior = 0.8 if lang == declared else 0.2 / 3
            return (
                (matching_votes + 5 * declared_prior) / (total_votes + 5)
                if declared
                else 1
            )

        yield normalise_weights(
            {
                lang: row_odds[lang]
                * (0.99 * prior[lang] + 0.01 / 4)
                * declared_likelihood(lang)
                for lang in row_odds
            }
        )


def test_posterior_matches_reference_implementation(spark, profiles):
    hosts = [
        "a.one.com",
        "b.one.com",
        "a.two.com",
        "a.one.de",
        "b.two.de",
        "c.three.org",
        None,
    ]
    rows = [
        (
            f"{generate_text(n, 1, list(SYLLABLES)[n % 3])[: n % 4]} {AMBIGUOUS_WORD}",
            hosts[n % 7],
            declared,
        )
        for n, declared in enumerate([None, "en", "de", "fr", "de"] * 12)
    ]
    evidence = [(n, *row) for n, row in enumerate([*rows, ("123", hosts[0], "fr")])]
    evidence = table(
        spark, evidence, "id bigint, text string, host string, declared string"
    )
    result = identify_languages(evidence, profiles).select(
        "id", "language", "confidence"
    )
    posteriors = enumerate(reference_posteriors(rows))
    expected = [(n, max(p, key=p.get), max(p.values())) for n, p in posteriors]
    assert sum(confidence < 0.9 for _, _, confidence in expected) > 10
    assert_rows(result, [*expected, (60, "und", 0.0)], tolerance=1e-5)


def test_ties_break_alphabetically_and_too_many_languages_raises(spark):
    docs = table(
        spark, [("same words", lang) for lang in ("zz", "mm", "nn")], LABELS_SCHEMA
    )
    evidence = docs.limit(1).selectExpr(
        "text", "string(NULL) AS host", "string(NULL) AS declared"
    )
    result = identify_languages(evidence, train_profiles(docs))
    assert_rows(
        result.select("language", "confidence", "accepted"),
        [("mm", 1 / 3, False)],
        1e-9,
    )
    with pytest.raises(ValueError, match="max_languages"):
        train_profiles(
            table(spark, [("words", f"l{n}") for n in range(201)], LABELS_SCHEMA)
        )


def test_only_undetermined_rows_are_dropped(spark, profiles):
    identified_rows = [
        (1, generate_text(1, 30), "s"),
        (1, generate_text(1, 30), "s"),
        (None, generate_text(2, 200_000, "de"), None),
    ]
    undetermined_rows = [
        (1, None, "s"),
        (2, "", None),
        (None, "12 - 34", "s"),
        (3, "日本語のテキストです", "s"),
    ]
    docs = table(
        spark,
        identified_rows + undetermined_rows,
        "doc_id bigint, text string, source string",
    )
    docs = with_clashing_columns(docs)
    result = keep_identified(docs, profiles)
    assert result.columns == docs.columns
    assert_rows(result.select("doc_id", "text", "source"), identified_rows)
    assert keep_identified(docs.limit(0), profiles).count() == 0


def test_all_rows_are_undetermined_without_training_labels(spark):
    docs = table(
        spark, [("words", None, "s")], "text string, lang string, source string"
    )
    result = identify_languages(docs.select(*document_evidence()), train_profiles(docs))
    assert_rows(result.select("language", "accepted"), [("und", False)])


def test_held_out_accuracy_on_sample_documents(spark, small_tables):
    docs = queries.read(spark, small_tables, "documents")
    is_held_out = F.hash("text") % 2 == 0
    evidence = docs.filter(is_held_out).select("lang", *document_evidence())
    result = identify_languages(evidence, train_profiles(docs.filter(~is_held_out)))
    assert (
        result.selectExpr("avg(int(accepted AND language = lang))").first()[0] >= 0.99
    )


def test_query_covers_every_document_and_page(spark, tiny_tables):
    predictions = collect_sorted_rows(
        queries.languages(spark, tiny_tables).select("doc_id", "language", "declared")
    )
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_stored_rows(tiny_tables, "documents")
    }
    assert len(predictions) == len(labels) + len(read_stored_rows(tiny_tables, "pages"))
    is_correct = [
        language == labels.get(doc_id, declared)
        for doc_id, language, declared in predictions
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
