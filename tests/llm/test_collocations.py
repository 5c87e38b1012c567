"""Tests for collocation mining, checked against brute-force n-gram counts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from playlore.llm import phrase_scan, queries
from playlore.llm.collocations import (
    top_n_per_language,
    find_collocations,
    score_phrases,
)
from playlore.llm.phrase_counts import find_frequent_phrases
from tests.llm.samples import EDGE_CASE_TEXTS, run_reference_sql, with_clashing_columns
from tests.support import assert_rows, table

SCHEMA = "lang string, text string"


def count_all_ngrams(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words, lang = re.findall(r"[^ \t]+", segment), (
                "und" if lang is None else lang
            )
            counts[lang, ()] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, ngram) for ngram in zip(*(words[i:] for i in range(size)))
                )
    return +counts


def brute_force_collocations(counts, min_count, nested_percent):
    candidates = {
        key: freq
        for key, freq in counts.items()
        if freq >= min_count and len(key[1]) > 1
    }
    nested = {
        (lang, subphrase)
        for (lang, words), freq in candidates.items()
        for subphrase in (words[i:j] for j in range(len(words) + 1) for i in range(j))
        if subphrase != words and 100 * freq >= nested_percent * counts[lang, subphrase]
    }
    for lang, words in candidates.keys() - nested:
        freq, total = counts[lang, words], counts[lang, ()]
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            split_counts, key=lambda pair: 1000 * freq * total // (pair[0] * pair[1])
        )
        yield lang, " ".join(words), freq, left, right, total, 1000 * freq * total // (
            left * right
        )


def generate_noisy_text(seed, n_words):
    rng = random.Random(seed)
    words = [*"aAbÉé", "New York\tCity", "long" * 5, "long" * 5 + "er", "x\0", *"cdefg"]
    separators = [" "] * 12 + ["  ", " \t ", ", ", "\n", "!?", "\x0b", "\xa0"]
    return "".join(rng.choice(words) + rng.choice(separators) for _ in range(n_words))


ROWS = [
    (["en", "de", None, "und", ""][seed % 5], generate_noisy_text(seed, 40))
    for seed in range(60)
]
ROWS += [("en", text) for text in EDGE_CASE_TEXTS] + [("fr", "to be or not to be")] * 5
ROWS += [("la", "la " * 800_000), ("rare", "too few")]


@pytest.mark.parametrize("max_words, n_shards, mark_bits", [(4, 3, 20), (5, 2, 6)])
def test_counts_and_scores_match_brute_force(spark, max_words, n_shards, mark_bits):
    docs = with_clashing_columns(table(spark, ROWS, SCHEMA))
    phrases_df = find_frequent_phrases(docs, 4, max_words, n_shards, mark_bits)
    counts = count_all_ngrams(ROWS, max_words)
    expected = [
        (lang, " ".join(ngram), len(ngram), n)
        for (lang, ngram), n in counts.items()
        if n >= 4
    ]
    assert_rows(phrases_df.drop("since"), expected)
    for percent in (100, 60):
        assert_rows(
            score_phrases(phrases_df, percent),
            brute_force_collocations(counts, 4, percent),
        )
    # Counting starts for some bigrams before the unigram cycle has finished, and later for others.
    assert {1, 2} <= {row.since for row in phrases_df.filter("size = 2").collect()}


def test_phrases_spanning_chunk_boundaries_are_counted_once(monkeypatch):
    monkeypatch.setattr(phrase_scan, "CHUNK_BYTES", 16)
    rows = [row for row in ROWS[:-2] if row[0] is not None]
    counts = Counter()
    batch = pa.record_batch(list(map(pa.array, zip(*rows))), ["lang", "text"])
    for counts_batch in phrase_scan.ShardScan(1, 2, 4).count(
        batch, marks=np.zeros(1, np.uint8)
    ):
        for row in counts_batch.to_pylist():
            counts[row["lang"], tuple(row["phrase"].split(" ")[: row["size"]])] += row[
                "n"
            ]
    assert +counts == count_all_ngrams(rows, 4)


def test_scores_avoid_int64_overflow_and_ties_break_by_count_then_byte_order(spark):
    total = 9 * 10**15 + 7
    word_count = 3 * 10**12 + 1
    bigram_count = 10**12 + 3
    counts = {"": total, "z": word_count, "é": word_count, "y": 2 * word_count}
    counts |= {"é z": bigram_count, "z é": bigram_count, "é y": 2 * bigram_count}
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    scored_df = score_phrases(
        table(spark, rows, "lang string, phrase string, size int, n bigint")
    )
    top_df = top_n_per_language(scored_df, 2).select("rank", "phrase", "score")
    score = 1000 * bigram_count * total // word_count**2
    assert_rows(top_df, [(1, "é y", score), (2, "z é", score)])


def test_empty_input_has_no_phrases_and_too_many_shards_raises(spark):
    assert find_collocations(table(spark, [], SCHEMA), n_shards=1).count() == 0
    with pytest.raises(ValueError):
        find_frequent_phrases(table(spark, [], SCHEMA), 1, max_words=5, n_shards=51)


def test_query_matches_reference_sql(spark, small_tables):
    expected = run_reference_sql(small_tables, queries.COLLOCATIONS_SQL)
    assert len(expected)
    assert_rows(queries.collocations(spark, small_tables), expected)
