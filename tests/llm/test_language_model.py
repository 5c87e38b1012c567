"""Tests for the language model: exact counts, normalised probabilities and held-out scores."""

import math
import random
import zlib
from bisect import bisect_right
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from playlore.llm import queries
from playlore.llm.language_model import train_language_model
from playlore.llm.maxent import MaxEnt, MaxEntOptions, Tokens
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_stored_rows,
    make_texts_df,
    with_clashing_columns,
)
from tests.support import assert_rows, settings

SMALL_MODEL_OPTIONS = MaxEntOptions(fan_out=4, depth=3, table_bits=12)


def tokenize(text):
    return [*(text or "").encode().lower().split(), b""]


def unigram_scores(train_rows, rows):
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(math.log10((count + 1) / total) for count in token_counts)
        yield doc_id, len(token_counts), sum(count > 0 for count in token_counts), score


def test_counts_are_exact_outside_shortlist_and_for_edge_cases(spark):
    train_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(0, 3000)),
        (1, "one one"),
        (1, "one one"),
    ]
    rows = [*train_rows, (None, generate_text(1, 40_000)), (7, "never seen")]
    model = train_language_model(
        with_clashing_columns(make_texts_df(spark, train_rows)),
        SMALL_MODEL_OPTIONS,
        2,
        30,
    )
    assert 0 < len(model.shortlist) <= 30 < model.n_words
    scores = model.score(with_clashing_columns(make_texts_df(spark, rows))).toArrow()
    assert_rows(scores.drop_columns("score"), unigram_scores(train_rows, rows))
    assert all(-math.inf < score < 0 for score in scores["score"].to_pylist())


def test_merged_updates_learn_word_order_and_probabilities_sum_to_one(spark):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(20)]

    def generate_sequence():
        start = rng.randrange(20)
        return [words[(start + step) % 20] for step in range(40)]

    train_df = make_texts_df(
        spark, [(doc_id, " ".join(generate_sequence())) for doc_id in range(600)]
    ).repartition(6)
    model = train_language_model(
        train_df, SMALL_MODEL_OPTIONS, rounds=3, tokens_per_group=2000
    )
    test_df = make_texts_df(
        spark,
        [
            (0, " ".join(generate_sequence())),
            (1, " ".join(rng.sample(generate_sequence(), 40))),
        ],
    )
    ordered, shuffled = sorted(model.score(test_df).collect())
    assert ordered.score > ordered.base_score / 2
    assert shuffled.score < shuffled.base_score

    continuations = Tokens.of(pa.array([f"w3 w4 {word}" for word in [*words, ""]]))
    maxent = MaxEnt(SMALL_MODEL_OPTIONS, model.bounds, model.masses, model.weights)
    third_token_indices = continuations.offsets[:-1] + 2
    symbols, log_probs = (
        values[third_token_indices]
        for values in maxent.log_probabilities(continuations)
    )
    assert sum(dict(zip(symbols, np.exp(log_probs))).values()) == pytest.approx(1, 1e-5)


def mix_hash(value):
    value = value * 0x9E3779B97F4A7C15 % 2**64
    return value ^ value >> 32


def reference_score(model, counts, text):
    """Compute the log10 probability of a text by looping over its tokens and the class hierarchy."""
    fan_out = SMALL_MODEL_OPTIONS.fan_out
    depth = SMALL_MODEL_OPTIONS.depth
    bounds = model.bounds.tolist()
    masses = Counter(
        n * fan_out**depth // (len(bounds) + 1) for n in range(len(bounds) + 1)
    )

    def get_symbol(word):
        bucket = bisect_right(bounds, int.from_bytes(word[:8].ljust(8, b"\0"), "big"))
        return bucket * fan_out**depth // (len(bounds) + 1)

    def hash_word(word):
        suffixes = [word[start:] for start in range(0, max(len(word), 1), 8)]
        return sum(
            mix_hash(mix_hash(int.from_bytes(suffix[:8], "little")) + len(suffix))
            for suffix in suffixes
        )

    for word, count in counts.items():
        masses[get_symbol(word)] += count + 1
    score = 0.0
    prev_words = [mix_hash(-1)] * 2
    prev_classes = [mix_hash(-1)] * 2
    for token in tokenize(text):
        features = [
            prev_words[0],
            mix_hash(prev_words[0]) + prev_words[1],
            prev_words[1],
            *prev_classes,
        ]
        for level, tables in enumerate(model.weights):
            span = fan_out ** (depth - 1 - level)
            parent, child = divmod(get_symbol(token) // span, fan_out)
            weight_rows = [
                t[mix_hash(f + parent) >> 64 - SMALL_MODEL_OPTIONS.table_bits]
                for t, f in zip(tables, features)
            ]
            odds = [
                sum(
                    masses[(parent * fan_out + n) * span + leaf] for leaf in range(span)
                )
                * math.exp(sum(min(max(row[n], -7), 7) for row in weight_rows))
                for n in range(fan_out)
            ]
            score += math.log10(odds[child] / sum(odds))
        score += math.log10((counts[token] + 1) / masses[get_symbol(token)])
        prev_words = [mix_hash(hash_word(token)), prev_words[0]]
        prev_classes = [mix_hash(get_symbol(token) // fan_out), prev_classes[0]]
    return score


def test_scores_match_reference_regardless_of_row_order_and_partitioning(spark):
    train_rows = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(40)] + [
        (None, "once and again")
    ] * 20
    train_rows += enumerate(EDGE_CASE_TEXTS)
    model = train_language_model(
        make_texts_df(spark, train_rows), SMALL_MODEL_OPTIONS, 2, tokens_per_group=2000
    )
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "3k"}):
        reordered_df = make_texts_df(spark, train_rows[::-1]).repartition(5)
        retrained_model = train_language_model(
            reordered_df, SMALL_MODEL_OPTIONS, 2, tokens_per_group=2000
        )
    assert np.array_equal(model.weights, retrained_model.weights)

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 50),
                generate_text(99, 400),
                generate_text(1, 30, "de"),
            ]
        )
    )
    scores = dict(
        retrained_model.score(make_texts_df(spark, rows))
        .select("doc_id", "score")
        .collect()
    )
    assert scores == pytest.approx(
        {doc_id: reference_score(model, counts, t) for doc_id, t in rows}, 1e-5
    )


def test_words_with_common_prefix_are_distinct_contexts(spark):
    texts = ["international yes", "internationally no"]
    model = train_language_model(
        make_texts_df(spark, enumerate(texts * 200)), SMALL_MODEL_OPTIONS, rounds=3
    )
    test_df = make_texts_df(spark, enumerate([texts[0], "internationally yes"]))
    seen, unseen = sorted(model.score(test_df).collect())
    assert seen.base_score == unseen.base_score and seen.score > unseen.score + 1


def test_model_trained_on_empty_input_treats_all_tokens_as_unknown(spark):
    empty_df = make_texts_df(spark, [])
    model = train_language_model(empty_df, SMALL_MODEL_OPTIONS, rounds=1)
    assert model.score(empty_df).count() == 0
    assert_rows(model.score(make_texts_df(spark, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0)])


def test_query_beats_unigram_baseline_on_held_out_documents(spark, tiny_tables):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_stored_rows(tiny_tables, "documents")
    ]
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scores = queries.language_model_scores(spark, tiny_tables).toArrow()
    base_scores = scores.select(["doc_id", "n_tokens", "n_known", "base_score"])
    assert_rows(base_scores, unigram_scores(train_rows, rows))
    held_out = scores.to_pandas().query("held_out")
    assert len(held_out) == len(rows) - len(train_rows)
    assert set(held_out.train_tokens) == {
        sum(len(tokenize(text)) for _, text in train_rows)
    }
    assert held_out.score.sum() > 0.99 * held_out.base_score.sum()
