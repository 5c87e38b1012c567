"""Tests for neighbour models and Slope One on skewed data with several hot items and heavy users."""

import random
from functools import partial
from itertools import product

import pytest

from playlore.models import KNNBaseline, KNNBasic, KNNWithMeans, KNNWithZScore
from playlore.operators import hits, overlaps
from playlore.operators.matrix import RatingMatrix
from playlore.operators.similarity import COSINE, find_most_similar
from tests.brute_force import BruteForceReference, profiles, similarity
from tests.samples import rated, make_many_hot_key_ratings
from tests.support import (
    assert_rows,
    make_pairs_df,
    make_ratings_df,
    submit_concurrently,
)

SCALE = (0, 5)
SERVED_PREDICTOR = KNNBaseline(k=3)


def make_three_hot_item_ratings(size: int) -> dict[tuple[str, str], float]:
    rng, pairs = random.Random(size), set()
    for index in range(size):
        pairs |= {(index, hot_item) for hot_item in range(3) if rng.random() < 0.6}
        pairs |= {(heavy_user, index) for heavy_user in range(2) if rng.random() < 0.7}
        pairs |= {(index, rng.randrange(size)) for _ in range(2)}
    return rated(pairs, rng)


def make_shared_hot_item_ratings(size: int) -> dict[tuple[str, str], float]:
    rng, pairs = random.Random(size), set()
    for index in range(size):
        hot_keys = [
            key
            for key, probability in enumerate((0.95, 0.85, 0.2))
            if rng.random() < probability
        ]
        pairs |= {(index, key) for key in hot_keys} | {(key, index) for key in hot_keys}
        pairs |= {(index, rng.randrange(size))} if index % 3 == 0 else set()
    return rated(pairs, rng)


TABLES = {
    "crowd": make_shared_hot_item_ratings(90),
    "few": make_three_hot_item_ratings(40),
    "many": make_many_hot_key_ratings(110),
}
NEW_PAIRS = {
    (n, song) for n in range(25) for song in (0, n % 4, n % 7, 3 * n, 999)[: 1 + n % 5]
}
NEW_USER_RATINGS = rated(NEW_PAIRS, random.Random(0), "new")


def all_pairs(ratings):
    return list(product(*(sorted(set(ids)) for ids in zip(*ratings))))


def rank_top_n(group_id, rows, key, n):
    return [
        (group_id, position, *row)
        for position, row in enumerate(sorted(rows, key=key)[:n], 1)
    ]


@pytest.fixture(scope="module", params=TABLES)
def ratings(request):
    return TABLES[request.param]


def test_ties_between_identical_profiles_are_broken_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(hits, "MAX_PAIRED", 8)
    monkeypatch.setattr(overlaps, "TILE_SIZE", 4)
    rng = random.Random(1)
    pairs = [(n, hot_item) for n in range(150) for hot_item in range(2 + n % 2)]
    pairs += [(n, 3 + n // 3) for n in range(30)]
    ratings = {(f"u{user}", f"i{item}"): rng.choice((1, 4)) for user, item in pairs}
    matrix = RatingMatrix(make_ratings_df(spark, ratings))
    reference = BruteForceReference(ratings)

    def fit_and_predict(predictor):
        predictions_df = predictor.fit(matrix, SCALE).transform(
            make_pairs_df(spark, all_pairs(ratings))
        )
        columns = ("user_id", "item_id", "prediction", "was_impossible", "actual_k")
        return predictions_df.select(*columns).toArrow()

    futures = submit_concurrently(
        {
            predictor: partial(fit_and_predict, predictor)
            for predictor in (KNNWithMeans(k=3), SERVED_PREDICTOR)
        }
    )
    for predictor, future in futures.items():
        expected = [
            (*pair, *reference.predict(predictor, *pair, SCALE))
            for pair in all_pairs(ratings)
        ]
        assert_rows(future.result(), expected)
