import numpy as np
import pytest

from playlore.models import SVD, BaselineOnly, KNNBaseline, KNNWithMeans, Model
from playlore.operators.matrix import RatingMatrix
from playlore.recommend import (
    top_by_mood,
)
from tests.brute_force import BruteForceReference
from tests.samples import make_skewed_ratings
from tests.support import assert_rows, make_pairs_df, make_ratings_df, table

RATINGS = make_skewed_ratings(4, n_users=50, n_items=60) | {("loner", "rarity"): 3.0}
USERS, ITEMS = (sorted(set(ids)) for ids in zip(*RATINGS))

METHODS = {
    "adding up": {},
    "few staples": {"n_staples": 5},
    "pruning": {"max_reach": -1},
    "both": {"max_partner_size": 30},
}


@pytest.fixture(scope="module")
def matrix(spark):
    return RatingMatrix(make_ratings_df(spark, RATINGS))


def brute_force_top_n(score_fn, n: int) -> list[tuple]:
    recommendations = []
    for user in USERS:
        candidates = [
            (item, *score_fn(user, item))
            for item in ITEMS
            if (user, item) not in RATINGS
        ]
        candidates.sort(key=lambda row: (-round(row[1], 9), row[0]))
        recommendations += [
            (user, position, *row) for position, row in enumerate(candidates[:n], 1)
        ]
    return recommendations


def make_four_cluster_model(spark, size: int) -> Model:
    rng = np.random.default_rng(0)
    user_factors = rng.normal(size=(4, 3))[np.arange(size) % 4] + rng.normal(
        0, 0.2, (size, 3)
    )
    tables = {
        side: table(
            spark,
            [(str(n), n, 0.0, vector) for n, vector in enumerate(vectors.tolist(), 1)],
            f"{side}_id string, {side}_no bigint, {side}_bias double, {side}_factors array<double>",
        )
        for side, vectors in {
            "user": user_factors,
            "item": rng.normal(size=(size, 3)),
        }.items()
    }
    return Model(
        SVD(n_factors=3), (0, 5), tables, {"mean": 0.0, "std": 1.0, "offset": 0.0}
    )


def test_top_by_mood_excludes_played_songs_and_may_return_fewer_results(spark):
    ratings = {("a", "good"): 5.0, ("b", "poor"): 1.0}
    model = BaselineOnly().fit(make_ratings_df(spark, ratings), (0, 1))
    reference = BruteForceReference(ratings)
    listens = [
        ("a", "good", "sad"),
        ("b", "poor", "sad"),
        ("c", "new", "sad"),
        ("c", "new", "calm"),
    ]
    recommendations_df = top_by_mood(
        model, table(spark, listens, "user_id string, item_id string, mood string")
    )
    expected = {"a": ["new", "poor"], "b": ["good", "new"], "c": ["good", "poor"]}
    assert_rows(
        recommendations_df,
        [
            (user, "sad", position, item, reference.baseline(user, item))
            for user, items in expected.items()
            for position, item in enumerate(items, 1)
        ],
    )


def test_top_by_mood_does_not_shuffle_candidates(spark, matrix):
    listens_df = make_pairs_df(spark, RATINGS).selectExpr("*", "'calm' AS mood")
    recommendations_df = top_by_mood(BaselineOnly().fit(matrix, (0, 5)), listens_df)
    assert (
        "hashpartitioning"
        not in recommendations_df._jdf.queryExecution().executedPlan().toString()
    )
