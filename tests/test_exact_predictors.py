"""Tests for the deterministic predictors against hand-computed and brute-force values."""

from itertools import product

import pytest

from playlore.models import (
    BaselineOnly,
    KNNBaseline,
    KNNBasic,
    KNNWithMeans,
    KNNWithZScore,
)
from playlore.models.neighbours import explain
from playlore.operators.matrix import RatingMatrix
from tests.brute_force import BruteForceReference
from tests.samples import make_skewed_ratings
from tests.support import assert_rows, make_pairs_df, make_ratings_df, table

SCALE = (0, 5)
RATINGS = make_skewed_ratings(2)
USERS, ITEMS = (sorted(set(side)) for side in zip(*RATINGS))
REQUESTED_PAIRS = [
    *product([*USERS, "stranger", None], [*ITEMS, "novelty", None]),
    ("u1", "i0"),
]

WORKED_EXAMPLE_RATINGS = {
    (f"u{user}", f"i{item}"): value
    for user, row in enumerate(
        ["5344 ", "31233", "43435", "33154", "15521", " 2  2"], 1
    )
    for item, value in enumerate(row, 1)
    if value != " "
}


@pytest.fixture(scope="module")
def matrix(spark):
    return RatingMatrix(make_ratings_df(spark, RATINGS))


def test_contributions_sum_to_deviation_from_baseline(spark, matrix):
    predictor = KNNBaseline(k=3)
    reference = BruteForceReference(RATINGS)
    explanations = explain(
        predictor.fit(matrix, SCALE), make_pairs_df(spark, REQUESTED_PAIRS)
    ).toPandas()
    totals = explanations.groupby(["user_id", "item_id"]).contribution.agg(
        ["count", "sum"]
    )
    estimates = {
        pair: reference.neighbours(predictor, *pair) for pair in REQUESTED_PAIRS
    }
    assert_rows(
        totals.reset_index().itertuples(index=False),
        [
            (*pair, n, value - reference.baseline(*pair))
            for pair, (value, n) in estimates.items()
            if n
        ],
    )


def test_offset_affects_similarities_but_not_prediction_scale(spark):
    predictor = KNNBasic(k=3)
    model = predictor.fit(
        RatingMatrix(make_ratings_df(spark, RATINGS), offset=1), SCALE
    )
    shifted_reference = BruteForceReference(
        {pair: value + 1 for pair, value in RATINGS.items()}
    )
    assert_rows(
        model.transform(make_pairs_df(spark, REQUESTED_PAIRS)).select(
            "user_id", "item_id", "prediction"
        ),
        [
            (*pair, shifted_reference.predict(predictor, *pair, (1, 6))[0] - 1)
            for pair in REQUESTED_PAIRS
        ],
    )


@pytest.mark.parametrize(
    "parameters",
    [
        {"k": 0},
        {"min_k": 0},
        {"measure": "jaccard"},
        {"measure": "cosine", "crowd_size": 9},
    ],
)
def test_rejects_invalid_parameters(parameters):
    with pytest.raises(ValueError):
        KNNBaseline(**parameters)
