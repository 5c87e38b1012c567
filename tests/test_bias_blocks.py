"""Tests that biases for large inputs are fitted in user blocks that are not reshuffled."""

import pytest

from playlore.operators import biases
from playlore.operators.matrix import SIDES, RatingMatrix
from tests.brute_force import BruteForceReference
from tests.samples import make_skewed_ratings
from tests.support import assert_rows, make_ratings_df

TWO_USER_RATINGS = {
    (user, f"s{n}"): n % 3 + len(user) for user in ("u", "uu") for n in range(4)
}


@pytest.mark.parametrize(
    "ratings",
    [make_skewed_ratings(1), TWO_USER_RATINGS],
    ids=["skewed", "empty blocks"],
)
def test_blockwise_fit_matches_brute_force_without_reshuffling(
    spark, monkeypatch, ratings
):
    matrix = RatingMatrix(make_ratings_df(spark, ratings))
    reference = BruteForceReference(ratings)
    original_materialize = biases.materialize
    plans = []

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(biases, "materialize", materialize_spy)
    monkeypatch.setattr(biases, "MIN_BLOCK_SIZE", len(ratings) // 3)
    fitted = biases.fit_biases(matrix, biases.BiasOptions())
    bias_dfs = (
        matrix.with_id(fitted[side], side, f"{side}_no", "id") for side in SIDES
    )
    user_biases, item_biases = (
        {entity_id: bias for bias, entity_id in df.collect()} for df in bias_dfs
    )
    actual = [
        (user, item, matrix.mean + user_biases[user] + item_biases[item])
        for user, item in ratings
    ]
    assert_rows(actual, [(*pair, reference.baseline(*pair)) for pair in ratings])
    # The blocks are the first input of each iteration's cogroup, so the plan lists them right below it.
    cogroup_plans = "".join(plans).split("FlatMapCoGroupsInArrow")[1:]
    assert len(cogroup_plans) == biases.BiasOptions().sweeps
    assert not any(
        "Exchange" in plan.partition("InMemoryTableScan")[0] for plan in cogroup_plans
    )
