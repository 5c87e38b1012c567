"""Tests that bias fitting never reshuffles the partitioned ratings, even when hot keys are split."""

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from playlore.operators import biases
from playlore.operators.matrix import SIDES, RatingMatrix
from tests.brute_force import BruteForceReference
from tests.samples import make_skewed_ratings
from tests.support import assert_rows, make_ratings_df

RATINGS = make_skewed_ratings(1)


@pytest.fixture(scope="module")
def matrix(spark):
    return RatingMatrix(make_ratings_df(spark, RATINGS))


@pytest.fixture(params=[3, 1000], ids=["in pieces", "whole"])
def piece_size(request, monkeypatch):
    monkeypatch.setattr(biases, "MAX_PIECE_SIZE", request.param)


def test_biases_match_brute_force(matrix, piece_size):
    fitted = biases.fit_biases(matrix, biases.BiasOptions())
    reference = BruteForceReference(RATINGS)
    bias_dfs = (
        matrix.with_id(fitted[side], side, f"{side}_no", "id") for side in SIDES
    )
    user_biases, item_biases = (
        {entity_id: bias for bias, entity_id in df.collect()} for df in bias_dfs
    )
    actual = [
        (user, item, matrix.mean + user_biases[user] + item_biases[item])
        for user, item in RATINGS
    ]
    assert_rows(actual, [(*pair, reference.baseline(*pair)) for pair in RATINGS])


def test_iteration_does_not_shuffle_ratings(matrix, piece_size, capsys):
    with biases.laid_out(matrix) as (by_user, by_item):
        user_biases_df = biases.compute_damped_means(by_user.cells, "user", 1.0)
        item_biases_df = biases.compute_damped_means(
            by_user.less(user_biases_df), "item", 1.0
        )
        biases.compute_damped_means(by_item.less(item_biases_df), "user", 1.0).explain()
    plan = capsys.readouterr().out
    # The ratings are the first input of each join, so the plan lists them right below it.
    join_inputs = [
        subplan.partition("InMemoryTableScan")[0]
        for subplan in plan.split("HashJoin")[1:]
    ]
    assert len(join_inputs) == 2
    assert not any("Exchange" in join_input for join_input in join_inputs)
    assert (
        not by_user.cells.storageLevel.useDisk
        and not by_item.cells.storageLevel.useDisk
    )


def test_hot_item_is_spread_across_partitions(matrix, monkeypatch):
    monkeypatch.setattr(biases, "MAX_PIECE_SIZE", 3)
    hot_item = matrix.ids["item"].orderBy(desc("item_count")).first().item_no
    with biases.laid_out(matrix) as (_, by_item):
        item_partitions = by_item.cells.select(
            "item_no", spark_partition_id()
        ).collect()
    assert (
        len({partition for item, partition in item_partitions if item == hot_item}) > 2
    )
