"""Tests for the intermediate tables that model fitting writes and leaves on disk."""

from itertools import combinations
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow.dataset as ds
import pytest

from playlore import models, scratch
from playlore.operators import factorisation, hit_index, hits, similarity
from playlore.operators.matrix import RatingMatrix
from playlore.operators.ridge import ImplicitRidge
from tests.support import assert_rows, make_pairs_df, make_ratings_df

# Twelve users rate the same song; the first two also have a second song in common.
RATINGS = {(f"u{n:02d}", "shared"): 1.0 + n for n in range(12)}
RATINGS |= {("u00", "duet"): 2.0, ("u01", "duet"): 3.0}


class WriteMetrics(NamedTuple):
    folder: Path
    columns: list[str]
    n_rows: int


@pytest.fixture
def written(monkeypatch) -> list[WriteMetrics]:
    metrics, original_write = [], scratch._write

    def spy_write(session, df, location):
        stored_df = original_write(session, df, location)
        folder = Path(location.removeprefix("file:"))
        metrics.append(
            WriteMetrics(folder, df.columns, ds.dataset(folder).count_rows())
        )
        return stored_df

    monkeypatch.setattr(scratch, "_write", spy_write)
    return metrics


@pytest.fixture
def with_hits(spark, monkeypatch) -> RatingMatrix:
    """Return a rating matrix with hot items.

    Four users rate the same two hot items, ten users have exactly one song in
    common pairwise, and two users have identical ratings.
    """
    ratings = {(f"fan{n}", hot_item): 1.0 + n for n in range(4) for hot_item in "xy"}
    ratings |= {
        (f"u{n}", str(user_pair)): 2.0
        for user_pair in combinations(range(10), 2)
        for n in user_pair
    }
    ratings |= {(f"twin{n}", song): 3.0 for n in range(2) for song in "pq"}
    monkeypatch.setattr(hits, "MAX_PAIRED", 3)
    return RatingMatrix(make_ratings_df(spark, ratings))


def test_pairs_with_one_common_song_are_never_written(with_hits, written):
    result = similarity.compute_supported_pairs(with_hits, "user", similarity.COSINE)
    assert_rows(result.pairs, [(5, 6, 2, 1.0)])
    pair_tables = [table for table in written if "a" in table.columns]
    assert {table.n_rows for table in pair_tables} == {1}
    assert sum(table.folder.exists() for table in pair_tables) == 1


def test_ids_are_joined_after_pairs_are_materialized(spark, written):
    matrix = RatingMatrix(make_ratings_df(spark, RATINGS))
    pairs_df = similarity.build_similarity_table(matrix, "user", similarity.COSINE)
    assert written[-1][1:] == (["a", "b", "n_common", "similarity"], 1)
    assert_rows(pairs_df.drop("similarity"), [("u00", "u01", 2)])


def test_hot_item_neighbour_search_excludes_pairs_of_other_users(
    with_hits, monkeypatch
):
    supported_pairs = similarity.compute_supported_pairs(
        with_hits, "user", similarity.COSINE
    )
    monkeypatch.setattr(
        hit_index,
        "nearest_members",
        lambda queries, members, known_pairs, *args: known_pairs,
    )
    known_pairs_df = hit_index.find_nearest_fans(
        supported_pairs, similarity.build_neighbour_selector(similarity.COSINE, 3)
    )
    assert_rows(known_pairs_df, [(user, user) for user in range(1, 5)])


def test_standalone_fit_cleans_up_intermediate_tables(spark, written):
    ratings_df = make_ratings_df(spark, RATINGS)
    pairs_df = make_pairs_df(spark, RATINGS)
    predictor = models.NormalPredictor()
    model = predictor.fit_alone(ratings_df, models.POINT_SCALE)
    assert (
        sum(table.folder.exists() for table in written)
        == len(model.tables)
        < len(written)
    )
    assert_rows(
        model.transform(pairs_df),
        predictor.fit(ratings_df, models.POINT_SCALE).transform(pairs_df),
    )


def test_wide_factors_are_solved_in_multiple_passes_and_stored_without_hints(
    spark, monkeypatch, written
):
    matrix = RatingMatrix(make_ratings_df(spark, RATINGS))
    solver = ImplicitRidge(20, 0.1, 0, 2.0, 9.0)

    def fit():
        written.clear()
        criteria = factorisation.ConvergenceCriteria(0.0, 2)
        factors_df = factorisation.factorise(
            matrix, matrix.cells.rating / 10, solver, criteria
        )
        return np.array([row.record for row in sorted(factors_df.collect())])

    single_pass_factors = fit()
    n_blocks = spark.sparkContext.defaultParallelism + 1
    monkeypatch.setattr(
        factorisation, "MAX_BLOCK_NUMBERS", matrix.size * solver.width / n_blocks
    )
    assert fit() == pytest.approx(single_pass_factors, abs=1e-9)
    assert single_pass_factors.shape == (14, 21)
    # Two block layouts, plus two passes for each of the four half-sweeps.
    assert sum("kind" in table.columns for table in written) == 2 + 2 * 4
