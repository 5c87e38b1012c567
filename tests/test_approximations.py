"""Tests that approximate results stay within their documented error bounds."""

import random
from collections import Counter
from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from playlore.models import KNNBaseline
from playlore.operators import similarity, sketches
from playlore.operators.matrix import RatingMatrix
from playlore.queries import charts, sql
from playlore.queries.inputs import load_listening_data
from tests.brute_force import BruteForceReference
from tests.brute_force import similarity as exact_similarity
from tests.support import (
    assert_rows,
    make_pairs_df,
    make_ratings_df,
    run_sql,
    settings,
    table,
)


def test_approx_audience_sizes_are_within_error_bound(spark, small_tables):
    exact_sql = sql.build_statement(
        sql.LISTENS,
        """SELECT ['artist', 'mood', 'all'][grouping(artist_name, mood)] AS level,
                  coalesce(artist_name, mood, 'all') AS name, count(*) AS n_rows,
                  count(DISTINCT user_id) AS truth
           FROM listens GROUP BY GROUPING SETS (artist_name, mood, ())""",
    )
    expected = run_sql(small_tables, exact_sql).to_pandas()
    merged = (
        charts.approx_audience_sizes(spark, small_tables)
        .toPandas()
        .merge(expected, "outer")
    )
    assert len(merged) == len(expected)
    assert (
        abs(merged.listeners - merged.truth) <= np.maximum(0.05 * merged.truth, 1)
    ).all()


def test_audience_sizes_ignore_duplicates_and_row_order(spark, small_tables):
    data = load_listening_data(spark, small_tables)
    doubled = replace(data, plays=data.plays.union(data.plays).repartition(7))
    original_df, doubled_df = (
        sketches.estimate_audience_sizes(dataset, log2_size=6)
        for dataset in (data, doubled)
    )
    assert_rows(doubled_df, original_df.withColumn("n_rows", 2 * original_df.n_rows))


def test_approx_rating_quantiles_are_within_rank_error_bound(spark, small_tables):
    listens = run_sql(
        small_tables, sql.build_statement(sql.LISTENS, "FROM rated_listens")
    ).to_pandas()
    estimates = charts.approx_rating_quantiles(spark, small_tables).collect()
    assert len(estimates) == 3 * len(sketches.PERMILLES)
    for row in estimates:
        values = listens[row.scheme].dropna()
        quantile = row.permille / 1000
        assert row.n_values == len(values) and (values == row.estimate).any()
        assert (values < row.estimate).mean() <= quantile + 0.0005
        assert (values <= row.estimate).mean() >= quantile - 0.0005


@pytest.mark.parametrize("hits", [0, 4], ids=["flat", "skewed"])
def test_frequent_songs_with_far_fewer_counters_than_songs(spark, hits):
    songs = [f"s{i}" for i in range(3000)]
    songs += [f"hit{i}" for i in range(hits) for _ in range(200 * (i + 1))]
    random.Random(0).shuffle(songs)
    plays_df = table(
        spark, [(song,) for song in [*songs, *[None] * 999]], "song_id string"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        top_songs = sorted(
            sketches.find_frequent_songs(plays_df, n=10, counters=40).collect()
        )

    exact_counts = Counter(songs)
    assert [row.position for row in top_songs] == list(range(1, 11))
    assert [row.song_id for row in top_songs[:hits]] == [
        song for song, _ in exact_counts.most_common(hits)
    ]
    assert all(
        0 <= exact_counts[row.song_id] - row.est_rows < len(songs) / 40
        for row in top_songs
    )


@pytest.fixture(scope="module")
def two_hits() -> dict[tuple[str, str], float]:
    rng, ratings = random.Random(1), {}
    for user in range(400):
        popular_songs = [
            song_id for song_id in ("hit", "other hit") if rng.random() < 0.8
        ]
        for song in popular_songs + [f"s{i}" for i in rng.sample(range(150), 3)]:
            ratings[f"u{user}", song] = rng.uniform(0, 5)
    return ratings


@pytest.fixture(scope="module")
def matrix(spark, two_hits):
    return RatingMatrix(make_ratings_df(spark, two_hits))


def test_approx_neighbours_have_near_optimal_total_similarity(matrix, two_hits):
    neighbours = similarity.find_most_similar(
        matrix, "user", "pearson_baseline", 10, crowd_size=40
    ).collect()

    residuals = BruteForceReference(two_hits).residuals[True]
    optimal_total, exact = 0.0, {}
    for user, user_residuals in residuals.items():
        similarity_to = partial(exact_similarity, user_residuals, shrunk=True)
        exact[user] = {
            other: similarity_to(residuals[other])
            for other in residuals
            if other != user
        }
        optimal_total += sum(
            value for value in sorted(exact[user].values())[-10:] if value > 0
        )
    for row in neighbours:
        assert row.similarity == pytest.approx(exact[row.user_id][row.neighbour_id])
    assert (
        0.95 * optimal_total < sum(row.similarity for row in neighbours) < optimal_total
    )


def test_approx_knn_predictions_are_close_to_exact(spark, matrix, two_hits):
    pairs = [(f"u{user}", f"s{song}") for user in range(60) for song in range(10)]
    model = KNNBaseline(crowd_size=256).fit(matrix, (0, 5))
    reference = BruteForceReference(two_hits)
    total_error = 0.0
    total_correction = 0.0
    for row in model.transform(make_pairs_df(spark, pairs)).collect():
        estimate, n_neighbours = reference.neighbours(
            KNNBaseline(), row.user_id, row.item_id
        )
        assert row.actual_k <= n_neighbours
        total_error += abs(row.estimate - estimate)
        total_correction += abs(estimate - reference.baseline(row.user_id, row.item_id))
    assert total_error < 0.2 * total_correction
