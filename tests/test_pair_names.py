"""Tests that large similarity tables resolve ids block by block, without materialization or joins."""

from playlore.operators import similarity
from playlore.operators.matrix import RatingMatrix
from tests.samples import make_skewed_ratings
from tests.support import assert_rows, make_ratings_df


def test_blockwise_id_lookup_matches_join(spark, monkeypatch):
    ratings = {
        (f"é{user}", item): value
        for (user, item), value in make_skewed_ratings(1).items()
    }
    matrix = RatingMatrix(make_ratings_df(spark, ratings))
    joined_df = similarity.build_similarity_table(matrix, "user", similarity.COSINE)
    monkeypatch.setattr(similarity, "NAMED_PER_BLOCK", 100)
    monkeypatch.setattr(similarity, "_with_pair_ids", None)
    blockwise_df = similarity.build_similarity_table(matrix, "user", similarity.COSINE)
    assert blockwise_df.dtypes == joined_df.dtypes
    assert_rows(blockwise_df, joined_df)
