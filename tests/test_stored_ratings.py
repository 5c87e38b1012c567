"""Tests that stored ratings do not repeat a user's id or statistics for every song."""

from pathlib import Path
from urllib.parse import urlparse

from playlore.evaluation.holdout import split_pairs
from playlore.operators.ratings import clean_ratings


def n_bytes(df) -> int:
    return sum(Path(urlparse(uri).path).stat().st_size for uri in df.inputFiles())


def test_ratings_are_stored_compactly_regardless_of_input_order(spark):
    ratings_df = spark.range(60_000).selectExpr(
        "sha1(string(id % 3001)) AS user_id",
        "string(id % 97) AS item_id",
        "double(pmod(xxhash64(id), 5)) AS rating",
    )
    split = split_pairs(clean_ratings(ratings_df))
    assert ratings_df.exceptAll(split.both().drop("is_test")).isEmpty()
    assert n_bytes(split.train) < 6 * 60_000
    matrix = split.matrix()
    assert n_bytes(matrix.cells) < 5 * matrix.size
