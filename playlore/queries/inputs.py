"""Input loaders shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from playlore.evaluation.holdout import split_listens
from playlore.models import UNIT_SCALE, KNNBaseline, save_model
from playlore.operators.listens import ListeningData
from playlore.operators.matrix import RatingMatrix
from playlore.operators.ratings import PAIR, clean_ratings, ratings_from_plays
from playlore.plans.preparation import read_listening_data
from playlore.scratch import new_location
from playlore.sources.tables import read_named_table, table_location


def get_listening_locations(sf_dir: str) -> list[str]:
    """Return the locations of the plays, songs and moods tables."""
    return [table_location(sf_dir, name) for name in ("plays", "songs", "moods")]


def load_listening_data(spark: SparkSession, sf_dir: str) -> ListeningData:
    """Load the plays, songs and moods tables."""
    return read_listening_data(spark, *get_listening_locations(sf_dir))


def load_rated_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the ratings table, cleaned to one row per user-item pair."""
    return clean_ratings(read_named_table(spark, sf_dir, "ratings"))


def load_rating_matrix(spark: SparkSession, sf_dir: str) -> RatingMatrix:
    """Load the full ratings table as a rating matrix for model fitting."""
    return RatingMatrix(read_named_table(spark, sf_dir, "ratings"))


def load_listening_matrix(
    spark: SparkSession, sf_dir: str, rating_column: str
) -> RatingMatrix:
    """Build a rating matrix from the plays, using the given rating definition."""
    return RatingMatrix(
        ratings_from_plays(load_listening_data(spark, sf_dir), rating_column),
        is_prepared=True,
    )


def load_requested_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the distinct requested user-item pairs, dropping those with a null id."""
    return read_named_table(spark, sf_dir, "requests").select(PAIR).dropna().distinct()


def save_served_model(spark: SparkSession, sf_dir: str) -> str:
    """Fit and save the ``train_and_save_model`` model without evaluation; return its location."""
    split = split_listens(load_listening_data(spark, sf_dir))
    location = new_location(spark, "model")
    save_model(split.fit(KNNBaseline(), UNIT_SCALE), location)
    return location
