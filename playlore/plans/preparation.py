"""Build the listens, ratings and chart tables from ingested plays, catalog and labels.

Rerunning a job overwrites its output.
"""

from pyspark.sql import DataFrame, SparkSession

from playlore.operators import charts, labels, ratings
from playlore.operators.listens import ListeningData, get_first_users
from playlore.scratch import frees_scratch
from playlore.sources import schemas
from playlore.sources.store import publish
from playlore.sources.tables import read_table


def read_listening_data(
    spark: SparkSession, plays: str, songs: str, moods: str, skip_first_users: int = 0
) -> ListeningData:
    """Read and validate the three input tables, excluding the first ``skip_first_users`` users."""
    data = ListeningData(
        read_table(spark, plays, schemas.PLAYS),
        read_table(spark, songs, schemas.SONGS),
        read_table(spark, moods, schemas.MOODS),
    )
    return (
        data.without_users(get_first_users(data, skip_first_users))
        if skip_first_users
        else data
    )


def write_merged_labels(
    spark: SparkSession, primary: str, secondary: str, output: str
) -> DataFrame:
    """Merge two label tables into one label per title, giving ``primary`` precedence."""
    label_dfs = (
        read_table(spark, location, schemas.MOODS) for location in (primary, secondary)
    )
    return publish(labels.merge_labels(*label_dfs), output, "moods")


@frees_scratch
def write_listens(
    spark: SparkSession,
    plays: str,
    songs: str,
    moods: str,
    output: str,
    skip_first_users: int = 0,
) -> DataFrame:
    """Write all listens enriched with catalog data, mood and the three ratings."""
    data = read_listening_data(spark, plays, songs, moods, skip_first_users)
    return publish(ratings.rated_listens(data), output, "listens")


@frees_scratch
def write_ratings(
    spark: SparkSession,
    plays: str,
    songs: str,
    moods: str,
    output: str,
    skip_first_users: int = 0,
) -> DataFrame:
    """Write the three ratings for each user-item pair."""
    data = read_listening_data(spark, plays, songs, moods, skip_first_users)
    return publish(ratings.compute_pair_ratings(data), output, "ratings")


@frees_scratch
def write_chart(
    spark: SparkSession,
    plays: str,
    songs: str,
    moods: str,
    output: str,
    skip_first_users: int = 0,
) -> DataFrame:
    """Write the popularity chart of all song-mood pairs."""
    data = read_listening_data(spark, plays, songs, moods, skip_first_users)
    return publish(charts.build_song_chart(data), output, "chart")
