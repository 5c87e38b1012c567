"""Listening analytics queries: charts, mood profiles and sketch-based estimates."""

from pyspark.sql import DataFrame, SparkSession

from playlore.operators import charts, sketches
from playlore.operators.ratings import rated_listens
from playlore.queries import sql
from playlore.queries.inputs import load_listening_data
from playlore.sources.tables import read_named_table


def song_chart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all song-mood pairs by listen count, with a popularity score out of 10,000."""
    return charts.build_song_chart(load_listening_data(spark, sf_dir))


SONG_CHART_SQL = sql.build_statement(
    sql.LISTENS,
    """SELECT song, mood, count(*) AS listen_count,
              10000 * count(*) / sum(count(*)) OVER () AS rating,
              row_number() OVER (ORDER BY count(*) DESC, song, mood) AS position
       FROM listens GROUP BY song, mood""",
)


def mood_charts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 100 songs per mood by listen count."""
    return charts.build_mood_charts(load_listening_data(spark, sf_dir))


MOOD_CHARTS_SQL = sql.build_statement(
    sql.LISTENS,
    """SELECT mood,
              row_number() OVER (PARTITION BY mood ORDER BY count(*) DESC, song)::INT AS position,
              song, count(*) AS listen_count,
              count(*) / sum(count(*)) OVER (PARTITION BY mood) AS mood_share
       FROM listens GROUP BY song, mood QUALIFY position <= 100""",
)


def user_mood_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's play count per mood, flagging their most played mood."""
    return charts.build_mood_profiles(load_listening_data(spark, sf_dir))


USER_MOOD_PROFILE_SQL = sql.build_statement(
    sql.LISTENS,
    """per_mood AS (
        SELECT user_id, mood, sum(listen_count)::BIGINT AS listen_count
        FROM listens GROUP BY ALL)""",
    """SELECT *, listen_count / nullif(sum(listen_count) OVER (PARTITION BY user_id), 0) AS share,
              row_number() OVER (PARTITION BY user_id ORDER BY listen_count DESC, mood) = 1
                  AS is_main
       FROM per_mood""",
)


def approx_audience_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct listener count per artist, per mood and overall."""
    return sketches.estimate_audience_sizes(load_listening_data(spark, sf_dir))


def approx_rating_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of the three ratings, to help choose a scale for each."""
    return sketches.estimate_rating_quantiles(
        rated_listens(load_listening_data(spark, sf_dir))
    )


def approx_top_songs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the top 100 songs by play row count, using only the raw plays table."""
    return sketches.find_frequent_songs(read_named_table(spark, sf_dir, "plays"))
