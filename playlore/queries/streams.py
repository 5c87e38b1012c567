"""Queries that run the streaming jobs over all currently available input files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playlore.queries import sql
from playlore.queries.inputs import get_listening_locations, save_served_model
from playlore.scratch import new_location
from playlore.sources.tables import read_location, table_location
from playlore.streaming import plays, requests


def _run_stream(
    spark: SparkSession, start: Callable[..., StreamingQuery], *inputs: str
) -> DataFrame:
    output_location = new_location(spark, start.__name__)
    start(spark, *inputs, output_location).awaitTermination()
    return read_location(spark, output_location)


def stream_listens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the listens table from a stream of plays."""
    return _run_stream(spark, plays.append_listens, *get_listening_locations(sf_dir))


STREAM_LISTENS_SQL = sql.build_statement(
    sql.LISTENS, f"SELECT {', '.join(plays.LISTEN_COLUMNS)} FROM listens"
)


def stream_song_chart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the song popularity table from a stream of plays."""
    return _run_stream(spark, plays.maintain_chart, *get_listening_locations(sf_dir))


STREAM_SONG_CHART_SQL = sql.build_statement(
    sql.LISTENS,
    """SELECT song, mood, count(*) AS listen_count,
              10000 * count(*) / sum(count(*)) OVER () AS rating
       FROM listens GROUP BY song, mood""",
)


def stream_user_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each user's total listen count and each song's share of it from a stream of plays."""
    shares_df = _run_stream(
        spark, plays.maintain_user_shares, *get_listening_locations(sf_dir)
    )
    return shares_df.select("user_id", "song_id", "sum_listen_count", "rating3")


STREAM_USER_SHARES_SQL = sql.build_statement(
    sql.LISTENS,
    """SELECT user_id, song_id, sum_listen_count, avg(rating3) AS rating3
       FROM rated_listens GROUP BY ALL""",
)


def score_request_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each streamed request once with the saved k-NN model."""
    model_location = save_served_model(spark, sf_dir)
    return _run_stream(
        spark,
        requests.answer_requests,
        model_location,
        table_location(sf_dir, "requests"),
    )


SCORE_REQUEST_STREAM_SQL = sql.build_statement(
    sql.HELD_OUT_PREDICTIONS, "SELECT * FROM answers"
)


def stream_request_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hourly counts of streamed requests for users or songs with no ratings."""
    inputs = (table_location(sf_dir, name) for name in ("ratings", "requests"))
    return _run_stream(spark, requests.count_coverage, *inputs)


STREAM_REQUEST_COVERAGE_SQL = sql.build_statement(
    sql.RATED_PAIRS,
    """flagged AS (
        SELECT DISTINCT request_id, requested_at,
               coalesce(user_id IN (SELECT user_id FROM pairs), false) AS knows_user,
               coalesce(item_id IN (SELECT item_id FROM pairs), false) AS knows_item
        FROM requests WHERE requested_at IS NOT NULL)""",
    """SELECT date_trunc('hour', make_timestamp(epoch_us(requested_at))) AS hour_start,
              count(*) AS n_requests, count(*) FILTER (NOT knows_user) AS n_unknown_user,
              count(*) FILTER (NOT knows_item) AS n_unknown_item,
              count(*) FILTER (knows_user AND knows_item) AS n_both_known
       FROM flagged GROUP BY ALL""",
)
