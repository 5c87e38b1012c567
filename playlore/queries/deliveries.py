"""Incremental load queries: apply a new delivery of files to stored tables and return the result."""

from pyspark.sql import DataFrame, SparkSession

from playlore.plans import deliveries
from playlore.queries import sql
from playlore.queries.inputs import load_listening_data
from playlore.scratch import new_location
from playlore.sources.store import Store
from playlore.sources.tables import read_named_table

_ALL_PLAYS = f"""{sql.PLAY_RECORDS},
all_plays AS (
    SELECT seq, user_id, song_id, listen_count FROM plays
    UNION ALL SELECT NULL, user_id, song_id, listen_count FROM play_records WHERE accepted)"""


def merge_catalog_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored catalog after an insert-only merge of the delivered songs."""
    songs_df, lines_df = (
        read_named_table(spark, sf_dir, name) for name in ("songs", "song_lines")
    )
    return deliveries.update_catalog(
        Store(spark, new_location(spark, "catalog")), songs_df, lines_df
    )


MERGE_CATALOG_DELIVERY_SQL = sql.build_statement(
    sql.SONG_RECORDS,
    """SELECT song_id, title, release, artist_name, year, seq IS NULL AS inserted
       FROM (FROM songs UNION ALL BY NAME FROM song_records WHERE accepted)
       WHERE song_id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY song_id
                                  ORDER BY seq NULLS LAST, file_name, line_no) = 1""",
)


def merge_play_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored play counts after an additive upsert of the delivered plays."""
    plays_df, lines_df = (
        read_named_table(spark, sf_dir, name) for name in ("plays", "play_lines")
    )
    return deliveries.update_play_counts(
        Store(spark, new_location(spark, "counts")), plays_df, lines_df
    )


MERGE_PLAY_DELIVERY_SQL = sql.build_statement(
    _ALL_PLAYS,
    """SELECT user_id, song_id, sum(listen_count)::BIGINT AS listen_count,
              CASE count(seq) WHEN 0 THEN 'inserted' WHEN count(*) THEN 'kept' ELSE 'updated' END
                  AS outcome
       FROM all_plays
       WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND listen_count IS NOT NULL
       GROUP BY user_id, song_id""",
)


def refresh_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored ratings, recomputed from totals that include the delivered plays."""
    data = load_listening_data(spark, sf_dir)
    lines_df = read_named_table(spark, sf_dir, "play_lines")
    return deliveries.update_ratings(
        Store(spark, new_location(spark, "ratings")), data, lines_df
    )


REFRESH_RATINGS_SQL = sql.build_statement(
    _ALL_PLAYS,
    sql.listens("all_plays"),
    """SELECT user_id, song_id AS item_id, count(*) AS n_rows, avg(rating1) AS rating1,
              avg(rating2) AS rating2, avg(rating3) AS rating3,
              bool_or(play_seq IS NULL) AS delivered
       FROM rated_listens GROUP BY ALL""",
)
