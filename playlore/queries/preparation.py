"""Queries that build the listens and ratings tables from plays, the catalog and mood labels."""

from pyspark.sql import DataFrame, SparkSession

from playlore.operators import catalog, labels, listens, ratings
from playlore.plans import preparation
from playlore.queries import sql
from playlore.queries.inputs import load_listening_data, get_listening_locations
from playlore.scratch import new_location
from playlore.sources.tables import read_named_table, table_location

# The early cohort is the first 35,000 users to appear, capped at 7/8 of all users.
COHORT_SIZE = 35_000
COHORT_MAX_SHARE = 7 / 8

_STACKED = """
stacked AS (
    SELECT 1 AS source_rank, seq, label_id, artist, title, mood FROM moods
    UNION ALL SELECT 2, seq, label_id, artist, title, mood FROM moods_raw)"""
_MERGED = f"""{_STACKED},
merged AS (
    SELECT * FROM stacked
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY source_rank, seq) = 1)"""


def _build_first_appearance_ctes(id_column: str) -> str:
    return f"""{sql.LISTENS},
appearances AS (
    SELECT {id_column}, min(play_seq) AS first_seq,
           row_number() OVER (ORDER BY min(play_seq)) AS position
    FROM complete GROUP BY {id_column})"""


_COHORT = f"""{_build_first_appearance_ctes("user_id")},
cohort AS (
    SELECT * FROM appearances QUALIFY position <= least(35000, count(*) OVER () * 7 // 8))"""


def _read_label_sources(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    return [read_named_table(spark, sf_dir, name) for name in ("moods", "moods_raw")]


def dedup_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the catalog, keeping each song's first row and its original row count."""
    return catalog.deduplicate_songs(read_named_table(spark, sf_dir, "songs"))


DEDUP_CATALOG_SQL = """
SELECT *, count(*) OVER (PARTITION BY song_id) AS copies FROM songs
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY seq) = 1"""


def attach_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join plays to the catalog, adding song metadata and a display label."""
    plays_df, songs_df = (
        read_named_table(spark, sf_dir, name) for name in ("plays", "songs")
    )
    return catalog.join_catalog(plays_df, songs_df)


ATTACH_CATALOG_SQL = sql.build_statement(
    sql.CATALOG,
    """SELECT p.*, s.seq IS NOT NULL AS matched, title, release, artist_name, year,
              title || ' - ' || artist_name AS song
       FROM plays p LEFT JOIN first_songs s ON p.song_id = s.song_id""",
)


def union_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union both label sources under one schema, tagging each row with its source."""
    return labels.stack_labels(*_read_label_sources(spark, sf_dir))


UNION_LABELS_SQL = sql.build_statement(_STACKED, "SELECT * FROM stacked")


def merge_mood_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge both label sources into one label per title, preferring the primary source."""
    source_locations = (table_location(sf_dir, name) for name in ("moods", "moods_raw"))
    return preparation.write_merged_labels(
        spark, *source_locations, new_location(spark, "labels")
    )


MERGE_MOOD_LABELS_SQL = sql.build_statement(_MERGED, "SELECT * FROM merged")


def label_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the titles with conflicting mood labels."""
    return labels.find_conflicts(*_read_label_sources(spark, sf_dir))


LABEL_CONFLICTS_SQL = sql.build_statement(
    _STACKED,
    """SELECT title, count(*) FILTER (source_rank = 1) AS primary_labels,
              count(*) FILTER (source_rank = 2) AS secondary_labels,
              count(DISTINCT artist) AS artists, list(DISTINCT mood ORDER BY mood) AS mood_list
       FROM stacked WHERE title IS NOT NULL AND mood IS NOT NULL
       GROUP BY title HAVING count(DISTINCT mood) > 1""",
)


def attach_moods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join plays to all mood labels matching their title, before any filtering."""
    data = load_listening_data(spark, sf_dir)
    return labels.join_moods(data.plays, data.songs, data.moods)


ATTACH_MOODS_SQL = sql.build_statement(
    sql.CATALOG,
    """SELECT p.seq AS play_seq, m.seq AS label_seq, user_id, song_id, listen_count, s.title,
              artist_name, mood
       FROM plays p LEFT JOIN first_songs s USING (song_id)
       LEFT JOIN moods m ON m.title = s.title""",
)


def attach_moods_by_artist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join plays to all mood labels matching both their title and artist."""
    data = load_listening_data(spark, sf_dir)
    return labels.join_moods(data.plays, data.songs, data.moods, match_artist=True)


ATTACH_MOODS_BY_ARTIST_SQL = f"{ATTACH_MOODS_SQL} AND m.artist = s.artist_name"


def attach_merged_moods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join plays to the merged labels on title, returning one row per play."""
    plays_df, songs_df = (
        read_named_table(spark, sf_dir, name) for name in ("plays", "songs")
    )
    merged_labels_df = labels.merge_labels(*_read_label_sources(spark, sf_dir))
    return labels.join_merged_moods(plays_df, songs_df, merged_labels_df)


ATTACH_MERGED_MOODS_SQL = sql.build_statement(
    sql.CATALOG,
    _MERGED,
    """SELECT p.*, s.title, label_id, mood, source_rank
       FROM plays p LEFT JOIN first_songs s ON p.song_id = s.song_id
       LEFT JOIN merged m ON m.title = s.title""",
)


def preparation_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows, users, songs and plays remaining after each preparation stage."""
    return listens.audit_stages(load_listening_data(spark, sf_dir))


_STAGES = {
    "read": "plays",
    "in_catalog": "plays JOIN first_songs USING (song_id)",
    "labelled": "plays JOIN first_songs USING (song_id) JOIN moods USING (title)",
    "complete": "complete",
    "dated": "listens",
}
PREPARATION_AUDIT_SQL = sql.build_statement(
    sql.LISTENS,
    " UNION ALL ".join(
        f"""SELECT '{stage}' AS stage, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
                   count(DISTINCT song_id) AS n_songs,
                   coalesce(sum(listen_count), 0)::BIGINT AS total_listens
            FROM {from_clause}"""
        for stage, from_clause in _STAGES.items()
    ),
)


def distinct_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct users, ranked by first appearance."""
    return listens.rank_by_first_appearance(
        load_listening_data(spark, sf_dir), "user_id"
    )


DISTINCT_USERS_SQL = sql.build_statement(
    _build_first_appearance_ctes("user_id"), "SELECT * FROM appearances"
)


def distinct_songs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct songs, ranked by first appearance."""
    return listens.rank_by_first_appearance(
        load_listening_data(spark, sf_dir), "song_id"
    )


DISTINCT_SONGS_SQL = sql.build_statement(
    _build_first_appearance_ctes("song_id"), "SELECT * FROM appearances"
)


def first_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the early cohort that ``exclude_first_users`` removes."""
    return listens.get_first_users(
        load_listening_data(spark, sf_dir), COHORT_SIZE, COHORT_MAX_SHARE
    )


FIRST_USERS_SQL = sql.build_statement(_COHORT, "SELECT * FROM cohort")


def exclude_first_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter out the early cohort and compute ratings from the remaining listens only."""
    data = load_listening_data(spark, sf_dir)
    filtered_data = data.without_users(
        listens.get_first_users(data, COHORT_SIZE, COHORT_MAX_SHARE)
    )
    return ratings.rated_listens(filtered_data).select(
        "play_seq",
        "label_seq",
        "user_id",
        "song_id",
        "listen_count",
        *ratings.RATING_COLUMNS,
    )


EXCLUDE_FIRST_USERS_SQL = sql.build_statement(
    _COHORT,
    f"""SELECT play_seq, label_seq, user_id, song_id, listen_count, rating1, rating2, rating3
        FROM ({sql.with_ratings("listens ANTI JOIN cohort USING (user_id)")})""",
)


def prepare_listens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the listens table: complete, labelled plays with a known year and three ratings."""
    output_location = new_location(spark, "listens")
    return preparation.write_listens(
        spark, *get_listening_locations(sf_dir), output_location
    )


PREPARE_LISTENS_SQL = sql.build_statement(
    sql.LISTENS, f"SELECT {', '.join(ratings.LISTEN_COLUMNS)} FROM rated_listens"
)


def user_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the total listen count, row count and distinct song count per user."""
    data = load_listening_data(spark, sf_dir)
    return ratings.compute_user_totals(
        ratings.compute_pair_totals(data.plays, data.song_weights())
    )


USER_TOTALS_SQL = sql.build_statement(
    sql.LISTENS,
    """SELECT user_id, sum(listen_count)::BIGINT AS sum_listen_count, count(*) AS n_rows,
              count(DISTINCT song_id) AS n_songs
       FROM listens GROUP BY user_id""",
)


def listen_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the user count, total plays, plays per user and the mean of each rating."""
    return ratings.summarize_listens(load_listening_data(spark, sf_dir))


LISTEN_SUMMARY_SQL = sql.build_statement(
    sql.LISTENS,
    """SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
              coalesce(sum(listen_count), 0)::BIGINT AS total_listens,
              total_listens / nullif(n_users, 0) AS listens_per_user, avg(rating1) AS mean_rating1,
              avg(rating2) AS mean_rating2, avg(rating3) AS mean_rating3
       FROM rated_listens""",
)


def ratings_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the ratings table used for training, with three ratings per user-song pair."""
    output_location = new_location(spark, "ratings")
    return preparation.write_ratings(
        spark, *get_listening_locations(sf_dir), output_location
    )


RATINGS_TABLE_SQL = sql.build_statement(
    sql.LISTENS,
    """SELECT user_id, song_id AS item_id, count(*) AS n_rows, avg(rating1) AS rating1,
              avg(rating2) AS rating2, avg(rating3) AS rating3
       FROM rated_listens GROUP BY ALL""",
)
