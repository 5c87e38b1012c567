"""Deduplicate the song catalog and join it to plays and mood labels.

Labels have no song id, so the join key is the exact title. A play counts once per label, so
reports that only need totals use the label counts from here instead of duplicating each play.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from playlore.functions.scalars import song_label
from playlore.operators.joins import lookup_join
from playlore.operators.ranking import first_per_key

# Sentinel value that the catalog uses for an unknown release year.
UNKNOWN_YEAR = 0


def all_not_null(*columns: str) -> str:
    """Return a SQL predicate that is true where none of the columns is null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


COMPLETE_PLAY = all_not_null("user_id", "song_id", "listen_count")
COMPLETE_SONG = all_not_null("song_id", "title", "release", "artist_name", "year")
COMPLETE_LABEL = all_not_null("label_id", "artist", "title", "mood")


def deduplicate_songs(songs: DataFrame) -> DataFrame:
    """Keep the earliest row of each song id, even if it has nulls, and count its ``copies``."""
    return first_per_key(songs, ["song_id"], ["seq"])


def join_catalog(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Left join plays to the catalog, adding the ``song`` label and a ``matched`` flag."""
    catalog = (
        deduplicate_songs(songs).drop("seq", "copies").withColumn("matched", lit(True))
    )
    return lookup_join(plays, catalog, ["song_id"], "left").select(
        *plays.columns,
        expr("coalesce(matched, false) AS matched"),
        "title",
        "release",
        "artist_name",
        "year",
        song_label().alias("song"),
    )


def _filter_usable_songs(songs: DataFrame, keep_undated: bool) -> DataFrame:
    usable_songs = deduplicate_songs(songs).filter(COMPLETE_SONG).drop("seq", "copies")
    if not keep_undated:
        usable_songs = usable_songs.filter(f"year != {UNKNOWN_YEAR}")
    return usable_songs.withColumn("song", song_label())


def labelled_songs(
    songs: DataFrame, moods: DataFrame, keep_undated: bool = False
) -> DataFrame:
    """Return catalog columns, ``label_seq`` and ``mood`` per complete song and complete label."""
    labels = moods.filter(COMPLETE_LABEL).selectExpr(
        "title", "seq AS label_seq", "mood"
    )
    return lookup_join(_filter_usable_songs(songs, keep_undated), labels, ["title"])


def song_moods(songs: DataFrame, moods: DataFrame) -> DataFrame:
    """Return catalog columns, ``mood`` and ``n_labels`` per complete, dated song and mood."""
    labels = moods.filter(COMPLETE_LABEL).groupBy("title", "mood")
    counts = labels.agg(expr("count(*) AS n_labels"))
    return lookup_join(
        _filter_usable_songs(songs, keep_undated=False), counts, ["title"]
    )


def song_weights(
    songs: DataFrame, moods: DataFrame, keep_undated: bool = False
) -> DataFrame:
    """Return ``song_id, n_labels``: the number of listens one play of each usable song counts as."""
    counts = (
        moods.filter(COMPLETE_LABEL).groupBy("title").agg(expr("count(*) AS n_labels"))
    )
    weighted_songs = lookup_join(
        _filter_usable_songs(songs, keep_undated), counts, ["title"]
    )
    return weighted_songs.select("song_id", "n_labels")
