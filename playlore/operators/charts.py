"""Popularity charts and mood profiles.

Charts count listens (rows) rather than summing their play counts. Plays are aggregated per song
before the catalog join, so a popular song is a single row and cannot skew the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from playlore.operators.catalog import COMPLETE_PLAY
from playlore.operators.joins import lookup_join
from playlore.operators.listens import ListeningData, join_plays
from playlore.operators.ranking import top_per_group, with_position
from playlore.scratch import materialize

# A chart's popularity scores are normalised to sum to this value.
POPULARITY_TOTAL = 10_000


def count_listens(plays: DataFrame, song_moods: DataFrame) -> DataFrame:
    """Return ``song, mood, listen_count``, merging song ids with the same title and artist."""
    per_song = (
        plays.filter(COMPLETE_PLAY).groupBy("song_id").agg(expr("count(*) AS n_plays"))
    )
    labelled = per_song.join(song_moods, "song_id")
    return labelled.groupBy("song", "mood").agg(
        expr("sum(n_plays * n_labels) AS listen_count")
    )


def with_popularity(counts: DataFrame) -> DataFrame:
    """Add ``rating``, each row's share of ``POPULARITY_TOTAL``. ``counts`` is read twice."""
    total = counts.agg(F.sum("listen_count")).scalar()
    return counts.withColumn(
        "rating", col("listen_count") * float(POPULARITY_TOTAL) / total
    )


def build_song_chart(data: ListeningData) -> DataFrame:
    """Rank every song and mood by listens, then by name."""
    counts = count_listens(data.plays, data.song_moods())
    ranked = with_position(counts, [desc("listen_count"), "song", "mood"])
    return with_popularity(ranked).select(
        "song", "mood", "listen_count", "rating", "position"
    )


def build_mood_charts(data: ListeningData, n: int = 100) -> DataFrame:
    """Return each mood's top ``n`` songs by listens, with their share of that mood's total."""
    counts = materialize(count_listens(data.plays, data.song_moods()))
    totals = counts.groupBy("mood").agg(expr("sum(listen_count) AS mood_total"))
    top_songs = top_per_group(counts, ["mood"], [desc("listen_count"), "song"], n)
    return top_songs.join(totals, "mood").selectExpr(
        "mood",
        "position",
        "song",
        "listen_count",
        "listen_count / mood_total AS mood_share",
    )


def build_mood_profiles(data: ListeningData) -> DataFrame:
    """Aggregate each user's plays by mood. ``is_main`` flags the top mood, breaking ties by name."""
    listens = join_plays(data.plays, data.song_moods()).groupBy("user_id", "mood")
    mood_counts = materialize(
        listens.agg(expr("sum(listen_count * n_labels) AS listen_count"))
    )
    user_stats = mood_counts.groupBy("user_id").agg(
        expr("sum(listen_count) AS user_total"),
        expr("min_by(mood, struct(-listen_count, mood)) AS main_mood"),
    )
    return lookup_join(mood_counts, user_stats, ["user_id"]).selectExpr(
        "user_id",
        "mood",
        "listen_count",
        "try_divide(listen_count, user_total) AS share",
        "mood = main_mood AS is_main",
    )
