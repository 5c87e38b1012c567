"""Merge mood labels from a primary and a secondary source, and join them to plays."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collate, expr, trim

from playlore.operators.catalog import COMPLETE_LABEL, COMPLETE_PLAY, deduplicate_songs
from playlore.operators.joins import lookup_join
from playlore.operators.ranking import first_per_key

LABEL_COLUMNS = ("seq", "label_id", "artist", "title", "mood")


def stack_labels(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """Union both sources by column name. ``source_rank`` is 1 for primary and 2 for secondary."""
    return primary.selectExpr("1 AS source_rank", *LABEL_COLUMNS).unionByName(
        secondary.selectExpr("2 AS source_rank", *LABEL_COLUMNS)
    )


def merge_labels(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """Deduplicate labels by exact title, preferring the primary source, then the lowest ``seq``."""
    all_labels = stack_labels(primary, secondary)
    return first_per_key(all_labels, ["title"], ["source_rank", "seq"]).drop("copies")


def find_conflicts(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """Return the titles that have more than one mood, with their label and artist counts."""
    labels = stack_labels(primary, secondary).filter(
        "title IS NOT NULL AND mood IS NOT NULL"
    )
    title_stats = labels.groupBy("title").agg(
        expr("count_if(source_rank = 1) AS primary_labels"),
        expr("count_if(source_rank = 2) AS secondary_labels"),
        expr("count(DISTINCT artist) AS artists"),
        expr("sort_array(collect_set(mood)) AS mood_list"),
    )
    return title_stats.filter("size(mood_list) > 1")


def find_near_misses(plays: DataFrame, songs: DataFrame, moods: DataFrame) -> DataFrame:
    """Return the played titles that match a label only after normalisation.

    The label join requires an exact title match, so these plays never become listens. This check
    ignores case, surrounding spaces and Unicode normalisation form, but is accent-sensitive.
    ``n_labels`` counts the labels that would match, and ``label_title`` is their most frequent
    spelling.
    """
    play_counts = (
        plays.filter(COMPLETE_PLAY).groupBy("song_id").agg(expr("count(*) AS n_plays"))
    )
    played_songs = deduplicate_songs(songs.select("seq", "song_id", "title")).join(
        play_counts, "song_id"
    )
    title_stats = played_songs.groupBy("title").agg(
        expr("count(*) AS n_songs"), expr("sum(n_plays) AS n_plays")
    )
    label_counts = (
        moods.filter(COMPLETE_LABEL).groupBy("title").agg(expr("count(*) AS n_labels"))
    )
    normalised_title = collate(trim("title"), "UNICODE_CI").alias("lenient")
    normalised_labels = label_counts.groupBy(normalised_title).agg(
        expr("sum(n_labels) AS n_labels"),
        expr("min_by(title, struct(-n_labels, title)) AS label_title"),
    )
    unlabelled = title_stats.join(label_counts, "title", "left_anti").select(
        "*", normalised_title
    )
    return lookup_join(unlabelled, normalised_labels, ["lenient"]).drop("lenient")


def join_moods(
    plays: DataFrame, songs: DataFrame, moods: DataFrame, match_artist: bool = False
) -> DataFrame:
    """Left join plays to labels by title, returning one row per play and matching label.

    With ``match_artist`` the artist is part of the join key, so a song with the same title by
    another artist does not match. Labels are joined to the catalog first, so plays are shuffled
    only once.
    """
    join_keys = ["title", "artist_name"] if match_artist else ["title"]
    labels = moods.withColumnsRenamed({"seq": "label_seq", "artist": "artist_name"})
    catalog = deduplicate_songs(
        songs.select("seq", "song_id", "title", "artist_name")
    ).drop("seq")
    # An outer join could not split a hot title's labels, so handle unlabelled songs separately.
    labelled = lookup_join(
        catalog, labels.select(*join_keys, "label_seq", "mood"), join_keys
    )
    unlabelled = lookup_join(
        catalog, labels.select(join_keys).distinct(), join_keys, "left_anti"
    )
    song_labels = labelled.unionByName(unlabelled, allowMissingColumns=True)
    return lookup_join(plays, song_labels, ["song_id"], "left").selectExpr(
        "seq AS play_seq",
        "label_seq",
        "user_id",
        "song_id",
        "listen_count",
        "title",
        "artist_name",
        "mood",
    )


def join_merged_moods(
    plays: DataFrame, songs: DataFrame, merged_labels: DataFrame
) -> DataFrame:
    """Left join each play to the single label that ``merge_labels`` kept for its title."""
    titles = deduplicate_songs(songs.select("seq", "song_id", "title")).select(
        "song_id", "title"
    )
    label_cols = ["title", "label_id", "mood", "source_rank"]
    song_labels = lookup_join(
        titles, merged_labels.select(label_cols), ["title"], "left"
    )
    return lookup_join(plays, song_labels, ["song_id"], "left").select(
        *plays.columns, *label_cols
    )
