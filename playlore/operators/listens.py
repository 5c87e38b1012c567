"""Listens: complete plays of songs with a known year, one row per play and mood label."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playlore.operators import catalog
from playlore.operators.joins import lookup_join
from playlore.operators.ranking import with_position


@dataclass(frozen=True)
class ListeningData:
    """The three source tables that listens are derived from."""

    plays: DataFrame
    songs: DataFrame
    moods: DataFrame

    def labelled_songs(self, keep_undated: bool = False) -> DataFrame:
        """See ``catalog.labelled_songs``."""
        return catalog.labelled_songs(self.songs, self.moods, keep_undated)

    def song_moods(self) -> DataFrame:
        """See ``catalog.song_moods``."""
        return catalog.song_moods(self.songs, self.moods)

    def song_weights(self, keep_undated: bool = False) -> DataFrame:
        """See ``catalog.song_weights``."""
        return catalog.song_weights(self.songs, self.moods, keep_undated)

    def without_users(self, users: DataFrame) -> "ListeningData":
        """Return a copy that excludes all plays by the given users."""
        return replace(
            self, plays=lookup_join(self.plays, users, ["user_id"], "left_anti")
        )


def join_plays(plays: DataFrame, song_lookup: DataFrame) -> DataFrame:
    """Join the complete plays, batch or streaming, to a per-song table from ``catalog``."""
    complete_plays = plays.filter(catalog.COMPLETE_PLAY).withColumnRenamed(
        "seq", "play_seq"
    )
    return lookup_join(complete_plays, song_lookup, ["song_id"])


def rank_by_first_appearance(data: ListeningData, id_column: str) -> DataFrame:
    """Rank users or songs by their earliest complete, labelled play, including undated songs."""
    plays = join_plays(data.plays, data.song_weights(keep_undated=True))
    first_plays = plays.groupBy(id_column).agg(F.expr("min(play_seq) AS first_seq"))
    return with_position(first_plays, ["first_seq", id_column])


def get_first_users(
    data: ListeningData, count: int, max_fraction: float = 1.0
) -> DataFrame:
    """Return the first ``count`` users to appear, capped at ``max_fraction`` of all users."""
    users = rank_by_first_appearance(data, "user_id")
    return users.filter(
        col("position") <= min(count, int(users.count() * max_fraction))
    )


def audit_stages(data: ListeningData) -> DataFrame:
    """Count the rows, users, songs and plays that remain after each preparation stage.

    The stages are not materialized. Instead, each play gets the number of rows it would produce in
    every stage, and those counts are aggregated once per user and once per song.
    """
    label_counts = data.moods.groupBy("title").agg(
        F.expr("count(*) AS n_labels"),
        F.expr(f"count_if({catalog.COMPLETE_LABEL}) AS n_complete"),
    )
    songs = lookup_join(
        catalog.deduplicate_songs(data.songs), label_counts, ["title"], "left"
    ).selectExpr(
        "song_id",
        "1 AS n_songs",
        "n_labels",
        f"if({catalog.COMPLETE_SONG}, n_complete, 0) AS n_complete",
        f"year != {catalog.UNKNOWN_YEAR} AS is_dated",
    )
    plays = lookup_join(data.plays, songs, ["song_id"], "left")
    rows_per_play = {
        "read": "1",
        "in_catalog": "n_songs",
        "labelled": "n_labels",
        "complete": f"if({catalog.COMPLETE_PLAY}, n_complete, 0)",
        "dated": f"if({catalog.COMPLETE_PLAY} AND is_dated, n_complete, 0)",
    }
    totals_by_id = plays.groupingSets(
        [["user_id"], ["song_id"]], "user_id", "song_id"
    ).agg(
        F.expr("grouping(user_id) = 1 AS is_song"),
        *(
            F.expr(f"sum({expr}) AS rows_{stage}")
            for stage, expr in rows_per_play.items()
        ),
        *(
            F.expr(f"sum({expr} * listen_count) AS sum_{stage}")
            for stage, expr in rows_per_play.items()
        ),
    )
    stage_exprs = [
        f"""struct(
            '{stage}' AS stage,
            coalesce(sum(rows_{stage}) FILTER (WHERE is_song), 0) AS n_rows,
            count(user_id) FILTER (WHERE rows_{stage} > 0) AS n_users,
            count(song_id) FILTER (WHERE rows_{stage} > 0) AS n_songs,
            coalesce(sum(sum_{stage}) FILTER (WHERE is_song), 0) AS total_listens)"""
        for stage in rows_per_play
    ]
    return totals_by_id.selectExpr(
        f"array({', '.join(stage_exprs)}) AS stages"
    ).selectExpr("inline(stages)")
