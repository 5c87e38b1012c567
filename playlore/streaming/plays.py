"""Streaming jobs for incoming Parquet files of plays.

The catalog and labels are read once at startup. Late plays are never dropped, and results do not
depend on batch boundaries, arrival order or restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from playlore.operators import catalog, charts, ratings
from playlore.operators.joins import lookup_join, get_shuffle_partitions
from playlore.operators.listens import join_plays
from playlore.scratch import materialize
from playlore.sources import schemas
from playlore.sources.store import Change, Store, Upsert
from playlore.sources.tables import read_table, stream_table
from playlore.streaming.runner import TriggerOptions, stream_to_parquet, stream_to_store

LISTEN_COLUMNS = (
    "play_seq",
    "label_seq",
    "user_id",
    "song_id",
    "listen_count",
    "song",
    "year",
    "mood",
)


def _read_play_stream(
    spark: SparkSession, plays: str, pace: TriggerOptions
) -> DataFrame:
    stream_df = stream_table(spark, plays, schemas.PLAYS, pace.files_per_batch)
    return stream_df.filter(catalog.COMPLETE_PLAY)


def _read_songs_and_moods(
    spark: SparkSession, songs: str, moods: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, songs, schemas.SONGS), read_table(
        spark, moods, schemas.MOODS
    )


def append_listens(
    spark: SparkSession,
    plays: str,
    songs: str,
    moods: str,
    output: str,
    pace: TriggerOptions = TriggerOptions(),
) -> StreamingQuery:
    """Enrich and clean plays as they arrive, and append them to a Parquet table of listens."""
    labelled_df = materialize(
        catalog.labelled_songs(*_read_songs_and_moods(spark, songs, moods))
    )
    listens_df = join_plays(_read_play_stream(spark, plays, pace), labelled_df)
    return stream_to_parquet(listens_df.select(*LISTEN_COLUMNS), output, pace)


def maintain_chart(
    spark: SparkSession,
    plays: str,
    songs: str,
    moods: str,
    output: str,
    pace: TriggerOptions = TriggerOptions(),
) -> StreamingQuery:
    """Update the ``chart`` table as plays arrive.

    Each batch changes the total and therefore every score, so the chart is fully rewritten. Its
    size scales with the catalog, not the number of plays.
    """
    song_moods_df = materialize(
        catalog.song_moods(*_read_songs_and_moods(spark, songs, moods))
    )

    def build_changes(batch_df: DataFrame, store: Store) -> dict[str, Change]:
        counts_df = charts.count_listens(batch_df, song_moods_df)
        if store.exists:
            combined_df = counts_df.unionByName(store.read("chart").drop("rating"))
            counts_df = combined_df.groupBy("song", "mood").agg(
                expr("sum(listen_count) AS listen_count")
            )
        return {"chart": charts.with_popularity(materialize(counts_df))}

    return stream_to_store(
        _read_play_stream(spark, plays, pace).drop("seq"), output, build_changes, pace
    )


def maintain_user_shares(
    spark: SparkSession,
    plays: str,
    songs: str,
    moods: str,
    output: str,
    pace: TriggerOptions = TriggerOptions(),
    n_buckets: int = 0,
) -> StreamingQuery:
    """Update each user's listen total, and each song's share of it, in the ``shares`` table.

    Users are hashed into ``n_buckets`` buckets, by default one per shuffle partition. Each batch
    reads only the buckets of the users it contains, and upserts only those users' rows.
    """
    weights_df = materialize(
        catalog.song_weights(*_read_songs_and_moods(spark, songs, moods))
    )
    key = ["user_id", "song_id"]

    def build_changes(batch_df: DataFrame, store: Store) -> dict[str, Change]:
        pairs_df = ratings.compute_pair_totals(batch_df, weights_df).withColumnRenamed(
            "item_id", "song_id"
        )
        if store.exists:
            users_df = batch_df.select("user_id").distinct()
            stored_df = lookup_join(
                store.read("shares", near=users_df), users_df, ["user_id"], "left_semi"
            )
            grouped = pairs_df.unionByName(stored_df.select(pairs_df.columns)).groupBy(
                key
            )
            pairs_df = grouped.agg(
                *(F.sum(name).alias(name) for name in ("n_rows", "listen_sum"))
            )
        pairs_df = materialize(pairs_df)
        totals_df = ratings.compute_user_totals(pairs_df).select(
            "user_id", "sum_listen_count"
        )
        share = expr(f"try_divide({ratings.MEAN_COUNT}, sum_listen_count)")
        shares_df = lookup_join(pairs_df, totals_df, ["user_id"]).withColumn(
            "rating3", share
        )
        return {
            "shares": Upsert(
                shares_df, key, n_buckets or get_shuffle_partitions(weights_df)
            )
        }

    return stream_to_store(
        _read_play_stream(spark, plays, pace).drop("seq"), output, build_changes, pace
    )
