"""Ratings derived from play counts.

``rating1``  play count divided by the global play total
``rating2``  play count divided by the mean play total per user; can exceed 1
``rating3``  play count divided by the user's own play total

Division by zero yields null, and ratings are never clipped.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide

from playlore.operators.catalog import COMPLETE_PLAY
from playlore.operators.joins import lookup_join, get_shuffle_partitions
from playlore.operators.listens import ListeningData, join_plays
from playlore.scratch import materialize, materialize_compactly

PAIR = ["user_id", "item_id"]
RATING_COLUMNS = ("rating1", "rating2", "rating3")
LISTEN_COLUMNS = (
    "play_seq",
    "label_seq",
    "user_id",
    "song_id",
    "listen_count",
    *RATING_COLUMNS,
    "title",
    "release",
    "artist_name",
    "year",
    "song",
    "mood",
    "sum_listen_count",
)
MEAN_COUNT = "listen_sum / n_rows"
# Metadata key for the ``rating1`` divisor, on both the column and models trained on it.
PLAY_TOTAL = "play_total"
# Target number of play rows per task in the user-item aggregation, which holds them in memory.
PLAYS_PER_TASK = 400_000


class GrandTotals(NamedTuple):
    """Total play count and distinct user count across all listens."""

    listens: int
    users: int


def compute_pair_totals(plays: DataFrame, song_weights_df: DataFrame) -> DataFrame:
    """Aggregate listens per user-item pair into ``user_id, item_id, n_rows, listen_sum``.

    Few pairs repeat, so map-side aggregation would only make one task hold every listener of a
    popular song. Range partitioning by pair gives balanced partitions and keeps each user, except
    the largest, in a single partition.
    """
    listens_df = join_plays(plays, song_weights_df).withColumnRenamed(
        "song_id", "item_id"
    )
    n_partitions = max(get_shuffle_partitions(plays), plays.count() // PLAYS_PER_TASK)
    grouped = listens_df.repartitionByRange(n_partitions, *PAIR).groupBy(PAIR)
    return grouped.agg(
        expr("sum(n_labels) AS n_rows"),
        expr("sum(n_labels * listen_count) AS listen_sum"),
    )


def compute_user_totals(pairs: DataFrame) -> DataFrame:
    """Aggregate ``compute_pair_totals`` output per user: ``sum_listen_count, n_rows, n_songs``."""
    return pairs.groupBy("user_id").agg(
        expr("sum(listen_sum) AS sum_listen_count"),
        expr("sum(n_rows) AS n_rows"),
        expr("count(*) AS n_songs"),
    )


def _compute_user_sums(plays: DataFrame, song_weights_df: DataFrame) -> DataFrame:
    """Like ``compute_user_totals``, but omit ``n_songs`` to avoid the shuffle by pair."""
    grouped = join_plays(plays, song_weights_df).groupBy("user_id")
    return grouped.agg(
        expr("sum(n_labels * listen_count) AS sum_listen_count"),
        expr("sum(n_labels) AS n_rows"),
    )


def compute_grand_totals(users: DataFrame) -> GrandTotals:
    """Aggregate per-user totals into the global play count and user count."""
    return GrandTotals(
        *users.selectExpr("coalesce(sum(sum_listen_count), 0)", "count(*)").first()
    )


def total_listens(data: ListeningData) -> int:
    """Return the total play count of all listens, pre-aggregating by song to avoid shuffling plays."""
    song_totals_df = (
        data.plays.filter(COMPLETE_PLAY)
        .groupBy("song_id")
        .agg(F.sum("listen_count").alias("n"))
    )
    weighted_df = song_totals_df.join(data.song_weights(), "song_id")
    return weighted_df.selectExpr("coalesce(sum(n * n_labels), 0)").first()[0]


def _build_rating_columns(count: str, totals: GrandTotals) -> dict[str, Column]:
    divisors = (
        lit(totals.listens),
        try_divide(lit(totals.listens), lit(totals.users)),
        col("sum_listen_count"),
    )
    return {
        name: try_divide(expr(count), divisor)
        for name, divisor in zip(RATING_COLUMNS, divisors)
    }


def rated_listens(data: ListeningData) -> DataFrame:
    """Return all listens enriched with catalog data, mood, user total and the three ratings."""
    labelled_df = materialize(data.labelled_songs())
    weights_df = labelled_df.groupBy("song_id").agg(expr("count(*) AS n_labels"))
    user_totals_df = materialize(
        _compute_user_sums(data.plays, weights_df).drop("n_rows")
    )
    listens_df = join_plays(
        lookup_join(data.plays, user_totals_df, ["user_id"]), labelled_df
    )
    rated_df = listens_df.withColumns(
        _build_rating_columns("listen_count", compute_grand_totals(user_totals_df))
    )
    return rated_df.select(*LISTEN_COLUMNS)


def add_pair_ratings(
    pairs: DataFrame, users: DataFrame, totals: GrandTotals
) -> DataFrame:
    """Add the three ratings to ``compute_pair_totals`` output, using each pair's mean count."""
    joined_df = lookup_join(
        pairs, users.select("user_id", "sum_listen_count"), ["user_id"]
    )
    return joined_df.withColumns(_build_rating_columns(MEAN_COUNT, totals)).drop(
        "listen_sum", "sum_listen_count"
    )


def compute_pair_ratings(data: ListeningData) -> DataFrame:
    """Return ``user_id, item_id, n_rows`` and the three ratings, one row per user-item pair."""
    weights_df = materialize(data.song_weights())
    user_totals_df = materialize(_compute_user_sums(data.plays, weights_df))
    return add_pair_ratings(
        compute_pair_totals(data.plays, weights_df),
        user_totals_df,
        compute_grand_totals(user_totals_df),
    )


def ratings_from_plays(
    data: ListeningData, rating_col: str, **marks: Column
) -> DataFrame:
    """Return ``user_id, item_id, rating`` for the chosen rating column, dropping null ratings.

    The result is materialized, so it is cheap to reuse. ``marks`` are extra columns derived from
    the two ids and materialized with it.
    """
    if rating_col not in RATING_COLUMNS:
        raise ValueError(
            f"the rating must be one of {RATING_COLUMNS}, not {rating_col!r}"
        )
    if rating_col == "rating1":
        rated_df = _compute_global_shares(data, marks)
    else:
        rated_df = materialize(
            compute_pair_ratings(data).select(*PAIR, rating_col).withColumns(marks)
        )
    return rated_df.selectExpr(*PAIR, f"{rating_col} AS rating", *marks).filter(
        "rating IS NOT NULL"
    )


def _compute_global_shares(data: ListeningData, marks: dict[str, Column]) -> DataFrame:
    """Compute only ``rating1`` per pair, which needs no user totals and reads the plays once."""
    weights_df = materialize(data.song_weights())
    pairs_df = store_by_user(
        compute_pair_totals(data.plays, weights_df).withColumns(marks)
    )
    [total] = pairs_df.selectExpr("coalesce(sum(listen_sum), 0)").first()
    share = try_divide(expr(MEAN_COUNT), lit(total))
    return pairs_df.select("*", share.alias("rating1", metadata={PLAY_TOTAL: total}))


def compute_mean_counts(data: ListeningData) -> DataFrame:
    """Return ``user_id, item_id, rating``, using each pair's raw mean play count as the rating."""
    return compute_pair_totals(data.plays, data.song_weights()).selectExpr(
        *PAIR, f"{MEAN_COUNT} AS rating"
    )


def summarize_users(users: DataFrame) -> DataFrame:
    """Aggregate per-user totals into one row of totals and mean ratings over all listens.

    The three ratings sum to 1, the number of users, and the number of users with a non-zero
    total, respectively. The means therefore need no second pass over the listens.
    """
    totals_df = users.selectExpr(
        "coalesce(sum(n_rows), 0) AS n_rows",
        "count(*) AS n_users",
        "coalesce(sum(sum_listen_count), 0) AS total_listens",
        "count_if(sum_listen_count != 0) AS users_with_shares",
        "sum(n_rows) FILTER (WHERE sum_listen_count != 0) AS rows_with_shares",
    )
    return totals_df.selectExpr(
        "n_rows",
        "n_users",
        "total_listens",
        "try_divide(total_listens, n_users) AS listens_per_user",
        "if(total_listens != 0, 1 / n_rows, NULL) AS mean_rating1",
        "if(total_listens != 0, n_users / n_rows, NULL) AS mean_rating2",
        "users_with_shares / rows_with_shares AS mean_rating3",
    )


def summarize_listens(data: ListeningData) -> DataFrame:
    """Return one row with listen and user counts, total plays, plays per user and mean ratings."""
    return summarize_users(_compute_user_sums(data.plays, data.song_weights()))


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null ids and a finite rating."""
    return ratings.filter(
        "user_id IS NOT NULL AND item_id IS NOT NULL"
        " AND rating > double('-inf') AND rating < double('inf')"
    )


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate pairs by averaging their valid ratings, so no pair leaks across a data split.

    As in ``compute_pair_totals``, range partitioning keeps each user, except the largest, in a
    single partition.
    """
    grouped = filter_valid_ratings(ratings).repartitionByRange(*PAIR).groupBy(PAIR)
    return grouped.agg(expr("avg(double(rating)) AS rating"))


def store_by_user(pairs: DataFrame) -> DataFrame:
    """Sort range-partitioned pairs within each partition and materialize them.

    Sorting makes repeated user ids compress well, including in later shuffles.
    """
    return materialize_compactly(pairs.sortWithinPartitions(*PAIR))
