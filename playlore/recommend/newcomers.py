"""Recommendations for new users, folded in to a fitted k-NN model without retraining.

A new user's bias and residuals are computed from their own ratings. Their similarity to training
users is computed as it is between training users: pairwise on songs with few ratings, and by
profile on popular songs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from playlore.functions.scalars import RANK_PRECISION, rank_key, sql_double
from playlore.models import Model
from playlore.operators import hits, overlaps
from playlore.operators.biases import BiasOptions
from playlore.operators.joins import lookup_join
from playlore.operators.ranking import top_per_group, with_position
from playlore.operators.ratings import clean_ratings
from playlore.operators.similarity import PEARSON_BASELINE, with_similarity
from playlore.recommend.by_circles import Electorate, best_in_circles
from playlore.recommend.by_neighbours import served_predictor
from playlore.scratch import materialize


def top_for_newcomers(
    model: Model,
    ratings_df: DataFrame,
    n: int = 10,
    rating_scale: float = 1.0,
    precision: float = 1e-6,
) -> DataFrame:
    """Return the top ``n`` songs per new user as ``user_id, position, item_id, score, actual_k``.

    New users are those in ``ratings_df`` who are unknown to the model and rated at least one known
    song. Only training users can be neighbours. Input ratings and output scores are
    ``rating_scale`` times the model's. Scores are quantised to multiples of ``precision`` for
    ranking, with ties broken by song id.
    """
    k = served_predictor(model).k
    rank_scale = RANK_PRECISION / precision
    # Rescale all values so the caller's precision maps to the search's RANK_PRECISION.
    scale_sql = sql_double(rating_scale * rank_scale)
    items_df = model.tables["item"].selectExpr(
        "item_id", "item_no", "item_count", f"{scale_sql} * item_bias AS item_bias"
    )
    train_residuals_df = model.tables["votes"].selectExpr(
        "neighbour", "link AS item_no", f"{scale_sql} * deviation AS deviation"
    )
    new_ratings_df = lookup_join(
        clean_ratings(ratings_df), model.tables["user"], ["user_id"], "anti"
    )
    mean_sql = f"{scale_sql} * {sql_double(model.mean_rating)}"
    centred_sql = f"{sql_double(rank_scale)} * rating - {mean_sql} - item_bias AS gap"
    centred_df = materialize(
        lookup_join(new_ratings_df, items_df, ["item_id"]).selectExpr("*", centred_sql)
    )

    user_bias = F.sum("gap") / (BiasOptions().user_damping + count("*"))
    new_users_df = with_position(
        centred_df.groupBy("user_id").agg(user_bias.alias("user_bias")), ["user_id"]
    )
    # Assign negative indices to avoid collisions with training users.
    new_users_df = new_users_df.selectExpr(
        "user_id", "-position AS user_no", "user_bias"
    )
    new_residuals_df = lookup_join(centred_df, new_users_df, ["user_id"]).selectExpr(
        "user_no", "item_no", "gap - user_bias"
    )
    similarities_df, profiles_df = _build_comparison_inputs(
        train_residuals_df, new_residuals_df.toDF(*train_residuals_df.columns), items_df
    )

    query_users_df = new_users_df.selectExpr(
        "user_no", f"{mean_sql} + user_bias AS level"
    )
    query_users_df = query_users_df.join(
        profiles_df.withColumnRenamed("owner", "user_no"), "user_no", "left"
    )
    # New users' ratings only mark items as seen. Their profiles are excluded from the neighbour
    # pool, so they do not affect other users' scores.
    all_residuals_df = train_residuals_df.union(
        new_residuals_df.selectExpr("user_no", "item_no", "0D")
    )
    neighbour_pool = Electorate(
        items_df.drop("item_id"),
        all_residuals_df,
        similarities_df,
        profiles_df.filter("owner > 0"),
    )
    scored_df = lookup_join(
        best_in_circles(query_users_df, neighbour_pool, k, n), new_users_df, ["user_no"]
    )

    scored_df = scored_df.withColumn("score", expr(f"{mean_sql} + user_bias + score"))
    top_n_df = top_per_group(
        scored_df, ["user_no"], [rank_key("score").desc(), "item_no"], n
    )
    return lookup_join(top_n_df, items_df, ["item_no"]).select(
        "user_id",
        "position",
        "item_id",
        (col("score") / rank_scale).alias("score"),
        "actual_k",
    )


def _build_comparison_inputs(
    train_residuals_df: DataFrame, new_residuals_df: DataFrame, items_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return similarities for users sharing a long-tail song, and profiles over popular songs."""
    residuals_df = lookup_join(
        train_residuals_df,
        new_residuals_df.select("item_no").distinct(),
        ["item_no"],
        "semi",
    ).unionByName(new_residuals_df)
    entries_df = lookup_join(residuals_df, items_df, ["item_no"]).selectExpr(
        *(
            "neighbour AS peer",
            "item_no AS link",
            "deviation AS value",
            "item_count AS link_size",
        ),
        "bigint(NULL) AS anchor",
    )
    entries_df = materialize(entries_df)
    is_long_tail = col("link_size") <= hits.MAX_PAIRED
    user_counts_df = materialize(entries_df.groupBy("peer").count())
    long_tail_df = lookup_join(
        entries_df.filter(is_long_tail), user_counts_df, ["peer"]
    ).select("link", "peer", "count")
    new_entries_df = long_tail_df.filter("peer < 0").toDF("link", "a", "a_size")
    pairs_df = lookup_join(
        new_entries_df,
        long_tail_df.filter("peer > 0").toDF("link", "b", "b_size"),
        ["link"],
    )
    pairs_df = pairs_df.filter("least(a_size, b_size) > 1")
    pairs_df = pairs_df.selectExpr(
        "a", "b", "a_size <= b_size AS a_is_smaller"
    ).distinct()
    overlap_sums_df = overlaps.overlaps_of(pairs_df, entries_df).filter("n_common > 1")
    similarities_df = with_similarity(overlap_sums_df, PEARSON_BASELINE).selectExpr(
        "a AS user_no", "b AS neighbour", "similarity"
    )
    popular_by_user = entries_df.filter(~is_long_tail).groupBy(
        col("peer").alias("owner")
    )
    return materialize(similarities_df), materialize(
        popular_by_user.agg(expr(f"{hits.PROFILE} AS profile"))
    )
