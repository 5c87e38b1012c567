"""Top-N recommendations for each mood in a user's listening history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr

from playlore.functions.scalars import rank_key
from playlore.models import Model
from playlore.operators.joins import lookup_join
from playlore.operators.ranking import join_first_unseen, with_rank


def top_by_mood(model: Model, history_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` unseen items for each user and each mood they listen to.

    ``history_df`` holds distinct ``user_id, item_id, mood`` rows, and ``model`` is any model with
    biases. Ranking by bias gives the same order for all users, so items are ranked once per mood
    and each user gets the highest-ranked ones not in their history.

    The output columns are ``user_id, mood, position, item_id, score``.
    """
    item_biases_df = model.tables["item"].select("item_id", "item_bias")
    songs_df = (
        history_df.select("mood", "item_id")
        .distinct()
        .join(item_biases_df, "item_id", "left")
    )
    order_by = [rank_key("item_bias").desc(), "item_id"]
    ranked_df = with_rank(songs_df.fillna(0.0, "item_bias"), ["mood"], order_by)

    group_keys = ["user_id", "mood"]
    seen_ranks_df = lookup_join(history_df, ranked_df, ["mood", "item_id"])
    user_moods_df = seen_ranks_df.groupBy(group_keys).agg(
        collect_list("rank").alias("seen")
    )
    user_moods_df = user_moods_df.join(
        model.tables["user"].select("user_id", "user_bias"), "user_id", "left"
    )
    top_n_df = join_first_unseen(user_moods_df, ranked_df, ["mood"], n)
    score = expr("coalesce(user_bias, 0)") + model.mean_rating + col("item_bias")
    return top_n_df.select(*group_keys, "position", "item_id", score.alias("score"))
