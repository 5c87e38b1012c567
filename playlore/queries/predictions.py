"""Queries that fit each predictor on the ratings table and score requested or held-out pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playlore import models
from playlore.evaluation.holdout import split_pairs
from playlore.models import POINT_SCALE, Predictor
from playlore.models.neighbours import explain
from playlore.operators.biases import build_bias_report
from playlore.operators.ratings import PAIR
from playlore.plans.training import write_factors
from playlore.queries import sql
from playlore.queries.inputs import (
    load_rated_pairs,
    load_rating_matrix,
    load_requested_pairs,
)
from playlore.scratch import new_location
from playlore.sources.tables import table_location

_KNOWN_FLAGS = ("user_support > 0 AS user_known", "item_support > 0 AS item_known")
_NEIGHBOUR_DETAILS = ("actual_k", "was_impossible")


def _score_requested(
    spark: SparkSession, sf_dir: str, predictor: Predictor, *details: str
) -> DataFrame:
    model = predictor.fit(load_rating_matrix(spark, sf_dir), POINT_SCALE)
    return model.transform(load_requested_pairs(spark, sf_dir)).selectExpr(
        *PAIR, "prediction", *details
    )


def _score_held_out(
    spark: SparkSession, sf_dir: str, predictor: Predictor, *details: str
) -> DataFrame:
    split = split_pairs(load_rated_pairs(spark, sf_dir))
    scored_df = predictor.fit(split.matrix(), POINT_SCALE).transform(split.test)
    return scored_df.selectExpr(*PAIR, "rating", "prediction", *details)


def _build_neighbour_sql(neighbour_ctes: str, estimate: str, is_impossible: str) -> str:
    prediction = sql.clip_estimate(f"if({is_impossible}, global_mean, {estimate})")
    return sql.build_statement(
        sql.RATED_PAIRS,
        sql.REQUESTED_PAIRS_CTES,
        neighbour_ctes,
        f"""SELECT user_id, item_id, {prediction} AS prediction, actual_k,
                   {is_impossible} AS was_impossible
            FROM pulled""",
    )


def baseline_biases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the global mean and the bias of every user and song."""
    return build_bias_report(load_rating_matrix(spark, sf_dir))


BASELINE_BIASES_SQL = sql.build_statement(
    sql.RATED_PAIRS,
    sql.TRAIN_ON_ALL_CTE,
    sql.STATISTICS,
    """SELECT 'user' AS side, user_id AS id, user_count AS n_ratings, user_bias AS bias, global_mean
       FROM users, overall
       UNION ALL SELECT 'item', item_id, item_count, item_bias, global_mean FROM items, overall""",
)


def predict_normal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score requested pairs by sampling from a normal distribution fitted to the ratings."""
    model = models.NormalPredictor().fit(load_rating_matrix(spark, sf_dir), POINT_SCALE)
    return model.transform(load_requested_pairs(spark, sf_dir)).select(
        *PAIR,
        lit(model.mean_rating).alias("mu"),
        lit(model.constants["std"]).alias("sigma"),
        col("estimate").alias("draw"),
        "prediction",
    )


def predict_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score requested pairs as the global mean plus the user and item biases."""
    return _score_requested(spark, sf_dir, models.BaselineOnly(), *_KNOWN_FLAGS)


PREDICT_BASELINE_SQL = sql.build_statement(
    sql.RATED_PAIRS,
    sql.REQUESTED_PAIRS_CTES,
    sql.KNOWN_BASELINES,
    f"""SELECT user_id, item_id, {sql.clip_estimate("baseline")} AS prediction,
               user_count IS NOT NULL AS user_known, item_count IS NOT NULL AS item_known
        FROM known""",
)


def predict_knn_basic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score requested pairs with item-based k-NN on the user's ratings of similar songs."""
    return _score_requested(spark, sf_dir, models.KNNBasic(), *_NEIGHBOUR_DETAILS)


PREDICT_KNN_BASIC_SQL = _build_neighbour_sql(
    sql.neighbours("item", "rating", "c.rating"), "pull", "actual_k = 0"
)


def predict_knn_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score requested pairs with user-based k-NN on mean-centred ratings."""
    return _score_requested(spark, sf_dir, models.KNNWithMeans(), *_NEIGHBOUR_DETAILS)


PREDICT_KNN_MEANS_SQL = _build_neighbour_sql(
    sql.neighbours("user", "rating", "c.rating - user_mean"),
    "user_mean + coalesce(pull, 0)",
    "is_cold",
)


def predict_knn_zscore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score requested pairs with user-based k-NN on z-score normalised ratings."""
    return _score_requested(spark, sf_dir, models.KNNWithZScore(), *_NEIGHBOUR_DETAILS)


PREDICT_KNN_ZSCORE_SQL = _build_neighbour_sql(
    sql.neighbours("user", "rating", "(c.rating - user_mean) / nullif(user_std, 0)"),
    "user_mean + user_std * coalesce(pull, 0)",
    "is_cold",
)


def predict_knn_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score requested pairs with the baseline plus user-based k-NN on residuals."""
    return _score_requested(spark, sf_dir, models.KNNBaseline(), *_NEIGHBOUR_DETAILS)


PREDICT_KNN_BASELINE_SQL = _build_neighbour_sql(
    sql.BASELINE_NEIGHBOURS, "baseline + coalesce(pull, 0)", "false"
)


def predict_knn_baseline_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score requested pairs with the baseline plus item-based k-NN on residuals."""
    predictor = models.KNNBaseline(user_based=False)
    return _score_requested(spark, sf_dir, predictor, *_NEIGHBOUR_DETAILS)


PREDICT_KNN_BASELINE_ITEMS_SQL = _build_neighbour_sql(
    sql.neighbours("item", "residual", "residual"),
    "baseline + coalesce(pull, 0)",
    "false",
)


def explain_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each neighbour's contribution to the ``predict_knn_baseline`` scores."""
    model = models.KNNBaseline().fit(load_rating_matrix(spark, sf_dir), POINT_SCALE)
    return explain(model, load_requested_pairs(spark, sf_dir))


EXPLAIN_PREDICTIONS_SQL = sql.build_statement(
    sql.RATED_PAIRS,
    sql.REQUESTED_PAIRS_CTES,
    sql.BASELINE_NEIGHBOURS,
    """SELECT user_id, item_id, position, neighbour_id, similarity, vote AS residual,
              similarity * vote / sum(similarity) OVER (PARTITION BY user_id, item_id)
                  AS contribution
       FROM neighbours""",
)


def predict_slope_one(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score requested pairs with Slope One: user mean plus mean item-item rating deviation."""
    return _score_requested(
        spark, sf_dir, models.SlopeOne(), "n_items", "was_impossible"
    )


PREDICT_SLOPE_ONE_SQL = sql.build_statement(
    sql.RATED_PAIRS,
    sql.REQUESTED_PAIRS_CTES,
    sql.KNOWN_BASELINES,
    sql.build_similarity_ctes("item", "rating"),
    """slopes AS (
        SELECT q.user_id, q.item_id, count(*) AS n, avg(deviation) AS slope
        FROM asked q JOIN train t USING (user_id)
        JOIN similarities ON a = q.item_id AND b = t.item_id GROUP BY ALL)""",
    f"""SELECT user_id, item_id,
               {sql.clip_estimate("if(is_cold, global_mean, user_mean + coalesce(slope, 0))")}
                   AS prediction,
               coalesce(n, 0) AS n_items, is_cold AS was_impossible
        FROM known LEFT JOIN slopes USING (user_id, item_id)""",
)


def predict_svd(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict held-out ratings with biased matrix factorisation."""
    return _score_held_out(spark, sf_dir, models.SVD(), *_KNOWN_FLAGS)


def predict_svdpp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict held-out ratings with SVD++, which adds implicit feedback from the rated items."""
    return _score_held_out(spark, sf_dir, models.SVDpp(), *_KNOWN_FLAGS)


def predict_nmf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict held-out ratings with non-negative matrix factorisation."""
    return _score_held_out(spark, sf_dir, models.NMF(), "was_impossible")


def predict_coclustering(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit co-clustering on the training set and return clusters and predictions for all ratings."""
    split = split_pairs(load_rated_pairs(spark, sf_dir))
    scored_df = (
        models.CoClustering().fit(split.matrix(), POINT_SCALE).transform(split.both())
    )
    return scored_df.select(
        *PAIR, "rating", "is_test", "user_cluster", "item_cluster", "prediction"
    )


def export_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the bias and latent factors of every user and song, fitted on all ratings."""
    return write_factors(
        spark, table_location(sf_dir, "ratings"), new_location(spark, "factors")
    )
