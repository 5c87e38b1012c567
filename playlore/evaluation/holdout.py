"""Train/test splitting and evaluation reports for held-out ratings.

The reports take the output of ``Model.transform`` on user-item pairs that include ``rating``.
"""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, rint, when

from playlore.functions.hashing import HOLDOUT_SEED, is_held_out
from playlore.functions.scalars import clip, power_of_two_floor, rank_key, rmse
from playlore.models.base import BASELINE, Model, Predictor, Scale
from playlore.operators.listens import ListeningData
from playlore.operators.matrix import RatingMatrix
from playlore.operators.ranking import top_per_group, top_rows
from playlore.operators.ratings import ratings_from_plays, store_by_user


class Split(NamedTuple):
    """Materialized train and test ratings, with one row per user-item pair."""

    train: DataFrame
    test: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame) -> "Split":
        """Split materialized ratings on their ``is_test`` column."""
        return cls(
            *(
                ratings.filter(cond).drop("is_test")
                for cond in ("NOT is_test", "is_test")
            )
        )

    def matrix(self, offset: float = 0.0) -> RatingMatrix:
        """Return the training ratings as a ``RatingMatrix`` ready for fitting."""
        return RatingMatrix(self.train, offset, is_prepared=True)

    def fit(self, predictor: Predictor, scale: Scale, offset: float = 0.0) -> Model:
        """Fit on the training set and copy the rating unit metadata into the model's constants."""
        model = predictor.fit(self.matrix(offset), scale)
        return replace(
            model, constants=model.constants | self.train.schema["rating"].metadata
        )

    def both(self) -> DataFrame:
        """Return the union of the train and test sets with an ``is_test`` flag."""
        train = self.train.withColumn("is_test", lit(False))
        return train.unionByName(self.test.withColumn("is_test", lit(True)))


def split_pairs(
    pairs: DataFrame, test_share: float = 0.25, seed: int = HOLDOUT_SEED
) -> Split:
    """Split cleaned ratings deterministically by a hash of ``user_id`` and ``item_id``."""
    return Split.of(
        store_by_user(pairs.withColumn("is_test", is_held_out(test_share, seed)))
    )


def split_listens(
    data: ListeningData, rating: str = "rating1", test_share: float = 0.25
) -> Split:
    """Derive ratings from plays, and split them as ``split_pairs`` does."""
    return Split.of(ratings_from_plays(data, rating, is_test=is_held_out(test_share)))


def count_support(
    train: DataFrame, requested: DataFrame, id_column: str, alias: str
) -> DataFrame:
    """Count training pairs per distinct non-null requested id, as ``alias``; 0 for unseen ids."""
    ids = requested.filter(F.col(id_column).isNotNull()).selectExpr(
        id_column, "true AS is_asked"
    )
    combined = ids.unionByName(train.selectExpr(id_column, "false AS is_asked"))
    counts = combined.groupBy(id_column).agg(
        expr("count_if(NOT is_asked)").alias(alias),
        expr("bool_or(is_asked) AS is_asked"),
    )
    return counts.filter("is_asked").drop("is_asked")


def summarize_errors(model: Model, predictions: DataFrame) -> DataFrame:
    """Return one row with the RMSE of a model with bias terms, its baseline and the global mean."""
    n_train = model.constants["size"]
    offset = model.constants["offset"]
    estimates = {
        "rmse": F.col("prediction"),
        "baseline_rmse": clip(expr(BASELINE) - offset, *model.scale),
        "mean_rmse": clip(F.col("global_mean") - offset, *model.scale),
    }
    return model.identify(predictions).agg(
        lit(n_train).cast("bigint").alias("n_train"),
        expr("count(*) AS n_test"),
        expr("count_if(user_support = 0 OR item_support = 0) AS n_cold"),
        *(
            when(lit(n_train > 0), rmse(col)).alias(name)
            for name, col in estimates.items()
        ),
    )


def errors_by_support(predictions: DataFrame) -> DataFrame:
    """Compute a k-NN model's RMSE per ``side`` (user or item) and support bucket.

    The bucket, ``band``, is the support rounded down to a power of two.
    """
    unpivoted = predictions.selectExpr(
        "stack(2, 'user', user_support, 'item', item_support) AS (side, support)", "*"
    )
    return unpivoted.groupBy("side", power_of_two_floor("support").alias("band")).agg(
        expr("count(*) AS n_test"),
        expr("count_if(actual_k = 0) AS n_without_neighbours"),
        rmse().alias("rmse"),
    )


def largest_errors(
    predictions: DataFrame, n: int = 100, error_scale: float = 1.0
) -> DataFrame:
    """Return the ``n`` worst predictions, with training rating counts for their user and item.

    Errors are compared at six decimals after multiplying by ``error_scale``. For ratings that are
    fractions of a total, pass the total to measure the errors in plays.
    """
    errors = predictions.selectExpr(
        "user_id",
        "item_id",
        "rating",
        "prediction",
        "abs(prediction - rating) AS abs_error",
        "user_support AS n_items",
        "item_support AS n_users",
    )
    sort_keys = [
        rint(F.col("abs_error") * error_scale * 1e6).desc(),
        "user_id",
        "item_id",
    ]
    return top_rows(errors, sort_keys, n).select("position", *errors.columns)


def precision_recall_at_n(
    predictions: DataFrame, threshold: float, n: int = 10
) -> DataFrame:
    """Compute precision and recall at ``n`` per user; ratings above ``threshold`` are relevant."""
    labelled = predictions.withColumn("is_liked", F.col("rating") > threshold)
    top_n = top_per_group(
        labelled, ["user_id"], [rank_key("prediction").desc(), "item_id"], n
    )
    hit_counts = top_n.groupBy("user_id").agg(
        expr("int(count(*)) AS n_listed"), expr("int(count_if(is_liked)) AS n_hits")
    )
    relevant_counts = labelled.groupBy("user_id").agg(
        expr("count_if(is_liked) AS n_liked")
    )
    return hit_counts.join(relevant_counts, "user_id").selectExpr(
        "user_id",
        "n_listed",
        "n_liked",
        "n_hits",
        f"n_hits / n_listed AS precision_at_{n:d}",
        f"try_divide(n_hits, n_liked) AS recall_at_{n:d}",
    )
