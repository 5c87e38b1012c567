"""Baseline predictors used to benchmark the other models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from playlore.functions.hashing import standard_normal
from playlore.models.base import BASELINE, FitResult, Model, Predictor
from playlore.operators.biases import BiasOptions, ids_with_bias
from playlore.operators.matrix import SIDES, RatingMatrix


@dataclass(frozen=True)
class NormalPredictor(Predictor):
    """Random baseline: a seeded per-pair sample from a normal distribution fitted to ratings."""

    seed: int = 0

    def learn(self, matrix: RatingMatrix) -> FitResult:
        return FitResult()

    def estimate(self, model: Model, pairs: DataFrame) -> DataFrame:
        sample = col("global_mean") + col("global_std") * standard_normal(self.seed)
        return pairs.withColumn("estimate", sample)


@dataclass(frozen=True)
class BaselineOnly(Predictor):
    """Predict the global mean plus user and item biases. Unknown users and items have zero bias."""

    sweeps: int = BiasOptions.sweeps
    item_damping: float = BiasOptions.item_damping
    user_damping: float = BiasOptions.user_damping

    def learn(self, matrix: RatingMatrix) -> FitResult:
        options = BiasOptions(self.sweeps, self.item_damping, self.user_damping)
        return FitResult({side: ids_with_bias(matrix, side, options) for side in SIDES})

    def estimate(self, model: Model, pairs: DataFrame) -> DataFrame:
        return pairs.withColumn("estimate", expr(BASELINE))
