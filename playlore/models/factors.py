"""Matrix factorisation models (Koren, Bell and Volinsky, 2009; Koren, 2008).

These are fitted by alternating least squares (ALS) over all ratings, which distributes well,
unlike stochastic gradient descent. They converge in few sweeps and need few factors.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, transform

from playlore.functions.scalars import sql_double
from playlore.functions.vectors import dot
from playlore.models.base import BASELINE, FitResult, Model, Predictor
from playlore.operators.factorisation import ConvergenceCriteria, factorise
from playlore.operators.matrix import SIDES, RatingMatrix
from playlore.operators.ridge import ImplicitRidge, NonNegativeRidge, Ridge

AFFINITY = dot("user_factors", "item_factors")


@dataclass(frozen=True)
class FactorPredictor(Predictor):
    """Base class with the hyperparameters shared by the three factorisation models.

    Training stops when a half-sweep changes the estimates by less than ``tolerance`` times the
    typical magnitude of the targets. ``max_sweeps`` is only a safeguard against non-convergence.
    """

    n_factors: int = 20
    regularisation: float = 0.1
    tolerance: float = 0.006
    max_sweeps: int = 60
    seed: int = 0

    def __post_init__(self):
        if self.n_factors < 1 or self.max_sweeps < 1 or self.regularisation <= 0:
            raise ValueError(
                f"factors, sweeps and regularisation must be positive: {self}"
            )

    def _learn_around(
        self, centre: float, matrix: RatingMatrix, solver: Ridge
    ) -> FitResult:
        """Fit the residuals from ``centre`` at unit RMS, then rescale the biases and factors."""
        rms = math.hypot(matrix.mean - centre, matrix.std) or 1.0
        criteria = ConvergenceCriteria(self.tolerance, self.max_sweeps)
        records = factorise(matrix, (col("rating") - centre) / rms, solver, criteria)
        factors = transform(
            F.slice("record", 2, self.n_factors), lambda x: x * math.sqrt(rms)
        )

        def build_side_table(side: str) -> DataFrame:
            learned = records.filter(col("side") == side).select(
                col("id").alias(f"{side}_no"),
                (col("record")[0] * rms).alias(f"{side}_bias"),
                factors.alias(f"{side}_factors"),
            )
            return matrix.ids[side].join(learned, f"{side}_no")

        return FitResult({side: build_side_table(side) for side in SIDES})


@dataclass(frozen=True)
class NMF(FactorPredictor):
    """Non-negative matrix factorisation without biases. Unknown users or items get no estimate."""

    n_factors: int = 15
    regularisation: float = 0.03
    # NMF fits uncentred ratings, which are several times larger than their deviations.
    tolerance: float = 0.0025

    def learn(self, matrix: RatingMatrix) -> FitResult:
        solver = NonNegativeRidge(self.n_factors, self.regularisation, self.seed)
        return self._learn_around(0.0, matrix, solver)

    def estimate(self, model: Model, pairs: DataFrame) -> DataFrame:
        return pairs.withColumn("estimate", expr(AFFINITY))


@dataclass(frozen=True)
class SVD(FactorPredictor):
    """Predict the global mean plus jointly fitted biases and a dot product of latent factors.

    Terms involving an unknown user or item contribute 0.
    """

    bias_damping: float = 2.0

    def learn(self, matrix: RatingMatrix) -> FitResult:
        solver = Ridge(
            self.n_factors, self.regularisation, self.seed, self.bias_damping
        )
        return self._learn_around(matrix.mean, matrix, solver)

    def estimate(self, model: Model, pairs: DataFrame) -> DataFrame:
        return pairs.withColumn(
            "estimate", expr(f"{BASELINE} + coalesce({AFFINITY}, 0)")
        )


@dataclass(frozen=True)
class SVDpp(SVD):
    """``SVD`` with implicit feedback from the set of items each user rated.

    A user's vector is an explicit component plus ``sum(implicit vectors) / sqrt(n)`` over their n
    items. Only the explicit component is penalised, so users with few ratings are shrunk towards
    users who rated the same items.
    """

    implicit_damping: float = 100.0

    def learn(self, matrix: RatingMatrix) -> FitResult:
        solver = ImplicitRidge(
            self.n_factors,
            self.regularisation,
            self.seed,
            self.bias_damping,
            self.implicit_damping,
        )
        return self._learn_around(matrix.mean, matrix, solver)


def build_factor_table(model: Model, side: str) -> DataFrame:
    """Return ``side, id, n_ratings, global_mean, bias, factors`` for a biased factorisation."""
    return model.tables[side].selectExpr(
        f"'{side}' AS side",
        f"string({side}_id) AS id",
        f"{side}_count AS n_ratings",
        f"{sql_double(model.mean_rating)} AS global_mean",
        f"{side}_bias AS bias",
        f"{side}_factors AS factors",
    )
