import time
from dataclasses import dataclass, field

import pytest
from pyspark.sql.functions import lit
from playlore.models import (
    KNNBaseline,
    NormalPredictor,
)
from playlore.operators.matrix import RatingMatrix
from playlore.queries.preparation import RATINGS_TABLE_SQL
from playlore.timing import billed
from tests.samples import make_skewed_ratings
from tests.support import make_ratings_df

RATINGS = make_skewed_ratings(6)


@dataclass
class ConstantPredictor:
    """Stub for a user-defined predictor that records each fit call and can be set to fail."""

    name: str
    value: float
    fails: bool = field(default=False, repr=False)
    fits: list = field(default_factory=list, repr=False)

    def fit(self, ratings, scale):
        if self.fails:
            raise InterruptedError
        self.fits.append(ratings.columns)
        return self

    def transform(self, pairs):
        return pairs.withColumn("prediction", lit(self.value))


def slow_step(matrix):
    time.sleep(0.5)


def step_on_top(matrix):
    matrix.derive(slow_step)
    time.sleep(0.2)


@pytest.mark.parametrize("order", [(slow_step, step_on_top), (step_on_top, slow_step)])
def test_shared_step_duration_is_counted_once_per_fit(spark, order):
    matrix = RatingMatrix(make_ratings_df(spark, RATINGS))
    for steps in (order[:1], order[1:], order):
        with billed() as timer:
            for step in steps:
                matrix.derive(step)
        assert timer.seconds == pytest.approx(
            0.7 if step_on_top in steps else 0.5, abs=0.1
        )
