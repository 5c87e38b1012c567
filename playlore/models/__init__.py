"""Eleven rating predictors: ``predictor.fit(ratings, scale).transform(pairs)``."""

from playlore.models.base import POINT_SCALE, UNIT_SCALE, Model, Predictor, Scale
from playlore.models.baselines import BaselineOnly, NormalPredictor
from playlore.models.factors import NMF, SVD, SVDpp
from playlore.models.neighbours import (
    KNNBaseline,
    KNNBasic,
    KNNWithMeans,
    KNNWithZScore,
)

__all__ = [
    "NMF",
    "POINT_SCALE",
    "SVD",
    "UNIT_SCALE",
    "BaselineOnly",
    "KNNBaseline",
    "KNNBasic",
    "KNNWithMeans",
    "KNNWithZScore",
    "Model",
    "NormalPredictor",
    "Predictor",
    "SVDpp",
    "Scale",
]
