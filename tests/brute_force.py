"""Plain Python reference implementations of the predictors, without the library's optimizations."""

import hashlib
import math
from collections import defaultdict
from statistics import fmean, pstdev

Ratings = dict[tuple[str, str], float]


def pair_hash(seed: int, user: str, item: str) -> int:
    return int(hashlib.md5(f"{seed}:{user}:{item}".encode()).hexdigest()[:8], 16)


def rmse(errors) -> float:
    return math.sqrt(fmean(error**2 for error in errors))


def profiles(ratings: Ratings, by_user: bool) -> dict[str, dict[str, float]]:
    grouped = defaultdict(dict)
    for (user, item), value in ratings.items():
        grouped[user if by_user else item][item if by_user else user] = value
    return dict(grouped)


def similarity(left: dict, right: dict, shrunk: bool) -> float:
    common = left.keys() & right.keys()
    norm = math.sqrt(
        sum(left[c] ** 2 for c in common) * sum(right[c] ** 2 for c in common)
    )
    cosine = sum(left[c] * right[c] for c in common) / norm if norm else 0.0
    return cosine * (len(common) - 1) / (len(common) + 99) if shrunk else cosine


class BruteForceReference:
    """Compute unclipped reference estimates, using None when no estimate is possible."""

    def __init__(self, ratings: Ratings):
        self.mean = fmean(ratings.values())
        self.std = pstdev(ratings.values())
        self.rated = {by_user: profiles(ratings, by_user) for by_user in (True, False)}
        self.user_bias = defaultdict(float)
        self.item_bias = defaultdict(float)
        for _ in range(10):
            for item, raters in self.rated[False].items():
                errors = [
                    value - self.mean - self.user_bias[user]
                    for user, value in raters.items()
                ]
                self.item_bias[item] = sum(errors) / (10 + len(errors))
            for user, items in self.rated[True].items():
                errors = [
                    value - self.mean - self.item_bias[item]
                    for item, value in items.items()
                ]
                self.user_bias[user] = sum(errors) / (15 + len(errors))
        residuals = {
            pair: value - self.baseline(*pair) for pair, value in ratings.items()
        }
        self.residuals = {
            by_user: profiles(residuals, by_user) for by_user in (True, False)
        }

    def knows(self, user: str, item: str) -> bool:
        return user in self.rated[True] and item in self.rated[False]

    def baseline(self, user: str, item: str) -> float:
        return self.mean + self.user_bias[user] + self.item_bias[item]

    def slope_one(self, user: str, item: str) -> tuple[float | None, int]:
        if not self.knows(user, item):
            return None, 0
        raters, deviations = self.rated[False], []
        for other in self.rated[True][user]:
            if common := raters[item].keys() & raters[other].keys():
                deviations.append(
                    fmean(raters[item][c] - raters[other][c] for c in common)
                )
        return fmean(self.rated[True][user].values()) + fmean(deviations or [0]), len(
            deviations
        )

    def neighbours(self, predictor, user: str, item: str) -> tuple[float | None, int]:
        by_user = predictor.user_based
        name = predictor.name
        if not self.knows(user, item):
            return self.baseline(user, item) if name == "KNNBaseline" else None, 0
        target, counterpart = (user, item) if by_user else (item, user)
        ratings = self.rated[by_user]
        shrunk = predictor.measure == "pearson_baseline"
        vectors = self.residuals[by_user] if shrunk else ratings

        def get_offset(entity: str) -> float:
            if name == "KNNBaseline":
                return (
                    self.baseline(entity, counterpart)
                    if by_user
                    else self.baseline(counterpart, entity)
                )
            return 0.0 if name == "KNNBasic" else fmean(ratings[entity].values())

        def get_scale(entity: str) -> float:
            return (
                pstdev(ratings[entity].values()) or self.std
                if name == "KNNWithZScore"
                else 1.0
            )

        weights = {
            other: (
                1.0
                if other == target
                else similarity(vectors[target], vectors[other], shrunk)
            )
            for other in self.rated[not by_user][counterpart]
        }
        ranked = sorted(weights, key=lambda other: (-round(weights[other], 9), other))
        top_k = [
            other for other in ranked[: predictor.k] if round(weights[other], 9) > 0
        ]
        if len(top_k) < predictor.min_k:
            return None if name == "KNNBasic" else get_offset(target), len(top_k)
        normalized = [
            (ratings[other][counterpart] - get_offset(other)) / (get_scale(other) or 1)
            for other in top_k
        ]
        weighted_mean = sum(weights[o] * v for o, v in zip(top_k, normalized)) / sum(
            map(weights.get, top_k)
        )
        return get_offset(target) + get_scale(target) * weighted_mean, len(top_k)

    def estimate(self, predictor, user: str, item: str) -> tuple:
        """Return the estimate, followed by the predictor's detail value if it has one."""
        if predictor.name == "BaselineOnly":
            return (self.baseline(user, item),)
        if predictor.name == "SlopeOne":
            return self.slope_one(user, item)
        return self.neighbours(predictor, user, item)

    def predict(
        self, predictor, user: str, item: str, scale: tuple[float, float]
    ) -> tuple:
        """Return the clipped ``prediction``, ``was_impossible`` and any predictor detail value."""
        estimate, *detail = self.estimate(predictor, user, item)
        prediction = min(
            max(self.mean if estimate is None else estimate, scale[0]), scale[1]
        )
        return float(prediction), estimate is None, *detail
