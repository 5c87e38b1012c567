"""Numerical kernels for alternating least squares (ALS): one ridge regression per user or item.

Each id has a parameter vector: its bias, its latent factors and, for some models, auxiliary terms
(``hints``) used by the opposite side. An update depends on the previous vector and on sufficient
statistics of the id's ratings. These are additive, so the result is independent of partitioning.

Ratings are expected at unit scale, so that one regularisation value suits every rating type.
"""

import sys
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Successive over-relaxation: scale each step towards the optimum by this factor. Values below 2
# still reduce the loss, and this one roughly halves the number of iterations.
OVER_RELAXATION_FACTOR = 1.5
# Typical norm of the randomly initialized factor vectors.
INITIAL_NORM = 0.3
# Coordinate descent passes per non-negative update, warm-started from the previous solution.
DESCENT_PASSES = 4
# Minimum penalty for the dual form, which divides by the penalties and loses precision below this.
DUAL_PENALTY = 1e-4


class GramStatistics(NamedTuple):
    """Sufficient statistics per id: the Gram matrix of ``1, factors, target`` and summed ``hints``.

    Both are aggregated over the id's ratings. Factors and auxiliary terms come from the opposite
    side, and the target is the rating minus that side's bias.
    """

    gram: np.ndarray
    hints: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of ratings per id, as a column vector."""
        return self.gram[:, 0, :1]

    def regress(self, penalties: np.ndarray, prior_means: np.ndarray) -> np.ndarray:
        """Solve for the bias and factors, with an L2 penalty on deviations from ``prior_means``."""
        gram = self.gram[:, :-1, :-1].copy()
        diagonal = np.arange(penalties.shape[1])
        gram[:, diagonal, diagonal] += penalties
        rhs = self.gram[:, :-1, -1] + penalties * prior_means
        return np.linalg.solve(gram, rhs[..., None])[..., 0]

    def squared_effect(self, deltas: np.ndarray) -> float:
        """Return the sum of squared prediction changes caused by bias and factor ``deltas``."""
        return float((deltas[:, None] @ self.gram[:, :-1, :-1] * deltas[:, None]).sum())


class DualFormStatistics(NamedTuple):
    """Replaces ``GramStatistics`` for ids with equal rating counts and fewer ratings than unknowns.

    Solves the same regression in its dual form, with one equation per rating.
    """

    design: np.ndarray
    targets: np.ndarray
    hints: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.full((len(self.design), 1), float(self.design.shape[1]))

    def regress(self, penalties: np.ndarray, prior_means: np.ndarray) -> np.ndarray:
        scaled_design = self.design / penalties[:, None]
        kernel = scaled_design @ self.design.mT + np.eye(self.design.shape[1])
        dual_coefs = np.linalg.solve(
            kernel, self.targets - self.design @ prior_means[..., None]
        )
        return prior_means + (dual_coefs.mT @ scaled_design)[:, 0]

    def squared_effect(self, deltas: np.ndarray) -> float:
        return float(np.square(self.design @ deltas[..., None]).sum())


@dataclass(frozen=True)
class Ridge:
    """Ridge solver for a bias and factors. The factor penalty is ``regularisation`` per rating."""

    n_factors: int
    regularisation: float
    seed: int
    bias_damping: float = 0.0

    @property
    def factors(self) -> slice:
        """The slice of a parameter vector that holds the latent factors."""
        return slice(1, self.n_factors + 1)

    @property
    def width(self) -> int:
        """The length of a parameter vector."""
        return self.n_factors + 1

    def start(self, ids: np.ndarray) -> np.ndarray:
        """Initialize parameter vectors with random factors determined only by the seed and id."""
        params = np.zeros((len(ids), self.width))
        scale = INITIAL_NORM * np.sqrt(12 / self.n_factors)
        params[:, self.factors] = (self._draws(ids) - 0.5) * scale
        return params

    def add_up(
        self, fixed_params: np.ndarray, ratings: np.ndarray, group_sizes: np.ndarray
    ) -> GramStatistics:
        """Compute per-id statistics from ratings grouped by id, in ascending ``group_sizes`` order."""
        targets = ratings - fixed_params[:, 0]
        design = np.column_stack(
            [np.ones(len(fixed_params)), fixed_params[:, self.factors], targets]
        )
        offsets = np.cumsum(group_sizes) - group_sizes
        grams = []
        # Batch ids with the same rating count into one matrix multiplication.
        for size, first_index, n_ids in zip(
            *np.unique(group_sizes, return_index=True, return_counts=True)
        ):
            batch = design[offsets[first_index] :][: size * n_ids].reshape(
                n_ids, size, -1
            )
            grams.append(batch.swapaxes(1, 2) @ batch)
        return GramStatistics(
            np.concatenate(grams),
            np.add.reduceat(fixed_params[:, self.factors.stop :], offsets),
        )

    def equations(
        self, fixed_params: np.ndarray, ratings: np.ndarray, size: int
    ) -> GramStatistics | DualFormStatistics:
        """Build the primal or dual system, whichever is faster, for ids with ``size`` ratings each.

        The input must contain all of each id's ratings.
        """
        if not self._prefers_dual(size):
            return self.add_up(
                fixed_params, ratings, np.full(len(ratings) // size, size)
            )
        fixed_params = fixed_params.reshape(-1, size, self.width)
        design = fixed_params[..., : self.factors.stop].copy()
        design[..., 0] = 1
        targets = ratings.reshape(-1, size, 1) - fixed_params[..., :1]
        return DualFormStatistics(
            design, targets, fixed_params[..., self.factors.stop :].sum(axis=1)
        )

    def solve(
        self,
        side: str,
        stats: GramStatistics,
        prev_params: np.ndarray,
        relaxation: float,
    ) -> np.ndarray:
        """Return the updated parameter vectors."""
        return prev_params + relaxation * (
            self._shrunk_towards(0.0, stats) - prev_params
        )

    def change(
        self, stats: GramStatistics, prev_params: np.ndarray, new_params: np.ndarray
    ) -> float:
        """Return the sum of squared changes in predicted ratings caused by a parameter update."""
        return stats.squared_effect((new_params - prev_params)[:, : self.factors.stop])

    def _prefers_dual(self, size: int) -> bool:
        return (
            size <= self.n_factors
            and min(self.bias_damping, self.regularisation) > DUAL_PENALTY
        )

    def _shrunk_towards(
        self, factor_means: np.ndarray | float, stats: GramStatistics
    ) -> np.ndarray:
        penalties = np.repeat(
            self.regularisation * stats.counts, self.factors.stop, axis=1
        )
        prior_means = np.zeros_like(penalties)
        penalties[:, 0], prior_means[:, self.factors] = self.bias_damping, factor_means
        return stats.regress(penalties, prior_means)

    def _draws(self, ids: np.ndarray) -> np.ndarray:
        """Generate uniform samples by hashing; the multiplier is 2^64 divided by the golden ratio."""
        hashes = np.zeros((1, 1), np.uint64)
        for part in (self.seed, ids[:, None], np.arange(self.n_factors), 1, 1):
            hashes = (hashes + np.asarray(part).astype(np.uint64)) * np.uint64(
                0x9E3779B97F4A7C15
            )
            hashes ^= hashes >> np.uint64(32)
        return hashes / 2.0**64


@dataclass(frozen=True)
class NonNegativeRidge(Ridge):
    """Ridge solver with non-negative factors and no bias term."""

    def start(self, ids: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.zeros(len(ids)), self._draws(ids) * np.sqrt(3 / self.n_factors)]
        )

    def solve(
        self,
        side: str,
        stats: GramStatistics,
        prev_params: np.ndarray,
        relaxation: float,
    ) -> np.ndarray:
        params = prev_params.copy()
        penalties = self.regularisation * stats.counts[:, 0]
        for k in list(range(1, self.width)) * DESCENT_PASSES:
            gram_row = stats.gram[:, k]
            residual = gram_row[:, -1] - np.einsum("ij,ij->i", gram_row[:, :-1], params)
            unconstrained = (residual + gram_row[:, k] * params[:, k]) / (
                gram_row[:, k] + penalties
            )
            params[:, k] = np.maximum(unconstrained, 0)
        return np.maximum(prev_params + relaxation * (params - prev_params), 0)

    def _prefers_dual(self, size: int) -> bool:
        return False


@dataclass(frozen=True)
class ImplicitRidge(Ridge):
    """Ridge solver with SVD++-style implicit feedback.

    A user's factors are regularised towards a prior mean: the sum of their n items' implicit
    vectors divided by sqrt(n). An item's auxiliary terms are its implicit vector. A user's are
    their factors' residual from the prior mean times sqrt(n), followed by n. The item update
    adjusts the implicit vectors to absorb that residual.
    """

    implicit_damping: float = 0.0

    @property
    def width(self) -> int:
        return 2 * self.n_factors + 2

    def start(self, ids: np.ndarray) -> np.ndarray:
        params = super().start(ids)
        params[:, self.factors.stop : -1] = params[:, self.factors]
        return params

    def solve(
        self,
        side: str,
        stats: GramStatistics,
        prev_params: np.ndarray,
        relaxation: float,
    ) -> np.ndarray:
        aux_terms = stats.hints[:, :-1]
        sqrt_counts = np.sqrt(stats.counts)
        factor_means = aux_terms / sqrt_counts if side == "user" else 0.0
        coefs = prev_params[:, : self.factors.stop]
        implicit_factors = prev_params[:, self.factors.stop : -1]
        coefs = coefs + relaxation * (self._shrunk_towards(factor_means, stats) - coefs)
        if side == "user":
            aux_terms = sqrt_counts * (coefs[:, self.factors] - factor_means)
        else:
            weights = stats.hints[:, -1:]
            aux_terms = (weights * implicit_factors + aux_terms) / (
                weights + self.implicit_damping
            )
        return np.column_stack([coefs, aux_terms, stats.counts])
