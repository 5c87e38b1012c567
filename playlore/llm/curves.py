"""Shifted Hilbert curves over random projections (Liao, Lopez and Leutenegger, 2001)."""

from dataclasses import dataclass

import numpy as np

# Number of projected axes per curve. Each axis is quantized into 2 ** AXIS_BITS bins.
N_AXES = 15
AXIS_BITS = 4
# Maximum random shift of each axis, as a fraction of its points.
MAX_SHIFT = 0.5


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of cell coordinates (Skilling, 2004)."""
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are the Gray code of the key.
    keys = np.zeros(axes.shape[1:], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (axis >> level ^ keys) & 1
    return keys


def project_to_sphere(
    vectors: np.ndarray, is_query: np.ndarray, max_norm: float
) -> np.ndarray:
    """Map to unit vectors, reducing maximum inner product search to nearest neighbour search.

    Items are divided by ``max_norm`` and get an extra component that brings them to unit norm.
    """
    norms = np.linalg.norm(vectors, axis=1)
    scales = np.maximum(np.where(is_query, norms, max_norm), np.finfo(float).tiny)
    extra_component = np.sqrt(np.maximum(1 - (norms / scales) ** 2, 0))
    return np.column_stack([vectors / scales[:, None], extra_component])


@dataclass(frozen=True)
class Curves:
    """Per axis and curve, a projection direction and offset that give z-scores, and a shift."""

    directions: np.ndarray
    offsets: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, seed: int) -> "Curves":
        """Draw random directions, orthogonal where possible, and standardize them on a sample."""
        rng = np.random.default_rng(seed)
        dimension = sample.shape[1]
        n_directions = N_AXES * n_curves
        bases = [
            np.linalg.qr(rng.normal(size=(dimension, min(dimension, n_directions))))[
                0
            ].T
            for _ in range(0, n_directions, dimension)
        ]
        directions = np.concatenate(bases)[:n_directions].reshape(
            N_AXES, n_curves, dimension
        )
        stddevs = (directions @ sample.T).std(axis=2, keepdims=True)
        directions = directions / np.maximum(stddevs, 1e-9)
        offsets = directions @ sample.mean(axis=0)[:, None]
        return cls(directions, offsets, rng.uniform(0, MAX_SHIFT, offsets.shape))

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return each point's Hilbert key on each curve."""
        z_scores = self.directions @ points.T - self.offsets
        # Approximate the normal CDF so that the bins fill evenly.
        quantiles = (1 + np.tanh(0.85 * z_scores)) / 2
        cells = (quantiles + self.shifts) / (1 + MAX_SHIFT) * (1 << AXIS_BITS)
        return hilbert_keys(cells, AXIS_BITS).T
