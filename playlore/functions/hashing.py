"""Deterministic pseudo-random values derived by hashing a seed, ``user_id`` and ``item_id``.

A user-item pair gets the same value regardless of partitioning, row order, other rows or task
retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

HOLDOUT_SEED = 42
FOLD_SEED = 43


def _pair_hash(seed: int) -> Column:
    """Return the first 32 bits of the MD5 of ``seed:user_id:item_id``, reproducible in any tool."""
    hash_input = f"concat('{seed:d}:', user_id, ':', item_id)"
    return expr(f"CAST(conv(substr(md5({hash_input}), 1, 8), 16, 10) AS BIGINT)")


def is_held_out(test_share: float = 0.25, seed: int = HOLDOUT_SEED) -> Column:
    """Return a boolean column that is true for about ``test_share`` of all pairs."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    return _pair_hash(seed) < test_share * 2**32


def fold_number(n_folds: int = 3, seed: int = FOLD_SEED) -> Column:
    """Assign each pair to a cross-validation fold, from 0 to ``n_folds - 1``."""
    if n_folds < 2:
        raise ValueError(f"n_folds must be at least 2, not {n_folds}")
    return (_pair_hash(seed) % n_folds).cast("int")


def standard_normal(seed: int) -> Column:
    """Sample a standard normal value per pair, using the Box-Muller transform of two uniforms."""
    u1, u2 = (
        f"(shiftrightunsigned(xxhash64({seed:d}, {stream}, user_id, item_id), 12) + 0.5D) / {2**52}"
        for stream in range(2)
    )
    return expr(f"sqrt(-2 * ln({u1})) * cos(2 * pi() * {u2})")
