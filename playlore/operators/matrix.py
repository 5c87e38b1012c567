"""The sparse rating matrix that similarities and predictors are computed from."""

import threading
import time
from collections.abc import Callable, Hashable
from typing import Any, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from playlore.operators.joins import lookup_join
from playlore.operators.ranking import with_position
from playlore.operators.ratings import PAIR, clean_ratings, store_by_user
from playlore.scratch import get_current_folder, materialize_compactly, working_in
from playlore.session import run_concurrently, configure
from playlore.timing import billed, record_shared_steps

Derived = TypeVar("Derived")

SIDES = ("user", "item")
PAIR_INDEX_COLUMNS = ["user_no", "item_no"]
OTHER_SIDE = {"user": "item", "item": "user"}

# Maximum total number of ratings across fits that run concurrently.
RATINGS_PER_BATCH = 20_000_000

# Special-case constant ratings so that floating-point error cannot affect their mean or stddev.
_STATISTICS = {
    "count": "count(*)",
    "mean": "if(min(rating) = max(rating), min(rating), avg(rating))",
    "std": "if(min(rating) = max(rating), 0D, stddev_pop(rating))",
}


class RatingMatrix:
    """Cleaned ratings with indexed users and items, materialized once and shared across fits.

    Ids are indexed from 1 in sort order, so fits shuffle integers while ties still break by id.
    For each side, ``ids[side]`` has ``<side>_id``, ``<side>_no``, ``<side>_count``, ``<side>_mean``
    and ``<side>_std``. ``cells`` has the ``rating`` with both indices and counts. ``size``,
    ``mean`` and ``std`` are global statistics, and are 0 for an empty matrix.

    ``offset`` is added to every rating, and models subtract it from their predictions. Shifting a
    zero-based scale by 1 lets a rating of 0 contribute to cosines and non-negative factors.
    Set ``is_prepared`` to skip cleaning if ``ratings`` is already materialized and has one valid
    rating per user-item pair.
    """

    def __init__(
        self, ratings: DataFrame, offset: float = 0.0, is_prepared: bool = False
    ):
        self.spark = configure(ratings.sparkSession)
        self.offset = offset
        prepared = ratings if is_prepared else store_by_user(clean_ratings(ratings))
        prepared = prepared.select(*PAIR, (col("rating") + offset).alias("rating"))
        users, items, global_stats = run_concurrently(
            self.spark,
            lambda side: (
                _index_ids(prepared, side) if side else _compute_rating_stats(prepared)
            ),
            [*SIDES, None],
        )
        self.ids = {"user": users, "item": items}
        self.size, self.mean, self.std = global_stats
        # Join users first, while the ratings are still clustered by user and that join is cheap.
        cells = lookup_join(
            lookup_join(prepared, users, ["user_id"]), items, ["item_id"]
        )
        cells = cells.select("rating", *PAIR_INDEX_COLUMNS, "user_count", "item_count")
        self.cells = materialize_compactly(cells.sortWithinPartitions("item_no"))
        self._folder = get_current_folder(self.spark)
        self._derived: dict[Hashable, tuple[Any, dict[Hashable, float]]] = {}
        self._locks: dict[Hashable, threading.Lock] = {}

    def derive(self, compute: Callable[..., Derived], *args: Hashable) -> Derived:
        """Return ``compute(self, *args)``, memoized across all fits on this matrix.

        Its scratch tables share the matrix's lifetime, and its runtime is recorded for each caller.
        """
        key = (compute, args)
        requested_at = time.perf_counter()
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._derived:
                with billed() as timing, working_in(self._folder):
                    value = compute(self, *args)
                self._derived[key] = value, timing.steps | {key: timing.own_seconds}
        value, steps = self._derived[key]
        record_shared_steps(steps, requested_at)
        return value

    def described_cells(self, *sides: str) -> DataFrame:
        """Return the cells joined with ``<side>_mean`` and ``<side>_std`` for the given sides."""
        cells = self.cells
        for side in sides:
            statistics = self.ids[side].drop(f"{side}_id", f"{side}_count")
            cells = lookup_join(cells, statistics, [f"{side}_no"])
        return cells

    def fits_at_once(self, max_concurrency: int = 8) -> int:
        """Return the number of fits to run concurrently.

        One large fit saturates the cluster, so running more would only increase disk usage.
        """
        return max(1, min(max_concurrency, RATINGS_PER_BATCH // max(self.size, 1)))

    def with_id(
        self, df: DataFrame, side: str, index_col: str, id_col: str
    ) -> DataFrame:
        """Replace the user or item indices in ``index_col`` with their ids in ``id_col``."""
        ids = self.ids[side].selectExpr(
            f"{side}_no AS {index_col}", f"{side}_id AS {id_col}"
        )
        return lookup_join(df, ids, [index_col]).drop(index_col)


def _compute_rating_stats(ratings: DataFrame) -> tuple[int, float, float]:
    size, mean, std = ratings.selectExpr(*_STATISTICS.values()).first()
    return size, mean or 0.0, std or 0.0


def _index_ids(ratings: DataFrame, side: str) -> DataFrame:
    statistics = [expr(f"{sql} AS {side}_{name}") for name, sql in _STATISTICS.items()]
    ids = ratings.groupBy(f"{side}_id").agg(*statistics)
    return with_position(ids, [f"{side}_id"], f"{side}_no")
