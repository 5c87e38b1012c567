"""Base classes for rating predictors: fitting, scoring, cold-start fallback and clipping."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Any, ClassVar, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from playlore.functions.scalars import clip
from playlore.operators.joins import lookup_join
from playlore.operators.matrix import SIDES, RatingMatrix
from playlore.scratch import get_current_folder, materialize, scratch_scope, working_in
from playlore.session import run_concurrently

BOTH_KNOWN = "user_no IS NOT NULL AND item_no IS NOT NULL"
BASELINE = "global_mean + coalesce(user_bias, 0) + coalesce(item_bias, 0)"

# A batch of pairs is small if it exceeds neither this row count nor this fraction of the training
# ratings.
SMALL_BATCH_ROWS = 250_000
SMALL_BATCH_SHARE = 0.05


class Scale(NamedTuple):
    """The range that predictions are clipped to. True ratings are never clipped."""

    low: float
    high: float


UNIT_SCALE = Scale(0.0, 1.0)
POINT_SCALE = Scale(0.0, 20.0)


@dataclass(frozen=True)
class FitResult:
    """Learned parameters: distributed tables and a few JSON-serializable constants."""

    tables: dict[str, DataFrame] = field(default_factory=dict)
    constants: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Predictor(ABC):
    """Base class for prediction algorithms. Subclasses declare hyperparameters as fields."""

    # Extra columns added by ``estimate`` and returned alongside the prediction.
    details: ClassVar[tuple[str, ...]] = ()

    @property
    def name(self) -> str:
        """The algorithm name used in reports and saved models."""
        return type(self).__name__

    def fit(
        self, ratings: DataFrame | RatingMatrix, scale: tuple[float, float]
    ) -> "Model":
        """Fit on ``user_id, item_id, rating``. Fits on one ``RatingMatrix`` share common work."""
        scale = Scale(*map(float, scale))
        if not scale.low <= scale.high:
            raise ValueError(f"a scale must run upwards, not {scale}")
        matrix = ratings if isinstance(ratings, RatingMatrix) else RatingMatrix(ratings)
        result = self.learn(matrix)
        global_stats = {
            name: getattr(matrix, name) for name in ("size", "mean", "std", "offset")
        }
        return Model(
            self, scale, matrix.ids | result.tables, global_stats | result.constants
        )

    def fit_alone(
        self, ratings: DataFrame, scale: tuple[float, float], is_prepared: bool = False
    ) -> "Model":
        """Fit on a temporary ``RatingMatrix``, leaving only the model's tables on disk."""
        spark = ratings.sparkSession
        folder = get_current_folder(spark)
        with scratch_scope(spark):
            model = self.fit(RatingMatrix(ratings, is_prepared=is_prepared), scale)
            with working_in(folder):
                materialized = run_concurrently(
                    spark, materialize, model.tables.values()
                )
        return replace(model, tables=dict(zip(model.tables, materialized)))

    @abstractmethod
    def learn(self, matrix: RatingMatrix) -> FitResult:
        """Learn the parameters. ``user`` and ``item`` tables override the matrix's id tables."""

    @abstractmethod
    def estimate(self, model: "Model", pairs: DataFrame) -> DataFrame:
        """Add ``estimate`` to the output of ``Model.identify``, null for unscorable pairs."""

    def lookup_keys(self, table: DataFrame) -> dict[str, str]:
        """Map each of a learned table's lookup key columns to its side (user or item).

        Scoring needs a row if any key matches a requested id. With no keys, it needs all rows.
        """
        return {}

    def reached_keys(
        self, pruned_model: "Model", batch: DataFrame
    ) -> dict[str, DataFrame]:
        """Return all required key values for tables that scoring reads beyond the requested ids.

        ``pruned_model`` is the model filtered to the rows that ids in ``batch`` match directly.
        """
        return {}


@dataclass(frozen=True)
class Model:
    """A fitted predictor. Its tables stay distributed; only the constants are on the driver."""

    predictor: Predictor
    scale: Scale
    tables: dict[str, DataFrame]
    constants: dict[str, Any]

    @property
    def mean_rating(self) -> float:
        """The mean of the original training ratings, without the offset."""
        return self.constants["mean"] - self.constants["offset"]

    def narrowed_to(self, batch: DataFrame) -> "Model":
        """Prune the model to the rows needed to score a materialized batch of pairs.

        Scoring shuffles the model's tables, which are much larger than a request batch. If its row
        count is small, the batch is therefore broadcast to filter the tables during the scan; for
        a saved model, only the matching buckets are read. Larger batches use the full model.

        Keys referenced indirectly through those rows are counted and broadcast in the same way.
        """
        if batch.count() > min(
            SMALL_BATCH_ROWS, SMALL_BATCH_SHARE * self.constants["size"]
        ):
            return self
        tables = dict(self.tables)
        for side in SIDES:
            tables[side] = materialize(self._picked(side, [batch.select(f"{side}_id")]))
        for name, table in self.tables.items():
            keys = self.predictor.lookup_keys(table).items()
            if key_dfs := [
                tables[side].selectExpr(f"{side}_no AS {key}") for key, side in keys
            ]:
                tables[name] = self._picked(name, key_dfs)
        pruned_model = Model(self.predictor, self.scale, dict(tables), self.constants)
        for name, indirect_keys in self.predictor.reached_keys(
            pruned_model, batch
        ).items():
            indirect_keys = materialize(indirect_keys)
            is_small = indirect_keys.count() <= SMALL_BATCH_ROWS
            tables[name] = (
                self._picked(name, [indirect_keys]) if is_small else self.tables[name]
            )
        return replace(pruned_model, tables=tables)

    def rows_near(self, name: str, values: DataFrame) -> DataFrame:
        """Return a superset of the table's rows that match the single column of ``values``."""
        return self.tables[name]

    def _picked(self, name: str, key_dfs: list[DataFrame]) -> DataFrame:
        """Filter a table to rows matching any of the small, single-column ``key_dfs``.

        A row that matches several of them is returned only once.
        """
        parts = []
        for index, key_df in enumerate(key_dfs):
            rows = self.rows_near(name, key_df).join(
                broadcast(key_df), key_df.columns, "semi"
            )
            for previous_df in key_dfs[:index]:
                rows = rows.join(broadcast(previous_df), previous_df.columns, "anti")
            parts.append(rows.select(self.tables[name].columns))
        return reduce(DataFrame.union, parts)

    def identify(self, pairs: DataFrame) -> DataFrame:
        """Left-join the item and user tables onto ``pairs`` and add the global mean and std."""
        enriched = lookup_join(pairs, self.tables["item"], ["item_id"], "left")
        enriched = lookup_join(enriched, self.tables["user"], ["user_id"], "left")
        return enriched.withColumns(
            {f"global_{name}": lit(self.constants[name]) for name in ("mean", "std")}
        )

    def transform(self, pairs: DataFrame) -> DataFrame:
        """Score each ``user_id, item_id`` row without dropping or duplicating any rows.

        Adds the clipped ``prediction``, the unclipped ``estimate``, a ``was_impossible`` flag for
        rows that fell back to the training mean, the training rating counts ``user_support`` and
        ``item_support``, and the predictor's ``details``. Null ids are treated as unknown.
        """
        output_cols = [
            "prediction",
            "estimate",
            "was_impossible",
            "user_support",
            "item_support",
        ]
        input_df = pairs.drop(*output_cols, *self.predictor.details)
        packed = input_df.selectExpr("user_id", "item_id", "struct(*) AS given")
        estimate = expr("coalesce(estimate, global_mean)") - self.constants["offset"]
        return self.predictor.estimate(self, self.identify(packed)).select(
            "given.*",
            clip(estimate, *self.scale).alias("prediction"),
            estimate.alias("estimate"),
            expr("estimate IS NULL AS was_impossible"),
            expr("coalesce(user_count, 0) AS user_support"),
            expr("coalesce(item_count, 0) AS item_support"),
            *self.predictor.details,
        )
