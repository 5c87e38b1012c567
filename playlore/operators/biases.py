"""Regularised user and item biases, fitted by alternating least squares (Koren, 2010).

The ratings are shuffled twice, once by user and once by item, and cached for all iterations.
After that only biases and partial sums are shuffled. Skewed keys (popular songs, very active
users) are salted and their bias is replicated to every salt bucket, so partitioning never changes
a result.

Large rating sets are partitioned by user only, into large blocks that exchange serialized partial
sums and item biases; see ``bias_blocks``.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from playlore.operators.bias_blocks import (
    BIAS_SCHEMA,
    LAYOUT_SCHEMA,
    MESSAGE_SCHEMA,
    BlockSweep,
)
from playlore.operators.joins import cogroup_by_block, lookup_join, spread
from playlore.operators.matrix import (
    PAIR_INDEX_COLUMNS,
    OTHER_SIDE,
    SIDES,
    RatingMatrix,
)
from playlore.scratch import materialize, materialize_compactly
from playlore.session import run_concurrently

# Iterations between checkpoints; this bounds the recomputation after an executor is lost.
SWEEPS_PER_CHECKPOINT = 5
# Ids with more ratings than this are salted into buckets of about this size.
MAX_PIECE_SIZE = 250_000
# Ratings per user block: enough to justify the task overhead, and few enough to fit in one task.
MIN_BLOCK_SIZE = 100_000
MAX_BLOCK_SIZE = 3_000_000


@dataclass(frozen=True)
class BiasOptions:
    """The number of ALS iterations and the regularisation, as pseudo-counts of average ratings."""

    sweeps: int = 10
    item_damping: float = 10.0
    user_damping: float = 15.0

    def __post_init__(self):
        if self.sweeps < 1 or min(self.item_damping, self.user_damping) < 0:
            raise ValueError(f"need at least one sweep and no negative damping: {self}")


class ResidualLayout:
    """Mean-centred ratings (``gap``), cached and partitioned by the ids of one side.

    ``values`` are SQL expressions over ``matrix.described_cells`` to cache instead of ``gap``.
    Partitions lost with an executor are recomputed from the matrix's stored cells.
    """

    def __init__(self, matrix: RatingMatrix, side: str, values: Sequence[str] = ()):
        self.side, self.keys = side, [f"{side}_no"]
        cells = (
            matrix.described_cells(OTHER_SIDE[side], side) if values else matrix.cells
        )
        cells = cells.select(
            *PAIR_INDEX_COLUMNS,
            *(
                expr(f"ceil({id_side}_count / {MAX_PIECE_SIZE}) AS {id_side}_pieces")
                for id_side in SIDES
            ),
            *(
                map(expr, values)
                if values
                else [(col("rating") - matrix.mean).alias("gap")]
            ),
        )
        skewed_ids = matrix.ids[side].filter(f"{side}_count > {MAX_PIECE_SIZE}")
        if matrix.size > MAX_PIECE_SIZE and not skewed_ids.isEmpty():
            cells = cells.selectExpr(
                "*", f"pmod(xxhash64(user_no, item_no), {side}_pieces) piece"
            )
            self.keys.append("piece")
        self.cells = spread(cells, self.keys).persist()
        # Populate the cache now: the planner only uses its partitioning once it is materialized.
        self.cells.write.format("noop").mode("append").save()

    def less(self, biases: DataFrame) -> DataFrame:
        """Subtract this side's biases from ``gap`` without reshuffling the cached cells."""
        if "piece" in self.keys:
            biases = biases.selectExpr(
                "*", f"explode(sequence(0, {self.side}_pieces - 1)) piece"
            )
        biases = biases.select(*self.keys, f"{self.side}_bias").hint("shuffle_hash")
        residual = col("gap") - col(f"{self.side}_bias")
        return self.cells.join(biases, self.keys).withColumn("gap", residual)


@contextmanager
def laid_out(matrix: RatingMatrix, *values: str) -> Iterator[list[ResidualLayout]]:
    """Yield the cached layouts by user and by item, and unpersist them on exit."""
    layouts = run_concurrently(
        matrix.spark, lambda side: ResidualLayout(matrix, side, values), SIDES
    )
    try:
        yield layouts
    finally:
        for layout in layouts:
            layout.cells.unpersist()


def compute_damped_means(cells: DataFrame, side: str, damping: float) -> DataFrame:
    """Return each id's mean ``gap`` as ``<side>_bias``, with ``damping`` added to its count."""
    bias = expr(f"sum(gap) / ({damping}D + count(*)) AS {side}_bias")
    return cells.groupBy(f"{side}_no").agg(
        bias, F.max(f"{side}_pieces").alias(f"{side}_pieces")
    )


def fit_biases(matrix: RatingMatrix, options: BiasOptions) -> dict[str, DataFrame]:
    """Return ``<side>_no, <side>_bias`` for both sides.

    Biases start at 0. Each iteration solves for the item biases with the user biases held fixed,
    then the reverse.
    """
    oversized_users = matrix.ids["user"].filter(f"user_count > {MAX_BLOCK_SIZE}")
    if matrix.size >= MIN_BLOCK_SIZE and oversized_users.isEmpty():
        return _fit_in_blocks(matrix, options)
    with laid_out(matrix) as (by_user, by_item):
        residuals = by_item.cells
        for iterations_left in reversed(range(options.sweeps)):
            item_biases = compute_damped_means(residuals, "item", options.item_damping)
            if iterations_left % SWEEPS_PER_CHECKPOINT == 0:
                item_biases = materialize(item_biases)
            user_biases = compute_damped_means(
                by_item.less(item_biases), "user", options.user_damping
            )
            residuals = by_user.less(user_biases)
        return {
            "user": materialize(user_biases.drop("user_pieces")),
            "item": item_biases.drop("item_pieces"),
        }


def _fit_in_blocks(matrix: RatingMatrix, options: BiasOptions) -> dict[str, DataFrame]:
    parallelism = min(
        matrix.size // MIN_BLOCK_SIZE, matrix.spark.sparkContext.defaultParallelism
    )
    n_blocks = max(parallelism, math.ceil(matrix.size / MAX_BLOCK_SIZE))
    solver = BlockSweep(n_blocks, options.item_damping, options.user_damping)
    block = expr(f"int(pmod(xxhash64(user_no), {n_blocks}))")
    residual = (col("rating") - matrix.mean).alias("gap")
    cells = matrix.cells.select(
        block.alias("block"), *PAIR_INDEX_COLUMNS, residual, block.alias("block_no")
    )

    def partition_by_block(df: DataFrame) -> DataFrame:
        return df.repartitionById(n_blocks, "block")

    def apply_per_block(replies: DataFrame, func, schema: str) -> DataFrame:
        # Every iteration reads the same layout, so alias its columns to keep them unambiguous.
        grouped_layout = layout.select(
            [col(name).alias(name) for name in layout.columns]
        ).groupBy("block")
        cogrouped = grouped_layout.cogroup(partition_by_block(replies).groupBy("block"))
        return cogrouped.applyInArrow(
            lambda ratings, messages: func(ratings, messages), schema
        )

    layout = cogroup_by_block({"cells": cells}, n_blocks, solver.lay_out, LAYOUT_SCHEMA)
    layout = partition_by_block(layout).persist()
    try:
        layout.write.format("noop").mode("append").save()
        sums = layout.mapInArrow(solver.first_sums, MESSAGE_SCHEMA)
        for iterations_left in reversed(range(options.sweeps)):
            if iterations_left % SWEEPS_PER_CHECKPOINT == 0:
                sums = materialize(sums)
            replies = partition_by_block(sums).mapInArrow(
                solver.replies, MESSAGE_SCHEMA
            )
            if iterations_left:
                sums = apply_per_block(replies, solver.item_sums, MESSAGE_SCHEMA)
        user_biases = apply_per_block(
            replies, solver.user_biases, BIAS_SCHEMA.format("user")
        )
        item_biases = partition_by_block(sums).mapInArrow(
            solver.item_biases, BIAS_SCHEMA.format("item")
        )
        return dict(
            zip(
                SIDES,
                run_concurrently(matrix.spark, materialize, [user_biases, item_biases]),
            )
        )
    finally:
        layout.unpersist()


def ids_with_bias(matrix: RatingMatrix, side: str, options: BiasOptions) -> DataFrame:
    """Return the matrix's users or items with their ``<side>_bias``."""
    return matrix.ids[side].join(matrix.derive(fit_biases, options)[side], f"{side}_no")


def residual_cells(matrix: RatingMatrix, options: BiasOptions) -> DataFrame:
    """Return the matrix cells with their ``residual``: rating minus global mean and biases."""
    biases = matrix.derive(fit_biases, options)
    cells = lookup_join(
        lookup_join(matrix.cells, biases["item"], ["item_no"]),
        biases["user"],
        ["user_no"],
    )
    baseline = lit(matrix.mean) + col("user_bias") + col("item_bias")
    residual = (col("rating") - baseline).alias("residual")
    return materialize_compactly(
        cells.select(*PAIR_INDEX_COLUMNS, "user_count", "item_count", residual)
    )


def build_bias_report(
    matrix: RatingMatrix, options: BiasOptions = BiasOptions()
) -> DataFrame:
    """Return ``side, id, n_ratings, bias, global_mean`` for every user and item."""
    users, items = (
        ids_with_bias(matrix, side, options).selectExpr(
            f"'{side}' AS side",
            f"string({side}_id) AS id",
            f"{side}_count AS n_ratings",
            f"{side}_bias AS bias",
        )
        for side in SIDES
    )
    return users.unionByName(items).withColumn("global_mean", lit(matrix.mean))
