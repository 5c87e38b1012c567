"""Matrix factorisation by alternating least squares (ALS) over user blocks and item blocks.

The ratings are partitioned twice, into blocks by user and into blocks by item. Each half-sweep is
one shuffle, in which a block solves its own ids and sends each factor record once to every block
on the opposite side that needs it.

The ratings of a hot song or a very active user are salted across several blocks. Those blocks only
compute partial sums of the id's normal equations, and the id is solved once from the total. The
model is therefore independent of how the ratings are partitioned.

A small fit runs several sweeps as one job. A larger one checkpoints each side's records after its
half-sweep, replacing the previous checkpoint, so only one shuffle is on disk regardless of the
number of sweeps. With wide records, a half-sweep solves its blocks in several passes, and only one
pass's shuffle is on disk at a time.
"""

import logging
import math
from collections import defaultdict
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from playlore.operators.factor_blocks import (
    MESSAGE_SCHEMA,
    HalfSweep,
    pack_cells,
    unpack_records,
)
from playlore.operators.matrix import OTHER_SIDE, SIDES, RatingMatrix
from playlore.operators.ridge import OVER_RELAXATION_FACTOR, Ridge
from playlore.scratch import RollingTable, materialize_and_clean_up, materialize
from playlore.session import run_concurrently

logger = logging.getLogger(__name__)

# An id with more ratings than this is salted across blocks in chunks of about this size.
MAX_PIECE_SIZE = 50_000
# A block needs enough ratings to justify a task, and few enough for their records to fit in one.
MIN_BLOCK_SIZE = 25_000
MAX_BLOCK_NUMBERS = 20_000_000
# Approximate cap on values shuffled per rating in a pass, provided every core still gets a block.
WIDTH_PER_PASS = 24
# Sweeps between convergence checks, and the maximum between checkpoints.
SWEEPS_PER_CHECKPOINT = 4


@dataclass(frozen=True)
class ConvergenceCriteria:
    """Stop once the item update changes the predictions by less than ``tolerance``.

    The change is measured as a root mean square over all ratings, at unit scale.
    """

    tolerance: float
    max_sweeps: int


def factorise(
    matrix: RatingMatrix, rating: Column, ridge: Ridge, criteria: ConvergenceCriteria
) -> DataFrame:
    """Return ``side, id, record`` for the indexed users and items: the bias, then the factors.

    ``rating`` is the target to fit: an expression over the matrix's cells, at roughly unit scale.
    """
    spark = matrix.spark
    preferred_blocks = min(
        matrix.size // MIN_BLOCK_SIZE, spark.sparkContext.defaultParallelism
    )
    n_blocks = max(
        preferred_blocks, math.ceil(matrix.size * ridge.width / MAX_BLOCK_NUMBERS), 1
    )
    n_waves = math.ceil(n_blocks / spark.sparkContext.defaultParallelism)
    if n_waves > 1:
        n_blocks = n_waves * spark.sparkContext.defaultParallelism
    n_passes = min(n_waves, math.ceil(ridge.width / WIDTH_PER_PASS))
    blocks_by_pass = [range(start, n_blocks, n_passes) for start in range(n_passes)]

    def map_blocks(df: DataFrame, func) -> DataFrame:
        return df.repartitionById(n_blocks, expr("int(block)")).mapInArrow(
            func, MESSAGE_SCHEMA
        )

    def partition_ratings(side: str) -> tuple[DataFrame, bool]:
        cells = matrix.cells.withColumn("rating", rating).selectExpr(
            f"{_block_expr(side, n_blocks)} AS block",
            f"{side}_no AS id",
            f"bigint({side}_count > {MAX_PIECE_SIZE}) AS is_split",
            f"{OTHER_SIDE[side]}_no AS other",
            f"{_block_expr(OTHER_SIDE[side], n_blocks)} AS other_block",
            "rating",
        )
        has_split_ids = (
            not matrix.ids[side].filter(f"{side}_count > {MAX_PIECE_SIZE}").isEmpty()
        )
        return materialize(map_blocks(cells, pack_cells)), has_split_ids

    def run_als() -> DataFrame:
        rating_blocks = run_concurrently(spark, partition_ratings, SIDES)
        any_split_ids = any(has_split_ids for _, has_split_ids in rating_blocks)
        is_small = matrix.size * ridge.width <= MAX_BLOCK_NUMBERS and not any_split_ids
        messages = empty_df = rating_blocks[0][0].limit(0)
        tables = defaultdict(lambda: RollingTable(spark))
        checkpoints = defaultdict(lambda: empty_df)

        def update_checkpoint(
            kind: str, inputs: DataFrame, func, pass_id: int = 0
        ) -> None:
            previous = (
                checkpoints[kind, pass_id]
                .filter(col("kind") == kind)
                .withColumn("routes", lit(b""))
            )
            checkpoints[kind, pass_id] = tables[kind, pass_id].replace(
                map_blocks(inputs.union(previous), func)
            )

        def get_block_outputs(side: str) -> DataFrame:
            return reduce(
                DataFrame.union,
                [checkpoints[f"kept {side}", i] for i in range(n_passes)],
            )

        def get_records(side: str) -> DataFrame:
            return (
                get_block_outputs(side)
                .filter("kind != 'partial'")
                .union(checkpoints[f"split {side}", 0])
            )

        def run_half_sweep(
            half_sweep: HalfSweep, cells: DataFrame, has_split_ids: bool
        ) -> DataFrame:
            other_records = get_records(OTHER_SIDE[half_sweep.side])
            for pass_id, blocks in enumerate(blocks_by_pass):
                routed = other_records.mapInArrow(
                    partial(half_sweep.send_records, blocks), MESSAGE_SCHEMA
                )
                inputs = routed.union(cells.filter(col("block").isin(*blocks)))
                update_checkpoint(
                    f"kept {half_sweep.side}", inputs, half_sweep.solve_block, pass_id
                )
            if has_split_ids:
                partial_sums = get_block_outputs(half_sweep.side).filter(
                    "kind = 'partial'"
                )
                update_checkpoint(
                    f"split {half_sweep.side}", partial_sums, half_sweep.solve_split_ids
                )
            return other_records.union(get_records(half_sweep.side))

        for sweep in range(1, criteria.max_sweeps + 1):
            for side, (cells, has_split_ids) in zip(SIDES, rating_blocks):
                half_sweep = HalfSweep(
                    ridge,
                    side,
                    OVER_RELAXATION_FACTOR if sweep > 1 else 1.0,
                    n_blocks,
                    is_small,
                )
                if is_small:
                    messages = map_blocks(messages.union(cells), half_sweep.solve_block)
                else:
                    messages = run_half_sweep(half_sweep, cells, has_split_ids)
            if sweep % SWEEPS_PER_CHECKPOINT == 0:
                if is_small:
                    messages = tables["all"].replace(messages)
                [change] = (
                    messages.filter("kind LIKE '% item'").agg(F.sum("change")).first()
                )
                if (change or 0.0) <= criteria.tolerance**2 * matrix.size:
                    logger.info("%s converged in %d sweeps", ridge, sweep)
                    break
        else:
            logger.warning("%s was stopped after %d sweeps", ridge, criteria.max_sweeps)
        records = messages.filter("kind != 'sent'")
        unpack = partial(unpack_records, ridge.factors.stop)
        return records.mapInArrow(
            unpack, "side string, id bigint, record array<double>"
        )

    return materialize_and_clean_up(spark, run_als)


def _block_expr(side: str, n_blocks: int) -> str:
    """Return the SQL expression that assigns a cell to a block on the given side."""
    salt = f"pmod(xxhash64(user_no, item_no), ceil({side}_count / {MAX_PIECE_SIZE}))"
    return f"pmod(xxhash64({side}_no, {salt}), {n_blocks})"
