"""Skew-tolerant joins, for data where one key holds a large share of the rows.

Use ``lookup_join`` for any join on a user, song, title or file name that may be a hot key.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playlore.operators import packed_rows

# A function applied to the left and right sides of one cogrouped tile.
CogroupFunc = Callable[[pa.Table, pa.Table], pa.Table]

_SHUFFLE_PARTITIONS_UPPER_BOUND = 1 << 24


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with possibly skewed keys to a per-key aggregate, or to any other table.

    Adaptive query execution (AQE) broadcasts ``lookup_df`` if it turns out small, and otherwise
    splits skewed partitions. It does not split them, though, if the aggregate in ``lookup_df``
    shares the join's partitioning. A no-op ``coalesce`` hides that partitioning from the planner,
    and still allows filters on the join keys to be pushed down to both scans.
    """
    return df.join(lookup_df.coalesce(_SHUFFLE_PARTITIONS_UPPER_BOUND), list(keys), how)


def spread(df: DataFrame, keys: Sequence[str], min_partitions: int = 1) -> DataFrame:
    """Repartition by key across all shuffle partitions ahead of a step that multiplies rows.

    The partition count is explicit because AQE sizes partitions by their input, and would coalesce
    these regardless of how much output they are about to produce. Callers that know the output
    size can request at least ``min_partitions`` partitions.
    """
    return df.repartition(max(get_shuffle_partitions(df), min_partitions), *keys)


def cogroup_by_tile(
    left: DataFrame,
    right: DataFrame,
    tile_keys: list[str],
    func: CogroupFunc,
    schema: str,
) -> DataFrame:
    """Cogroup both sides by ``tile_keys`` and apply ``func``. Each group must fit in memory."""
    # Re-alias one side to avoid ambiguous column references when both derive from the same table.
    right = right.select([col(name).alias(name) for name in right.columns])
    tiles = (
        spread(left, tile_keys)
        .groupBy(tile_keys)
        .cogroup(spread(right, tile_keys).groupBy(tile_keys))
    )
    return tiles.applyInArrow(func, schema)


def cogroup_by_block(
    inputs: Mapping[str, DataFrame], n_blocks: int, func: Callable, schema: str
) -> DataFrame:
    """Cogroup all inputs by their first column, the block number, and apply ``func`` per block.

    Intended for rows of a few non-null numbers, which are far cheaper to shuffle in columnar form
    than row by row. ``func`` receives each input by name as ``packed_rows.Columns``, and returns or
    yields columns in the same form. An input's last column may be an array of structs, which is
    exploded into one row per struct.
    """
    packed = [
        df.mapInArrow(partial(packed_rows.pack, name), packed_rows.SCHEMA)
        for name, df in inputs.items()
    ]
    blocks = reduce(DataFrame.union, packed).repartitionById(n_blocks, "block")
    return blocks.mapInArrow(partial(packed_rows.run, func), schema)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
