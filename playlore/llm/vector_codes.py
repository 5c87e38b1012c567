"""Compress vectors to one byte per subvector with product quantisation (Jégou et al., 2011).

All arithmetic uses integers, so codes do not depend on partitioning. Subvectors are shuffled once
into Hilbert order and stored as blocks; see ``code_blocks``. Each k-means iteration then scans the
blocks and shuffles only one partial sum per task and centroid. Only the codebooks are collected and
broadcast, and their size is independent of the number of vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    asc_nulls_last,
    col,
    concat,
    floor,
    lit,
    lpad,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    unhex,
    when,
)

from playlore.llm import code_blocks
from playlore.llm.arrays import flatten_bytes, matrix_to_lists, lists_to_matrix
from playlore.llm.corpus import unpack_row
from playlore.llm.vectors import is_finite
from playlore.operators.joins import get_shuffle_partitions
from playlore.scratch import materialize_and_clean_up, materialize
from playlore.session import configure

MAX_CODEBOOK_SIZE = 256


@dataclass(frozen=True)
class CompressedVectors:
    """A table's ``codes`` and integer ``codebooks`` of shape (subvectors, centroids, width)."""

    codes: DataFrame
    codebooks: np.ndarray
    scale: float

    def decoded(self, code: Column | str = "code") -> Column:
        """Reconstruct the approximate vector from a code, in the scale of the original input."""
        centroids = self.codebooks / self.scale

        def decode(codes: pa.Array) -> pa.Array:
            indices = flatten_bytes(codes)[0].reshape(len(codes), -1)
            return matrix_to_lists(
                centroids[np.arange(len(centroids)), indices].reshape(len(codes), -1)
            )

        return arrow_udf(decode, "array<double>")(code)


def compress_vectors(
    vectors: DataFrame,
    n_parts: int = 4,
    n_entries: int = MAX_CODEBOOK_SIZE,
    rounds: int = 4,
    scale: float = 1024,
    block_size: int = 128,
) -> CompressedVectors:
    """Replace each row's ``embedding`` with a binary ``code`` and its squared ``error``.

    Components are quantised to ``floor(scale * x)``, and vectors are split into ``n_parts`` equal
    subvectors. Each codebook is seeded from the ``n_entries`` rows with the smallest ``vec_id``.
    Each round assigns every subvector to its nearest centroid (the first on ties) and updates each
    non-empty cluster's centroid to its floored mean. ``block_size`` does not affect results.

    Rows with a null vector or a null or non-finite component are dropped. All other rows, including
    duplicates, are kept with their remaining columns. When choosing seeds, null ids sort last and
    equal ids are ordered by vector. Short and empty vectors are zero-padded to the longest length,
    rounded up to a multiple of ``n_parts``. With fewer than ``n_entries`` rows there is one
    centroid per row, so empty input yields none. Raises ``ValueError`` if components are large
    enough that the squared error could overflow 64 bits.
    """
    if (
        min(n_parts, n_entries, block_size) < 1
        or n_entries > MAX_CODEBOOK_SIZE
        or rounds < 0
    ):
        raise ValueError(
            f"need positive sizes, and {MAX_CODEBOOK_SIZE} entries at most"
        )
    spark = configure(vectors.sparkSession)
    rows = materialize(
        vectors.filter(is_finite("embedding")).select(
            monotonically_increasing_id().alias("number"),
            struct("*").dropFields("embedding").alias("row"),
            transform("embedding", lambda x: floor(x.cast("double") * scale)).alias(
                "vector"
            ),
        )
    )
    width = _get_subvector_width(rows, n_parts)
    padding = array_repeat(lit(0), n_parts * width - size("vector"))
    rows = rows.withColumn("vector", concat("vector", padding))

    seeds = rows.orderBy(asc_nulls_last("row.vec_id"), "vector").limit(n_entries)
    seeds = np.array(
        [seed.vector for seed in seeds.select("vector").collect()], np.int64
    )
    codebooks = seeds.reshape(-1, n_parts, width).swapaxes(0, 1).copy()
    blocks = materialize(_build_sorted_blocks(rows, codebooks, block_size))
    for _ in range(rounds):
        codebooks = _update_codebooks(blocks, codebooks)
    codes = materialize_and_clean_up(
        spark, partial(_encode_vectors, rows, blocks, codebooks)
    )
    return CompressedVectors(codes, codebooks, scale)


def _get_subvector_width(rows: DataFrame, n_parts: int) -> int:
    agg_exprs = (
        "max(size(vector))",
        "min(array_min(vector))",
        "max(array_max(vector))",
    )
    dimension, low, high = (value or 0 for value in rows.selectExpr(*agg_exprs).first())
    if dimension * (2 * max(-low, high)) ** 2 >= 1 << 63:
        raise ValueError(
            f"scaled components from {low} to {high} are too large; lower the scale"
        )
    return max(-(-dimension // n_parts), 1)


def _build_sorted_blocks(
    rows: DataFrame, landmarks: np.ndarray, block_size: int
) -> DataFrame:
    """Pack subvectors into blocks in Hilbert order. Identical points may span many partitions."""
    n_parts, _, width = landmarks.shape

    def compute_keys(vectors: pa.Array) -> pa.Array:
        subvectors = np.split(lists_to_matrix(vectors), n_parts, axis=1)
        return matrix_to_lists(
            np.stack(list(map(code_blocks.curve_keys, subvectors, landmarks)), axis=1)
        )

    keyed = rows.select(
        "number",
        "vector",
        arrow_udf(compute_keys, "array<bigint>")("vector").alias("k"),
    )
    points = keyed.selectExpr("*", "posexplode_outer(k) AS (part, key)").selectExpr(
        "part",
        "key",
        "number AS row",
        f"slice(vector, part * {width} + 1, {width}) AS point",
    )
    sort_cols = ("part", "key", "row")
    points = points.repartitionByRange(get_shuffle_partitions(rows), *sort_cols)
    pack = partial(code_blocks.pack_blocks, size=block_size)
    return points.sortWithinPartitions(*sort_cols).mapInArrow(
        pack, code_blocks.BLOCK_SCHEMA
    )


def _update_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the updated codebooks."""
    codebooks_bc = blocks.sparkSession.sparkContext.broadcast(codebooks)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield code_blocks.sum_by_centroid(batches, codebooks_bc.value)

    keys = ["part", "entry", "place"]
    sums = blocks.mapInArrow(compute_partial_sums, code_blocks.SUM_SCHEMA)
    sums = sums.selectExpr("part", "entry", "n", "posexplode(total) AS (place, value)")
    sums = (
        sums.groupBy(keys)
        .agg(F.sum("value").alias("total"), F.sum("n").alias("n"))
        .toArrow()
    )
    codebooks_bc.destroy()
    updated = codebooks.copy()
    *indices, totals, counts = (column.to_numpy() for column in sums.columns)
    updated[tuple(indices)] = totals // counts
    return updated


def _encode_vectors(
    rows: DataFrame, blocks: DataFrame, codebooks: np.ndarray
) -> DataFrame:
    codebooks_bc = blocks.sparkSession.sparkContext.broadcast(codebooks)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            code_blocks.assign_centroids(batch, codebooks_bc.value) for batch in batches
        )

    assignments = blocks.mapInArrow(assign_batches, code_blocks.ASSIGNMENT_SCHEMA)
    centroid_ids = (
        F.max(when(col("part") == n, col("entry"))) for n in range(len(codebooks))
    )
    code = unhex(
        concat(*(lpad(F.hex(centroid_id), 2, "0") for centroid_id in centroid_ids))
    )
    codes = assignments.groupBy(col("row").alias("number"))
    codes = codes.agg(code.alias("code"), F.sum("error").alias("error"))
    return unpack_row(
        rows.join(codes, "number"), {name: col(name) for name in ("code", "error")}
    )
