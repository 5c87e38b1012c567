"""Exact top-k search over a vector-approximation file (Weber, Schek and Blott, 1998).

Each dimension is quantized into equal-frequency cells, and an item is approximated by one byte per
dimension. An item's cells give a lower and an upper bound on its score for any query.

1. Every batch of queries scans the approximations, block by block. A query's k-th highest lower
   bound is a score threshold (``floor``) that its k-th result must reach. The scan runs in rounds
   of increasing size, and records a block only if it reaches the threshold from earlier rounds.
   Items are hash-partitioned into blocks, so the number of blocks recorded per query grows
   logarithmically with the total number of blocks.
2. A query is routed only to the blocks with an upper bound that reaches its threshold. There it
   scores exact vectors in descending order of upper bound, until no remaining item can change its
   top k.

Only the approximations are replicated to the query batches; the exact vectors are shuffled once.
"""

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from playlore.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lists_to_matrix,
    lengths_to_offsets,
)
from playlore.llm.vectors import (
    PAIRS_PER_BATCH,
    SearchInput,
    top_k_per_query,
    cogroup_by_tile,
    inner_products,
    prepare_search_input,
    cogroup_salted_blocks,
)
from playlore.operators.ranking import top_per_group
from playlore.scratch import materialize_and_clean_up, materialize

# The first round scans FIRST_BLOCKS blocks; each later round multiplies the total by ROUND_GROWTH.
FIRST_BLOCKS = 16
ROUND_GROWTH = 4

_BOUNDS = pa.schema(
    dict(
        id=pa.int64(),
        block=pa.int64(),
        upper=pa.float64(),
        lowers=pa.list_(pa.float64()),
    )
)


def exact_top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    bits: int = 8,
    block_size: int | None = None,
) -> DataFrame:
    """Return each query's top ``k`` items by inner product, or all items if there are fewer.

    See ``vectors`` for the schema and edge cases. Integer vectors get integer scores. ``bits``
    (per dimension) and ``block_size`` (rows per block) affect only performance.
    """
    return search_exact(prepare_search_input(queries, items, k), bits, block_size)


def search_exact(
    given: SearchInput, bits: int = 8, block_size: int | None = None
) -> DataFrame:
    """Run ``exact_top_k`` on a prepared ``SearchInput``."""
    if not 1 <= bits <= 8:
        raise ValueError(f"bits must lie between 1 and 8, not {bits}")
    if not given.n_queries or not given.n_items:
        return given.no_results(given.score_type)
    sc = given.items.sparkSession.sparkContext
    block_size = block_size or given.block_size
    n_blocks = max(math.ceil(given.n_items / block_size), sc.defaultParallelism)
    cell_edges = sc.broadcast(_compute_cell_edges(given, 1 << bits))

    def quantize(vectors: pa.Array) -> pa.Array:
        columns = zip(cell_edges.value, lists_to_matrix(vectors).T)
        cells = np.stack(
            [np.searchsorted(edges[1:-1], x) for edges, x in columns], axis=1
        )
        offsets = np.arange(len(cells) + 1) * cells.shape[1]
        return binary_array(cells.astype(np.uint8).ravel(), offsets).cast(pa.binary())

    va_file = given.items.withColumns(
        {
            "block": pmod(xxhash64("id"), lit(n_blocks)),
            "cells": arrow_udf(quantize, "binary")("vector"),
        }
    )
    va_file = materialize(va_file)

    def select_candidate_blocks() -> DataFrame:
        bounds = _scan_in_rounds(given, va_file, cell_edges, n_blocks, block_size)
        with_thresholds = _with_score_thresholds(bounds, bounds, given.k)
        return with_thresholds.where("upper >= floor").select("id", "block", "floor")

    candidate_blocks = materialize_and_clean_up(
        va_file.sparkSession, select_candidate_blocks
    )
    return top_k_per_query(
        _refine_candidates(given, va_file, cell_edges, candidate_blocks, block_size),
        given.k,
    )


def _compute_cell_edges(given: SearchInput, n_cells: int) -> np.ndarray:
    """Return each dimension's cell edges, from its minimum to its maximum value."""
    quantiles = [cell / n_cells for cell in range(1, n_cells)]
    components = given.items.selectExpr(
        "posexplode(CAST(vector AS array<double>)) AS (axis, x)"
    )
    summary = components.groupBy("axis").agg(
        F.min("x"), percentile_approx("x", quantiles, 4 * n_cells), F.max("x")
    )
    return np.array(
        [[low, *inner, high] for _, low, inner, high in sorted(summary.collect())]
    )


def _scan_in_rounds(
    given: SearchInput,
    file: DataFrame,
    marks: Broadcast,
    n_blocks: int,
    block_size: int,
) -> DataFrame:
    """Return ``_BOUNDS`` rows for a superset of the blocks that hold each query's results."""

    def scan_round(queries: DataFrame, blocks: range) -> DataFrame:
        return materialize(
            _scan(replace(given, queries=queries), file, marks, blocks, block_size)
        )

    blocks = range(min(FIRST_BLOCKS, n_blocks))
    bounds = scan_round(given.queries.withColumn("floor", lit(-math.inf)), blocks)
    while blocks := range(blocks.stop, min(ROUND_GROWTH * blocks.stop, n_blocks)):
        bounds = bounds.union(
            scan_round(_with_score_thresholds(given.queries, bounds, given.k), blocks)
        )
    return bounds


def _scan(
    given: SearchInput,
    file: DataFrame,
    marks: Broadcast,
    blocks: range,
    block_size: int,
) -> DataFrame:
    """Return the max upper and top k lower bounds that reach the threshold, per query and block."""
    k = given.k

    def scan_tile(queries: pa.Table, items: pa.Table) -> pa.Table:
        results = [_BOUNDS.empty_table()]
        n_top = min(k, len(items))
        for batch, lower, upper in _iter_score_bounds(queries, items, marks.value):
            threshold = batch["floor"].to_numpy()
            upper = upper.max(axis=1)
            [rows] = np.nonzero(upper >= threshold)
            top_lowers = np.partition(lower[rows], -n_top, axis=1)[:, -n_top:]
            meets_threshold = top_lowers >= threshold[rows, None]
            lowers = list_array(
                top_lowers[meets_threshold],
                lengths_to_offsets(meets_threshold.sum(axis=1)),
            )
            block = np.full(len(rows), items["block"][0].as_py())
            columns = [batch["id"].take(rows), block, upper[rows], lowers]
            results.append(pa.table(columns, _BOUNDS.names))
        return pa.concat_tables(results)

    n_batches = math.ceil(given.n_queries / block_size)
    queries = given.queries.selectExpr(
        f"pmod(xxhash64(id), {n_batches}) AS batch",
        f"explode(sequence({blocks[0]}L, {blocks[-1]}L)) AS block",
        *("id", "vector", "floor"),
    )
    items = file.where(col("block").between(blocks[0], blocks[-1])).selectExpr(
        f"explode(sequence(0L, {n_batches - 1}L)) AS batch", "block", "id", "cells"
    )
    return cogroup_by_tile(
        queries, items, ["batch", "block"], scan_tile, from_arrow_schema(_BOUNDS)
    )


def _with_score_thresholds(df: DataFrame, bounds: DataFrame, k: int) -> DataFrame:
    """Add ``floor``: the query's k-th highest lower bound, or -inf if it has fewer than k."""
    lowers = bounds.select("id", explode("lowers").alias("floor"))
    thresholds = top_per_group(lowers, ["id"], [desc("floor")], k).where(
        col("position") == k
    )
    return df.join(thresholds.drop("position"), "id", "left").fillna(-math.inf, "floor")


def _refine_candidates(
    given: SearchInput,
    file: DataFrame,
    marks: Broadcast,
    visits: DataFrame,
    block_size: int,
) -> DataFrame:
    """Return ``query_id, vec_id, score``: the exact top k per query and candidate block."""
    k = given.k
    score_type = pa.int64() if given.score_type == "bigint" else pa.float64()
    schema = pa.schema(dict(query_id=pa.int64(), vec_id=pa.int64(), score=score_type))

    def refine(queries: pa.Table, items: pa.Table) -> pa.Table:
        if not len(queries):
            return schema.empty_table()
        ids = items["id"].to_numpy()
        vectors = lists_to_matrix(items["vector"])
        results = []
        for batch, _, upper in _iter_score_bounds(queries, items, marks.value):
            query_vectors = lists_to_matrix(batch["vector"]).astype(
                score_type.to_pandas_dtype()
            )
            rows = zip(query_vectors, upper, batch["floor"].to_numpy())
            top_ids, scores = zip(
                *(_scan_in_bound_order(*row, ids, vectors, k) for row in rows)
            )
            query_ids = batch["id"].to_numpy().repeat(list(map(len, top_ids)))
            results.append(
                pa.table(
                    [query_ids, *map(np.concatenate, (top_ids, scores))], schema=schema
                )
            )
        return pa.concat_tables(results)

    routed_queries = visits.join(given.queries, "id")
    return cogroup_salted_blocks(
        routed_queries, file, ["block"], block_size, refine, from_arrow_schema(schema)
    )


def _iter_score_bounds(
    queries: pa.Table, items: pa.Table, marks: np.ndarray
) -> Iterator[tuple]:
    """Yield query batches with their lower and upper score bounds; self-matches get -inf."""
    if not len(queries) or not len(items):
        return
    cells = (
        flatten_bytes(items["cells"].combine_chunks())[0]
        .reshape(len(items), -1)
        .astype(int)
    )
    axes = np.arange(len(marks))
    low = marks[axes, cells]
    high = marks[axes, cells + 1]
    # Widen the cells by far more than the floating-point rounding error of a sum.
    centres = (high + low) / 2
    radii = (high - low) / 2 + 1e-10 * (abs(high) + abs(low))
    batch_size = max(PAIRS_PER_BATCH // len(items), 1)
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        vectors = lists_to_matrix(batch["vector"]).astype(np.float64)
        estimate = vectors @ centres.T
        max_error = abs(vectors) @ radii.T
        estimate[batch["id"].to_numpy()[:, None] == items["id"].to_numpy()] = -np.inf
        yield batch, estimate - max_error, estimate + max_error


def _scan_in_bound_order(
    query: np.ndarray,
    upper: np.ndarray,
    threshold: float,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    [pending] = np.nonzero((upper >= threshold) & (upper > -np.inf))
    pending = pending[np.argsort(-upper[pending])]
    top_ids = ids[:0]
    scores = query[:0]
    batch_size = k
    while len(pending) and (len(top_ids) < k or upper[pending[0]] >= scores[-1]):
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        batch_size = 2 * batch_size
        top_ids = np.append(top_ids, ids[batch])
        scores = np.append(
            scores, inner_products(vectors[batch].astype(query.dtype), query)
        )
        order = np.lexsort((top_ids, -scores))[:k]
        top_ids, scores = top_ids[order], scores[order]
    return top_ids, scores
