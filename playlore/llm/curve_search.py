"""Approximate nearest neighbour search using multiple shifted space-filling curves.

Items and queries are range-sorted by their key on each curve; the vectors stay out of that sort. A
query's candidates are the items in a window around its position on any curve. Nearby points that
are far apart on one curve are usually close on another.

Each item vector is shuffled once, to its block along the first curve. A query is routed to the
blocks that its windows overlap. Within a block the windows are merged, and each distinct candidate
is scored once.

The required window size depends on the data, so it is calibrated: exact search is run on a sample
of the queries, and the windows are made just wide enough to reach the target recall on that sample.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, exists, expr, lit, xxhash64

from playlore.functions.vectors import vector
from playlore.llm.arrays import matrix_to_lists, lists_to_matrix
from playlore.llm.curves import Curves, project_to_sphere
from playlore.llm.exact_search import search_exact
from playlore.llm.prefix_sums import with_prefix_sums
from playlore.llm.vectors import (
    SearchInput,
    top_k_per_query,
    inner_products,
    prepare_search_input,
    cogroup_salted_blocks,
)
from playlore.operators.joins import lookup_join
from playlore.scratch import materialize_and_clean_up, materialize, scratch_scope

logger = logging.getLogger(__name__)

# Number of items sampled to centre and scale the curves.
FIT_SAMPLE_SIZE = 2048


def approximate_top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    recall: float = 0.95,
    n_curves: int = 16,
    n_probes: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` items for each query, or all items if there are fewer.

    See ``vectors`` for the schema and edge cases; zero vectors are also excluded. Scores are exact,
    in double precision. The windows are sized to reach ``recall`` on a sample of ``n_probes``
    queries.
    """
    if not 0 < recall <= 1:
        raise ValueError(f"recall must lie above 0 and at most at 1, not {recall}")
    is_nonzero = exists("embedding", lambda x: x != 0)
    search_input = prepare_search_input(
        queries.filter(is_nonzero), items.filter(is_nonzero), k
    )
    if not search_input.n_queries or not search_input.n_items:
        return search_input.no_results("double")
    positions = materialize_and_clean_up(
        items.sparkSession,
        lambda: compute_curve_positions(search_input, n_curves, seed),
    )
    with scratch_scope(items.sparkSession):
        distances = sample_neighbour_distances(search_input, positions, n_probes, seed)
    reach = max(
        k + 1,
        int(distances[math.ceil(recall * len(distances)) - 1]) if len(distances) else 0,
    )
    n_found = np.count_nonzero(distances <= reach)
    logger.info(
        "a reach of %d finds %d of %d true neighbours", reach, n_found, len(distances)
    )
    return search_windows(search_input, positions, reach)


def compute_curve_positions(
    search_input: SearchInput, n_curves: int, seed: int
) -> DataFrame:
    """Return ``is_query, id, places``: the number of items preceding each point on each curve."""
    squared_norm = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    [max_norm] = search_input.items.selectExpr(f"sqrt(max({squared_norm}))").first()
    sample = lists_to_matrix(
        _sample_by_hash(search_input.items, FIT_SAMPLE_SIZE, seed).toArrow()["vector"]
    )
    curves = Curves.fit(
        project_to_sphere(sample.astype(float), False, max_norm), n_curves, seed
    )

    def compute_keys(vectors: pa.Array, is_query: pa.Array) -> pa.Array:
        is_query = is_query.to_numpy(zero_copy_only=False)
        return matrix_to_lists(
            curves.keys(
                project_to_sphere(
                    lists_to_matrix(vectors).astype(float), is_query, max_norm
                )
            )
        )

    points = search_input.items.withColumn("is_query", lit(False)).unionByName(
        search_input.queries.withColumn("is_query", lit(True))
    )
    points = points.withColumn(
        "keys", arrow_udf(compute_keys, "array<bigint>")("vector", "is_query")
    )
    curve_keys = materialize(points.drop("vector")).selectExpr(
        "posexplode(keys) AS (curve, key)",
        "is_query",
        "id",
        "int(NOT is_query) AS items",
    )
    ranked = with_prefix_sums(curve_keys, "curve", ["key", "id", "is_query"], ["items"])
    positions = expr(vector("max(if(curve = {k}, items_before, 0))", n_curves))
    return ranked.groupBy("is_query", "id").agg(positions.alias("places"))


def sample_neighbour_distances(
    search_input: SearchInput, positions: DataFrame, n_probes: int, seed: int
) -> np.ndarray:
    """Return the minimum curve distance from sampled queries to each true neighbour, ascending."""
    probes = materialize(_sample_by_hash(search_input.queries, n_probes, seed))
    ground_truth = search_exact(
        replace(
            search_input,
            queries=probes,
            n_queries=min(n_probes, search_input.n_queries),
        )
    )
    query_positions = positions.filter("is_query").selectExpr(
        "id AS query_id", "places AS origins"
    )
    item_positions = positions.filter("NOT is_query").selectExpr(
        "id AS vec_id", "places"
    )
    pairs = (
        materialize(ground_truth)
        .join(query_positions, "query_id")
        .join(item_positions, "vec_id")
    )
    distances = pairs.selectExpr(
        "array_min(zip_with(places, origins, (a, b) -> abs(a - b))) AS gap"
    )
    return np.sort(distances.toArrow()["gap"].to_numpy())


def search_windows(
    search_input: SearchInput,
    positions: DataFrame,
    reach: int,
    max_rows: int | None = None,
) -> DataFrame:
    """Rerank the items that are within ``reach`` positions of a query on any curve."""
    k = search_input.k
    max_rows = max_rows or search_input.block_size
    query_positions = positions.filter("is_query")
    item_positions = positions.filter("NOT is_query").withColumn(
        "block", expr(f"places[0] DIV {max_rows}")
    )

    # Split each curve into pages of ``reach`` positions, so a window spans at most three pages.
    pages = (
        f"posexplode(transform(places, place -> place DIV {reach:d})) AS (curve, page)"
    )
    page_blocks = item_positions.selectExpr("block", pages).distinct()
    windows = query_positions.selectExpr("id", pages)
    windows = windows.withColumn("page", expr("explode(sequence(page - 1, page + 1))"))
    routes = materialize(
        lookup_join(windows, page_blocks, ["curve", "page"])
        .select("id", "block")
        .distinct()
    )

    def rerank(queries: pa.Table, items: pa.Table) -> pa.Table:
        return _top_k_in_windows(queries, items, k, reach)

    routed_queries = routes.join(query_positions, "id").join(search_input.queries, "id")
    item_blocks = item_positions.join(search_input.items, "id")
    schema = "query_id bigint, vec_id bigint, score double"
    return top_k_per_query(
        cogroup_salted_blocks(
            routed_queries, item_blocks, ["block"], max_rows, rerank, schema
        ),
        k,
    )


def iter_window_candidates(
    query_positions: np.ndarray, item_positions: np.ndarray, reach: int
) -> Iterator[np.ndarray]:
    """For each query, yield the distinct indices of the items within ``reach`` on any curve."""
    orders, bounds = np.argsort(item_positions.T), []
    for order, item_pos, query_pos in zip(orders, item_positions.T, query_positions.T):
        bounds.append(
            np.searchsorted(item_pos[order], query_pos[:, None] + [-reach, reach + 1])
        )
    for windows in np.stack(bounds, axis=1):
        is_candidate = np.zeros(len(item_positions), bool)
        for order, (start, stop) in zip(orders, windows.tolist()):
            is_candidate[order[start:stop]] = True
        yield np.flatnonzero(is_candidate)


def _sample_by_hash(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Return the ``size`` rows with the smallest hashes, prefiltering to keep the sort small."""
    unit_hash = xxhash64(lit(seed), "id") / 2.0**64 + 0.5
    return (
        df.filter(unit_hash <= (2 * size + 100) / df.count())
        .orderBy(unit_hash)
        .limit(size)
    )


def _top_k_in_windows(
    queries: pa.Table, items: pa.Table, k: int, reach: int
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(items):
        item_ids = items["id"].to_numpy()
        item_vectors = lists_to_matrix(items["vector"]).astype(float)
        query_ids = queries["id"].to_numpy()
        query_vectors = lists_to_matrix(queries["vector"]).astype(float)
        tolerances = (
            1e-12
            * np.linalg.norm(item_vectors, axis=1).max()
            * np.linalg.norm(query_vectors, axis=1)
        )
        windows = iter_window_candidates(
            lists_to_matrix(queries["places"]), lists_to_matrix(items["places"]), reach
        )
        for query_id, query, tolerance, candidates in zip(
            query_ids, query_vectors, tolerances, windows
        ):
            candidates = candidates[item_ids[candidates] != query_id]
            if len(candidates) > k:
                # Matrix products round inconsistently, so use this one only as a prefilter and
                # rescore the top candidates with a fixed summation order.
                scores = item_vectors.take(candidates, axis=0) @ query
                candidates = candidates[
                    scores >= np.partition(scores, -k)[-k] - tolerance
                ]
            scores = inner_products(query, item_vectors[candidates])
            results.append(
                (np.full(len(candidates), query_id), item_ids[candidates], scores)
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )
