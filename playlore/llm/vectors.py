"""Shared helpers for exact and approximate vector search.

Both searches take queries and items as ``vec_id, embedding``, score by inner product and return
``query_id, rank, vec_id, score``. A query never matches the item with the same id, and ties are
broken by the smaller id.

Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded, and higher
dimensions mean fewer vectors per block. If either input is empty, the result is empty.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, expr, forall, isnotnull, size
from pyspark.sql.types import IntegralType

from playlore.operators.joins import CogroupFunc, cogroup_by_tile, lookup_join
from playlore.operators.ranking import top_per_group
from playlore.scratch import materialize
from playlore.session import run_concurrently, configure

# Approximate maximum number of components per block. A task holds one query and one item block.
BLOCK_COMPONENTS = 1 << 20
# Number of query-item pairs a task processes at a time.
PAIRS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SearchInput:
    """Materialized ``id, vector`` tables of equal dimension for a top-``k`` search."""

    queries: DataFrame
    items: DataFrame
    n_queries: int
    n_items: int
    dimension: int
    k: int

    @property
    def block_size(self) -> int:
        """The number of vectors per block."""
        return max(BLOCK_COMPONENTS // self.dimension, 1)

    @property
    def score_type(self) -> str:
        """The score's SQL type: ``bigint`` if both inputs are integral, otherwise ``double``."""
        dtypes = (
            df.schema["vector"].dataType.elementType
            for df in (self.queries, self.items)
        )
        return (
            "bigint"
            if all(isinstance(dtype, IntegralType) for dtype in dtypes)
            else "double"
        )

    def no_results(self, score_type: str) -> DataFrame:
        """Return an empty DataFrame with the result schema."""
        columns = (
            "id AS query_id",
            "0 AS rank",
            "id AS vec_id",
            f"{score_type}(0) AS score",
        )
        return self.items.limit(0).selectExpr(*columns)


def is_finite(vector: str) -> Column:
    """Check that all components are finite. Never true if the vector or any component is null."""
    return forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))


def prepare_search_input(queries: DataFrame, items: DataFrame, k: int) -> SearchInput:
    """Filter, pad, deduplicate and materialize the queries and items.

    Items with identical vectors tie for every query, so only the k + 1 with the smallest ids can
    appear in a result (one may be the query itself). Dropping the rest does not affect results.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    spark = configure(items.sparkSession)
    queries, items = (
        df.filter(isnotnull("vec_id") & is_finite("embedding")).selectExpr(
            "bigint(vec_id) AS id", "embedding AS vector"
        )
        for df in (queries, items)
    )
    [max_length] = queries.union(items).agg(F.max(size("vector"))).first()
    dimension = max(max_length or 0, 1)
    padded = expr(
        f"min(concat(vector, array_repeat(0Y, {dimension} - size(vector)))) AS vector"
    )
    queries, items = (df.groupBy("id").agg(padded) for df in (queries, items))
    items = top_per_group(items, ["vector"], ["id"], k + 1).drop("position")
    queries, items = run_concurrently(spark, materialize, [queries, items])
    return SearchInput(queries, items, queries.count(), items.count(), dimension, k)


def cogroup_salted_blocks(
    probes: DataFrame,
    items: DataFrame,
    keys: list[str],
    limit: int,
    func: CogroupFunc,
    schema: str,
) -> DataFrame:
    """Run ``cogroup_by_tile`` with salting to handle skewed blocks.

    Each item block is replicated so that no replica receives much more than ``limit`` probes.
    """
    salt_counts = materialize(
        probes.groupBy(keys).agg(expr(f"ceil(count(*) / {limit:d}) AS n"))
    )
    probes = lookup_join(probes, salt_counts, keys).withColumn(
        "copy", expr("pmod(hash(id), n)")
    )
    items = items.join(salt_counts, keys).withColumn(
        "copy", expr("explode(sequence(0, n - 1))")
    )
    return cogroup_by_tile(probes, items, [*keys, "copy"], func, schema)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products, summing in component order so equal vectors tie exactly."""
    return np.cumsum(left * right, axis=-1)[..., -1]


def top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` per query from ``query_id, vec_id, score`` rows, removing duplicates."""
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", dense_rank().over(window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score").distinct()
