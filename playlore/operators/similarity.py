"""User-user and item-item similarities, computed over co-rated entries.

``cosine``            cosine similarity of two rating vectors, restricted to co-rated entries
``pearson_baseline``  the same on baseline residuals, with shrinkage for low-support pairs
"""

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.types import StringType

from playlore.functions.scalars import RANK_PRECISION, rank_key
from playlore.operators import hit_index, hits, overlaps, pair_names
from playlore.operators.biases import BiasOptions, residual_cells
from playlore.operators.joins import cogroup_by_block
from playlore.operators.matrix import RatingMatrix
from playlore.operators.profile_tiles import TopKNeighbours
from playlore.operators.ranking import top_per_group
from playlore.scratch import materialize, materialize_compactly

COSINE = "cosine"
PEARSON_BASELINE = "pearson_baseline"

# A correlation over n co-rated entries is scaled by (n - 1) / (n - 1 + SHRINKAGE).
SHRINKAGE = 100
# Above this many pairs, ids are attached in blocks of roughly this size or smaller.
NAMED_PER_BLOCK = 3_000_000

_COSINE = "coalesce(try_divide(xy, sqrt(xx * yy)), 0D)"
MEASURES = {
    COSINE: _COSINE,
    PEARSON_BASELINE: f"(n_common - 1) / (n_common - 1 + {SHRINKAGE}) * {_COSINE}",
}


def anchored_entries(matrix: RatingMatrix, side: str, measure: str) -> DataFrame:
    """Return the ratings or residuals that ``measure`` compares, with anchors (see ``overlaps``)."""
    if measure == COSINE:
        return overlaps.with_anchors(overlaps.to_entries(matrix.cells, side, "rating"))
    residuals_df = matrix.derive(residual_cells, BiasOptions())
    return overlaps.with_anchors(overlaps.to_entries(residuals_df, side, "residual"))


def with_similarity(overlaps_df: DataFrame, measure: str) -> DataFrame:
    """Compute ``a, b, n_common, similarity`` from overlap statistics."""
    return overlaps_df.selectExpr(
        "a", "b", "n_common", f"{MEASURES[measure]} AS similarity"
    )


def build_neighbour_selector(measure: str, k: int) -> TopKNeighbours:
    """Build the per-tile top-k neighbour selector. Correlation needs two co-rated entries."""
    if measure == COSINE:
        return TopKNeighbours(k, 0, RANK_PRECISION)
    return TopKNeighbours(k, SHRINKAGE, RANK_PRECISION, min_common=2)


def compute_supported_pairs(
    matrix: RatingMatrix, side: str, measure: str, crowd_size: int | None = None
) -> hits.Overlaps:
    """Compute ``a, b, n_common, similarity`` for index pairs with at least two co-rated entries.

    By default, returns the profiles and every pair that cannot be derived from them. With
    ``crowd_size``, returns the pairs from ``overlaps.compute_candidate_overlaps`` and no profiles.
    """
    entries_df = matrix.derive(anchored_entries, side, measure).filter("peer_size > 1")
    similarity_expr = f"{MEASURES[measure]} AS similarity"
    if crowd_size is None:
        return hits.compute_bounded_overlaps(
            entries_df, ["n_common", similarity_expr], min_common=2
        )
    candidates_df = overlaps.compute_candidate_overlaps(
        entries_df, crowd_size, [similarity_expr]
    )
    return hits.Overlaps(candidates_df.filter("n_common > 1"), None)


def _with_pair_ids(matrix: RatingMatrix, pairs: DataFrame, side: str) -> DataFrame:
    value_cols = pairs.drop("a", "b").columns
    for index_col in ("a", "b"):
        pairs = matrix.with_id(pairs, side, index_col, f"{side}_{index_col}")
    return pairs.select(f"{side}_a", f"{side}_b", *value_cols)


def _attach_pair_ids_by_block(
    matrix: RatingMatrix, pairs: DataFrame, side: str, at_most: int
) -> DataFrame:
    """Like ``_with_pair_ids``, but avoid shuffling a string id with every pair on large inputs.

    ``at_most`` is an upper bound on the number of pairs. Users or items are bucketed by index, and
    each block cogroups the pairs between two buckets with the ids of both.
    """
    ids_df = matrix.ids[side].selectExpr(f"{side}_no AS number", f"{side}_id AS id")
    n_buckets = math.ceil(math.sqrt(2 * at_most / NAMED_PER_BLOCK))
    has_string_ids = ids_df.schema["id"].dataType == StringType()
    if (
        not has_string_ids
        or at_most <= NAMED_PER_BLOCK
        or at_most < n_buckets * ids_df.count()
    ):
        # Materialize the pairs to release the co-occurrence shuffle data before joining ids.
        return _with_pair_ids(matrix, materialize_compactly(pairs), side)

    def build_block_expr(left_col: str, right_col: str) -> str:
        buckets = f"{left_col} % {n_buckets}, {right_col} % {n_buckets}"
        return f"int(greatest({buckets}) * (greatest({buckets}) + 1) DIV 2 + least({buckets})) block"

    replicated_ids_df = ids_df.selectExpr(
        "*", f"explode(sequence(0, {n_buckets - 1})) AS met"
    )
    cogroup_inputs = {
        "pairs": pairs.selectExpr(build_block_expr("a", "b"), "*"),
        "ids": replicated_ids_df.selectExpr(
            build_block_expr("number", "met"), "number", "id"
        ),
    }
    schema = "a string, b string, n_common bigint, similarity double"
    id_pairs_df = cogroup_by_block(
        cogroup_inputs, math.comb(n_buckets + 1, 2), pair_names.with_ids, schema
    )
    return id_pairs_df.withColumnsRenamed({"a": f"{side}_a", "b": f"{side}_b"})


def build_similarity_table(matrix: RatingMatrix, side: str, measure: str) -> DataFrame:
    """Return ``<side>_a, <side>_b, n_common, similarity`` for all pairs with ``n_common >= 2``."""
    entries_df = matrix.derive(anchored_entries, side, measure).filter("peer_size > 1")
    link_counts_df = materialize(overlaps.count_unanchored_per_link(entries_df))
    overlaps_df = overlaps.compute_anchored_overlaps(
        entries_df, links=link_counts_df, small_size=overlaps.TILE_SIZE
    )
    pairs_df = with_similarity(overlaps_df.filter("n_common > 1"), measure)
    return _attach_pair_ids_by_block(
        matrix, pairs_df, side, at_most=overlaps.count_cooccurrences(link_counts_df)
    )


def compute_item_cosines(matrix: RatingMatrix) -> DataFrame:
    """Return ``item_a, item_b, n_common, similarity`` for items with at least one common rater."""
    overlaps_df = overlaps.compute_all_overlaps(
        overlaps.to_entries(matrix.cells, "item", "rating")
    )
    return _with_pair_ids(matrix, with_similarity(overlaps_df, COSINE), "item")


def compute_item_deviations(matrix: RatingMatrix) -> DataFrame:
    """Return ``item_a, item_b, n_common, deviation``: the mean of a minus b over common raters."""
    overlaps_df = overlaps.compute_all_overlaps(
        overlaps.to_entries(matrix.cells, "item", "rating")
    )
    pairs_df = overlaps_df.selectExpr(
        "a", "b", "n_common", "difference / n_common AS deviation"
    )
    return _with_pair_ids(matrix, pairs_df, "item")


def find_most_similar(
    matrix: RatingMatrix, side: str, measure: str, n: int, crowd_size: int | None = None
) -> DataFrame:
    """Find each user's or item's ``n`` nearest neighbours with a positive similarity.

    Returns ``<side>_id, position, neighbour_id, n_common, similarity``. Cosine ignores support, so
    its ties are broken by the larger ``n_common`` first. Remaining ties go to the smaller id.
    """
    pairs_df, profiles = compute_supported_pairs(matrix, side, measure, crowd_size)
    if profiles is None:
        candidates_df = overlaps.symmetrize_pairs(pairs_df)
    else:
        overlap_result = hits.Overlaps(pairs_df, profiles)
        selector = replace(
            build_neighbour_selector(measure, n),
            min_common=2,
            by_support=measure == COSINE,
        )
        profile_neighbours_df = hit_index.find_nearest_fans(overlap_result, selector)
        candidates_df = overlaps.symmetrize_pairs(overlap_result.pairs).unionByName(
            profile_neighbours_df
        )
    candidates_df = candidates_df.filter(rank_key("similarity") > 0)
    support_order = [desc("n_common")] if measure == COSINE else []
    order_by = [rank_key("similarity").desc(), *support_order, "neighbour"]
    top_df = top_per_group(candidates_df, ["peer"], order_by, n)
    top_df = matrix.with_id(top_df, side, "peer", f"{side}_id")
    top_df = matrix.with_id(top_df, side, "neighbour", "neighbour_id")
    return top_df.select(
        f"{side}_id", "position", "neighbour_id", "n_common", "similarity"
    )
