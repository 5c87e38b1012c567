"""Nearest-neighbour predictors.

All four estimate ``centre + spread * weighted mean of the neighbours' deviations`` and differ
only in centre and spread. Neighbours are chosen for each requested pair: the ``k`` most similar
among the item's raters or, if items are compared, among the user's items. Only positive
similarities count, ties go to the smaller id, and an already rated pair includes the peer itself.

The terms *peer*, *link* and *anchor* are explained in ``operators.overlaps``. Peers that share
only their anchor are never paired. Their correlation is 0, so omitting it is safe. Their cosine is
1 if both anchor values have the same sign; such peers form a *clique*, and since ties go by id,
only a prefix of the clique's id-ordered member list can ever be among the neighbours.

Peers are not paired on other hot links either; ``operators.hit_index`` finds those neighbours at
query time. Model size is therefore linear in the number of ratings.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from playlore.functions.scalars import RANK_PRECISION, rank_key
from playlore.models.base import BASELINE, BOTH_KNOWN, FitResult, Model, Predictor
from playlore.models.questions import build_queries, get_affected_profiles
from playlore.operators import hit_index, hits, overlaps, similarity
from playlore.operators.biases import BiasOptions, ids_with_bias, residual_cells
from playlore.operators.hit_index import QUESTION
from playlore.operators.joins import cogroup_by_block, lookup_join, spread
from playlore.operators.matrix import (
    PAIR_INDEX_COLUMNS,
    OTHER_SIDE,
    SIDES,
    RatingMatrix,
)
from playlore.operators.neighbour_blocks import (
    CANDIDATE_SCHEMA,
    NEAREST_SCHEMA,
    BlockNeighbourSearch,
)
from playlore.operators.ranking import join_list_prefixes, top_per_group, with_rank
from playlore.operators.similarity import COSINE, PEARSON_BASELINE
from playlore.scratch import materialize
from playlore.session import run_concurrently

# Queries that read at least this many rows in total are processed in blocks, partitioned by peer.
MIN_ROWS_IN_BLOCKS = 200_000
ROWS_PER_BLOCK = 1_000_000
# Peers that read more rows fall back to joins, which distribute those rows across the cluster.
MAX_ROWS_PER_PEER = 250_000


def _build_correlation_graph(
    matrix: RatingMatrix, side: str, crowd_size: int | None
) -> dict[str, DataFrame]:
    result = similarity.compute_supported_pairs(
        matrix, side, PEARSON_BASELINE, crowd_size
    )
    # Non-positive correlations are needed only to override the similarity implied by two profiles.
    pairs = (
        result.pairs
        if result.tables
        else result.pairs.filter(rank_key("similarity") > 0)
    )
    pairs = pairs.drop("n_common")
    return {
        "similarities": pairs,
        "peers": overlaps.count_partners(pairs),
    } | result.tables


def _clique_entries(matrix: RatingMatrix, side: str) -> DataFrame:
    entries = matrix.derive(similarity.anchored_entries, side, COSINE)
    return entries.withColumn(
        "clique", expr("nullif(anchor * bigint(signum(anchor_value)), 0)")
    )


def _build_cosine_graph(matrix: RatingMatrix, side: str) -> dict[str, DataFrame]:
    entries = _clique_entries(matrix, side)
    # Keep non-positive cosines too: they override the implicit similarity of 1 within a clique.
    result = hits.compute_bounded_overlaps(
        entries, [f"{similarity.MEASURES[COSINE]} AS similarity"]
    )
    pairs = result.pairs
    peers = entries.filter("link = anchor").select("peer", "clique")
    peers_with_counts = peers.join(overlaps.count_partners(pairs), "peer", "left")
    return {
        "similarities": pairs,
        "peers": materialize(peers_with_counts),
    } | result.tables


def _build_clique_lists(matrix: RatingMatrix, side: str, k: int) -> DataFrame:
    """Rank each clique's members by id on every link with more than ``k`` members."""
    members = _clique_entries(matrix, side).filter(
        f"clique IS NOT NULL AND link_size > {k:d}"
    )
    members = members.selectExpr("link", "clique", "peer AS neighbour")
    return with_rank(members, ["link", "clique"], ["neighbour"])


@dataclass(frozen=True)
class NeighbourPredictor(Predictor):
    """Base class with the parameters and neighbour search shared by the four KNN predictors.

    With fewer than ``min_k`` neighbours the estimate falls back to the centre. ``crowd_size``
    makes the search approximate, as described in ``overlaps.compute_candidate_overlaps``.
    """

    k: int = 40
    min_k: int = 1
    user_based: bool = True
    measure: str = COSINE
    crowd_size: int | None = None

    details = ("actual_k",)

    def __post_init__(self):
        if self.k < 1 or self.min_k < 1:
            raise ValueError(f"k and min_k must be at least 1: {self}")
        if self.measure not in similarity.MEASURES:
            raise ValueError(
                f"measure must be one of {list(similarity.MEASURES)}: {self}"
            )
        if self.crowd_size is not None and (
            self.measure == COSINE or self.crowd_size < 2
        ):
            raise ValueError(
                f"crowd_size needs {PEARSON_BASELINE} and must be at least 2: {self}"
            )

    @property
    def side(self) -> str:
        """The side that similarities are computed on: ``user`` or ``item``."""
        return "user" if self.user_based else "item"

    @property
    def centre(self) -> str:
        """SQL expression for the estimate without neighbours; null if none can be made."""
        return f"if({BOTH_KNOWN}, {self.side}_mean, NULL)"

    @property
    def spread(self) -> str:
        """SQL expression for the scale that normalises deviations from the centre."""
        return "1D"

    def deviations(self, matrix: RatingMatrix) -> DataFrame:
        """Return the matrix cells with each rating's normalised ``deviation`` from the centre."""
        cells = matrix.described_cells(self.side).withColumn(
            "global_std", lit(matrix.std)
        )
        deviation = f"coalesce(try_divide(rating - {self.centre}, {self.spread}), 0D)"
        return cells.withColumn("deviation", expr(deviation))

    def combine(self, mean_deviation: str) -> str:
        """Return SQL for the estimate, given the neighbours' mean deviation, which may be null."""
        return f"{self.centre} + {self.spread} * coalesce({mean_deviation}, 0)"

    def learn(self, matrix: RatingMatrix) -> FitResult:
        deviations = self.deviations(matrix).selectExpr(
            f"{self.side}_no AS neighbour",
            f"{OTHER_SIDE[self.side]}_no AS link",
            "deviation",
        )
        if self.measure != COSINE:
            graph = matrix.derive(_build_correlation_graph, self.side, self.crowd_size)
            return FitResult(graph | {"votes": deviations})
        steps = [
            (_build_cosine_graph, self.side),
            (_build_clique_lists, self.side, self.k),
        ]
        graph, clique_lists = run_concurrently(
            matrix.spark, lambda step: matrix.derive(*step), steps
        )
        cliques = graph["peers"].selectExpr(
            "peer AS neighbour", "clique AS neighbour_clique"
        )
        return FitResult(
            graph
            | {
                "votes": lookup_join(deviations, cliques, ["neighbour"]),
                "cliques": clique_lists,
            }
        )

    def lookup_keys(self, table: DataFrame) -> dict[str, str]:
        return overlaps.lookup_keys(table, self.side)

    def reached_keys(self, model: Model, batch: DataFrame) -> dict[str, DataFrame]:
        return get_affected_profiles(model, batch, self.side, model.tables["votes"])

    def estimate(self, model: Model, pairs: DataFrame) -> DataFrame:
        neighbour_stats = self.pulls(model, pairs)
        mean_deviation = f"if(actual_k >= {self.min_k:d}, pull, NULL)"
        return lookup_join(
            pairs, neighbour_stats, PAIR_INDEX_COLUMNS, "left"
        ).withColumns(
            {
                "estimate": expr(self.combine(mean_deviation)),
                "actual_k": expr("coalesce(actual_k, 0)"),
            }
        )

    def pulls(self, model: Model, pairs: DataFrame) -> DataFrame:
        """Return ``user_no, item_no, actual_k, pull``: neighbour count, weighted mean deviation."""
        neighbours = self.neighbours(model, pairs).groupBy(PAIR_INDEX_COLUMNS)
        return neighbours.agg(
            expr("int(count(*)) AS actual_k"),
            expr("sum(similarity * deviation) / sum(similarity) AS pull"),
        )

    def neighbours(self, model: Model, pairs: DataFrame) -> DataFrame:
        """Return ``user_no, item_no, position, neighbour, similarity, deviation`` for indexed pairs."""
        other_side = OTHER_SIDE[self.side]
        tables = model.tables
        queries = lookup_join(
            build_queries(pairs, self.side), tables["peers"], ["peer"], "left"
        )
        queries = materialize(spread(queries.fillna(0, "n_partners"), QUESTION))

        candidate_dfs = []
        if "profiles" in tables:
            profiles = tables["profiles"]
            if self.measure != COSINE:
                profiles = profiles.filter(hits.HAS_OPEN_HIT)
            profile_queries, queries = hits.split_by_fan_status(queries, profiles)
            candidate_dfs.append(
                self._for_fans(profile_queries, tables | {"profiles": profiles})
            )
        # Each query scans the shorter list, so the peer's partner count bounds a hot link's cost.
        is_small_link = expr(f"link_size <= n_partners + {self.k:d}")
        ranked_dfs = []
        block_queries, join_queries = self._split_by_load(queries)
        if block_queries is not None:
            ranked_dfs.append(
                self._nearest_in_blocks(block_queries.filter(is_small_link), tables)
            )
            candidate_dfs.append(
                self._candidates_in_blocks(block_queries.filter(~is_small_link), tables)
            )
        if join_queries is not None:
            candidate_dfs.append(
                self._among_members(join_queries.filter(is_small_link), tables)
            )
            candidate_dfs.append(
                self._among_partners(join_queries.filter(~is_small_link), tables)
            )
        candidates = reduce(DataFrame.unionByName, candidate_dfs)
        order = [rank_key("similarity").desc(), "neighbour"]
        top_k = top_per_group(
            candidates.filter(rank_key("similarity") > 0), QUESTION, order, self.k
        )
        top_k = reduce(DataFrame.unionByName, ranked_dfs, top_k)
        return top_k.withColumnsRenamed(
            {"peer": f"{self.side}_no", "link": f"{other_side}_no"}
        )

    def _loads(self, queries: DataFrame) -> DataFrame:
        """Return ``peer, n_rows``: the partner count plus the list rows its queries read."""
        n_rows = f"max(n_partners) + sum(least(link_size, n_partners + {self.k:d})) AS n_rows"
        return queries.groupBy("peer").agg(expr(n_rows))

    def _split_by_load(
        self, queries: DataFrame
    ) -> tuple[DataFrame | None, DataFrame | None]:
        """Split queries into those processed in blocks and by joins; either may be ``None``."""
        loads = self._loads(queries)
        total_rows, max_rows = loads.agg(F.sum("n_rows"), F.max("n_rows")).first()
        if not total_rows or total_rows < MIN_ROWS_IN_BLOCKS:
            return None, queries
        if max_rows <= MAX_ROWS_PER_PEER:
            return queries, None
        skewed_peers = materialize(
            loads.filter(col("n_rows") > MAX_ROWS_PER_PEER).select("peer")
        )
        return tuple(
            lookup_join(queries, skewed_peers, ["peer"], how)
            for how in ("anti", "semi")
        )

    def _dealt(
        self, queries: DataFrame, pairs: DataFrame
    ) -> tuple[dict[str, DataFrame], int]:
        """Assign queries and their peers' partners to blocks; return them and the block count."""
        [n_rows] = self._loads(queries).selectExpr("coalesce(sum(n_rows), 0)").first()
        n_blocks = max(
            n_rows // ROWS_PER_BLOCK,
            queries.sparkSession.sparkContext.defaultParallelism,
        )
        block = f"int(pmod(xxhash64(peer), {n_blocks})) AS block"
        depth = f"n_partners + {self.k:d} AS depth"
        inputs = {
            "asked": queries.selectExpr(
                block, *QUESTION, self._clique("clique"), depth
            ),
            "partners": overlaps.get_pairs_for_peers(queries, pairs).selectExpr(
                block, "*"
            ),
        }
        return inputs, n_blocks

    def _clique(self, column: str) -> str:
        return (
            f"coalesce({column}, 0) AS clique"
            if self.measure == COSINE
            else "0L AS clique"
        )

    def _nearest_in_blocks(
        self, queries: DataFrame, tables: dict[str, DataFrame]
    ) -> DataFrame:
        """Find neighbours on small links, sending each member list once per block that needs it."""
        inputs, n_blocks = self._dealt(queries, tables["similarities"])
        block_links = inputs["asked"].select("block", "link").distinct()
        deviations = lookup_join(
            tables["votes"], queries.select("link").distinct(), ["link"], "semi"
        )
        member = f"struct(neighbour, deviation, {self._clique('neighbour_clique')})"
        member_lists = deviations.groupBy("link").agg(
            expr(f"collect_list({member}) AS members")
        )
        inputs["members"] = lookup_join(block_links, member_lists, ["link"]).select(
            "block", "link", "members"
        )
        return cogroup_by_block(
            inputs,
            n_blocks,
            BlockNeighbourSearch(self.k, RANK_PRECISION).nearest,
            NEAREST_SCHEMA,
        )

    def _candidates_in_blocks(
        self, queries: DataFrame, tables: dict[str, DataFrame]
    ) -> DataFrame:
        """Find candidates on large links, pruning those outranked by a clique list's prefix."""
        inputs, n_blocks = self._dealt(queries, tables["similarities"])
        if self.measure == COSINE:
            keys = ["link", "clique"]
            prefix_requests = (
                inputs["asked"]
                .groupBy("block", *keys)
                .agg(F.max("depth").alias("depth"))
            )
            prefixes = join_list_prefixes(
                prefix_requests, tables["cliques"], keys, page_size=self.k
            )
            inputs["heads"] = prefixes.select("block", *keys, "neighbour")
        search = BlockNeighbourSearch(self.k, RANK_PRECISION)
        candidates = cogroup_by_block(
            inputs, n_blocks, search.candidates, CANDIDATE_SCHEMA
        )
        # Force a sort-merge join: the planner underestimates packed rows and could broadcast them.
        members = candidates.join(tables["votes"].hint("merge"), ["neighbour", "link"])
        return members.select(*candidates.columns, "deviation")

    def _for_fans(self, queries: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
        """Find candidates for a peer with a profile: itself, its partners and top profile matches."""
        deviations = tables["votes"]
        columns = [*QUESTION, "neighbour", "similarity", "deviation"]
        self_pairs = queries.selectExpr(
            *QUESTION, "peer AS neighbour", "1D AS similarity"
        )
        partners = overlaps.find_partners_on_link(
            queries, tables["similarities"], deviations
        ).select(columns)
        known_pairs = materialize(
            partners.union(
                self_pairs.join(deviations, ["neighbour", "link"]).select(columns)
            )
        )
        selector = similarity.build_neighbour_selector(self.measure, self.k)
        matches = hit_index.nearest_members(
            queries, deviations, known_pairs, tables["profiles"], selector
        )
        top_k = top_per_group(
            matches, QUESTION, [rank_key("similarity").desc(), "neighbour"], self.k
        )
        return known_pairs.union(
            lookup_join(top_k, deviations, ["neighbour", "link"]).select(columns)
        )

    def _among_members(
        self, queries: DataFrame, tables: dict[str, DataFrame]
    ) -> DataFrame:
        """Return all members of a small link as candidates."""
        is_implicit_match = expr("peer = neighbour")
        if self.measure == COSINE:
            is_implicit_match |= expr("clique = neighbour_clique")
        members = overlaps.join_via_links(
            queries, tables["votes"], tables["similarities"], "left"
        )
        weight = coalesce("similarity", when(is_implicit_match, 1.0))
        return members.select(
            *QUESTION, "neighbour", weight.alias("similarity"), "deviation"
        )

    def _among_partners(
        self, queries: DataFrame, tables: dict[str, DataFrame]
    ) -> DataFrame:
        """Find candidates on a large link: the peer, its partners and its clique list's prefix."""
        self_pairs = queries.selectExpr(
            *QUESTION, "peer AS neighbour", "1D AS similarity"
        )
        partners = overlaps.join_via_partners(
            queries.select(QUESTION), tables["similarities"]
        )
        known_pairs = self_pairs.unionByName(partners)
        if self.measure != COSINE:
            return known_pairs.join(tables["votes"], ["neighbour", "link"])

        # This depth covers k other members even if all the peer's partners sort first in the list.
        prefix_requests = queries.withColumn("depth", col("n_partners") + self.k)
        prefixes = join_list_prefixes(
            prefix_requests, tables["cliques"], ["link", "clique"], page_size=self.k
        )
        prefixes = prefixes.selectExpr(*QUESTION, "neighbour", "1D AS similarity")
        members = known_pairs.unionByName(prefixes).join(
            tables["votes"], ["neighbour", "link"]
        )
        # Deduplicate clique members that are also partners, keeping the stored, lower cosine.
        return members.groupBy(*QUESTION, "neighbour").agg(
            expr("min(similarity) AS similarity"), expr("min(deviation) AS deviation")
        )


@dataclass(frozen=True)
class KNNBasic(NeighbourPredictor):
    """Predict the weighted mean of the neighbours' raw ratings. Item-based by default."""

    user_based: bool = False

    @property
    def centre(self) -> str:
        return "0D"

    def deviations(self, matrix: RatingMatrix) -> DataFrame:
        return matrix.cells.withColumn("deviation", col("rating"))

    def combine(self, mean_deviation: str) -> str:
        return mean_deviation


@dataclass(frozen=True)
class KNNWithMeans(NeighbourPredictor):
    """Predict the user's mean plus the weighted mean of similar users' mean-centred ratings."""


@dataclass(frozen=True)
class KNNWithZScore(NeighbourPredictor):
    """Like ``KNNWithMeans``, scaled by each user's standard deviation (the global one if 0)."""

    @property
    def spread(self) -> str:
        return f"if({self.side}_std = 0, global_std, {self.side}_std)"


@dataclass(frozen=True)
class KNNBaseline(NeighbourPredictor):
    """Predict the bias baseline corrected by the neighbours' residuals. Always gives an estimate."""

    measure: str = PEARSON_BASELINE

    @property
    def centre(self) -> str:
        return f"({BASELINE})"

    def deviations(self, matrix: RatingMatrix) -> DataFrame:
        residuals = matrix.derive(residual_cells, BiasOptions())
        return residuals.withColumnRenamed("residual", "deviation")

    def learn(self, matrix: RatingMatrix) -> FitResult:
        bias_tables = {
            side: ids_with_bias(matrix, side, BiasOptions()) for side in SIDES
        }
        return FitResult(super().learn(matrix).tables | bias_tables)


def explain(model: Model, pairs: DataFrame) -> DataFrame:
    """List the neighbours that contribute to each distinct pair's score in a neighbour model.

    ``residual`` is a neighbour's deviation from its centre. The ``contribution`` values of a
    pair sum to the difference between its estimate and its centre, in units of its spread.
    """
    side = model.predictor.side
    weight = "similarity / sum(similarity) OVER (PARTITION BY user_no, item_no)"
    neighbours = model.predictor.neighbours(model, model.identify(pairs)).selectExpr(
        "*", "deviation AS residual", f"{weight} * deviation AS contribution"
    )
    neighbour_ids = model.tables[side].selectExpr(
        f"{side}_no AS neighbour", f"{side}_id AS neighbour_id"
    )
    with_ids = lookup_join(neighbours, neighbour_ids, ["neighbour"])
    for id_side in SIDES:
        with_ids = lookup_join(with_ids, model.tables[id_side], [f"{id_side}_no"])
    return with_ids.select(
        "user_id",
        "item_id",
        "position",
        "neighbour_id",
        "similarity",
        "residual",
        "contribution",
    )
