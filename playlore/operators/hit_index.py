"""An inverted index over profiles that finds which members of a link to compare with a fan.

A *query* is a peer and a link, such as a user and a requested song. The members of each large
queried link are indexed under every link in their profile (see ``hits`` for profiles, fans and hot
links); that link is the posting list's ``via``. A query scans only the posting lists of its own
profile, and each pair is counted at the smallest link it shares.

- Two peers that share several links co-occur on a hot link that is open (not the anchor) for both.
  Those lists are scanned in full.
- On any other list a pair counts only if it shares nothing else, and then has a closed form. Its
  correlation is 0, so the list is skipped. Its cosine is 1 or non-positive, and ties are broken by
  id, so only the head of the list is scanned. Its deviation is derived from the list's total.

The cost therefore scales with the number of pairs that share a hot link, not with the size of the
queried link. If the index scan would read at least as many entries as the link has members, the
query falls back to a full scan of the link.

Two rules keep the lists short when many members share the same hot links. Members with identical
profiles tie for every query, so only the first few are indexed. And unless a single common link is
enough, members with exactly two links are handled by ``duos``.

Posting lists are split into pages. Each task processes a *tile*, one page and a bounded number of
the queries that read it, and emits only a top-k list or a total per query.
"""

from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    least,
    lit,
    signum,
    size,
    when,
)

from playlore.operators import duos, hits, overlaps
from playlore.operators.joins import cogroup_by_tile, lookup_join
from playlore.operators.profile_tiles import (
    UNINDEXED,
    DeviationAggregator,
    TopKNeighbours,
)
from playlore.operators.ranking import top_per_group, with_position
from playlore.scratch import materialize

QUESTION = ["peer", "link"]
PAGE = ["link", "page"]
# Longer profiles are not indexed; their owners go in one posting list that every query scans.
MAX_INDEXED = 256

_LIST = ["link", "via", "is_open", "sign"]


@dataclass(frozen=True)
class IndexScanPlan:
    """Page reads (``visits``: ``PAGE, peer, via``) and members (``seats``: ``PAGE, neighbour``).

    For queries that use the index, ``matches`` pairs each ``own_value`` with the ``size`` and the
    ``total`` value of the posting lists under its link. Those queries' ``probes`` have not yet been
    compared with the ``duos``.
    """

    visits: DataFrame
    seats: DataFrame
    matches: DataFrame
    probes: DataFrame
    duos: DataFrame


def nearest_members(
    asked: DataFrame,
    members: DataFrame,
    known_pairs: DataFrame,
    profiles: DataFrame,
    top_k: TopKNeighbours,
) -> DataFrame:
    """Return distinct candidates in ``TopKNeighbours.schema`` that include each query's top k.

    ``asked`` has ``QUESTION, link_size`` and ``members`` has ``neighbour, link``. ``known_pairs``
    has ``QUESTION, neighbour``; these pairs have exact sums elsewhere and are excluded.
    """
    known_counts = known_pairs.groupBy(QUESTION).agg(count("*").alias("head"))
    asked = (
        asked.select(*QUESTION, "link_size")
        .join(known_counts, QUESTION, "left")
        .fillna(0, "head")
    )
    asked = materialize(asked.withColumn("head", col("head") + top_k.k))
    [max_per_profile], scan_heads = (
        asked.agg(F.max("head")).first(),
        top_k.min_common == 1,
    )
    plan = plan_index_scan(asked, members, profiles, scan_heads, max_per_profile)
    if not scan_heads:
        page_reads, page_members = duos.plan_nearby_pages(
            plan.probes, plan.duos, top_k.resolution
        )
        page_reads = plan.visits.unionByName(page_reads)
        page_members = plan.seats.unionByName(page_members)
        plan = replace(plan, visits=page_reads, seats=page_members)
    return compare(plan, profiles, top_k, known_pairs)


def find_nearest_fans(
    overlap_tables: hits.Overlaps, top_k: TopKNeighbours
) -> DataFrame:
    """Return ``peer, neighbour, n_common, similarity`` for top unstored pairs sharing 2+ links."""
    fans = overlap_tables.profiles.filter(hits.HAS_OPEN_HIT)
    queries = fans.selectExpr(
        "owner AS peer", "0L AS link", f"{fans.count()} AS link_size"
    )
    members = fans.selectExpr("owner AS neighbour", "0L AS link")
    pairs = overlap_tables.pairs.select("a", "b")
    for peer_col in "ab":
        pairs = lookup_join(
            pairs, fans.selectExpr(f"owner AS {peer_col}"), [peer_col], "semi"
        )
    known_pairs = overlaps.symmetrize_pairs(materialize(pairs)).union(
        fans.select("owner", "owner")
    )
    known_pairs = known_pairs.selectExpr("*", "0L AS link")
    return nearest_members(queries, members, known_pairs, fans, top_k).drop("link")


def compute_implied_deviations(
    asked: DataFrame, members: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return partial aggregates ``QUESTION, n_items, total``, to be summed per query.

    They count the members whose profile overlaps the peer's, and sum the peer's mean deviation
    from each.
    """
    plan = plan_index_scan(asked.select(*QUESTION, "link_size"), members, profiles)
    deviation_expr = "size * own_value - total AS total"
    terms = plan.matches.selectExpr(*QUESTION, "size AS n_items", deviation_expr)
    terms = terms.unionByName(
        duos.compute_double_count_corrections(plan.probes, plan.duos)
    )
    return terms.unionByName(compare(plan, profiles, DeviationAggregator()))


def plan_index_scan(
    asked: DataFrame,
    members: DataFrame,
    profiles: DataFrame,
    scan_heads: bool = False,
    max_per_profile: int | None = None,
) -> IndexScanPlan:
    """Select the pages to scan for each ``QUESTION, link_size`` row.

    With ``scan_heads``, the pages also cover, for each link in the peer's profile, the first
    ``head`` members that share only that link and have a value of the same sign. Otherwise, members
    with two links are returned separately as ``duos``. ``max_per_profile`` limits how many members
    of a link with identical profiles are indexed.
    """
    members = members.select("neighbour", "link")
    queries = _with_profile(asked, "peer", profiles)
    can_use_index = expr(
        f"link_size > {hits.MAX_PAIRED} AND size(profile) <= {MAX_INDEXED}"
    )
    index_queries = queries.filter(can_use_index)
    probes = materialize(_build_index_entries(index_queries, index_queries, scan_heads))

    candidates = lookup_join(
        members, probes.select("link").distinct(), ["link"], "semi"
    )
    candidates = _with_profile(candidates, "neighbour", profiles)
    is_wide = size("profile") > MAX_INDEXED
    if max_per_profile:
        candidates = top_per_group(
            candidates, ["link", "profile"], ["neighbour"], max_per_profile
        )
    is_duo = f"size(profile) = 2 AND NOT {scan_heads} AS is_duo"
    candidates = materialize(
        candidates.selectExpr("neighbour", "link", "profile", is_duo)
    )
    postings = _build_index_entries(
        candidates.filter(~is_wide), candidates.filter(is_wide), scan_heads
    )
    postings = postings.withColumn("is_open", expr("is_open AND NOT is_duo")).drop(
        "is_duo"
    )
    postings = lookup_join(
        postings, probes.select("link", "via").distinct(), ["link", "via"], "semi"
    )
    postings = with_position(postings, [*_LIST, "neighbour"])
    list_stats = postings.groupBy(_LIST).agg(
        F.min("position").alias("first"),
        count("*").alias("size"),
        F.sum("value").alias("total"),
    )
    list_stats = materialize(list_stats)

    matches = materialize(_with_scan_depths(probes, list_stats, scan_heads))
    costly_queries = (
        matches.filter("cost >= link_size").select(asked.columns).distinct()
    )
    full_scans = materialize(
        queries.filter(~can_use_index).select(asked.columns).union(costly_queries)
    )
    matches = matches.filter("cost < link_size")
    page_size = overlaps.TILE_SIZE
    # A posting list page is identified by the position of its first member.
    page_reads = matches.filter("depth > 0").selectExpr(
        *QUESTION,
        "via",
        f"explode(sequence(first, first + depth - 1, {page_size})) AS page",
    )
    page_members = lookup_join(postings, list_stats, _LIST).selectExpr(
        "neighbour", "link", f"position - (position - first) % {page_size} AS page"
    )
    full_reads, full_members = _plan_full_scans(full_scans, members)
    page_reads = page_reads.unionByName(full_reads)
    page_members = materialize(page_members.unionByName(full_members))
    matches = matches.filter(col("via") != UNINDEXED)
    probes = probes.join(full_scans, QUESTION, "anti")
    return IndexScanPlan(
        page_reads, page_members, matches, probes, candidates.filter("is_duo")
    )


def compare(
    plan: IndexScanPlan,
    profiles: DataFrame,
    aggregator: TopKNeighbours | DeviationAggregator,
    known_pairs: DataFrame | None = None,
) -> DataFrame:
    """Aggregate each scanned page for every query that reads it, replicating hot pages."""
    n_copies = ceil(count("*") / overlaps.TILE_SIZE).alias("n_copies")
    page_copies = materialize(plan.visits.groupBy(PAGE).agg(n_copies))
    page_reads, page_members = (
        lookup_join(df, page_copies, PAGE) for df in (plan.visits, plan.seats)
    )
    if known_pairs is not None:
        known_members = lookup_join(
            known_pairs.select(*QUESTION, "neighbour"),
            plan.seats,
            ["link", "neighbour"],
        )
        exclusions = known_members.groupBy("peer", *PAGE).agg(
            collect_list("neighbour").alias("known")
        )
        page_reads = page_reads.join(exclusions, ["peer", *PAGE], "left")
    page_reads = _with_profile(page_reads, "peer", profiles).selectExpr(
        "*", "pmod(xxhash64(peer), n_copies) AS copy"
    )
    page_members = _with_profile(page_members, "neighbour", profiles).selectExpr(
        "*", "explode(sequence(0, n_copies - 1)) AS copy"
    )

    def aggregate_tile(peers: pa.Table, neighbours: pa.Table) -> pa.Table:
        return aggregator.summarise(peers, neighbours)

    return cogroup_by_tile(
        page_reads, page_members, [*PAGE, "copy"], aggregate_tile, aggregator.schema
    )


def _with_profile(df: DataFrame, owner: str, profiles: DataFrame) -> DataFrame:
    return lookup_join(df, profiles.selectExpr(f"owner AS {owner}", "profile"), [owner])


def _build_index_entries(
    indexed: DataFrame, unindexed: DataFrame, by_sign: bool
) -> DataFrame:
    """Return one ``_LIST, value`` row per link of an indexed profile, and per unindexed profile."""
    other_cols = indexed.drop("profile").columns
    exploded = indexed.selectExpr(
        *other_cols, "size(profile) AS n", "posexplode(profile) AS (i, entry)"
    )
    exploded = exploded.selectExpr(
        *other_cols, "entry.link AS via", "entry.value", "i < n - 1 AS is_open"
    )
    entries = exploded.union(
        unindexed.selectExpr(*other_cols, f"{UNINDEXED}L", "0D", "true")
    )
    return entries.withColumn(
        "sign", signum("value").cast("int") if by_sign else lit(0)
    )


def _with_scan_depths(
    probes: DataFrame, list_stats: DataFrame, scan_heads: bool
) -> DataFrame:
    """Join probes to posting lists, adding each list's scan ``depth`` and each query's ``cost``."""
    own_entries = probes.withColumnsRenamed(
        {name: f"own_{name}" for name in ("value", "is_open", "sign")}
    )
    matches = lookup_join(own_entries, list_stats, ["link", "via"])
    query_window = Window.partitionBy(QUESTION)
    depth = full_depth = when(expr("is_open AND own_is_open"), col("size"))
    if scan_heads:
        # A member that shares another link is either a known pair or on a fully scanned list.
        max_depth = col("head") + coalesce(F.sum(full_depth).over(query_window), lit(0))
        depth = full_depth.when(expr("sign * own_sign > 0"), least("size", max_depth))
    matches = matches.withColumn("depth", depth.otherwise(0))
    return matches.withColumn("cost", F.sum("depth").over(query_window))


def _plan_full_scans(
    asked: DataFrame, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the page reads and page members for full link scans, using negative page numbers."""
    paged_queries = asked.withColumn(
        "n_pages", ceil(col("link_size") / overlaps.TILE_SIZE)
    )
    page_reads = paged_queries.selectExpr(
        *QUESTION, f"{UNINDEXED}L AS via", "explode(sequence(-n_pages, -1)) AS page"
    )
    page_members = lookup_join(
        members, paged_queries.select("link", "n_pages").distinct(), ["link"]
    ).selectExpr("neighbour", "link", "-1 - pmod(xxhash64(neighbour), n_pages) AS page")
    return page_reads, page_members
