"""Pairwise overlap statistics for users or items, from which all similarities are computed.

*Peers* are the side being compared and *links* are the other side: users are linked by the songs
they rated, and songs by their raters. An *entry* is one rating in this representation, with the
columns ``peer, link, value, peer_size, link_size``.

A popular song links most users, so a self-join on it takes quadratic time. To reduce this skew,
each peer's largest link is designated its *anchor*. Two peers with the same anchor are never
joined on it; its value is kept on their rows and added if they co-occur on a smaller link. The
only pairs not generated are those whose single common link is the anchor of both, and their sums
can be derived from the two anchor values. The largest link is the anchor of all its peers, so it
generates no pairs.

An overlap row has the peers ``a < b``, ``n_common``, and the sums ``xy``, ``xx``, ``yy`` and
``difference`` (of x - y) over their values x and y on common links.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from playlore.operators import pair_blocks
from playlore.operators.joins import lookup_join, spread
from playlore.operators.matrix import OTHER_SIDE
from playlore.operators.ranking import with_position
from playlore.scratch import (
    process_in_passes,
    materialize_and_clean_up,
    materialize,
    materialize_compactly,
)

# Approximate peers per tile side. Tiling distributes a link's self-join across the cluster.
TILE_SIZE = 512
# Recommended ``crowd_size`` for a few dozen neighbours; see ``compute_candidate_overlaps``.
CROWD_SIZE = 256
# Approximate co-occurrences that a task can generate and aggregate, respectively, without spilling.
FORMED_PER_TASK = 4_000_000
ADDED_PER_TASK = 1_000_000
# Co-occurrence count at which block-wise aggregation is used, and the target count per block.
MIN_MEETINGS_IN_BLOCKS = 200_000
MEETINGS_PER_BLOCK = 5_000_000
# Approximate number of link rows held in shuffle files per pass when recomputing pair sums.
WALKED_PER_PASS = 50_000_000
# Maximum number of 64-bit words in the broadcast bitmap of queried peers.
MARK_WORDS = 1 << 18

_SUMS = {
    "xy": "{x} * {y}",
    "xx": "{x} * {x}",
    "yy": "{y} * {y}",
    "difference": "{x} - {y}",
}


def to_entries(cells: DataFrame, side: str, value_expr: str) -> DataFrame:
    """Convert rating matrix cells to entries, with the users or the items as peers."""
    other_side = OTHER_SIDE[side]
    return cells.selectExpr(
        f"{side}_no AS peer",
        f"{other_side}_no AS link",
        f"{value_expr} AS value",
        f"{side}_count AS peer_size",
        f"{other_side}_count AS link_size",
    )


def with_anchors(entries: DataFrame) -> DataFrame:
    """Materialize the entries with their peer's ``anchor``, ``anchor_value`` and ``peer_size``."""
    largest_links = entries.groupBy("peer").agg(
        expr("max(struct(link_size, link, value)) AS top"),
        expr("count(*) AS peer_size"),
    )
    anchors = largest_links.selectExpr(
        "peer", "peer_size", "top.link AS anchor", "top.value AS anchor_value"
    )
    anchored = lookup_join(entries.drop("peer_size"), anchors, ["peer"])
    return materialize_compactly(anchored.sortWithinPartitions("peer"))


def count_unanchored_per_link(anchored: DataFrame) -> DataFrame:
    """Count each link's unanchored peers (``open_size``) and co-occurrences (``n_meetings``).

    A peer is unanchored on every link other than its anchor.
    """
    by_link = anchored.filter("link != anchor").groupBy("link")
    return by_link.agg(
        expr("count(*) AS open_size"),
        expr("count(*) * (max(link_size) - (count(*) + 1) / 2) AS n_meetings"),
    )


def count_cooccurrences(links: DataFrame) -> int:
    """Sum the co-occurrences in rows of ``count_unanchored_per_link``, an upper bound on pairs."""
    return links.selectExpr("bigint(coalesce(sum(n_meetings), 0))").first()[0]


def compute_anchored_overlaps(
    anchored: DataFrame,
    tile_size: int = TILE_SIZE,
    links: DataFrame | None = None,
    unpaired: DataFrame | None = None,
    small_size: int = 0,
) -> DataFrame:
    """Compute overlaps for all pairs of peers that share a link other than a common anchor.

    This includes every pair with two or more common links. ``anchor_difference`` is the common
    anchor's contribution to ``difference``, or null if the anchors differ.

    ``links`` restricts the join to a subset of the rows of ``count_unanchored_per_link``. It must
    include all such links with at most ``small_size`` peers, as their entries skip the lookup.

    ``unpaired`` holds the entries of links whose peers are not all paired. A pair is flagged
    ``in_doubt`` if its sums may be missing one of those links; all other sums are complete.
    """
    entries = anchored.withColumn("is_open", expr("link != anchor"))
    links = materialize(count_unanchored_per_link(anchored)) if links is None else links
    is_small = F.col("link_size") <= small_size
    selected = lookup_join(
        entries.filter(~is_small), links.drop("n_meetings"), ["link"]
    )
    if small_size:
        small_link_entries = entries.filter(is_small).withColumn(
            "open_size", F.col("link_size")
        )
        selected = selected.unionByName(small_link_entries)
    return _compute_overlaps(
        _with_link_bitmasks(selected, unpaired), tile_size, count_cooccurrences(links)
    )


def compute_all_overlaps(entries: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Compute overlaps for every pair with a common link, for reports that must list them all."""
    unanchored = _with_link_bitmasks(entries, None).selectExpr(
        "*",
        "true AS is_open",
        "link_size AS open_size",
        "bigint(NULL) AS anchor",
        "double(NULL) AS anchor_value",
    )
    [n_cooccurrences] = entries.selectExpr(
        "bigint(coalesce(sum((link_size - 1) / 2), 0))"
    ).first()
    return _compute_overlaps(unanchored, tile_size, n_cooccurrences).drop(
        "anchor_difference", "in_doubt"
    )


def _with_link_bitmasks(entries: DataFrame, unpaired: DataFrame | None) -> DataFrame:
    """Add hashed bitmasks of each peer's unpaired links: all (``crowds``), non-anchor (``cut``)."""
    if unpaired is None:
        return entries.selectExpr("*", "0L AS crowds", "0L AS cut")
    bit = "shiftleft(1L, int(pmod(xxhash64(link), 64)))"
    masks = unpaired.groupBy("peer").agg(
        expr(f"bit_or({bit}) AS crowds"),
        expr(f"bit_or(if(link != anchor, {bit}, 0)) AS cut"),
    )
    return lookup_join(entries, masks, ["peer"], "left").fillna(0, ["crowds", "cut"])


def _compute_overlaps(
    entries: DataFrame, tile_size: int, n_cooccurrences: int
) -> DataFrame:
    """Aggregate co-occurrences into overlaps.

    Small workloads shuffle them as rows. Large ones generate them in the task that aggregates them.
    """
    if n_cooccurrences < MIN_MEETINGS_IN_BLOCKS:
        return _aggregate_cooccurrences(
            _generate_cooccurrences(entries, tile_size, n_cooccurrences)
        )
    n_cores = entries.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(n_cooccurrences // MEETINGS_PER_BLOCK, n_cores)
    tiles = spread(
        _replicate_to_tiles(entries, tile_size),
        pair_blocks.TILE_KEYS,
        n_cooccurrences // FORMED_PER_TASK,
    )
    tiles = tiles.withColumn("block", expr(f"int(pmod(xxhash64(peer), {n_blocks}))"))
    payloads = tiles.mapInArrow(pair_blocks.deal, pair_blocks.BLOCK_PAYLOAD_SCHEMA)
    blocks = payloads.repartitionById(n_blocks, "block")
    return _with_common_anchor(
        blocks.mapInArrow(pair_blocks.add_up, pair_blocks.PAIR_SUMS_SCHEMA)
    )


def _replicate_to_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Hash each link's peers into buckets and replicate them to one tile per joined bucket pair.

    Unanchored peers go in the first buckets, so the remaining buckets need not be joined together.
    """
    n_unanchored_buckets = f"ceil(open_size / {tile_size:d})"
    n_buckets = f"ceil(link_size / {tile_size:d})"
    replicated = entries.filter("link_size > 1").selectExpr(
        "*",
        f"pmod(xxhash64(link, peer), if(is_open, {n_unanchored_buckets}, {n_buckets})) AS own",
        f"explode(sequence(0, if(is_open, {n_buckets}, {n_unanchored_buckets}) - 1)) AS met",
    )
    return replicated.selectExpr(
        *("link", "least(own, met) AS tile_row", "greatest(own, met) AS tile_column"),
        *("own > met AS is_column", "is_open", "crowds", "cut", "peer", "peer_size"),
        *(
            "coalesce(anchor + 1, 0) AS anchor",
            "coalesce(anchor_value, 0) AS anchor_value",
        ),
        "value",
    )


def _generate_cooccurrences(
    entries: DataFrame, tile_size: int, n_cooccurrences: int
) -> DataFrame:
    """Return one row per link and pair of its peers, at least one of which is unanchored on it.

    Few pairs co-occur twice, so map-side aggregation would only widen the rows. They are shuffled
    unaggregated by ``peer``, the one with fewer links, whose repeated columns compress well.
    """
    n_rows = f"ceil(open_size / {tile_size:d})"
    n_columns = f"ceil(link_size / {tile_size:d})"
    join_keys = ["link", "tile_row", "tile_column"]
    payload_cols = (
        "peer",
        "peer_size",
        "value",
        "anchor",
        "anchor_value",
        "is_open",
        "crowds",
        "cut",
    )
    left = entries.filter("is_open").selectExpr(
        "link",
        f"pmod(xxhash64(peer), {n_rows}) AS tile_row",
        f"explode(sequence(0, {n_columns} - 1)) AS tile_column",
        *(f"{name} AS left_{name}" for name in payload_cols),
    )
    right = entries.selectExpr(
        "link",
        f"explode(sequence(0, {n_rows} - 1)) AS tile_row",
        f"pmod(xxhash64(peer), {n_columns}) AS tile_column",
        *(f"{name} AS right_{name}" for name in payload_cols),
    )
    left, right = (
        spread(side, join_keys, n_cooccurrences // FORMED_PER_TASK)
        for side in (left, right)
    )
    left_is_smaller = """if(left_peer_size = right_peer_size,
        left_peer < right_peer, left_peer_size < right_peer_size)"""
    peer_expr, other_expr = (
        f"if({left_is_smaller}, {first}_{{0}}, {second}_{{0}})".format
        for first, second in (("left", "right"), ("right", "left"))
    )
    joined = left.join(right.hint("merge"), join_keys).filter(
        f"{left_is_smaller} OR NOT right_is_open"
    )
    cooccurrences = joined.selectExpr(
        "((left_cut & right_crowds) | (right_cut & left_crowds)) != 0 AS in_doubt",
        f"{peer_expr('peer')} AS peer",
        f"{peer_expr('value')} AS x",
        f"{peer_expr('anchor_value')} AS x0",
        f"if(left_anchor = right_anchor, {other_expr('anchor_value')}, NULL) AS y0",
        f"{other_expr('value')} AS y",
        f"{other_expr('peer')} AS other",
    )
    return spread(cooccurrences, ["peer"], n_cooccurrences // ADDED_PER_TASK)


def _aggregate_cooccurrences(cooccurrences: DataFrame) -> DataFrame:
    """Sum each pair's co-occurrences, adding the values ``x0, y0`` of a common anchor once.

    All rows of a pair must have the same ``peer``. ``y0`` is null if the anchors differ.
    """
    sums = cooccurrences.groupBy("peer", "other").agg(
        expr("count(*) AS n_met"),
        *(F.max(name).alias(name) for name in ("x0", "y0", "in_doubt")),
        *(
            expr(f"sum({term.format(x='x', y='y')}) AS {name}")
            for name, term in _SUMS.items()
        ),
    )
    return _with_common_anchor(sums)


def _with_common_anchor(sums: DataFrame) -> DataFrame:
    """Add the common anchor's terms to the ``peer, other`` sums and return them as overlap rows."""
    sums = sums.withColumns(
        {
            name: expr(f"{name} + if(y0 IS NULL, 0, {term.format(x='x0', y='y0')})")
            for name, term in _SUMS.items()
        }
    )
    return sums.selectExpr(
        "least(peer, other) AS a",
        "greatest(peer, other) AS b",
        "n_met + int(y0 IS NOT NULL) AS n_common",
        "xy",
        "if(peer < other, xx, yy) AS xx",
        "if(peer < other, yy, xx) AS yy",
        "if(peer < other, difference, 0 - difference) AS difference",
        "if(peer < other, x0 - y0, y0 - x0) AS anchor_difference",
        "in_doubt",
    )


def compute_candidate_overlaps(
    anchored: DataFrame, crowd_size: int, columns: Sequence[str] = tuple(_SUMS)
) -> DataFrame:
    """Compute exact overlaps for the likeliest pairs only, in time linear in the number of entries.

    Anchoring handles only one popular link per peer. If many peers share several popular links,
    the number of pairs is itself quadratic. Each link with more than ``crowd_size`` peers is
    therefore sorted so that peers who agree on it and on their anchor are adjacent, then split
    into chunks of that size. Peers are paired only within a chunk, and pairs that may have missed
    a link as a result are recomputed.

    Only ``a, b, n_common`` and the SQL expressions in ``columns``, which may reference the sums,
    are materialized.
    """
    is_large = f"link_size > {crowd_size:d}"
    sort_keys = ["link", "anchor", expr("atan2(value, anchor_value)"), "peer"]
    ranked = with_position(anchored.filter(f"{is_large} AND link != anchor"), sort_keys)
    # Link and position both increase in sort order, so the sum gives each chunk a unique id.
    chunks = ranked.withColumns(
        {
            "link": expr(f"-(link + position DIV {crowd_size:d})"),
            "link_size": lit(crowd_size),
        }
    )
    small_link_entries = anchored.filter(f"NOT {is_large}")
    large_link_entries = anchored.filter(is_large)
    overlaps = compute_anchored_overlaps(
        small_link_entries.unionByName(chunks.drop("position")),
        unpaired=large_link_entries,
    )
    output_cols = ["a", "b", "n_common", *columns]
    overlaps = materialize(
        overlaps.filter("in_doubt OR n_common > 1").selectExpr(*output_cols, "in_doubt")
    )
    peer_sizes = anchored.filter("link = anchor").select("peer", "peer_size")
    pairs = with_smaller_peer(overlaps.filter("in_doubt"), peer_sizes)
    scan_size_df = pairs.selectExpr("coalesce(sum(smaller_size), 0) AS n")
    # Materializing this single row, unlike collecting it, frees the upstream shuffle files.
    n_passes = (
        materialize_and_clean_up(anchored.sparkSession, lambda: scan_size_df).first().n
        / WALKED_PER_PASS
    )

    def recompute_overlaps(batch: DataFrame) -> DataFrame:
        return overlaps_of(batch, anchored).selectExpr(*output_cols)

    recomputed = process_in_passes(pairs, "a, b", n_passes, recompute_overlaps)
    return overlaps.filter("NOT in_doubt").drop("in_doubt").unionByName(recomputed)


def with_smaller_peer(pairs: DataFrame, peer_sizes: DataFrame) -> DataFrame:
    """Join the pairs to ``peer_sizes`` and return ``a, b, a_is_smaller, smaller_size``."""
    pairs = pairs.select("a", "b")
    for peer_col in "ab":
        pairs = lookup_join(
            pairs, peer_sizes.toDF(peer_col, f"{peer_col}_size"), [peer_col]
        )
    return pairs.selectExpr(
        "a",
        "b",
        "a_size <= b_size AS a_is_smaller",
        "least(a_size, b_size) AS smaller_size",
    )


def overlaps_of(
    pairs: DataFrame, anchored: DataFrame, with_common_anchor: bool = True
) -> DataFrame:
    """Compute overlaps for the given pairs by scanning the links of the smaller peer."""
    oriented_pairs = pairs.selectExpr(
        "if(a_is_smaller, a, b) AS peer", "if(a_is_smaller, b, a) AS other"
    )
    entries = anchored.select("peer", "link", "value", "anchor")
    other_entries = entries.toDF("other", "link", "other_value", "other_anchor")
    joined = lookup_join(oriented_pairs, entries, ["peer"]).join(
        other_entries, ["other", "link"]
    )
    if not with_common_anchor:
        joined = joined.filter("link != anchor OR link != other_anchor")
    cooccurrences = joined.selectExpr(
        *("peer", "other", "value AS x", "other_value AS y"),
        *("double(NULL) AS x0", "double(NULL) AS y0", "false AS in_doubt"),
    )
    return _aggregate_cooccurrences(cooccurrences).drop("anchor_difference", "in_doubt")


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair ``a, b`` in both directions, as ``peer, neighbour``."""
    return pairs.selectExpr(
        "inline(array(struct(a AS peer, b AS neighbour), struct(b AS peer, a AS neighbour)))",
        "*",
    ).drop("a", "b")


def count_partners(pairs: DataFrame) -> DataFrame:
    """Count the pairs that each peer appears in, as ``peer, n_partners``."""
    return (
        symmetrize_pairs(pairs.select("a", "b"))
        .groupBy("peer")
        .agg(expr("count(*) AS n_partners"))
    )


def prefilter_by_peers(df: DataFrame, asked: DataFrame, *peer_cols: str) -> DataFrame:
    """Keep the rows where any of ``peer_cols`` may match a ``peer`` in ``asked``.

    A broadcast bitmap drops the other rows at the scan, before any shuffle. Peers share bits once
    they outnumber them, which can cause false positives but never false negatives.
    """
    word_index_expr = f"pmod(shiftright({{}}, 6), {MARK_WORDS})".format
    bit_expr = "shiftleft(1L, int({} & 63))".format
    bitmap = asked.groupBy(expr(word_index_expr("peer"))).agg(
        expr(f"bit_or({bit_expr('peer')})")
    )
    joined = df
    for col in peer_cols:
        words = broadcast(bitmap.toDF(f"{col}_word_no", f"{col}_word"))
        joined = joined.join(
            words, expr(f"{word_index_expr(col)} = {col}_word_no"), "left"
        )
    may_match = " OR ".join(
        f"coalesce({col}_word, 0) & {bit_expr(col)} != 0" for col in peer_cols
    )
    return joined.filter(may_match).select(df.columns)


def get_pairs_for_peers(asked: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the symmetrized pairs of the queried peers, possibly with a few false positives."""
    return prefilter_by_peers(symmetrize_pairs(pairs), asked, "peer")


def join_via_links(
    asked: DataFrame, members: DataFrame, pairs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each query to its link's ``members``, then look up their pairs with the queried peer."""
    joined = lookup_join(asked, members, ["link"])
    keyed = joined.selectExpr(
        "*", "least(peer, neighbour) AS a", "greatest(peer, neighbour) AS b"
    )
    return keyed.join(prefilter_by_peers(pairs, asked, "a", "b"), ["a", "b"], how).drop(
        "a", "b"
    )


def join_via_partners(asked: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each query to the partners of its peer, as ``neighbour``."""
    return lookup_join(asked, get_pairs_for_peers(asked, pairs), ["peer"])


def find_partners_on_link(
    asked: DataFrame, pairs: DataFrame, members: DataFrame
) -> DataFrame:
    """For each ``peer, link`` query, find the peer's partners among the link's members.

    ``members`` has ``neighbour, link``; its other columns and those of ``pairs`` are kept. Each
    query scans the shorter list, based on its ``link_size`` and ``n_partners``, and probes the
    other. The cost of querying a popular song is thus bounded by the user's number of partners.
    """
    is_small = expr("link_size <= n_partners")
    small_queries, large_queries = (
        asked.filter(cond).select("peer", "link") for cond in (is_small, ~is_small)
    )
    large_matches = join_via_partners(large_queries, pairs).join(
        members, ["neighbour", "link"]
    )
    return join_via_links(small_queries, members, pairs).unionByName(large_matches)


def lookup_keys(table: DataFrame, side: str) -> dict[str, str]:
    """Map the key columns of a link, peer, profile or pair table to sides, given peers' ``side``."""
    other_side = OTHER_SIDE[side]
    for keys in (
        {"link": other_side},
        {"peer": side},
        {"owner": side},
        {"a": side, "b": side},
    ):
        if set(keys) <= set(table.columns):
            return keys
    return {}
