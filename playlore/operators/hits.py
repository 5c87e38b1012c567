"""Exact overlaps without a quadratic pair table, for data where many peers share several links.

Anchors (see ``overlaps``) exclude one large link per peer from pair generation. A link that is
still open (not the anchor) for more than ``MAX_PAIRED`` peers is a *hot link*, or *hit*, and the
peers that have it are its *fans*. Hot links generate no pairs, so at most ``MAX_PAIRED`` pairs are
stored per entry. A pair generated by a smaller link has its hot links added, so its sums are exact.

All other pairs share only hot links or an anchor. Their sums can be derived from the two
*profiles*: each peer's values on its hot links and its anchor, sorted by ascending link size. These
sums are never stored; ``hit_index`` computes them on demand for each query.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, size, struct, try_divide

from playlore.operators import overlaps
from playlore.operators.joins import lookup_join
from playlore.scratch import (
    materialize_and_clean_up,
    materialize,
    materialize_compactly,
)

MAX_PAIRED = 1024

# Aggregate expression that builds a profile from one peer's entries.
PROFILE = """transform(
    sort_array(collect_list(struct(link_size, link, value))),
    entry -> struct(entry.link AS link, entry.value AS value))"""
# Two profiles can share more than one link only if both satisfy this predicate.
HAS_OPEN_HIT = "size(profile) > 1"


class Overlaps(NamedTuple):
    """The stored pairs, plus ``owner, profile, is_fan`` rows if there are any hot links."""

    pairs: DataFrame
    profiles: DataFrame | None

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The tables that a model must persist in addition to the pairs."""
        return {} if self.profiles is None else {"profiles": self.profiles}


def compute_bounded_overlaps(
    anchored: DataFrame, columns: Sequence[str], min_common: int = 1
) -> Overlaps:
    """Run ``overlaps.compute_anchored_overlaps``, omitting pairs generated only by hot links.

    Stores ``a, b`` and the SQL expressions in ``columns`` for pairs with at least ``min_common``
    shared links. The expressions may reference the sums and ``implied_deviation``: the mean of
    x - y over the links that the two profiles share, if any.
    """
    link_sizes = materialize(overlaps.count_unanchored_per_link(anchored))
    is_hot = col("open_size") > MAX_PAIRED
    has_min_support = col("n_common") >= min_common
    hot_links = link_sizes.filter(is_hot).select("link", "open_size")

    def compute_pair_sums(hot_entries: DataFrame | None) -> DataFrame:
        sums = overlaps.compute_anchored_overlaps(
            anchored,
            links=link_sizes.filter(~is_hot),
            unpaired=hot_entries,
            small_size=MAX_PAIRED,
        )
        return sums.withColumn("implied_deviation", col("anchor_difference"))

    def finalise_pairs(sums: DataFrame) -> DataFrame:
        return sums.filter(has_min_support).selectExpr("a", "b", *columns)

    if hot_links.isEmpty():
        return Overlaps(
            materialize_compactly(finalise_pairs(compute_pair_sums(None))), None
        )

    profile_entries = lookup_join(anchored, hot_links, ["link"], "left")
    profile_entries = materialize(
        profile_entries.filter("open_size IS NOT NULL OR link = anchor")
    )
    profiles = profile_entries.groupBy(col("peer").alias("owner")).agg(
        expr(f"{PROFILE} AS profile"), expr("count(open_size) > 0 AS is_fan")
    )
    profiles, hot_entries = materialize(profiles), profile_entries.filter(
        "open_size IS NOT NULL"
    )

    # Only the few pairs that may share a hot link keep their sums and are reshuffled and rewritten.
    partial_expr = "if(in_doubt, struct(n_common, xy, xx, yy, difference, anchor_difference), NULL)"
    sums = compute_pair_sums(hot_entries).filter(col("in_doubt") | has_min_support)
    staged_pairs = sums.selectExpr(
        "a", "b", *columns, "in_doubt", f"{partial_expr} AS partial"
    )
    staged_pairs = materialize_compactly(staged_pairs)
    pairs = staged_pairs.filter("NOT in_doubt").drop("in_doubt", "partial")
    partial_sums = staged_pairs.filter("in_doubt").select("a", "b", "partial.*")

    def complete_partial_sums() -> DataFrame:
        return finalise_pairs(
            _add_hot_link_overlaps(materialize(partial_sums), hot_entries, profiles)
        )

    if not partial_sums.isEmpty():
        pairs = pairs.unionByName(
            materialize_and_clean_up(anchored.sparkSession, complete_partial_sums)
        )
    return Overlaps(pairs, profiles)


def _add_hot_link_overlaps(
    sums: DataFrame, hot_entries: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Add each pair's overlap on ``hot_entries`` to its partial sums."""
    profile_sizes = profiles.filter("is_fan").select("owner", size("profile"))
    pairs = overlaps.with_smaller_peer(sums, profile_sizes)
    hot_sums = overlaps.overlaps_of(pairs, hot_entries, with_common_anchor=False)
    sum_cols = hot_sums.drop("a", "b").columns
    joined = sums.join(
        hot_sums.select("a", "b", struct(*sum_cols).alias("more")), ["a", "b"], "left"
    )
    updated_cols = {
        name: expr(f"{name} + coalesce(more.{name}, 0)") for name in sum_cols
    }
    updated_cols["implied_deviation"] = try_divide(
        expr("coalesce(anchor_difference, 0) + coalesce(more.difference, 0)"),
        expr("int(anchor_difference IS NOT NULL) + coalesce(more.n_common, 0)"),
    )
    return joined.withColumns(updated_cols)


def split_by_fan_status(
    asked: DataFrame, profiles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows by whether their ``peer`` is a fan. All pairs of non-fans are generated."""
    fans = _select_fans(profiles)
    return tuple(
        materialize(lookup_join(asked, fans, ["peer"], how)) for how in ("semi", "anti")
    )


def get_required_profile_owners(
    asked: DataFrame, members: DataFrame, peer_profiles: DataFrame
) -> DataFrame:
    """Return each ``owner`` whose profile is needed to answer the ``peer, link`` queries.

    These are the querying peers in ``peer_profiles``, and the ``members`` of any link that a fan
    queries.
    """
    links = (
        lookup_join(asked, _select_fans(peer_profiles), ["peer"], "semi")
        .select("link")
        .distinct()
    )
    candidates = lookup_join(members, materialize(links), ["link"], "semi")
    return (
        peer_profiles.select("owner").union(candidates.select("neighbour")).distinct()
    )


def _select_fans(profiles: DataFrame) -> DataFrame:
    return profiles.filter("is_fan").selectExpr("owner AS peer")
