"""Fast paths for *duos*: members whose profile (see ``hits``) is one hot link and an anchor.

If a fixed fraction of all users share the same two hot links, every pair of them overlaps on both,
and comparing all pairs takes quadratic time. Treating a duo's two values as a 2D point avoids this:

- Its similarity to a peer with both links decreases as the angle between their points grows. Duos
  are sorted by angle, and a query reads only the pages near its own angle.
- The rating difference between the peer and a duo is linear in the values, so one pre-aggregated
  total covers a whole group of duos.

Both give exactly the same results as pairwise comparison. The peer's profile may have any length.

*Duos* are rows of ``neighbour, link, profile``. *Probes* are rows of ``peer, link, via, value,
is_open``, one for each link ``via`` in the profile of a query's peer.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from playlore.operators import overlaps
from playlore.operators.joins import lookup_join
from playlore.operators.ranking import with_position
from playlore.scratch import materialize

# Duo page numbers start at this offset so that they never collide with those of other lists.
FIRST_PAGE = 1 << 62

_GROUP_KEY = ["link", "via", "anchor"]
_SECTOR_KEY = [*_GROUP_KEY, "level", "sector"]


def compute_double_count_corrections(probes: DataFrame, duos: DataFrame) -> DataFrame:
    """Return ``peer, link, n_items, total`` to add to per-link totals that count a duo twice."""
    groups = _duos_to_points(duos).groupBy(_GROUP_KEY)
    groups = groups.agg(
        expr("count(*) AS size"), expr("sum(value + anchor_value) AS total")
    )
    overcount = "(size * (value + anchor_value) - total) / 2"
    return _join_on_both_links(probes, groups).selectExpr(
        "peer", "link", "-size AS n_items", f"-{overcount} AS total"
    )


def plan_nearby_pages(
    probes: DataFrame, duos: DataFrame, resolution: float
) -> tuple[DataFrame, DataFrame]:
    """Return the pages that each probe must read and the page assigned to each duo.

    The pages read cover the probe's ``head`` nearest duos, including all ties.

    At level n the circle is divided into 2 ** n sectors. A probe uses the finest level at which its
    own sector holds ``head`` duos, all within one sector's width of it, and reads two more sectors
    on either side. The cosine of any other duo is lower than theirs by more than ``resolution``.
    """
    max_level = finest_level(resolution)
    page_size = overlaps.TILE_SIZE
    ranked_duos = with_position(
        _with_sector(_duos_to_points(duos), max_level),
        [*_GROUP_KEY, "sector", "neighbour"],
    )
    range_aggs = (expr("min(first) AS first"), expr("sum(size) AS size"))
    sectors = ranked_duos.selectExpr(
        *_GROUP_KEY, "sector", "position AS first", "1 AS size"
    )
    sectors = _explode_levels(
        sectors.groupBy(*_GROUP_KEY, "sector").agg(*range_aggs), max_level
    )
    sectors = materialize(sectors.groupBy(_SECTOR_KEY).agg(*range_aggs))
    groups = sectors.filter("level = 0").selectExpr(
        *_GROUP_KEY, "first AS start", "size AS n_duos"
    )

    probe_levels = _explode_levels(
        _with_sector(_join_on_both_links(probes, groups), max_level), max_level
    )
    probe_sectors = lookup_join(
        probe_levels.filter(f"level = 0 OR n_duos > {page_size}"), sectors, _SECTOR_KEY
    )
    probe_sectors = probe_sectors.filter("level = 0 OR size >= head").groupBy(
        "peer", *_GROUP_KEY, "start"
    )
    probe_sectors = probe_sectors.agg(
        expr("max(level) AS level"), expr("max_by(sector, level) AS sector")
    )
    nearby_sectors = "transform(sequence(sector - 2, sector + 2), n -> pmod(n, shiftleft(1L, level)))"
    scan_ranges = lookup_join(
        probe_sectors.withColumn("sector", explode(expr(nearby_sectors))),
        sectors,
        _SECTOR_KEY,
    )

    def build_page_expr(position: str) -> str:
        return (
            f"{FIRST_PAGE} + start + ({position} - start) DIV {page_size} * {page_size}"
        )

    pages = f"sequence({build_page_expr('first')}, {build_page_expr('first + size - 1')}, {page_size})"
    page_requests = scan_ranges.selectExpr(
        "peer", "link", "via", f"explode({pages}) AS page"
    ).distinct()
    page_assignments = lookup_join(ranked_duos, groups, _GROUP_KEY)
    page_assignments = page_assignments.selectExpr(
        "neighbour", "link", f"{build_page_expr('position')} AS page"
    )
    return materialize(page_requests), page_assignments


def finest_level(resolution: float) -> int:
    """Return the last level where cosines of one and two sector widths differ by over ``resolution``."""
    level, width = 2, math.pi / 4
    while math.cos(width) - math.cos(2 * width) > resolution:
        level, width = level + 1, width / 2
    return level


def _duos_to_points(duos: DataFrame) -> DataFrame:
    return duos.selectExpr(
        *("neighbour", "link", "profile[0].link AS via", "profile[0].value AS value"),
        *("profile[1].link AS anchor", "profile[1].value AS anchor_value"),
    )


def _join_on_both_links(probes: DataFrame, groups: DataFrame) -> DataFrame:
    """Join each query to the groups whose two links it shares, with its ``value, anchor_value``."""
    anchors = probes.selectExpr(
        "peer", "link", "via AS anchor", "value AS anchor_value"
    )
    hot_link_matches = lookup_join(probes.filter("is_open"), groups, ["link", "via"])
    return hot_link_matches.join(anchors, ["peer", "link", "anchor"])


def _with_sector(points: DataFrame, level: int) -> DataFrame:
    """Add each point's angular ``sector``, dropping zero vectors since they match nothing."""
    sector = (
        f"pmod(floor(atan2(value, anchor_value) / (2 * pi()) * {2**level}), {2**level})"
    )
    return points.filter("value != 0 OR anchor_value != 0").withColumn(
        "sector", expr(sector)
    )


def _explode_levels(df: DataFrame, max_level: int) -> DataFrame:
    """Repeat each row per ``level``, coarsening its ``sector`` from ``max_level`` to that level."""
    df = df.withColumn("level", expr(f"explode(sequence(0, {max_level}))"))
    return df.withColumn("sector", expr(f"shiftright(sector, {max_level} - level)"))
