"""Tests for the candidate pages and aggregates that replace pairwise comparison of two-link members."""

import math
import random
from collections import defaultdict

import pytest

from playlore.operators import duos, overlaps
from tests.support import assert_rows, collect_sorted_rows, table

LINK, HIT, ANCHOR = 9, 1, 2
RESOLUTION = 2e-7


def make_duos_df(spark, points):
    rows = [(n, LINK, [(HIT, x), (ANCHOR, y)]) for n, (x, y) in enumerate(points)]
    profile_type = "array<struct<link bigint, value double>>"
    return table(spark, rows, f"neighbour bigint, link bigint, profile {profile_type}")


def make_probes_df(spark, points, top_k=1, links=(HIT, ANCHOR)):
    rows = [
        (peer, LINK, via, value, via == HIT, top_k)
        for peer, point in enumerate(points)
        for via, value in zip(links, point)
    ]
    schema = "peer bigint, link bigint, via bigint, value double, is_open boolean, head bigint"
    return table(spark, rows, schema)


def cosine(a, b):
    return (a[0] * b[0] + a[1] * b[1]) / math.hypot(*a) / math.hypot(*b)


def test_pages_include_nearest_neighbours_and_ties_across_sector_boundaries(
    spark, monkeypatch
):
    monkeypatch.setattr(overlaps, "TILE_SIZE", 2)
    rng, top_k = random.Random(0), 4
    points = [(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(1500)]
    points += [(rng.gauss(0, 1e-3), side) for side in (-1.0, 1.0) for _ in range(40)]
    points += [(1.0, 1.0)] * 20 + [(0.0, -1.0), (-0.0, -1.0), (0.0, 0.0)]
    query_points = points[::7] + points[-3:]
    probes_df = make_probes_df(spark, query_points, top_k)
    probe_pages_df, member_pages_df = duos.plan_nearby_pages(
        probes_df, make_duos_df(spark, points), RESOLUTION
    )

    candidates = defaultdict(list)
    for peer, neighbour in collect_sorted_rows(
        probe_pages_df.join(member_pages_df, "page").select("peer", "neighbour")
    ):
        candidates[peer].append(neighbour)
    for peer, query_point in enumerate(query_points[:-1]):
        cosines = [cosine(query_point, point) for point in points[:-1]]
        threshold = sorted(cosines)[-top_k] - RESOLUTION
        assert {n for n, value in enumerate(cosines) if value >= threshold} <= set(
            candidates[peer]
        )
        assert len(set(candidates[peer])) == len(candidates[peer]) < len(points) / 8
    assert not candidates[len(query_points) - 1]


def test_double_count_correction_subtracts_mean_difference_once_per_member(spark):
    members_df = make_duos_df(spark, [(1.0, 2.0), (4.0, 0.0), (4.0, 0.0)])
    corrections_df = duos.compute_double_count_corrections(
        make_probes_df(spark, [(5.0, 3.0)]), members_df
    )
    assert_rows(corrections_df, [(0, LINK, -3, -(2.5 + 2 + 2))])
    unmatched_probes_df = make_probes_df(spark, [(5.0, 3.0)], links=(HIT, 7))
    assert duos.compute_double_count_corrections(
        unmatched_probes_df, members_df
    ).isEmpty()


@pytest.mark.parametrize("resolution", [2e-9, RESOLUTION, 1e-3])
def test_finest_level_keeps_cosine_gap_above_resolution(resolution):
    sector_width = 2 * math.pi / 2 ** duos.finest_level(resolution)
    gaps = [
        math.cos(angle) - math.cos(2 * angle)
        for angle in (sector_width, sector_width / 2)
    ]
    assert gaps[0] > resolution >= gaps[1]
