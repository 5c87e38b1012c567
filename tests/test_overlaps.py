import random
from collections import Counter
from itertools import combinations

import pytest

from playlore import scratch
from playlore.operators import overlaps
from tests.brute_force import profiles
from tests.samples import make_skewed_ratings
from tests.support import assert_rows, collect_sorted_rows, table

COLUMNS = ["a", "b", "n_common", "xy", "xx", "yy", "difference"]


def entries(spark, values: dict[tuple[int, int], float]):
    peer_sizes, link_sizes = (Counter(ids) for ids in zip(*values))
    rows = [
        (p, link, v, peer_sizes[p], link_sizes[link]) for (p, link), v in values.items()
    ]
    return table(
        spark,
        rows,
        "peer long, link long, value double, peer_size long, link_size long",
    )


def brute_force_overlaps(values) -> dict[tuple[int, int], tuple]:
    rows_by_pair = {}
    for (a, left), (b, right) in combinations(
        sorted(profiles(values, True).items()), 2
    ):
        if common := [(left[link], right[link]) for link in left.keys() & right.keys()]:
            terms = [(x * y, x * x, y * y, x - y) for x, y in common]
            rows_by_pair[a, b] = (a, b, len(common), *map(sum, zip(*terms)))
    return rows_by_pair


@pytest.fixture(scope="module")
def values():
    return {
        (int(u[1:]) + 1, int(i[1:]) + 1): v
        for (u, i), v in make_skewed_ratings(1).items()
    }


def test_small_tiles_generate_each_pair_exactly_once(spark, values):
    overlaps_df = overlaps.compute_all_overlaps(entries(spark, values), tile_size=4)
    assert_rows(overlaps_df.select(COLUMNS), brute_force_overlaps(values).values())


def test_anchored_overlaps_exclude_pairs_sharing_only_their_anchor(spark, values):
    anchored_df = overlaps.with_anchors(entries(spark, values))
    anchor_by_peer = dict(collect_sorted_rows(anchored_df.select("peer", "anchor")))
    expected = [
        row
        for (a, b), row in brute_force_overlaps(values).items()
        if row[2] > 1 or anchor_by_peer[a] != anchor_by_peer[b]
    ]
    assert len(expected) < len(brute_force_overlaps(values))
    assert_rows(
        overlaps.compute_anchored_overlaps(anchored_df, tile_size=4).select(COLUMNS),
        expected,
    )


def test_hot_item_alone_generates_no_pairs(spark):
    n_listeners = 200_000
    skewed_df = spark.range(n_listeners).selectExpr(
        "id AS peer",
        f"stack(2, 0L, {n_listeners}L, 1 + id DIV 2, 2L) AS (link, link_size)",
        "2D AS value",
    )
    overlaps_df = overlaps.compute_anchored_overlaps(overlaps.with_anchors(skewed_df))
    assert_rows(
        overlaps_df.groupBy("n_common", "xy").count(), [(2, 8.0, n_listeners // 2)]
    )


def test_candidate_search_returns_few_pairs_with_exact_sums(spark):
    rng, values = random.Random(5), {}
    for peer in range(1, 301):
        hot_links = [link for link in (1, 2, 3) if rng.random() < 0.9 - link / 10]
        for link in [*hot_links, rng.randrange(4, 200)]:
            values[peer, link] = rng.gauss(0, 1)
    exact_overlaps = brute_force_overlaps(values)

    candidates = overlaps.compute_candidate_overlaps(
        overlaps.with_anchors(entries(spark, values)), crowd_size=10
    )
    candidates = collect_sorted_rows(candidates.select(COLUMNS))

    assert_rows(candidates, {exact_overlaps[row[:2]] for row in candidates})
    assert len(values) < len(candidates) < 5 * len(values) < len(exact_overlaps) / 5
    long_tail_overlaps = brute_force_overlaps(
        {key: value for key, value in values.items() if key[1] > 3}
    )
    assert {pair for pair in long_tail_overlaps if exact_overlaps[pair][2] > 1} <= {
        row[:2] for row in candidates
    }


def test_aggregation_partitions_scale_with_cooccurrence_count(
    spark, values, monkeypatch
):
    expected = brute_force_overlaps(values).values()
    monkeypatch.setattr(
        overlaps, "ADDED_PER_TASK", sum(row[2] for row in expected) // 20
    )
    overlaps_df = overlaps.compute_all_overlaps(entries(spark, values)).select(COLUMNS)
    assert overlaps_df.rdd.getNumPartitions() == 20
    assert_rows(overlaps_df, expected)


def test_candidate_search_filters_pairs_without_join_after_aggregation(
    spark, values, monkeypatch
):
    anchored_df = overlaps.with_anchors(entries(spark, values))
    plans = []
    original_materialize = overlaps.materialize

    def spy_materialize(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(overlaps, "materialize", spy_materialize)
    overlaps.compute_candidate_overlaps(anchored_df, crowd_size=10)
    assert "Join" not in plans[-1].partition("HashAggregate")[0]


def test_candidate_search_recomputes_sums_in_passes_without_materializing_them(
    spark, values, monkeypatch
):
    anchored_df = overlaps.with_anchors(entries(spark, values))
    pairs_per_pass = []
    written_columns = set()
    single_pass_rows = collect_sorted_rows(
        overlaps.compute_candidate_overlaps(anchored_df, 10).selectExpr(
            *COLUMNS[:3], "2 * xy"
        )
    )
    original_overlaps_of = overlaps.overlaps_of
    original_write = scratch._write

    def spy_overlaps_of(pairs_df, *args):
        pairs_per_pass.append(pairs_df.count())
        return original_overlaps_of(pairs_df, *args)

    def spy_write(session, df, location):
        written_columns.update(df.columns)
        return original_write(session, df, location)

    monkeypatch.setattr(overlaps, "overlaps_of", spy_overlaps_of)
    monkeypatch.setattr(scratch, "_write", spy_write)
    monkeypatch.setattr(overlaps, "WALKED_PER_PASS", 120)
    assert_rows(
        overlaps.compute_candidate_overlaps(anchored_df, 10, ["2 * xy AS twice"]),
        single_pass_rows,
    )
    assert max(pairs_per_pass) < sum(pairs_per_pass)
    assert written_columns.isdisjoint(COLUMNS[3:])
