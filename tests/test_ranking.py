import random

import pytest
from pyspark.sql.functions import col, desc

from playlore.operators import ranking
from tests.support import assert_rows, settings, table

GROUP_SIZES = {"hot": 300, "middling": 20, "single": 1}


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def entries(spark):
    rows = [
        (key, -rank) for key, size in GROUP_SIZES.items() for rank in range(1, size + 1)
    ]
    random.Random(0).shuffle(rows)
    return table(spark, rows, "key string, bound bigint")


@pytest.fixture
def lists(entries):
    return entries.withColumn("rank", -col("bound"))


def test_positions_have_no_gaps_across_partitions(entries):
    sorted_rows = sorted(
        map(tuple, entries.collect()), key=lambda row: (-row[1], row[0])
    )
    expected = [(*row, position) for position, row in enumerate(sorted_rows, 1)]
    assert_rows(ranking.with_position(entries, [desc("bound"), "key"]), expected)
    assert_rows(ranking.top_rows(entries, [desc("bound"), "key"], 7), expected[:7])


def test_with_position_handles_empty_input(entries):
    assert ranking.with_position(entries.filter("bound > 0"), ["bound"]).isEmpty()


def test_text_is_ordered_by_code_point(spark):
    texts = ["", " a", "Z", "a", "é", "\uff5e", "\U0001f3b5"]
    reversed_df = table(spark, [(text,) for text in reversed(texts)], "text string")
    assert_rows(ranking.with_position(reversed_df, ["text"]), zip(texts, range(1, 8)))


def test_ranks_are_consecutive_when_key_spans_partitions(entries, lists):
    assert_rows(ranking.with_rank(entries, ["key"], [desc("bound")]), lists)


@pytest.mark.parametrize("salt_by", [None, "reader"])
def test_join_list_prefixes_returns_requested_depth(spark, lists, salt_by):
    requests = [
        (n, key, depth)
        for n, depth in enumerate([0, 1, 8, 9, 70, 999])
        for key in GROUP_SIZES
    ]
    requests_df = table(
        spark, [*requests, (9, "absent", 5)], "reader int, key string, depth bigint"
    )
    prefixes_df = ranking.join_list_prefixes(
        requests_df, lists, ["key"], salt_by=salt_by
    )
    assert_rows(
        prefixes_df.select("reader", "key", "rank"),
        [
            (n, key, rank + 1)
            for n, key, depth in requests
            for rank in range(min(depth, GROUP_SIZES[key]))
        ],
    )


def test_pruning_depth_covers_threshold_with_less_than_twice_the_required_entries(
    spark, lists
):
    requests_df = table(
        spark,
        [("hot", -min_depth) for min_depth in range(301)],
        "key string, bar bigint",
    )
    for row in ranking.with_pruning_depth(requests_df, lists, ["key"]).collect():
        assert -row.bar <= row.depth <= max(-2 * row.bar - 1, 0)


def test_join_first_unseen_skips_seen_entries(spark):
    entries = [
        (key, rank) for key, size in GROUP_SIZES.items() for rank in range(1, size + 1)
    ]
    requests = [
        (1, "hot", []),
        (2, "hot", [250, 3, 1]),
        (3, "single", []),
        (4, "single", [1]),
    ]
    unseen_df = ranking.join_first_unseen(
        table(spark, requests, "reader int, key string, seen array<bigint>"),
        table(spark, entries, "key string, rank bigint"),
        ["key"],
        2,
    )
    expected = [(1, 1, 1), (1, 2, 2), (2, 1, 2), (2, 2, 4), (3, 1, 1)]
    assert_rows(unseen_df.select("reader", "position", "rank"), expected)
