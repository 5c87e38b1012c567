"""Tests for exact and approximate vector search, checked against brute-force all-pairs scoring."""

from itertools import product

import numpy as np
import pytest

from playlore.llm import exact_search, queries
from playlore.llm.curve_search import (
    approximate_top_k,
    iter_window_candidates,
    compute_curve_positions,
    search_windows,
)
from playlore.llm.curves import hilbert_keys
from playlore.llm.exact_search import exact_top_k
from playlore.llm.vectors import prepare_search_input
from tests.llm.samples import (
    run_reference_sql,
    read_stored_rows,
    make_vectors_df,
    with_clashing_columns,
)
from tests.support import assert_rows, collect_sorted_rows

INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [np.nan, 1.0]),
    (93, [np.inf, 0.0]),
    (None, [9.0]),
]


def brute_force_search(query_rows, item_rows, k):
    for query_id, query in query_rows:
        candidates = [
            (vec_id, vector) for vec_id, vector in item_rows if vec_id != query_id
        ]
        scores = [
            (-sum(np.multiply(query, vector).tolist()), vec_id)
            for vec_id, vector in candidates
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def recall(actual, expected):
    pairs = [
        {(row[0], row[2]) for row in collect_sorted_rows(rows)}
        for rows in (actual, expected)
    ]
    assert len(pairs[0]) == len(pairs[1])
    return len(pairs[0] & pairs[1]) / len(pairs[1])


@pytest.mark.parametrize(
    "kind, bits, block_size", [("bigint", 2, 16), ("double", 8, None)]
)
def test_exact_search_handles_ties_and_duplicate_vectors(spark, kind, bits, block_size):
    rng = np.random.default_rng(0)
    vectors = (
        rng.integers(-3, 4, (300, 5)) if kind == "bigint" else rng.normal(size=(300, 5))
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors))
    input_dfs = (make_vectors_df(spark, side, kind) for side in (rows[::7], rows))
    assert_rows(
        exact_top_k(*input_dfs, 6, bits, block_size),
        brute_force_search(rows[::7], rows, 6),
    )


def test_rising_score_threshold_prunes_most_blocks_from_stored_bounds(
    spark, monkeypatch
):
    def spy_scan_in_rounds(*args):
        bounds = scan_in_rounds(*args)
        n_stored.append(bounds.count())
        return bounds

    scan_in_rounds = exact_search._scan_in_rounds
    n_stored = []
    monkeypatch.setattr(exact_search, "_scan_in_rounds", spy_scan_in_rounds)
    rows = list(enumerate(np.random.default_rng(4).normal(size=(256 * 16, 6))))
    query_rows = rows[::256]
    result = exact_top_k(
        make_vectors_df(spark, query_rows),
        make_vectors_df(spark, rows),
        3,
        block_size=16,
    )
    assert_rows(result, brute_force_search(query_rows, rows, 3))
    assert n_stored[0] < len(query_rows) * 256 / 4


def test_rounds_with_fewer_than_k_items_set_no_threshold(spark, monkeypatch):
    """Blocks this small also cover the case where a block replica receives no queries."""
    monkeypatch.setattr(exact_search, "FIRST_BLOCKS", 1)
    rows = [(vec_id, [vec_id % 4 - 2, vec_id % 3 - 1]) for vec_id in range(12)]
    vectors_df = make_vectors_df(spark, rows, "bigint")
    assert_rows(
        exact_top_k(vectors_df, vectors_df, 5, block_size=1),
        brute_force_search(rows, rows, 5),
    )


@pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])
def test_handles_edge_case_vectors_fewer_than_k_items_and_empty_input(spark, search):
    rows = [(1, [1.0, 2.0])] * 2 + [
        (2, [3.0]),
        (3, [-1.0, 0.5]),
        (4, [0.0, 0.0]),
        (5, []),
    ]
    valid_rows = [(1, [1.0, 2.0]), (2, [3.0, 0.0]), (3, [-1.0, 0.5])]
    if search is exact_top_k:
        valid_rows += [(4, [0.0, 0.0]), (5, [0.0, 0.0])]
    vectors_df = with_clashing_columns(make_vectors_df(spark, rows + INVALID_VECTORS))
    assert_rows(
        search(vectors_df, vectors_df, 10),
        brute_force_search(valid_rows, valid_rows, 10),
    )
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, rows[:1])
    assert (
        search(empty_df, vectors_df, 3).count()
        == search(single_row_df, single_row_df, 3).count()
        == 0
    )


@pytest.mark.parametrize("n_axes, bits", [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=n_axes)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_generalises_beyond_probe_queries_with_varying_norms(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2400, 12)) * rng.uniform(0.2, 3, (2400, 1))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors))
    input_dfs = (make_vectors_df(spark, side) for side in (rows[::10], rows))
    result = approximate_top_k(*input_dfs, 10, n_probes=100)
    assert recall(result, brute_force_search(rows[::10], rows, 10)) >= 0.9


def test_narrow_windows_keep_recall_on_clustered_vectors_with_replicated_pages(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(100, 16)).repeat(10, axis=0) + rng.normal(
        0, 0.05, (1000, 16)
    )
    rows = list(enumerate(vectors / np.linalg.norm(vectors, axis=1, keepdims=True)))
    search_input = prepare_search_input(
        make_vectors_df(spark, rows[:60]), make_vectors_df(spark, rows), 5
    )
    result = search_windows(
        search_input,
        compute_curve_positions(search_input, 4, seed=0),
        reach=10,
        max_rows=4,
    )
    assert recall(result, brute_force_search(rows[:60], rows, 5)) >= 0.95


def test_merged_windows_contain_each_item_within_radius_once():
    rng = np.random.default_rng(3)
    item_positions = np.stack([rng.permutation(200) for _ in range(4)], axis=1)[:120]
    query_positions = rng.integers(0, 201, (30, 4))
    for query_position, candidates in zip(
        query_positions,
        iter_window_candidates(query_positions, item_positions, 25),
        strict=True,
    ):
        assert candidates.tolist() == [
            i
            for i, position in enumerate(item_positions)
            if abs(position - query_position).min() <= 25
        ]


def test_approximate_search_breaks_ties_by_smallest_id(spark):
    item_rows = [(vec_id, [1.0, float(vec_id % 3)]) for vec_id in (9, 4, 7, 2, 8)] + [
        (1, [0.5, 0.0])
    ]
    query_df = make_vectors_df(spark, [(4, [2.0, 0.0])])
    result = approximate_top_k(query_df, make_vectors_df(spark, item_rows), 3)
    assert_rows(result, [(4, 1, 2, 2.0), (4, 2, 7, 2.0), (4, 3, 8, 2.0)])


def test_exact_and_approximate_queries_on_sample_vectors(spark, tiny_tables):
    expected = run_reference_sql(tiny_tables, queries.EXACT_NEIGHBOURS_SQL)
    assert_rows(queries.exact_neighbours(spark, tiny_tables), expected)

    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_stored_rows(tiny_tables, "embeddings")
    ]
    neighbours = collect_sorted_rows(queries.approximate_neighbours(spark, tiny_tables))
    assert (
        recall(
            neighbours,
            brute_force_search([row for row in rows if row[0] % 20 == 0], rows, 20),
        )
        >= 0.9
    )
    vectors_by_id = dict(rows)
    for query_id, _, vec_id, score in neighbours:
        assert score == pytest.approx(
            np.dot(vectors_by_id[query_id], vectors_by_id[vec_id]), 1e-12
        )
