"""Tests for the memory usage and correctness of solving one factorisation block."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from playlore.operators import factor_blocks
from playlore.operators.ridge import ImplicitRidge, Ridge


def test_solve_block_does_not_duplicate_received_factors_in_memory():
    solver = Ridge(40, 0.1, 0, 2.0)
    items = np.arange(1, 150_001)
    zeros = np.zeros_like(items)
    users = items // 30 + 1
    cells = pa.record_batch(
        [zeros, users, zeros, items, zeros, np.sin(items)],
        ["block", *factor_blocks.CELL_KEYS, "rating"],
    )
    factor_messages = [
        factor_blocks._build_message(0, "sent", ids, solver.start(ids))
        for ids in np.split(items, 10)
    ]
    messages = [*factor_messages, *factor_blocks.pack_cells([cells])]
    tracemalloc.start()
    try:
        [result] = factor_blocks.HalfSweep(solver, "user", 1.0, 1, False).solve_block(
            iter(messages)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert set(np.frombuffer(result["ids"][0].as_py(), np.int64)) == set(users)
    assert peak_bytes < 2 * sum(message.nbytes for message in factor_messages)


@pytest.mark.parametrize("size", [1, 6, 7])
@pytest.mark.parametrize(
    "rule",
    [Ridge(6, 0.1, 0), Ridge(6, 0.1, 0, 2.0), ImplicitRidge(6, 0.1, 0, 2.0, 100.0)],
)
def test_direct_equations_match_aggregated_sums_for_few_ratings(rule, size):
    sample_normal = np.random.default_rng(size).normal
    fixed_factors = sample_normal(size=(5 * size, rule.width))
    previous_factors = sample_normal(size=(5, rule.width))
    ratings = sample_normal(size=5 * size)
    equations = rule.equations(fixed_factors, ratings, size)
    sums = rule.add_up(fixed_factors, ratings, np.full(5, size))
    for side in ("user", "item"):
        expected = rule.solve(side, sums, previous_factors, 1.5)
        assert rule.solve(side, equations, previous_factors, 1.5) == pytest.approx(
            expected, abs=1e-10
        )
        expected_change = rule.change(sums, previous_factors, expected)
        assert rule.change(equations, previous_factors, expected) == pytest.approx(
            expected_change
        )
