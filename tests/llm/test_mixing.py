"""Tests for source mixing: targets, exact word budgets, full epochs and determinism."""

from collections import Counter
from itertools import cycle

import pytest

from playlore.llm import queries
from playlore.llm.mixing import plan_mix, compute_corpus_sizes
from playlore.llm.prefix_sums import with_prefix_sums
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, collect_sorted_rows, settings, table

SCHEMA = "doc_id bigint, source string, text string"


def size(text):
    return len((text or "").encode().split())


def compute_expected_targets(rows):
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += size(text)
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), cycle([5, 2, 1])))
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        rate = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights[s] for s in uncapped
        )
        newly_capped = {
            s: 2 * sizes[s] for s in uncapped if rate * weights[s] > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | {s: rate * weights[s] for s in uncapped}
        capped |= newly_capped


def check_allocation(allocation, rows):
    targets = compute_expected_targets(rows)
    allocated_counts = Counter()
    assert_rows(
        [row[:2] for row in allocation],
        [(doc_id, size(text)) for doc_id, _, text in rows],
    )
    for _, n_words, source_size, target, n_allocated, source in allocation:
        assert target == pytest.approx(targets[source])
        epochs = int(target + 0.5) // max(source_size, 1)
        assert epochs * n_words <= n_allocated <= min(epochs + 1, 2) * n_words
        allocated_counts[source] += n_allocated
    assert all(
        abs(allocated_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )
    return allocated_counts


def test_output_word_counts_match_budgets_exactly(spark):
    sources = ["hot", "hot", "hot", "Z", "é", "￿", "🙂", None, ""]
    rows = [
        (doc_id, sources[doc_id % 9], generate_text(doc_id, 1 + doc_id % 37))
        for doc_id in range(300)
    ]
    rows += [(None, "odd", text) for text in EDGE_CASE_TEXTS] + [(1, "blank", None)]
    rows += [(400, "long", generate_text(0, 20_000))]
    docs = with_clashing_columns(table(spark, rows, SCHEMA))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mix = queries.plan_standard_mix(docs)
    allocated_counts = check_allocation(collect_sorted_rows(mix.allocation()), rows)
    assert_rows(
        queries.plan_standard_mix(docs.repartition(3)).allocation(), mix.allocation()
    )

    mixed_df = mix.apply(docs)
    actual_counts = Counter()
    assert mixed_df.columns == [*docs.columns, "epoch"]
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()
    for doc_id, source, text in collect_sorted_rows(
        mixed_df.select("doc_id", "source", "text")
    ):
        actual_counts[source] += size(text)
        assert any(
            doc_id == input_id and (full_text or "").startswith(text)
            for input_id, _, full_text in rows
        )
    assert actual_counts == +allocated_counts


def test_duplicates_are_truncated_equally_and_unweighted_sources_are_excluded(spark):
    docs = table(spark, [(1, "a", "v w x y z")] * 2 + [(2, "b", "p q r s")], SCHEMA)
    weights = table(spark, [("a", 1.0)], "source string, weight double")
    mix = plan_mix(compute_corpus_sizes(docs), weights, volume=0.5, max_epochs=1)
    assert_rows(mix.allocation().select("doc_id", "taken"), [(1, 3), (1, 3), (2, 0)])
    assert_rows(mix.apply(docs), [(1, "a", "v w x", 0)] * 2)


def test_empty_input_returns_empty_output(spark):
    mix = queries.plan_standard_mix(empty_df := table(spark, [], SCHEMA))
    assert mix.allocation().count() == mix.apply(empty_df).count() == 0


def test_prefix_sums_carry_across_range_partitions(spark):
    rows = [(None if key % 5 == 0 else "hot", key, key % 7) for key in range(200)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = with_prefix_sums(
            table(spark, rows, "g string, k int, v int"), "g", ["k"], ["v"]
        )
    expected = [
        (g, k, v, sum(x for h, j, x in rows if h == g and j < k)) for g, k, v in rows
    ]
    assert_rows(result, expected)


def test_query_meets_targets_on_sample_documents(spark, tiny_tables):
    rows = [
        (d["doc_id"], d["source"], d["text"])
        for d in read_stored_rows(tiny_tables, "documents")
    ]
    check_allocation(collect_sorted_rows(queries.source_mix(spark, tiny_tables)), rows)
