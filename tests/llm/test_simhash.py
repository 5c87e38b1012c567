"""Tests for SimHash near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise

import pytest
from xxhash import xxh64_intdigest

from playlore.llm import queries
from playlore.llm.components import connected_components
from playlore.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_stored_rows,
    make_texts_df,
    with_clashing_columns,
)
from tests.support import assert_rows, collect_sorted_rows, table


def simhash(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, min(len(words), 1)))
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize("max_distance, bundle_size", [(3, 4), (1, 512), (4, 512)])
def test_edges_yield_same_components_as_brute_force(spark, max_distance, bundle_size):
    rng = random.Random(max_distance)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(5))]
    for _ in range(500):
        bits = rng.sample(range(rng.choice([14, 64])), rng.randint(0, 5))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bits))
    values = list(map(signed, values))
    fingerprints_df = table(spark, zip(values), "fingerprint bigint")
    edges = collect_sorted_rows(
        find_near_duplicate_edges(fingerprints_df, max_distance, bundle_size)
    )
    close_pairs = [
        pair
        for pair in combinations(values, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert find_component_roots(values, edges) == find_component_roots(
        values, close_pairs
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(100, 300)),
        (7, 7),
        (900, 901),
    ] * 2
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    components_df = connected_components(table(spark, edges, "a bigint, b bigint"))
    assert_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 20_000)
    short_text = generate_text(2, 50)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (21, long_text),
        (20, f"{long_text.upper()} more"),
        (None, long_text),
    ]
    rows += [
        (30, short_text),
        (30, short_text),
        (30, generate_text(3, 50)),
        (None, generate_text(4, 50)),
    ]
    docs_df = with_clashing_columns(make_texts_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        rows[0],
        *rows[4 : len(EDGE_CASE_TEXTS)],
        (20, f"{long_text.upper()} more"),
        *rows[-3:],
    ]
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)

    group_ids = [
        0,
        0,
        0,
        0,
        *range(4, len(EDGE_CASE_TEXTS)),
        20,
        20,
        20,
        30,
        30,
        30,
        None,
    ]
    groups = [
        (doc_id, signed(simhash(text)), group_id)
        for (doc_id, text), group_id in zip(rows, group_ids)
    ]
    assert_rows(find_near_duplicate_groups(docs_df), groups)


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_texts_df(spark, [])).count() == 0


def test_near_duplicates_query_matches_brute_force(spark, tiny_tables):
    hashes = {
        doc["doc_id"]: simhash(doc["text"])
        for doc in read_stored_rows(tiny_tables, "documents")
    }
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if hamming_distance(hashes[a], hashes[b]) <= 3
    ]
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", root)
        for doc_id, root in find_component_roots(hashes, edges).items()
    ]
    assert_rows(queries.near_duplicates(spark, tiny_tables), expected)


def test_fingerprint_is_independent_of_chunk_size(spark, monkeypatch):
    monkeypatch.setattr("playlore.llm.simhash.STRETCH_BYTES", 5)
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(n, n) + " " * 9 for n in range(1, 12))]
        )
    )
    fingerprints_df = make_texts_df(spark, rows).select("doc_id", fingerprint("text"))
    assert_rows(
        fingerprints_df, [(doc_id, signed(simhash(text))) for doc_id, text in rows]
    )
