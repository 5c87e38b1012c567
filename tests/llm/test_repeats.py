"""Tests for repeated passage removal, checked against brute-force sliding-window counts."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest

from playlore.llm import anchors, matches, queries, repeats, suffix_index
from playlore.llm.repeats import remove_spans, remove_repeats
from playlore.llm.suffix_index import SuffixIndex
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_stored_rows,
    make_texts_df,
    with_clashing_columns,
)
from tests.support import assert_rows, stopped_before_commit

COLUMNS = [
    "doc_id",
    "n_bytes",
    "n_removed",
    "n_spans",
    "n_repeated",
    "longest_repeat",
    "kept",
]


def mark_repeated_bytes(texts, length):
    window_counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    for text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
        yield mask


def brute_force_repeats(rows, length, report_length=None):
    texts = [(text or "").encode() for _, text in rows]
    mask_pairs = zip(
        mark_repeated_bytes(texts, length),
        mark_repeated_bytes(texts, report_length or length),
    )
    for (doc_id, _), text, masks in zip(rows, texts, mask_pairs):
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, masks[0]) if not is_removed
        )
        removed_lengths, repeat_lengths = (
            [len(list(run)) for flag, run in groupby(mask) if flag] for mask in masks
        )
        yield doc_id, len(text), sum(removed_lengths), len(removed_lengths), sum(
            repeat_lengths
        ), max(repeat_lengths, default=0), kept_bytes


def test_removes_repeated_passages_and_handles_edge_cases(spark):
    at_threshold = generate_text(1, 20)[:40]
    too_short = generate_text(2, 20)[:39]
    repeated = generate_text(3, 15)
    texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{too_short}>",
        f"[{too_short}]",
        f"1{repeated}2{repeated}3",
    ]
    texts += [
        f"é{generate_text(4, 20)}ä",
        f"ĩ{generate_text(4, 20)}ö",
        generate_text(5, 30_000) + repeated,
        *EDGE_CASE_TEXTS,
    ]
    split_passage = generate_text(6, 12)
    rows = [
        *enumerate(texts),
        (50, split_passage[:30]),
        (51, split_passage[30:60]),
        (52, split_passage),
    ]
    rows += [
        (None, generate_text(7, 30)),
        (None, at_threshold),
        (60, generate_text(8, 30)),
        (60, generate_text(8, 30)),
    ]
    rows += [(61, generate_text(9, 30)), (61, repeated)]
    docs = with_clashing_columns(make_texts_df(spark, rows))
    result = remove_repeats(docs, min_length=40, n_batches=2).toArrow()
    assert_rows(result.select(COLUMNS), brute_force_repeats(rows, 40))
    assert result.column_names == docs.columns + COLUMNS[1:]
    text_by_id = dict(zip(result["doc_id"].to_pylist(), result["text"].to_pylist()))
    assert [text_by_id[doc_id] for doc_id in (0, 4, 5, 8)] == ["<>", "123", "", None]


def test_levels_merge_geometrically_and_common_prefixes_resolve_iteratively(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(matches, "GROUP_SIZE", 16)
    monkeypatch.setattr(suffix_index, "MAX_FETCHED_IDS", 60)
    monkeypatch.setattr(repeats, "MAX_BROADCAST_KEYS", 10)
    rng = random.Random(0)
    shared_text = generate_text(0, 12)

    def generate_noise():
        return "".join(rng.choices("ab\0", k=rng.randint(0, 40)))

    rows = [
        (
            doc_id,
            generate_noise()
            + shared_text[: rng.choice([14, 17, 60])]
            + generate_noise(),
        )
        for doc_id in range(150)
    ]
    level_sizes = []
    for start in range(0, 150, 50):
        index = SuffixIndex(
            spark, [20, 27], str(tmp_path / "an index"), depth=4, n_buckets=3
        )
        index.add(make_texts_df(spark, rows[start : start + 50]))
        level_sizes.append([level.n_batches for level in index.levels])
    assert level_sizes == [[1], [2], [2, 1]]
    assert spark.catalog.listTables(pattern="suffix_index_*") == []

    older_df, newer_df = (level.entries for level in index.levels)
    plan = (
        older_df.join(newer_df.hint("merge"), "prefix")
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "Exchange" not in plan.toString()

    for length in index.lengths:
        result = remove_spans(make_texts_df(spark, rows), index.spans, length)
        assert_rows(result.select(COLUMNS), brute_force_repeats(rows, length, 20))


def test_incremental_add_reads_only_matching_documents_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    boilerplate = generate_text(1000, 40)
    old_rows = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(200)] + [
        (doc_id, boilerplate) for doc_id in range(200, 300)
    ]
    new_rows = [
        (300, f"{generate_text(300, 50)} {old_rows[7][1]}"),
        (301, boilerplate),
        (302, generate_text(302, 60)),
        old_rows[9],
    ]
    SuffixIndex(spark, [100], str(tmp_path)).add(
        make_texts_df(spark, old_rows), name="old"
    )
    read_ids = []

    def spy_extend_matches(positions, chunk_dfs, *args):
        read_ids.extend(
            row.key_id for indexed_df in chunk_dfs[1:] for row in indexed_df.collect()
        )
        return matches.extend_matches(positions, chunk_dfs, *args)

    index = SuffixIndex(spark, [100], str(tmp_path))
    with stopped_before_commit():
        index.add(make_texts_df(spark, new_rows), name="new")
    monkeypatch.setattr(suffix_index, "extend_matches", spy_extend_matches)
    for _ in range(2):
        index.add(make_texts_df(spark, new_rows), name="new")
    *copied_ids, boilerplate_id = sorted(read_ids)
    assert copied_ids == [7, 9] and 200 <= boilerplate_id < 300
    result = remove_spans(make_texts_df(spark, old_rows + new_rows), index.spans)
    assert_rows(result.select(COLUMNS), brute_force_repeats(old_rows + new_rows, 100))


def test_removes_periodic_runs_and_passages_across_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(anchors, "SLAB_BYTES", 100)
    rng = random.Random(1)
    passage = generate_text(0, 100)

    def generate_fragment():
        unit = "".join(rng.choices("abc- é", k=rng.choice([1, 1, 2, 3, 7, 25, 60])))
        start = rng.randrange(300)
        size = rng.choice([5, 29, 30, 31, 44, 45, 46, 47, 150, 500])
        return rng.choice(
            [unit * 500, passage[start:], generate_text(rng.random(), 9)]
        )[:size]

    rows = [
        (doc_id, "".join(generate_fragment() for _ in range(rng.randint(1, 6))))
        for doc_id in range(60)
    ]
    result = remove_repeats(
        make_texts_df(spark, rows), 45, n_batches=1, report_length=30
    )
    assert_rows(result.select(COLUMNS), brute_force_repeats(rows, 45, 30))


@pytest.mark.parametrize("unit", [b"a", b"- ", b"a" * 300 + b"b"])
def test_periodic_chunk_samples_only_one_period_and_its_boundaries(unit):
    periodic_data = unit * (60_000 // len(unit))
    chunk = dict(key_id=[1], key_hash=[1], offset=[0], data=[periodic_data], copies=[1])
    suffixes, runs = anchors.sample_slabs([pa.record_batch(chunk)], [400], 48, 1 << 16)
    assert len(runs) == 1 and len(suffixes) <= len(unit) + 2


def test_multi_megabyte_periodic_runs_are_fully_removed(spark):
    size = 8 << 20
    docs = make_texts_df(spark, [(1, "a" * size), (2, "<" + "- " * (size // 2) + ">")])
    result = remove_repeats(docs, n_batches=1, report_length=250).select(COLUMNS)
    single_span_stats = (size, 1, size, size)
    assert_rows(
        result,
        [(1, size, *single_span_stats, b""), (2, size + 2, *single_span_stats, b"<>")],
    )


def test_empty_input_returns_empty_output_and_zero_length_raises(spark):
    assert remove_repeats(make_texts_df(spark, []), n_batches=2).count() == 0
    with pytest.raises(ValueError):
        SuffixIndex(spark, lengths=[0])


def test_query_matches_brute_force_on_sample_documents(spark, tiny_tables):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_stored_rows(tiny_tables, "documents")
    ]
    expected = [
        (*row[:4], hashlib.sha256(kept_bytes).hexdigest(), *row[4:], row[4] > 0)
        for *row, kept_bytes in brute_force_repeats(rows, 400, 250)
    ]
    assert_rows(queries.repeated_passages(spark, tiny_tables), expected)
