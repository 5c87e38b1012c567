"""Extend anchors with equal prefixes to exact long matches.

See ``anchors`` for terminology. Contexts that share a prefix are compared byte by byte to find the
longest of the given lengths at which each window repeats. Hashes are only used to select anchors
and partition rows, so a hash collision cannot produce a false match.

Contexts with a frequent prefix are salted into groups of bounded size. Each group reports its own
repeats and passes deduplicated contexts to the next round. If many distinct contexts remain, they
are split into narrower lead ranges, whose windows share more bytes and so spread over more groups.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, when

from playlore.llm import anchors
from playlore.llm.anchors import PLACE, PLACE_SCHEMA, SLAB_KEY, merge_ranges
from playlore.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    sliding_windows,
)
from playlore.llm.corpus import DOC_KEY
from playlore.operators.joins import spread
from playlore.scratch import materialize_and_clean_up, materialize

# Approximate number of contexts with the same prefix that are compared at once.
GROUP_SIZE = 1024
# The bytes from ``start`` to ``stop`` are covered by repeated substrings of the given ``length``.
SPAN_SCHEMA = "key_id bigint, key_hash int, length int, start int, stop int"

# Each additional round splits the contexts of a skewed prefix into this many lead ranges.
_FAN_OUT = 8
_CONTEXTS_AT_ONCE = 8192
# A context is compared at its ``length``, or at every length if that is 0.
_CONTEXT = [*PLACE, "key", "is_stored", "length", "context"]
_CONTEXT_SCHEMA = (
    f"{PLACE_SCHEMA}, key bigint, is_stored boolean, length int, context binary"
)


def extend_matches(
    positions: DataFrame, slabs: Sequence[DataFrame], lengths: Sequence[int], depth: int
) -> tuple[DataFrame, DataFrame]:
    """Compare anchor positions with the same ``key`` (prefix hash), reading only their slabs.

    Returns ``PLACE, length`` for repeated windows and ``PLACE, key`` for the representatives:
    positions whose context, within their group, matches neither another representative nor a
    position with ``is_stored`` set. Later texts only need to be compared with representatives.
    """
    spark = positions.sparkSession
    band_width = min(lengths) - depth + 1
    contexts = _fetch_contexts(positions, slabs, max(lengths))
    keys = positions
    rounds = []
    while not rounds or not contexts.isEmpty():
        # The first round only deduplicates, which is usually enough for a frequent prefix.
        if len(rounds) > 1:
            band_width = -(-band_width // _FAN_OUT)
            contexts = keys = _narrow_contexts(contexts, lengths, band_width)
        rounds.append(
            materialize_and_clean_up(
                spark, partial(_compare_round, contexts, keys, lengths)
            )
        )
        contexts = keys = rounds[-1].filter("context IS NOT NULL")
    repeats = (
        reduce(DataFrame.union, rounds).filter("is_repeat").select(*PLACE, "length")
    )
    return repeats, rounds[0].filter("NOT is_repeat AND NOT is_stored").select(
        *PLACE, "key"
    )


def merge_repeat_spans(repeats: DataFrame) -> DataFrame:
    """Convert ``PLACE, length`` to ``SPAN_SCHEMA``, merging overlapping or adjacent spans per slab."""
    spans = repeats.selectExpr(
        *DOC_KEY,
        "length",
        "anchor - most_lead AS start",
        "anchor - least_lead + length AS stop",
    )
    by_slab = spread(spans, [*DOC_KEY, expr(f"start DIV {anchors.SLAB_BYTES}")])
    return by_slab.sortWithinPartitions(*DOC_KEY, "length", "start").mapInArrow(
        _merge, SPAN_SCHEMA
    )


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *keys, start, stop = (column.to_numpy() for column in batch.columns)
        group_ids = np.any([key != np.roll(key, 1) for key in keys], axis=0).cumsum()
        first_idx, stops = merge_ranges(group_ids, start, stop)
        yield batch.drop_columns("stop").take(first_idx).append_column(
            "stop", pa.array(stops)
        )


def _fetch_contexts(
    positions: DataFrame, slabs: Sequence[DataFrame], length: int
) -> DataFrame:
    """Return ``_CONTEXT`` rows. The join shuffles only the anchors, as the slabs are bucketed."""
    start = "(anchor - most_lead)"
    with_offset = positions.withColumn(
        "offset", expr(f"{start} - {start} % {anchors.SLAB_BYTES}")
    )
    anchor_list = expr(
        "collect_list(struct(anchor, least_lead, most_lead, key, is_stored))"
    )
    by_slab = (
        spread(with_offset, SLAB_KEY)
        .groupBy(SLAB_KEY)
        .agg(anchor_list.alias("anchors"))
    )
    joined = reduce(
        DataFrame.union, (df.join(by_slab.hint("merge"), SLAB_KEY) for df in slabs)
    )
    return joined.mapInArrow(partial(_extract_contexts, length), _CONTEXT_SCHEMA)


def _extract_contexts(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = flatten_bytes(batch["data"])
        slab_idx = pc.list_parent_indices(batch["anchors"]).to_numpy()
        fields = (
            batch.select(DOC_KEY).take(slab_idx).columns
            + batch["anchors"].flatten().flatten()
        )
        positions = pa.record_batch(
            [*fields, np.zeros(len(slab_idx), np.int32)], _CONTEXT[:-1]
        )
        # Deduplicate so that a position listed twice cannot match itself. Prefer the stored row.
        order = pc.sort_indices(positions, [("is_stored", "descending")]).to_numpy()
        unique_idx = order[
            np.unique((slab_idx << 32 | positions["anchor"].to_numpy())[order], True)[1]
        ]
        positions, slab_idx, text = (
            positions.take(unique_idx),
            slab_idx[unique_idx],
            data.tobytes(),
        )

        anchor, min_lead, max_lead = (positions[name].to_numpy() for name in PLACE[-3:])
        anchor = anchor + (bounds[:-1] - batch["offset"].to_numpy())[slab_idx]
        starts, stops = anchor - max_lead, np.minimum(
            anchor - min_lead + length, bounds[slab_idx + 1]
        )
        for chunk_start in range(0, len(starts), _CONTEXTS_AT_ONCE):
            chunk = slice(chunk_start, chunk_start + _CONTEXTS_AT_ONCE)
            contexts = [
                text[a:b] for a, b in zip(starts[chunk].tolist(), stops[chunk].tolist())
            ]
            yield positions[chunk].append_column(
                "context", pa.array(contexts, pa.binary())
            )


def _narrow_contexts(
    contexts: DataFrame, lengths: Sequence[int], band_width: int
) -> DataFrame:
    """Split contexts into one row per length and per band of ``band_width`` consecutive leads."""
    row_lengths = when(col("length") == 0, lit(list(lengths))).otherwise(
        array("length")
    )
    bands = f"explode(sequence(least_lead - least_lead % {band_width}, most_lead, {band_width})) AS band"
    banded = (
        contexts.withColumn("length", explode(row_lengths))
        .selectExpr("*", bands)
        .selectExpr(
            "*",
            "greatest(least_lead, band) AS low",
            f"least(most_lead, band + {band_width - 1}) AS high",
        )
    )
    # Every window in a band contains these bytes, so equal windows get the same key.
    shared_bytes = f"substr(context, most_lead - band + 1, length - {band_width - 1})"
    narrowed = banded.selectExpr(
        *(*DOC_KEY, "anchor", "low AS least_lead", "high AS most_lead"),
        *(f"xxhash64(length, band, {shared_bytes}) AS key", "is_stored", "length"),
        "substr(context, most_lead - high + 1, high - low + length) AS context",
    )
    return narrowed.filter("octet_length(context) >= length")


def _compare_round(
    contexts: DataFrame, keys: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Return ``_CONTEXT, is_repeat`` for runs of repeated windows and each group's distinct rows.

    A distinct row keeps its ``context`` only if it still has to be compared with other groups.
    """
    group_counts = keys.groupBy("key").agg(
        expr(f"ceil(count(*) / {GROUP_SIZE}) AS n_groups")
    )
    salted = contexts.join(
        materialize(group_counts.filter("n_groups > 1")), "key", "left"
    ).selectExpr(
        *_CONTEXT,
        "xxhash64(key, pmod(xxhash64(key_id, key_hash, anchor, n_groups), n_groups)) AS group",
        "n_groups IS NOT NULL AS is_partial",
    )
    compare = partial(_compare_groups, lengths=sorted(lengths))
    groups = spread(salted, ["group"]).sortWithinPartitions("group")
    return groups.mapInArrow(compare, f"{_CONTEXT_SCHEMA}, is_repeat boolean")


def _compare_groups(
    batches: Iterator[pa.RecordBatch], lengths: list[int]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_group(batches):
        for length in pc.unique(batch["length"]).to_pylist():
            rows = batch.filter(pc.equal(batch["length"], length))
            yield from _compare_contexts(rows, [length] if length else lengths)


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``group`` so that no group spans two batches."""
    pending = []
    for batch in batches:
        groups = batch["group"].to_numpy()
        if len(groups) and (last_start := np.searchsorted(groups, groups[-1])):
            yield pa.concat_batches([*pending, batch.slice(0, last_start)])
            pending = [batch.slice(last_start)]
        elif len(groups):
            pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def _compare_contexts(
    rows: pa.RecordBatch, lengths: list[int]
) -> Iterator[pa.RecordBatch]:
    key_parts = [
        pc.dictionary_encode(rows["context"]).indices,
        rows["least_lead"],
        rows["most_lead"],
    ]
    dedup_key = np.ravel_multi_index(key_parts, (len(rows), lengths[0], lengths[0]))
    _, first_idx, inverse, n_copies = np.unique(dedup_key, True, True, True)
    distinct = rows.take(first_idx)
    length_counts = _count_repeated_lengths(distinct, n_copies > 1, lengths)

    def build_output(
        batch: pa.RecordBatch, is_repeat: bool, **overrides
    ) -> pa.RecordBatch:
        columns = {
            name: overrides[name] if name in overrides else batch[name]
            for name in _CONTEXT
        }
        return pa.record_batch(columns | {"is_repeat": np.full(len(batch), is_repeat)})

    pending_contexts = pc.if_else(distinct["is_partial"], distinct["context"], None)
    yield build_output(distinct, False, context=pending_contexts)

    # Emit each run of leads with the same nonzero count once for every copy of its context.
    row, lead = np.nonzero(np.diff(length_counts, axis=1, prepend=np.int8(0)))
    [run_starts] = np.nonzero(length_counts[row, lead])
    n_runs = np.bincount(row[run_starts], minlength=len(distinct))
    run_idx = run_starts[
        concat_ranges(lengths_to_offsets(n_runs)[inverse], n_runs[inverse])
    ]
    yield build_output(
        rows.drop_columns("context").take(
            np.repeat(np.arange(len(rows)), n_runs[inverse])
        ),
        True,
        least_lead=lead[run_idx].astype(np.int32),
        most_lead=lead[run_idx + 1].astype(np.int32) - 1,
        length=np.array(lengths, np.int32)[
            length_counts[row[run_idx], lead[run_idx]] - 1
        ],
        context=pa.nulls(len(run_idx), pa.binary()),
    )


def _count_repeated_lengths(
    rows: pa.RecordBatch, has_duplicates: np.ndarray, lengths: list[int]
) -> np.ndarray:
    """Count the lengths at which the window repeats, per context and lead. The last column is 0.

    Rows are sorted by the bytes after the anchor and, separately, by the reversed bytes before it.
    Two windows are equal exactly when their rows share a long enough common prefix in both orders.
    """
    min_lead, max_lead = (rows[name].to_numpy() for name in ("least_lead", "most_lead"))
    data, bounds = flatten_bytes(rows["context"])
    anchor = bounds[:-1] + max_lead
    rank_before = _build_prefix_ranker(
        sliding_windows(data[::-1], max_lead.max() + 1)[len(data) - anchor]
    )
    rank_after = _build_prefix_ranker(sliding_windows(data, lengths[-1])[anchor])
    n_after = bounds[1:] - anchor

    length_counts = np.zeros((len(rows), max_lead.max() + 2), np.int8)
    for lead in range(min_lead.min(), max_lead.max() + 1):
        [candidates], left_keys = np.nonzero(
            (min_lead <= lead) & (lead <= max_lead)
        ), rank_before(lead) * len(rows)
        for length in lengths:
            candidates = candidates[n_after[candidates] >= length - lead]
            window_keys = left_keys[candidates] + rank_after(length - lead)[candidates]
            _, inverse, n_rows = np.unique(
                window_keys, return_inverse=True, return_counts=True
            )
            candidates = candidates[(n_rows[inverse] > 1) | has_duplicates[candidates]]
            length_counts[candidates, lead] += 1
    return length_counts


def _build_prefix_ranker(strings: np.ndarray):
    """Sort rows of bytes and return a function that dense-ranks them by their first n bytes."""
    width = strings.shape[1]
    order = np.argsort(strings.view(f"S{width}").ravel())
    rank = np.argsort(order)
    differs = strings[order[1:]] != strings[order[:-1]]
    lcp_lengths = np.append(
        width, np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    )
    return lambda n_bytes: np.cumsum(lcp_lengths < n_bytes)[rank]
