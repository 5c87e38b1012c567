"""Minimizer-based suffix sampling for finding long repeated substrings.

A full suffix array is many times larger than its text. Instead, each sliding *window* of the
minimum match length selects one position, its minimizer or *anchor*: the one whose next ``depth``
bytes, its *prefix*, have the smallest hash (Grabowski and Raniszewski, 2015). Identical windows
select the same relative position and adjacent windows usually share an anchor, so anchors are
sparse, yet every repeated window yields two anchors with the same prefix. A window is identified by
its *lead*, the number of bytes before the anchor. An anchor's *context* is the span covered by all
its windows, each extended to the maximum match length.

Texts are split into *slabs* of bounded size, so memory use does not grow with document length. In
a periodic run, every period produces an anchor. Anchors in the same slab with identical contexts
are reported as repeats immediately and only the first is indexed, so a run contributes just one
period and its two boundaries to the index.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length

from playlore.llm.arrays import (
    binary_array,
    iter_chunks,
    flatten_bytes,
    mix64,
    sliding_windows,
)
from playlore.llm.corpus import DOC_KEY, with_doc_key

# A slab contains the windows that start within this many bytes of its ``offset``.
SLAB_BYTES = 1 << 16
SLAB_KEY = [*DOC_KEY, "offset"]
SLAB_SCHEMA = "key_id bigint, key_hash int, offset int, data binary, copies bigint"

# An anchor position and the windows that selected it, which start between ``most_lead`` and
# ``least_lead`` bytes before it.
PLACE = [*DOC_KEY, "anchor", "least_lead", "most_lead"]
PLACE_SCHEMA = "key_id bigint, key_hash int, anchor int, least_lead int, most_lead int"
# An anchor to index by ``prefix`` or, if ``prefix`` is null, windows known to repeat at ``length``.
SAMPLE_SCHEMA = f"{PLACE_SCHEMA}, length int, prefix binary"

# Number of windows processed per batch, sized to fit in the CPU cache.
_BALLOTS_AT_ONCE = 1 << 16
_CHUNK_BYTES = 1 << 19


def build_slabs(docs: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Split documents into ``SLAB_SCHEMA`` rows, deduplicated and counted in ``copies``."""
    # The outer ``transform`` evaluates the bytes once, keeping the split linear in the text size.
    sql = f"""transform(array(binary(text)), whole -> transform(
        sequence(0, length(whole) - {min(lengths)}, {SLAB_BYTES}),
        offset -> struct(offset, substr(whole, offset + 1, {SLAB_BYTES + max(lengths) - 1}))))[0]"""
    texts = with_doc_key(docs).filter(octet_length("text") >= min(lengths))
    slabs = texts.selectExpr(
        *DOC_KEY, f"inline_outer({sql}) AS (offset, data)"
    ).groupBy(SLAB_KEY)
    return slabs.agg(F.first("data").alias("data"), count("*").alias("copies"))


def sample_slabs(
    batches: Iterator[pa.RecordBatch],
    lengths: Sequence[int],
    depth: int,
    slab_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Sample anchors from ``SLAB_SCHEMA`` batches, yielding ``SAMPLE_SCHEMA`` batches."""
    for batch in batches:
        for chunk in iter_chunks(batch["data"], _CHUNK_BYTES):
            yield from _sample_anchors(batch[: len(chunk)], lengths, depth, slab_bytes)
            batch = batch[len(chunk) :]


def merge_ranges(
    owner: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge each owner's overlapping or adjacent ranges, given sorted by owner and start.

    Return the index of the first range in each merged group, and the group's stop position.
    """
    shift = owner.astype(np.int64) << 32
    running_max = np.maximum.accumulate(stop + shift)
    [first_indices] = np.nonzero(start + shift > np.append(-1, running_max)[:-1])
    return first_indices, np.maximum.reduceat(stop, first_indices)


def _sample_anchors(
    slabs: pa.RecordBatch, lengths: Sequence[int], depth: int, slab_bytes: int
) -> Iterator[pa.RecordBatch]:
    data, bounds = flatten_bytes(slabs["data"])
    anchor, first, last, hashes = _select_anchors(data, min(lengths), depth)
    # Anchors were selected over the concatenated slabs; keep only windows that belong to a slab.
    slab = np.searchsorted(bounds, anchor, "right") - 1
    first = np.maximum(first, bounds[slab])
    max_start = np.minimum(bounds[1:] - min(lengths), bounds[:-1] + slab_bytes - 1)
    last = np.minimum(last, max_start[slab])
    anchor, first, last, hashes, slab = (
        x[first <= last] for x in (anchor, first, last, hashes, slab)
    )
    end = bounds[slab + 1]
    shift = (slabs["offset"].to_numpy() - bounds[:-1])[slab]

    def build_batch(
        indices: np.ndarray, last_start: np.ndarray, length: int, prefixes: pa.Array
    ):
        pos = anchor[indices]
        sizes = np.full(len(indices), length)
        int_columns = (
            pos + shift[indices],
            pos - last_start,
            pos - first[indices],
            sizes,
        )
        keys = slabs.select(DOC_KEY).take(slab[indices]).columns
        columns = [
            *keys,
            *(pa.array(values, pa.int32()) for values in int_columns),
            prefixes,
        ]
        return pa.record_batch(columns, [*PLACE, "length", "prefix"])

    canonical = _find_first_occurrences(
        data, first, np.minimum(last + max(lengths), end), slab << 32 | hashes
    )
    n_copies = np.bincount(canonical, minlength=len(anchor))
    [distinct] = np.nonzero(n_copies)
    prefixes = sliding_windows(data, depth)[anchor[distinct]].ravel()
    prefixes = binary_array(prefixes, np.arange(len(distinct) + 1) * depth)
    yield build_batch(distinct, last[distinct], 0, prefixes.cast(pa.binary()))

    is_repeated = n_copies[canonical] * slabs["copies"].to_numpy()[slab] > 1
    for length in lengths:
        [repeats] = np.nonzero(is_repeated & (first + length <= end))
        stops = np.minimum(last + length, end)[repeats]
        heads, stops = merge_ranges(slab[repeats], first[repeats], stops)
        yield build_batch(
            repeats[heads], stops - length, length, pa.nulls(len(heads), pa.binary())
        )


def _find_first_occurrences(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, group_keys: np.ndarray
) -> np.ndarray:
    """For each slice of ``data``, return the index of the first identical slice in its group."""
    _, group_ids, group_sizes = np.unique(
        group_keys, return_inverse=True, return_counts=True
    )
    [candidates] = np.nonzero(group_sizes[group_ids] > 1)
    canonical = np.arange(len(starts))
    text = data.tobytes()
    seen = {}
    slices = zip(
        *(
            values[candidates].tolist()
            for values in (canonical, group_ids, starts, stops)
        )
    )
    canonical[candidates] = [
        seen.setdefault((g, text[lo:hi]), i) for i, g, lo, hi in slices
    ]
    return canonical


def _select_anchors(
    data: np.ndarray, length: int, depth: int
) -> tuple[np.ndarray, ...]:
    """Return each anchor's position, first and last window starts, and prefix hash."""
    n_windows, results = len(data) - length + 1, []
    for start in range(0, n_windows, _BALLOTS_AT_ONCE):
        chunk = data[start : start + _BALLOTS_AT_ONCE + length - 1].astype(np.uint64)
        hashes = mix64(_reduce_sliding_windows(chunk, depth, lambda a, b: mix64(a) + b))
        # Pack the position into the low bits to recover the argmin; ties go to the leftmost.
        packed = hashes << np.uint64(32) | np.arange(
            start, start + len(hashes), dtype=np.uint64
        )
        minimizers = _reduce_sliding_windows(packed, length - depth + 1, np.minimum)
        run_starts = np.flatnonzero(np.append(True, minimizers[1:] != minimizers[:-1]))
        min_hash, anchor = np.divmod(minimizers[run_starts], np.uint64(1 << 32))
        results.append(
            np.stack(
                [anchor.astype(np.int64), run_starts + start, min_hash.astype(np.int64)]
            )
        )
    anchor, first, min_hash = np.concatenate(results, axis=1)
    is_new = np.append(True, anchor[1:] != anchor[:-1])
    anchor, first = anchor[is_new], first[is_new]
    return anchor, first, np.append(first[1:], n_windows) - 1, min_hash[is_new]


def _reduce_sliding_windows(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the span covered in each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values
