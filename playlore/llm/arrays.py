"""Executor-side helpers for ragged arrays (flat NumPy values plus offsets) and Arrow conversion."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate bytes of text a task processes at a time. A longer text forms its own chunk.
CHUNK_BYTES = 2 << 20
# Fibonacci hashing multiplier, 2^64 / golden ratio. The high bits of the product are well mixed.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each flat value, return the index of the list that contains it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def take_slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Copy possibly overlapping slices of ``data`` into an Arrow binary array."""
    return binary_array(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each full slice of ``data``, reading one 8-byte word at a time."""
    words = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))

    def hash_words(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        masked = words[positions] & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)]
        return mix64(mix64(masked) + n_remaining.astype(np.uint64))

    hashes, [multiword] = hash_words(starts, lengths), np.nonzero(lengths > 8)
    n_extra = (lengths[multiword] - 1) // 8
    parents = np.repeat(multiword, n_extra)
    offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
    np.add.at(
        hashes,
        parents,
        hash_words(starts[parents] + offsets, lengths[parents] - offsets),
    )
    return hashes


def iter_runs(
    batch: pa.RecordBatch, column: str
) -> Iterator[tuple[object, pa.RecordBatch]]:
    """Yield ``(value, rows)`` for each run of consecutive equal values in ``column``."""
    runs, start = pc.run_end_encode(batch[column]), 0
    for value, stop in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
        yield value, batch[start:stop]
        start = stop


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield chunks of whole texts of up to ``max_bytes``; a longer text forms its own chunk."""
    offsets, start = flatten_bytes(texts)[1], 0
    while start < len(texts):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield texts.slice(start, stop - start)
        start = stop


def to_padded_matrix(texts: pa.Array, width: int) -> np.ndarray:
    """Return a matrix with one row per text, truncated or zero-padded to ``width`` bytes."""
    data, offsets = flatten_bytes(texts)
    rows = sliding_windows(data, width)[offsets[:-1]]
    return rows * (np.arange(width) < np.diff(offsets)[:, None])


def sliding_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Return a view whose row i is ``data[i : i + width]``, zero-padded past the end."""
    return np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, width)), width)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a fast bijective hash to 64-bit values."""
    mixed = values.astype(np.uint64, copy=False) * GOLDEN_RATIO_64
    return mixed ^ (mixed >> np.uint64(32))
