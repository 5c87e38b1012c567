"""Executor-side aggregation of peer co-occurrences without shuffling them; see ``overlaps``.

Each pair is aggregated in the block of the peer with fewer links. Within each tile, a peer is thus
a *reader* (probe side) that is joined to the *members* (build side) with more links than itself.
A member is sent to a block once per tile, however many of the block's readers match it, and the
co-occurrences are generated in the same task that aggregates them.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from playlore.operators.packed_rows import (
    Batches,
    Columns,
    from_bytes,
    serialize_columns,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_KEYS = ("link", "tile_row", "tile_column")
BLOCK_PAYLOAD_SCHEMA = "block int, readers binary, members binary"
PAIR_SUMS_SCHEMA = (
    "peer bigint, other bigint, n_met bigint, x0 double, y0 double, in_doubt boolean,"
    " xy double, xx double, yy double, difference double"
)

_PAYLOAD_COLUMNS = ("peer", "value", "anchor", "anchor_value", "crowds", "cut")
# Approximate number of co-occurrences generated at a time, sized to fit in the CPU cache.
_COOCCURRENCES_PER_BATCH = 1 << 15


def deal(batches: Batches) -> Batches:
    """Build one payload per block from the entries of complete tiles. Anchor 0 means no anchor."""
    if not (batches := [batch for batch in batches if len(batch)]):
        return
    table = pa.Table.from_batches(batches)
    order = np.lexsort(
        [table[name].to_numpy() for name in ("peer", "peer_size", *TILE_KEYS)]
    )
    entries = {name: table[name].to_numpy()[order] for name in table.column_names}
    member_order, match_ranges = _compute_match_ranges(entries)
    members = {name: entries[name][member_order] for name in _PAYLOAD_COLUMNS}
    readers = {name: entries[name] for name in _PAYLOAD_COLUMNS} | match_ranges

    reader_idx = np.flatnonzero(readers["length"])
    reader_idx = reader_idx[
        np.lexsort((readers["line"][reader_idx], entries["block"][reader_idx]))
    ]
    blocks, block_starts = np.unique(entries["block"][reader_idx], return_index=True)
    for block, block_rows in zip(blocks, np.split(reader_idx, block_starts[1:])):
        yield _build_block_payload(block, _take_rows(readers, block_rows), members)


def add_up(batches: Batches) -> Batches:
    """Aggregate a block's payloads into per-pair sums, with the values of any common anchor."""
    readers, members, n_members = [], [], 0
    for batch in batches:
        for reader_part, member_part in zip(batch["readers"], batch["members"]):
            reader_part = from_bytes(reader_part)
            member_part = from_bytes(member_part)
            readers.append(reader_part | {"start": reader_part["start"] + n_members})
            members.append(member_part)
            n_members += len(member_part["peer"])
    if readers:
        readers = _concat_columns(readers)
        members = _concat_columns(members)
        for chunk in _chunk_by_peer(readers):
            yield _compute_pair_sums(_take_rows(readers, chunk), members)


def _compute_match_ranges(entries: Columns) -> tuple[np.ndarray, Columns]:
    """Return an order of the sorted entries that makes their matches contiguous, and those ranges.

    Each side of a tile is one ``line``: anchored members by ascending size, then unanchored ones
    by descending size. Members larger than a reader thus form one range around the pivot between
    the two; an anchored reader's range starts at the pivot. If a tile has two sides, a reader is
    matched against the opposite one.
    """
    n = len(entries["peer"])
    is_tile_start = np.any(
        [np.diff(entries[name], prepend=0) != 0 for name in TILE_KEYS], axis=0
    )
    own_side = 2 * np.cumsum(is_tile_start) + entries["is_column"]
    match_side = own_side ^ (entries["tile_row"] != entries["tile_column"])
    rank = np.arange(1, n + 1)
    pivot = n + 1
    stride = 2 * (n + 1)
    is_unanchored = entries["is_open"]
    sort_keys = own_side * stride + np.where(is_unanchored, stride - rank, rank)
    order = np.argsort(sort_keys)
    start = np.searchsorted(
        sort_keys[order],
        match_side * stride + np.where(is_unanchored, rank, pivot),
        "right",
    )
    stop = np.searchsorted(sort_keys[order], match_side * stride + stride - rank)
    return order, {"line": match_side, "start": start, "length": stop - start}


def _build_block_payload(
    block: int, readers: Columns, members: Columns
) -> pa.RecordBatch:
    """Serialize a block's readers and their matching members, zeroing anchors no reader shares."""
    run_starts, run_idx = _find_key_runs(readers.pop("line"))
    range_starts = np.minimum.reduceat(readers["start"], run_starts)
    lengths = (
        np.maximum.reduceat(readers["start"] + readers["length"], run_starts)
        - range_starts
    )
    readers["start"] += (np.cumsum(lengths) - lengths - range_starts)[run_idx]
    matched = _take_rows(members, _expand_ranges(range_starts, lengths))
    anchor_masks = np.bitwise_or.reduceat(
        1 << (readers["anchor"] & 63), run_starts
    ).repeat(lengths)
    is_unshared = (anchor_masks >> (matched["anchor"] & 63)) & 1 == 0
    matched["anchor"][is_unshared] = matched["anchor_value"][is_unshared] = 0
    columns = [
        np.int32([block]),
        [serialize_columns(readers, rising=["start"])],
        [serialize_columns(matched)],
    ]
    return pa.record_batch(columns, ["block", "readers", "members"])


def _chunk_by_peer(readers: Columns) -> Iterator[np.ndarray]:
    """Split the readers' row indices into chunks, keeping each peer's rows in the same chunk."""
    order = np.argsort(readers["peer"], kind="stable")
    peer_starts, _ = _find_key_runs(readers["peer"][order])
    lengths = readers["length"][order]
    chunk_starts, _ = _find_key_runs(
        (np.cumsum(lengths) - lengths)[peer_starts] // _COOCCURRENCES_PER_BATCH
    )
    return (
        order[start:stop]
        for start, stop in pairwise([*peer_starts[chunk_starts], len(order)])
    )


def _compute_pair_sums(readers: Columns, members: Columns) -> pa.RecordBatch:
    reader_idx = np.arange(len(readers["peer"])).repeat(readers["length"])
    member_idx = _expand_ranges(readers["start"], readers["length"])
    (_, peer_rank), other = _find_key_runs(readers["peer"]), members["peer"][member_idx]
    keys = peer_rank[reader_idx] * (np.ptp(other) + 1) + other
    order = np.argsort(keys)
    (pair_starts, pair_idx), reader_idx, member_idx = (
        _find_key_runs(keys[order]),
        reader_idx[order],
        member_idx[order],
    )

    x = readers["value"][reader_idx]
    y = members["value"][member_idx]
    terms = {"xy": x * y, "xx": x * x, "yy": y * y, "difference": x - y}
    left = _take_rows(readers, reader_idx[pair_starts])
    right = _take_rows(members, member_idx[pair_starts])
    anchors_differ = (left["anchor"] != right["anchor"]) | (left["anchor"] == 0)
    pairs = {
        "peer": left["peer"],
        "other": right["peer"],
        "n_met": np.bincount(pair_idx),
        "x0": left["anchor_value"],
        "y0": pa.array(right["anchor_value"], mask=anchors_differ),
        "in_doubt": (left["cut"] & right["crowds"]) | (right["cut"] & left["crowds"])
        != 0,
    }
    return pa.record_batch(
        pairs | {name: np.bincount(pair_idx, term) for name, term in terms.items()}
    )


def _find_key_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of equal keys, and the run index of each row."""
    is_run_start = np.append(True, keys[1:] != keys[:-1])
    return np.flatnonzero(is_run_start), np.cumsum(is_run_start) - 1


def _expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges."""
    return np.arange(lengths.sum()) + (starts + lengths - np.cumsum(lengths)).repeat(
        lengths
    )


def _take_rows(columns: Columns, indices: np.ndarray) -> Columns:
    return {name: column[indices] for name, column in columns.items()}


def _concat_columns(parts: list[Columns]) -> Columns:
    """Concatenate the parts, emptying them so that only one column is duplicated in memory."""
    return {
        name: np.concatenate([part.pop(name) for part in parts])
        for name in list(parts[0])
    }
