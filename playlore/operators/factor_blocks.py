"""Per-block tasks that ``factorisation`` runs on users or items in each ALS half-sweep.

Tasks exchange *messages*: rows with a destination ``block``, a ``kind``, and packed arrays.

``cells``          the block's ratings, each with its id, the opposite id and that id's block
``sent``           factor records from the opposite side that the block needs
``kept <side>``    the block's own records, retained for its next half-sweep
``partial``        one block's partial sums for a split id, addressed to the id's home block
``split <side>``   the record of a split id, retained in its home block

A ``kept`` message may have ``routes``, which map its records to the blocks that need them. Records
can then be stored once and replicated only when they are shuffled.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from playlore.operators.ridge import Ridge, GramStatistics

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MESSAGE_SCHEMA = (
    "block bigint, kind string, ids binary, values binary, change double, routes binary"
)
CELL_KEYS = ("id", "is_split", "other", "other_block")

# Aggregate about this many values at a time so that they fit in the CPU cache.
_VALUES_PER_BATCH = 1 << 18

Batches = Iterator[pa.RecordBatch]


def pack_cells(batches: Batches) -> Batches:
    """Pack a block's ratings into one message, sorted by the number of ratings per id."""
    if batches := [batch for batch in batches if len(batch)]:
        cells = pa.Table.from_batches(batches)
        keys = np.column_stack([cells[name].to_numpy() for name in CELL_KEYS])
        _, id_index, counts = np.unique(
            keys[:, 0], return_inverse=True, return_counts=True
        )
        order = np.lexsort((keys[:, 2], id_index, counts[id_index]))
        yield _build_message(
            cells["block"][0].as_py(), "cells", keys[order], cells["rating"].take(order)
        )


def unpack_records(length: int, batches: Batches) -> Batches:
    """Yield ``side, id, record`` from ``kept`` and ``split`` messages, truncated to ``length``."""
    for _, kind, ids, values in _unpack_messages(batches):
        if len(ids):
            values = values.reshape(len(ids), -1)[:, :length].ravel()
            offsets = np.arange(len(ids) + 1) * length
            sides = pa.repeat(kind.split()[1], len(ids))
            columns = [sides, ids, pa.ListArray.from_arrays(offsets, values)]
            yield pa.record_batch(columns, ["side", "id", "record"])


class _MessageBuffer:
    """Buffers the payloads of one message kind as a single copy, without conversion."""

    def __init__(self, kind: str):
        self._ids = bytearray()
        self._values = bytearray()
        self._precision = _precision(kind)

    def add(self, ids: np.ndarray, values: np.ndarray) -> None:
        self._ids += ids.data
        self._values += values.data

    def contents(self) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(self._ids, np.int64), np.frombuffer(
            self._values, self._precision
        )

    def records(
        self, requested_ids: np.ndarray, ridge: Ridge
    ) -> Callable[[slice], np.ndarray]:
        """Return a function that looks up the records for a slice of ``requested_ids``.

        An empty buffer gives the initial records. A block stores no record for a split id, and
        never uses the placeholder returned for it.
        """
        ids, values = self.contents()
        if not len(ids):
            return lambda id_slice: ridge.start(requested_ids[id_slice])
        row_indices = pc.index_in(requested_ids, pa.array(ids)).fill_null(0).to_numpy()
        values = values.reshape(len(ids), -1)
        return lambda id_slice: values.take(row_indices[id_slice], axis=0).astype(
            np.float64, copy=False
        )


@dataclass(frozen=True)
class HalfSweep:
    """One side's ALS update. Unless ``sends_at_once``, routing is deferred to ``send_records``."""

    rule: Ridge
    side: str
    overshoot: float
    n_blocks: int
    sends_at_once: bool

    def solve_block(self, batches: Batches) -> Batches:
        """Solve the block's unsplit ids, and emit partial sums for its split ids."""
        buffers = {
            kind: _MessageBuffer(kind)
            for kind in ("cells", "sent", f"kept {self.side}")
        }
        for block, kind, ids, values in _unpack_messages(batches):
            if kind in buffers:
                buffers[kind].add(ids, values)
            else:
                yield _build_message(block, kind, ids, values)
        keys, ratings = buffers["cells"].contents()
        if not len(ratings):
            return
        own_ids, is_split, other_ids, other_block = keys.reshape(-1, len(CELL_KEYS)).T
        offsets = np.flatnonzero(np.diff(own_ids, prepend=-1, append=-1))
        ids = own_ids[offsets[:-1]]
        counts = np.diff(offsets)
        is_unsplit = is_split[offsets[:-1]] == 0
        get_other_records = buffers["sent"].records(other_ids, self.rule)
        records = buffers[f"kept {self.side}"].records(ids, self.rule)(slice(None))
        change = 0.0

        for start, stop in self._parts(counts, is_unsplit):
            id_slice = slice(start, stop)
            cell_slice = slice(offsets[start], offsets[stop])
            if is_unsplit[start]:
                stats = self.rule.equations(
                    get_other_records(cell_slice), ratings[cell_slice], counts[start]
                )
                solved = self.rule.solve(
                    self.side, stats, records[id_slice], self.overshoot
                )
                change += self.rule.change(stats, records[id_slice], solved)
                records[id_slice] = solved
            else:
                stats = self.rule.add_up(
                    get_other_records(cell_slice), ratings[cell_slice], counts[id_slice]
                )
                yield _build_message(
                    ids[start] % self.n_blocks,
                    "partial",
                    ids[id_slice],
                    np.append(*stats),
                )

        ids = ids[is_unsplit]
        records = records[is_unsplit]
        routes = other_block * len(ids) + (np.cumsum(is_unsplit) - 1).repeat(counts)
        route_deltas = np.diff(np.sort(routes[is_split == 0]), prepend=-1)
        route_deltas = route_deltas[route_deltas > 0]
        if self.sends_at_once:
            yield _build_message(block, f"kept {self.side}", ids, records, change)
            yield from _route_records(ids, records, route_deltas, range(self.n_blocks))
        else:
            yield _build_message(
                block, f"kept {self.side}", ids, records, change, route_deltas
            )

    def solve_split_ids(self, batches: Batches) -> Batches:
        """Merge the partial sums of each split id, and solve it once."""
        totals = defaultdict(float)
        record_buffer = _MessageBuffer(f"split {self.side}")
        for block, kind, ids, values in _unpack_messages(batches):
            if kind == "partial":
                totals[ids[0]] += values
            else:
                record_buffer.add(ids, values)
        if totals:
            ids = np.array(list(totals))
            gram_size = self.rule.factors.stop + 1
            gram, hints = np.split(
                np.stack(list(totals.values())), [gram_size * gram_size], axis=1
            )
            stats = GramStatistics(gram.reshape(-1, gram_size, gram_size), hints)
            previous = record_buffer.records(ids, self.rule)(slice(None))
            solved = self.rule.solve(self.side, stats, previous, self.overshoot)
            change = self.rule.change(stats, previous, solved)
            yield _build_message(block, f"split {self.side}", ids, solved, change)

    def send_records(self, blocks: range, batches: Batches) -> Batches:
        """Route stored records to the ``blocks`` that need them; split ids go to all of them."""
        for batch in batches:
            for (_, kind, ids, values), routes in zip(
                _unpack_messages([batch]), batch["routes"]
            ):
                if kind.startswith("split"):
                    yield from (
                        _build_message(target, "sent", ids, values) for target in blocks
                    )
                elif len(ids):
                    route_deltas = np.frombuffer(routes.as_py(), np.int64)
                    yield from _route_records(
                        ids, values.reshape(len(ids), -1), route_deltas, blocks
                    )

    def _parts(
        self, counts: np.ndarray, is_unsplit: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return batch bounds: short runs of unsplit ids with equal counts, or single split ids."""
        batch_index = (
            np.cumsum(counts + self.rule.width) * self.rule.width // _VALUES_PER_BATCH
        )
        same_batch = (
            (np.diff(batch_index) == 0)
            & (np.diff(counts) == 0)
            & is_unsplit[1:]
            & is_unsplit[:-1]
        )
        return pairwise([0, *np.flatnonzero(~same_batch) + 1, len(counts)])


def _precision(kind: str) -> type:
    """Return a message kind's dtype. ``sent`` records dominate the shuffle, so they use float32."""
    return np.float32 if kind == "sent" else np.float64


def _route_records(
    ids: np.ndarray, records: np.ndarray, route_deltas: np.ndarray, blocks: range
) -> Batches:
    """Yield one message per target block. Routes are ``block * len(ids) + row``, delta-encoded."""
    targets, row_indices = np.divmod(np.cumsum(route_deltas) - 1, len(ids))
    targets, starts = np.unique(targets, return_index=True)
    for target, target_rows in zip(targets, np.split(row_indices, starts[1:])):
        if int(target) in blocks:
            yield _build_message(target, "sent", ids[target_rows], records[target_rows])


def _build_message(
    block: int, kind: str, ids, values, change: float = 0.0, routes=()
) -> pa.RecordBatch:
    packed = (
        _to_binary_array(ids, np.int64),
        _to_binary_array(values, _precision(kind)),
    )
    columns = [
        [int(block)],
        [kind],
        *packed,
        [change],
        _to_binary_array(routes, np.int64),
    ]
    return pa.record_batch(
        columns, ["block", "kind", "ids", "values", "change", "routes"]
    )


def _to_binary_array(values, dtype: type) -> pa.Array:
    """Wrap the values in a single-element binary array, without copying where possible."""
    data = pa.py_buffer(np.ascontiguousarray(values, dtype).ravel())
    offsets = pa.py_buffer(np.array([0, data.size], np.int32))
    return pa.Array.from_buffers(pa.binary(), 1, [None, offsets, data])


def _unpack_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        blocks = batch["block"].to_pylist()
        kinds = batch["kind"].to_pylist()
        for block, kind, ids, values in zip(
            blocks, kinds, batch["ids"], batch["values"]
        ):
            values = np.frombuffer(values.as_buffer(), _precision(kind))
            yield block, kind, np.frombuffer(ids.as_buffer(), np.int64), values
