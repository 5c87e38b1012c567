"""Executor-side steps for fitting biases on large rating sets; see ``biases``.

Ratings are partitioned by user into blocks, and items into the same number of *item partitions*.
In each iteration, a block sends the item partitions one partial sum per item its users rated,
receives the item biases in the same order, and solves for its user biases locally. A popular song
therefore costs only one value per block.
"""

import sys
from dataclasses import dataclass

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

LAYOUT_SCHEMA = "block int, users binary, items binary, cells binary"
MESSAGE_SCHEMA = "block int, sender int, columns binary"
BIAS_SCHEMA = "{0}_no bigint, {0}_bias double"


@dataclass(frozen=True)
class BlockSweep:
    """The steps of one ALS iteration. Blocks and item partitions exchange ``MESSAGE_SCHEMA`` rows."""

    n_blocks: int
    item_damping: float
    user_damping: float

    def lay_out(self, cells: Columns | None = None) -> dict:
        """Pack a block's ``user_no, item_no, gap`` into one row, with items sorted by partition."""
        if cells is None:
            return {}
        users, user_idx = np.unique(cells["user_no"], return_inverse=True)
        stride = cells["item_no"].max() + 1
        sort_keys = cells["item_no"] % self.n_blocks * stride + cells["item_no"]
        item_keys, item_idx = np.unique(sort_keys, return_inverse=True)
        order = np.argsort(user_idx * len(item_keys) + item_idx)
        indexed_cells = {
            "user": user_idx[order],
            "item": item_idx[order],
            "gap": cells["gap"][order],
        }
        return {
            "block": cells["block_no"][:1],
            "users": [serialize_columns({"user_no": users}, rising=["user_no"])],
            "items": [
                serialize_columns({"item_no": item_keys % stride}, rising=["item_no"])
            ],
            "cells": [serialize_columns(indexed_cells, rising=["user"])],
        }

    def first_sums(self, layouts: Batches) -> Batches:
        """Yield each block's initial partial sums per item, with all user biases at 0."""
        for batch in layouts:
            for row_idx in range(len(batch)):
                yield from self.item_sums(
                    pa.table(batch.slice(row_idx, 1)), None
                ).to_batches()

    def item_sums(self, layout: pa.Table, replies: pa.Table | None) -> pa.Table:
        """Solve a block's user biases from any ``replies`` and return its partial sums per item."""
        cells = from_bytes(layout["cells"][0])
        items = from_bytes(layout["items"][0])["item_no"]
        residuals = cells["gap"]
        if replies is not None:
            residuals = residuals - self._solve_users(cells, replies)[cells["user"]]
        totals = np.bincount(cells["item"], residuals)
        counts = np.bincount(cells["item"])
        partitions, offsets = np.unique(items % self.n_blocks, return_index=True)
        parts = zip(
            *(np.split(column, offsets[1:]) for column in (items, totals, counts))
        )
        sums = [dict(zip(("item_no", "total", "count"), part)) for part in parts]
        return _build_messages(
            layout,
            partitions,
            [serialize_columns(part, rising=["item_no"]) for part in sums],
        )

    def replies(self, batches: Batches) -> Batches:
        """Yield an item partition's replies to the blocks: one bias per partial sum received."""
        if batches := [batch for batch in batches if len(batch)]:
            sums = pa.Table.from_batches(batches).sort_by("sender")
            _, biases, indices_per_message = self._solve_items(sums)
            payloads = [
                serialize_columns({"bias": biases[indices]})
                for indices in indices_per_message
            ]
            yield from _build_messages(
                sums, sums["sender"].to_numpy(), payloads
            ).to_batches()

    def item_biases(self, batches: Batches) -> Batches:
        """Yield the item biases of one item partition."""
        if batches := [batch for batch in batches if len(batch)]:
            items, biases, _ = self._solve_items(
                pa.Table.from_batches(batches).sort_by("sender")
            )
            yield pa.record_batch({"item_no": items, "item_bias": biases})

    def user_biases(self, layout: pa.Table, replies: pa.Table) -> pa.Table:
        """Return the user biases of one block."""
        biases = self._solve_users(from_bytes(layout["cells"][0]), replies)
        return pa.table(from_bytes(layout["users"][0]) | {"user_bias": biases})

    def _solve_users(self, cells: Columns, replies: pa.Table) -> np.ndarray:
        parts = [
            from_bytes(part)["bias"] for part in replies.sort_by("sender")["columns"]
        ]
        residuals = cells["gap"] - np.concatenate(parts)[cells["item"]]
        return np.bincount(cells["user"], residuals) / (
            self.user_damping + np.bincount(cells["user"])
        )

    def _solve_items(
        self, sums: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return a partition's items, their biases, and the item indices of each message."""
        parts = [from_bytes(part) for part in sums["columns"]]
        item_nos, totals, counts = (
            np.concatenate([part[key] for part in parts]) for key in parts[0]
        )
        items, item_idx = np.unique(item_nos, return_inverse=True)
        biases = np.bincount(item_idx, totals) / (
            self.item_damping + np.bincount(item_idx, counts)
        )
        return (
            items,
            biases,
            np.split(item_idx, np.cumsum([len(part["total"]) for part in parts])[:-1]),
        )


def _build_messages(
    received: pa.Table, targets: np.ndarray, payloads: list[bytes]
) -> pa.Table:
    """Build one message per target, sent from the block or item partition holding ``received``."""
    senders = pa.repeat(received["block"][0], len(targets))
    return pa.table(
        {"block": targets.astype(np.int32), "sender": senders, "columns": payloads}
    )
