"""Nearest-centroid assignment over flat blocks of nearby integer points.

Each block stores the bounding box and the sum of its points. Most centroids (codebook entries) are
too far from the box to be nearest to any point in it (Kanungo et al., 2002), so distances are only
computed for a *shortlist* of candidates. If a single candidate remains, the block's precomputed sum
updates that centroid without scanning the points.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa

from playlore.llm.arrays import list_array, matrix_to_lists, lists_to_matrix, iter_runs
from playlore.llm.curves import hilbert_keys

BLOCK_SCHEMA = (
    "part int, rows array<bigint>, points array<bigint>,"
    " low array<bigint>, high array<bigint>, total array<bigint>"
)
SUM_SCHEMA = "part bigint, entry bigint, n bigint, total array<bigint>"
ASSIGNMENT_SCHEMA = "row bigint, part bigint, entry bigint, error bigint"

_KEY_BITS = 63
_MAX_AXES = 21
_MAX_AXIS_BITS = 8


@dataclass(frozen=True)
class Block:
    """The ``points`` of some ``rows`` in one subspace (``part``), with bounding box and sum."""

    part: int
    rows: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray

    def shortlist(self, codebook: np.ndarray) -> np.ndarray:
        """Return the sorted indices of centroids that a point in the box could be assigned to."""
        below = self.low - codebook
        above = codebook - self.high
        min_sq_dist = (np.maximum(below, above).clip(min=0) ** 2).sum(axis=1)
        max_sq_dist = (np.minimum(below, above) ** 2).sum(axis=1)
        best = max_sq_dist.argmin()
        [candidates] = np.nonzero(min_sq_dist <= max_sq_dist[best])
        # Prune candidates that lose to ``best`` even at the box corner furthest in their direction.
        corners = np.where(codebook[candidates] > codebook[best], self.high, self.low)
        margin = (
            (corners - codebook[best]) ** 2 - (corners - codebook[candidates]) ** 2
        ).sum(axis=1)
        return candidates[(margin > 0) | (margin == 0) & (candidates <= best)]

    def assign(self, codebook: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Find each point's nearest centroid in exact arithmetic; ties go to the lowest index."""
        centroids = codebook[candidates]
        relative_sq_dist = (centroids**2).sum(axis=1) - 2 * (self.points @ centroids.T)
        return candidates[relative_sq_dist.argmin(axis=1)]


def curve_keys(points: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Compute Hilbert curve keys over the highest-variance axes, binned by landmark quantiles."""
    axes = np.argsort(-landmarks.std(axis=0), kind="stable")[:_MAX_AXES]
    bits = min(_KEY_BITS // len(axes), _MAX_AXIS_BITS)
    ranks = np.stack(
        [np.searchsorted(np.sort(landmarks[:, a]), points[:, a]) for a in axes]
    )
    return hilbert_keys((ranks << bits) // (len(landmarks) + 1), bits)


def pack_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Pack sorted ``part, row, point`` rows into ``BLOCK_SCHEMA`` rows of up to ``size`` points."""
    for batch in batches:
        for part, rows in iter_runs(batch, "part"):
            points, starts = lists_to_matrix(rows["point"]), np.arange(
                0, len(rows), size
            )
            offsets = np.append(starts, len(rows))
            columns = [
                pa.array(np.full(len(starts), part, np.int32)),
                list_array(rows["row"].to_numpy(), offsets),
                list_array(points.ravel(), offsets * points.shape[1]),
                *(
                    matrix_to_lists(op.reduceat(points, starts))
                    for op in (np.fmin, np.fmax, np.add)
                ),
            ]
            yield pa.record_batch(columns, [field.name for field in fields(Block)])


def unpack_blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    """Yield a ``Block`` for each ``BLOCK_SCHEMA`` row, without copying its points."""
    for part, *list_scalars in zip(*batch.columns):
        rows, points, *stats = (scalar.values.to_numpy() for scalar in list_scalars)
        yield Block(part.as_py(), rows, points.reshape(len(rows), -1), *stats)


def sum_by_centroid(
    batches: Iterator[pa.RecordBatch], codebooks: np.ndarray
) -> pa.RecordBatch:
    """Return the count and sum of the points assigned to each centroid, as ``SUM_SCHEMA`` rows."""
    counts = np.zeros(codebooks.shape[:2], np.int64)
    totals = np.zeros_like(codebooks)
    for batch in batches:
        for block in unpack_blocks(batch):
            candidates = block.shortlist(codebooks[block.part])
            if len(candidates) == 1:
                counts[block.part, candidates] += len(block.rows)
                totals[block.part, candidates] += block.total
            else:
                labels = block.assign(codebooks[block.part], candidates)
                np.add.at(counts[block.part], labels, 1)
                np.add.at(totals[block.part], labels, block.points)
    non_empty = np.nonzero(counts)
    columns = [*non_empty, counts[non_empty], matrix_to_lists(totals[non_empty])]
    return pa.record_batch(columns, ["part", "entry", "n", "total"])


def assign_centroids(batch: pa.RecordBatch, codebooks: np.ndarray) -> pa.RecordBatch:
    """Return each point's nearest centroid and squared distance, as ``ASSIGNMENT_SCHEMA`` rows."""
    results = [np.empty((4, 0), np.int64)]
    for block in unpack_blocks(batch):
        codebook = codebooks[block.part]
        labels = block.assign(codebook, block.shortlist(codebook))
        errors = ((block.points - codebook[labels]) ** 2).sum(axis=1)
        results.append(
            np.stack([block.rows, np.full(len(labels), block.part), labels, errors])
        )
    return pa.record_batch(
        list(np.concatenate(results, axis=1)), ["row", "part", "entry", "error"]
    )
