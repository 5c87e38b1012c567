"""Segment a batch of text into pieces by building a lattice and finding its best path.

A suffix array is built over the text, and binary search finds the range of occurrences of each
piece. Each occurrence is a lattice *edge* from its start offset to its exclusive end offset. Edges
are sorted by position and relaxed from left to right, recording at each position the last piece of
the best segmentation that ends there.

For a unigram model, the best segmentation has the highest total score. BPE scores are merge ranks,
so summing them would not reproduce the result of merging. Instead, the BPE segmentation is the only
one in which every adjacent pair of pieces, encoded in isolation, yields the same two pieces
(Berglund and van der Merwe, 2023). An edge is accepted only if it passes this check.
"""

from array import array
from collections.abc import Iterator

import numpy as np

from playlore.llm.arrays import concat_ranges, sliding_windows
from playlore.llm.piece_model import PieceModel

# Text is indexed in slabs of this many bytes, so memory use is independent of text length.
SLAB_BYTES = 1 << 17
# A unigram model scores an unknown character this far below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

_MAX_TESTED_PAIRS = 1 << 18
_EDGES_PER_BATCH = 1 << 16
_UNREACHED = -1


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` bytes.

    Sorts by the first eight bytes, then applies prefix doubling to the suffixes that still tie.
    """
    keys = (
        np.ascontiguousarray(sliding_windows(data, 8)[:-1])
        .view(">u8")
        .ravel()
        .astype(np.uint64)
    )
    order = np.arange(len(data))
    rank = np.zeros(len(data) + depth, np.int64)
    tied, length = np.arange(len(data)), 8
    while len(tied):
        key_order = np.argsort(keys)
        order[tied], keys = order[tied[key_order]], keys[key_order]
        if length >= depth:
            break
        is_first = np.append(True, keys[1:] != keys[:-1])
        rank[order[tied]] = np.maximum.accumulate(np.where(is_first, tied, 0)) + 1
        tied = tied[~(is_first & np.append(is_first[1:], True))]
        keys = rank[order[tied]] << 32 | rank[order[tied] + length]
        length = 2 * length
    return order


class Lattice:
    """Finds the best segmentation of many short texts concatenated in one array."""

    def __init__(self, model: PieceModel, slab_bytes: int = SLAB_BYTES):
        self._model, self._slab_bytes = model, slab_bytes
        self._depth = max(4, *map(len, model.pieces))
        self._ids = np.array(list(model.pieces.values()))
        self._lengths = np.array(list(map(len, model.pieces)))
        self._lowest, self._highest = (
            np.array(
                [piece.ljust(self._depth, fill) for piece in model.pieces],
                f"S{self._depth}",
            )
            for fill in (b"\x00", b"\xff")
        )
        self._tested: dict[int, bool] = {}

    def best_cut(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids of all texts and the piece boundaries as offsets into ``data``.

        Each out-of-vocabulary character becomes one piece with the unknown id.
        """
        is_start = np.zeros(len(data) + 1, bool)
        is_start[offsets] = True
        last_piece, last_start = (
            array("i", [_UNREACHED]) * (len(data) + 1) for _ in range(2)
        )
        relax = self._relax_merges if self._model.is_bpe else self._relax_scores
        relax(self._edges(data, is_start), is_start.tobytes(), last_piece, last_start)

        boundaries = array("i", [len(data)])
        position = len(data)
        while position:
            position = last_start[position]
            boundaries.append(position)
        boundaries = np.array(boundaries)[::-1]
        return np.asarray(last_piece)[boundaries[1:]], boundaries

    def _edges(
        self, data: np.ndarray, is_start: np.ndarray
    ) -> Iterator[Iterator[tuple]]:
        """Yield batches of ``(start, stop, piece)`` edges within one text, ordered by start."""
        for base in range(0, len(data), self._slab_bytes):
            slab = data[base : base + self._slab_bytes + self._depth]
            start, stop, piece = self._occurrences(slab)
            text_index = np.cumsum(is_start[base : base + len(slab)])
            is_valid = (start < self._slab_bytes) & (stop <= len(slab))
            is_valid[is_valid] = (
                text_index[start[is_valid]] == text_index[stop[is_valid] - 1]
            )
            [valid_idx] = np.nonzero(is_valid)
            valid_idx = valid_idx[np.argsort(start[valid_idx])]
            for batch_start in range(0, len(valid_idx), _EDGES_PER_BATCH):
                idx = valid_idx[batch_start : batch_start + _EDGES_PER_BATCH]
                yield zip(
                    *(
                        x.tolist()
                        for x in (base + start[idx], base + stop[idx], piece[idx])
                    )
                )

    def _occurrences(
        self, slab: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = build_suffix_array(slab, self._depth)
        suffixes = (
            sliding_windows(slab, self._depth)[order].view(f"S{self._depth}").ravel()
        )
        first_match = np.searchsorted(suffixes, self._lowest, "left")
        counts = np.searchsorted(suffixes, self._highest, "right") - first_match
        start = order[concat_ranges(first_match, counts)]
        stop = start + np.repeat(self._lengths, counts)

        char_starts = np.flatnonzero(np.append(slab & 0xC0 != 0x80, True))
        char_stop = np.zeros(len(slab), np.int64)
        char_stop[char_starts[:-1]] = char_starts[1:]
        char_stop[start[stop == char_stop[start]]] = 0
        [unknown] = np.nonzero(char_stop)
        piece = np.append(
            self._ids.repeat(counts), np.full(len(unknown), self._model.unknown_id)
        )
        return np.append(start, unknown), np.append(stop, char_stop[unknown]), piece

    def _relax_scores(
        self, edges, is_start: bytes, last_piece: array, last_start: array
    ) -> None:
        scores = list(self._model.scores)
        min_score = min(scores[piece] for piece in self._model.pieces.values())
        scores[self._model.unknown_id] = min_score - UNKNOWN_PENALTY
        best_score = array("d", [-np.inf]) * len(last_piece)
        for batch in edges:
            for start, stop, piece in batch:
                score = scores[piece] + (0.0 if is_start[start] else best_score[start])
                if score > best_score[stop]:
                    best_score[stop], last_piece[stop], last_start[stop] = (
                        score,
                        piece,
                        start,
                    )

    def _relax_merges(
        self, edges, is_start: bytes, last_piece: array, last_start: array
    ) -> None:
        pair_cache = self._tested
        vocab_size = len(self._model.scores)
        for batch in edges:
            if len(pair_cache) > _MAX_TESTED_PAIRS:
                pair_cache.clear()
            for start, stop, piece in batch:
                if last_piece[stop] == _UNREACHED:
                    prev_piece = _UNREACHED if is_start[start] else last_piece[start]
                    is_compatible = pair_cache.get(
                        pair_key := prev_piece * vocab_size + piece
                    )
                    if is_compatible is None:
                        is_compatible = pair_cache[pair_key] = self._may_follow(
                            prev_piece, piece
                        )
                    if is_compatible:
                        last_piece[stop], last_start[stop] = piece, start

    def _may_follow(self, prev_piece: int, piece: int) -> bool:
        """Return whether running BPE on the characters of two pieces reproduces those pieces."""
        model = self._model
        ignored_ids = (_UNREACHED, self._model.unknown_id)
        pair = [model.surfaces[i] for i in (prev_piece, piece) if i not in ignored_ids]
        symbols = [char.encode() for char in b"".join(pair).decode()]
        while len(symbols) > 1:
            merges = [
                (-model.scores[merged_id], index)
                for index, left in enumerate(symbols[:-1])
                if (merged_id := model.pieces.get(left + symbols[index + 1]))
                is not None
            ]
            if not merges:
                break
            _, index = min(merges)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == pair
