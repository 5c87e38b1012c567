"""Per-task logic for one step of ``phrase_counts``: count the active phrases in a task's texts.

Texts are split into *segments* at punctuation and line breaks, and segments into words at spaces
and tabs. A phrase is a run of words within a segment, with A-Z lowercased, joined by single spaces.

Active phrases are derived from the *marks*, a hash table that records the step at which a phrase
first reached the threshold. Cells are write-once, so a phrase's counter starts at the same step for
every task and shard. Hash collisions may start some counters early or unnecessarily, but each one
still runs for exactly one cycle over the shards.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlore.llm.arrays import (
    CHUNK_BYTES,
    flatten_bytes,
    iter_runs,
    mix64,
    hash_slices,
    take_slices,
)

# Segment delimiters.
BREAKS = ".,;:!?\n\v\f\r"
# Sentinel for a cell in which no phrase has reached the threshold.
NEVER = 255
# The empty phrase is counted once per word, which gives a language's total word count.
COUNT_SCHEMA = "lang string, phrase string, size int, since int, n bigint"

_BLANK, _BREAK = b" \n"
_NORMAL_FORM = bytes.maketrans(
    f"{ascii_uppercase}\t{BREAKS}".encode(),
    f"{ascii_lowercase} ".encode() + b"\n" * len(BREAKS),
)


@dataclass(frozen=True)
class Words:
    """A chunk of normalised text. Only phrases starting in its first ``n_own`` words are counted."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    n_own: int

    @classmethod
    def of(cls, data: np.ndarray, n_overlap: int = 0) -> "Words":
        is_word_byte = (data != _BLANK) & (data != _BREAK)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False, append=False))
        return cls(
            data,
            boundaries[::2].copy(),
            boundaries[1::2].copy(),
            len(boundaries) // 2 - n_overlap,
        )

    def hashes(self, lang: str) -> np.ndarray:
        """Return a hash of each word, salted by language."""
        salt = np.uint64(zlib.crc32(lang.encode()))
        return mix64(
            hash_slices(self.data, self.starts, self.stops - self.starts) + salt
        )

    def continues(self) -> np.ndarray:
        """Return whether each word is in the previous word's segment, plus a trailing False."""
        same_segment = np.ones(len(self.starts) + 1, bool)
        same_segment[
            np.searchsorted(self.starts, np.flatnonzero(self.data == _BREAK))
        ] = False
        same_segment[-1] = False
        return same_segment


@dataclass(frozen=True)
class ShardScan:
    """The scan at ``step``, covering counters that started within the last ``n_shards`` steps."""

    step: int
    n_shards: int
    max_words: int

    def count(
        self, batch: pa.RecordBatch, marks: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial counts in ``COUNT_SCHEMA`` for a batch of ``lang, text`` rows."""
        for lang, rows in iter_runs(batch, "lang"):
            for words in _iter_overlapping_chunks(rows["text"], self.max_words):
                if self.step < self.n_shards:
                    yield _build_counts_batch(
                        lang, pa.array([""]), 0, 0, pa.array([words.n_own])
                    )
                for size, start_step, first_idx in self._active(words, lang, marks):
                    starts = words.starts[first_idx]
                    stops = words.stops[first_idx + size - 1]
                    occurrences = take_slices(words.data, starts, stops - starts)
                    phrases, counts = pc.value_counts(occurrences).flatten()
                    yield _build_counts_batch(
                        lang, phrases.cast(pa.string()), size, start_step, counts
                    )

    def _active(self, words: Words, lang: str, marks: np.ndarray) -> Iterator[tuple]:
        """Yield the first-word indices of active phrase occurrences, per size and start step."""
        same_segment = words.continues()
        hashes = words.hashes(lang)
        first_idx = np.arange(len(hashes))
        start_steps = np.zeros(len(hashes), np.int16)
        word_hashes = hashes
        for size in range(1, self.max_words + 1):
            n_own = np.searchsorted(first_idx, words.n_own)
            for start_step in range(
                max(self.step - self.n_shards + 1, 0), self.step + 1
            ):
                if len(
                    active_idx := first_idx[:n_own][start_steps[:n_own] == start_step]
                ):
                    yield size, start_step, active_idx
            # A phrase one word longer becomes active once both its subphrases reach the threshold.
            ready_steps = np.maximum(
                marks[_hashes_to_cells(hashes, len(marks))].astype(np.int16) + 1,
                start_steps,
            )
            start_steps = np.maximum(ready_steps[:-1], ready_steps[1:])
            [candidates] = np.nonzero(
                (start_steps <= self.step) & (np.diff(first_idx) == 1)
            )
            candidates = candidates[same_segment[first_idx[candidates] + size]]
            first_idx = first_idx[candidates]
            start_steps = start_steps[candidates]
            hashes = _extend_hashes(hashes[candidates], word_hashes[first_idx + size])


def hash_phrases_to_cells(
    batch: pa.RecordBatch, n_cells: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``cell`` for each ``lang, size, phrase`` row. Sorted input is faster."""
    for lang, lang_rows in iter_runs(batch, "lang"):
        for size, rows in iter_runs(lang_rows, "size"):
            hashes, *remaining_hashes = (
                Words.of(_normalise_texts(rows["phrase"]))
                .hashes(lang)
                .reshape(-1, size)
                .T
            )
            for next_word_hashes in remaining_hashes:
                hashes = _extend_hashes(hashes, next_word_hashes)
            yield pa.record_batch([_hashes_to_cells(hashes, n_cells)], ["cell"])


def _normalise_texts(texts: pa.Array) -> np.ndarray:
    """Concatenate texts, lowercase A-Z, map delimiters to newlines and collapse spaces and tabs."""
    data, offsets = flatten_bytes(texts)
    joined = np.insert(data, offsets[1:], _BREAK).tobytes().translate(_NORMAL_FORM)
    data = np.frombuffer(joined, np.uint8)
    is_space = data == _BLANK
    return np.delete(data, np.flatnonzero(is_space[:-1] & is_space[1:]))


def _iter_overlapping_chunks(texts: pa.Array, max_words: int) -> Iterator[Words]:
    """Split texts into chunks of bounded size that overlap by ``max_words`` words.

    The last overlapping word may be truncated, but no counted phrase includes it.
    """
    data = _normalise_texts(texts)
    chunk_size = CHUNK_BYTES
    while len(data) > chunk_size:
        if (words := Words.of(data[:chunk_size], max_words)).n_own > 0:
            yield words
            data = data[words.starts[words.n_own] :]
            chunk_size = CHUNK_BYTES
        else:
            chunk_size *= 2
    yield Words.of(data)


def _extend_hashes(hashes: np.ndarray, next_word_hashes: np.ndarray) -> np.ndarray:
    return mix64(mix64(hashes) + next_word_hashes)


def _hashes_to_cells(hashes: np.ndarray, n_cells: int) -> np.ndarray:
    return hashes.view(np.int64) & n_cells - 1


def _build_counts_batch(
    lang: str, phrases: pa.Array, size: int, start_step: int, n: pa.Array
) -> pa.RecordBatch:
    sizes, start_steps = (
        np.full(len(phrases), value, np.int32) for value in (size, start_step)
    )
    columns = [pa.repeat(lang, len(phrases)), phrases, sizes, start_steps, n]
    return pa.record_batch(columns, ["lang", "phrase", "size", "since", "n"])
