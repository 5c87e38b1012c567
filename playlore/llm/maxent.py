"""A hashed maximum-entropy language model, trained and scored within a single task.

**Classes** (Goodman, 2001). The vocabulary is split alphabetically into ranges called *symbols*.
A frequent word has a symbol almost to itself, while rare words share one with words that have a
similar prefix. Symbols are the leaves of a class hierarchy. A word's probability is the product of
its class probabilities, from one small softmax per level, times its share of its symbol's counts.

**Features** are the previous word, the previous two words, and the second-previous word alone (a
skip-gram). The classes of those two words are also features, and act as a backoff for words too
rare to have useful weights. Each feature is hashed, together with the parent class, to one row of
weights (Mikolov et al., 2011). With all weights 0 the model reduces to the unigram model.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import cached_property, reduce
from operator import iadd, imul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlore.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    lengths_to_offsets,
    to_padded_matrix,
    mix64,
    hash_slices,
)

N_FEATURES = 5
# End-of-text token. It cannot collide with a word, since words are never empty.
END_TOKEN = ""

_TOKENS_PER_BATCH = 1 << 13
# The logits of this many tokens fit in the CPU cache while they are summed.
_LOGITS_PER_BATCH = 1 << 11
_CACHE_LINE_BYTES = 64
# Keeps every probability finite and above 0 in single precision.
_MAX_WEIGHT = 7.0
_START_TOKEN_HASH = mix64(np.array([-1]))


@dataclass(frozen=True)
class MaxEntOptions:
    """Model size and training hyperparameters.

    There are ``fan_out ** depth`` symbols, and ``2 ** table_bits`` rows per feature and level.
    A row that has been used n times has a step size of ``learning_rate / (damping + n)``.
    """

    fan_out: int = 16
    depth: int = 3
    table_bits: int = 14
    learning_rate: float = 8.0
    damping: float = 30.0

    def __post_init__(self):
        if self.fan_out % 2 or min(astuple(self)) <= 0:
            raise ValueError(f"need an even fan-out and positive settings: {self}")

    def zero_weights(self) -> np.ndarray:
        """Return a zero row per level, feature and hash: one weight per child, then a use count."""
        return np.zeros(
            (self.depth, N_FEATURES, 1 << self.table_bits, self.fan_out + 1), "f4"
        )


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch: distinct ``words``, each token's index into them, and text offsets."""

    words: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Lowercase A-Z, split on ASCII whitespace and append ``END_TOKEN`` to each text."""
        # A trailing space makes the split end with one empty string, which is the end token.
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
        terminated = pc.ascii_ltrim_whitespace(
            pc.binary_join_element_wise(trimmed, "", " ")
        )
        token_lists = pc.ascii_split_whitespace(terminated)
        encoded = pc.dictionary_encode(token_lists.flatten())
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            token_lists.offsets.to_numpy(),
        )


def word_sort_keys(words: pa.Array) -> np.ndarray:
    """Encode the first eight bytes of each word as an order-preserving integer."""
    return to_padded_matrix(words, 8).view(">u8").ravel().astype(np.uint64)


def compute_symbol_bounds(
    words: pa.Array, counts: np.ndarray, options: MaxEntOptions
) -> np.ndarray:
    """Return the sort keys at which symbols start, balancing their sums of square-root counts."""
    keys, inverse = np.unique(word_sort_keys(words), return_inverse=True)
    prefix_sums = lengths_to_offsets(
        np.sqrt(np.bincount(inverse, counts)).astype(np.int64)
    )
    symbols = (
        prefix_sums[:-1] * options.fan_out**options.depth // max(prefix_sums[-1], 1)
    )
    return keys[1:][np.diff(symbols) > 0]


def words_to_symbols(
    words: pa.Array, bounds: np.ndarray, options: MaxEntOptions
) -> np.ndarray:
    """Map each word to its symbol, spreading the symbols in use evenly over the classes."""
    range_idx = np.searchsorted(bounds, word_sort_keys(words), "right")
    return range_idx * options.fan_out**options.depth // (len(bounds) + 1)


class MaxEnt:
    """Maximum-entropy model built from ``weights`` and the smoothed ``symbol_counts``."""

    def __init__(
        self,
        options: MaxEntOptions,
        bounds: np.ndarray,
        symbol_counts: np.ndarray,
        weights: np.ndarray,
    ):
        self.options, self.bounds = options, bounds
        self._tables = _align_to_cache_line(weights[..., :-1])
        self._uses = weights[..., -1].copy()
        self._priors = []
        for level in range(options.depth):
            child_counts = symbol_counts.reshape(
                options.fan_out**level, options.fan_out, -1
            ).sum(axis=2)
            totals = np.maximum(child_counts.sum(axis=1, keepdims=True), 1)
            self._priors.append((child_counts / totals).astype("f4"))

    @property
    def weights(self) -> np.ndarray:
        """The current weights, in the layout of ``MaxEntOptions.zero_weights``."""
        return np.concatenate([self._tables, self._uses[..., None]], axis=-1)

    @cached_property
    def _factors(self) -> np.ndarray:
        """The exponentiated weights, cached so that scoring needs no further calls to exp."""
        return _align_to_cache_line(
            np.exp(self._tables.clip(-_MAX_WEIGHT, _MAX_WEIGHT))
        )

    def log_probabilities(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and its natural log probability given the preceding words."""
        symbols, contexts = self._events(tokens)
        log_probs = np.zeros(len(symbols))
        for batch, level in self._steps(len(symbols)):
            rows, odds, target_idx = self._choices(
                symbols[batch], contexts[:, batch], level
            )
            for chunk in _parts(len(odds), _LOGITS_PER_BATCH):
                odds[chunk] *= reduce(
                    imul, _gather_rows(self._factors[level], rows[:, chunk])
                )
            log_probs[batch] += np.log(odds.ravel()[target_idx] / _row_sums(odds))
        return symbols, log_probs

    def learn(self, tokens: Tokens) -> None:
        """Run mini-batch gradient ascent on the log-likelihood, with sparse row updates."""
        symbols, contexts = self._events(tokens)
        for batch, level in self._steps(len(symbols)):
            rows, errors, target_idx = self._choices(
                symbols[batch], contexts[:, batch], level
            )
            for chunk in _parts(len(errors), _LOGITS_PER_BATCH):
                logits = reduce(iadd, _gather_rows(self._tables[level], rows[:, chunk]))
                errors[chunk] *= _approx_exp(logits)
            totals = _row_sums(errors)
            errors.ravel()[target_idx] -= totals
            # Viewing pairs of floats as complex numbers makes the scatter-add twice as fast.
            error_pairs = errors.view("c8").T.copy().view("f4")
            for table, use_counts, row_idx in zip(
                self._tables[level], self._uses[level], rows
            ):
                batch_counts = np.bincount(row_idx, minlength=len(use_counts)).astype(
                    "f4"
                )
                use_counts += batch_counts
                # Cap the step size so that a row used often in one batch does not overshoot.
                inverse_rate = (
                    self.options.damping + use_counts
                ) / self.options.learning_rate
                rate = -1 / (
                    totals * np.maximum(inverse_rate, batch_counts).take(row_idx)
                )
                rates = np.column_stack([rate, rate]).ravel()
                flat_table = table.view("c8").ravel()
                row_offsets = row_idx * len(error_pairs)
                for pair_idx, pair in enumerate(error_pairs):
                    np.add.at(
                        flat_table[pair_idx:], row_offsets, (pair * rates).view("c8")
                    )
        vars(self).pop("_factors", None)

    def _steps(self, n_tokens: int):
        """Yield ``(batch, level)`` level by level for cache locality; levels share no weights."""
        for level in range(self.options.depth):
            for batch in _parts(n_tokens, _TOKENS_PER_BATCH):
                yield batch, level

    def _events(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and, per feature, a hash of its preceding context."""
        symbols = words_to_symbols(tokens.words, self.bounds, self.options)
        data, offsets = flatten_bytes(tokens.words)
        word_attrs = (
            hash_slices(data, offsets[:-1], np.diff(offsets)),
            symbols // self.options.fan_out,
        )
        contexts = np.empty((N_FEATURES, len(tokens.numbers)), np.uint64)
        prev_word, bigram, skip_word, *class_features = contexts
        for word_attr, features in zip(
            word_attrs, ((prev_word, skip_word), class_features)
        ):
            unshifted = mix64(word_attr).take(tokens.numbers)
            for feature in features:
                feature[1:], feature[tokens.offsets[:-1]] = (
                    unshifted[:-1],
                    _START_TOKEN_HASH,
                )
                unshifted = feature
        bigram[:] = mix64(prev_word) + skip_word
        return symbols.take(tokens.numbers), contexts

    def _choices(self, symbols: np.ndarray, contexts: np.ndarray, level: int) -> tuple:
        """Return the weight row indices, each token's class priors, and flat target indices."""
        fan_out = self.options.fan_out
        depth = self.options.depth
        nodes = symbols // fan_out ** (depth - 1 - level)
        parents = nodes // fan_out
        hashes = (contexts + parents.view(np.uint64)) * GOLDEN_RATIO_64
        rows = (hashes >> np.uint64(64 - self.options.table_bits)).view(np.int64)
        target_idx = (np.arange(len(symbols)) - parents) * fan_out + nodes
        return rows, self._priors[level].take(parents, axis=0), target_idx


def _parts(total: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, total, size))


def _gather_rows(tables: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each feature's rows, prefetching one weight per row so that cache misses overlap."""
    for table, row_idx in zip(tables, rows):
        table.ravel().take(row_idx * table.shape[1])
        yield table.take(row_idx, axis=0)


def _row_sums(odds: np.ndarray) -> np.ndarray:
    return odds @ np.ones(odds.shape[1], "f4")


def _approx_exp(logits: np.ndarray) -> np.ndarray:
    """Compute ``(1 + x / 256) ** 256`` in place: much faster than exp, and adequate for gradients."""
    limit = N_FEATURES * _MAX_WEIGHT
    logits.clip(-limit, limit, out=logits)
    logits *= 1 / 256
    logits += 1
    for _ in range(8):
        logits *= logits
    return logits


def _align_to_cache_line(values: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, so that a row of sixteen weights occupies a single line."""
    buffer = np.empty(values.nbytes + _CACHE_LINE_BYTES, np.uint8)
    aligned = np.ndarray(
        values.shape, values.dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES
    )
    aligned[...] = values
    return aligned
