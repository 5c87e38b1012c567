"""Count tokens for a byte-level BPE tokenizer without encoding most of the text.

These tokenizers split text into *pre-tokens* (roughly words) and encode each independently, so a
text's token count is the sum of its pre-tokens' encoded lengths. Lengths are looked up map-side:
first in a broadcast table of frequent pre-tokens, then in a per-worker cache. Only pre-tokens that
miss both are encoded, and pre-tokens are never shuffled.
"""

import json
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from playlore.llm.arrays import iter_chunks, lengths_to_offsets, to_padded_matrix, mix64
from playlore.llm.corpus import text_or_empty
from playlore.llm.pre_tokens import PreTokenizer
from playlore.session import configure

# A hash table key packs a pre-token of up to 23 bytes and its byte length into three 64-bit words.
_KEY_BYTES = 24
# Number of tasks that scan the document sample for frequent pre-tokens.
_SAMPLE_TASKS = 8


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    table_size: int = 1 << 17,
    cache_size: int = 1 << 19,
    sample_size: int = 10_000,
) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in ``text`` as encoded by the ``tokenizers`` library.

    No special tokens are added, and a special token already in the text counts as one. Null texts
    have zero tokens. Very long texts are counted in full, using memory proportional to their size.
    Empty input produces an empty result. Rows are counted independently, so null ids and duplicate
    rows do not affect the counts.

    The lookup table holds up to ``table_size`` of the most frequent pre-tokens in a sample of about
    ``sample_size`` documents, and each cache holds up to ``cache_size``. These three parameters
    affect only performance.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    _validate_tokenizer(json.loads(definition))
    frequent_lengths = _get_frequent_pre_token_lengths(
        docs, definition, table_size, sample_size
    )
    sc = configure(docs.sparkSession).sparkContext
    state_bc = sc.broadcast(
        {"definition": definition, "table": build_hash_table(frequent_lengths)}
    )

    def count(texts: pa.Array) -> pa.Array:
        # Workers keep broadcast values between tasks, so the counter and its cache are reused.
        state = state_bc.value
        if "counter" not in state:
            state["counter"] = TokenCounter(
                state["definition"], state["table"], cache_size
            )
        counts = [state["counter"].count(chunk) for chunk in iter_chunks(texts)]
        return pa.array(np.concatenate([np.empty(0, np.int64), *counts]))

    return docs.withColumn("n_tokens", arrow_udf(count, "bigint")(text_or_empty()))


def build_hash_table(lengths: Mapping[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Build an open-addressing hash table with a load factor of at most 0.5.

    Returns arrays of full keys and encoded lengths. A length of 0 marks an empty slot.
    """
    n_slots = 1 << (2 * len(lengths)).bit_length()
    keys = np.zeros((n_slots, _KEY_BYTES // 8), np.uint64)
    values = np.zeros(n_slots, np.uint8)
    packed_keys, initial_slots = _pack_keys(
        pa.array(list(lengths), pa.binary()), n_slots
    )
    for key, slot, length in zip(packed_keys, initial_slots.tolist(), lengths.values()):
        while values[slot]:
            slot = (slot + 1) % n_slots
        keys[slot], values[slot] = key, length
    return keys, values


class TokenCounter:
    """Per-worker token counter backed by the broadcast lookup table and a local cache."""

    def __init__(
        self, definition: str, table: tuple[np.ndarray, np.ndarray], cache_size: int
    ):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._pre_tokenizer = PreTokenizer(self._tokenizer.pre_tokenizer)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._special = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._keys, self._lengths = table
        self._cache: dict[bytes, int] = {}
        self._cache_size = cache_size

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        fragments, fragment_offsets = self._between_specials(texts)
        pre_tokens, pre_token_offsets = self._pre_tokenizer.split(fragments)
        dict_array = pc.dictionary_encode(pre_tokens)
        lengths = self._from_table(dict_array.dictionary)
        [misses] = np.nonzero(lengths == 0)
        lengths[misses] = self.encoded_lengths(
            dict_array.dictionary.take(misses).to_pylist()
        )
        token_offsets = lengths_to_offsets(lengths[dict_array.indices.to_numpy()])
        return (
            np.diff(token_offsets[pre_token_offsets[fragment_offsets]])
            + np.diff(fragment_offsets)
            - 1
        )

    def pre_tokens(self, texts: pa.Array) -> pa.Array:
        """Return the pre-tokens of all texts as a flat array."""
        return self._pre_tokenizer.split(self._between_specials(texts)[0])[0]

    def encoded_lengths(self, pre_tokens: list[bytes]) -> list[int]:
        """Return each pre-token's encoded length, using a cache that is cleared when full."""
        lengths = list(map(self._cache.get, pre_tokens))
        for index, pre_token in enumerate(pre_tokens):
            if lengths[index] is None:
                encoded = self._tokenizer.encode(
                    pre_token.decode(), add_special_tokens=False
                )
                lengths[index] = len(encoded)
                if len(self._cache) >= self._cache_size:
                    self._cache.clear()
                if len(pre_token) < 4 * _KEY_BYTES:
                    self._cache[pre_token] = len(encoded)
        return lengths

    def _between_specials(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if not self._special:
            return texts, np.arange(len(texts) + 1)
        fragments = pc.split_pattern_regex(texts, self._special)
        return fragments.flatten(), fragments.offsets.to_numpy()

    def _from_table(self, pre_tokens: pa.Array) -> np.ndarray:
        keys, slots = _pack_keys(pre_tokens, len(self._lengths))
        lengths = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        while len(pending):
            is_hit = (self._keys[slots] == keys[pending]).all(axis=1)
            lengths[pending[is_hit]] = self._lengths[slots[is_hit]]
            is_collision = ~is_hit & (self._lengths[slots] > 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self._lengths)
        return lengths


def _pack_keys(pre_tokens: pa.Array, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return packed keys and their initial hash slots.

    A pre-token too long for a key gets a sentinel length that matches no entry.
    """
    keys = to_padded_matrix(pre_tokens, _KEY_BYTES)
    keys[:, -1] = np.minimum(pc.binary_length(pre_tokens).to_numpy(), _KEY_BYTES)
    keys, hashes = keys.view(np.uint64), np.zeros(len(keys), np.uint64)
    for word in keys.T:
        hashes = mix64(hashes ^ word)
    return keys, (mix64(hashes) % np.uint64(n_slots)).astype(np.int64)


def _get_frequent_pre_token_lengths(
    docs: DataFrame, definition: str, table_size: int, sample_size: int
) -> dict[bytes, int]:
    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, freqs = TokenCounter(definition, build_hash_table({}), 0), Counter()
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                pre_tokens = counter.pre_tokens(chunk)
                short = pre_tokens.filter(
                    pc.less(pc.binary_length(pre_tokens), _KEY_BYTES)
                )
                freqs.update(
                    dict(zip(*(c.to_pylist() for c in short.value_counts().flatten())))
                )
                if len(freqs) > 4 * table_size:
                    freqs = Counter(dict(freqs.most_common(2 * table_size)))
        common = {
            pre_token: n for pre_token, n in freqs.most_common(table_size) if n > 1
        }
        if common:
            columns = [
                list(common),
                list(common.values()),
                counter.encoded_lengths(list(common)),
            ]
            yield pa.record_batch(columns, names=["pre_token", "n", "length"])

    fraction = min(1.0, sample_size / max(docs.count(), 1))
    sample = docs.select(text_or_empty().alias("text")).sample(fraction, seed=0)
    partial_counts = sample.repartition(_SAMPLE_TASKS).mapInArrow(
        count_pre_tokens, "pre_token binary, n bigint, length bigint"
    )
    merged = (
        partial_counts.toArrow()
        .group_by(["pre_token", "length"])
        .aggregate([("n", "sum")])
    )
    top = merged.sort_by([("n_sum", "descending")]).slice(0, table_size)
    return dict(zip(top["pre_token"].to_pylist(), top["length"].to_pylist()))


def _validate_tokenizer(definition: dict) -> None:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_standard = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    has_token_options = any(
        token.get(option)
        for token in definition.get("added_tokens", [])
        for option in ("lstrip", "rstrip", "single_word")
    )
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not is_standard
        or definition.get("normalizer")
        or has_token_options
    ):
        raise ValueError(
            "need a byte-level tokenizer that neither normalises nor adds spaces"
        )
