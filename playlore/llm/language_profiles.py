"""Per-language text likelihoods, using naive Bayes over the hashed byte trigrams of words."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, arrow_udf, col, lit

from playlore.llm.arrays import (
    iter_chunks,
    flatten_bytes,
    matrix_to_lists,
    offsets_to_parent_indices,
)
from playlore.session import configure

# The ISO 639 code for a language that could not be determined.
UNDETERMINED = "und"
HASH_BITS = 17
# Smoothing: the fraction of each language's probability mass spread uniformly over all trigrams.
NOISE_SHARE = 0.02
# Trigrams overlap, so each byte would otherwise count as evidence three times.
_TRIGRAMS_PER_BYTE = 3
_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language log-likelihood ratios of each trigram, relative to random bytes.

    The last language is ``UNDETERMINED``. It models random bytes, so it scores highest for a text
    that matches none of the other languages.
    """

    languages: list[str]
    log_ratios: np.ndarray

    def log_likelihoods(self, spark: SparkSession, text: Column) -> Column:
        """Return a text's log-likelihood per language; all 0 if it is null or has no letters."""
        ratios_broadcast = spark.sparkContext.broadcast(self.log_ratios)

        def score(texts: pa.Array) -> pa.Array:
            scores = [
                _sum_log_ratios(chunk, ratios_broadcast.value)
                for chunk in iter_chunks(texts, _CHUNK_BYTES)
            ]
            return matrix_to_lists(np.concatenate(scores))

        return arrow_udf(score, "array<double>")(text)


def train_profiles(
    labelled: DataFrame, rows_per_language: int = 2000, max_languages: int = 200
) -> LanguageProfiles:
    """Train a profile for each distinct ``lang`` from the ``text`` column.

    Each profile is trained on a sample of up to roughly ``rows_per_language`` whole texts. Rows
    with null text or no language label contribute nothing, and empty input gives no profiles. The
    profiles are broadcast, at half a megabyte each, so a ``ValueError`` is raised if there are more
    than ``max_languages``.
    """
    configure(labelled.sparkSession)
    valid_rows = labelled.select("text", "lang").filter(
        ~col("lang").isin("", UNDETERMINED)
    )
    row_counts = valid_rows.groupBy("lang").count().take(max_languages + 1)
    if len(row_counts) > max_languages:
        raise ValueError(
            f"the labels name more than max_languages={max_languages} languages"
        )
    fractions = {
        lang: min(1.0, rows_per_language / n_rows)
        for lang, n_rows in sorted(row_counts)
    }
    counts = np.zeros((len(fractions), 1 << HASH_BITS))
    if fractions:
        language_index = array_position(lit(list(fractions)), col("lang")) - 1
        sample = valid_rows.filter(language_index >= 0).sampleBy(
            "lang", fractions, seed=0
        )
        partial_counts = sample.select(
            "text", language_index.alias("language")
        ).mapInArrow(_count_trigrams, "cell bigint, n bigint")
        totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts.ravel()[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    ratios = counts / np.maximum(
        counts.mean(axis=1, keepdims=True), np.finfo(float).tiny
    )
    log_ratios = np.log((1 - NOISE_SHARE) * ratios + NOISE_SHARE).astype(np.float32)
    return LanguageProfiles([*fractions, UNDETERMINED], log_ratios)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the trigram centred on each letter byte, and each text's offsets.

    Hashing is case-insensitive, and every non-letter ASCII character is a word separator.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    is_letter = (data >= 0x80) | (data >= ord("a")) & (data <= ord("z"))
    letters = np.insert(data * is_letter, offsets, 0).astype(np.uint32)
    [positions] = np.nonzero(letters[1:-1])
    packed = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    # Fibonacci hashing: the multiplier is 2^32 divided by the golden ratio.
    hashes = packed[positions] * np.uint32(0x9E3779B1) >> np.uint32(32 - HASH_BITS)
    return hashes.astype(np.int64), np.searchsorted(
        positions, offsets + np.arange(len(offsets))
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        language_indices = batch["language"].to_numpy()
        for texts in iter_chunks(batch["text"], _CHUNK_BYTES):
            hashes, offsets = _hash_trigrams(texts)
            flat_indices = (
                language_indices[offsets_to_parent_indices(offsets)] << HASH_BITS
                | hashes
            )
            yield pa.record_batch(
                list(np.unique(flat_indices, return_counts=True)), ["cell", "n"]
            )
            language_indices = language_indices[len(texts) :]


def _sum_log_ratios(texts: pa.Array, log_ratios: np.ndarray) -> np.ndarray:
    hashes, offsets = _hash_trigrams(texts)
    [non_empty] = np.nonzero(np.diff(offsets))
    sums = np.zeros((len(texts), len(log_ratios) + 1))
    for language_index, profile in enumerate(log_ratios):
        sums[non_empty, language_index] = np.add.reduceat(
            profile.take(hashes), offsets[non_empty], dtype=float
        )
    return sums / _TRIGRAMS_PER_BYTE
