"""Distributed training of the ``maxent`` model on a whole corpus, and document scoring.

The vocabulary grows with the corpus, so it stays a distributed table. Only fixed-size data is
broadcast: the weights, and a shortlist of the most frequent words. The counts of all other words
are looked up with a join.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    explode,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)

from playlore.llm.arrays import (
    iter_chunks,
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from playlore.llm.corpus import text_or_empty
from playlore.llm.maxent import (
    MaxEnt,
    MaxEntOptions,
    Tokens,
    compute_symbol_bounds,
    words_to_symbols,
)
from playlore.operators.joins import lookup_join, spread
from playlore.scratch import materialize
from playlore.session import configure, dropping_shuffle_files

# Longer words are excluded from the shortlist, which bounds its size in bytes.
_MAX_SHORTLIST_WORD_BYTES = 64
# A task flushes its partial counts once it has buffered more than this many words.
_MAX_BUFFERED_WORDS = 1 << 20
# Number of shards in which weight updates are summed.
_N_SHARDS = 256


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` has the count ``n`` of each training ``word``."""

    vocabulary: DataFrame
    n_tokens: int
    n_words: int
    shortlist: pa.Table
    options: MaxEntOptions
    bounds: np.ndarray
    masses: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score`` for each row of ``docs``.

        ``score`` is the log10 probability of the whole text, including its end-of-text token; null
        text is treated as empty. ``base_score`` is the same under the unigram model with add-one
        smoothing, and ``n_known`` counts the tokens seen in training. Null and duplicate ids do not
        affect the scores. Very long texts are not truncated and use memory proportional to their
        length. Empty input gives empty output.
        """
        partial_scores = materialize(
            _score_with_shortlist(self, docs).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        unlisted_words = partial_scores.select("row", explode("unlisted").alias("word"))
        rare_stats = lookup_join(unlisted_words, self.vocabulary, ["word"]).groupBy(
            "row"
        )
        rare_stats = rare_stats.agg(
            F.count("*").alias("n_rare"), expr("sum(log10(n + 1)) AS rare_logs")
        )
        log_count_sum = "(listed_logs + coalesce(rare_logs, 0))"
        return partial_scores.join(rare_stats, "row", "left").selectExpr(
            *("doc_id", "n_tokens", "n_listed + coalesce(n_rare, 0) AS n_known"),
            f"{log_count_sum} - n_tokens * log10({self.n_tokens + self.n_words + 1}) AS base_score",
            f"{log_count_sum} + context_logs AS score",
        )


def train_language_model(
    docs: DataFrame,
    options: MaxEntOptions = MaxEntOptions(),
    rounds: int = 4,
    shortlist_size: int = 1 << 18,
    tokens_per_group: int = 2_500_000,
) -> LanguageModel:
    """Build the vocabulary of ``doc_id, text``, then train for one epoch. Null text is empty.

    Each document's hash determines which of the ``rounds`` it belongs to, its group (of about
    ``tokens_per_group`` tokens) within that round, and its position in the group. All groups of a
    round start from the same weights and take gradient steps over their documents; their updates
    are then merged, each weighted by how often its group used that row of the weights. The model
    therefore depends only on the documents and these settings, not on row order or partitioning.
    Empty input gives a uniform model.
    """
    configure(docs.sparkSession)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    counts = texts.select("text").mapInArrow(_count_words, "word string, n bigint")
    vocabulary = materialize(counts.groupBy("word").agg(F.sum("n").alias("n")))
    n_words, n_tokens = vocabulary.selectExpr("count(*)", "coalesce(sum(n), 0)").first()
    shortlist = _get_most_frequent_words(vocabulary, shortlist_size)
    bounds = compute_symbol_bounds(
        shortlist["word"].combine_chunks(), shortlist["n"].to_numpy(), options
    )
    symbol_counts = _smoothed_symbol_counts(vocabulary, bounds, options)
    model = LanguageModel(
        vocabulary,
        n_tokens,
        n_words,
        shortlist,
        options,
        bounds,
        symbol_counts,
        options.zero_weights(),
    )

    n_groups = max(math.ceil(n_tokens / rounds / tokens_per_group), 1)
    texts = _with_row_hash(texts)
    for round_index in range(rounds):
        round_texts = texts.filter(pmod("draw", lit(rounds)) == round_index)
        groups = round_texts.repartitionById(
            n_groups, pmod(F.hash("draw"), lit(n_groups))
        )
        sorted_texts = groups.sortWithinPartitions("draw", "text").select("text")
        model = replace(model, weights=_train_round(model, sorted_texts))
    return model


def _with_row_hash(texts: DataFrame) -> DataFrame:
    """Return ``draw, text``, where ``draw`` is a row hash that differs even between duplicates."""
    hashed = texts.select(xxhash64("doc_id", "text").alias("draw"), "text")
    duplicate_hashes = materialize(hashed.groupBy("draw").count().filter("count > 1"))
    if duplicate_hashes.isEmpty():
        return hashed
    duplicates = (
        hashed.join(duplicate_hashes, "draw", "semi").groupBy("draw", "text").count()
    )
    duplicates = duplicates.selectExpr("*", "explode(sequence(1, count)) AS copy")
    rehashed = duplicates.select(xxhash64("draw", "copy"), "text")
    return hashed.join(duplicate_hashes, "draw", "anti").union(rehashed)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        by_word = pa.concat_tables(tables).group_by("word", use_threads=False)
        return (
            by_word.aggregate([("n", "sum")])
            .rename_columns({"n_sum": "n"})
            .to_batches()
        )

    buffer = []
    for batch in batches:
        for tokens in map(Tokens.of, iter_chunks(batch["text"])):
            buffer.append(
                pa.table({"word": tokens.words, "n": np.bincount(tokens.numbers)})
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_WORDS:
                yield from merge_counts(buffer)
                buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _get_most_frequent_words(vocabulary: DataFrame, size: int) -> pa.Table:
    """Return at most ``size`` top words, using a count cutoff from a small log-scale histogram."""
    short_words = vocabulary.filter(octet_length("word") <= _MAX_SHORTLIST_WORD_BYTES)
    bucket = floor(4 * log2("n"))
    min_bucket, cumulative_words = math.inf, 0
    for bucket_id, n_words in sorted(
        short_words.groupBy(bucket).count().collect(), reverse=True
    ):
        if (cumulative_words := cumulative_words + n_words) <= size:
            min_bucket = bucket_id
    return short_words.filter(bucket >= min_bucket).toArrow().combine_chunks()


def _smoothed_symbol_counts(
    vocabulary: DataFrame, bounds: np.ndarray, options: MaxEntOptions
) -> np.ndarray:
    """Sum the add-one smoothed word counts per symbol, plus one for an out-of-vocabulary word."""

    def to_symbols(words: pa.Array) -> pa.Array:
        return pa.array(words_to_symbols(words, bounds, options))

    symbol_counts = np.zeros(n_symbols := options.fan_out**options.depth)
    symbol_counts[np.arange(len(bounds) + 1) * n_symbols // (len(bounds) + 1)] = 1
    sums = vocabulary.groupBy(arrow_udf(to_symbols, "bigint")("word")).agg(
        expr("sum(n + 1)")
    )
    for symbol, count in sums.collect():
        symbol_counts[symbol] += count
    return symbol_counts


def _train_round(model: LanguageModel, texts: DataFrame) -> np.ndarray:
    """Train one group per partition, sum the updates on executors, and return the new weights."""
    options, spark = model.options, texts.sparkSession
    model_broadcast = spark.sparkContext.broadcast(
        (model.bounds, model.masses, model.weights)
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds, symbol_counts, initial_weights = model_broadcast.value
        local_model = MaxEnt(options, bounds, symbol_counts, initial_weights)
        for chunk in _iter_deterministic_chunks(batches):
            local_model.learn(Tokens.of(chunk))
        update = local_model.weights - initial_weights
        update[..., :-1] *= (
            options.damping + initial_weights[..., -1:] + update[..., -1:]
        )
        for shard_id, shard in enumerate(np.array_split(update.ravel(), _N_SHARDS)):
            yield pa.record_batch([[shard_id], [shard.tobytes()]], ["number", "shard"])

    schema = "number bigint, shard binary"
    updates = texts.mapInArrow(train_partition, schema).withColumn(
        "group", spark_partition_id()
    )
    sorted_updates = spread(updates, ["number"]).sortWithinPartitions("number", "group")
    shards = sorted_updates.mapInArrow(_sum_shards, schema)
    with dropping_shuffle_files(spark):
        update_bytes = b"".join(shard for _, shard in sorted(shards.collect()))
    model_broadcast.destroy()
    if not update_bytes:
        return model.weights
    update = np.frombuffer(update_bytes, "f4").reshape(model.weights.shape).copy()
    update[..., :-1] /= options.damping + model.weights[..., -1:] + update[..., -1:]
    return model.weights + update


def _iter_deterministic_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Yield the texts in chunks whose boundaries do not depend on the input batch boundaries."""
    remainder = []
    for batch in batches:
        chunks = list(iter_chunks(pa.concat_arrays([*remainder, batch["text"]])))
        yield from chunks[:-1]
        remainder = chunks[-1:]
    yield from remainder


def _sum_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(np.float64)
    for batch in batches:
        for shard_id, shard in zip(batch["number"].to_pylist(), batch["shard"]):
            sums[shard_id] += np.frombuffer(shard.as_buffer(), "f4")
    for shard_id, shard in sums.items():
        yield pa.record_batch(
            [[shard_id], [shard.astype("f4").tobytes()]], ["number", "shard"]
        )


def _score_with_shortlist(model: LanguageModel, docs: DataFrame) -> DataFrame:
    """Return each document's partial scores from the shortlist alone, and its ``unlisted`` words."""
    options = model.options
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.bounds, model.masses, model.weights, model.shortlist)
    )

    def score_chunk(texts: pa.Array, maxent: MaxEnt) -> pa.Array:
        _, symbol_counts, _, shortlist = model_broadcast.value
        tokens = Tokens.of(texts)
        symbols, log_probs = maxent.log_probabilities(tokens)
        # Build the hash table on the chunk's words, the smaller side. Shortlist words that are not
        # in the chunk map to a sentinel slot at index -1.
        word_indices = (
            pc.index_in(shortlist["word"], tokens.words).fill_null(-1).to_numpy()
        )
        counts = np.zeros(len(tokens.words) + 1, np.int64)
        counts[word_indices] = shortlist["n"].to_numpy()
        counts = counts[tokens.numbers]
        doc_indices = offsets_to_parent_indices(tokens.offsets)
        unlisted_offsets = lengths_to_offsets(counts == 0)[tokens.offsets]
        sums = {
            "n_tokens": np.diff(tokens.offsets).astype(np.int64),
            "n_listed": np.diff(tokens.offsets) - np.diff(unlisted_offsets),
            "listed_logs": np.bincount(doc_indices, np.log10(counts + 1)),
            "context_logs": np.bincount(
                doc_indices, log_probs / np.log(10) - np.log10(symbol_counts[symbols])
            ),
            "unlisted": list_array(
                tokens.words.take(tokens.numbers[counts == 0]), unlisted_offsets
            ),
        }
        return pa.StructArray.from_arrays(list(sums.values()), list(sums))

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        maxent = MaxEnt(options, *model_broadcast.value[:-1])
        for texts in batches:
            yield pa.concat_arrays(
                [score_chunk(chunk, maxent) for chunk in iter_chunks(texts)]
            )

    schema = (
        "n_tokens bigint, n_listed bigint, listed_logs double, context_logs double,"
        " unlisted array<string>"
    )
    sums = arrow_udf(score_batches, schema)(text_or_empty()).alias("sums")
    return docs.select("doc_id", sums).select("doc_id", "sums.*")
