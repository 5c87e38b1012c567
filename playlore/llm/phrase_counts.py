"""Count all frequent phrases exactly, using dynamic itemset counting (Brin et al., 1997).

The corpus is hash-partitioned into a few shards, which are scanned cyclically, one per step. Single
words are counted from the first step. A longer phrase's counter starts as soon as both subphrases
that are one word shorter reach the threshold, even mid-cycle, so one scan counts several lengths at
once. A counter stops after it has seen every shard once, and the search ends when none is active.

Counters are stored in a distributed table keyed by phrase. Candidates are never materialized: tasks
identify them from the broadcast marks table (see ``phrase_scan``), whose size is bounded.
"""

import logging
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod

from playlore.llm.corpus import text_or_empty
from playlore.llm.language_profiles import UNDETERMINED
from playlore.llm.phrase_scan import (
    COUNT_SCHEMA,
    NEVER,
    ShardScan,
    hash_phrases_to_cells,
)
from playlore.scratch import (
    RollingTable,
    materialize_and_clean_up,
    materialize,
    new_location,
)
from playlore.session import configure
from playlore.sources import files

logger = logging.getLogger(__name__)

# The marks table has roughly one single-byte cell per this many bytes of stored text.
_BYTES_PER_CELL = 32
_MIN_CELLS = 1 << 12
_COUNTER_KEY = ["lang", "phrase", "size", "since"]


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int = 5,
    n_shards: int = 3,
    max_mark_bits: int = 27,
) -> DataFrame:
    """Find the phrases that occur at least ``min_count`` times in a language.

    Returns ``lang, phrase, size, n, since``, where ``size`` is the number of words, ``n`` the count
    including overlaps, and ``since`` the step at which the counter started. The empty phrase holds
    the language's total word count. Counts depend on neither ``n_shards`` nor ``max_mark_bits``,
    which limits the marks table to ``2 ** max_mark_bits`` bytes.

    ``docs`` must have ``lang, text``; other columns are ignored. A null language is treated as
    ``und`` and a null text as empty. Duplicate rows are all counted, and an empty table yields no
    phrases. Very long texts are counted in full, in chunks of bounded size.
    """
    if min(min_count, max_words, n_shards) < 1 or max_words * n_shards >= NEVER:
        raise ValueError(
            f"need positive settings, and max_words * n_shards below {NEVER}"
        )
    spark = configure(docs.sparkSession)

    def search() -> DataFrame:
        shards, n_bytes = _write_shards(docs, n_shards)
        mark_bits = min(
            max(n_bytes // _BYTES_PER_CELL, _MIN_CELLS).bit_length(), max_mark_bits
        )
        marks = np.full(1 << mark_bits, NEVER, np.uint8)
        counter_table = RollingTable(spark)
        active_counters = spark.createDataFrame([], COUNT_SCHEMA).limit(0)
        results = []
        step, last_start = 0, 0
        while step < last_start + n_shards:
            shard = shards.filter(col("shard") == step % n_shards).drop("shard")
            broadcast_marks = spark.sparkContext.broadcast(marks)
            counters = _update_counters(
                shard,
                active_counters,
                ShardScan(step, n_shards, max_words),
                broadcast_marks,
            )
            is_done = col("since") + n_shards == step + 1
            is_frequent = col("n") >= min_count
            counters = counter_table.replace(counters.filter(is_frequent | ~is_done))
            broadcast_marks.destroy()

            active_counters = counters.filter(~is_done)
            frequent = materialize(counters.filter(is_frequent).hint("rebalance"))
            results.append(frequent.filter(is_done))
            is_extendable = col("size").between(1, max_words - 1)
            newly_frequent = frequent.filter(
                is_extendable & (col("before") < min_count)
            )
            if n_marked := _mark_cells(marks, newly_frequent, step):
                last_start = step + 1
            logger.info("step %d set %d marks", step, n_marked)
            step += 1
        return reduce(DataFrame.union, results).select(
            "lang", "phrase", "size", "n", "since"
        )

    return materialize_and_clean_up(spark, search)


def _write_shards(docs: DataFrame, n_shards: int) -> tuple[DataFrame, int]:
    """Write ``lang, text, shard`` and return the stored table and its size in bytes.

    The table is partitioned by ``shard`` so that each scan reads only one shard.
    """
    spark = docs.sparkSession
    location = new_location(docs.sparkSession, "shards")
    lang = coalesce(col("lang").cast("string"), lit(UNDETERMINED))
    texts = docs.select(lang.alias("lang"), text_or_empty().alias("text"))
    texts = texts.withColumn("shard", pmod(F.hash("text"), lit(n_shards)))
    writer = texts.sortWithinPartitions("shard", "lang").write.partitionBy("shard")
    writer.parquet(location, compression="zstd")
    return spark.read.schema(texts.schema).parquet(location), files.total_bytes(
        spark, location
    )


def _update_counters(
    shard: DataFrame, active_counters: DataFrame, scan: ShardScan, marks: Broadcast
) -> DataFrame:
    """Add one shard's counts to the active counters, keeping each previous count in ``before``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from scan.count(batch, marks.value)

    shard_counts = shard.mapInArrow(count_partition, COUNT_SCHEMA).selectExpr(
        *_COUNTER_KEY, "n", "0L AS before"
    )
    combined = shard_counts.union(
        active_counters.selectExpr(*_COUNTER_KEY, "n", "n AS before")
    )
    return combined.groupBy(_COUNTER_KEY).agg(
        *(F.sum(name).alias(name) for name in ("n", "before"))
    )


def _mark_cells(marks: np.ndarray, newly_frequent: DataFrame, step: int) -> int:
    """Write ``step`` to the unmarked cells of newly frequent phrases and return how many were set.

    Cells are collected as a bitmap, which stays smaller than ``marks`` however many there are.
    """
    n_cells = len(marks)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from hash_phrases_to_cells(batch, n_cells)

    phrases = newly_frequent.select("lang", "size", "phrase").sortWithinPartitions(
        "lang", "size"
    )
    bitmap = phrases.mapInArrow(hash_partition, "cell bigint").groupBy(
        expr("cell DIV 64 AS word")
    )
    bitmap = bitmap.agg(expr("bit_or(shiftleft(1L, int(cell % 64))) AS bits")).toArrow()
    word_idx = bitmap["word"].to_numpy()
    bits = bitmap["bits"].to_numpy()
    n_marked = 0
    for bit in range(64):
        cells = 64 * word_idx[bits >> bit & 1 == 1] + bit
        n_marked += np.count_nonzero(marks[cells] == NEVER)
        marks[cells] = np.minimum(marks[cells], step)
    return n_marked
