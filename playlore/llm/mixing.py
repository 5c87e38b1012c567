"""Mixing sources to target weights, with built-in functions only.

Every document gets a hash-random key. Each source is sorted by key in ranges, running totals of
the sizes are taken across the ranges, and the source is cut where its budget is spent. A budget
above the source's size repeats all of it first. Only keys and sizes are sorted; the outcome is one
cut point per source, which the documents are held against where they lie.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from playlore.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    unpack_row,
    text_or_empty,
)
from playlore.llm.prefix_sums import with_prefix_sums
from playlore.operators.joins import lookup_join
from playlore.operators.ranking import with_position
from playlore.scratch import materialize_and_clean_up, materialize
from playlore.session import configure

# The words that a document gives beyond the whole epochs of its source.
_LAST_EPOCH_WORDS_SQL = (
    "CASE WHEN key < cut_key THEN size WHEN key = cut_key THEN cut_words ELSE 0 END"
)


@dataclass(frozen=True)
class CorpusSizes:
    """The size in words of every document and of every source. A null source is a source.

    ``documents`` has ``doc_id, source, key, size`` and ``sources`` has ``source, source_size``.
    """

    documents: DataFrame
    sources: DataFrame
    seed: int


@dataclass(frozen=True)
class MixPlan:
    """Per source: ``source_size, target``, its whole ``epochs`` and where the last one is cut.

    The words taken from a source are its target, rounded. The one exception are repeated rows,
    which have one key: if the cut falls on them they share what is left, rounded down.
    """

    census: CorpusSizes
    cuts: DataFrame

    def allocation(self) -> DataFrame:
        """``doc_id, size, source_size, target, taken, source`` for every document."""
        return _join_on_source(self.census.documents, self.cuts).selectExpr(
            *("doc_id", "size", "source_size", "target"),
            f"epochs * size + {_LAST_EPOCH_WORDS_SQL} AS taken",
            "source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """The mix of the counted documents: each row once per ``epoch`` that takes it, from 0.

        The text at a source's cut ends after its last word taken. Rows without words are left out.
        """
        rows = docs.filter(text_or_empty().rlike(WORD_PATTERN)).select(
            "source", _random_key(self.census.seed), struct("*").alias("row")
        )
        is_extra = "coalesce(key < cut_key OR key = cut_key AND cut_words > 0, false)"
        repeated = _join_on_source(rows, self.cuts).selectExpr(
            "*",
            f"posexplode(array_repeat(0, int(epochs) + int({is_extra}))) AS (epoch, unused)",
        )
        words = regexp_extract_all(
            "row.text", lit(rf"\G{WHITESPACE_PATTERN}+{WORD_PATTERN}"), 0
        )
        head = array_join(F.slice(words, 1, col("cut_words").cast("int")), "")
        text = when(expr("epoch = epochs AND key = cut_key"), head).otherwise(
            col("row.text")
        )
        return unpack_row(repeated, {"text": text, "epoch": col("epoch")})


def compute_corpus_sizes(docs: DataFrame, seed: int = 0) -> CorpusSizes:
    """Count the words of ``doc_id, source, text``. A null text has none."""
    configure(docs.sparkSession)
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    documents = materialize(docs.select("doc_id", "source", _random_key(seed), size))
    sources = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    return CorpusSizes(documents, materialize(sources), seed)


def assign_round_robin_weights(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """``source, weight``: the weights dealt in turn to the sources by code point, null last."""
    placed = with_position(sources.select("source"), [col("source").asc_nulls_last()])
    turn = ((col("position") - 1) % len(weights)).cast("int")
    return placed.select(
        "source", lit([float(w) for w in weights])[turn].alias("weight")
    )


def plan_mix(
    census: CorpusSizes, weights: DataFrame, volume: float, max_epochs: float
) -> MixPlan:
    """Share ``volume`` times all words among the sources by their ``weight``.

    No source gives more than ``max_epochs`` times its size; the excess goes to the others by
    weight, as far as they can take it. A source without a positive weight gives nothing. A very
    long text counts with all its words, and an empty table gives an empty mix.
    """
    if volume < 0 or max_epochs <= 0:
        raise ValueError(
            f"need a volume from 0 and positive epochs, not {volume}, {max_epochs}"
        )

    def find_cuts() -> DataFrame:
        targets = _compute_targets(
            _join_on_source(census.sources, weights, "left"), volume, max_epochs
        )
        budget = "bigint(round(target))"
        budgets = targets.selectExpr(
            "*",
            f"{budget} DIV greatest(source_size, 1) AS epochs",
            f"{budget} % greatest(source_size, 1) AS rest",
        )
        budgets = materialize(budgets)
        keys = census.documents.groupBy("source", "key").agg(
            F.sum("size").alias("words"), count("*").alias("copies")
        )
        summed = with_prefix_sums(keys, "source", ["key"], ["words"])
        at_cut = _join_on_source(summed, budgets).filter(
            "words_before <= rest AND rest < words_before + words"
        )
        cuts = at_cut.selectExpr(
            "source", "key AS cut_key", "(rest - words_before) DIV copies AS cut_words"
        )
        return _join_on_source(budgets.drop("rest"), cuts, "left")

    return MixPlan(census, materialize_and_clean_up(weights.sparkSession, find_cuts))


def _compute_targets(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """``source, source_size, target``, with one number of words per weight for all uncapped.

    Sources reach their cap in the order of cap per weight. Supposing that the first j are capped
    gives a rate for the rest that is never too high, and is right for the true j.
    """
    sources = sources.selectExpr(
        "source",
        "source_size",
        "greatest(double(weight), 0D) AS weight",
        f"source_size * {float(max_epochs)}D AS cap",
    )
    all_words, all_weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    weighted = sources.filter("weight > 0").selectExpr(
        "*", "0 AS mix", "cap / weight AS reach"
    )
    summed = with_prefix_sums(weighted, "mix", ["reach", "source"], ["cap", "weight"])
    words_left = lit(volume * (all_words or 0)) - col("cap_before")
    weight_left = greatest(lit(all_weight or 0.0) - col("weight_before"), "weight")
    [rate] = summed.agg(F.max(words_left / weight_left)).first()
    target = least("cap", col("weight") * (rate or 0.0)).alias("target")
    return sources.select("source", "source_size", target)


def _random_key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", text_or_empty()).alias("key")


def _join_on_source(
    rows: DataFrame, per_source: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``source``; boxed in a struct, null meets null."""
    boxed = struct("source").alias("_source")
    others = per_source.select(boxed, *per_source.drop("source").columns)
    return lookup_join(rows.select("*", boxed), others, ["_source"], how).drop(
        "_source"
    )
