"""Collocation extraction: phrases whose words co-occur far more often than expected by chance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from playlore.llm.phrase_counts import find_frequent_phrases
from playlore.operators.joins import lookup_join
from playlore.operators.ranking import top_per_group

# Fixed-point scale: a phrase with this score occurs exactly as often as expected by chance.
SCORE_SCALE = 1000

_PHRASE_KEY = ["lang", "phrase"]


def find_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    nested_percent: int = 100,
    **options: int,
) -> DataFrame:
    """Return ``lang, phrase, a, l, r, n, score`` for each frequent multi-word phrase.

    ``a`` is the phrase's count and ``n`` is the total word count of its language. Splitting the
    phrase in two gives parts with counts ``l`` and ``r``, and a score of
    ``floor(SCORE_SCALE * a * n / (l * r))`` in exact arithmetic. The lowest-scoring split is used,
    with ties going to the first. A phrase is excluded if a longer frequent phrase that contains it
    has at least ``nested_percent`` percent of its count.

    ``docs`` must have ``lang, text``. ``options`` are passed to ``find_frequent_phrases``, which
    documents the handling of edge-case rows, very long texts and empty tables.
    """
    return score_phrases(
        find_frequent_phrases(docs, min_count, max_words, **options), nested_percent
    )


def score_phrases(counts: DataFrame, nested_percent: int = 100) -> DataFrame:
    """Score the output of ``find_frequent_phrases`` as described in ``find_collocations``."""
    splits = counts.filter("size > 1").selectExpr(
        "*", "explode(sequence(1, size - 1)) AS k"
    )
    splits = splits.selectExpr(
        *(*_PHRASE_KEY, "n AS a", "size", "k"),
        "substring_index(phrase, ' ', k) AS head",
        "substring_index(phrase, ' ', k - size) AS tail",
    )
    # Extending a phrase never increases its count, so checking one-word extensions is enough.
    subphrases = splits.filter("k = size - 1").selectExpr("lang", "head AS phrase", "a")
    subphrases = subphrases.union(splits.filter("k = 1").select("lang", "tail", "a"))
    nested = subphrases.groupBy(_PHRASE_KEY).agg(F.max("a").alias("longer"))

    splits = lookup_join(
        splits, counts.filter("size = 0").select("lang", "n"), ["lang"]
    )
    for part_column, count_column in (("head", "l"), ("tail", "r")):
        part_counts = counts.selectExpr(
            "lang", f"phrase AS {part_column}", f"n AS {count_column}"
        )
        splits = lookup_join(splits, part_counts, ["lang", part_column])
    score = f"({SCORE_SCALE} * a::DECIMAL(19, 0) * n) DIV (l::DECIMAL(19, 0) * r)"
    min_split = expr(f"min(struct({score} AS score, k, l, r)) AS cut")
    scored = (
        splits.groupBy(*_PHRASE_KEY, "a", "n")
        .agg(min_split)
        .join(nested, _PHRASE_KEY, "left")
    )
    collocations = scored.filter(
        f"longer IS NULL OR 100 * longer < {nested_percent:d} * a"
    )
    return collocations.select(*_PHRASE_KEY, "a", "cut.l", "cut.r", "n", "cut.score")


def top_n_per_language(collocations: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` per language with their ``rank``, by score, count, then UTF-8 bytes."""
    top_n = top_per_group(
        collocations, ["lang"], [desc("score"), desc("a"), "phrase"], n
    )
    return top_n.selectExpr(
        "lang", "bigint(position) AS rank", "* EXCEPT (lang, position)"
    )
