"""Distinguish randomly generated strings from ordinary text using only SQL expressions.

A token's *encoding* is the smallest standard alphabet that contains all its characters. Four tests
measure its deviation from uniform sampling over that alphabet: chi-squared tests on symbols and on
character classes, a runs test around the alphabet's midpoint, and a serial correlation test. The
token's ``gap`` is the sum of the four statistics.

The gap of a random token is independent of its length, while that of ordinary text grows by at
least the encoding's ``structure`` per character. The null hypothesis is that a token is ordinary
text, so a short token can never have a small p-value. The false discovery rate is controlled
(Benjamini and Hochberg, 1995) separately for each encoding and length band, so that a large number
of long words cannot mask a secret key.
"""

from collections.abc import Callable
from string import ascii_lowercase as LOWER
from string import ascii_uppercase as UPPER
from string import digits as DIGITS
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    btrim,
    coalesce,
    col,
    desc,
    expr,
    floor,
    greatest,
    lit,
    log2,
    octet_length,
    sqrt,
    when,
)

from playlore.scratch import materialize


class Encoding(NamedTuple):
    """An even-sized alphabet and a low estimate of the per-character gap of ordinary text."""

    name: str
    alphabet: str
    structure: float


# Ordered by alphabet size. Words are distributed far more uniformly over a single-case alphabet
# than names are over a mixed-case one.
ENCODINGS = (
    Encoding("decimal", DIGITS, 0.25),
    Encoding("hex", DIGITS + "abcdef", 0.5),
    Encoding("upper hex", DIGITS + "ABCDEF", 0.5),
    Encoding("lower case", LOWER, 0.25),
    Encoding("upper case", UPPER, 0.25),
    Encoding("base32", "234567" + UPPER, 0.4),
    Encoding("base36", DIGITS + LOWER, 0.4),
    Encoding("upper base36", DIGITS + UPPER, 0.4),
    Encoding("letters", UPPER + LOWER, 0.7),
    Encoding("base62", DIGITS + UPPER + LOWER, 0.9),
    Encoding("base64", "+/" + DIGITS + UPPER + LOWER, 0.9),
    Encoding("base64url", "-_" + DIGITS + UPPER + LOWER, 0.9),
    Encoding("mixed", "+-/_" + DIGITS + UPPER + LOWER, 0.9),
)

# The nine most frequent letters in Western European prose, and the remaining letters.
_FREQUENT = "aehinorst"
_RARE = "bcdfgjklmpquvwxyz"
CHAR_CLASSES = (DIGITS, _FREQUENT, _RARE, _FREQUENT.upper(), _RARE.upper(), "+-/_")

# P-values are rounded up to this many levels per factor of two, so a small histogram can rank them.
LEVELS_PER_BIT = 8
_MIN_P_VALUE = 1e-30
_STRATUM_KEY = ["encoding", "band"]

# Single pass over a token, mapping each character to its offset from the alphabet's midpoint. The
# outer ``transform`` evaluates the bytes once, which keeps the pass linear in the token's length.
_STEPS = """transform(array(binary(token)), bytes -> aggregate(
    sequence(1, n),
    struct(0D AS last, 0D AS products, 0L AS crossings),
    (sums, place) -> transform(
        array(instr(alphabet, string(substr(bytes, place, 1))) - (size + 1) / 2),
        value -> struct(
            value AS last,
            sums.products + sums.last * value AS products,
            sums.crossings + int(sums.last * value < 0) AS crossings))[0]))[0]"""
# Normal CDF approximation, within 0.3% in both tails (Börjesson and Sundberg, 1979).
_NORMAL_CDF_SQL = """abs(int(z > 0)
    - exp(-z * z / 2) / sqrt(2 * pi()) / (0.661 * abs(z) + 0.339 * sqrt(z * z + 5.51)))"""


def run_randomness_tests(tokens: DataFrame) -> DataFrame:
    """Run the randomness tests on each ``token`` of two or more characters.

    Null tokens and tokens that match no encoding are dropped. Returns ``token, encoding, n``, the
    four statistics, their sum ``gap``, and ``p_value``: the probability that an ordinary string of
    the same length looks at least as random.
    """
    matches = (
        when(btrim("token", lit(e.alphabet)) == "", i) for i, e in enumerate(ENCODINGS)
    )
    indexed_df = tokens.select("token", coalesce(*matches).alias("number"))
    valid_df = indexed_df.filter(
        "number IS NOT NULL AND octet_length(token) > 1"
    ).select(
        "token",
        octet_length("token").alias("n"),
        _lookup_by_encoding(lambda e: e.name).alias("encoding"),
        _lookup_by_encoding(lambda e: e.alphabet).alias("alphabet"),
        _lookup_by_encoding(lambda e: len(e.alphabet)).alias("size"),
        _lookup_by_encoding(lambda e: e.structure).alias("structure"),
        *(
            _class_size(char_class).alias(f"size_{i}")
            for i, char_class in enumerate(CHAR_CLASSES)
        ),
    )
    statistics = {
        "symbols": "pow(size * squares / n - n - size + 1, 2) / (2 * (size - 1) * (1 - 1 / n))",
        "classes": " + ".join(
            f"coalesce(try_divide(size * pow(n - length(translate(token, '{char_class}', '')), 2),"
            f" bigint(n) * size_{i}), 0)"
            for i, char_class in enumerate(CHAR_CLASSES)
        )
        + " - n",
        "runs": "pow(2 * steps.crossings - (n - 1), 2) / (n - 1)",
        "serial": "pow(steps.products / ((size * size - 1) / 12), 2) / (n - 1)",
    }
    squares_sql = """aggregate(split(alphabet, ''), 0D,
        (total, symbol) -> total + pow(n - octet_length(replace(token, symbol)), 2))"""
    dof_sql = " + ".join(
        ["2", *(f"int(size_{i} > 0)" for i in range(len(CHAR_CLASSES)))]
    )
    stats_df = valid_df.selectExpr(
        "*", f"{squares_sql} AS squares", f"{_STEPS} AS steps"
    ).selectExpr(
        *("token", "encoding", "n", f"structure * n + {dof_sql} - 1 AS ordinary_gap"),
        *(f"greatest({formula}, 0) AS {name}" for name, formula in statistics.items()),
    )
    stats_df = stats_df.withColumn("gap", expr(" + ".join(statistics)))
    # The square root of a non-central chi-squared variable is roughly normal with variance <= 1.
    stats_df = stats_df.withColumn("z", sqrt("gap") - sqrt("ordinary_gap"))
    return stats_df.withColumn("p_value", expr(_NORMAL_CDF_SQL)).drop(
        "z", "ordinary_gap"
    )


def find_random_tokens(
    tokens: DataFrame, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Deduplicate tokens and return the significant rows of ``run_randomness_tests``."""
    if not 0 < false_discovery_rate < 1:
        raise ValueError(f"need a rate between 0 and 1, not {false_discovery_rate}")
    level = floor(-LEVELS_PER_BIT * log2(greatest("p_value", lit(_MIN_P_VALUE))))
    stats_df = run_randomness_tests(tokens.select("token").distinct())
    length_band = expr("length(bin(bigint(n) * n))")
    stats_df = materialize(stats_df.withColumns({"band": length_band, "level": level}))

    stratum = Window.partitionBy(_STRATUM_KEY)
    quantile = F.sum("count").over(stratum.orderBy(desc("level"))) / F.sum(
        "count"
    ).over(stratum)
    passes = (
        F.pow(2.0, -col("level") / LEVELS_PER_BIT) <= false_discovery_rate * quantile
    )
    histogram = (
        stats_df.groupBy(*_STRATUM_KEY, "level").count().withColumn("passes", passes)
    )
    thresholds = (
        histogram.filter("passes")
        .groupBy(_STRATUM_KEY)
        .agg(F.min("level").alias("bar"))
    )
    # Safe to broadcast: there is at most one threshold per encoding for each of 62 bands.
    significant_df = stats_df.join(broadcast(thresholds), _STRATUM_KEY).filter(
        "level >= bar"
    )
    return significant_df.select(stats_df.drop("band", "level").columns)


def _lookup_by_encoding(getter: Callable[[Encoding], object]) -> Column:
    return lit([getter(encoding) for encoding in ENCODINGS])[col("number")]


def _class_size(char_class: str) -> Column:
    return _lookup_by_encoding(
        lambda encoding: len(set(char_class) & set(encoding.alphabet))
    )
