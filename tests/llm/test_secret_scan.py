"""Tests for secret scanning. All keys, tokens and passwords here are synthetic."""

import hashlib
import math
import random
import re
from collections import defaultdict
from itertools import pairwise
from statistics import NormalDist

import pytest

from playlore.llm import queries
from playlore.llm.randomness import (
    CHAR_CLASSES,
    ENCODINGS,
    find_random_tokens,
    run_randomness_tests,
)
from playlore.scratch import materialize
from tests.support import assert_rows, table

ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 8),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}
ALPHABETS = {encoding.name: encoding.alphabet for encoding in ENCODINGS}
NON_SECRET_TEXT = """internationalization Donaudampfschifffahrtsgesellschaft getElementsByTagNameNS
    AbstractSingletonProxyFactoryBean MAXIMUM_NUMBER_OF_RETRIES usr/local/share/applications
    abcdefghijklmnopqrstuvwxyz0123456789 00000000000000000001 ------------------------
    state-of-the-art-results convertUtf8StringToInt64Value xxxxxxxxxxxxxxxxxxxxxxxxxxxx""".split()


def reference_spans(text):
    matches = [
        (match.start(), order, match.end(), kind)
        for order, (kind, (pattern, min_length)) in enumerate(SECRET_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def generate_fake_key(seed, encoding, length):
    return "".join(random.Random(seed).choices(ALPHABETS[encoding], k=length))


def spans_by_row(spans_df):
    return [
        (row.doc_id, [tuple(span) for span in row.spans]) for row in spans_df.collect()
    ]


def reference_randomness_tests(token):
    name, alphabet, structure = next(
        e for e in ENCODINGS if set(token) <= set(e.alphabet)
    )
    n, size = len(token), len(alphabet)

    def chi_squared(groups):
        expected = [n * len(group) / size for group in groups]
        observed = [sum(symbol in group for symbol in token) for group in groups]
        return sum(
            (count - mean) ** 2 / mean for count, mean in zip(observed, expected)
        )

    classes = [
        overlap for members in CHAR_CLASSES if (overlap := set(members) & set(alphabet))
    ]
    products = [
        a * b for a, b in pairwise(alphabet.index(c) - (size - 1) / 2 for c in token)
    ]
    statistics = [
        (chi_squared(alphabet) - size + 1) ** 2 / (2 * (size - 1) * (1 - 1 / n)),
        chi_squared(classes),
        (sum(product < 0 for product in products) - (n - 1) / 2) ** 2 / ((n - 1) / 4),
        (sum(products) / ((size**2 - 1) / 12)) ** 2 / (n - 1),
    ]
    z = math.sqrt(sum(statistics)) - math.sqrt(structure * n + len(classes) + 1)
    return (token, name, n, *statistics, sum(statistics)), NormalDist().cdf(z)


def test_statistics_and_detected_tokens_match_reference(spark):
    tokens = {
        generate_fake_key(n, name, 16 + n % 30) for name in ALPHABETS for n in range(40)
    }
    tokens = sorted(tokens) + NON_SECRET_TEXT
    tokens_df = table(
        spark, [(t,) for t in [*tokens, None, "", "a", "not in any"]], "token string"
    )
    results = run_randomness_tests(tokens_df).toArrow()
    assert_rows(
        results.drop_columns("p_value"),
        [reference_randomness_tests(t)[0] for t in tokens],
        1e-9,
    )

    strata = defaultdict(list)
    for row in results.to_pylist():
        assert row["p_value"] == pytest.approx(
            reference_randomness_tests(row["token"])[1], rel=0.005
        )
        rounded = 2 ** (math.ceil(8 * math.log2(row["p_value"])) / 8)
        strata[row["encoding"], (row["n"] ** 2).bit_length()].append(
            (rounded, row["token"])
        )
    expected = []
    for ranked in map(sorted, strata.values()):
        significant_ranks = [
            i for i, (p, _) in enumerate(ranked, 1) if p <= 0.05 * i / len(ranked)
        ]
        expected += [
            (token,) for _, token in ranked[: max(significant_ranks, default=0)]
        ]
    assert 0 < len(expected) < len(tokens)
    assert_rows(
        find_random_tokens(tokens_df.union(tokens_df.limit(50))).select("token"),
        expected,
    )
