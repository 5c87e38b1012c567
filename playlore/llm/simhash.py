"""Near-duplicate detection with SimHash (Charikar, 2002), using single-wildcard variants.

Fingerprints are split into d // 2 + 1 segments, so two fingerprints within Hamming distance d have
a segment that differs in at most one bit. Exact segment matching would need twice as many segments
of half the length, causing far more collisions between unrelated fingerprints. Two segment values
are within one bit if and only if they share a *variant*: the value with one bit as a wildcard.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_and,
    bit_or,
    coalesce,
    collect_list,
    expr,
    isnull,
    struct,
)
from xxhash import xxh64_intdigest

from playlore.llm.components import connected_components, find_local_roots
from playlore.llm.corpus import DOC_KEY, with_doc_key, unpack_row
from playlore.operators.joins import lookup_join, spread
from playlore.operators.ranking import with_position
from playlore.scratch import materialize_and_clean_up, materialize
from playlore.session import configure

SHINGLE_SEED = 42
# Fingerprints that share a segment value are verified in bundles of at most this size.
BUNDLE_SIZE = 512
# Long texts are shingled and hashed in chunks of about this many bytes.
STRETCH_BYTES = 1 << 17

_WHITESPACE_RE = re.compile(rb"\s")


def fingerprint(text: Column | str, shingle_length: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles, counting repeats and lowercasing A-Z.

    A bit is set if it is set in the XXH64 of more than half the shingles. A text shorter than one
    shingle is treated as a single shingle. Null texts and texts with no words hash to 0.
    """
    if shingle_length < 1:
        raise ValueError(f"shingle_length must be positive, not {shingle_length}")

    def simhash(texts: pa.Array) -> pa.Array:
        text_bytes = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            [_simhash(text, shingle_length) for text in text_bytes], pa.int64()
        )

    return arrow_udf(simhash, "bigint")(text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_length: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each row of ``docs``.

    Two documents share an edge if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Rows with null ids are included,
    but ``component_id`` is null only if every id in the component is null. Very long texts are
    fingerprinted in full, in bounded chunks. Empty input produces an empty result.
    """
    members = _assign_components(docs, shingle_length, max_distance)
    min_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(members, min_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_length: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per ``find_near_duplicate_groups`` group."""
    sort_key = struct(isnull("doc_id"), *DOC_KEY)
    groups = _assign_components(docs, shingle_length, max_distance).groupBy("root")
    min_keys = materialize(
        groups.agg(*(F.min(sort_key)[name].alias(name) for name in DOC_KEY))
    )
    retained = (
        with_doc_key(docs).select(*DOC_KEY, "row").join(min_keys, DOC_KEY, "left_semi")
    )
    return unpack_row(retained.dropDuplicates(DOC_KEY))


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bundle_size: int = BUNDLE_SIZE
) -> DataFrame:
    """Return edges ``a, b`` that connect all ``fingerprint`` values within ``max_distance`` bits.

    Fingerprints are deduplicated first. Each pair of bundles emits a spanning forest rather than
    every matching pair.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(f"max_distance must lie between 0 and 63, not {max_distance}")
    n_segments = max_distance // 2 + 1
    bundles = _build_bundles(
        fingerprints.select("fingerprint").distinct(), n_segments, bundle_size
    )

    def select_bundle_masks(side: str) -> DataFrame:
        return bundles.selectExpr(
            "segment",
            f"value AS {side}_value",
            f"struct(bundle, in_all, in_any) AS {side}",
        )

    pairs = _find_close_segment_pairs(bundles, -(-64 // n_segments))
    for side in "ab":
        pairs = lookup_join(
            pairs, select_bundle_masks(side), ["segment", f"{side}_value"]
        )
    # A bit set in every member of one bundle and no member of the other differs in every pair.
    lower_bound = "bit_count((a.in_all & ~b.in_any) | (b.in_all & ~a.in_any))"
    candidates = pairs.filter(
        f"{lower_bound} <= {max_distance:d} AND (a_value != b_value OR a.bundle <= b.bundle)"
    ).selectExpr("a.bundle AS a", "b.bundle AS b")
    for side in "ab":
        members = bundles.selectExpr(f"bundle AS {side}", f"members AS {side}_members")
        candidates = lookup_join(candidates, members, [side])
    verify = partial(_verify_candidates, max_distance=max_distance)
    return spread(candidates, ["a", "b"]).mapInArrow(verify, "a bigint, b bigint")


def _assign_components(
    docs: DataFrame, shingle_length: int, max_distance: int
) -> DataFrame:
    """Return ``DOC_KEY, doc_id, fingerprint, root``, where ``root`` identifies the component."""

    def compute_components() -> DataFrame:
        fingerprint_col = fingerprint("text", shingle_length).alias("fingerprint")
        hashed = materialize(
            with_doc_key(docs).select(*DOC_KEY, "doc_id", fingerprint_col)
        )
        roots = connected_components(find_near_duplicate_edges(hashed, max_distance))
        joined = lookup_join(
            hashed, roots.toDF("fingerprint", "root"), ["fingerprint"], "left"
        )
        return joined.withColumn("root", coalesce("root", "fingerprint"))

    return materialize_and_clean_up(configure(docs.sparkSession), compute_components)


def _build_bundles(
    fingerprints: DataFrame, n_segments: int, bundle_size: int
) -> DataFrame:
    """Bundle sorted, distinct fingerprints by segment value, with each bundle's AND/OR masks."""
    bounds = [64 * segment // n_segments for segment in range(n_segments + 1)]
    values = ", ".join(
        f"shiftrightunsigned(shiftleft(fingerprint, {start}), {64 - stop + start})"
        for start, stop in pairwise(bounds)
    )
    segments = fingerprints.selectExpr(
        "*", f"posexplode(array({values})) AS (segment, value)"
    )
    numbered = with_position(segments, ["segment", "value", "fingerprint"])
    runs = numbered.groupBy(
        "segment", "value", expr(f"position DIV {bundle_size:d} AS run")
    )
    bundles = runs.agg(
        F.min("position").alias("bundle"),
        collect_list("fingerprint").alias("members"),
        bit_and("fingerprint").alias("in_all"),
        bit_or("fingerprint").alias("in_any"),
    )
    return materialize(bundles.drop("run"))


def _find_close_segment_pairs(bundles: DataFrame, n_bits: int) -> DataFrame:
    """Return ``segment, a_value, b_value`` for segment values that differ in at most one bit.

    The wildcard is encoded as 0, so variants that mask a 0 bit all equal the original value and are
    indexed only once. Each variant belongs to at most two values, so the join has no hot keys.
    """
    values = bundles.groupBy("segment", "value").agg(
        expr("bit_and(in_all) != bit_or(in_any) AS is_shared")
    )
    values = materialize(values)
    wildcards = values.selectExpr("*", f"explode(sequence(0Y, {n_bits - 1}Y)) AS bit")
    variants = wildcards.filter("getbit(value, bit) = 1").selectExpr(
        "segment", "bit", "value ^ shiftleft(1L, bit) AS value"
    )
    # Size estimates ignore ``explode``, so prevent the planner from choosing a broadcast join.
    neighbors = variants.join(
        values.hint("shuffle_hash"), ["segment", "value"]
    ).selectExpr("segment", "value AS a_value", "value | shiftleft(1L, bit) AS b_value")
    return neighbors.union(
        values.filter("is_shared").select("segment", "value", "value")
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = [np.empty((2, 0), np.int64)]
        for left, right in zip(batch["a_members"], batch["b_members"]):
            left = left.values.to_numpy()
            right = right.values.to_numpy()
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            a, b = np.nonzero(distances <= max_distance)
            nodes, node_ids = np.unique(np.append(left, right), return_inverse=True)
            roots = nodes[
                find_local_roots(node_ids[a], node_ids[len(left) + b], len(nodes))
            ]
            forests.append(np.stack([nodes, roots])[:, nodes != roots])
        yield pa.record_batch(list(np.concatenate(forests, axis=1)), names=["a", "b"])


def _simhash(text: bytes, shingle_length: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int32), 0
    for words in _iter_word_chunks(text, shingle_length):
        shifted = (words[shift:] for shift in range(min(shingle_length, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _iter_word_chunks(text: bytes, shingle_length: int) -> Iterator[list[bytes]]:
    """Yield a text's words in bounded chunks that overlap so each shingle is in exactly one."""
    words, start = [], 0
    while boundary := _WHITESPACE_RE.search(text, start + STRETCH_BYTES):
        words = words + text[start : boundary.start()].lower().split()
        start = boundary.start()
        if len(words) > shingle_length:
            yield words[:-1]
            words = words[-shingle_length:]
    yield words + text[start:].lower().split()
