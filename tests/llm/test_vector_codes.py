"""Tests for product quantization against a brute-force k-means reference."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from playlore.llm import queries
from playlore.llm.arrays import matrix_to_lists
from playlore.llm.code_blocks import curve_keys, pack_blocks, unpack_blocks
from playlore.llm.vector_codes import compress_vectors
from tests.llm.samples import read_stored_rows, make_vectors_df, with_clashing_columns
from tests.support import assert_rows


def brute_force_quantize(vectors, n_subspaces, n_centroids, n_iterations, scale):
    """Return the codes, quantization errors and codebooks for vectors already sorted by ID."""
    codes, errors, codebooks = [], 0, []
    for points in np.split(
        np.floor(scale * np.array(vectors, float)).astype(int), n_subspaces, axis=1
    ):
        centroids = points[:n_centroids].copy()
        for is_last in [False] * n_iterations + [True]:
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            for cluster in [] if is_last else set(assignments):
                centroids[cluster] = points[assignments == cluster].sum(axis=0) // sum(
                    assignments == cluster
                )
        codes.append(assignments.tolist())
        codebooks.append(centroids.tolist())
        errors += distances.min(axis=1)
    return list(map(bytes, zip(*codes))), errors.tolist(), codebooks


@pytest.mark.parametrize("block_size", [3, 128])
def test_matches_brute_force_with_ties_negative_means_and_duplicates(spark, block_size):
    vectors = np.random.default_rng(0).integers(-9, 6, (600, 4)) / 2
    vectors[::3] = vectors[0]
    vectors_df = make_vectors_df(spark, list(enumerate(vectors))[::-1]).repartition(4)
    compressed = compress_vectors(
        vectors_df, 2, 12, rounds=3, scale=1, block_size=block_size
    )
    codes, errors, codebooks = brute_force_quantize(vectors, 2, 12, 3, 1)
    assert compressed.codebooks.tolist() == codebooks
    assert_rows(compressed.codes, zip(range(600), codes, errors))


def test_drops_invalid_vectors_and_decodes_with_zero_padding(spark):
    valid_rows = [
        (1, [0.5, 2, 0]),
        (1, [1, 2, 3]),
        (1, [1, 2, 3]),
        (2, [-0.25]),
        (3, []),
        (None, [7]),
    ]
    invalid_rows = [
        (0, None),
        (0, [1.0, None]),
        (0, [np.nan]),
        (0, [1.0] * 9 + [np.inf]),
    ]
    vectors_df = with_clashing_columns(
        make_vectors_df(spark, invalid_rows + valid_rows[::-1])
    )
    compressed = compress_vectors(vectors_df, n_parts=2, rounds=1)
    padded = [[*map(float, vector), 0.0, 0.0, 0.0, 0.0][:4] for _, vector in valid_rows]
    codes, errors, codebooks = brute_force_quantize(padded, 2, 256, 1, 1024)
    assert compressed.codebooks.tolist() == codebooks
    assert compressed.codes.columns == [
        *vectors_df.drop("embedding").columns,
        "code",
        "error",
    ]
    result_df = compressed.codes.select(
        "vec_id", "code", "error", compressed.decoded(), "number"
    )
    assert_rows(
        result_df,
        zip([vec_id for vec_id, _ in valid_rows], codes, errors, padded, ["mine"] * 6),
    )


def test_handles_empty_input_and_rejects_overflowing_components(spark):
    empty = compress_vectors(make_vectors_df(spark, []), rounds=1)
    assert (empty.codes.count(), empty.codebooks.size) == (0, 0)
    with pytest.raises(ValueError, match="too large"):
        compress_vectors(make_vectors_df(spark, [(1, [1e30])]))


def test_bounding_boxes_prune_most_centroids_for_clustered_points():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-1000, 1000, (64, 4))
    points = centroids[rng.integers(64, size=20_000)] + rng.integers(-5, 6, (20_000, 4))
    points = points[np.argsort(curve_keys(points, centroids))]
    batch = pa.record_batch(
        {"part": [0] * 20_000, "row": range(20_000), "point": matrix_to_lists(points)}
    )
    [blocks] = pack_blocks([batch], 32)
    candidate_counts = [
        len(block.shortlist(centroids)) for block in unpack_blocks(blocks)
    ]
    assert np.median(candidate_counts) == 1 and np.mean(candidate_counts) < 6


def test_vector_codes_query_matches_brute_force(spark, small_tables):
    rows = sorted(
        read_stored_rows(small_tables, "embeddings"), key=lambda row: row["vec_id"]
    )
    rows = [row for row in rows if np.isfinite(np.array(row["embedding"], float)).all()]
    codes, errors, codebooks = brute_force_quantize(
        [row["embedding"] for row in rows], 4, 256, 4, 1024
    )
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] += error
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    expected = [
        (row["vec_id"], code.hex(), error, error_by_label[row["label"]], digest)
        for row, code, error in zip(rows, codes, errors)
    ]
    assert_rows(queries.vector_codes(spark, small_tables), expected)
