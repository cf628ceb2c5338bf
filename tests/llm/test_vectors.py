"""Tests for near-duplicate detection on embeddings."""

import math

import numpy as np
import pyarrow as pa
import pytest

from fraudlens.llm import queries
from fraudlens.llm.binary_codes import Quantizer
from fraudlens.llm.queries_sql import COSINE_COMPONENTS_SQL
from fraudlens.llm.tasks import map_groups
from fraudlens.llm.vectors import VectorParams, find_near_duplicate_vectors
from tests.llm.support import run_corpus_sql, brute_force_components
from tests.support import assert_same_rows, rows


def embeddings(spark, pairs):
    columns = {
        "vec_id": pa.array([vec_id for vec_id, _ in pairs], pa.int64()),
        "embedding": pa.array([vector for _, vector in pairs], pa.list_(pa.float32())),
        **{
            name: pa.nulls(len(pairs), pa.int32())
            for name in ("label", "digest", "node", "kept")
        },
    }
    return spark.createDataFrame(pa.table(columns))


def random_vector_at_cosine(rng, unit_vector, cosine):
    """Return a random unit vector with the given cosine similarity to ``unit_vector``."""
    orthogonal = rng.standard_normal(len(unit_vector))
    orthogonal -= unit_vector * (orthogonal @ unit_vector)
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def expected_rows(matrix):
    """Compute the expected rows by brute force, using each vector's index as its ID."""
    normed = matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    adjacency = (normed @ normed.T >= 0.95) & ~np.eye(len(normed), dtype=bool)
    components = brute_force_components(
        range(len(normed)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum(), components[n], components[n] == n)
        for n in range(len(normed))
    ]


@pytest.mark.parametrize("cosine", [0.2, 0.95])
def test_estimates_are_unbiased_and_match_reported_standard_error(cosine):
    unit_vector = np.eye(24)[0]
    pair = np.stack(
        [
            unit_vector,
            random_vector_at_cosine(np.random.default_rng(0), unit_vector, cosine),
        ]
    )
    results = []
    for seed in range(600):
        quantizer = Quantizer(24, seed)
        codes = quantizer.encode(pair)
        results.append(np.ravel(quantizer.estimate(codes[:1], codes[1:], cosine)))
    estimates, std_errors = np.transpose(results)
    assert estimates.mean() == pytest.approx(cosine, abs=0.015)
    assert estimates.std() == pytest.approx(std_errors.mean(), rel=0.12)


def test_chains_borderline_pairs_and_multi_tile_cluster_match_brute_force(spark):
    rng = np.random.default_rng(1)
    axis = np.eye(48)[0]
    vectors = [random_vector_at_cosine(rng, axis, 0) for _ in range(200)]
    vectors += [
        random_vector_at_cosine(rng, vectors[n], 0.9501 if n % 2 else 0.9499)
        for n in range(100)
    ]
    vectors += (
        [random_vector_at_cosine(rng, axis, 0.975) for _ in range(150)]
        + [axis] * 30
        + [5 * axis]
    )
    for step in range(40):
        vectors.append(
            random_vector_at_cosine(rng, vectors[-1] if step else vectors[199], 0.96)
        )
    matrix = np.array(vectors, np.float32)
    df = embeddings(spark, list(enumerate(matrix)))
    assert rows(
        find_near_duplicate_vectors(df, VectorParams(tile_rows=16))
    ) == expected_rows(matrix)


def test_dense_cluster_is_counted_exactly_without_pairwise_tile_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    axis = np.eye(48)[0]
    nearby_center = random_vector_at_cosine(rng, axis, 0.952)
    vectors = [random_vector_at_cosine(rng, axis, 0.998) for _ in range(1_000)]
    vectors += vectors[:20] + [
        random_vector_at_cosine(rng, nearby_center, 0.998) for _ in range(20)
    ]
    vectors += [
        random_vector_at_cosine(rng, axis, cosine)
        for cosine in [0.952, 0.97, 0, 0, 0] * 5
    ]
    input_row_counts = []

    def map_groups_spy(input_df, *args):
        input_row_counts.append(input_df.count())
        return map_groups(input_df, *args)

    monkeypatch.setattr("fraudlens.llm.vectors.map_groups", map_groups_spy)
    matrix = np.array(vectors, np.float32)
    params = VectorParams(tile_rows=16)
    df = embeddings(spark, list(enumerate(matrix)))
    assert rows(find_near_duplicate_vectors(df, params)) == expected_rows(matrix)
    n_bands, _ = params.banding(len(matrix))
    assert max(input_row_counts) < 4 * n_bands * len(matrix)


def test_invalid_vectors_are_singletons_and_duplicate_rows_match_each_other(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    valid = [
        (20, [3e38, 3e38]),
        (21, [1e-40, 1e-40]),
        (22, [1.0, 1.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    df = embeddings(spark, [*enumerate(invalid), *valid, *[(30, [-1.0, 2.0])] * 2])
    assert rows(find_near_duplicate_vectors(df)) == [
        *((n, 0, n, True) for n in range(12)),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        *[(30, 1, 30, True)] * 2,
        (None, 0, None, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicate_vectors(embeddings(spark, []))) == []


def test_query_matches_reference_sql(spark, small_data_dir):
    actual = queries.embedding_duplicates(spark, small_data_dir)
    assert_same_rows(actual, run_corpus_sql(COSINE_COMPONENTS_SQL, small_data_dir))
