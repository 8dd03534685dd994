"""Tests for binary embedding codes and near-duplicate clustering."""

import math

import numpy as np
import pytest

from flatkin.llm.binary_codes import Codes, sample_lsh_bands
from flatkin.llm.embedding_dedup import LshConfig, group_near_duplicates
from tests.llm import brute_force
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>, label int, node string, vector string, kept string"


def generate_vectors_at_cosine(rng, vectors, cosine):
    """Return one random vector per input row, with the given cosine similarity to that row."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def check(spark, rows, config):
    df = spark.createDataFrame([(*row, "x", "x", "x") for row in rows], SCHEMA)
    assert_same_rows(
        group_near_duplicates(df, config),
        brute_force.cluster_by_cosine(rows, config.threshold),
    )


@pytest.mark.parametrize("cosine", [0.0, 0.7, 0.98])
def test_cosine_estimates_are_unbiased_with_calibrated_standard_errors(cosine):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((200, 64))
    paired_vectors = generate_vectors_at_cosine(rng, vectors, cosine)
    z_scores = []
    for seed in range(10):
        left_codes = Codes.of_vectors(vectors, seed)
        right_codes = Codes.of_vectors(paired_vectors, seed)
        z_scores += np.diag(
            (left_codes.estimate_cosines(right_codes) - cosine)
            / left_codes.standard_errors(right_codes, cosine)
        ).tolist()
    assert abs(np.mean(z_scores)) < 0.15 and 0.85 < np.std(z_scores) < 1.1


def test_lsh_false_negative_rate_is_within_bound():
    rng = np.random.default_rng(2)
    bands = sample_lsh_bands(12, 0.98, miss_chance=0.02, seed=0)
    vectors = rng.standard_normal((5000, 64))
    left_keys, right_keys = (
        Codes.of_vectors(batch, 0).band_keys(bands)
        for batch in (vectors, generate_vectors_at_cosine(rng, vectors, 0.98))
    )
    assert (left_keys != right_keys).all(axis=1).mean() < 0.03


def test_clusters_borderline_pairs_chains_and_skewed_groups(spark, without_broadcasts):
    rng = np.random.default_rng(3)
    base_vectors = rng.standard_normal((150, 32))
    chain = [base_vectors[:1]]
    for _ in range(15):
        chain.append(generate_vectors_at_cosine(rng, chain[-1], 0.985))
    dense_cluster = generate_vectors_at_cosine(
        rng, np.repeat(base_vectors[1:2], 200, axis=0), 0.99
    )
    duplicates = np.repeat(base_vectors[2:3], 300, axis=0)
    just_above = generate_vectors_at_cosine(rng, base_vectors, 0.980001)
    just_below = generate_vectors_at_cosine(rng, base_vectors, 0.979999)
    vectors = np.vstack(
        [base_vectors, just_above, just_below, *chain, dense_cluster, duplicates]
    )
    rows = [
        (vec_id, vector, int(vec_id % 10 == 0))
        for vec_id, vector in zip(rng.permutation(2000).tolist(), vectors.tolist())
    ]
    check(spark, rows, LshConfig(bucket_size=16, block_size=40))


def test_edge_case_vectors(spark):
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0, 0.0],
        [0.5] * 300,
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(edge_cases * 2)]
    rows += [
        (20, [1.0, 2.0], 1),
        (20, [1.0, 2.0], 1),
        (None, [1e-300, 2e-300], 1),
        (21, [1e300, 2e300], 1),
    ]
    rows += [
        (22, [1.0, 2.0], None),
        (23, [1.0, 2.0], None),
        (24, [1.0, 2.0], 2),
        (None, [-1.0, -2.0], 1),
    ]
    check(spark, [*rows, (25, [0.0, 1.0], 3), (26, [-0.0, 1.0], 3)], LshConfig())


def test_empty_input(spark):
    check(spark, [], LshConfig())
