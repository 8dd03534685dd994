"""Tests for prefix signatures and Jaccard clustering against an all-pairs comparison."""

from fractions import Fraction

import numpy as np
import pytest

from flatkin.llm.arrays import Ragged
from flatkin.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    group_similar,
)
from flatkin.llm.prefix_signatures import PrefixScheme
from flatkin.llm.shingles import HASH_BITS
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    generate_words,
    with_clashing_values,
)
from tests.support import assert_same_rows


def check(spark, rows, config):
    groups_df = group_similar(create_documents_df(spark, rows), config).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert_same_rows(
        groups_df,
        brute_force.cluster_by_jaccard(rows, config.shingle_words, config.threshold),
    )


def make_near_duplicates():
    """Generate near-duplicate texts.

    Covers small clusters of varying text length, a large cluster whose source text is absent,
    a chain of overlapping texts, and texts that share a long passage.
    """
    texts = [
        apply_random_edits(f"{n}/{k}", generate_words(n, 3 + 3 * n), k * (1 + n // 40))
        for n in range(90)
        for k in range(3)
    ]
    texts += [
        apply_random_edits(seed, generate_words("crowd", 140), 1 + seed % 5)
        for seed in range(200)
    ]
    texts += [
        " ".join(generate_words("chain", 400)[start : start + 130])
        for start in range(0, 200, 5)
    ]
    return texts + [
        f"{generate_text('passage', 100)} {generate_text(seed + 0.5, seed % 25)}"
        for seed in range(100)
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
@pytest.mark.parametrize(
    "classes",
    [[0], [1], [2], [0, 1, 1, 1, 1, 2, 2, 2, 2, 2, 2, 2, 2, 2, 2, 2, 2, 2, 2, 2]],
)
def test_borderline_similar_sets_share_signature_after_length_filter(
    threshold, classes
):
    rng = np.random.default_rng(len(classes))
    scheme = PrefixScheme(threshold, rare_level=0, common_level=1)
    for n_union in [*range(1, 150), 511, 540, 2100]:
        levels = rng.choice(classes, n_union).astype(np.uint64) << np.uint64(HASH_BITS)
        tokens = np.sort(
            levels | rng.integers(1 << HASH_BITS, size=n_union, dtype=np.uint64)
        )
        n_unshared = int(n_union * (1 - threshold))
        unshared_indices = rng.permutation(
            min(n_union, n_unshared * rng.integers(1, 4))
        )[:n_unshared]
        left, right = (
            np.delete(tokens, indices)
            for indices in np.split(unshared_indices, [rng.integers(n_unshared + 1)])
        )
        signature_columns = scheme.sign(
            Ragged.of_lengths(
                np.concatenate([left, right]), np.array([len(left), len(right)])
            )
        )
        signatures, max_sizes = (
            column.to_lists().to_pylist() for column in signature_columns
        )
        eligible_signatures = [
            {
                signature
                for signature, max_size in zip(signatures[i], max_sizes[i])
                if max_size >= len(candidate)
            }
            for i, candidate in enumerate([right, left])
        ]
        assert eligible_signatures[0] & eligible_signatures[1]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(3, 0.9, block_size=16),
        JaccardJoinConfig(5, 0.8, counter_bits=10, rare_count=1, common_factor=2),
    ],
    ids=["small blocks", "crowded counters"],
)
def test_clusters_match_brute_force(spark, without_broadcasts, join):
    check(
        spark,
        make_edge_case_documents()
        + [
            (1000 - doc_id, *rest)
            for doc_id, *rest in make_document_rows(make_near_duplicates())
        ],
        join,
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{n}" for n in range(length))
        for prefix, length in zip("aabb", [102, 92, 102, 91])
    ]
    groups_df = group_similar(
        create_documents_df(spark, make_document_rows(texts)), JaccardJoinConfig(3, 0.9)
    )
    assert_same_rows(
        groups_df.select("doc_id", "component_id"), [(0, 0), (1, 0), (2, 2), (3, 3)]
    )


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    expected = {
        row
        for row in make_edge_case_documents()
        if row[0] != 5 and (row[0] is not None or row[1] is None)
    }
    assert_same_rows(
        drop_near_duplicates(create_documents_df(spark, make_edge_case_documents())),
        with_clashing_values(expected),
    )


def test_empty_input(spark):
    check(spark, [], JaccardJoinConfig())
