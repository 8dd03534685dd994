"""Tests for length bucket boundaries and token-budget batching."""

import random
from collections import Counter
from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st

from flatkin.llm.length_buckets import (
    BatchingConfig,
    assign_batches,
    optimal_boundaries,
)
from tests.expected import group_by_key
from tests.support import assert_same_rows

SCHEMA = "doc_id long, n_tokens int, bucket string, count string"


def padding(histogram, boundaries):
    return sum(
        count * (min(b for b in boundaries if b >= length) - length)
        for length, count in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    boundaries = optimal_boundaries(histogram, n_buckets)
    assert len(boundaries) <= n_buckets and boundaries == sorted(set(boundaries))
    assert padding(histogram, boundaries) == min(
        padding(histogram, [*candidate, max_length]) for candidate in candidates
    )


def test_batches_cover_each_token_once_within_budget(spark, without_broadcasts):
    rng = random.Random(2)
    config = BatchingConfig(max_length=64, n_buckets=4, token_budget=300)
    lengths = [(doc_id, int(rng.expovariate(1 / 30))) for doc_id in range(1000)]
    lengths += [
        (None, 5),
        (None, 5),
        (None, None),
        (1, -3),
        (2, 64),
        (3, 128),
        (4, 10_001),
        *[(5, 17)] * 5000,
    ]
    df = spark.createDataFrame([(*row, "x", "x") for row in lengths], SCHEMA)
    rows = assign_batches(df, config).collect()

    expected_chunks = [
        (doc_id, start, min(64, length - start))
        for doc_id, length in lengths
        for start in range(0, length or 0, 64)
    ]
    assert Counter((row.doc_id, row.start, row.n_tokens) for row in rows) == Counter(
        expected_chunks
    )
    boundaries = optimal_boundaries(Counter(row.n_tokens for row in rows), 4)
    for row in rows:
        assert (
            row.padded_length
            == boundaries[row.bucket]
            == min(b for b in boundaries if b >= row.n_tokens)
        )

    batches = group_by_key((row.batch_id, row) for row in rows)
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, batch_rows in batches.items():
        (length,) = {row.padded_length for row in batch_rows}
        is_last_in_bucket = (
            batch_id + 1 not in batches
            or batches[batch_id + 1][0].padded_length != length
        )
        assert sorted(row.slot for row in batch_rows) == list(range(len(batch_rows)))
        assert len(batch_rows) * length <= 300 and (
            is_last_in_bucket or (len(batch_rows) + 1) * length > 300
        )
    assert_same_rows(assign_batches(df.repartition(3), config), rows)


def test_empty_input(spark):
    assert assign_batches(spark.createDataFrame([], SCHEMA)).collect() == []
