"""Tests for source mixing targets and pivotal rounding."""

import math
from collections import Counter

import pytest

from flatkin.llm.mixing import MixtureConfig, mix_sources, plan_mix
from tests.expected import group_by_key
from tests.llm import brute_force
from tests.llm.corpora import (
    CLASHING_NAMES,
    create_documents_df,
    make_edge_case_documents,
)
from tests.support import assert_same_rows

CYCLE = (5, 2, 1)


def check_plan(rows, plan, config):
    doc_sizes = [(row[0], row[3], len(brute_force.words(row[1]))) for row in rows]
    assert Counter(row[:3] for row in plan) == Counter(doc_sizes)
    source_sizes = {
        source: sum(sizes)
        for source, sizes in group_by_key(row[1:] for row in doc_sizes).items()
    }
    targets = brute_force.compute_mix_targets(
        source_sizes, config.weights, config.volume, config.max_copies
    )
    for source, source_rows in group_by_key((row.source, row) for row in plan).items():
        sampling_rate = targets[source] / (source_sizes[source] or 1)
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        assert all(
            (
                row.copies in (math.floor(sampling_rate), math.ceil(sampling_rate))
                if row.size
                else not row.copies
            )
            for row in source_rows
        )
        tolerance = max(
            row.size * n_repeats for row, n_repeats in Counter(source_rows).items()
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - targets[source])
            <= tolerance
        )


@pytest.mark.parametrize("volume", [0.02, 1.5, 3.0])
def test_plan_meets_targets_for_edge_case_rows(spark, volume):
    config = MixtureConfig(CYCLE, volume)
    check_plan(
        make_edge_case_documents(),
        plan_mix(
            create_documents_df(spark, make_edge_case_documents()), config
        ).collect(),
        config,
    )


def test_skewed_source_is_within_one_document_of_target_regardless_of_partitioning(
    spark, without_broadcasts
):
    rows = [
        (n, "word " * (1 + n * n % 23), "en", f"s{n % 40}" if n % 3 else "hot")
        for n in range(3000)
    ]
    config = MixtureConfig(CYCLE, 1.5, fan_in=8)
    plan = plan_mix(create_documents_df(spark, rows), config).collect()
    check_plan(rows, plan, config)
    assert_same_rows(
        plan_mix(create_documents_df(spark, rows[::-1]).repartition(3), config), plan
    )


def test_sampling_probability_is_independent_of_document_size(spark):
    sizes = [1, 4, 30]
    rows = [(n, "word " * sizes[n % 3], "en", f"s{n // 6}") for n in range(6000)]
    plan_df = plan_mix(
        create_documents_df(spark, rows), MixtureConfig([1], volume=0.3, fan_in=3)
    )
    sampling_rates = dict(plan_df.groupBy("size").avg("copies").collect())
    assert sampling_rates == pytest.approx(dict.fromkeys(sizes, 0.3), abs=0.04)


def test_resamples_by_source_weight_without_modifying_rows(spark):
    rows = [(n, "two words", "en", ["books", None, "spam"][n % 3]) for n in range(30)]
    mixed_rows = mix_sources(
        create_documents_df(spark, rows),
        MixtureConfig({"books": 9, None: 1}, volume=5 / 6),
    ).collect()
    assert Counter(row.source for row in mixed_rows) == {"books": 20, None: 5}
    assert {row[:4] for row in mixed_rows} <= set(rows) and {
        row[4:] for row in mixed_rows
    } == {tuple(CLASHING_NAMES)}


def test_empty_input(spark):
    assert (
        mix_sources(create_documents_df(spark, []), MixtureConfig(CYCLE)).collect()
        == []
    )


@pytest.mark.parametrize("weights", [[], [1, -1]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixtureConfig(weights)
