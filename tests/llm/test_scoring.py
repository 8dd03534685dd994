"""Tests for context-tree weighting and the unigram baseline against reference implementations."""

import random

import pytest
from pyspark.sql import functions as F

from flatkin.llm.context_tree import score_by_context_tree
from flatkin.llm.unigrams import score_by_unigrams
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
)


def has_odd_doc_id():
    return F.col("doc_id") % 2 != 0


def get_training_texts(rows):
    return [row[1] for row in rows if row[0] is not None and row[0] % 2]


def assert_close_rows(df, expected):
    """Assert that the rows match in any order, allowing floating-point error in the last column."""
    actual_rows, expected_rows = (
        sorted(rows, key=lambda row: (repr(row[:-1]), row[-1]))
        for rows in (df.collect(), expected)
    )
    assert [row[:-1] for row in actual_rows] == [row[:-1] for row in expected_rows]
    assert [row[-1] for row in actual_rows] == pytest.approx(
        [row[-1] for row in expected_rows], rel=1e-7
    )


@pytest.mark.parametrize(
    ("depth", "max_broadcast_keys"), [(2, 1 << 20), (4, 50), (6, 0)]
)
def test_context_tree_scores_match_brute_force(spark, depth, max_broadcast_keys):
    rows = [row for row in make_edge_case_documents() if len(row[1] or "") < 10_000]
    model = brute_force.ContextTree(get_training_texts(rows), depth)
    scores_df = score_by_context_tree(
        create_documents_df(spark, rows),
        has_odd_doc_id(),
        depth,
        False,
        max_broadcast_keys,
    )
    expected = [
        (row[0], len((row[1] or "").encode()), model.score(row[1])) for row in rows
    ]
    assert_close_rows(scores_df.select("doc_id", "n_bytes", "score"), expected)


def test_bits_per_byte_is_low_for_held_out_prose_and_high_for_shuffled_text(spark):
    unseen_text = generate_text("fresh", 30_000)
    held_out = [
        unseen_text,
        unseen_text.upper().replace("É", "é"),
        "".join(random.Random(1).sample(unseen_text, len(unseen_text))),
    ]
    docs_df = create_documents_df(
        spark,
        make_document_rows(held_out + [generate_text(seed, 300) for seed in range(40)]),
    )
    scores_df = score_by_context_tree(docs_df, F.col("doc_id") >= 3, fold_case=True)
    original_bpb, uppercase_bpb, shuffled_bpb = (
        row.bits_per_byte for row in scores_df.orderBy("doc_id").take(3)
    )
    assert (
        original_bpb == pytest.approx(uppercase_bpb)
        and original_bpb < 2
        and shuffled_bpb > 8
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores = score_by_context_tree(
        create_documents_df(spark, make_edge_case_documents()), F.lit(False)
    ).collect()
    assert [row.bits_per_byte for row in scores] == pytest.approx(
        [8] * len(make_edge_case_documents())
    )


@pytest.mark.parametrize("max_broadcast_keys", [1 << 20, 20])
def test_unigram_scores_match_brute_force(
    spark, without_broadcasts, max_broadcast_keys
):
    rows = make_edge_case_documents() + make_document_rows(
        ["abcdefgh", "abcdefgh\x00", "abcdefghijklmnopq", "ijklmnopabcdefghq"]
    )
    expected = brute_force.compute_unigram_scores(
        [row[1] for row in rows], get_training_texts(rows)
    )
    scores_df = score_by_unigrams(
        create_documents_df(spark, rows), has_odd_doc_id(), max_broadcast_keys
    )
    assert_close_rows(
        scores_df.drop("row_id", "row_tag"),
        [(row[0], *metrics) for row, metrics in zip(rows, expected)],
    )


@pytest.mark.parametrize("score", [score_by_context_tree, score_by_unigrams])
def test_empty_input(spark, score):
    assert score(create_documents_df(spark, []), has_odd_doc_id()).collect() == []
