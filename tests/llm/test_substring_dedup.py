"""Tests for substring deduplication against a brute-force count of every word window."""

import random

import pytest

from flatkin.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_windows
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows


def check(spark, rows, window):
    result_rows = remove_repeated_windows(
        create_documents_df(spark, rows), window
    ).collect()
    remaining_words = brute_force.remove_duplicate_spans(
        [row[1] for row in rows], window
    )
    expected = [
        (row[0], len(brute_force.words(row[1])), words)
        for row, words in zip(rows, remaining_words)
    ]
    actual = [
        (row.doc_id, row.n_words, brute_force.words(row.text)) for row in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    for row in result_rows:
        assert row.n_removed == sum(span.n_words for span in row.spans)
        assert row.n_removed == row.n_words - len(brute_force.words(row.text))
    return result_rows


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_every_residue(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_detects_single_window_match_at_every_offset_pair(spark):
    def make_text(offset, prefix, length):
        return " ".join(
            [
                *(f"own{len(texts)}-{n}" for n in range(offset)),
                *(f"{prefix}-{n}" for n in range(length)),
            ]
        )

    texts = []
    for offsets in [(left, right) for left in range(21) for right in range(21)]:
        for length in (35, 34):
            for offset in offsets:
                texts.append(
                    make_text(offset, f"{offsets[0]}/{offsets[1]}/{length}", length)
                )
    assert (
        sum(row.n_removed for row in check(spark, make_document_rows(texts), 35))
        == 21 * 21 * 2 * 35
    )


@pytest.mark.parametrize("window", [1, 12, 35, 50, 100])
def test_edge_case_periodic_and_skewed_texts_match_brute_force(
    spark, without_broadcasts, window
):
    rng = random.Random(window)
    repetitive_texts = [
        " ".join(rng.choices("ab", [9, 1], k=rng.randint(0, 200))) for _ in range(60)
    ]
    shared_passage_texts = [
        f"{generate_text(n, n % 30)} {generate_text('passage', 60)}\n{generate_text(-n - 0.5, n % 7)}"
        for n in range(200)
    ]
    check(
        spark,
        make_edge_case_documents()
        + make_document_rows(repetitive_texts + shared_passage_texts),
        window,
    )


def test_removes_duplicate_spans_and_preserves_other_whitespace(spark):
    docs_df = create_documents_df(
        spark, make_document_rows([" x\n\na b  c y\tz ", "A b c a\nb c\n"])
    )
    deduped_df = remove_repeated_windows(docs_df, window=3).selectExpr(
        "text", "inline(spans)"
    )
    assert_same_rows(deduped_df, [(" x\n\ny\tz ", 1, 3), ("A b c ", 3, 3)])


def test_empty_input(spark):
    assert remove_repeated_windows(create_documents_df(spark, [])).collect() == []
