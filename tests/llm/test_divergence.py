"""Tests for the divergence-based quality rules. The low-quality sample texts are synthetic."""

import math
import os
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flatkin.llm import queries
from flatkin.llm.divergence import (
    DivergenceRules,
    drop_divergent,
    fit_references,
    evaluate_documents,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    make_document_rows,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
    generate_words,
)
from tests.support import assert_same_rows, collect_rows

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
CLEAN_TEXTS = [generate_text(seed, 300) for seed in range(30)]


@pytest.fixture(scope="module")
def references(spark):
    return fit_references(
        create_documents_df(spark, make_document_rows(CLEAN_TEXTS)), n_common_words=8
    )


def distance(counts, reference_probs):
    observed_probs = [count / sum(counts) for count in counts]
    pairs = [
        *zip(observed_probs, reference_probs),
        *zip(reference_probs, observed_probs),
    ]
    return math.sqrt(sum(p * math.log2(2 * p / (p + q)) for p, q in pairs if p) / 2)


def class_of(character):
    category = unicodedata.category(character)
    class_matches = [
        category == "Ll",
        character in " \t\n\x0b\x0c\r",
        category in ("Lu", "Lt"),
        category[0] in "LM",
        category[0] == "N",
        character in ".,;:'\"()、。，" or category in ("Pd", "Pi", "Pf"),
        character in "!?",
        True,
    ]
    return class_matches.index(True)


def test_base_metrics_match_brute_force_on_edge_cases(spark):
    repetition_cases = [
        "a b c",
        "a a a a",
        "a b c d a b c",
        "a b a b a c",
        "x\nx\r\nx\n \n \nx",
        "a " * 25 + generate_text(1, 25),
    ]
    rows = make_edge_case_documents() + make_document_rows(repetition_cases)
    result_df = evaluate_documents(create_documents_df(spark, rows))
    expected = [
        (row[0], *brute_force.compute_base_metrics(row[1]), "row") for row in rows
    ]
    assert_same_rows(result_df.select("doc_id", *BASE_COLUMNS, "row"), expected)
    assert result_df.where("kept IS NULL OR kept AND base_failed").count() == 0


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark, references):
    first, second = "w316336 b c", "w383645 b c"
    hashes = [
        F.shiftleft(F.xxhash64(*map(F.lit, ngram.split())), 32)
        for ngram in (first, second)
    ]
    assert spark.range(1).select(hashes[0] == hashes[1]).first()[0]

    rows = make_document_rows([f"{first} {second}", f"{first} x {second} y {first}"])
    result_df = evaluate_documents(create_documents_df(spark, rows), references)
    assert_same_rows(result_df.select("n_words", "n_repeat_words"), [(6, 0), (11, 6)])


def test_reference_distributions_and_jensen_shannon_distances_match_definitions(
    spark, references
):
    (reference,) = references.collect()
    word_counts = Counter(
        word for text in CLEAN_TEXTS for word in brute_force.words(text)
    )
    assert set(reference.common_words) == {
        word for word, _ in word_counts.most_common(8)
    }
    word_probs = [
        word_counts[word] / word_counts.total() for word in reference.common_words
    ]
    assert reference.word_shares == pytest.approx([*word_probs, 1 - sum(word_probs)])

    texts = [CLEAN_TEXTS[0], "The 3 (old) café’s — 漢字!? #1 of\tthe"]
    for row in evaluate_documents(
        create_documents_df(spark, make_document_rows(texts)), references
    ).collect():
        class_counts, words = Counter(map(class_of, row.text)), brute_force.words(
            row.text
        )
        common_counts = [words.count(word) for word in reference.common_words]
        assert row.char_distance == pytest.approx(
            distance([class_counts[n] for n in range(8)], reference.char_shares)
        )
        assert row.word_distance == pytest.approx(
            distance(
                [*common_counts, len(words) - sum(common_counts)], reference.word_shares
            )
        )


@pytest.mark.parametrize("plan", ["spark", "without_broadcasts"])
def test_common_words_with_ties_few_words_and_no_letters(spark, request, plan):
    request.getfixturevalue(plan)
    texts = {"tied": "1 1 1 1 d d d c c b b a a e", "few": "z z 2 2 2", "none": "3 4 4"}
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, text, lang, "a")
            for doc_id, (lang, text) in enumerate(texts.items())
        ],
    )
    fitted = {
        row.language: row
        for row in fit_references(docs_df, n_common_words=3, min_documents=1).collect()
    }
    assert [fitted[lang].common_words for lang in texts] == [
        ["d", "a", "b"],
        ["z"],
        None,
    ]
    assert fitted["tied"].word_shares == pytest.approx([3 / 14, 2 / 14, 2 / 14, 7 / 14])
    assert fitted["few"].word_shares == pytest.approx([2 / 5, 3 / 5])


@pytest.mark.parametrize("plan", ["spark", "without_broadcasts"])
def test_drops_low_quality_text_and_keeps_clean_text(spark, references, request, plan):
    request.getfixturevalue(plan)
    words = generate_words("junk", 400)
    low_quality = [
        " ".join(words).upper(),
        "### ".join(words),
        " ".join(word for word in words if len(word) > 4),
    ]
    docs_df = create_documents_df(
        spark,
        make_document_rows(
            [generate_text("fresh", 60), generate_text("fresh too", 3000), *low_quality]
        ),
    )
    assert_same_rows(
        drop_divergent(docs_df, references), collect_rows(docs_df.where("doc_id < 2"))
    )


def test_distance_filter_skips_short_texts_and_unknown_languages(spark, references):
    uppercase = generate_text(1, 300).upper()
    docs_df = create_documents_df(
        spark,
        [
            (1, uppercase[:150], "en", "a"),
            (2, uppercase, "zz", "a"),
            (3, uppercase, "en", "a"),
        ],
    )
    result_df = evaluate_documents(docs_df, references, DivergenceRules(min_words=1))
    assert_same_rows(
        result_df.select("doc_id", "kept"), [(1, True), (2, True), (3, False)]
    )


def test_scoring_plan_has_no_python_udfs_or_shuffles(spark, references):
    plan = get_executed_plan(
        drop_divergent(
            create_documents_df(spark, make_document_rows(CLEAN_TEXTS)), references
        )
    )
    assert not any(
        keyword in plan for keyword in ("hashpartitioning", "Python", "MapInArrow")
    )


def test_predictions_agree_with_held_out_labels(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labelled_df = queries.divergence_quality(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    keep_rate = F.avg(F.col("kept").cast("int"))
    keep_rates = dict(
        labelled_df.where("n_words >= 50").groupBy("quality").agg(keep_rate).collect()
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.25


def test_empty_input_returns_no_rows(spark):
    assert drop_divergent(create_documents_df(spark, [])).collect() == []
