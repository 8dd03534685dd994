"""End-to-end tests for the corpus pipeline, using synthetic boilerplate and low-quality text."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from flatkin.workspace import stage
from tests.llm.corpora import (
    CLASHING_NAMES,
    create_documents_df,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    get_tokenizer_file,
)
from tests.support import assert_same_rows

NOTICE = generate_text("notice", 60)
BODIES = [generate_text(seed, 200) for seed in range(12)]
JUNK = BODIES[0].upper()
NEAR_COPY = f"{BODIES[3]} and more"
NOTICE_ALONE = NOTICE


@pytest.fixture
def planted(spark):
    texts = [*(f"{body}\n{NOTICE}" for body in BODIES), JUNK, NEAR_COPY, NOTICE_ALONE]
    return create_documents_df(
        spark, make_document_rows(texts), clashing=False
    ).withColumn("n_chars", F.length("text").cast("long"))


def iter_stage_outputs(spark, docs_df):
    for _, apply_stage in corpus_pipeline.STAGES:
        docs_df = stage(apply_stage(spark, docs_df, ""))
        yield docs_df


def test_stage_outputs_and_end_to_end_run_match_expected(spark, planted, tmp_path):
    filtered_df, cleaned_df, deduped_df, mixed_df, batches_df = iter_stage_outputs(
        spark, planted
    )
    assert all(
        df.dtypes == planted.dtypes
        for df in (filtered_df, cleaned_df, deduped_df, mixed_df)
    )
    assert_same_rows(filtered_df, planted.where(F.col("text") != JUNK).collect())
    expected_docs = [
        (doc_id, text, len(text))
        for doc_id, text in enumerate([f"{BODIES[0]}\n{NOTICE}", *BODIES[1:]])
    ]
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "n_chars"),
        [*expected_docs, (13, NEAR_COPY, len(NEAR_COPY))],
    )
    assert_same_rows(deduped_df.select("doc_id", "text", "n_chars"), expected_docs)
    assert_same_rows(mixed_df.distinct(), deduped_df.collect())
    assert 17 <= mixed_df.count() <= 19

    reference_tokenizer = Tokenizer.from_file(get_tokenizer_file())
    expected_counts = [
        (row.doc_id, len(reference_tokenizer.encode(row.text)) + 1)
        for row in mixed_df.collect()
    ]
    assert_same_rows(batches_df.select("doc_id", "n_tokens"), expected_counts)
    planted.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        corpus_pipeline.run_pipeline(spark, str(tmp_path)), batches_df.collect()
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_each_stage_preserves_columns_for_edge_case_rows(spark, name):
    docs_df = create_documents_df(spark, make_edge_case_documents())
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes and {row[4:] for row in rows} == {
        tuple(CLASHING_NAMES)
    }
    assert 2**62 in {row.doc_id for row in rows}


def test_empty_input(spark):
    assert [
        df.count() for df in iter_stage_outputs(spark, create_documents_df(spark, []))
    ] == [0] * 5
