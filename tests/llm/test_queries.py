"""Tests for the predefined queries on full tables."""

import os
import struct
import zlib
from itertools import accumulate

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from flatkin.llm import queries, queries_sql
from tests.llm import brute_force
from tests.llm.corpora import get_tokenizer_file
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    documents = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    return dict(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.anchored_substring_dedup, queries_sql.WORDS_OUTSIDE_REPEATED_WINDOWS),
        (queries.prefix_jaccard_groups, queries_sql.SHINGLE_SET_GROUPS),
        (queries.binary_code_near_duplicates, queries_sql.COSINE_GROUPS),
    ],
    ids=["windows", "shingles", "cosines"],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = conn.sql(sql)
        actual_df = query(spark, folder)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())


def test_token_counts_and_records(spark, folder, texts):
    encodings = Tokenizer.from_file(get_tokenizer_file()).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    expected_counts = [
        (doc_id, len(texts[doc_id].encode()), len(encoding), len(encoding) > 512)
        for doc_id, encoding in zip(texts, encodings)
    ]
    assert_same_rows(queries.whole_token_counts(spark, folder), expected_counts)

    lengths = [len(encoding) + 1 for encoding in encodings]
    checksums = [
        zlib.crc32(struct.pack(f"<{len(encoding) + 1}I", *encoding.ids, 2))
        for encoding in encodings
    ]
    records_df = queries.framed_token_records(spark, folder)
    batches_df = queries.length_bucket_batches(spark, folder)
    assert_same_rows(
        records_df, zip(texts, [0, *accumulate(lengths)], lengths, checksums)
    )
    assert_same_rows(batches_df.groupBy("doc_id").sum("n_tokens"), zip(texts, lengths))


def test_scoring_holds_out_one_seventh_of_documents_from_training(spark, folder, texts):
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    expected = brute_force.compute_unigram_scores(
        texts.values(), [text for doc_id, text in texts.items() if not held_out[doc_id]]
    )
    rows = queries.context_tree_scores(spark, folder).orderBy("doc_id").collect()
    assert [row[:5] for row in rows] == [
        (*doc_split, *metrics[:3])
        for doc_split, metrics in zip(held_out.items(), expected)
    ]
    assert [row.base_score for row in rows] == pytest.approx(
        [metrics[3] for metrics in expected]
    )
    assert all(row.score < 0 for row in rows)
