"""Tests for token counts against the ``tokenizers`` library, using synthetic random text."""

import json
import random
import sys

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from flatkin.llm.arrays import Ragged
from flatkin.llm.token_counts import count_tokens, find_single_token_strings
from flatkin.llm.tokenizing import ByteLevelBpe, PieceCache, tokenizer_path
from tests.llm.corpora import (
    create_documents_df,
    make_document_rows,
    make_edge_case_documents,
    get_executed_plan,
    get_tokenizer_file,
)
from tests.support import assert_same_rows

FRAGMENTS = [
    *(" ", " ", "\n", "\n", "\t", "\r", "\x1c", "\x00", "\x85", " ", " ", "　", " "),
    *(
        "a",
        "the",
        "Z",
        "é",
        "漢",
        "あ",
        "7",
        "½",
        ".",
        ",",
        ":",
        "'",
        "'s",
        "'ll",
        "s",
        "’",
        "́",
        "\U0001f600",
    ),
    *("<|endoftext|>", "<|endoftext"),
]


def generate_random_texts(n_texts):
    rng = random.Random(1)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(n_texts)
    ]


def write_modified_tokenizer(tmp_path, modify_config):
    with open(get_tokenizer_file(), encoding="utf-8") as file:
        config = json.load(file)
    modify_config(config)
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    return str(tmp_path / "tokenizer.json")


def test_counts_match_reference_tokenizer(spark):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_file())
    rows = make_edge_case_documents() + make_document_rows(generate_random_texts(500))
    texts = [(row[0], row[1] or "") for row in rows]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(reference_tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in texts
    ]
    counts_df = count_tokens(create_documents_df(spark, rows), get_tokenizer_file())
    assert_same_rows(counts_df, expected)
    assert "Exchange" not in get_executed_plan(counts_df)


def test_splitting_into_pieces_preserves_token_ids():
    texts = generate_random_texts(20_000)
    tokenizer = ByteLevelBpe.from_file(get_tokenizer_file())
    encoded_pieces, piece_indices = PieceCache(tokenizer.encode).apply(
        Ragged.of_bytes(pa.array(texts))
    )
    for text, indices in zip(texts, piece_indices.to_lists().to_pylist()):
        assert [
            token_id for i in indices for token_id in encoded_pieces[i]
        ] == tokenizer.library.encode(text).ids


def test_pre_tokenizer_treats_all_isalpha_characters_as_letters():
    letters = "".join(filter(str.isalpha, map(chr, range(sys.maxunicode + 1))))
    assert (
        len(
            Tokenizer.from_file(get_tokenizer_file()).pre_tokenizer.pre_tokenize_str(
                letters
            )
        )
        == 1
    )


def test_vocab_entry_unreachable_by_merges_is_not_counted_as_single_token(
    spark, tmp_path
):
    path = write_modified_tokenizer(
        tmp_path, lambda config: config["model"]["vocab"].update(qzxqzx=50_300)
    )
    tokenizer = ByteLevelBpe.from_file(path)
    assert {"qzxqzx", "Ġthe"} & find_single_token_strings(tokenizer) == {"Ġthe"}
    row = count_tokens(
        create_documents_df(spark, make_document_rows(["qzxqzx"])), path
    ).first()
    assert row.n_tokens == len(tokenizer.library.encode("qzxqzx")) > 1


def test_rejects_tokenizers_that_may_merge_across_pieces(tmp_path):
    no_regex_path = write_modified_tokenizer(
        tmp_path, lambda config: config["pre_tokenizer"].update(use_regex=False)
    )
    for path in (no_regex_path, tokenizer_path("word_bpe_49k.json")):
        with pytest.raises(ValueError, match="byte-level"):
            ByteLevelBpe.from_file(path)


def test_empty_input(spark):
    assert (
        count_tokens(create_documents_df(spark, []), get_tokenizer_file()).collect()
        == []
    )
