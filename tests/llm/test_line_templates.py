"""Tests for template line removal, using synthetic log lines and notices."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from flatkin.llm.line_templates import TemplateConfig, drop_template_lines
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows

NAMES = ["ada", "bo", "cy", "di", "ed", "flo"]


def remove_template_lines(rows, config, keep_first):
    def extract_fields(line):
        tokens = [
            "<*>" if re.search("[0-9]", word) else word
            for word in brute_force.words(line)
        ]
        leaf_key = (len(tokens), *tokens[: config.n_leading])
        rest = tokens[config.n_leading :]
        boundaries = sorted(
            {len(rest) * i // config.n_fields for i in range(config.n_fields + 1)}
        )
        return [
            (leaf_key, start, *rest[start:end]) for start, end in pairwise(boundaries)
        ] or [(leaf_key,)]

    def infer_template(line):
        counts = sorted(
            (field_counts[field] for field in extract_fields(line)), reverse=True
        )
        quantile_count = counts[math.ceil(len(counts) * config.min_constant_share) - 1]
        return frozenset(
            field
            for field in extract_fields(line)
            if 2 * field_counts[field] > quantile_count
        )

    def should_keep_line(row, line):
        matching_docs = (
            docs_by_template[infer_template(line)] if brute_force.words(line) else ()
        )
        return (
            len(matching_docs) < config.min_documents
            or keep_first
            and row[0] == brute_force.least(doc_id for doc_id, _ in matching_docs)
        )

    lines = [
        (row, line)
        for row in rows
        for line in (row[1] or "").split("\n")
        if brute_force.words(line)
    ]
    field_counts = Counter(field for _, line in lines for field in extract_fields(line))
    docs_by_template = defaultdict(set)
    for row, line in lines:
        docs_by_template[infer_template(line)].add(row[:2])
    for row in rows:
        doc_lines = (row[1] or "").split("\n")
        retained_lines = [line for line in doc_lines if should_keep_line(row, line)]
        yield row[0], row[1] and "\n".join(retained_lines), len(doc_lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("keep_first", [True, False])
def test_drops_templates_with_variable_fields_and_preserves_prose(spark, keep_first):
    def make_page(index, name):
        return f"{index}:15 fetched in {7 * index}ms\n{generate_text(index, 40)}\nPosted by {name} in our weekly letter\n"

    texts = [make_page(i, name) for i, name in enumerate(NAMES)]
    rare_texts = [
        "Posted by hand, it came too late",
        *["Seen four times only"] * 4,
        "\n".join(["In one document"] * 9),
    ]
    cleaned_df = drop_template_lines(
        create_documents_df(spark, make_document_rows(texts + rare_texts)),
        keep_first=keep_first,
    )
    expected = [generate_text(i, 40) + "\n" for i in range(len(NAMES))] + rare_texts
    expected[0] = texts[0] if keep_first else expected[0]
    assert_same_rows(cleaned_df.select("doc_id", "text"), enumerate(expected))


@pytest.mark.parametrize(
    "tree", [TemplateConfig(), TemplateConfig(n_leading=1, n_fields=3, min_documents=3)]
)
def test_random_edge_case_and_skewed_lines_match_brute_force(
    spark, without_broadcasts, tree
):
    rng = random.Random(5)

    def generate_line():
        tokens = rng.choices(
            ["a", "b", "c", "7", "x9", *NAMES],
            [20, 9, 3, 2, 2, *[1] * 6],
            k=rng.randint(0, 8),
        )
        return " ".join(tokens)

    texts = [
        "\n".join(
            [
                generate_line(),
                "All of them have this line",
                generate_line(),
                generate_line(),
            ]
        )
        for _ in range(300)
    ]
    rows = [
        (100 + doc_id, *rest) for doc_id, *rest in make_document_rows(texts)
    ] + make_edge_case_documents()
    cleaned_df = drop_template_lines(create_documents_df(spark, rows), tree)
    expected = [
        (*row, "dropped") for row in remove_template_lines(rows, tree, keep_first=True)
    ]
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "n_dropped_lines", "dropped"), expected
    )


def test_empty_input(spark):
    assert drop_template_lines(create_documents_df(spark, [])).collect() == []
