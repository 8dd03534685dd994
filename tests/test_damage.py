"""Check that malformed or oversized lines never fail a job. All lines are synthetic and corruption is deliberate."""

import json
import random

import pytest

from flatkin import (
    Feed,
    judge_lines,
    normalize_files,
    split_records,
    typed_table,
    unwrap,
)
from flatkin.operators.entities import add_entity_ids, with_stamped_json
from flatkin.operators.nodes import explode_layout
from flatkin.operators.quality import find_invalid_values, diagnose_invalid_lines
from flatkin.operators.record_forms import (
    adjacency_records,
    flatten_to_depth,
    with_adjacency_line,
)
from flatkin.operators.salvage import salvage_documents
from flatkin.sources.lines import filter_valid_lines
from tests import model
from tests.odd_rows import RandomJsonWriter
from tests.support import assert_same_rows, create_lines_df

TAGGED_FEED = Feed("t", "id", tagged=True)


def generate_valid_lines(feed, n_lines):
    writer = RandomJsonWriter(5, feed.tagged)
    return [
        writer.members([("id", writer.wrap("s", '"a"')), ("x", writer.anything())])
        for _ in range(n_lines)
    ]


def mutate_line(rng, line, insertions):
    offset = rng.randrange(len(line) + 1)
    return line[:offset] + rng.choice(insertions) + line[offset + rng.randrange(2) :]


@pytest.mark.parametrize(
    "feed", [Feed("t", "id"), TAGGED_FEED], ids=["plain", "tagged"]
)
def test_classification_of_single_character_mutations_matches_strict_parser(
    spark, feed
):
    rng = random.Random(5)
    lines = [
        mutate_line(rng, line, ["", *"{}[]\"',:\\/#-+.0eEu \t\f\x00é"])
        for line in generate_valid_lines(feed, 20_000)
    ]
    expected = [
        (line, model.classify_line({"raw_line": line}, feed)["state"]) for line in lines
    ]
    assert_same_rows(
        judge_lines(create_lines_df(spark, lines), feed).select(
            "raw_line", "line_state"
        ),
        expected,
    )


@pytest.mark.parametrize("output_format", ["json", "csv"])
def test_normalize_handles_invalid_utf8(spark, tmp_path, output_format):
    rng = random.Random(5)
    invalid_bytes = [
        b"\xff",
        b"\x80",
        b"\xc3",
        b"\xe2\x82",
        b"\xed\xa0\x80",
        b"\xf0\x9f",
    ]
    lines = [
        mutate_line(rng, line.encode(), invalid_bytes)
        for line in generate_valid_lines(TAGGED_FEED, 300)
    ]
    (tmp_path / "in.txt").write_bytes(b"\n".join(lines))
    report = normalize_files(
        spark,
        str(tmp_path / "in.txt"),
        TAGGED_FEED,
        str(tmp_path / "out"),
        output_format,
    )
    assert report.lines.total == 300 and report.lines.right > 0


def test_large_values_do_not_cause_regex_stack_overflow(spark):
    values = [
        {"s": '\\"}é\n' * 100_000},
        {"n": "1." + "10" * 100_000},
        {"ss": ["a"] * 50_000},
        {"ns": ["1.50", 2] * 25_000},
        {"l": [{"m": {}}, "untagged"] * 10_000},
    ]
    lines = [json.dumps({"id": {"s": "a"}, "x": value}) for value in values]
    classified_df = judge_lines(
        create_lines_df(spark, [*lines, *[line[:-9] for line in lines]]).repartition(8),
        TAGGED_FEED,
    )
    valid_df = filter_valid_lines(classified_df)
    results = {
        "records": (split_records(valid_df, TAGGED_FEED).select("record"), 120_005),
        "adjacency": (
            with_adjacency_line(adjacency_records(valid_df, TAGGED_FEED)).select(
                "record"
            ),
            120_005,
        ),
        "shallow": (flatten_to_depth(valid_df, TAGGED_FEED, 0).select("record"), 5),
        "unwrapped": (unwrap(valid_df, TAGGED_FEED).select("document"), 5),
        "stamped": (
            with_stamped_json(add_entity_ids(valid_df, TAGGED_FEED, "id")).select(
                "without_uuids"
            ),
            5,
        ),
        "typed": (typed_table(valid_df, TAGGED_FEED, "", {"x": "decimal(9,2)"}), 5),
        "layout": (explode_layout(valid_df, TAGGED_FEED).select("path"), 13),
        "bad": (find_invalid_values(valid_df, TAGGED_FEED).select("pointer"), 10_000),
        "wrong": (
            diagnose_invalid_lines(classified_df, TAGGED_FEED).select("id_hint"),
            5,
        ),
        "salvaged": (
            salvage_documents(classified_df, TAGGED_FEED).select("n_fields"),
            5,
        ),
    }
    assert {name: df.toArrow().num_rows for name, (df, _) in results.items()} == {
        name: expected_count for name, (_, expected_count) in results.items()
    }
