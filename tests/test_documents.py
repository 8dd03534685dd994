"""Example-based tests for parsing lines, values and records. Malformed lines are synthetic test data."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from flatkin import Envelope, Feed, judge_lines, split_records, typed_table, unwrap
from flatkin.functions.json_text import to_plain_decimal
from flatkin.operators.nodes import explode_leaves
from flatkin.operators.record_forms import flatten_to_depth
from flatkin.operators.salvage import salvage_documents
from flatkin.queries.register import TRADEMARKS
from tests import model
from tests.expected import group_by_key
from tests.expected.quality import salvaged
from tests.odd_rows import BAD_VALUES, NUMBERS, PREFIX, RandomJsonWriter
from tests.support import (
    assert_same_rows,
    create_documents_df,
    create_lines_df,
    collect_rows,
)

PLAIN = Feed("t", "id")
TAGGED = Feed("t", "id", tagged=True)


def normalize_to_tables(spark, document, feed):
    records = (
        split_records(create_documents_df(spark, [document], feed), feed)
        .orderBy("pointer")
        .collect()
    )
    return group_by_key((row.table_name, json.loads(row.record)) for row in records)


def test_line_states(spark):
    lines_by_state = {
        "blank": [None, "", " \t\x00"],
        "right": [
            '{"id":"a"}',
            ' {"id":1.50} ',
            '{"id":null,"id":""}',
            '{"\\u0069d":"a"}',
        ],
        "wrong": [
            *[
                "\u00a0",
                "[]",
                "{}",
                '{"id":true}',
                '{"id":["a"]}',
                '{"ID":"a"}',
                '{"id":"a"',
                '{"id":"a",}',
            ],
            *[
                "{'id':'a'}",
                '{"id":"a","x":NaN}',
                '{"id":01}',
                '{"id":"a\tb"}',
                '{"id":"a","x":01e3}',
                '{"id":1.e3}',
            ],
            *[
                '{"id":"a"}{"id":"b"}',
                '{"id":"a"} x',
                '{"id":"a"}}',
                '{"id":"a"},"x":0}',
                '{"id":"a"} // note',
            ],
        ],
    }
    expected = [
        (line, state) for state, lines in lines_by_state.items() for line in lines
    ]
    classified_df = judge_lines(
        create_lines_df(spark, [line for line, _ in expected]), PLAIN
    )
    assert_same_rows(classified_df.select("raw_line", "line_state"), expected)


def test_tagged_id_must_be_string_with_s_tag(spark):
    ids = [{"s": "a"}, {"b": "b"}, {"n": "3"}, {"s": 4}, "e", {"s": "f", "n": 1}]
    assert collect_rows(
        create_documents_df(spark, [{"id": value} for value in ids], TAGGED).select(
            "doc_id"
        )
    ) == [("a",)]


def test_envelope_length_is_measured_in_characters(spark):
    feed = Feed("t", "id", envelope=Envelope(3, 2))
    assert collect_rows(
        create_documents_df(spark, ['商\U0001f600{{"id":"a"}é"', "abcd"], feed).select(
            "doc_id"
        )
    ) == [("a",)]


def test_child_records_include_document_id_and_all_list_indices(spark):
    document = {
        "id": 7,
        "n": 2.50,
        "own": [{"sub": ["x"], "at": {"city": "A"}}, {"sub": [True, 5]}],
    }
    assert normalize_to_tables(spark, document, PLAIN) == {
        "t": [{"id": "7", "n": 2.5}],
        "t_own": [{"id": "7", "own_row": "0"}, {"id": "7", "own_row": "1"}],
        "t_own_at": [{"id": "7", "own_row": "0", "city": "A"}],
        "t_own_sub": [
            {"id": "7", "own_row": "0", "sub_row": "0", "string_field": "x"},
            {"id": "7", "own_row": "1", "sub_row": "0", "boolean_field": True},
            {"id": "7", "own_row": "1", "sub_row": "1", "number_field": 5},
        ],
    }


def test_empty_maps_and_null_elements_yield_key_only_rows_and_empty_lists_are_dropped(
    spark,
):
    assert normalize_to_tables(
        spark, {"id": "a", "m": {}, "l": [], "gaps": [None], "gone": None}, PLAIN
    ) == {
        "t": [{"id": "a"}],
        "t_m": [{"id": "a"}],
        "t_gaps": [{"id": "a", "gaps_row": "0"}],
    }


def test_key_columns_replace_conflicting_fields_and_their_descendants(spark):
    document = {
        "id": "a",
        "l_row": 9,
        "l": [{"id": {"x": 1}, "l_row": [1], "l": [{}, {}]}],
    }
    assert normalize_to_tables(spark, document, PLAIN) == {
        "t": [{"id": "a", "l_row": 9}],
        "t_l": [{"id": "a", "l_row": "0"}],
        "t_l_l": [{"id": "a", "l_row": "0"}, {"id": "a", "l_row": "1"}],
    }


@pytest.mark.parametrize("id_field", ["l_row", "a/b~c", 'it\'s "(.*)"', "größe"])
def test_id_field_accepts_any_name(spark, id_field):
    tables = normalize_to_tables(
        spark, {id_field: "a", "l": [{id_field: {"x": 1}}]}, Feed("t", id_field)
    )
    assert tables == {"t": [{id_field: "a"}], "t_l": [{"l_row": "0", id_field: "a"}]}


@pytest.mark.parametrize("name", ["l", "", "a/b", "a~b", "/~#0", 'a"b'])
def test_single_index_column_is_named_after_list_for_any_name(spark, name):
    elements = [
        {"s": 'x"\n'},
        {"s": "y", "n": 1},
        {"s": 5},
        {"m": {"at": {"m": {"b": {"b": "z"}}}}},
    ]
    keys = [{"id": "a", f"{name}_row": str(index)} for index in range(4)]
    assert normalize_to_tables(
        spark, {"id": {"s": "a"}, name: {"l": elements}}, TAGGED
    ) == {
        "t": [{"id": "a"}],
        f"t_{name}": [keys[0] | {"string_field": 'x"\n'}, *keys[1:]],
        f"t_{name}_at": [keys[3] | {"b": "z"}],
    }


def test_tagged_numbers_are_kept_as_strings_except_unquoted_fields(spark):
    document = '{"id":{"s":"a"},"q":{"n":"2.50"},"b":{"n":2.50},"set":{"ns":[1.0,"1.0"]},"m":{"m":{"number_field":{"n":1}}}}'
    assert normalize_to_tables(spark, document, TAGGED) == {
        "t": [{"id": "a", "q": "2.50", "b": 2.5}],
        "t_set": [
            {"id": "a", "set_row": "0", "number_field": "1"},
            {"id": "a", "set_row": "1", "number_field": "1.0"},
        ],
        "t_m": [{"id": "a", "number_field": 1}],
    }


def test_numbers_are_formatted_as_plain_decimals(spark):
    numbers_df = spark.createDataFrame([(text,) for text in NUMBERS], "text string")
    expected = [(text, model.Number(text).plain) for text in NUMBERS]
    assert_same_rows(
        numbers_df.select("text", to_plain_decimal(F.col("text"))), expected
    )


def test_out_of_range_numbers_do_not_raise(spark):
    numbers = ['"1e999999999"', "1e999999999", "1e400", "1e-400", "9" * 60]
    documents_df = create_documents_df(
        spark,
        [f'{{"id":{{"s":"a"}},"x":{{"n":{number}}}}}' for number in numbers],
        TAGGED,
    )
    json_rows = collect_rows(split_records(documents_df, TAGGED).select("record"))
    json_rows += collect_rows(unwrap(documents_df, TAGGED).select("document"))
    assert [model.parse(text)["id"] for (text,) in json_rows] == ["a"] * 2 * len(
        numbers
    )
    assert (
        typed_table(documents_df, TAGGED, "", {"x": "bigint"}).where("x > 0").count()
        == 0
    )


def test_typed_columns_never_round(spark):
    numbers = ["1.25", "1.255", "1e2", "1000", '"1.5"', "true"]
    documents_df = create_documents_df(
        spark, [f'{{"id":"a","x":{number}}}' for number in numbers], PLAIN
    )
    typed_df = typed_table(
        documents_df, PLAIN, "", {"x": "decimal(5,2)"}, keep=["line_id"]
    ).orderBy("line_id")
    assert [row.x for row in typed_df.collect()] == [
        Decimal("1.25"),
        None,
        100,
        None,
        None,
        None,
    ]


def test_invalid_values_become_null_without_affecting_siblings(spark):
    lines = [
        f'{{"id":{{"s":"a"}},"x":{value},"y":{{"l":[{{"n":1}},{value}]}}}}'
        for value in BAD_VALUES
    ]
    lines += [
        f'{{"id":{{"s":"a"}},"x":{{"null":true}},"y":{{"l":[{{"n":1}},{value}]}}}}'
        for value in BAD_VALUES
    ]
    unwrapped_df = unwrap(create_documents_df(spark, lines, TAGGED), TAGGED).select(
        "document"
    )
    assert_same_rows(unwrapped_df, [('{"id":"a","x":null,"y":[1,null]}',)] * len(lines))


@pytest.mark.parametrize("feed", [PLAIN, TAGGED], ids=["plain", "tagged"])
def test_random_documents_match_reference_model(spark, feed):
    writer = RandomJsonWriter(11, feed.tagged)
    lines = [
        writer.members([("id", writer.wrap("s", '"a"')), ("x", writer.anything(5))])
        for _ in range(3000)
    ]
    valid_rows = model.right(
        [
            {"line_id": line_id, "raw_line": line}
            for line_id, line in enumerate(lines, 1)
        ],
        feed,
    )
    documents_df = create_documents_df(spark, lines, feed)
    assert_same_rows(
        unwrap(documents_df, feed).select("line_id", "document"),
        [(row["line_id"], model.canonical(row["doc"])) for row in valid_rows],
    )
    assert_same_rows(
        split_records(documents_df, feed).select(
            "line_id", "table_name", "pointer", "record"
        ),
        [
            (row["line_id"], r.table, r.pointer, r.json)
            for row in valid_rows
            for r in model.records(row, feed)
        ],
    )


def test_very_deep_wide_and_long_documents(spark):
    deep_doc = '{"id":"deep","x":' + '{"y":[' * 150 + '"end"' + "]}" * 150 + "}"
    wide_doc = {
        "id": "wide",
        "x": {f"name{index}": index for index in range(20_000)},
        "l": [{"a": []}] * 20_000,
    }
    long_doc = {"id": "long", "x": '\\"é\n' * 200_000}
    documents_df = create_documents_df(spark, [deep_doc, wide_doc, long_doc], PLAIN)
    aggregations = [F.count("*"), F.max("depth"), F.max(F.length("text"))]
    leaf_stats_df = (
        explode_leaves(documents_df, PLAIN).groupBy("doc_id").agg(*aggregations)
    )
    assert_same_rows(
        leaf_stats_df,
        [("deep", 2, 301, 4), ("wide", 40_001, 3, 5), ("long", 2, 1, 800_000)],
    )
    record_counts_df = (
        split_records(documents_df, PLAIN)
        .groupBy("doc_id")
        .agg(F.count(F.parse_json("record")))
    )
    assert_same_rows(record_counts_df, [("deep", 152), ("wide", 20_002), ("long", 1)])


def test_depth_zero_keeps_tagged_document_in_one_record(spark):
    documents_df = create_documents_df(
        spark, [{"id": {"s": "a"}, "z": {"n": 1}, "l": {"l": [{"m": {}}]}}], TAGGED
    )
    assert collect_rows(flatten_to_depth(documents_df, TAGGED, 0).select("record")) == [
        ('{"id":"a","l":[{}],"z":1}',)
    ]


def test_salvage_at_every_truncation_offset(spark):
    document = (
        '{"a":{"l":[{"bool":true},{"n":-1.5e+3}]} , "trademark_id":{"s":"x\\"}\\u00e9"},"raw":[false,null,{}],'
        '"a":"untagged","m":{"m":{"s":{"s":"\\\\"}}}}'
    )
    variants = [
        document.replace("true", "tru"),
        document.replace(' , "', ' "'),
        document.replace("[false", "{false"),
        " " + document,
    ]
    lines_df = create_lines_df(
        spark,
        [
            PREFIX + text[:end]
            for text in [document, *variants]
            for end in range(len(text) + 1)
        ],
    )
    expected = list(
        salvaged(
            model.classify_line(row.asDict(), TRADEMARKS) for row in lines_df.collect()
        )
    )
    actual_df = unwrap(
        salvage_documents(judge_lines(lines_df, TRADEMARKS), TRADEMARKS), TRADEMARKS
    )
    assert {row[2] for row in expected} == {2, 3}
    assert_same_rows(
        actual_df.select("line_id", "doc_id", "n_fields", "document"), expected
    )


def test_unpaired_surrogates_and_infinite_numbers_do_not_raise(spark):
    high_surrogate, low_surrogate, pair = (
        json.dumps(text)[1:-1] for text in (chr(0xD83D), chr(0xDE00), chr(0x1F600))
    )
    line = f'{{"id":"a","m":{{"x{high_surrogate}":1,"x{low_surrogate}":2,"{pair}":"\\{high_surrogate}","z":1e9999}}}}'
    assert normalize_to_tables(spark, line, PLAIN)["t_m"] == [
        {"id": "a", "x?": 2, chr(0x1F600): high_surrogate, "z": "Infinity"}
    ]
