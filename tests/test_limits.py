"""Tests for lines that exceed Spark's JSON parser limits. All input lines, valid and malformed, are synthetic."""

from flatkin import Feed, LineCounts, judge_lines, normalize_lines, parse_documents
from flatkin.operators.deep import leaves_at_any_depth
from flatkin.operators.quality import find_altered_tokens, diagnose_invalid_lines
from tests.support import assert_same_rows, create_lines_df

PLAIN = Feed("t", "id")
TAGGED = Feed("t", "id", tagged=True)


def nested(depth, inner='"end"'):
    return "[" * depth + inner + "]" * depth


def test_each_leaf_is_extracted_once_at_any_depth(spark):
    depths = [998, 999, 1000, 1200]
    valid = [f'{{"id":"a","x":{nested(depth)}}}' for depth in depths]
    branching = f'{{"id":"a","":{nested(1100)},"x":[{nested(300, "")},"]]",{nested(450, "{}")}],"":1}}'
    invalid = [
        f'{{"id":"a","x":{nested(1200, "nul")}}}',
        f'{{"x":{nested(1200)}}}',
        valid[-1] + "{}",
        valid[-1][:-1],
    ]
    leaves_df = leaves_at_any_depth(
        create_lines_df(spark, [*valid, branching, *invalid]), PLAIN
    )

    expected = [(line, "/id", "/id", 1, "string", "a") for line in range(1, 6)]
    expected += [
        (line, "/x" + "/0" * n, "/x" + "/*" * n, n + 1, "string", "end")
        for line, n in enumerate(depths, 1)
    ]
    expected += [
        (5, "/", "/", 1, "number", "1"),
        (5, "/x/1", "/x/*", 2, "string", "]]"),
    ]
    expected += [(5, "/x" + "/0" * 300, "/x" + "/*" * 300, 301, "list", None)]
    assert_same_rows(
        leaves_df,
        [*expected, (5, "/x/2" + "/0" * 450, "/x" + "/*" * 451, 452, "map", None)],
    )


def test_type_tags_are_resolved_at_any_depth(spark):
    line = (
        '{"id":{"s":"a"},"x":'
        + '{"l":[{"m":{"y":' * 300
        + '{"n":"2.50"}'
        + "}}]}" * 300
        + "}"
    )
    leaves_df = leaves_at_any_depth(create_lines_df(spark, [line]), TAGGED).select(
        "pointer", "kind", "text"
    )
    assert_same_rows(
        leaves_df, [("/id", "string", "a"), ("/x" + "/0/y" * 300, "number", "2.50")]
    )


def test_lines_over_parser_limits_are_distinguished_from_malformed_lines(
    spark, tmp_path
):
    deep = f'{{"id":"a","x":{nested(1200)}}}'
    lines_df = create_lines_df(
        spark,
        [
            deep,
            {"id": "a", "n" * 50_001: 1},
            deep[:-500],
            "{junk}",
            {"id": "a", "n" * 49_000: 1},
        ],
    )
    reasons_df = diagnose_invalid_lines(judge_lines(lines_df, PLAIN), PLAIN).select(
        "line_id", "reason"
    )
    assert_same_rows(
        reasons_df,
        [(1, "over_limit"), (2, "over_limit"), (3, "not_object"), (4, "not_object")],
    )
    assert normalize_lines(lines_df, PLAIN, str(tmp_path / "out")).lines == LineCounts(
        right=1, wrong=4, over_limit=2
    )


def test_tokens_altered_by_parsing_are_counted_and_reported_verbatim(spark, tmp_path):
    altered = ["1e400", "-1e-400", "1e38", "9" * 39, "0." + "1" * 39, "1" * 30 + "e9"]
    altered += [r'"\ud800"', r'"a\udc00\ud83d\ude00"']
    numbers = ["0", "-0.25", "1e37", "-" + "9" * 38, "0." + "1" * 38, "2.5" + "0" * 60]
    strings = ['"1e400"', r'"\"1e400"', r'"\ud83d\ude00"', r'"\\ud800"']
    lines_df = create_lines_df(
        spark,
        [f'{{"id":"a","x":[{token}]}}' for token in [*altered, *numbers, *strings]],
    )
    altered_df = find_altered_tokens(parse_documents(lines_df, PLAIN), PLAIN)
    assert_same_rows(altered_df.select("line_id", "token"), list(enumerate(altered, 1)))

    counts = normalize_lines(
        lines_df.union(create_lines_df(spark, ['{"x":1e400}'])),
        PLAIN,
        str(tmp_path / "out"),
    ).lines
    assert counts == LineCounts(right=lines_df.count(), wrong=1, altered=len(altered))
    assert f"{len(altered)} with a value that parsing altered" in str(counts)
