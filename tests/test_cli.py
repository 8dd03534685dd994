"""Tests for the command-line interface, using a synthetic export."""

import json

import pytest

from flatkin import cli
from flatkin.plans.documents import read_unwrapped
from tests.odd_rows import PREFIX, SUFFIX

LINE = (
    PREFIX
    + '{"id":{"s":"A"},"country":{"s":"XA"},"Tags":{"l":[{"m":{"k":{"n":"1"}}}]}}'
    + SUFFIX
)
COUNTS = {"right": 1, "wrong": 1, "blank": 1, "over_limit": 0, "altered": 0}


@pytest.fixture
def run(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "export.txt").write_text(f"{LINE}\n\njunk\n")

    def run_command(command, *arguments):
        exit_code = cli.main(
            [command, str(tmp_path / "in"), "t", "id", *map(str, arguments)]
        )
        *output_lines, report = capsys.readouterr().out.splitlines() or ["null"]
        return exit_code, json.loads(report), "\n".join(output_lines)

    return run_command


def test_normalize_succeeds_then_fails_if_output_exists(run, tmp_path):
    arguments = [tmp_path / "out", 2, "--format", "CSV", "--ignore-case"]
    assert run("normalize", *arguments)[:2] == (
        0,
        {"lines": COUNTS, "n_tables": 2, "n_records": 2},
    )
    assert (tmp_path / "out" / "table=t_tags").is_dir()
    assert run("normalize", *arguments)[:2] == (1, None)


@pytest.mark.parametrize(
    ("command", "arguments", "report"),
    [
        ("stamp", [], {"lines": COUNTS}),
        ("split", ["--lists", "Tags"], {"n_lines": 2}),
        ("adjacency", [], {"lines": COUNTS}),
        ("snapshot", [], {"n_records": 2}),
        ("catch-up", [], {"n_files": 1}),
        ("stream", [], {"lines": COUNTS}),
    ],
)
def test_write_commands_report_counts(run, tmp_path, command, arguments, report):
    assert run(command, tmp_path / "out", *arguments)[:2] == (0, report)


def test_unwrap_partitions_by_source_file_and_output_can_be_retagged_and_stored(
    run, spark, tmp_path, capsys
):
    (tmp_path / "in" / "week 2").mkdir()
    (tmp_path / "in" / "week 2" / "more.txt").write_text(LINE.replace('"A"', '"B"'))
    input_dir, plain_dir, tagged_dir, table_dir = (
        str(tmp_path / name) for name in ("in", "plain", "tagged", "table")
    )
    assert cli.main(["unwrap", input_dir, "id", plain_dir]) == 0
    assert json.loads(capsys.readouterr().out) == {"lines": COUNTS | {"right": 2}}
    assert {row.file_name for row in read_unwrapped(spark, plain_dir).collect()} == {
        "export.txt",
        "week 2/more.txt",
    }
    (unwrapped,) = read_unwrapped(spark, plain_dir, "week 2/more.txt").collect()
    assert unwrapped.document == '{"Tags":[{"k":1}],"country":"XA","id":"B"}'

    assert cli.main(["tag", plain_dir, "id", tagged_dir]) == 0
    assert json.loads(min(spark.read.text(tagged_dir).collect()).value) == json.loads(
        LINE[len(PREFIX) : -len(SUFFIX)]
    )
    assert (
        cli.main(["nested", tagged_dir, "id", table_dir, "--envelope", "0", "0"]) == 0
    )
    assert spark.read.parquet(table_dir).selectExpr("sum(Tags[0].k)").first()[0] == 2


def test_sql_prints_query_result(run):
    exit_code, report, output = run(
        "sql", "--query", "SELECT max(fileName) FROM records"
    )
    assert (exit_code, report) == (0, {"lines": COUNTS}) and "t_Tags" in output


@pytest.mark.parametrize(
    "arguments",
    [["in", "t", "id"], ["in", "", "id", "out"], ["in", "t", "id", "out", "0"]],
)
def test_invalid_arguments_are_rejected_before_spark_starts(
    arguments, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", None)
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["normalize", *arguments])
    assert exc_info.value.code == 2 and "usage:" in capsys.readouterr().err
