"""Tests for the files written by batch jobs. All input lines, valid and malformed, are synthetic."""

import gzip
import json
import re
from datetime import datetime
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from flatkin import (
    Feed,
    LineCounts,
    NormalizeReport,
    normalize_files,
    normalize_lines,
    open_table,
    register_records_view,
    split_records,
    storage,
)
from flatkin.operators.schema import TableNameCollisionError, check_name_collisions
from flatkin.plans import documents as document_jobs
from flatkin.plans import screening
from flatkin.plans.evolving import SchemaEvolvingTableSet
from flatkin.plans.merge import VersionedTableSet
from flatkin.plans.normalize import OUTPUT_FORMATS
from flatkin.plans.requests import Source, run_requests
from flatkin.plans.resumable import ResumableTableSet
from flatkin.plans.snapshot import publish_snapshot, read_snapshot
from flatkin.queries.register import TRADEMARKS
from flatkin.sinks.csv import read_csv_columns, read_csv
from flatkin.sinks.ledger import AppendOnlyLedger, Ledger, Load
from flatkin.sinks.parquet import read_by_table
from flatkin.sinks.text import (
    get_file_stats,
    read_json,
    read_keyed_text,
    write_balanced_json,
)
from flatkin.sinks.typed import register_typed_tables
from tests.support import (
    CHANGE_DDL,
    assert_same_rows,
    create_documents_df,
    create_lines_df,
    collect_rows,
)

PLAIN = Feed("t", "id")
TAGGED = Feed("t", "id", tagged=True)
LINES = [
    '{"id":"a","Name":"A","name":"a","tags":["x","y"]}',
    '{"id":"b","n":1}',
    "",
    "junk",
]
REQUEST_DDL = (
    "request_id bigint, source_table string, root_table string, id_field string, "
    "out_folder string, partition_count string, out_format string"
)


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def read_output_lines(directory):
    return sorted(
        line
        for path in directory.glob("part-*")
        for line in path.read_text().splitlines()
    )


def create_changes_df(spark, changes):
    rows = [
        (
            change_id,
            operation,
            day and datetime(2024, 1, day),
            datetime(2024, 2, 1),
            json.dumps(document),
        )
        for change_id, operation, day, document in changes
    ]
    return spark.createDataFrame(rows, CHANGE_DDL)


@pytest.mark.parametrize("output_format", OUTPUT_FORMATS)
def test_report_counts_each_line_once(spark, tmp_path, output_format):
    (tmp_path / "in" / "nested").mkdir(parents=True)
    (tmp_path / "in" / "windows.txt").write_bytes("\r\n".join(LINES[1:]).encode())
    (tmp_path / "in" / "nested" / "packed.txt.gz").write_bytes(
        gzip.compress(LINES[0].encode())
    )
    report = normalize_files(
        spark,
        str(tmp_path / "in"),
        PLAIN,
        str(tmp_path / "out"),
        output_format,
        partitions=3,
    )
    assert report == NormalizeReport(
        LineCounts(right=2, wrong=1, blank=1), n_tables=2, n_records=4
    )
    counts = json.loads((tmp_path / "out" / "_report.json").read_text())["lines"]
    assert counts == {"right": 2, "wrong": 1, "blank": 1, "over_limit": 0, "altered": 0}


@pytest.mark.parametrize("output_format", OUTPUT_FORMATS)
def test_existing_output_directory_is_not_overwritten(spark, tmp_path, output_format):
    (tmp_path / "precious.txt").write_text("keep me")
    mtimes = get_file_mtimes(tmp_path)
    with pytest.raises((AnalysisException, FileExistsError)):
        normalize_lines(
            create_lines_df(spark, LINES), PLAIN, str(tmp_path), output_format
        )
    assert get_file_mtimes(tmp_path) == mtimes


def test_text_formats_round_trip_edge_case_names_and_values(
    spark, built_register, tmp_path
):
    lines_df = spark.read.parquet(f"{built_register.folder}/trademark_lines.parquet")
    paths = {name: str(tmp_path / f"out [{name}]") for name in ("json", "keyed", "csv")}
    for output_format, path in paths.items():
        normalize_lines(lines_df, TRADEMARKS, path, output_format)
    records = [record for _, record in built_register.records()]
    assert_same_rows(
        read_json(spark, paths["json"]), [(r.table, r.json) for r in records]
    )
    assert_same_rows(
        read_keyed_text(spark, paths["keyed"]),
        [(r.table, r.table, r.json) for r in records],
    )
    columns = read_csv_columns(spark, paths["csv"])
    actual = [
        (row.table_name, row.cells) for row in read_csv(spark, paths["csv"]).collect()
    ]
    expected = [(r.table, list(map(r.texts.get, columns[r.table]))) for r in records]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_csv_omits_header_and_sorts_columns_by_code_point(spark, tmp_path):
    normalize_lines(create_lines_df(spark, LINES), PLAIN, str(tmp_path / "out"), "csv")
    assert read_csv_columns(spark, str(tmp_path / "out"))["t"] == [
        "Name",
        "id",
        "n",
        "name",
    ]
    assert read_output_lines(tmp_path / "out" / "table=t") == [
        '"A","a",,"a"',
        ',"b","1",',
    ]


def test_export_without_valid_lines_produces_no_tables(spark, tmp_path):
    report = normalize_lines(
        create_lines_df(spark, LINES[2:]), PLAIN, str(tmp_path / "out")
    )
    assert report == NormalizeReport(
        LineCounts(wrong=1, blank=1), n_tables=0, n_records=0
    )
    assert read_json(spark, str(tmp_path / "out")).collect() == []


def test_table_name_exceeding_directory_name_limit_round_trips(spark, tmp_path):
    normalize_lines(
        create_lines_df(spark, [{"id": "a", "x" * 400: {}}]),
        PLAIN,
        str(tmp_path / "out"),
    )
    assert_same_rows(
        read_json(spark, str(tmp_path / "out")).select("table_name"),
        [("t",), ("t_" + "x" * 400,)],
    )


def test_parquet_table_read_skips_other_partitions(spark, tmp_path):
    normalize_lines(
        create_lines_df(spark, LINES), PLAIN, str(tmp_path / "out"), "parquet"
    )
    for part_file in (tmp_path / "out" / "table=t").glob("part-*"):
        part_file.write_bytes(b"not Parquet")
    assert len(read_by_table(spark, str(tmp_path / "out"), "t_tags").collect()) == 2


def test_typed_tables_disambiguate_columns_differing_only_by_case(spark, tmp_path):
    normalize_lines(
        create_lines_df(spark, LINES), PLAIN, str(tmp_path / "out"), "typed"
    )
    register_typed_tables(spark, str(tmp_path / "out"))
    joined_df = spark.sql(
        "SELECT name, Name_2, n + 1, max(tags_row) FROM t LEFT JOIN t_tags USING (id) GROUP BY ALL"
    )
    assert_same_rows(joined_df, [("a", "A", None, 1), (None, None, 2, None)])


def test_strict_mode_reports_table_name_collisions_and_writes_nothing(spark, tmp_path):
    lines_df = create_lines_df(
        spark, [{"id": "a", "costs": {"paid": [1]}}, {"id": "b", "costs_paid": [2]}]
    )
    with pytest.raises(
        TableNameCollisionError,
        match="/costs/paid -> t_costs_paid, /costs_paid -> t_costs_paid",
    ):
        normalize_lines(lines_df, PLAIN, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()
    assert (
        normalize_lines(
            create_lines_df(spark, LINES), PLAIN, str(tmp_path / "out"), strict=True
        ).n_tables
        == 2
    )


def test_collision_error_exposes_all_colliding_paths(spark):
    document = {"id": "a"} | {
        name: {"b": {}} for i in range(25) for name in (f"a{i}", f"a{i}_b")
    }
    with pytest.raises(
        TableNameCollisionError, match="^50 different fields.*and 45 more"
    ) as exc_info:
        check_name_collisions(
            split_records(create_documents_df(spark, [document], PLAIN), PLAIN),
            n_named=5,
        )
    assert exc_info.value.routes.count() == 50


def test_typed_tables_preserve_field_colliding_with_position_column(spark, tmp_path):
    lines_df = create_lines_df(
        spark,
        [
            {"id": "a", "ncl": [{"c": 1}]},
            {"id": "b", "ncl": {"c": 2, "ncl_row": "first"}},
        ],
    )
    normalize_lines(lines_df, PLAIN, str(tmp_path / "out"), "typed")
    stored_df = register_typed_tables(spark, str(tmp_path / "out"))["t_ncl"]
    assert_same_rows(
        stored_df.select("c", "ncl_row", "ncl_row_other"),
        [(1, 0, None), (2, None, "first")],
    )


@pytest.mark.parametrize("output_format", ["json", "csv"])
def test_text_table_read_skips_other_partitions(spark, tmp_path, output_format):
    lines_df = create_lines_df(
        spark, [{"id": "a", "odd name": [{"N": "", "n": "null"}, {"a.b": 1.5}]}]
    )
    path = tmp_path / "out"
    normalize_lines(lines_df, PLAIN, str(path), output_format)
    for part_file in (path / "table=t").glob("part-*"):
        part_file.write_text("no longer fits its checksum")
    table = open_table(spark, str(path), output_format, "t_odd name")
    assert_same_rows(
        table.rows.select(table["N"], table["n"], table["a.b"]),
        [("", "null", None), (None, None, "1.5")],
    )
    assert open_table(spark, str(path), output_format, "T").rows.count() == 0


@pytest.mark.parametrize("output_format", ["csv", "typed"])
def test_max_columns_is_configurable(spark, tmp_path, output_format):
    with pytest.raises(ValueError, match="over 3 columns"):
        normalize_lines(
            create_lines_df(spark, LINES),
            PLAIN,
            str(tmp_path / "out"),
            output_format,
            max_columns=3,
        )


def test_dynamic_table_names_round_trip_without_manifest(spark, tmp_path):
    names = [f"é {i}/*~%+" for i in range(30)]
    normalize_lines(
        create_lines_df(spark, [{"id": "a"} | dict.fromkeys(names, {})]),
        PLAIN,
        str(tmp_path / "out"),
    )
    assert {path.name for path in (tmp_path / "out").glob("_*")} == {
        "_SUCCESS",
        "_report.json",
    }
    stored_df = read_json(spark, str(tmp_path / "out")).select("table_name")
    assert_same_rows(stored_df, [("t",), *[(f"t_{name}",) for name in names]])


def test_large_array_of_duplicates_is_balanced_across_files(spark, tmp_path):
    records_df = split_records(
        create_documents_df(spark, [{"id": "a", "l": ["same"] * 8000}], PLAIN), PLAIN
    )
    write_balanced_json(records_df, str(tmp_path / "out"), n_files=4)
    stats = (
        get_file_stats(spark, str(tmp_path / "out")).where("table_name = 't_l'").first()
    )
    assert (stats.n_records, stats.n_files) == (8000, 4) and stats.largest_file < 2200


def test_querying_view_does_not_change_line_counts(spark):
    view = register_records_view(create_lines_df(spark, LINES), PLAIN, "some_records")
    assert [row.fileName for row in view.preview(3).collect()] == ["t", "t", "t_tags"]
    assert (
        spark.sql("SELECT * FROM some_records WHERE fileName = 't'").count()
        == view.lines.right
        == 2
    )


def test_request_output_is_confined_to_its_directory(spark, tmp_path):
    requests_df = spark.createDataFrame(
        [
            (1, "lines", "t", "id", "../../up/", "2", "CSV"),
            (2, "lines", "t", "id", "out", "-2", None),
        ],
        REQUEST_DDL,
    )
    results_df = run_requests(
        requests_df,
        {"lines": Source(create_lines_df(spark, LINES), PLAIN)},
        str(tmp_path),
    )
    assert_same_rows(
        results_df, [(1, "done", "csv", 2, 1, 1, 2, 4), (2, "rejected", *[None] * 6)]
    )
    assert [path.relative_to(tmp_path).as_posix() for path in tmp_path.glob("*/*")] == [
        "request-1/up"
    ]


def test_request_partition_count_is_respected(spark, tmp_path):
    requests_df = spark.createDataFrame(
        [(1, "lines", "t", "id", "out", "37", None)], REQUEST_DDL
    )
    run_requests(
        requests_df,
        {"lines": Source(create_lines_df(spark, [LINES[1]] * 2000), PLAIN)},
        str(tmp_path),
    )
    assert len(list(tmp_path.glob("request-1/out/table=t/part-*"))) == 37


def test_interrupted_run_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "in [1]"
    output_dir = tmp_path / "out"
    file_names = ["a.txt", "b 100%+.txt", "c[*].txt"]
    input_dir.mkdir()
    for name in file_names:
        (input_dir / name).write_text(json.dumps({"id": name}))
    original_commit = Load.commit

    def fail_on_second_commit(load, files):
        if files != file_names[:1]:
            raise InterruptedError
        original_commit(load, files=files)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Load, "commit", fail_on_second_commit)
        ResumableTableSet(spark, str(output_dir), PLAIN).catch_up(
            str(input_dir), files_per_step=1
        )

    table_set = ResumableTableSet(spark, str(output_dir), PLAIN)
    assert collect_rows(table_set.records().select("doc_id")) == [("a.txt",)]
    assert table_set.catch_up(str(input_dir)) == 2
    assert_same_rows(
        table_set.records("t").select("file_name", "doc_id"),
        zip(file_names, file_names),
    )
    mtimes = get_file_mtimes(output_dir)
    assert (
        table_set.catch_up(str(input_dir)) == 0
        and get_file_mtimes(output_dir) == mtimes
    )


def test_ledger_rejects_conflicting_concurrent_commit(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    for i in range(11):
        assert len(ledger) == i
        ledger.begin().commit(number=i)
    first_load = ledger.begin()
    second_load = ledger.begin()
    first_load.commit(number=11)
    with pytest.raises(FileExistsError):
        second_load.commit(number=-1)
    assert [commit["number"] for commit in ledger.notes()] == list(range(12))


def test_append_only_ledger_compacts_loads_and_reads_one_commit_file_per_append(
    spark, tmp_path, monkeypatch
):
    ledger = AppendOnlyLedger(spark, str(tmp_path))
    read_calls = []
    original_read_json = storage.read_json
    monkeypatch.setattr(
        storage,
        "read_json",
        lambda *args: read_calls.append(args) or original_read_json(*args),
    )
    for i in range(17):
        load = ledger.begin()
        load.append(
            "tables",
            spark.range(i, i + i % 2, 1, 1).withColumn("table_name", F.lit("t")),
        )
        load.commit()
        assert len(read_calls) == i
    assert len(ledger.loads()) == 3
    assert_same_rows(
        ledger.read_tables("id bigint", "t"), [(i,) for i in range(1, 17, 2)]
    )


def test_new_snapshot_has_no_stale_tables(spark, tmp_path):
    assert read_snapshot(spark, str(tmp_path)).count() == 0
    publish_snapshot(create_documents_df(spark, LINES, PLAIN), PLAIN, str(tmp_path))
    publish_snapshot(
        create_documents_df(spark, [{"id": "c", "old": {}}, {"id": "c"}], PLAIN),
        PLAIN,
        str(tmp_path),
    )
    assert collect_rows(read_snapshot(spark, str(tmp_path))) == [
        ("t", "c", '{"id":"c"}')
    ]


def test_merge_replaces_whole_documents_and_is_idempotent(spark, tmp_path):
    table_set = VersionedTableSet(spark, str(tmp_path), PLAIN)
    table_set.merge_export(create_documents_df(spark, LINES, PLAIN))
    changes = [
        (1, "MODIFY", 1, {"id": "a", "new": {}}),
        (2, "REMOVE", 5, {"id": "b"}),
        (3, "UPSERT", 5, {"id": "c"}),
        (4, "INSERT", None, {"id": "c"}),
        (5, "INSERT", 5, {}),
    ]
    assert table_set.merge_changes(create_changes_df(spark, changes * 2)) == 2
    mtimes = get_file_mtimes(tmp_path)
    assert (
        table_set.merge_changes(create_changes_df(spark, changes)) == 0
        and get_file_mtimes(tmp_path) == mtimes
    )
    assert_same_rows(
        table_set.records().select("table_name", "doc_id"), [("t", "a"), ("t_new", "a")]
    )
    expected_reasons = [(3, "unknown_kind"), (4, "no_time"), (5, "wrong_line")]
    assert_same_rows(
        table_set.refused_changes().select("change_id", "reason"), expected_reasons
    )

    table_set.compact()
    for row in table_set.unneeded_files().collect():
        Path(urlsplit(row.path).path).unlink()
    assert (
        spark.read.parquet(*map(str, (tmp_path / "tables").rglob("*.parquet"))).count()
        == 2
    )
    assert table_set.records().count() == table_set.stored_records().count() == 2
    assert (
        table_set.merge_changes(
            create_changes_df(spark, [(6, "INSERT", 4, {"id": "b"})])
        )
        == 0
    )


def test_single_row_merge_reads_one_version_index_bucket(spark, tmp_path):
    table_set = VersionedTableSet(spark, str(tmp_path), PLAIN, ids_per_bucket=16)
    table_set.merge_export(
        create_documents_df(spark, [{"id": i} for i in range(200)], PLAIN)
    )
    buckets = list((tmp_path / "heads").rglob("*.parquet"))
    for bucket in buckets:
        if "7" not in pq.ParquetFile(bucket).read()["doc_id"].to_pylist():
            bucket.write_bytes(b"not Parquet")
    assert (
        len(buckets) == 16
        and table_set.merge_changes(
            create_changes_df(spark, [(1, "REMOVE", 5, {"id": 7})])
        )
        == 1
    )
    assert table_set.merge_export(create_documents_df(spark, [{"id": 7}], PLAIN)) == 0


def test_reads_filter_before_shuffle_when_version_index_cannot_be_broadcast(
    spark, tmp_path, without_broadcasts
):
    table_set = VersionedTableSet(spark, str(tmp_path), PLAIN)
    table_set.merge_export(
        create_documents_df(spark, [{"id": i} for i in range(300)], PLAIN)
    )
    changes = [
        (n, "REMOVE" if n % 2 else "MODIFY", 1, {"id": n, "n": 1}) for n in range(40)
    ]
    table_set.merge_changes(create_changes_df(spark, changes))
    expected = [(f'{{"id":"{n}","n":1}}',) for n in range(0, 40, 2)] + [
        (f'{{"id":"{n}"}}',) for n in range(40, 300)
    ]
    assert (
        "_mask" in table_set.records()._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(table_set.records("t").select("record"), expected)
    table_set.compact()
    assert_same_rows(table_set.stored_records().select("record"), expected)


def test_small_merges_are_compacted_without_rewriting_base_files(spark, tmp_path):
    table_set = VersionedTableSet(spark, str(tmp_path), PLAIN)
    table_set.merge_export(
        create_documents_df(spark, [{"id": i} for i in range(50)], PLAIN)
    )
    base_files = set(table_set.records().inputFiles())
    for i in range(1, 9):
        table_set.merge_changes(
            create_changes_df(spark, [(i, "MODIFY", i, {"id": i % 2, "n": i})])
        )
    files = set(table_set.records().inputFiles())
    assert (
        base_files <= files
        and len({re.search("load=[^/]+", path)[0] for path in files - base_files}) == 1
    )
    assert table_set.records().count() == 50
    updated_df = table_set.records().where("doc_id < 2").select("record")
    assert_same_rows(updated_df, [('{"id":"0","n":8}',), ('{"id":"1","n":7}',)])


def test_schema_evolution_adds_columns_without_rewriting_earlier_batches(
    spark, tmp_path
):
    table_set = SchemaEvolvingTableSet(spark, str(tmp_path), PLAIN)
    assert table_set.append("first", create_lines_df(spark, [{"id": "a", "name": "x"}]))
    mtimes = get_file_mtimes(tmp_path)
    second_batch_df = create_lines_df(
        spark, [{"id": "b", "Name": "Y", "ref.no": 1, "new": [True]}]
    )
    assert table_set.append("second", second_batch_df) and not table_set.append(
        "second", second_batch_df
    )
    assert mtimes.items() <= get_file_mtimes(tmp_path).items()
    table = table_set.table("t")
    assert table.sql_names == {
        "id": "id",
        "name": "name",
        "Name": "Name_2",
        "ref.no": "ref_no",
    }
    selected_df = table.rows.select("id", "name", table["Name"], table["ref.no"])
    assert_same_rows(selected_df, [("a", "x", None, None), ("b", None, "Y", "1")])
    assert collect_rows(table_set.table("t_new").rows) == [("true", "b", "0")]
    stored_df = spark.read.parquet(*table_set.table("t_new").rows.inputFiles())
    assert stored_df.columns == ["boolean_field", "id", "new_row", "_delivery"]


def test_validation_rules_route_lines_to_accepted_or_quarantine(spark, tmp_path):
    rules_df = spark.createDataFrame(
        [("/tags", "list", True)], ["field_path", "field_kind", "is_required"]
    )
    screening.validate_and_route_lines(
        create_lines_df(spark, LINES), PLAIN, rules_df, str(tmp_path / "out")
    )
    for status, line in {"accepted": LINES[0], "quarantine": LINES[1]}.items():
        assert collect_rows(
            spark.read.parquet(str(tmp_path / "out" / f"verdict={status}")).select(
                "raw_line"
            )
        ) == [(line,)]


def test_files_are_accepted_at_ten_percent_error_rate_and_quarantined_above_it(
    spark, tmp_path
):
    at_limit_df = create_lines_df(spark, [LINES[1]] * 9 + ["junk", ""])
    over_limit_df = create_lines_df(spark, [LINES[1]] * 8 + ["junk", None]).withColumn(
        "file_name", F.lit("broken.txt")
    )
    results_df = screening.publish_accepted_files(
        at_limit_df.union(over_limit_df), PLAIN, str(tmp_path)
    )
    assert_same_rows(
        results_df,
        [("export.txt", 9, 1, 1, True, 9), ("broken.txt", 8, 1, 1, False, 0)],
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_rows(quarantined_df.groupBy("file_name").count()) == [
        ("broken.txt", 10)
    ]


def test_surrogate_key_output_is_identical_with_and_without_table_path(spark, tmp_path):
    (tmp_path / "in.txt").write_text('{"id":"a","m":{}}\n' * 2)
    for name, table_path in {"alone": None, "tabled": str(tmp_path / "table")}.items():
        output = str(tmp_path / name)
        document_jobs.write_with_surrogate_keys(
            spark, str(tmp_path / "in.txt"), PLAIN, output, "id", table_path=table_path
        )
    stored_lines = sorted(
        row.stamped for row in spark.read.parquet(str(tmp_path / "table")).collect()
    )
    assert (
        read_output_lines(tmp_path / "alone")
        == read_output_lines(tmp_path / "tabled")
        == stored_lines
    )
    assert len(set(stored_lines)) == 2


def test_main_entity_set_replaces_maps_with_uuids(spark, tmp_path):
    documents_df = create_documents_df(
        spark,
        [{"id": "a", "land": "XA", "l": [{"k": {}}, 5], "m": {}, "other": {}}],
        PLAIN,
    )
    document_jobs.write_entity_sets(
        documents_df, PLAIN, str(tmp_path / "out"), ["l"], ["m"], "land"
    )
    entities = {
        name: json.loads(record)
        for name, record in read_json(spark, str(tmp_path / "out")).collect()
    }
    main = entities["main"]["document"]
    assert (entities["main"]["line_id"], main["l"], main["m"]) == (
        1,
        [entities["l"]["uuid"], 5],
        entities["m"]["uuid"],
    )
    assert len(main["other"]) == 32 and entities["l"]["k"]["rowid"] == "XA"


def test_shared_entity_keys_are_stable_across_runs(spark, tmp_path):
    def write_and_collect_links(name, document):
        document_jobs.write_shared_entities(
            create_documents_df(spark, [document], PLAIN),
            PLAIN,
            "l",
            str(tmp_path / name),
        )
        return (
            spark.read.parquet(str(tmp_path / name / "links"))
            .orderBy("position")
            .collect()
        )

    first = write_and_collect_links("first", {"id": "a", "l": [{"x": 1, "y": 2}]})
    second = write_and_collect_links(
        "second", {"id": "b", "l": [{}, {"y": 2.0, "x": 1}]}
    )
    assert (
        tuple(second[1]) == ("b", 1, first[0].entity_key)
        and second[0].entity_key != first[0].entity_key
    )


def test_write_narrowed_outputs_flat_json(spark, tmp_path):
    line = {
        "id": {"s": "a"},
        "whole": {"n": "3e2"},
        "part": {"n": "0.50"},
        "raw": 'say "x"',
        "map": {"m": {}},
    }
    counts = document_jobs.write_narrowed(
        create_lines_df(spark, [line, "junk"]), TAGGED, str(tmp_path / "out")
    )
    assert counts.total == 2
    assert read_output_lines(tmp_path / "out") == [
        '{"id":"a","map":"","part":0.5,"raw":"say \\"x\\"","whole":300}'
    ]
