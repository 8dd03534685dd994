"""Tests for streaming restarts with late data, duplicates and replayed batches. All change events are synthetic."""

import json
from datetime import datetime

import pytest

from flatkin import Feed, LineCounts
from flatkin.functions.control import named_struct
from flatkin.streaming.changes import EnrichingStream, UnwrappingStream, UpsertingStream
from flatkin.streaming.monitors import HourlyCounters, NewPathAlerts
from flatkin.streaming.normalize import NormalizingStream
from flatkin.streaming.runner import await_all, read_file_stream, deduplicate_stream
from flatkin.workspace import stage
from tests.odd_rows import write_table
from tests.support import (
    CHANGE_DDL,
    CHANGE_SCHEMA,
    assert_same_rows,
    create_documents_df,
)

FEED = Feed("t", "id")


def at(hour):
    return datetime(2024, 7, 1, hour)


def change(change_id, change_type, event_hour, received_hour, document):
    return (
        change_id,
        change_type,
        at(event_hour),
        at(received_hour),
        json.dumps(document),
    )


DUPLICATE_CHANGE = change(1, "INSERT", 1, 1, {"id": "a", "l": ["x", "y"]})
DELIVERIES = [
    [DUPLICATE_CHANGE, change(2, "REMOVE", 5, 5, {"id": "b"})],
    [
        DUPLICATE_CHANGE,
        change(3, "MODIFY", 5, 5, {"id": "a", "l": ["x"], "new": {}}),
        change(4, "MODIFY", 5, 5, "junk"),
    ],
    [DUPLICATE_CHANGE, change(5, "INSERT", 2, 9, {"id": "b", "new": {}})],
]


@pytest.fixture
def replay(spark, tmp_path):
    """Return a function that runs a job once per input batch, simulating a crash before each checkpoint commit."""

    def run_with_restarts(start_job):
        (tmp_path / "in").mkdir()
        for batch_id, rows in enumerate(DELIVERIES):
            write_table(tmp_path / "in" / f"{batch_id}.parquet", CHANGE_SCHEMA, rows)
            await_all(
                start_job(read_file_stream(spark, str(tmp_path / "in"), CHANGE_DDL))
            )
            for commits_dir in (tmp_path / "out").rglob("_checkpoint/commits"):
                (commits_dir / str(batch_id)).unlink()
                (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)

    return run_with_restarts


def test_records_invalid_lines_and_counts_are_written_exactly_once(
    spark, tmp_path, replay
):
    job = NormalizingStream(spark, str(tmp_path / "out"), FEED, {"change_id": "bigint"})
    replay(job.start)
    assert_same_rows(
        job.records().groupBy("table_name").count(),
        [("t", 6), ("t_l", 7), ("t_new", 2)],
    )
    assert_same_rows(job.records("t_new").select("change_id"), [(3,), (5,)])
    assert_same_rows(job.wrong_lines(), [(4, '"junk"', "not_object", None)])
    assert job.line_counts() == LineCounts(right=6, wrong=1)


def test_each_change_is_emitted_exactly_once(spark, tmp_path, replay):
    job = UnwrappingStream(spark, str(tmp_path / "out"), FEED)
    replay(job.start)
    assert_same_rows(
        job.changes().select("change_id", "doc_id"),
        [(1, "a"), (2, "b"), (3, "a"), (5, "b")],
    )
    assert list((tmp_path / "out" / "_checkpoint" / "state").rglob("*.changelog"))


def test_user_configured_state_store_provider_is_preserved(spark):
    session = spark.newSession()
    config_key = "spark.sql.streaming.stateStore.providerClass"
    session.conf.set(config_key, "own.Provider")
    deduplicate_stream(session.range(1), ["id"])
    assert session.conf.get(config_key) == "own.Provider"


def test_known_path_type_pairs_are_excluded_from_state_store(spark, tmp_path):
    (tmp_path / "in").mkdir()
    write_table(tmp_path / "in" / "0.parquet", CHANGE_SCHEMA, DELIVERIES[1])
    job = NewPathAlerts(spark, str(tmp_path / "out"), FEED)
    known_pairs_df = stage(
        job.known_pairs(create_documents_df(spark, [{"id": "z", "l": ["x"]}], FEED))
    )
    (query,) = job.start(
        read_file_stream(spark, str(tmp_path / "in"), CHANGE_DDL), known_pairs_df
    )
    await_all([query])
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [1, 1]


def test_late_changes_do_not_overwrite_newer_or_restore_deleted_documents(
    spark, tmp_path, replay
):
    job = UpsertingStream(spark, str(tmp_path / "out"), FEED)
    replay(job.start)
    stored_df = job.family.records().select("table_name", "doc_id", "version.number")
    assert_same_rows(stored_df, [("t", "a", 3), ("t_l", "a", 3), ("t_new", "a", 3)])


def test_hourly_counts_survive_restarts(spark, tmp_path, replay):
    job = HourlyCounters(spark, str(tmp_path / "out"), FEED)
    replay(job.start)
    assert_same_rows(
        job.counts(), [(at(1), 3, 0, 0, 0), (at(5), 2, 1, 0, 0), (at(9), 1, 0, 0, 1)]
    )


def test_alert_is_raised_once_in_first_batch_with_new_path(spark, tmp_path, replay):
    job = NewPathAlerts(spark, str(tmp_path / "out"), FEED)
    known_pairs_df = job.known_pairs(
        create_documents_df(
            spark, [{"id": "z", "l": ["x"], "new": "was a string"}], FEED
        )
    )
    replay(lambda changes: job.start(changes, known_pairs_df))
    assert_same_rows(job.alerts(), [("/new", "map", 1, 3, at(5))])
    assert_same_rows(job.totals(), [("/new", "map", 2, 3, at(5))])


def test_enriched_rows_are_appended_exactly_once(
    spark, tmp_path, replay, without_broadcasts
):
    job = EnrichingStream(spark, str(tmp_path / "out"), FEED)
    lookup_df = spark.createDataFrame([("x", "found")], "tag string, meaning string")
    tags = FEED.root["l"].each(lambda element: named_struct(tag=element.string()))
    replay(lambda changes: job.start(changes, tags, lookup_df, "tag"))
    enriched_df = job.rows("change_id bigint, position int, meaning string")
    assert_same_rows(enriched_df, [(1, 0, "found"), (1, 1, None), (3, 0, "found")])
