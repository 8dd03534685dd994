"""Tests for task parallelism. Splitting documents is expensive, so jobs need enough tasks to use all cores."""

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from flatkin import Feed, parse_documents, split_records
from flatkin.plans import evolving, normalize, resumable, snapshot
from flatkin.workspace import write_and_read

FEED, N_LINES = Feed("t", "id"), 2000
MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


@pytest.fixture
def session(spark):
    """Return a session configured to allow partitions of only a few kilobytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    session.conf.set(
        "spark.sql.shuffle.partitions", 8 * spark.sparkContext.defaultParallelism
    )
    return session


@pytest.fixture
def lines(session):
    return session.range(N_LINES, numPartitions=1).select(
        F.col("id").alias("line_id"),
        F.lit("2024-01-01").cast("timestamp_ntz").alias("exported_at"),
        F.format_string('{"id":"%d"}', "id").alias("raw_line"),
    )


@pytest.fixture
def export(lines, tmp_path):
    lines.select("raw_line").write.text(str(tmp_path / "export"))
    return str(tmp_path / "export")


def spy_on_split_tasks(monkeypatch, session, job_module):
    """Patch ``split_records`` in ``job_module`` and return a function that reports how many tasks per core ran it."""
    observation = Observation()
    task_count = F.size(F.collect_set("task")).alias("n_tasks")

    def split_records_spy(documents, feed):
        return split_records(
            documents.withColumn("task", F.spark_partition_id()).observe(
                observation, task_count
            ),
            feed,
        )

    monkeypatch.setattr(job_module, "split_records", split_records_spy)
    return lambda: observation.get["n_tasks"] / session.sparkContext.defaultParallelism


def test_keyed_lines_use_multiple_tasks_per_core(
    session, export, tmp_path, monkeypatch
):
    get_tasks_per_core = spy_on_split_tasks(monkeypatch, session, normalize)
    assert (
        normalize.normalize_files(
            session, export, FEED, str(tmp_path / "out"), "keyed"
        ).n_records
        == N_LINES
    )
    assert get_tasks_per_core() >= 4
    assert session.conf.get(MIN_PARTITIONS_KEY, None) is None


def test_snapshot_uses_multiple_tasks_per_core(session, lines, tmp_path, monkeypatch):
    get_tasks_per_core = spy_on_split_tasks(monkeypatch, session, snapshot)
    # Read from storage to force a shuffle: Spark skips it when grouping a generated single-partition DataFrame.
    documents = parse_documents(write_and_read(lines, str(tmp_path / "lines")), FEED)
    assert snapshot.publish_snapshot(documents, FEED, str(tmp_path / "out")) == N_LINES
    assert get_tasks_per_core() >= 4


def test_single_file_month_uses_all_cores(session, lines, tmp_path, monkeypatch):
    get_tasks_per_core = spy_on_split_tasks(monkeypatch, session, evolving)
    table_set = evolving.SchemaEvolvingTableSet(session, str(tmp_path / "out"), FEED)
    table_set.append_by_month(lines, "exported_at")
    assert table_set.table("t").rows.count() == N_LINES
    assert get_tasks_per_core() >= 1


def test_pending_files_use_multiple_tasks_per_core(
    session, export, tmp_path, monkeypatch
):
    get_tasks_per_core = spy_on_split_tasks(monkeypatch, session, resumable)
    table_set = resumable.ResumableTableSet(session, str(tmp_path / "out"), FEED)
    assert table_set.catch_up(export) == 1 and table_set.records().count() == N_LINES
    assert get_tasks_per_core() >= 4


@pytest.mark.parametrize("chosen", [None, "1"])
def test_json_lines_use_multiple_tasks_per_core_unless_overridden(
    session, export, tmp_path, monkeypatch, chosen
):
    if chosen:
        session.conf.set(MIN_PARTITIONS_KEY, chosen)
    get_tasks_per_core = spy_on_split_tasks(monkeypatch, session, normalize)
    assert (
        normalize.normalize_files(
            session, export, FEED, str(tmp_path / "out")
        ).lines.right
        == N_LINES
    )
    assert get_tasks_per_core() <= 1 if chosen else get_tasks_per_core() >= 4
    assert session.conf.get(MIN_PARTITIONS_KEY, None) == chosen
