"""Tests for text files as a first-class input source. All input lines are synthetic."""

import gzip
import json
import os
import shutil
from datetime import datetime

import pytest

from flatkin import Feed, parse_documents, read_lines
from flatkin.plans.adjacency import read_with_parents, write_adjacency_tables
from flatkin.plans.snapshot import publish_snapshot, read_snapshot
from tests.support import assert_same_rows, collect_rows

FEED = Feed("t", "id")


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in").mkdir()
    content = "".join(
        json.dumps({"id": i // 2, "l": [{"m": {"n": i // 2}}]}) + "\n"
        for i in range(50)
    )
    for file_index in range(7):
        (tmp_path / "in" / f"{file_index}.txt").write_text(content)
    (tmp_path / "in" / "packed.txt.gz").write_bytes(gzip.compress(content.encode()))
    return tmp_path / "in"


def test_keys_are_independent_of_input_splits_and_file_location(spark, inbox, tmp_path):
    def write_and_read_tables(max_partition_bytes, max_partitions):
        session = spark.newSession()
        run_dir = tmp_path / f"{max_partition_bytes}-{max_partitions}"
        session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        session.conf.set("spark.sql.files.maxPartitionNum", max_partitions)
        write_adjacency_tables(
            session,
            str(shutil.copytree(inbox, run_dir / "in")),
            FEED,
            str(run_dir / "out"),
        )
        return read_with_parents(session, str(run_dir / "out"), "t")

    rows = write_and_read_tables("128m", 2).collect()
    assert_same_rows(write_and_read_tables("300b", 8), rows)
    assert len({row.row_id for row in rows} - {None}) == 2 * 400
    assert {row.pid for row in rows if row.table_name == "t_l_m"} == {
        row.row_id for row in rows if row.table_name == "t_l"
    }
    assert {row.pid for row in rows if row.table_name == "t_l"} == set(
        map(str, range(25))
    )


def test_changing_input_splits_after_line_numbering_raises(spark, inbox):
    session = spark.newSession()
    lines_df = read_lines(session, str(inbox))
    session.conf.set("spark.sql.files.maxPartitionBytes", "300b")
    with pytest.raises(Exception, match="read it again"):
        lines_df.collect()


def test_snapshot_keeps_last_line_of_latest_file(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for file_name, mtime in {"a": 2000, "b": 1000}.items():
        (tmp_path / "in" / file_name).write_text(
            f'{{"id":1,"v":"{file_name}1"}}\n{{"id":1,"v":"{file_name}2"}}'
        )
        os.utime(tmp_path / "in" / file_name, (mtime, mtime))
    publish_snapshot(
        parse_documents(read_lines(spark, str(tmp_path / "in")), FEED),
        FEED,
        str(tmp_path / "out"),
    )
    assert collect_rows(read_snapshot(spark, str(tmp_path / "out"))) == [
        ("t", "1", '{"id":"1","v":"a2"}')
    ]
    timestamped_df = read_lines(
        spark, str(tmp_path / "in"), exported_at=datetime(2024, 5, 6)
    )
    assert_same_rows(
        timestamped_df.select("file_name", "exported_at").distinct(),
        [(name, datetime(2024, 5, 6)) for name in "ab"],
    )
