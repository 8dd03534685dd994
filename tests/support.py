"""Helpers for building small inputs and comparing results."""

import json
from collections import Counter
from datetime import datetime
from functools import cache, cached_property

import pyarrow as pa
import pyarrow.parquet as pq

from flatkin.queries.register import LINE_TABLES, TRADEMARKS
from flatkin.sources.lines import parse_documents
from tests import model

LINE_SCHEMA = pa.schema(
    {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "exported_at": pa.timestamp("us"),
        "raw_line": pa.string(),
    }
)
CHANGE_SCHEMA = pa.schema(
    {
        "change_id": pa.int64(),
        "change_kind": pa.string(),
        "changed_at": pa.timestamp("us"),
        "received_at": pa.timestamp("us"),
        "raw_line": pa.string(),
    }
)
LINE_DDL = (
    "line_id bigint, file_name string, exported_at timestamp_ntz, raw_line string"
)
CHANGE_DDL = "change_id bigint, change_kind string, changed_at timestamp_ntz, received_at timestamp_ntz, raw_line string"


class Register:
    """Loads a directory of register Parquet tables into the brute-force reference model."""

    def __init__(self, data_dir):
        self.folder = str(data_dir)

    @cache
    def rows(self, table):
        return pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()

    @cache
    def judged(self, table):
        return [
            model.classify_line(row, LINE_TABLES.get(table, TRADEMARKS))
            for row in self.rows(table)
        ]

    def right(self, table="trademark_lines"):
        return [row for row in self.judged(table) if row["state"] == "right"]

    def current(self, table="trademark_lines"):
        return model.current(self.right(table))

    @cache
    def records(self, table="trademark_lines"):
        return [
            (row, record)
            for row in self.right(table)
            for record in model.records(row, LINE_TABLES[table])
        ]

    @cached_property
    def changes(self):
        """Valid change events, deduplicated by ``change_id`` and sorted oldest first."""
        changes_by_id = {
            row["change_id"]: row
            for row in self.right("trademark_changes")
            if row["changed_at"] is not None
            and row["change_kind"] in ("INSERT", "MODIFY", "REMOVE")
        }
        return sorted(
            changes_by_id.values(),
            key=lambda row: (row["changed_at"], row["change_id"]),
        )


def create_lines_df(spark, lines):
    """Create a DataFrame of lines numbered from 1, serializing values other than strings and ``None`` as JSON."""
    rows = [
        {
            "line_id": line_id,
            "file_name": "export.txt",
            "exported_at": datetime(2024, 1, 1),
            "raw_line": (
                line if line is None or isinstance(line, str) else json.dumps(line)
            ),
        }
        for line_id, line in enumerate(lines, 1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, LINE_SCHEMA), LINE_DDL)


def create_documents_df(spark, lines, feed):
    return parse_documents(create_lines_df(spark, lines), feed)


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, counting duplicates and ignoring order."""
    actual_counts = Counter(collect_rows(df))
    expected_counts = Counter(map(tuple, expected))
    missing = list((expected_counts - actual_counts).items())
    extra = list((actual_counts - expected_counts).items())
    assert (
        not missing and not extra
    ), f"{len(missing)} missing: {missing[:2]}\n{len(extra)} extra: {extra[:2]}"
