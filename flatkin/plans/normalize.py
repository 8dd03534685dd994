"""The main job: normalize nested JSON lines into flat tables, one folder each, and report line counts."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatkin import storage
from flatkin.feed import Feed
from flatkin.operators.records import split_records
from flatkin.operators.schema import check_name_collisions
from flatkin.session import SCAN_PARTITIONS_KEY, short_tasks
from flatkin.sinks.columns import MAX_FAMILY_COLUMNS, NamedTable
from flatkin.sinks.csv import read_csv_table, write_csv
from flatkin.sinks.parquet import write_by_table
from flatkin.sinks.text import read_json_table, write_json, write_keyed_text
from flatkin.sinks.typed import write_typed_tables
from flatkin.sources.files import scan_text
from flatkin.sources.lines import (
    LineCounter,
    LineCounts,
    parse_documents,
    filter_valid_lines,
)
from flatkin.workspace import stage, staged

logger = logging.getLogger(__name__)

REPORT_FILE = "_report.json"
OUTPUT_FORMATS = ["json", "csv", "keyed", "parquet", "typed"]

_TABLE_READERS = {"json": read_json_table, "csv": read_csv_table}


@dataclass(frozen=True)
class NormalizeReport:
    """Input and output counts of a completed job."""

    lines: LineCounts
    n_tables: int
    n_records: int


@dataclass(frozen=True)
class RecordsView:
    """A registered SQL view with the columns ``fileName`` (the table name) and ``record``."""

    name: str
    rows: DataFrame
    lines: LineCounts

    def preview(self, n_rows: int = 2) -> DataFrame:
        """Return the first ``n_rows`` rows, ordered by table name and record."""
        return self.rows.orderBy("fileName", "record").limit(n_rows)


def normalize_files(
    spark: SparkSession,
    input_path: str,
    feed: Feed,
    output_path: str,
    output_format: str = "json",
    partitions: int | None = None,
    strict: bool = False,
    max_columns: int = MAX_FAMILY_COLUMNS,
) -> NormalizeReport:
    """Run :func:`normalize_lines` on the text files under ``input_path``."""
    lines = scan_text(spark, input_path)
    with short_tasks(spark, SCAN_PARTITIONS_KEY):
        return normalize_lines(
            lines, feed, output_path, output_format, partitions, strict, max_columns
        )


def normalize_lines(
    lines: DataFrame,
    feed: Feed,
    output_path: str,
    output_format: str = "json",
    partitions: int | None = None,
    strict: bool = False,
    max_columns: int = MAX_FAMILY_COLUMNS,
) -> NormalizeReport:
    """Write the records of all valid lines, one folder per table. Invalid lines and values never fail the job.

    Returns the report, which is also written last to ``_report.json`` and serves as the success marker.

    Args:
        output_format: ``json`` lines, headerless ``csv``, ``keyed`` lines of tab-separated table name and JSON,
            ``parquet`` with one JSON column, or ``typed`` Parquet tables.
        partitions: Repartition the lines into this many partitions first. Omit for large inputs: the job
            then runs one task per input split, and a single stage for JSON and keyed output.
        strict: Fail before writing anything if different fields would map to the same table.
        max_columns: Fail if CSV or typed output has more than this many columns across all tables.
    """
    if output_format not in OUTPUT_FORMATS:
        raise ValueError(
            f"the output format must be one of {OUTPUT_FORMATS}, not {output_format!r}"
        )
    spark = lines.sparkSession
    raw_lines = lines.select("raw_line")
    raw_lines = raw_lines.repartition(partitions) if partitions else raw_lines
    if strict:
        check_name_collisions(split_records(parse_documents(raw_lines, feed), feed))
    counter = LineCounter(raw_lines, feed)
    n_records = _write(
        split_records(filter_valid_lines(counter.lines), feed),
        output_path,
        output_format,
        max_columns,
    )
    counts = counter.counts()

    n_tables = sum(
        not name.startswith(("_", "."))
        for name in storage.list_names(spark, output_path)
    )
    report = NormalizeReport(counts, n_tables, n_records)
    storage.write_json(spark, storage.join(output_path, REPORT_FILE), asdict(report))
    logger.info(
        "wrote %d records of %d tables to %s; %s",
        n_records,
        n_tables,
        output_path,
        counts,
    )
    return report


def open_table(
    spark: SparkSession, path: str, output_format: str, table_name: str
) -> NamedTable:
    """Read one table with named columns from ``json`` or ``csv`` output, without scanning the other tables."""
    if output_format not in _TABLE_READERS:
        raise ValueError(
            f"the format must be one of {list(_TABLE_READERS)}, not {output_format!r}"
        )
    return _TABLE_READERS[output_format](spark, path, table_name)


def register_records_view(lines: DataFrame, feed: Feed, view_name: str) -> RecordsView:
    """Register all records as a temp view. They are materialized once, so queries never reparse or recount lines."""
    counter = LineCounter(lines, feed)
    records = split_records(filter_valid_lines(counter.lines), feed)
    staged_df = stage(records.select(F.col("table_name").alias("fileName"), "record"))
    staged_df.createOrReplaceTempView(view_name)
    view = RecordsView(view_name, staged_df, counter.counts())
    logger.info("registered view %s: %s", view_name, view.lines)
    return view


def _write(records: DataFrame, path: str, output_format: str, max_columns: int) -> int:
    """Write the records in ``output_format`` and return their count.

    Records are staged first for sinks that shuffle, so lines are parsed once and counted exactly.
    """
    match output_format:
        case "json":
            return write_json(records, path)
        case "keyed":
            return write_keyed_text(records, path)
        case "csv":
            return write_csv(records, path, max_columns)
        case "parquet":
            with staged(records.select("table_name", "record")) as staged_df:
                return write_by_table(staged_df, path)
        case _:
            with staged(records.select("table_name", "fields")) as staged_df:
                return write_typed_tables(staged_df, path, max_columns)
