"""Normalise the register's feeds into flat records in the formats downstream consumers need."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatkin import storage
from flatkin.feed import Feed
from flatkin.functions.control import nested_literal, union_all
from flatkin.operators.deep import leaves_at_any_depth
from flatkin.operators.record_forms import (
    adjacency_records,
    flatten_to_depth,
    with_adjacency_line,
)
from flatkin.operators.records import split_records
from flatkin.operators.schema import dynamic_map_entries
from flatkin.plans.documents import write_narrowed
from flatkin.plans.normalize import normalize_lines, open_table, register_records_view
from flatkin.plans.requests import Source, run_requests
from flatkin.queries import register
from flatkin.queries.register import DOSSIERS, FEES, LINE_TABLES, OWNERS, TRADEMARKS
from flatkin.sinks.csv import write_csv
from flatkin.sinks.nested import (
    describe_nested_table,
    register_nested_table,
    write_nested_table,
)
from flatkin.sinks.parquet import read_by_table, write_by_table
from flatkin.sinks.text import get_file_stats, write_balanced_json, write_json
from flatkin.sinks.typed import describe_typed_tables, write_typed_tables
from flatkin.sources.columns import parse_column_documents
from flatkin.workspace import new_output_path, stage, staged

EXPORTED_TABLES = ["trademark", "trademark_localNcl", "trademark_assignee_address"]


def records_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all trademark records as the ``trademark_records`` view and return its rows."""
    view = register_records_view(
        register.load(spark, data_dir, "trademark_lines"),
        TRADEMARKS,
        "trademark_records",
    )
    return spark.sql(f"SELECT * FROM {view.name}")


def list_element_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trademark records for list elements (a one-to-many parent-child relationship)."""
    return (
        register.trademark_records(spark, data_dir)
        .where(F.col("is_element"))
        .select("table_name", "record")
    )


def map_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trademark records for root documents and map fields (at most one per parent)."""
    return (
        register.trademark_records(spark, data_dir)
        .where(~F.col("is_element"))
        .select("table_name", "record")
    )


def run_job_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the user-requested normalisation jobs and return the status of each."""
    table_names = ["trademark_lines", "ans_lines", "fee_lines"]
    sources = {
        name: Source(register.load(spark, data_dir, name), LINE_TABLES[name])
        for name in table_names
    }
    requests = register.load(spark, data_dir, "job_requests")
    return run_requests(requests, sources, output or new_output_path(spark, "requests"))


def normalize_adjacency_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the trademark tables linked by ``row_id`` and ``pid``, and return the child records."""
    records = stage(adjacency_records(register.trademarks(spark, data_dir), TRADEMARKS))
    write_json(
        with_adjacency_line(records), output or new_output_path(spark, "adjacency")
    )
    return records.where(F.col("row_id").isNotNull())


def narrow_top_level_numbers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the fee payments as flat JSON with narrowed numeric types and return one row per field."""
    lines = register.load(spark, data_dir, "fee_lines")
    root = output or new_output_path(spark, "narrowed")
    write_narrowed(
        lines, FEES, storage.join(root, "lines"), storage.join(root, "table")
    )
    return spark.read.parquet(storage.join(root, "table")).select(
        "line_id", F.inline_outer("narrowed")
    )


def records_parquet_by_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the trademark records partitioned by table and count the stored records per table and trademark."""
    path = output or new_output_path(spark, "records")
    records = register.trademark_records(spark, data_dir).select(
        "table_name", TRADEMARKS.id_column, "record"
    )
    write_by_table(records, path)
    stored_records = read_by_table(spark, path, schema=records.schema.toDDL())
    return stored_records.groupBy("table_name", "trademark_id").agg(
        F.count("*").alias("n_records"), F.count_distinct("record").alias("n_distinct")
    )


def stored_table_slice(
    spark: SparkSession,
    data_dir: str,
    table_name: str = "ans_ncl",
    output: str | None = None,
) -> DataFrame:
    """Write all owner records partitioned by table and read back only the ``table_name`` partition."""
    path = output or new_output_path(spark, "records")
    normalize_lines(
        register.load(spark, data_dir, "ans_lines"), OWNERS, path, "parquet"
    )
    return read_by_table(spark, path, table_name).select("record")


def balanced_table_files(
    spark: SparkSession, data_dir: str, n_files: int = 8, output: str | None = None
) -> DataFrame:
    """Write each trademark table with its records evenly distributed across files, and return file statistics."""
    path = output or new_output_path(spark, "balanced")
    write_balanced_json(register.trademark_records(spark, data_dir), path, n_files)
    return get_file_stats(spark, path)


def normalize_json_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each event's JSON properties into records keyed by ``event_id``."""
    feed = Feed("event", "event_id")
    documents = parse_column_documents(
        register.load(spark, data_dir, "events"), "props", feed.id_field
    )
    return split_records(documents, feed).select("event_id", "table_name", "record")


def normalize_to_depth(
    spark: SparkSession, data_dir: str, max_depth: int = 2, output: str | None = None
) -> DataFrame:
    """Write and return dossier records flattened to ``max_depth``, leaving deeper replies nested."""
    flattened = flatten_to_depth(
        register.dossiers(spark, data_dir), DOSSIERS, max_depth
    )
    records = stage(
        flattened.select("line_id", "pointer", "table_name", "depth", "record")
    )
    write_json(records, output or new_output_path(spark, "shallow"))
    return records


def typed_parquet_family(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the owners as typed Parquet tables, register them as views, and describe their columns."""
    path = output or new_output_path(spark, "typed")
    write_typed_tables(split_records(register.owners(spark, data_dir), OWNERS), path)
    return describe_typed_tables(spark, path)


def nested_parquet_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the trademarks as one typed nested table, register the ``trademarks`` view, and describe its paths."""
    path = output or new_output_path(spark, "nested")
    write_nested_table(register.trademarks(spark, data_dir), TRADEMARKS, path)
    register_nested_table(spark, path, "trademarks")
    return describe_nested_table(spark, path)


def read_exported_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the trademark tables to JSON and CSV, then read ``EXPORTED_TABLES`` from both, one JSON object per row."""
    root = output or new_output_path(spark, "exported")
    dfs = []
    with staged(
        register.trademark_records(spark, data_dir).select(
            "table_name", "record", "fields"
        )
    ) as records:
        write_json(records, storage.join(root, "json"))
        write_csv(records, storage.join(root, "csv"))
    for stored_format, table_name in product(["json", "csv"], EXPORTED_TABLES):
        table = open_table(
            spark, storage.join(root, stored_format), stored_format, table_name
        )
        column_names = list(table.sql_names)
        values = F.array(*table.rows.columns).cast("array<string>")
        row_json = F.to_json(
            F.map_from_arrays(nested_literal(column_names, "array<string>"), values)
        )
        dfs.append(table.rows.select(F.lit(stored_format), F.lit(table_name), row_json))
    return union_all(dfs).toDF("stored_format", "table_name", "cells")


def path_value_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the dossiers into a long-format table with one row per leaf value; no schema is required."""
    leaves = leaves_at_any_depth(
        register.load(spark, data_dir, "dossier_lines"), DOSSIERS
    )
    return leaves.withColumnRenamed("text", "leaf_text")


def dynamic_maps_to_rows(
    spark: SparkSession, data_dir: str, max_names: int = 100
) -> DataFrame:
    """Return one row per entry of the dossiers' dynamic maps, whose keys are data rather than schema fields."""
    entries = dynamic_map_entries(
        register.dossiers(spark, data_dir), DOSSIERS, max_names
    )
    return entries.withColumnRenamed("doc_id", DOSSIERS.id_field)
