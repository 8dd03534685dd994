"""Read and write records as JSON lines, optionally prefixed with their table name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatkin.functions.control import nested_literal, with_pushdown_barrier
from flatkin.functions.json_text import parse_trusted_json
from flatkin.sinks.columns import (
    MAX_FAMILY_COLUMNS,
    NamedTable,
    discover_columns,
    sql_names,
    align_values_to_columns,
)
from flatkin.sinks.folders import read_table_lines, write_table_lines

# Escapes that keep tabs and line breaks out of table names. The percent sign must be escaped first.
_KEY_ESCAPES = {"%": "%25", "\t": "%09", "\n": "%0A", "\r": "%0D"}


def write_json(records: DataFrame, path: str) -> int:
    """Write one folder of JSON lines per table and return the record count."""
    return write_table_lines(records, F.col("record"), path)


def read_json(
    spark: SparkSession, path: str, table_name: str | None = None
) -> DataFrame:
    """Read :func:`write_json` output as ``table_name`` and ``record``, optionally for a single table."""
    return read_table_lines(spark, path, table_name).select(
        "table_name", F.col("line").alias("record")
    )


def read_json_table(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_columns: int = MAX_FAMILY_COLUMNS,
) -> NamedTable:
    """Read one table with a string column per field, scanning only its files. An unknown table is returned empty."""
    records = read_json(spark, path, table_name)
    names = discover_columns(
        records.withColumn("names", F.json_object_keys("record")), max_columns
    ).get(table_name, [])
    parsed_df = with_pushdown_barrier(
        records,
        "fields",
        parse_trusted_json(F.col("record")).cast("map<string, string>"),
    )
    arrays_df = parsed_df.select(
        F.map_keys("fields").alias("names"), F.map_values("fields").alias("texts")
    )
    return NamedTable.of_cells(
        arrays_df,
        align_values_to_columns(nested_literal(names, "array<string>")),
        sql_names(names),
    )


def write_balanced_json(records: DataFrame, path: str, n_files: int) -> int:
    """Like :func:`write_json`, but distribute each table evenly over at most ``n_files`` files.

    Records are assigned to files by hashing ``line_id`` and ``trail``, so duplicates cause no skew and
    the assignment is deterministic across task retries. Tables are hashed to separate groups of ``n_files``
    partitions, so more than ``n_files`` tasks can write in parallel.
    """
    if n_files < 1:
        raise ValueError("a table needs at least one file")
    n_groups = max(1, records.sparkSession.sparkContext.defaultParallelism // n_files)
    group_id = F.pmod(F.xxhash64("table_name"), F.lit(n_groups))
    partition_id = group_id * n_files + F.pmod(
        F.xxhash64("line_id", "trail"), F.lit(n_files)
    )
    assigned_df = records.select(
        "table_name", "record", partition_id.cast("int").alias("task")
    )
    return write_json(assigned_df.repartitionById(n_groups * n_files, "task"), path)


def get_file_stats(spark: SparkSession, path: str) -> DataFrame:
    """Return each table's ``n_records``, ``n_files`` (non-empty only) and ``largest_file`` (as a record count)."""
    per_file_df = read_table_lines(spark, path).groupBy("table_name", "file").count()
    return per_file_df.groupBy("table_name").agg(
        F.sum("count").alias("n_records"),
        F.count("*").cast("int").alias("n_files"),
        F.max("count").alias("largest_file"),
    )


def write_keyed_text(records: DataFrame, path: str) -> int:
    """Write each record to its table's folder as a tab-separated table name and JSON; return the record count."""
    key = _apply_replacements(F.col("table_name"), _KEY_ESCAPES)
    return write_table_lines(records, F.concat(key, F.lit("\t"), "record"), path)


def read_keyed_text(spark: SparkSession, path: str) -> DataFrame:
    """Read :func:`write_keyed_text` output as ``table_name`` (from the folder), ``line_key`` and ``record``."""
    lines_df = read_table_lines(spark, path).withColumn("parts", F.split("line", "\t"))
    parts = F.col("parts")
    key = _apply_replacements(
        parts[0],
        {escape: character for character, escape in reversed(_KEY_ESCAPES.items())},
    )
    return lines_df.select(
        "table_name", key.alias("line_key"), F.element_at(parts, -1).alias("record")
    )


def _apply_replacements(text: Column, replacements: dict[str, str]) -> Column:
    """Apply the replacements to ``text`` in order. Few values need any, so a much cheaper check runs first."""
    replaced, is_affected = text, F.lit(False)
    for old, new in replacements.items():
        replaced = F.replace(replaced, F.lit(old), F.lit(new))
        is_affected = is_affected | text.contains(old[0])
    return F.when(is_affected, replaced).otherwise(text)
