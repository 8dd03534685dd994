"""Read and write records as headerless CSV (RFC 4180), with each table's column order in ``_columns.json``.

Every value is quoted and missing values are left empty, so the empty string, the string ``null`` and a
missing value stay distinct.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatkin import storage
from flatkin.functions.control import nested_literal
from flatkin.sinks.columns import (
    MAX_FAMILY_COLUMNS,
    NamedTable,
    discover_columns,
    to_name_value_arrays,
    sql_names,
    align_values_to_columns,
)
from flatkin.sinks.folders import FOLDER_COLUMN, with_table_name, write_table_lines
from flatkin.workspace import staged

_COLUMNS_FILE = "_columns.json"


def write_csv(
    records: DataFrame, path: str, max_columns: int = MAX_FAMILY_COLUMNS
) -> int:
    """Write one CSV folder per table, with columns discovered from all records, and return the record count.

    Rows are serialized here rather than by Spark's CSV writer, which takes a single schema and so
    would need one job per table.
    """
    with staged(to_name_value_arrays(records)) as staged_df:
        columns = discover_columns(staged_df, max_columns)
        quote = F.lit('"')
        values = align_values_to_columns(
            nested_literal(columns, "map<string, array<string>>")[F.col("table_name")]
        )
        quoted_values = F.transform(
            values,
            lambda value: F.concat(quote, F.replace(value, quote, F.lit('""')), quote),
        )
        n_records = write_table_lines(
            staged_df, F.array_join(quoted_values, ",", ""), path
        )
    storage.write_json(records.sparkSession, storage.join(path, _COLUMNS_FILE), columns)
    return n_records


def read_csv_columns(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Read the column order of each table written by :func:`write_csv`."""
    return storage.read_json(spark, storage.join(path, _COLUMNS_FILE))


def read_csv(
    spark: SparkSession, path: str, table_name: str | None = None
) -> DataFrame:
    """Read :func:`write_csv` output as ``table_name`` and a ``cells`` array, optionally for a single table."""
    column_counts = {
        table: len(names)
        for table, names in read_csv_columns(spark, path).items()
        if table_name in (None, table)
    }
    csv_columns = [
        f"c{index}" for index in range(max(column_counts.values(), default=1))
    ]
    schema = ", ".join(f"`{name}` string" for name in [*csv_columns, FOLDER_COLUMN])
    # Spark reads the empty string as null unless nullValue is a string that never occurs in the data.
    raw_df = spark.read.schema(schema).csv(
        storage.literal(path),
        multiLine=True,
        escape='"',
        lineSep="\n",
        nullValue=uuid.uuid4().hex,
        maxColumns=len(csv_columns) + 1,
    )
    cells_df = with_table_name(
        raw_df.select(FOLDER_COLUMN, F.array(*csv_columns).alias("cells")),
        path,
        table_name,
    )
    return cells_df.withColumn(
        "cells",
        F.slice(
            "cells",
            1,
            nested_literal(column_counts, "map<string, int>")[F.col("table_name")],
        ),
    )


def read_csv_table(spark: SparkSession, path: str, table_name: str) -> NamedTable:
    """Read one table with a string column per field, scanning only its files. An unknown table is returned empty."""
    names = read_csv_columns(spark, path).get(table_name, [])
    return NamedTable.of_cells(
        read_csv(spark, path, table_name), F.col("cells"), sql_names(names)
    )
