"""Write and read related Parquet tables with column types inferred from all records."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flatkin import storage
from flatkin.functions.control import (
    nested_literal,
    named_struct,
    union_all,
    with_pushdown_barrier,
)
from flatkin.functions.json_text import to_plain_decimal
from flatkin.operators.records import POSITION_SUFFIX, explode_fields
from flatkin.operators.schema import infer_columns
from flatkin.session import run_concurrently
from flatkin.sinks.columns import (
    MAX_FAMILY_COLUMNS,
    collect_schema,
    to_name_value_arrays,
    sql_names,
    align_values_to_columns,
)
from flatkin.sinks.parquet import (
    CONCURRENT_WRITES,
    prune_to_table,
    open_by_table,
    write_by_table,
)
from flatkin.workspace import scratch_folder

_CATALOG_FILE = "_catalog.json"


def write_typed_tables(
    records: DataFrame, path: str, max_columns: int = MAX_FAMILY_COLUMNS
) -> int:
    """Write one typed Parquet directory per table and return the record count.

    A catalog file next to the directories maps each table to its ``sql_name`` and ``columns``, each with
    ``name``, ``sql_name`` and ``data_type``. Records are first partitioned by table, so each table's
    write job reads only its own rows.

    Position columns are ints. If a source field has the same name as a position column, its non-int
    values are written to an extra string column, recorded in the catalog as ``other_values``.
    """
    spark = records.sparkSession
    fields_df = records.select("table_name", "fields")
    if storage.exists(spark, path):
        raise FileExistsError(path)
    with scratch_folder(spark) as scratch_path:
        n_records = write_by_table(fields_df, scratch_path)
        staged_df = open_by_table(spark, scratch_path, fields_df.schema.toDDL())
        columns_df = infer_columns(staged_df, wide_integers=False)
        schema = collect_schema(
            columns_df.join(
                _find_non_int_position_columns(staged_df),
                ["table_name", "column_name"],
                "left",
            ),
            max_columns,
        )
        catalog = {
            table: {
                "sql_name": sql_name,
                "columns": _build_column_metadata(schema[table]),
            }
            for table, sql_name in sql_names(schema).items()
        }

        def write_table(table: str) -> None:
            column_metadata = catalog[table]["columns"]
            column_names = nested_literal(
                [column["name"] for column in column_metadata], "array<string>"
            )
            cells_df = with_pushdown_barrier(
                to_name_value_arrays(prune_to_table(staged_df, table)),
                "cells",
                align_values_to_columns(column_names),
            )
            typed_columns = [
                expr
                for index, column in enumerate(column_metadata)
                for expr in _cast_column(F.col("cells")[index], column)
            ]
            cells_df.select(typed_columns).write.parquet(
                storage.join(path, catalog[table]["sql_name"])
            )

        run_concurrently(spark, write_table, catalog, CONCURRENT_WRITES)
    storage.write_json(spark, storage.join(path, _CATALOG_FILE), catalog)
    return n_records


def register_typed_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Register each table as a temp view under its ``sql_name`` and return the DataFrames by original name."""
    tables = {}
    for table, entry in _read_catalog(spark, path).items():
        schema = ", ".join(map(_definition, entry["columns"]))
        tables[table] = spark.read.schema(schema).parquet(
            storage.literal(storage.join(path, entry["sql_name"]))
        )
        tables[table].createOrReplaceTempView(f"`{entry['sql_name']}`")
    return tables


def describe_typed_tables(spark: SparkSession, path: str) -> DataFrame:
    """Profile each stored column, returning its ``data_type``, ``n_rows``, ``n_values`` and ``n_distinct``."""
    catalog = _read_catalog(spark, path)
    column_keys = ["table_name", "column_name", "data_type"]
    cell_dfs = [
        spark.range(0).select(
            [F.lit("").alias(name) for name in [*column_keys, "value"]]
        )
    ]
    for table, table_df in register_typed_tables(spark, path).items():
        cell_structs = [
            _build_cell_struct(table, column) for column in catalog[table]["columns"]
        ]
        cell_dfs.append(table_df.select(F.inline(F.array(*cell_structs))))
    return (
        union_all(cell_dfs)
        .groupBy(column_keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.count("value").alias("n_values"),
            F.count_distinct("value").alias("n_distinct"),
        )
    )


def _find_non_int_position_columns(records: DataFrame) -> DataFrame:
    """Find columns that have the position suffix but contain non-int values."""
    non_int_df = explode_fields(records).where(
        F.col("column_name").endswith(POSITION_SUFFIX) & ~_is_int(F.col("text"))
    )
    return non_int_df.select(
        "table_name", "column_name", F.lit(True).alias("has_non_ints")
    ).distinct()


def _is_int(text: Column) -> Column:
    return text.try_cast("int").cast("string").eqNullSafe(text)


def _build_column_metadata(columns: list[Row]) -> list[dict]:
    identifiers = sql_names(column.column_name for column in columns)
    column_metadata = []
    used_identifiers = {identifier: identifier for identifier in identifiers.values()}
    for column in columns:
        name = column.column_name
        column_metadata.append(
            {"name": name, "sql_name": identifiers[name], "data_type": column.data_type}
        )
        if column.data_type == "int" and column.has_non_ints:
            used_identifiers = sql_names([f"{name} other"], used_identifiers)
            column_metadata[-1]["other_values"] = used_identifiers[f"{name} other"]
    return column_metadata


def _cast_column(text: Column, column: dict) -> list[Column]:
    if "other_values" in column:
        position = F.when(_is_int(text), text.try_cast("int")).alias(column["sql_name"])
        return [position, F.when(~_is_int(text), text).alias(column["other_values"])]
    text = to_plain_decimal(text) if column["data_type"] == "bigint" else text
    return [text.try_cast(column["data_type"]).alias(column["sql_name"])]


def _definition(column: dict) -> str:
    other_values_ddl = (
        f", `{column['other_values']}` string" if "other_values" in column else ""
    )
    return f"`{column['sql_name']}` {column['data_type']}{other_values_ddl}"


def _build_cell_struct(table: str, column: dict) -> Column:
    value_columns = [
        F.col(column[key]).cast("string")
        for key in ("sql_name", "other_values")
        if key in column
    ]
    return named_struct(
        table_name=F.lit(table),
        column_name=F.lit(column["name"]),
        data_type=F.lit(column["data_type"]),
        value=F.coalesce(*value_columns),
    )


def _read_catalog(spark: SparkSession, path: str) -> dict[str, dict]:
    return storage.read_json(spark, storage.join(path, _CATALOG_FILE))
