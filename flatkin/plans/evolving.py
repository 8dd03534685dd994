"""Flat Parquet tables with schema evolution: appended batches can add tables and columns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatkin import storage
from flatkin.feed import Feed
from flatkin.functions.control import nested_literal, create_literal_df, union_all
from flatkin.operators.records import split_records
from flatkin.session import get_target_task_count, run_concurrently
from flatkin.sinks.columns import (
    MAX_FAMILY_COLUMNS,
    NamedTable,
    discover_columns,
    to_name_value_arrays,
    sql_names,
    align_values_to_columns,
)
from flatkin.sinks.ledger import TABLES_AREA, Ledger
from flatkin.sinks.parquet import (
    CONCURRENT_WRITES,
    prune_to_table,
    open_by_table,
    write_by_table,
)
from flatkin.sources.lines import parse_documents
from flatkin.workspace import scratch_folder

# Cannot collide with a data column, because their physical names never start with an underscore.
_DELIVERY_COLUMN = "_delivery"
_CELLS_SCHEMA = (
    f"table_name string, {_DELIVERY_COLUMN} string, column_name string, text string"
)


class SchemaEvolvingTableSet:
    """Append-only tables with one string column per field, loaded in whole batches (deliveries).

    Each table has its own folder and schema. A field gets a SQL-safe physical column name when it is first seen.
    That name never changes, so existing files are not rewritten and return null for columns added later.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feed: Feed,
        max_columns: int = MAX_FAMILY_COLUMNS,
    ):
        self._ledger = Ledger(spark, root)
        self._feed = feed
        self._max_columns = max_columns

    def columns(self) -> dict[str, dict[str, str]]:
        """Return each table's mapping from field name to physical column name."""
        return self._state()["columns"]

    def append(self, batch_name: str, lines: DataFrame) -> bool:
        """Append the records of ``lines`` unless ``batch_name`` is already loaded; return whether it was appended."""
        spark = lines.sparkSession
        load = self._ledger.begin()
        state = self._state()
        if batch_name in state["deliveries"]:
            return False
        records = to_name_value_arrays(
            split_records(parse_documents(lines, self._feed), self._feed)
        )
        with scratch_folder(spark) as staging_path:
            write_by_table(records, staging_path)
            staged_records = open_by_table(spark, staging_path, records.schema.toDDL())
            fields_by_table = discover_columns(staged_records, self._max_columns)
            folders, columns = (
                sql_names(fields_by_table, state["folders"]),
                state["columns"],
            )
            columns |= {
                table: sql_names(names, columns.get(table))
                for table, names in fields_by_table.items()
            }

            def write_table(table: str) -> None:
                values = align_values_to_columns(
                    nested_literal(fields_by_table[table], "array<string>")
                )
                column_mapping = {
                    name: columns[table][name] for name in fields_by_table[table]
                }
                table_df = NamedTable.of_cells(
                    prune_to_table(staged_records, table), values, column_mapping
                ).rows
                table_df.withColumn(_DELIVERY_COLUMN, F.lit(batch_name)).write.parquet(
                    load.folder(_table_area(folders[table]))
                )

            run_concurrently(spark, write_table, fields_by_table, CONCURRENT_WRITES)
        batches = state["deliveries"] | {
            batch_name: {"load": load.id, "tables": list(fields_by_table)}
        }
        load.commit(deliveries=batches, folders=folders, columns=columns)
        return True

    def append_by_month(self, lines: DataFrame, time_column: str) -> None:
        """Append each calendar month as a batch named after its first day, oldest first. Scans ``lines`` once."""
        spark = lines.sparkSession
        month = F.trunc(F.col(time_column).cast("date"), "month")
        non_null_month = F.coalesce(
            month,
            F.raise_error(F.lit(f"a line without {time_column} belongs to no month")),
        )
        with scratch_folder(spark) as staging_path:
            lines.select(non_null_month.alias("month"), "raw_line").write.partitionBy(
                "month"
            ).parquet(staging_path)
            for folder in storage.list_names(spark, staging_path):
                if folder.startswith("month="):
                    batch_df = spark.read.schema("raw_line string").parquet(
                        storage.join(staging_path, folder)
                    )
                    self.append(
                        folder.removeprefix("month="),
                        _repartition_across_cores(batch_df),
                    )

    def table(self, table_name: str) -> NamedTable:
        """Return all rows of a table using its merged schema."""
        state = self._state()
        return NamedTable(
            self._read(state, table_name).drop(_DELIVERY_COLUMN),
            state["columns"][table_name],
        )

    def describe(self) -> DataFrame:
        """Profile each table's columns: the first and last batch with a non-null value, ``n_values`` and ``n_rows``."""
        state = self._state()
        unpivoted_dfs = [create_literal_df(self._ledger.spark, [], _CELLS_SCHEMA)]
        for table, columns in state["columns"].items():
            name_value_pairs = F.arrays_zip(
                nested_literal(list(columns), "array<string>"),
                F.array(*columns.values()),
            )
            unpivoted_dfs.append(
                self._read(state, table).select(
                    F.lit(table), _DELIVERY_COLUMN, F.inline(name_value_pairs)
                )
            )
        column_stats = (
            union_all(unpivoted_dfs)
            .where(F.col("text").isNotNull())
            .groupBy("table_name", "column_name")
            .agg(
                F.min(_DELIVERY_COLUMN).alias("first_delivery"),
                F.max(_DELIVERY_COLUMN).alias("last_delivery"),
                F.count("*").alias("n_values"),
            )
        )
        # The id is never null, so a table's highest non-null count equals its row count.
        return column_stats.withColumn(
            "n_rows", F.max("n_values").over(Window.partitionBy("table_name"))
        )

    def _state(self) -> dict:
        return self._ledger.last_note() or {
            "deliveries": {},
            "folders": {},
            "columns": {},
        }

    def _read(self, state: dict, table: str) -> DataFrame:
        schema = ", ".join(
            f"`{name}` string"
            for name in [*state["columns"][table].values(), _DELIVERY_COLUMN]
        )
        load_ids = [
            batch["load"]
            for batch in state["deliveries"].values()
            if table in batch["tables"]
        ]
        return self._ledger.read(_table_area(state["folders"][table]), schema, load_ids)


def _repartition_across_cores(lines: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input has too few files.

    Time-ordered input leaves each month in only a few files, and a Parquet row group is read by a single task.
    """
    spark = lines.sparkSession
    has_few_files = len(lines.inputFiles()) < get_target_task_count(spark)
    return (
        lines.repartition(spark.sparkContext.defaultParallelism)
        if has_few_files
        else lines
    )


def _table_area(folder: str) -> str:
    return storage.join(TABLES_AREA, folder)
