"""Snapshots, incremental updates and change history for the trademark tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatkin import storage
from flatkin.operators import versions
from flatkin.plans.evolving import SchemaEvolvingTableSet
from flatkin.plans.merge import VersionedTableSet
from flatkin.plans.snapshot import publish_snapshot, read_snapshot
from flatkin.queries import register
from flatkin.queries.register import TRADEMARKS
from flatkin.workspace import new_output_path


def current_family_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Snapshot the latest version of each trademark as flat tables and return their records."""
    root = output or new_output_path(spark, "snapshot")
    publish_snapshot(register.trademarks(spark, data_dir), TRADEMARKS, root)
    return read_snapshot(spark, root).select(
        "table_name", TRADEMARKS.id_column, "record"
    )


def merge_changes_into_family(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the exported trademarks as flat tables, merge in the change feed and return the records."""
    table_set = VersionedTableSet(
        spark, output or new_output_path(spark, "merged"), TRADEMARKS
    )
    table_set.merge_export(register.trademarks(spark, data_dir))
    table_set.merge_changes(register.load(spark, data_dir, "trademark_changes"))
    return table_set.records().select("table_name", TRADEMARKS.id_column, "record")


def compact_family(
    spark: SparkSession, data_dir: str, n_batches: int = 3, output: str | None = None
) -> DataFrame:
    """Merge changes in arrival order, compacting midway and at the end, and return the records in active files.

    Obsolete files are listed in ``unneeded``, next to the ``family`` directory.
    """
    root = output or new_output_path(spark, "compacted")
    changes = register.load(spark, data_dir, "trademark_changes")
    table_set = VersionedTableSet(spark, storage.join(root, "family"), TRADEMARKS)
    table_set.merge_export(register.trademarks(spark, data_dir))
    for batch_number, batch in enumerate(
        versions.split_into_time_batches(changes, "received_at", n_batches), 1
    ):
        table_set.merge_changes(batch)
        if batch_number in ((n_batches + 1) // 2, n_batches):
            table_set.compact()
    table_set.unneeded_files().write.parquet(storage.join(root, "unneeded"))
    change_id = F.when(F.col("version.is_change"), F.col("version.number")).alias(
        "change_id"
    )
    return table_set.stored_records().select(
        "table_name", TRADEMARKS.id_column, change_id, "record"
    )


def append_with_schema_evolution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the trademark export in monthly batches with schema evolution and return column statistics."""
    table_set = SchemaEvolvingTableSet(
        spark, output or new_output_path(spark, "monthly"), TRADEMARKS
    )
    table_set.append_by_month(
        register.load(spark, data_dir, "trademark_lines"), "exported_at"
    )
    month_columns = [
        F.to_date(f"{bound}_delivery").alias(f"{bound}_month")
        for bound in ("first", "last")
    ]
    return table_set.describe().select(
        "table_name", "column_name", *month_columns, "n_values", "n_rows"
    )


def record_level_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes that bring a copy of the exported tables up to date."""
    export_versions = versions.exports_to_versions(register.trademarks(spark, data_dir))
    change_versions = versions.changes_to_versions(_load_valid_changes(spark, data_dir))
    diff = versions.diff_records(export_versions, change_versions, TRADEMARKS)
    return diff.select(
        TRADEMARKS.id_column,
        "table_name",
        "pointer",
        "action",
        "old_record",
        "new_record",
    )


def field_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level audit log of the values modified by each change."""
    audit_log = versions.find_value_changes(
        _load_valid_changes(spark, data_dir), TRADEMARKS
    )
    return audit_log.withColumnRenamed("doc_id", TRADEMARKS.id_field)


def assignee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ownership periods for each trademark and owner."""
    owner_ids = register.extract_list_strings("assignee", "ans_id")
    periods = versions.compute_membership_periods(
        _load_valid_changes(spark, data_dir), owner_ids
    )
    return periods.withColumnsRenamed({"doc_id": "trademark_id", "member": "ans_id"})


def _load_valid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.parse_valid_changes(
        register.load(spark, data_dir, "trademark_changes"), TRADEMARKS
    )
