"""Schema discovery and schema drift reports for the register's feeds."""

from pyspark.sql import DataFrame, SparkSession

from flatkin.operators import drift, schema
from flatkin.operators.records import split_records
from flatkin.queries import register
from flatkin.queries.register import DOSSIERS, LINE_TABLES, TRADEMARKS
from flatkin.sources.lines import parse_documents


def table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flat tables produced from the trademark export, with record counts by origin."""
    return schema.catalog_tables(register.trademark_records(spark, data_dir))


def preview_tables(spark: SparkSession, data_dir: str, n_records: int = 2) -> DataFrame:
    """Return the first records of every trademark table, even rare ones, as a preview before a full run."""
    return schema.get_first_records(
        register.trademark_records(spark, data_dir), n_records
    )


def infer_family_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the columns and types of the target tables for the trademark export."""
    return schema.infer_columns(register.trademark_records(spark, data_dir))


def top_level_key_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all top-level field names in each feed."""
    return register.union_table_reports(
        spark,
        data_dir,
        LINE_TABLES,
        lambda lines, feed: schema.count_top_level_fields(
            parse_documents(lines, feed), feed
        ),
    )


def table_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct dossier fields that map to the same table name, which would mix their records."""
    return schema.name_clashes(
        split_records(register.dossiers(spark, data_dir), DOSSIERS)
    )


def type_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dossier paths whose value type differs between documents."""
    return schema.find_type_conflicts(register.dossiers(spark, data_dir), DOSSIERS)


def case_variant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trademark and dossier field names that would collide in a case-insensitive target."""
    tables = ["trademark_lines", "dossier_lines"]
    return register.union_table_reports(
        spark,
        data_dir,
        tables,
        lambda lines, feed: schema.find_case_variants(
            parse_documents(lines, feed), feed
        ),
    )


def schema_drift_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trademark fields that were added, were removed or changed type across weekly deliveries."""
    return drift.weekly_drift(
        register.trademarks(spark, data_dir), TRADEMARKS, "exported_at"
    )


def sampled_schema_discovery(
    spark: SparkSession, data_dir: str, probability: float = 0.1, seed: int = 1
) -> DataFrame:
    """Estimate the paths and value types of the trademark export from a random sample of its lines."""
    return drift.sampled_layout(
        register.load(spark, data_dir, "trademark_lines"), TRADEMARKS, probability, seed
    )


def suggest_renamed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find removed trademark fields that were probably renamed, so their columns can be merged."""
    return drift.detect_renamed_fields(
        register.trademarks(spark, data_dir), TRADEMARKS, "exported_at"
    )
