"""Data quality checks for the register's feeds, from line validation to referential integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatkin.operators import quality, references
from flatkin.operators.nested import unwrap
from flatkin.operators.salvage import salvage_documents
from flatkin.operators.versions import get_latest_documents
from flatkin.plans import screening
from flatkin.queries import register
from flatkin.queries.register import LINE_TABLES, TRADEMARKS
from flatkin.sources.lines import judge_lines, parse_documents
from flatkin.workspace import new_output_path, stage

CLASS_SCHEMES = ["ncl", "uscl", "vcl"]


def line_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, invalid and blank lines in each file of every feed."""
    return register.union_table_reports(
        spark,
        data_dir,
        LINE_TABLES,
        lambda lines, feed: quality.count_states_by_file(judge_lines(lines, feed)),
    )


def quarantine_wrong_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid trademark lines with a rejection reason so they can be fixed and resubmitted."""
    lines = register.load(spark, data_dir, "trademark_lines").select(
        "line_id", "file_name", "raw_line"
    )
    return screening.quarantine_invalid_lines(
        lines, TRADEMARKS, output or new_output_path(spark, "quarantine")
    )


def bad_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed type-tagged values in otherwise valid trademarks and fee payments."""
    table_names = ["trademark_lines", "fee_lines"]
    invalid_values = register.union_table_reports(
        spark,
        data_dir,
        table_names,
        lambda lines, feed: quality.find_invalid_values(
            parse_documents(lines, feed), feed
        ),
    )
    return invalid_values.select(
        "source_table", "line_id", F.col("doc_id").alias("root_id"), "pointer", "reason"
    )


def salvage_cut_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover partial documents from truncated trademark lines."""
    classified_lines = judge_lines(
        register.load(spark, data_dir, "trademark_lines"), TRADEMARKS
    )
    recovered = unwrap(salvage_documents(classified_lines, TRADEMARKS), TRADEMARKS)
    return recovered.select("line_id", TRADEMARKS.id_column, "n_fields", "document")


def validate_field_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split trademarks into valid and invalid sets using the declared field rules, and return the violations."""
    lines, rules = (
        register.load(spark, data_dir, name)
        for name in ("trademark_lines", "field_rules")
    )
    violations = screening.validate_and_route_lines(
        lines, TRADEMARKS, rules, output or new_output_path(spark, "screened")
    )
    return violations.select(
        "line_id",
        TRADEMARKS.id_column,
        "field_path",
        "pointer",
        "problem",
        "found_kind",
    )


def delivery_quality_gate(
    spark: SparkSession,
    data_dir: str,
    max_invalid_ratio: float = 0.1,
    output: str | None = None,
) -> DataFrame:
    """Publish only the trademark export files that pass the quality gate."""
    lines = register.load(spark, data_dir, "trademark_lines")
    return screening.publish_accepted_files(
        lines, TRADEMARKS, output or new_output_path(spark, "gate"), max_invalid_ratio
    )


def repeated_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trademark ids that appear on multiple lines, distinguishing duplicates from conflicting versions."""
    duplicates = quality.find_duplicate_ids(
        register.trademarks(spark, data_dir), TRADEMARKS
    )
    return duplicates.withColumnRenamed("doc_id", TRADEMARKS.id_field)


def key_override_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trademark values that normalisation drops because their field name collides with a key column."""
    overridden = quality.find_overridden_fields(
        register.trademarks(spark, data_dir), TRADEMARKS
    )
    return overridden.select(
        "line_id",
        "pointer",
        "table_name",
        "key_name",
        "key_value",
        "lost_json",
        "is_same",
    )


def archive_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys, missing parent keys and orphaned records in each archive table."""
    archive = register.load(spark, data_dir, "archive_records")
    return references.audit_adjacency_keys(
        archive, register.trademarks(spark, data_dir)
    )


def unresolved_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unresolved references to owner ids, trademark ids and class codes in current trademarks."""
    ref_fields = [
        ("assignee", "ans_id"),
        ("related", "ref_id"),
        *[(scheme, "code") for scheme in CLASS_SCHEMES],
    ]
    values_by_path = {
        f"/{name}/*/{field}": register.extract_list_strings(name, field)
        for name, field in ref_fields
    }
    documents = register.trademarks(spark, data_dir)
    latest = stage(
        get_latest_documents(
            documents, references=references.references_by_path(values_by_path)
        )
    )
    targets = (
        register.owners(spark, data_dir)
        .select(
            F.lit("/assignee/*/ans_id").alias("path"), F.col("doc_id").alias("ref_text")
        )
        .union(latest.select(F.lit("/related/*/ref_id"), "doc_id"))
        .union(
            register.load(spark, data_dir, "class_codes").select(
                F.format_string("/%s/*/code", "scheme"), "code"
            )
        )
    )
    unresolved = references.find_unresolved_references(latest, targets.distinct())
    return unresolved.withColumnsRenamed(
        {"n_documents": "n_trademarks", "first_doc_id": "first_trademark_id"}
    )
