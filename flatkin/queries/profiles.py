"""Profile the trademark tables to help choose keys, partitions and file sizes."""

from pyspark.sql import DataFrame, SparkSession

from flatkin.functions.control import union_all
from flatkin.operators import profile
from flatkin.operators.keys import discover_keys
from flatkin.operators.records import split_records
from flatkin.operators.versions import get_latest_documents
from flatkin.queries import register
from flatkin.queries.register import TRADEMARKS
from flatkin.workspace import new_output_path


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completeness, cardinality, value lengths and most frequent value of every column."""
    return profile.profile_columns(register.trademark_records(spark, data_dir))


def list_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return child row counts for each nested list and the line where that list is longest."""
    return profile.profile_list_lengths(
        register.trademarks(spark, data_dir), TRADEMARKS
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every column."""
    return profile.estimate_cardinalities(register.trademark_records(spark, data_dir))


def approx_record_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate record size quantiles for every table."""
    return profile.estimate_record_sizes(register.trademark_records(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which values reach 5% of their column and could cause data skew."""
    return profile.estimate_frequent_values(register.trademark_records(spark, data_dir))


def discover_foreign_keys(
    spark: SparkSession,
    data_dir: str,
    min_distinct: int = 10,
    min_share: float = 0.8,
    output: str | None = None,
) -> DataFrame:
    """Write the candidate keys of all feeds' current tables and return the columns that reference them."""
    record_dfs = [
        split_records(
            get_latest_documents(register.load_documents(spark, data_dir, name)), feed
        )
        for name, feed in register.LINE_TABLES.items()
    ]
    result = discover_keys(union_all(record_dfs), min_distinct, min_share)
    result.keys.write.parquet(output or new_output_path(spark, "candidate-keys"))
    return result.references
