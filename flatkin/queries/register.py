"""Feed definitions and table loaders for the trademark register."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatkin import storage
from flatkin.feed import Envelope, Feed
from flatkin.functions.control import union_all
from flatkin.operators.records import split_records
from flatkin.sources.files import read_table
from flatkin.sources.lines import parse_documents

TRADEMARKS = Feed("trademark", "trademark_id", tagged=True, envelope=Envelope())
OWNERS = Feed("ans", "ans_id")
FEES = Feed("fee", "fee_id", tagged=True)
DOSSIERS = Feed("dossier", "dossier_id")

# Each of these tables has line_id, file_name, exported_at and raw_line.
LINE_TABLES = {
    "trademark_lines": TRADEMARKS,
    "ans_lines": OWNERS,
    "fee_lines": FEES,
    "dossier_lines": DOSSIERS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a register table."""
    return storage.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a register table by name."""
    return read_table(spark, table_path(data_dir, name))


def load_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a line table and parse its valid lines into documents."""
    return parse_documents(load(spark, data_dir, name), LINE_TABLES[name])


def trademarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported trademark documents, including duplicates and older versions."""
    return load_documents(spark, data_dir, "trademark_lines")


def trademark_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the documents from :func:`trademarks` into records."""
    return split_records(trademarks(spark, data_dir), TRADEMARKS)


def owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported owner documents, including duplicates and older versions."""
    return load_documents(spark, data_dir, "ans_lines")


def dossiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported opposition dossiers, which have no fixed schema."""
    return load_documents(spark, data_dir, "dossier_lines")


def extract_list_strings(list_name: str, field_name: str) -> Column:
    """Extract ``field_name`` as a string from each element of a trademark's top-level list."""
    return TRADEMARKS.root[list_name].each(lambda element: element[field_name].string())


def extract_distinct_list_strings(list_name: str, field_name: str) -> Column:
    """Return the distinct non-null values from :func:`extract_list_strings`."""
    return F.array_distinct(
        F.array_compact(extract_list_strings(list_name, field_name))
    )


def union_table_reports(
    spark: SparkSession,
    data_dir: str,
    table_names: Iterable[str],
    build_report: Callable[[DataFrame, Feed], DataFrame],
) -> DataFrame:
    """Run ``build_report`` on each line table and union the results, with ``source_table`` as the first column."""
    reports = [
        build_report(load(spark, data_dir, name), LINE_TABLES[name]).select(
            F.lit(name).alias("source_table"), "*"
        )
        for name in table_names
    ]
    return union_all(reports)
