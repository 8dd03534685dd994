"""Individual trademark tables with typed columns, ready for SQL. All valid lines are used, including duplicates."""

from pyspark.sql import DataFrame, SparkSession

from flatkin.operators.typed import explode_scalar_lists, typed_table
from flatkin.queries import register
from flatkin.queries.register import TRADEMARKS


def typed_root_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the root table from the top-level trademark fields."""
    columns = {
        "country": "string",
        "mark_name": "string",
        "status": "string",
        "application_date": "bigint",
        "fee": "decimal(18,2)",
        "image_no": "decimal(38,0)",
        "figurative": "boolean",
    }
    return _build_typed_table(spark, data_dir, "", columns)


def typed_map_child(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trademark source table from a nested map."""
    columns = {"registry": "string", "serial": "string", "batch": "bigint"}
    return _build_typed_table(spark, data_dir, "/trademark_source_id", columns)


def typed_list_child(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the assignee table from a list of maps."""
    return _build_typed_table(
        spark,
        data_dir,
        "/assignee/*",
        {"ans_id": "string", "name": "string", "share": "decimal(9,2)"},
    )


def typed_nested_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of goods per class from a list nested in list elements."""
    return _build_typed_table(
        spark, data_dir, "/ncl/*/goods/*", {"string_field": "string"}
    )


def typed_map_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the assignee address table from a map nested in list elements."""
    return _build_typed_table(
        spark,
        data_dir,
        "/assignee/*/address",
        {"city": "string", "country": "string", "postcode": "string"},
    )


def typed_list_of_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of outline points from a list of lists."""
    return _build_typed_table(
        spark, data_dir, "/outline/*/*", {"number_field": "bigint"}
    )


def typed_scalar_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the scalar lists and sets (keywords, colours and renewal years) into rows."""
    list_fields = ["keywords", "colors", "renewal_years"]
    return explode_scalar_lists(
        register.trademarks(spark, data_dir),
        TRADEMARKS,
        list_fields,
        "decimal(38,10)",
        keep=["line_id"],
    )


def _build_typed_table(
    spark: SparkSession, data_dir: str, path: str, columns: dict[str, str]
) -> DataFrame:
    return typed_table(
        register.trademarks(spark, data_dir),
        TRADEMARKS,
        path,
        columns,
        keep=["line_id"],
    )
