"""Store whole documents in one Parquet table, with a nested schema inferred from all documents.

Each path gets the first type that fits all its non-null values: struct (maps, not all empty), array,
bigint, decimal(38,0), double, boolean, string. A string column stores scalars as text and maps or lists
as canonical JSON, so no value is lost when a path has mixed types.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flatkin import storage
from flatkin.feed import Feed
from flatkin.functions import trails
from flatkin.functions.canonical import canonical_json
from flatkin.functions.control import nested_literal, named_struct
from flatkin.functions.json_text import to_plain_decimal
from flatkin.functions.values import CONTAINER_KINDS, Value
from flatkin.operators.nodes import explode_values
from flatkin.operators.schema import infer_narrowest_type
from flatkin.sinks.columns import MAX_FAMILY_COLUMNS, collect_columns, sql_names
from flatkin.workspace import staged

_CATALOG_FILE = "_catalog.json"


def write_nested_table(
    documents: DataFrame, feed: Feed, path: str, max_columns: int = MAX_FAMILY_COLUMNS
) -> None:
    """Write one row per document and one column per top-level field, in two passes that shuffle only type metadata.

    ``_catalog.json`` stores the field tree. Each field has a ``name``, ``path``, ``data_type``, child ``fields``
    and the ``sql_name`` it is stored under: a sanitized name that is unique among its siblings, ignoring case.
    """
    id_path = f"/{trails.escape_literal(feed.id_field)}"
    fallback_id_row = Row(
        path=id_path,
        parent="",
        name=feed.id_field,
        data_type="string",
        holds_json=False,
    )
    by_parent = defaultdict(list)
    for row in sorted(_infer_paths(documents, feed, max_columns)) or [fallback_id_row]:
        by_parent[row.parent].append(row)
    catalog = _build_field_tree("", by_parent)
    documents.select(*_cast_fields(feed.root, catalog)).write.parquet(path)
    storage.write_json(
        documents.sparkSession, storage.join(path, _CATALOG_FILE), catalog
    )


def register_nested_table(spark: SparkSession, path: str, view_name: str) -> DataFrame:
    """Register the stored table as a temporary view and return it."""
    df = spark.read.parquet(storage.literal(path))
    df.createOrReplaceTempView(view_name)
    return df


def describe_nested_table(spark: SparkSession, path: str) -> DataFrame:
    """Profile each ``path`` with non-null values: its ``data_type``, ``n_values`` and, for scalars, ``n_distinct``."""
    catalog = storage.read_json(spark, storage.join(path, _CATALOG_FILE))
    cells = F.concat(*[_cells(F.col(field["sql_name"]), field) for field in catalog])
    values_df = (
        spark.read.parquet(storage.literal(path))
        .select(F.inline_outer(cells))
        .where(F.col("value").isNotNull())
    )
    n_distinct = F.when(
        ~F.col("data_type").isin("struct", "array"), F.count_distinct("value")
    )
    return values_df.groupBy("path", "data_type").agg(
        F.count("*").alias("n_values"), n_distinct.alias("n_distinct")
    )


def _infer_paths(documents: DataFrame, feed: Feed, max_columns: int) -> list[Row]:
    """Infer the type of each path, except inside values stored as JSON strings, whose keys may be dynamic."""
    kind, path = F.col("kind"), F.col("path")
    values_df = explode_values(documents, feed).withColumns(
        {
            "kind": F.nullif(kind, F.lit("null")),
            "number": F.when(kind == "number", to_plain_decimal(F.col("text"))),
        }
    )
    container_type = F.when(F.bool_and(kind == "map"), "struct").when(
        F.bool_and(kind == "list"), "array"
    )
    types_df = values_df.groupBy("path").agg(
        F.regexp_replace(path, r"/[^/]*\z", "").alias("parent"),
        trails.unescape_name(F.substring_index(path, "/", -1)).alias("name"),
        F.coalesce(container_type, infer_narrowest_type(kind, F.col("number"))).alias(
            "data_type"
        ),
        (container_type.isNull() & (F.count_if(kind.isin(CONTAINER_KINDS)) > 0)).alias(
            "holds_json"
        ),
    )
    with staged(types_df) as paths_df:
        json_prefixes = [
            f"{row.path}/"
            for row in collect_columns(paths_df.where("holds_json"), max_columns)
        ]
        return collect_columns(
            paths_df.where(
                ~F.exists(
                    nested_literal(json_prefixes, "array<string>"), path.startswith
                )
            ),
            max_columns,
        )


def _build_field_tree(
    parent: str, by_parent: Mapping[str, Sequence[Row]]
) -> list[dict]:
    identifiers = sql_names(row.name for row in by_parent[parent])
    fields = []
    for row in by_parent[parent]:
        field = {key: row[key] for key in ("name", "path", "data_type", "holds_json")}
        children = _build_field_tree(row.path, by_parent)
        if row.data_type == "struct" and not children:
            field |= {"data_type": "string", "holds_json": True}
        fields.append(field | {"sql_name": identifiers[row.name], "fields": children})
    return fields


def _cast_fields(parent: Value, fields: Sequence[dict]) -> list[Column]:
    def cast_field(field: dict) -> Column:
        return (
            parent[field["name"]]
            .bound(lambda value: _cast_value(value, field))
            .alias(field["sql_name"])
        )

    return list(map(cast_field, fields))


def _cast_value(value: Value, field: dict) -> Column:
    if field["data_type"] == "struct":
        return F.when(value.is_map(), F.struct(*_cast_fields(value, field["fields"])))
    if field["data_type"] == "array":
        (element_field,) = field["fields"] or [
            {"data_type": "string", "holds_json": False}
        ]
        return F.transform(
            value.elements_in(value.content()),
            lambda element: _cast_value(type(value)(element), element_field),
        )
    if field["holds_json"]:
        return F.when(value.content().isNotNull(), canonical_json(value)).otherwise(
            value.text()
        )
    if field["data_type"] == "double":
        # Adding zero normalizes -0.0 to 0.0.
        return value.read_as("double") + 0.0
    return (
        value.text()
        if field["data_type"] == "string"
        else value.read_as(field["data_type"])
    )


def _cells(column: Column, field: dict) -> Column:
    """Flatten a stored value and its descendants into ``array<struct<path, data_type, value>>``.

    Structs and arrays get an empty string as their ``value``.
    """
    is_container = field["data_type"] in ("struct", "array")
    value = F.lit("") if is_container else column.cast("string")
    node = F.array(
        named_struct(
            path=F.lit(field["path"]), data_type=F.lit(field["data_type"]), value=value
        )
    )

    def flatten_child(child: dict) -> Column:
        if field["data_type"] == "struct":
            return _cells(column[child["sql_name"]], child)
        return F.flatten(F.transform(column, lambda element: _cells(element, child)))

    return F.when(column.isNull(), F.array()).otherwise(
        F.concat(node, *map(flatten_child, field["fields"]))
    )
