"""Extract individual flat tables with declared column types, decoding only the requested fields."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatkin.feed import Feed
from flatkin.functions.control import named_struct
from flatkin.functions.trails import INNER_LIST
from flatkin.functions.values import Value
from flatkin.operators.records import POSITION_SUFFIX


def typed_table(
    documents: DataFrame,
    feed: Feed,
    path: str,
    column_types: Mapping[str, str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """The records at a path such as ``/assignee/*/address``, with their keys and typed columns.

    Args:
        path: Field names, and ``*`` for every element of a list; empty for the root table. A path that
            ends in a name gives a row wherever that field is a map.
        columns: The SQL type of each field to read. A value that the type cannot hold exactly is null.
            After a closing ``*``, ``string_field``, ``number_field`` and ``boolean_field`` read the
            element itself.
        keep: Columns of ``documents`` to put before the keys.
    """
    df, value, name, position_columns = documents, feed.root, INNER_LIST, {}
    segments = path.split("/")[1:]
    for index, segment in enumerate(segments):
        if segment == "*":
            position_column = f"_position_{index}"
            element_column = f"_cell_{index}"
            df = df.select(
                "*",
                F.posexplode(value.elements()).alias(position_column, element_column),
            )
            position_columns[name + POSITION_SUFFIX] = position_column
            value, name = feed.value(element_column), INNER_LIST
        else:
            name = segment.replace("~1", "/").replace("~0", "~")
            value = value[name]

    is_element = segments[-1:] == ["*"]
    if segments and not is_element:
        df = df.select("*", F.explode(F.array(value.cell)).alias("_map"))
        value = feed.value("_map")
        df = df.where(value.is_map())
    key_columns = {**position_columns, feed.id_field: "doc_id"}
    return df.select(
        *keep,
        *[
            F.col(key_columns[key]).alias(key)
            for key in [feed.id_field, *position_columns]
        ],
        *[
            _read(value, name, column_types[name], is_element).alias(name)
            for name in column_types
            if name not in key_columns
        ],
    )


def explode_scalar_lists(
    documents: DataFrame,
    feed: Feed,
    list_names: Sequence[str],
    number_type: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode several top-level lists or sets in one pass, with separate columns for strings and numbers."""
    lists = [
        named_struct(list_name=F.lit(name), _list=feed.root[name].cell)
        for name in list_names
    ]
    df = documents.select("*", F.inline(F.array(*lists)))
    df = df.select(
        "*", F.posexplode(feed.value("_list").elements()).alias("position", "_element")
    )
    element = feed.value("_element")
    return df.select(
        *keep,
        F.col("doc_id").alias(feed.id_field),
        "list_name",
        "position",
        element.text_if("string").alias("string_field"),
        element.read_as(number_type).alias("number_field"),
    )


def _read(value: Value, name: str, data_type: str, is_element: bool) -> Column:
    if is_element and name == "string_field":
        return value.text_if("string")
    if is_element and name in ("number_field", "boolean_field"):
        return value.read_as(data_type)
    return value[name].read_as(data_type)
