"""Normalize nested documents into records in a set of related flat tables.

Each document becomes one record in the root table. Field ``f`` of a record in table ``T`` produces one record
in table ``T_f`` if it is a map, or one per element if it is a list. A record holds its non-null scalars
(a scalar element is stored as ``string_field``, ``number_field`` or ``boolean_field``) and its *keys*: the
document id and its position ``f_row`` in each enclosing list. Keys overwrite fields with the same name.

These transformations need no shuffle or schema, so the cost per document is the same at any scale.
"""

import re
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatkin.feed import Feed
from flatkin.functions import trails
from flatkin.functions.control import let, named_struct
from flatkin.functions.json_text import (
    escape,
    json_object,
    scalar_member,
    string_member,
)
from flatkin.functions.trails import POSITION_MARK
from flatkin.operators.nodes import explode_containers

# The ``kind`` values that identify keys in a record's ``fields``, in place of a value kind.
ID_KEY = "id"
POSITION_KEY = "position"
KEY_KINDS = [ID_KEY, POSITION_KEY]

POSITION_SUFFIX = "_row"
# Captures a list's name and position in a named trail, unless a more deeply nested list has the same name.
KEYED_STEP_PATTERN = (
    rf"(?s)/([^/]*+)/{POSITION_MARK}([0-9]++)(?!.*?/\1/{POSITION_MARK})"
)

_NODE_COLUMNS = [
    "container_trail",
    "named_trail",
    "entries",
    "is_map",
    "position_names",
    "positions",
]


def split_records(documents: DataFrame, feed: Feed) -> DataFrame:
    """Split documents into one row per record. Other columns are preserved, and ``doc`` is replaced with:

    * ``table_name``, and ``record`` as canonical JSON
    * ``fields``: the same record as ``array<struct<name, kind, text>>``
    * the record's source location: ``trail``, ``pointer``, ``route``, ``depth`` and ``is_element``

    Columns that a query does not select are pruned and never computed.
    """
    record_columns = {"record": record_json(feed), "fields": _build_fields(feed)}
    return (
        extract_keyed_nodes(documents, feed)
        .withColumns(record_columns)
        .drop(*_NODE_COLUMNS)
    )


def explode_fields(records: DataFrame) -> DataFrame:
    """Explode records into one row per cell: ``table_name``, ``column_name``, ``kind``, ``text`` and ``is_key``."""
    # Records are never empty, but with a non-outer generator Catalyst would add a check that recomputes the fields.
    cells = records.select("table_name", F.inline_outer("fields"))
    return cells.withColumnRenamed("name", "column_name").withColumn(
        "is_key", F.col("kind").isin(KEY_KINDS)
    )


def extract_record_nodes(documents: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per document, map and list element, with its table and location but without keys.

    ``entries`` holds the node's cells by name, as ``array<struct<key, value>>``.
    """
    element = feed.value("_element")
    position = F.col("_position")
    containers = explode_containers(documents, feed)
    # Skip list elements that are maps, since they already have their own container row.
    nodes = containers.select(
        "*", F.posexplode_outer("list_elements").alias("_position", "_element")
    ).where(
        F.when(position.isNull(), F.col("map_fields").isNotNull()).otherwise(
            ~element.is_map()
        )
    )
    for projection in _build_node_projections(feed):
        nodes = nodes.withColumns(projection)
    return nodes.drop("path", "map_fields", "list_elements", "_position", "_element")


def extract_keyed_nodes(documents: DataFrame, feed: Feed) -> DataFrame:
    """Return :func:`extract_record_nodes` rows not shadowed by a key, with ``position_names`` and ``positions``."""
    return (
        extract_record_nodes(documents, feed)
        .where(~_is_shadowed_by_key(feed.id_field))
        .withColumns(_position_keys(feed.id_field))
    )


def is_key_name(name: Column, feed: Feed) -> Column:
    """Check whether the current row's keyed node has a key with this name."""
    return (name == feed.id_field) | F.array_contains("position_names", name)


def get_key_value(name: Column, feed: Feed) -> Column:
    """Return the named key's value, as text, for the current row's keyed node."""
    position = F.map_from_arrays("position_names", "positions")[name]
    return F.when(name == feed.id_field, F.col("doc_id")).otherwise(position)


@cache
def record_json(feed: Feed) -> Column:
    """Serialize a keyed node as canonical JSON. In tagged feeds, a list element's ``number_field`` is quoted."""

    def serialize_entry(entry: Column) -> Column:
        name = entry["key"]
        value = feed.value_type(entry["value"])
        is_unquoted = (
            value.is_bare() & (F.col("is_map") | (name != "number_field"))
            if feed.tagged
            else value.is_bare()
        )
        member = scalar_member(name, value.scalar_text(), is_unquoted)
        return (
            F.when(is_key_name(name, feed), None)
            .when(
                value.is_common_string(),
                string_member(name, let(value.scalar_text(), escape)),
            )
            .when(value.scalar_kind().isNotNull(), member)
        )

    # Fast path: most records have a single position or entry, and Spark interprets lambdas instead of using codegen.
    names = F.col("position_names")
    positions = F.col("positions")
    entries = F.col("entries")
    single_position = F.when(
        F.size(names) == 1, F.array(string_member(F.get(names, 0), F.get(positions, 0)))
    )
    single_entry = F.when(
        F.size(entries) == 1, F.array(serialize_entry(F.get(entries, 0)))
    )
    id_name = F.lit(feed.id_field)
    return json_object(
        F.concat(F.array(id_name), "position_names", "entries.key"),
        F.concat(
            F.array(string_member(id_name, escape(F.col("doc_id")))),
            single_position.otherwise(F.zip_with(names, positions, string_member)),
            single_entry.otherwise(F.transform(entries, serialize_entry)),
        ),
    )


@cache
def _build_node_projections(feed: Feed) -> list[dict[str, Column]]:
    """Return the projections to apply in order; each may reference columns from earlier ones."""
    element = feed.value("_element")
    position = F.col("_position")
    trail, route = F.col("trail"), F.col("route")
    element_name = F.replace(
        F.concat(element.kind(), F.lit("_field")),
        F.lit("list_field"),
        F.lit(trails.INNER_LIST),
    )
    element_entries = F.array(named_struct(key=element_name, value=element.cell))
    table_suffix = trails.unescape_name(F.replace(route, F.lit("/"), F.lit("_")))
    return [
        {
            "container_trail": trail,
            "trail": F.coalesce(trails.append_index(trail, position), trail),
            "entries": F.coalesce(F.map_entries("map_fields"), element_entries),
            "is_map": position.isNull(),
        },
        {"named_trail": trails.name_inner_lists(trail)},
        {"route": trails.route(F.col("named_trail"))},
        {
            "table_name": F.concat(F.lit(feed.root_table), table_suffix),
            "pointer": trails.pointer(trail),
            "depth": trails.depth(route),
            "is_element": trails.is_element(trail),
        },
    ]


@cache
def _is_shadowed_by_key(id_field: str) -> Column:
    """Check whether a node is under a field whose name collides with the id or an enclosing list's position key."""
    id_segment = f"/{trails.escape_literal(id_field)}"
    collision_pattern = rf"(?s)(?:{re.escape(id_segment)}|/([^/]*+)/{POSITION_MARK}.*/\1{POSITION_SUFFIX})(?:/|\z)"
    # Collisions are rare, so a cheap substring check on the container's trail lets most nodes skip the regex.
    may_collide = F.col("container_trail").contains(id_segment) | F.col(
        "container_trail"
    ).contains(POSITION_SUFFIX)
    return may_collide & F.col("named_trail").rlike(collision_pattern)


@cache
def _position_keys(id_field: str) -> dict[str, Column]:
    """Build ``position_names`` and ``positions``. The id takes precedence over a position key of the same name."""
    suffixed_trail = F.replace(
        "named_trail",
        F.lit(f"/{POSITION_MARK}"),
        F.lit(f"{POSITION_SUFFIX}/{POSITION_MARK}"),
    )
    id_pattern = re.escape(trails.escape_literal(id_field))
    key_pattern = F.lit(f"(?!/{id_pattern}/){KEYED_STEP_PATTERN}")
    escaped_names, positions = (
        F.regexp_extract_all(suffixed_trail, key_pattern, group) for group in (1, 2)
    )

    # Fast path: most nodes are in at most one list, so splitting the trail at the position marker avoids the regex.
    trail = F.col("named_trail")
    marker = f"/{POSITION_MARK}"
    before_marker = F.substring_index(trail, marker, 1)
    after_marker = F.substring_index(trail, marker, -1)
    key_name = F.concat(
        F.substring_index(before_marker, "/", -1), F.lit(POSITION_SUFFIX)
    )
    has_single_key = (F.substring_index(trail, "~", 2) == trail) & (
        key_name != id_field
    )

    def build_key_array(single_key: Column, all_keys: Column) -> Column:
        return (
            F.when(~trail.contains(marker), F.array())
            .when(has_single_key, F.array(single_key))
            .otherwise(all_keys)
        )

    return {
        "position_names": build_key_array(
            key_name, F.transform(escaped_names, trails.unescape_name)
        ),
        "positions": build_key_array(
            F.substring_index(after_marker, "/", 1), positions
        ),
    }


@cache
def _build_fields(feed: Feed) -> Column:
    def build_position_field(name: Column, text: Column) -> Column:
        return named_struct(name=name, kind=F.lit(POSITION_KEY), text=text)

    def build_data_field(entry: Column) -> Column:
        name = entry["key"]
        value = feed.value_type(entry["value"])
        return let(
            F.when(~is_key_name(name, feed), value.scalar_kind()),
            lambda kind: F.when(
                kind.isNotNull(),
                named_struct(name=name, kind=kind, text=value.scalar_text()),
            ),
        )

    data_fields = F.filter(
        F.transform("entries", build_data_field), lambda field: field.isNotNull()
    )
    id_field = named_struct(
        name=F.lit(feed.id_field), kind=F.lit(ID_KEY), text=F.col("doc_id")
    )
    return F.concat(
        F.array(id_field),
        F.zip_with("position_names", "positions", build_position_field),
        data_fields,
    )
