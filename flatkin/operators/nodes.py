"""Explode documents into container and value rows, for processing feeds with an unknown schema."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatkin.feed import Feed
from flatkin.functions import trails
from flatkin.functions.control import let, named_struct, with_pushdown_barrier
from flatkin.functions.descent import container_levels, members
from flatkin.functions.values import Value, n_members


@cache
def containers_of(value_type: type[Value]) -> Column:
    """Return all maps and lists in the ``doc`` column, including the root, as ``array<struct<trail, content>>``."""
    return F.flatten(container_levels(F.col("doc"), value_type))


def explode_containers(documents: DataFrame, feed: Feed) -> DataFrame:
    """Explode documents into one row per map or list, including the root, without a shuffle.

    Replaces ``doc`` with ``trail``, ``path`` and the container's cells: ``map_fields`` for a map or
    ``list_elements`` for a list. The column that does not apply is null.
    """
    value_type = feed.value_type
    content = F.col("content")
    containers = documents.select("*", F.inline(containers_of(value_type)))
    return containers.withColumns(
        {
            "path": trails.path(F.col("trail")),
            "map_fields": value_type.fields_in(content),
            "list_elements": value_type.elements_in(content),
        }
    ).drop("doc", "content")


def explode_values(documents: DataFrame, feed: Feed) -> DataFrame:
    """Explode documents into one row per field or list element at any depth, without a shuffle.

    Replaces ``doc`` with ``pointer``, ``path``, ``kind``, ``text`` (for scalars) and the value's ``cell``.
    """
    cells = F.posexplode(members(F.col("map_fields"), F.col("list_elements"))).alias(
        "_position", "_member"
    )
    exploded_df = explode_containers(documents, feed).select("*", cells)
    values_df = exploded_df.withColumns(_value_columns(feed.value_type))
    return values_df.drop(
        "trail", "map_fields", "list_elements", "_position", "_member"
    )


def explode_leaves(documents: DataFrame, feed: Feed) -> DataFrame:
    """Return the :func:`explode_values` rows for scalars, nulls, empty maps and empty lists, with their ``depth``."""
    is_leaf = let(
        feed.value("cell").content(),
        lambda content: F.coalesce(n_members(content), F.lit(0)) == 0,
    )
    return (
        explode_values(documents, feed)
        .where(is_leaf)
        .withColumn("depth", trails.depth(F.col("pointer")))
    )


def with_layout(documents: DataFrame, feed: Feed) -> DataFrame:
    """Replace ``doc`` with ``layout``: the distinct ``struct<path, kind>`` entries of its non-null values.

    Entries are deduplicated within each row, so counting lines per path needs no shuffle for a distinct.
    """
    return with_pushdown_barrier(documents, "layout", _layout(feed.value_type)).drop(
        "doc"
    )


def explode_layout(documents: DataFrame, feed: Feed) -> DataFrame:
    """Explode each document's layout into one row per ``path`` and ``kind``."""
    return documents.select("*", F.inline(_layout(feed.value_type))).drop("doc")


@cache
def _layout(value_type: type[Value]) -> Column:
    def encode_entries(container: Column) -> Column:
        cells = members(
            value_type.fields_in(container["content"]),
            value_type.elements_in(container["content"]),
        )

        def encode_entry(path: Column, member: Column) -> Column:
            kind = value_type(member["cell"]).kind()
            return trails.append_field(
                F.concat(kind, path), F.coalesce(member["name"], F.lit("*"))
            )

        return let(
            trails.path(container["trail"]),
            lambda path: F.transform(cells, lambda m: encode_entry(path, m)),
        )

    def decode_entry(text: Column) -> Column:
        return named_struct(
            path=F.substr(text, F.instr(text, "/")),
            kind=F.substring_index(text, "/", 1),
        )

    # Encode entries as strings: Spark deduplicates strings by hashing, but structs by pairwise comparison.
    distinct_entries = F.array_distinct(
        F.flatten(F.transform(containers_of(value_type), encode_entries))
    )
    return F.transform(
        F.filter(distinct_entries, lambda text: ~text.startswith("null")), decode_entry
    )


@cache
def _value_columns(value_type: type[Value]) -> dict[str, Column]:
    value = value_type(F.col("_member.cell"))
    name = F.col("_member.name")
    segment = F.coalesce(name, F.col("_position").cast("string"))
    return {
        "pointer": trails.append_field(trails.pointer(F.col("trail")), segment),
        "path": trails.append_field(F.col("path"), F.coalesce(name, F.lit("*"))),
        "kind": value.kind(),
        "text": value.text(),
        "cell": value.cell,
    }
