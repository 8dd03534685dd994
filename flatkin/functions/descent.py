"""Breadth-first traversal of all maps and lists in a document, in a single column expression.

The traversal needs no shuffle, schema or known depth, so it works for both batch and streaming queries.
It only locates containers. Their scalars are read after the containers are exploded into rows, where
Catalyst can prune unused expressions and generate code for the rest.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flatkin.functions import trails
from flatkin.functions.control import let, named_struct
from flatkin.functions.values import Value

# ``aggregate`` cannot exit early and copies its accumulator on every iteration, so levels are traversed in
# growing chunks, which are skipped once a level is empty. The sizes sum to the Spark parser's nesting limit.
_RUN_LENGTHS = [5, 15, 60, 920]
_LEVELS_TYPE = "array<array<struct<trail: string, content: variant>>>"


def container_levels(content: Column, value_type: type[Value]) -> Column:
    """Return the container with this ``content`` and all its descendant containers, as one array per depth.

    Each container is a struct of its ``trail`` and ``content``.
    """

    def has_frontier(levels: Column) -> Column:
        return F.size(F.element_at(levels, -1)) > 0

    def append_next_level(levels: Column, _: Column) -> Column:
        children = F.flatten(
            F.transform(
                F.element_at(levels, -1),
                lambda parent: _child_containers(parent, value_type),
            )
        )
        return F.when(
            has_frontier(levels), F.concat(levels, F.array(children))
        ).otherwise(levels)

    def traverse_chunk(levels: Column, chunk_size: Column) -> Column:
        return F.aggregate(
            F.array_repeat(
                chunk_size, F.when(has_frontier(levels), chunk_size).otherwise(0)
            ),
            levels,
            append_next_level,
        )

    initial_levels = F.array(
        F.array(named_struct(trail=F.lit(""), content=content))
    ).cast(_LEVELS_TYPE)
    return F.aggregate(F.lit(_RUN_LENGTHS), initial_levels, traverse_chunk)


def _child_containers(parent: Column, value_type: type[Value]) -> Column:
    def to_container(trail: Column, cell: Column) -> Column:
        return let(
            value_type(cell).content(),
            lambda content: F.when(
                content.isNotNull(), named_struct(trail=trail, content=content)
            ),
        )

    map_children = F.transform(
        F.map_entries(value_type.fields_in(parent["content"])),
        lambda field: to_container(
            trails.append_field(parent["trail"], field["key"]), field["value"]
        ),
    )
    list_children = F.transform(
        value_type.elements_in(parent["content"]),
        lambda cell, index: to_container(
            trails.append_index(parent["trail"], index), cell
        ),
    )
    return F.filter(
        F.coalesce(map_children, list_children), lambda child: child.isNotNull()
    )


def members(fields: Column, elements: Column) -> Column:
    """Return a container's members as an array of ``struct<name, cell>``. List elements have a null name.

    Either ``fields`` or ``elements`` must be null.
    """
    names = F.coalesce(F.map_keys(fields), F.array())
    return F.arrays_zip(
        names.alias("name"), F.coalesce(F.map_values(fields), elements).alias("cell")
    )
