"""Path expressions that locate a value within a document.

A *trail* is a JSON Pointer (RFC 6901) with a marker before each list index, e.g. ``/ncl/~#0/code``.
Escaped field names never contain the marker, so an index cannot be confused with a numeric field name.
The other path formats are derived from the trail:

* *pointer*: the standard JSON Pointer, ``/ncl/0/code``
* *path*: indexes replaced with wildcards, shared by all elements of a list, ``/ncl/*/code``
* *route*: field names only, ``/ncl/code``
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITION_MARK = "~#"
# Synthetic field name for a list nested directly inside another list.
INNER_LIST = "elem"


def escape_literal(name: str) -> str:
    """Escape a field name given as a Python string, like :func:`escape_name`."""
    return name.replace("~", "~0").replace("/", "~1")


def escape_name(name: Column) -> Column:
    """Escape a field name for use as a JSON Pointer segment."""
    return F.replace(F.replace(name, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))


def unescape_name(step: Column) -> Column:
    """Decode a JSON Pointer segment into the original field name."""
    return F.replace(F.replace(step, F.lit("~1"), F.lit("/")), F.lit("~0"), F.lit("~"))


def append_field(trail: Column, name: Column) -> Column:
    """Escape a field name and append it to a map's trail, pointer or path."""
    return F.concat(trail, F.lit("/"), escape_name(name))


def append_index(trail: Column, index: Column) -> Column:
    """Append an element index to a list's trail."""
    return F.concat(trail, F.lit(f"/{POSITION_MARK}"), index.cast("string"))


def pointer(trail: Column) -> Column:
    """Convert a trail to a JSON Pointer."""
    return F.replace(trail, F.lit(POSITION_MARK))


def path(trail: Column) -> Column:
    """Replace every list index in a trail with the ``*`` wildcard."""
    return F.regexp_replace(trail, f"{POSITION_MARK}[0-9]+", "*")


def name_inner_lists(trail: Column) -> Column:
    """Insert a field name between consecutive indexes: ``/grid/~#0/~#1`` becomes ``/grid/~#0/elem/~#1``."""
    return F.regexp_replace(
        trail, f"{POSITION_MARK}[0-9]++(?=/{POSITION_MARK})", f"$0/{INNER_LIST}"
    )


def route(named_trail: Column) -> Column:
    """Strip list indexes from a trail already processed by :func:`name_inner_lists`."""
    return F.regexp_replace(named_trail, f"/{POSITION_MARK}[0-9]+", "")


def depth(location: Column) -> Column:
    """Count the segments in a trail, pointer, path or route."""
    return F.octet_length(location) - F.octet_length(F.replace(location, F.lit("/")))


def is_element(trail: Column) -> Column:
    """Return whether the last segment is a list index."""
    return F.substring_index(trail, "/", -1).startswith(POSITION_MARK)


def enclosing_record(trail: Column) -> Column:
    """Given the trail of a map or list element, return that of its nearest enclosing map or list element."""
    return F.regexp_replace(
        trail, rf"(?:/(?!{POSITION_MARK})[^/]*/{POSITION_MARK}[0-9]+|/[^/]*)\z", ""
    )
