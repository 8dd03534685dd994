"""Rebuild nested documents from flat records, for export and for round-trip validation of splitting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatkin.feed import Feed
from flatkin.functions import trails
from flatkin.functions.control import named_struct
from flatkin.functions.json_text import json_array, json_member, json_object
from flatkin.functions.trails import INNER_LIST, POSITION_MARK
from flatkin.functions.values import PlainValue
from flatkin.operators.records import KEYED_STEP_PATTERN, POSITION_SUFFIX

# Marks a nested container in its parent's JSON. Safe because JSON text never contains this raw control character.
_PLACEHOLDER = "\x01"


def table_path_pattern(trail: Column) -> Column:
    """Return the path pattern of a record's table: its trail without the list positions stored in its keys.

    For example, ``/ncl/~#2/years/~#0`` becomes ``/ncl/~#/years/~#``.
    """
    return F.regexp_replace(
        trails.name_inner_lists(trail), KEYED_STEP_PATTERN, f"/$1/{POSITION_MARK}"
    )


def renest(records: DataFrame, feed: Feed) -> DataFrame:
    """Rebuild documents from ``place`` and ``record`` rows, returning ``doc_id``, ``document`` and ``n_records``.

    Ids must be unique among root records. Each record contributes members to its own map and to its
    ancestor containers; these are aggregated by container, then depth, then document. Every grouping
    key includes the id, so a single shuffle by id covers all three aggregations.

    Anything lost in splitting is not restored: null fields, empty lists, and fields overwritten by keys.
    """
    fields = F.col("fields")
    parsed = records.select(
        "place", PlainValue.fields_in(F.parse_json("record")).alias("fields")
    )
    with_paths = parsed.select(
        fields[feed.id_field].cast("string").alias("doc_id"),
        fields,
        _path_segments().alias("steps"),
    )
    fragments = with_paths.select(
        "doc_id", F.inline(_build_fragments(feed.id_field))
    ).repartition("doc_id")

    containers = fragments.groupBy("doc_id", "container").agg(
        F.sort_array(F.flatten(F.collect_list("members"))).alias("members"),
        F.count_if("is_record").alias("n_records"),
    )
    levels = containers.groupBy("doc_id", F.size("container").alias("depth")).agg(
        F.sort_array(
            F.collect_list(F.struct("container", _build_json_template().alias("text")))
        )["text"].alias("texts"),
        F.sum("n_records").alias("n_records"),
    )
    templates_by_depth = F.sort_array(F.collect_list(F.struct("depth", "texts")))[
        "texts"
    ]
    return levels.groupBy("doc_id").agg(
        F.aggregate(templates_by_depth, F.lit(_PLACEHOLDER), _fill_placeholders).alias(
            "document"
        ),
        F.sum("n_records").alias("n_records"),
    )


def _path_segment(position: Column, name: Column) -> Column:
    """Build a path segment that sorts in member order: by position in a list, by name in a map."""
    return named_struct(position=position.cast("int"), name=name)


def _path_segments() -> Column:
    """Return the path segments from the document root to a record. Position segments are named after their key."""
    tokens = F.split("place", "/")

    def parse_segment(token: Column, index: Column) -> Column:
        key = F.concat(
            trails.unescape_name(F.get(tokens, index)), F.lit(POSITION_SUFFIX)
        )
        explicit_position = F.substr(token, F.lit(len(POSITION_MARK) + 1))
        position = F.when(
            explicit_position == "", F.col("fields")[key].cast("string")
        ).otherwise(explicit_position)
        return F.when(
            token.startswith(POSITION_MARK), _path_segment(position, key)
        ).otherwise(_path_segment(F.lit(None), trails.unescape_name(token)))

    return F.transform(F.slice(tokens, 2, F.size(tokens)), parse_segment)


def _build_fragments(id_field: str) -> Column:
    """Build the members a record adds to its own map, its parent and, for a first list element, its grandparent."""
    segments = F.col("steps")
    n_segments = F.size(segments)
    keys = F.array_append(
        F.filter(segments, lambda segment: segment["position"].isNotNull())["name"],
        id_field,
    )

    def build_member(entry: Column) -> Column:
        is_wrapped_value = entry["key"] == F.concat(
            PlainValue(entry["value"]).kind(), F.lit("_field")
        )
        return named_struct(
            step=_path_segment(F.lit(None), entry["key"]),
            json=F.to_json(entry["value"]),
            may_stand_alone=is_wrapped_value,
        )

    def build_ancestor_fragment(levels_up: int) -> Column:
        segment = F.get(segments, n_segments - levels_up)
        is_inner_list = (segment["name"] == INNER_LIST) & F.lit(levels_up == 2)
        member = named_struct(
            step=segment, json=F.lit(_PLACEHOLDER), may_stand_alone=is_inner_list
        )
        container = F.slice(segments, 1, n_segments - levels_up)
        return named_struct(
            container=container, members=F.array(member), is_record=F.lit(False)
        )

    data_entries = F.filter(
        F.map_entries("fields"),
        lambda entry: (n_segments == 0) | ~F.array_contains(keys, entry["key"]),
    )
    return F.array_compact(
        F.array(
            named_struct(
                container=segments,
                members=F.transform(data_entries, build_member),
                is_record=F.lit(True),
            ),
            F.when(n_segments > 0, build_ancestor_fragment(1)),
            F.when(
                F.get(segments, n_segments - 1)["position"] == 0,
                build_ancestor_fragment(2),
            ),
        )
    )


def _build_json_template() -> Column:
    """Build a container's JSON with placeholders, unwrapping element records that only wrap a scalar or a list."""
    members = F.col("members")
    first_member = F.get("members", 0)
    is_element = F.get("container", F.size("container") - 1)["position"].isNotNull()
    names = members["step"]["name"]
    return (
        F.when(
            first_member["step"]["position"].isNotNull(), json_array(members["json"])
        )
        .when(
            is_element & (F.size(members) == 1) & first_member["may_stand_alone"],
            first_member["json"],
        )
        .otherwise(json_object(names, F.zip_with(names, members["json"], json_member)))
    )


def _fill_placeholders(text: Column, fillings: Column) -> Column:
    filled = F.zip_with(
        F.split(text, _PLACEHOLDER),
        fillings,
        lambda part, replacement: F.concat_ws("", part, replacement),
    )
    return F.array_join(filled, "")
