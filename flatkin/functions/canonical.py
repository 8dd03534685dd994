"""Serialize arbitrarily nested values as canonical JSON, with type tags resolved.

Spark already serializes a VARIANT without whitespace and with sorted keys, so nearly every value needs
at most one pass to strip the tags. Those with invalid values, exponents or keys that sort differently
in UTF-16 fall back to being rebuilt one container at a time.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatkin.functions.control import let, named_struct, with_pushdown_barrier
from flatkin.functions.descent import container_levels, members
from flatkin.functions.json_text import (
    STRING_TOKEN,
    json_array,
    json_member,
    json_object,
    parse_trusted_json,
    to_plain_decimal,
    quote,
)
from flatkin.functions.values import CONTAINER_KINDS, PlainValue, TaggedValue, Value
from flatkin.session import allow_duplicate_json_keys

# JSON text never contains these control characters unescaped, so they are safe to use as sentinels.
_PLACEHOLDER = "\x01"
_INCOMPLETE_MARKER = "\x02"

# Fragments of a valid tagged value as serialized by Spark. The capture groups hold the untagged content.
# A quoted number must have no exponent and must not be negative zero; its group omits redundant zeros.
_QUOTED_DECIMAL = r'"(?=-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?")(?!-[0.]++")(-?[0-9]++(?:\.[0-9]*[1-9])?)[0.]*+"'
_DECIMAL = rf"(?:(-?[0-9.]++)|{_QUOTED_DECIMAL})"
_VALID_FRAGMENT_PATTERNS = {
    "string": rf'\{{"[sb]":({STRING_TOKEN})\}}',
    "end of a container": rf"([}}\]])\}}{_INCOMPLETE_MARKER}?",
    "start of a map": r'\{"m":(\{)',
    "start of a list": r'\{"l":(\[)',
    "number": rf'\{{"n":{_DECIMAL}\}}',
    "boolean": r'\{"bool":(true|false)\}',
    "null": r'\{"(null)":true\}',
    "string set": rf'\{{"ss":(\[(?:{STRING_TOKEN},?+)*+\])\}}',
    "start of a number set": r'\{"ns":(\[)(?!\{)',
    "member of a number set": rf'(?<="ns":\[|[0-9"],){_DECIMAL}(?!,\{{)',
}
# Matches must be contiguous, so the first invalid fragment stops matching and leaves the trailing marker in place.
_NEXT_VALID_FRAGMENT = (
    rf"\G(,?+(?:{STRING_TOKEN}:)?+)(?:{'|'.join(_VALID_FRAGMENT_PATTERNS.values())})"
)
_ALL_GROUPS_REPLACEMENT = "".join(f"${group}" for group in range(1, 14))


def with_canonical_json(df: DataFrame, name: str, value: Value) -> DataFrame:
    """Add column ``name`` with the value as canonical JSON. Missing and invalid values serialize as ``null``."""
    return with_pushdown_barrier(
        df.withColumn("_cell", value.cell), name, _canonical_json_expr(type(value))
    ).drop("_cell")


def with_canonical_text(df: DataFrame, name: str, json: Column) -> DataFrame:
    """Add column ``name`` with the canonical form of plain JSON written by this library. Nulls are preserved."""
    allow_duplicate_json_keys(df.sparkSession)
    parsed_df = df.withColumn("_cell", parse_trusted_json(json))
    return with_pushdown_barrier(
        parsed_df,
        name,
        F.when(F.col("_cell").isNotNull(), _canonical_json_expr(PlainValue)),
    ).drop("_cell")


def canonical_json(value: Value) -> Column:
    """Serialize a value as canonical JSON. Its cell must be a column reference or a lambda variable."""
    fast_path_json = F.to_json(value.cell)
    if isinstance(value, TaggedValue):
        fast_path_json = F.regexp_replace(
            F.concat(fast_path_json, F.lit(_INCOMPLETE_MARKER)),
            _NEXT_VALID_FRAGMENT,
            _ALL_GROUPS_REPLACEMENT,
        )

    def validate_fast_path(json: Column) -> Column:
        may_sort_differently = json.rlike(r"[\x{E000}-\x{FFFF}]") & json.rlike(
            r"[\x{10000}-\x{10FFFF}]"
        )
        return F.when(~json.endswith(_INCOMPLETE_MARKER) & ~may_sort_differently, json)

    return F.coalesce(
        let(fast_path_json, validate_fast_path), _serialize_bottom_up(value)
    )


@cache
def _canonical_json_expr(value_type: type[Value]) -> Column:
    return canonical_json(value_type(F.col("_cell")))


def _serialize_bottom_up(value: Value) -> Column:
    """Serialize the deepest containers first, substituting each level into its parents' placeholders."""
    value_type = type(value)
    wrapped = F.to_variant_object(F.array(value.cell))

    def serialize_level(child_jsons: Column, level: Column) -> Column:
        return let(
            F.transform(
                level,
                lambda container: _build_template(container["content"], value_type),
            ),
            lambda templates: F.zip_with(
                templates,
                _fill_placeholders(templates["jsons"], child_jsons),
                _assemble_container,
            ),
        )

    root_level = F.aggregate(
        F.reverse(container_levels(wrapped, value_type)),
        F.array().cast("array<string>"),
        serialize_level,
    )
    return F.regexp_extract(F.get(root_level, 0), r"(?s)^\[(.*)\]\z", 1)


def _build_template(content: Column, value_type: type[Value]) -> Column:
    """Return a container's ``names`` (null for a list) and tab-separated ``jsons``, with child container placeholders."""

    def serialize_member(member: Column) -> Column:
        value = value_type(member["cell"])
        return let(
            named_struct(kind=value.kind(), text=value.text()),
            lambda parsed: F.when(parsed["kind"].isin(CONTAINER_KINDS), _PLACEHOLDER)
            .when(parsed["kind"] == "number", to_plain_decimal(parsed["text"]))
            .when(parsed["kind"] == "boolean", parsed["text"])
            .otherwise(quote(parsed["text"])),
        )

    def build_struct(fields: Column) -> Column:
        jsons = F.transform(
            members(fields, value_type.elements_in(content)), serialize_member
        )
        return named_struct(names=F.map_keys(fields), jsons=F.array_join(jsons, "\t"))

    return let(value_type.fields_in(content), build_struct)


def _fill_placeholders(templates: Column, replacements: Column) -> Column:
    """Replace placeholders in order. Templates are concatenated first, so placeholders need no index."""
    fragments = F.split(F.array_join(templates, "\n"), _PLACEHOLDER)
    filled = F.zip_with(
        fragments,
        replacements,
        lambda fragment, replacement: F.concat_ws("", fragment, replacement),
    )
    return F.slice(F.split(F.array_join(filled, ""), "\n"), 1, F.size(templates))


def _assemble_container(template: Column, filled: Column) -> Column:
    names = template["names"]
    jsons = F.split(filled, "\t")
    object_json = json_object(names, F.zip_with(names, jsons, json_member))
    return F.when(names.isNull(), json_array(jsons)).otherwise(object_json)
