"""Alternative ways to flatten documents: as an adjacency list with surrogate keys, or to a maximum depth."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatkin.feed import Feed
from flatkin.functions import trails
from flatkin.functions.canonical import with_canonical_json, with_canonical_text
from flatkin.functions.control import let
from flatkin.functions.json_text import (
    STRING_TOKEN,
    escape,
    json_object,
    to_plain_decimal,
    scalar_member,
    string_member,
)
from flatkin.functions.values import Value
from flatkin.operators.records import (
    is_key_name,
    extract_keyed_nodes,
    record_json,
    extract_record_nodes,
)

_KEY_PREFIX_PATTERN = rf'^\{{"row_id":"([0-9a-f]{{32}})","pid":({STRING_TOKEN}),?'
_FLAT_MEMBER = f"{STRING_TOKEN}:(?:{STRING_TOKEN}|[^,}}]++)"
_RESERVED_KEY_PATTERN = '"(?:row_id|pid)":'


def adjacency_records(documents: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per record, linked to its parent by surrogate keys instead of list positions.

    ``row_id`` is a hash of the line and the record's location in it, so keys are deterministic across task
    retries. ``pid`` is the parent's ``row_id``, or the document id for direct children of the root. Root records
    have neither. ``fields`` is the canonical JSON of the record's scalars, with all numbers unquoted.
    """
    trail, parent = F.col("trail"), F.col("parent")
    is_child = trail != ""
    members = F.transform(
        "entries", lambda entry: _member(entry["key"], feed.value_type(entry["value"]))
    )
    return (
        extract_record_nodes(documents, feed)
        .withColumn("parent", trails.enclosing_record(trail))
        .select(
            "line_id",
            "pointer",
            "table_name",
            F.when(is_child, _surrogate_key(trail)).alias("row_id"),
            F.when(parent != "", _surrogate_key(parent))
            .when(is_child, F.col("doc_id"))
            .alias("pid"),
            F.when(is_child, trails.pointer(parent)).alias("parent_pointer"),
            json_object(F.col("entries.key"), members).alias("fields"),
        )
    )


def with_adjacency_line(records: DataFrame) -> DataFrame:
    """Add the JSON ``record`` to :func:`adjacency_records` rows. Child keys go first and replace same-named fields."""
    fields = F.col("fields")
    non_keys = F.filter(
        F.regexp_extract_all(fields, F.lit(_FLAT_MEMBER), 0),
        lambda m: ~m.rlike(f"^{_RESERVED_KEY_PATTERN}"),
    )
    all_members = F.when(
        fields != "{}", F.array(F.substring(fields, 2, F.length(fields) - 2))
    )
    keys = [string_member(F.lit(key), escape(F.col(key))) for key in ("row_id", "pid")]
    members = F.concat_ws(
        ",",
        *keys,
        F.when(fields.rlike(_RESERVED_KEY_PATTERN), non_keys).otherwise(all_members),
    )
    line = F.when(F.col("row_id").isNull(), fields).otherwise(
        F.concat(F.lit("{"), members, F.lit("}"))
    )
    return records.withColumn("record", line)


def split_adjacency_lines(lines: DataFrame, root_table: str) -> DataFrame:
    """Parse each serialized ``record`` into ``row_id``, ``pid`` and its other ``fields``, keeping ``table_name``."""
    is_child = F.col("table_name") != root_table
    row_id, quoted_pid = (
        F.when(is_child, F.regexp_extract("record", _KEY_PREFIX_PATTERN, group))
        for group in (1, 2)
    )
    fields = F.when(
        is_child, F.regexp_replace("record", _KEY_PREFIX_PATTERN, "{")
    ).otherwise(F.col("record"))
    pid = F.parse_json(quoted_pid).cast("string")
    return lines.select(
        "table_name", row_id.alias("row_id"), pid.alias("pid"), fields.alias("fields")
    )


def _surrogate_key(trail: Column) -> Column:
    return F.md5(F.concat_ws("/", "line_id", "doc_id", trail))


def _member(name: Column, value: Value) -> Column:
    """Serialize a scalar as a JSON object member, with numbers always unquoted. Return null for other values."""

    def serialize(kind: Column) -> Column:
        normalized = F.when(
            kind == "number", to_plain_decimal(value.scalar_text())
        ).otherwise(value.scalar_text())
        return F.when(
            kind.isNotNull(),
            let(normalized, lambda text: scalar_member(name, text, kind != "string")),
        )

    return let(value.scalar_kind(), serialize)


def flatten_to_depth(documents: DataFrame, feed: Feed, max_depth: int) -> DataFrame:
    """Flatten documents down to ``max_depth`` (root is 0). Records at that depth keep their maps and lists nested."""
    if max_depth < 0:
        raise ValueError("the depth cannot be negative")
    value_type = feed.value_type

    def stays_nested(entry: Column) -> Column:
        is_container = value_type(entry["value"]).content().isNotNull()
        return (
            (F.col("depth") == max_depth)
            & is_container
            & ~is_key_name(entry["key"], feed)
        )

    nodes = extract_keyed_nodes(documents, feed).where(F.col("depth") <= max_depth)
    nested_fields = value_type.of_document(
        F.to_variant_object(F.map_from_entries(F.filter("entries", stays_nested)))
    )
    nodes = with_canonical_json(nodes, "_nested", nested_fields).withColumn(
        "_flat", record_json(feed)
    )
    separator = F.when(F.col("_nested") == "{}", "").otherwise(",")
    merged = F.concat(
        F.substring("_flat", 1, F.length("_flat") - 1),
        separator,
        F.substr("_nested", F.lit(2)),
    )
    source_cols = [name for name in documents.columns if name != "doc"]
    return with_canonical_text(nodes, "record", merged).select(
        *source_cols, "pointer", "table_name", "depth", "record"
    )
