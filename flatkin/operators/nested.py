"""Transform documents without flattening them: unwrap type tags, extract nested values, or replace them with keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatkin.feed import Feed
from flatkin.functions.canonical import with_canonical_json
from flatkin.functions.control import nested_literal
from flatkin.functions.json_text import STRING_TOKEN
from flatkin.functions.values import PlainValue

KEY_FIELD = "uuid"

# _TOKEN matches one canonical JSON token, treating a field name and its colon as a single token.
# _TAG_WRAPPERS maps a token's first character to the prefix and suffix that add its type tag.
_TOKEN = rf"{STRING_TOKEN}:?|[-+.\w]++|."
_TAG_WRAPPERS = {
    '"': ['{"s":', "}"],
    "{": ['{"m":', ""],
    "}": ["", "}"],
    "[": ['{"l":', ""],
    "]": ["", "}"],
    "t": ['{"bool":', "}"],
    "f": ['{"bool":', "}"],
    "n": ['{"', '":true}'],
    **dict.fromkeys("-0123456789", ['{"n":"', '"}']),
}


def unwrap(documents: DataFrame, feed: Feed) -> DataFrame:
    """Replace ``doc`` with ``document``, its canonical JSON without type tags. Invalid values become null."""
    return with_canonical_json(documents, "document", feed.root).drop("doc")


def add_type_tags(documents: DataFrame, feed: Feed) -> DataFrame:
    """Replace a plain ``doc`` with ``tagged_line``: JSON with sorted field names and a type tag on every value.

    Numbers are quoted, lists are never converted to sets, and the id is a string. :func:`unwrap` is the inverse.
    """
    if feed.tagged:
        raise ValueError("the documents have their tags already")

    def stringify_id(name: Column, cell: Column) -> Column:
        return F.when(name == feed.id_field, F.col("doc_id").cast("variant")).otherwise(
            cell
        )

    def tag_token(token: Column) -> Column:
        wrapper = nested_literal(_TAG_WRAPPERS, "map<string, array<string>>")[
            F.substring(token, 1, 1)
        ]
        return F.when(token.endswith(":") | (token == ","), token).otherwise(
            F.concat(wrapper[0], token, wrapper[1])
        )

    plain_df = with_canonical_json(
        documents,
        "_json",
        PlainValue(_with_fields_replaced(F.col("doc"), stringify_id)),
    )
    tokens = F.regexp_extract_all(
        F.substring("_json", 2, F.length("_json") - 2), F.lit(_TOKEN), 0
    )
    tagged_line = F.concat(
        F.lit("{"), F.array_join(F.transform(tokens, tag_token), ""), F.lit("}")
    )
    return plain_df.withColumn("tagged_line", tagged_line).drop("doc", "_json")


def extract_list(documents: DataFrame, feed: Feed, list_name: str) -> DataFrame:
    """Explode a top-level list into one row per map, with its original ``position`` and the ``element`` as JSON."""
    exploded_df = documents.select(
        "*", F.posexplode(feed.root[list_name].elements()).alias("position", "_element")
    )
    element = feed.value("_element")
    return with_canonical_json(
        exploded_df.where(element.is_map()), "element", element
    ).drop("doc", "_element")


def extract_map(documents: DataFrame, feed: Feed, map_name: str) -> DataFrame:
    """Replace ``doc`` with ``entity``: a top-level map as JSON, or the empty string if there is no such map."""
    entity = F.col("entity")
    df = with_canonical_json(documents, "entity", feed.root[map_name]).drop("doc")
    return df.withColumn("entity", F.when(entity.startswith("{"), entity).otherwise(""))


def project_field(doc: Column, name: str) -> Column:
    """Project a plain or tagged document to a single top-level field, to reduce shuffle size."""
    return F.to_variant_object(F.create_map(F.lit(name), PlainValue(doc)[name].cell))


def with_lists_as_keys(doc: Column) -> Column:
    """Replace each map in a plain document's top-level lists with its ``uuid``, or null if it has none."""

    def replace_elements(_: Column, cell: Column) -> Column:
        return F.coalesce(
            F.to_variant_object(F.transform(PlainValue.elements_in(cell), _key_if_map)),
            cell,
        )

    return _with_fields_replaced(doc, replace_elements)


def with_maps_as_keys(doc: Column, map_name: str | None = None) -> Column:
    """Replace a plain document's named top-level map (by default, each one) with its ``uuid``, or null if missing."""
    if map_name is None:
        return _with_fields_replaced(doc, lambda _, cell: _key_if_map(cell))
    return _with_fields_replaced(
        doc,
        lambda name, cell: F.when(name == map_name, _key_if_map(cell)).otherwise(cell),
    )


def count_maps_in_lists(doc: Column) -> Column:
    """Count the list elements that :func:`with_lists_as_keys` replaces."""
    elements = F.flatten(
        F.transform(
            F.map_values(PlainValue.fields_in(doc)),
            lambda cell: PlainValue(cell).elements(),
        )
    )
    return F.size(F.filter(elements, lambda element: PlainValue(element).is_map()))


def _with_fields_replaced(
    doc: Column, replace_fn: Callable[[Column, Column], Column]
) -> Column:
    return F.to_variant_object(
        F.transform_values(PlainValue.fields_in(doc), replace_fn)
    )


def _key_if_map(cell: Column) -> Column:
    value = PlainValue(cell)
    return F.when(value.is_map(), value[KEY_FIELD].cell).otherwise(cell)
