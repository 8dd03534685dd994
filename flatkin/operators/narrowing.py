"""Convert flat tagged records to plain values, casting each number to the narrowest type that fits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatkin.functions.control import let, named_struct
from flatkin.functions.json_text import json_object, scalar_member
from flatkin.functions.values import PlainValue, TaggedValue


def with_narrowed_fields(documents: DataFrame) -> DataFrame:
    """Add ``narrowed``, an array with one struct per top-level field of the tagged ``doc``.

    Each struct has ``field_name``, ``narrowed_kind``, and the value in ``string_value``, ``integer_value``
    or ``double_value``, depending on the kind. Whole numbers that fit in 64 bits become integers, and other
    numbers become the nearest double. Strings, whether tagged ``s`` or untagged, are unchanged.
    Everything else becomes the empty string.
    """
    entries = F.map_entries(PlainValue.fields_in(F.col("doc")))
    return documents.withColumn("narrowed", F.transform(entries, _narrow_field))


def narrowed_json(narrowed: Column) -> Column:
    """Serialize a ``narrowed`` array as a plain JSON object."""

    def serialize_field(field: Column) -> Column:
        number_text = F.coalesce(
            field["integer_value"].cast("string"), field["double_value"].cast("string")
        )
        is_finite_number = number_text.isNotNull() & ~number_text.endswith("Infinity")
        return scalar_member(
            field["field_name"],
            F.coalesce(number_text, field["string_value"]),
            is_finite_number,
        )

    return json_object(narrowed["field_name"], F.transform(narrowed, serialize_field))


def _narrow_field(entry: Column) -> Column:
    def parse_candidates(tagged: TaggedValue) -> Column:
        string = F.when(tagged.tag() == "s", tagged.text()).otherwise(
            PlainValue(entry["value"]).text_if("string")
        )
        return named_struct(
            string=string,
            integer=tagged.read_as("bigint"),
            double=tagged.read_as("double"),
        )

    def select_narrowest(candidates: Column) -> Column:
        is_number = candidates["double"].isNotNull()
        is_integer = candidates["integer"].isNotNull()
        return named_struct(
            field_name=entry["key"],
            narrowed_kind=F.when(is_integer, "integer")
            .when(is_number, "double")
            .otherwise("string"),
            string_value=F.when(
                ~is_number, F.coalesce(candidates["string"], F.lit(""))
            ),
            integer_value=candidates["integer"],
            double_value=F.when(~is_integer, candidates["double"]),
        )

    return let(
        TaggedValue(entry["value"].try_cast(TaggedValue.CELL_TYPE)).bound(
            parse_candidates
        ),
        select_narrowest,
    )
