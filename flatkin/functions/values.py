"""A common interface for reading plain and type-tagged JSON values.

A value has one of six *kinds*: string, number, boolean (the scalars), null, map or list. Reads never
fail: a missing value, invalid tag or type mismatch yields null::

    root = feed.root
    documents.select(root["source"]["serial"].string(), root["fee"].read_as("decimal(18,2)"))
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F

from flatkin.functions.control import let
from flatkin.functions.json_text import NUMBER_TOKEN, STRING_TOKEN, to_plain_decimal

SCALAR_KINDS = ["string", "number", "boolean"]
CONTAINER_KINDS = ["map", "list"]
KINDS = [*SCALAR_KINDS, *CONTAINER_KINDS, "null"]

# The type tags: string, binary, number, boolean, null, map, list, string set, number set.
TAGS = ["s", "b", "n", "bool", "null", "m", "l", "ss", "ns"]

_STRING_SET = rf"^\[(?:{STRING_TOKEN},?+)*+\]\z"
_NUMBER_SET = rf'^\[(?:(?:{NUMBER_TOKEN}|"{NUMBER_TOKEN}"),?+)*+\]\z'
# Casting members to this type discards their data, so a container can be inspected without copying it.
_EMPTY_STRUCT_ARRAY_TYPE = "array<struct<>>"
_EXACT_TYPE = re.compile(r"tinyint|smallint|int|bigint|decimal\(\d+, ?(?P<scale>\d+)\)")


class Value(ABC):
    """A JSON value backed by a column, the *cell*, of SQL type ``CELL_TYPE``.

    Methods defined above :meth:`bound` reference the cell multiple times, so call them through it unless
    the cell is a column reference or a lambda variable. Methods defined below it evaluate the cell once.
    """

    CELL_TYPE: ClassVar[str]

    def __init__(self, cell: Column):
        self.cell = cell

    @classmethod
    @abstractmethod
    def of_document(cls, document: Column) -> Value:
        """Return the root value of a parsed document."""

    @abstractmethod
    def kind(self) -> Column:
        """Return the value's kind. Missing and invalid values have the kind ``null``."""

    @abstractmethod
    def scalar_kind(self) -> Column:
        """Return a scalar's kind, or null for non-scalars."""

    @abstractmethod
    def content(self) -> Column:
        """Return the VARIANT holding the cells of a map or list, or null for other kinds."""

    @abstractmethod
    def is_map(self) -> Column:
        """Return whether the value is a map. The result is never null."""

    @abstractmethod
    def _as_object(self) -> Column:
        """Return a VARIANT that is an object if and only if the value is a map."""

    @abstractmethod
    def _payload(self) -> Column:
        """Return the untagged value as a VARIANT."""

    def scalar_text(self) -> Column:
        """Cast a known scalar to a string. Quoted numbers are unchanged; unquoted ones become plain decimals."""
        return self._payload().try_cast("string")

    def text(self) -> Column:
        """Return a scalar as a string, or null for non-scalars."""
        return F.when(self.scalar_kind().isNotNull(), self.scalar_text())

    def is_common_string(self) -> Column:
        """Fast-path check that matches most strings and has no false positives."""
        return self.scalar_kind() == "string"

    def is_bare(self) -> Column:
        """Return whether a scalar is serialized unquoted. Numbers that overflow a double must be quoted."""
        payload_type = F.schema_of_variant(self._payload())
        return (payload_type != "STRING") & ~(
            (payload_type == "DOUBLE") & self.scalar_text().endswith("Infinity")
        )

    @classmethod
    def fields_in(cls, content: Column) -> Column:
        """Extract a map's cells from ``content``, keyed by field name. Return null for a list."""
        return F.try_variant_get(content, "$", f"map<string, {cls.CELL_TYPE}>")

    @classmethod
    def elements_in(cls, content: Column) -> Column:
        """Extract a list's cells from ``content``. Return null for a map."""
        return F.try_variant_get(content, "$", f"array<{cls.CELL_TYPE}>")

    def bound(self, func: Callable[[Value], Column]) -> Column:
        """Apply ``func`` to this value, evaluating the cell only once."""
        return let(self.cell, lambda cell: func(type(self)(cell)))

    def __getitem__(self, name: str) -> Value:
        """Look up a field by its exact name."""
        if re.fullmatch(r"\w+", name):
            return type(self)(
                F.try_variant_get(self._as_object(), f"$.{name}", self.CELL_TYPE)
            )
        return type(self)(self.fields()[name])

    def fields(self) -> Column:
        """Return a map's cells keyed by field name, or null for other kinds."""
        return self.fields_in(self._as_object())

    def elements(self) -> Column:
        """Return a list's cells, or an empty array for other kinds."""
        return F.coalesce(
            self.elements_in(self.bound(lambda value: value.content())), F.array()
        )

    def each(self, func: Callable[[Value], Column]) -> Column:
        """Apply ``func`` to each list element and return the results as an array."""
        return F.transform(self.elements(), lambda cell: func(type(self)(cell)))

    def string(self) -> Column:
        """Return any scalar as a string."""
        return self.bound(lambda value: value.text())

    def text_if(self, *kinds: str) -> Column:
        """Return a scalar as a string if its kind is in ``kinds``, otherwise null."""
        return self.bound(lambda value: F.when(value.kind().isin(*kinds), value.text()))

    def read_as(self, data_type: str) -> Column:
        """Cast to a string, boolean, double, integer or decimal type. Integer and decimal casts never round."""
        if data_type == "string":
            return self.string()
        if data_type == "boolean":
            return self.text_if("boolean").cast(data_type)
        number = self.text_if("number")
        if data_type == "double":
            return number.try_cast(data_type)
        type_match = _EXACT_TYPE.fullmatch(data_type)
        if not type_match:
            raise ValueError(f"cannot read a JSON value as {data_type}")
        scale_pattern = rf"^-?[0-9]+(\.[0-9]{{0,{type_match['scale'] or 0}}})?\z"
        return F.regexp_extract(to_plain_decimal(number), scale_pattern, 0).try_cast(
            data_type
        )


class PlainValue(Value):
    """A JSON value without type tags."""

    CELL_TYPE = "variant"

    @classmethod
    def of_document(cls, document: Column) -> Value:
        return cls(document)

    def kind(self) -> Column:
        leaf_kind = F.coalesce(self._kind_of_leaf(), F.lit("null"))
        return (
            F.when(_is_object(self.cell), "map")
            .when(_is_array(self.cell), "list")
            .otherwise(leaf_kind)
        )

    def scalar_kind(self) -> Column:
        return F.when(self.content().isNull(), self._kind_of_leaf())

    def content(self) -> Column:
        return F.when(_is_object(self.cell) | _is_array(self.cell), self.cell)

    def is_map(self) -> Column:
        return _is_object(self.cell)

    def _as_object(self) -> Column:
        return self.cell

    def _payload(self) -> Column:
        return self.cell

    def _kind_of_leaf(self) -> Column:
        leaf_type = F.schema_of_variant(self.cell)
        return (
            F.when(leaf_type == "STRING", "string")
            .when(leaf_type == "BOOLEAN", "boolean")
            .when(leaf_type != "VOID", "number")
        )


class TaggedValue(Value):
    """A value encoded as an object with exactly one type tag, such as ``{"n": "2.5"}``."""

    CELL_TYPE = "map<string, variant>"

    @classmethod
    def of_document(cls, document: Column) -> Value:
        return cls(F.create_map(F.lit("m"), document))

    def tag(self) -> Column:
        """Return the wrapper object's key, or null unless it has exactly one."""
        return self._if_single(F.get(F.map_keys(self.cell), 0))

    def kind(self) -> Column:
        return F.coalesce(self._sound_kind(), F.lit("null"))

    def defect(self) -> Column:
        """Return the validation error (``untagged``, ``bad_tag`` or ``unfit``), or null for a valid value."""
        return (
            F.when(self.cell.isNull(), "untagged")
            .when(self.tag().isin(TAGS), F.when(self._sound_kind().isNull(), "unfit"))
            .otherwise("bad_tag")
        )

    def scalar_kind(self) -> Column:
        return self._if_single(self._scalar_cases())

    def is_common_string(self) -> Column:
        return (F.size(self.cell) == 1) & (
            F.schema_of_variant(self.cell["s"]) == "STRING"
        )

    def content(self) -> Column:
        """Return container content, tagging set members like list elements. Strings, the most common kind, exit early."""
        members = F.try_variant_get(self._payload(), "$", "array<variant>")
        tagged_members = F.transform(
            members, lambda member: F.create_map(F.substring(self.tag(), 1, 1), member)
        )
        return (
            F.when(self.cell["s"].isNotNull() | (F.size(self.cell) != 1), None)
            .when(
                _is_object(self.cell["m"]) | _is_array(self.cell["l"]), self._payload()
            )
            .when(self._is_set(), F.to_variant_object(tagged_members))
        )

    def is_map(self) -> Column:
        return _is_object(self._if_single(self.cell["m"]))

    def _as_object(self) -> Column:
        return let(self.cell, lambda cell: F.when(F.size(cell) == 1, cell["m"]))

    def _if_single(self, result: Column) -> Column:
        return F.when(F.size(self.cell) == 1, result)

    def _payload(self) -> Column:
        return F.get(F.map_values(self.cell), 0)

    def _is_set(self) -> Column:
        return F.to_json(self.cell["ss"]).rlike(_STRING_SET) | F.to_json(
            self.cell["ns"]
        ).rlike(_NUMBER_SET)

    def _scalar_cases(self) -> Column:
        return (
            F.when(
                F.schema_of_variant(F.coalesce(self.cell["s"], self.cell["b"]))
                == "STRING",
                "string",
            )
            .when(
                self.cell["n"].try_cast("string").rlike(rf"^{NUMBER_TOKEN}\z"), "number"
            )
            .when(F.schema_of_variant(self.cell["bool"]) == "BOOLEAN", "boolean")
        )

    def _sound_kind(self) -> Column:
        return self._if_single(
            self._scalar_cases()
            .when(_is_object(self.cell["m"]), "map")
            .when(_is_array(self.cell["l"]) | self._is_set(), "list")
            .when(F.to_json(self.cell["null"]) == "true", "null")
        )


def n_members(content: Column) -> Column:
    """Count the fields or elements in a container's content."""
    names = F.map_keys(
        F.try_variant_get(content, "$", f"map<string, {_EMPTY_STRUCT_ARRAY_TYPE}>")
    )
    return F.coalesce(
        F.array_size(names),
        F.array_size(
            F.try_variant_get(content, "$", f"array<{_EMPTY_STRUCT_ARRAY_TYPE}>")
        ),
    )


def _is_object(variant: Column) -> Column:
    return F.try_variant_get(variant, "$", "struct<>").isNotNull()


def _is_array(variant: Column) -> Column:
    return F.try_variant_get(
        variant, "$", f"array<{_EMPTY_STRUCT_ARRAY_TYPE}>"
    ).isNotNull()
