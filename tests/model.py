"""A brute-force, pure-Python reference model of documents and records, used to verify Spark results.

A document consists of dicts, lists, strings, booleans, ``Number`` and ``None``.
"""

import json
import re
from dataclasses import dataclass
from decimal import Decimal

from flatkin.feed import Feed

JSON_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?")
SCALARS = ("string", "number", "boolean")


@dataclass(frozen=True)
class Number:
    written: str
    quoted: bool = False

    @property
    def value(self):
        return Decimal(self.written)

    @property
    def plain(self):
        if self.value == 0:
            return "0"
        digits = format(self.value, "f")
        return digits.rstrip("0").rstrip(".") if "." in digits else digits


@dataclass
class Record:
    table: str
    steps: tuple
    names: tuple
    parent: tuple | None
    keys: dict
    entries: dict
    is_scalar: bool
    tagged: bool

    @property
    def pointer(self):
        return pointer(self.steps)

    @property
    def is_element(self):
        return bool(self.steps) and isinstance(self.steps[-1], int)

    @property
    def own(self):
        return {
            name: v
            for name, v in self.entries.items()
            if kind(v) in SCALARS and name not in self.keys
        }

    @property
    def content(self):
        def to_output_value(value):
            is_string = isinstance(value, Number) and (
                value.quoted or (self.tagged and self.is_scalar)
            )
            return text(value) if is_string else value

        return {
            name: to_output_value(value) for name, value in self.own.items()
        } | self.keys

    @property
    def texts(self):
        return {name: text(value) for name, value in self.content.items()}

    @property
    def json(self):
        return canonical(self.content)


def _refuse(constant):
    raise ValueError(constant)


def parse(json_text):
    """Parse ``json_text`` as a single JSON value, returning ``None`` if it is missing or invalid."""
    try:
        return json.loads(
            json_text, parse_int=Number, parse_float=Number, parse_constant=_refuse
        )
    except (TypeError, ValueError):
        return None


def _parse_number(payload):
    if isinstance(payload, str) and JSON_NUMBER.fullmatch(payload):
        return Number(payload, quoted=True)
    return payload if isinstance(payload, Number) else None


def untag(value, segments=(), defects=None):
    def record_defect(reason):
        if defects is not None:
            defects.append((pointer(segments), reason))

    if not isinstance(value, dict):
        return record_defect("untagged")
    if len(value) != 1 or not set(value) <= {
        "s",
        "b",
        "n",
        "bool",
        "null",
        "m",
        "l",
        "ss",
        "ns",
    }:
        return record_defect("bad_tag")
    match next(iter(value.items())):
        case ("s" | "b", str(payload)) | ("bool", bool(payload)):
            return payload
        case ("n", payload) if _parse_number(payload):
            return _parse_number(payload)
        case ("null", True):
            return None
        case ("m", dict(payload)):
            return {
                name: untag(child, (*segments, name), defects)
                for name, child in payload.items()
            }
        case ("l", list(payload)):
            return [
                untag(child, (*segments, index), defects)
                for index, child in enumerate(payload)
            ]
        case ("ss", list(payload)) if all(
            isinstance(member, str) for member in payload
        ):
            return payload
        case ("ns", list(payload)) if all(map(_parse_number, payload)):
            return [_parse_number(member) for member in payload]
    return record_defect("unfit")


def strip_envelope(line, feed: Feed):
    line = line if feed.case_sensitive else line.lower()
    return line[feed.envelope.prefix : max(len(line) - feed.envelope.suffix, 0)]


def extract_document_id(raw, feed: Feed):
    value = field(raw, feed.id_field)
    if feed.tagged:
        return untag(value) if isinstance(value, dict) and set(value) == {"s"} else None
    return text(value) if kind(value) in ("string", "number") else None


def classify_line(row: dict, feed: Feed) -> dict:
    """Return the row with its ``state`` and, if valid, its ``id``, ``raw`` JSON and decoded ``doc``."""
    line = row["raw_line"]
    if line is None or all(character <= " " for character in line):
        return row | {"state": "blank"}
    raw = parse(strip_envelope(line, feed))
    doc_id = extract_document_id(raw, feed)
    if doc_id is None:
        return row | {"state": "wrong", "raw": raw}
    return row | {
        "state": "right",
        "id": doc_id,
        "raw": raw,
        "doc": untag({"m": raw}) if feed.tagged else raw,
    }


def right(rows, feed: Feed):
    return [
        row
        for row in (classify_line(row, feed) for row in rows)
        if row["state"] == "right"
    ]


def current(rows):
    return {
        row["id"]: row
        for row in sorted(rows, key=lambda row: (row["exported_at"], row["line_id"]))
    }


def kind(value):
    type_names = {
        str: "string",
        Number: "number",
        bool: "boolean",
        dict: "map",
        list: "list",
        type(None): "null",
    }
    return type_names[type(value)]


def text(value):
    if isinstance(value, Number):
        return value.written if value.quoted else value.plain
    if isinstance(value, bool):
        return json.dumps(value)
    return value if isinstance(value, str) else None


def field(value, *names):
    for name in names:
        value = value.get(name) if isinstance(value, dict) else None
    return value


def string(value, *names):
    return text(field(value, *names))


def elements(value, *names):
    field_value = field(value, *names)
    return field_value if isinstance(field_value, list) else []


def to_decimal(value, precision, scale):
    if not isinstance(value, Number):
        return None
    integer_part, _, fractional_part = value.plain.lstrip("-0").partition(".")
    return (
        value.value
        if len(fractional_part) <= scale and len(integer_part) <= precision - scale
        else None
    )


def bigint(value):
    decimal_value = to_decimal(value, 38, 0)
    return (
        int(decimal_value)
        if decimal_value is not None and -(2**63) <= decimal_value < 2**63
        else None
    )


def canonical(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{canonical(name)}:{canonical(value[name])}" for name in sorted(value)
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    if isinstance(value, Number):
        return value.plain
    serialized = json.dumps(value, ensure_ascii=False)
    return re.sub(
        r"\\\\|\\u(....)",
        lambda escape: f"\\u{escape[1].upper()}" if escape[1] else escape[0],
        serialized,
    )


def pointer(segments):
    return "".join(
        "/" + str(segment).replace("~", "~0").replace("/", "~1") for segment in segments
    )


def path(segments):
    return pointer("*" if isinstance(segment, int) else segment for segment in segments)


def walk(value, segments=()):
    """Yield ``(path segments, value)`` for ``value`` and all its descendants, in pre-order."""
    yield segments, value
    children = (
        value.items()
        if isinstance(value, dict)
        else enumerate(value) if isinstance(value, list) else ()
    )
    for segment, child in children:
        yield from walk(child, (*segments, segment))


def layout(doc):
    return {
        (path(segments), kind(value))
        for segments, value in walk(doc)
        if segments and value is not None
    }


def records(row, feed: Feed, keyed=True):
    def visit(value, table, segments, names, parent, keys):
        entries = value
        if not isinstance(value, dict):
            entries = {
                "elem" if isinstance(value, list) else f"{kind(value)}_field": value
            }
        keys = keys if keyed else {}
        yield Record(
            table,
            segments,
            names,
            parent,
            keys,
            entries,
            not isinstance(value, dict),
            feed.tagged,
        )
        for name, child in entries.items():
            if name in keys:
                continue
            if isinstance(child, dict):
                yield from visit(
                    child,
                    f"{table}_{name}",
                    (*segments, name),
                    (*names, name),
                    segments,
                    keys,
                )
            array_segments = (*segments, name) if isinstance(value, dict) else segments
            for index, element in enumerate(elements(child)):
                child_keys = keys | {f"{name}_row": str(index)}
                yield from visit(
                    element,
                    f"{table}_{name}",
                    (*array_segments, index),
                    (*names, name),
                    segments,
                    child_keys,
                )

    return list(
        visit(row["doc"], feed.root_table, (), (), None, {feed.id_field: row["id"]})
    )
