import json
import re
from collections import Counter

import regex

from flatkin.queries.register import LINE_TABLES, TRADEMARKS
from tests import model
from tests.expected import group_by_key

# JSON object grammar. With partial matching, it accepts exactly the prefixes of valid objects.
_JSON_OBJECT_PATTERN = regex.compile(rf"""(?x)(?&object)
    (?(DEFINE)
      (?<gap>[ \t\r\n]*+)
      (?<string>"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{{4}})*+")
      (?<value>(?&gap)(?>(?&string)|(?&object)|(?&array)|true|false|null|{model.JSON_NUMBER.pattern})(?&gap))
      (?<member>(?&gap)(?&string)(?&gap):(?&value))
      (?<object>\{{(?:(?&member)(?:,(?&member))*+|(?&gap))\}})
      (?<array>\[(?:(?&value)(?:,(?&value))*+|(?&gap))\]))""")


def _count_states_by_file(register, table):
    for file_name, states in group_by_key(
        (row["file_name"], row["state"]) for row in register.judged(table)
    ).items():
        yield file_name, *map(states.count, ["right", "wrong", "blank"])


def line_state_counts(register):
    for table in LINE_TABLES:
        for file_name, *counts in _count_states_by_file(register, table):
            yield table, file_name, sum(counts), *counts


def quarantine_wrong_lines(register):
    for row in register.judged("trademark_lines"):
        if row["state"] == "wrong":
            line = row["raw_line"]
            reason = (
                "too_short"
                if len(line) < 36
                else "no_id" if isinstance(row["raw"], dict) else "not_object"
            )
            id_hint, closing_quote, _ = line.partition('"trademark_id":{"s":"')[
                2
            ].partition('"')
            yield row["line_id"], row["file_name"], line, reason, (
                id_hint if closing_quote else None
            )


def bad_value_report(register):
    for table in ("trademark_lines", "fee_lines"):
        for row in register.right(table):
            defects = []
            model.untag({"m": row["raw"]}, defects=defects)
            yield from (
                (table, row["line_id"], row["id"], *defect) for defect in defects
            )


def _parse_complete_fields(truncated_json):
    decoder = json.JSONDecoder(parse_int=model.Number, parse_float=model.Number)
    fields = {}
    offset = 1
    separator = re.compile(r"[ \t\r\n,:]*")
    try:
        while True:
            name, offset = decoder.raw_decode(
                truncated_json, separator.match(truncated_json, offset).end()
            )
            value, offset = decoder.raw_decode(
                truncated_json, separator.match(truncated_json, offset).end()
            )
            if isinstance(value, dict):
                fields[name] = value
    except ValueError:
        return fields


def salvaged(classified_rows):
    for row in classified_rows:
        prefix_match = row["state"] == "wrong" and _JSON_OBJECT_PATTERN.fullmatch(
            row["raw_line"][32:], partial=True
        )
        if prefix_match and model.parse(prefix_match[0]) is None:
            fields = _parse_complete_fields(prefix_match[0])
            trademark_id = model.extract_document_id(fields, TRADEMARKS)
            if trademark_id is not None:
                yield row["line_id"], trademark_id, len(fields), model.canonical(
                    model.untag({"m": fields})
                )


def salvage_cut_lines(register):
    return salvaged(register.judged("trademark_lines"))


def validate_field_rules(register):
    rules = group_by_key(
        (rule["field_path"].rpartition("/")[0], rule)
        for rule in register.rows("field_rules")
    )
    for row in register.right():
        for steps, value in model.walk(row["doc"]):
            for rule in (
                rules.get(model.path(steps), []) if isinstance(value, dict) else ()
            ):
                name = (
                    rule["field_path"]
                    .rpartition("/")[2]
                    .replace("~1", "/")
                    .replace("~0", "~")
                )
                kind = model.kind(value.get(name))
                location = (rule["field_path"], model.pointer((*steps, name)))
                if kind == "null" and rule["is_required"]:
                    yield row["line_id"], row["id"], *location, "missing", None
                elif kind not in ("null", rule["field_kind"]):
                    yield row["line_id"], row["id"], *location, "wrong_kind", kind


def delivery_quality_gate(register):
    n_records = Counter(row["file_name"] for row, _ in register.records())
    for file_name, n_valid, n_invalid, n_blank in _count_states_by_file(
        register, "trademark_lines"
    ):
        is_accepted = n_valid > 0 and 10 * n_invalid <= n_valid + n_invalid
        yield file_name, n_valid, n_invalid, n_blank, is_accepted, (
            n_records[file_name] if is_accepted else 0
        )


def repeated_id_report(register):
    current = register.current()
    for trademark_id, rows in group_by_key(
        (row["id"], row) for row in register.right()
    ).items():
        if len(rows) > 1:
            files = {row["file_name"] for row in rows}
            versions = {model.canonical(row["doc"]) for row in rows}
            yield trademark_id, len(rows), len(files), len(versions), current[
                trademark_id
            ]["line_id"]


def key_override_report(register):
    for row, record in register.records():
        for name in record.keys.keys() & record.entries.keys() if record.steps else ():
            key = record.keys[name]
            original = record.entries[name]
            pointer = model.pointer((*record.steps, name))
            yield row["line_id"], pointer, record.table, name, key, model.canonical(
                original
            ), model.text(original) == key


def list_archive_nodes(register):
    """Yield (table, row_id, pid) for each archive node, ordered by record_id."""
    for _, row in sorted(
        {row["record_id"]: row for row in register.rows("archive_records")}.items()
    ):
        value = model.parse(row["raw_json"])
        for element in value if isinstance(value, list) else [value]:
            if model.string(element, "row_id") is not None:
                yield row["child_table"], model.string(element, "row_id"), model.string(
                    element, "pid"
                )


def archive_key_integrity(register):
    nodes = list(list_archive_nodes(register))
    row_id_counts = Counter(row_id for _, row_id, _ in nodes)
    valid_parent_ids = {None, *row_id_counts, *register.current()}
    rows = {row["record_id"]: row for row in register.rows("archive_records")}.values()
    for table, values in group_by_key(
        (row["child_table"], model.parse(row["raw_json"])) for row in rows
    ).items():
        table_nodes = [
            (row_id, pid) for child_table, row_id, pid in nodes if child_table == table
        ]
        yield (
            table,
            len(values),
            sum(not isinstance(value, (dict, list)) for value in values),
            len(table_nodes),
            sum(row_id_counts[row_id] > 1 for row_id, _ in table_nodes),
            sum(pid is None for _, pid in table_nodes),
            sum(pid not in valid_parent_ids for _, pid in table_nodes),
        )


def unresolved_references(register):
    codes = group_by_key(
        (row["scheme"], row["code"]) for row in register.rows("class_codes")
    )
    targets = {
        ("assignee", "ans_id"): register.current("ans_lines"),
        ("related", "ref_id"): register.current(),
    }
    targets |= {(scheme, "code"): codes[scheme] for scheme in ("ncl", "uscl", "vcl")}
    for (name, field), valid_keys in targets.items():
        references = group_by_key(
            (model.string(element, field), trademark_id)
            for trademark_id, row in register.current().items()
            for element in model.elements(row["doc"], name)
        )
        for foreign_key, trademark_ids in references.items():
            if foreign_key is not None and foreign_key not in valid_keys:
                yield f"/{name}/*/{field}", foreign_key, len(trademark_ids), len(
                    set(trademark_ids)
                ), min(trademark_ids)
