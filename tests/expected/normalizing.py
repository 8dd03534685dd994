import re
from dataclasses import replace

from flatkin.feed import Feed
from flatkin.queries.register import LINE_TABLES
from tests import model
from tests.expected import group_by_key
from tests.expected.shape import infer_column_type


def records_sql_view(register):
    return [(record.table, record.json) for _, record in register.records()]


def list_element_records(register):
    return [
        (record.table, record.json)
        for _, record in register.records()
        if record.is_element
    ]


def map_records(register):
    return [
        (record.table, record.json)
        for _, record in register.records()
        if not record.is_element
    ]


def stored_table_slice(register):
    return [
        (record.json,)
        for _, record in register.records("ans_lines")
        if record.table == "ans_ncl"
    ]


def run_job_requests(register):
    for request in register.rows("job_requests"):
        source, partition_count = (
            request["source_table"],
            request["partition_count"] or "",
        )
        is_complete = (
            request["root_table"] and request["id_field"] and request["out_folder"]
        )
        has_valid_count = (
            re.fullmatch("[0-9]+", partition_count) and 0 < int(partition_count) < 2**31
        )
        if not (
            is_complete
            and has_valid_count
            and source in ("trademark_lines", "ans_lines", "fee_lines")
        ):
            yield request["request_id"], "rejected", *[None] * 6
            continue
        feed = replace(
            LINE_TABLES[source],
            root_table=request["root_table"],
            id_field=request["id_field"],
        )
        classified = [model.classify_line(row, feed) for row in register.rows(source)]
        tables = [
            record.table
            for row in classified
            if row["state"] == "right"
            for record in model.records(row, feed)
        ]
        counts = [
            sum(row["state"] == state for row in classified)
            for state in ("right", "wrong", "blank")
        ]
        output_format = (
            "csv" if (request["out_format"] or "").lower() == "csv" else "json"
        )
        yield request["request_id"], "done", output_format, *counts, len(
            set(tables)
        ), len(tables)


def narrow_top_level_numbers(register):
    for row in register.right("fee_lines"):
        for name, value in row["doc"].items():
            raw = row["raw"][name]
            if model.bigint(value) is not None:
                yield row["line_id"], name, "integer", None, model.bigint(value), None
            elif model.kind(value) == "number":
                yield row["line_id"], name, "double", None, None, float(value.value)
            else:
                string_value = (
                    raw
                    if isinstance(raw, str)
                    else value if isinstance(value, str) and "s" in raw else ""
                )
                yield row["line_id"], name, "string", string_value, None, None


def records_parquet_by_table(register):
    groups = group_by_key(
        ((record.table, row["id"]), record.json) for row, record in register.records()
    )
    return [(*key, len(records), len(set(records))) for key, records in groups.items()]


def normalize_json_column(register):
    for event in register.rows("events"):
        doc = model.parse(event["props"])
        if isinstance(doc, dict):
            for record in model.records(
                {"id": str(event["event_id"]), "doc": doc}, Feed("event", "event_id")
            ):
                yield event["event_id"], record.table, record.json


def normalize_to_depth(register):
    for row, record in register.records("dossier_lines"):
        depth = len(record.names)
        nested = {
            name: value
            for name, value in record.entries.items()
            if isinstance(value, (dict, list))
        }
        if depth <= 2:
            content = (nested if depth == 2 else {}) | record.content
            yield row["line_id"], record.pointer, record.table, depth, model.canonical(
                content
            )


def typed_parquet_family(register):
    for table, records in group_by_key(
        (record.table, record) for _, record in register.records("ans_lines")
    ).items():
        for name, values in group_by_key(
            pair for record in records for pair in record.texts.items()
        ).items():
            data_type = infer_column_type(records, name, "ans_id").replace(
                "decimal(38,0)", "double"
            )
            stored_values = map(float, values) if data_type == "double" else values
            yield table, name, data_type, len(records), len(values), len(
                set(stored_values)
            )


def path_value_table(register):
    for row in register.right("dossier_lines"):
        for steps, value in model.walk(row["doc"]):
            if not (isinstance(value, (dict, list)) and value):
                location = model.pointer(steps), model.path(steps), len(steps)
                yield row["line_id"], *location, model.kind(value), model.text(value)


def dynamic_maps_to_rows(register):
    entries_by_path = group_by_key(
        (
            model.path(steps),
            (
                row["line_id"],
                row["id"],
                model.pointer(steps),
                name,
                model.canonical(child),
            ),
        )
        for row in register.right("dossier_lines")
        for steps, value in model.walk(row["doc"])
        if steps and isinstance(value, dict)
        for name, child in value.items()
    )
    return [
        entry
        for entries in entries_by_path.values()
        if len({entry[3] for entry in entries}) > 100
        for entry in entries
    ]


def read_exported_table(register):
    rows_by_table = group_by_key(
        (record.table, record.texts) for _, record in register.records()
    )
    for table in ("trademark", "trademark_localNcl", "trademark_assignee_address"):
        columns = {name for row in rows_by_table[table] for name in row}
        for row in rows_by_table[table]:
            row_json = model.canonical({name: row.get(name) for name in columns})
            yield from [("json", table, row_json), ("csv", table, row_json)]


def nested_parquet_table(register):
    def profile_field(steps, values):
        values = [value for value in values if value is not None]
        kinds = set(map(model.kind, values))
        children = {}
        distinct_values = None
        if kinds == {"map"} and any(values):
            data_type = "struct"
            children = group_by_key(
                field for value in values for field in value.items()
            )
        elif kinds == {"list"}:
            data_type = "array"
            children = {0: [element for value in values for element in value]}
        elif kinds == {"number"} and all(
            model.to_decimal(value, 38, 0) is not None for value in values
        ):
            data_type = (
                "decimal(38,0)" if None in map(model.bigint, values) else "bigint"
            )
            distinct_values = {value.value for value in values}
        elif kinds == {"number"}:
            data_type = "double"
            distinct_values = {float(value.value) for value in values}
        else:
            data_type = "boolean" if kinds == {"boolean"} else "string"
            distinct_values = {
                model.text(v) if model.kind(v) in model.SCALARS else model.canonical(v)
                for v in values
            }
        if steps and values:
            yield model.path(steps), data_type, len(values), distinct_values and len(
                distinct_values
            )
        for step, child_values in children.items():
            yield from profile_field((*steps, step), child_values)

    return profile_field((), [row["doc"] for row in register.right()])
