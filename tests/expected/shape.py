from collections import Counter
from datetime import timedelta

from flatkin.queries.register import LINE_TABLES
from tests import model
from tests.expected import group_by_key


def _group_records_by_table(register):
    return group_by_key(
        (record.table, (row, record)) for row, record in register.records()
    ).items()


def table_catalog(register):
    for table, entries in _group_records_by_table(register):
        n_elements = sum(record.is_element for _, record in entries)
        distinct_counts = [
            len({row[column] for row, _ in entries}) for column in ("line_id", "id")
        ]
        yield table, len(entries), n_elements, len(
            entries
        ) - n_elements, *distinct_counts


def preview_tables(register):
    for table, entries in _group_records_by_table(register):
        for rank, sample in enumerate(
            sorted((row["line_id"], record.json) for row, record in entries)[:2], 1
        ):
            yield table, rank, *sample


def infer_column_type(records, name, id_field):
    if any(name in record.keys for record in records):
        return "string" if name == id_field else "int"
    values = [record.own[name] for record in records if name in record.own]
    type_checks = {
        "bigint": lambda value: model.bigint(value) is not None,
        "decimal(38,0)": lambda value: model.to_decimal(value, 38, 0) is not None,
        "double": lambda value: model.kind(value) == "number",
        "boolean": lambda value: model.kind(value) == "boolean",
    }
    return next(
        (
            data_type
            for data_type, check in type_checks.items()
            if all(map(check, values))
        ),
        "string",
    )


def infer_family_schema(register):
    for table, entries in _group_records_by_table(register):
        records = [record for _, record in entries]
        n_non_null = Counter(name for record in records for name in record.content)
        for position, name in enumerate(sorted(n_non_null)):
            is_key = any(name in record.keys for record in records)
            yield table, name, position, infer_column_type(
                records, name, "trademark_id"
            ), is_key, n_non_null[name] < len(records)


def top_level_key_union(register):
    for table in LINE_TABLES:
        for name, values in group_by_key(
            pair for row in register.right(table) for pair in row["doc"].items()
        ).items():
            yield table, name, len(values), sum(value is None for value in values)


def table_name_clashes(register):
    line_ids_by_path = group_by_key(
        ((record.table, model.pointer(record.names)), row["line_id"])
        for row, record in register.records("dossier_lines")
    )
    n_paths = Counter(table for table, _ in line_ids_by_path)
    return [
        (*key, len(ids), len(set(ids)), min(ids))
        for key, ids in line_ids_by_path.items()
        if n_paths[key[0]] > 1
    ]


def type_conflict_report(register):
    values = (
        pair
        for row in register.right("dossier_lines")
        for pair in model.walk(row["doc"])
    )
    for path, kinds in group_by_key(
        (model.path(steps), model.kind(value)) for steps, value in values
    ).items():
        if len(set(kinds) - {"null"}) > 1:
            counts = map(
                kinds.count, ["string", "number", "boolean", "map", "list", "null"]
            )
            yield path, *counts, "map" in kinds or "list" in kinds


def case_variant_names(register):
    for table in ("trademark_lines", "dossier_lines"):
        occurrences_by_field = group_by_key(
            (
                (model.path(steps), name.lower()),
                (name, sum(other.lower() == name.lower() for other in value) > 1),
            )
            for row in register.right(table)
            for steps, value in model.walk(row["doc"])
            if isinstance(value, dict)
            for name in value
        )
        for (path, lowercase_name), occurrences in occurrences_by_field.items():
            variants = group_by_key(occurrences)
            most_common = min(variants, key=lambda name: (-len(variants[name]), name))
            for name, collision_flags in variants.items() if len(variants) > 1 else ():
                yield table, path, name, lowercase_name, len(collision_flags), sum(
                    collision_flags
                ), name == most_common


def schema_drift_by_week(register):
    def get_week_start(row):
        return row["exported_at"].date() - timedelta(days=row["exported_at"].weekday())

    all_weeks = set(map(get_week_start, register.right()))
    weeks_by_field = group_by_key(
        (field, get_week_start(row))
        for row in register.right()
        for field in model.layout(row["doc"])
    )
    for field, weeks in weeks_by_field.items():
        first, last = min(weeks), max(weeks)
        yield *field, first, last, len(set(weeks)), len(weeks), first > min(
            all_weeks
        ), last < max(all_weeks)
