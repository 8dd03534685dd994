from collections import Counter
from itertools import pairwise

from flatkin.queries.register import TRADEMARKS
from tests import model
from tests.expected import group_by_key


def extract_records(row):
    """Return the records of an export line or change event, or an empty list for a REMOVE event or None."""
    return (
        []
        if row is None or row.get("change_kind") == "REMOVE"
        else model.records(row, TRADEMARKS)
    )


def _to_stored_records(rows):
    return [
        (record.table, row["id"], record.json)
        for row in rows
        for record in extract_records(row)
    ]


def _applicable_changes(register):
    current = register.current()
    latest_changes = {row["id"]: row for row in register.changes}
    return {
        trademark_id: row
        for trademark_id, row in latest_changes.items()
        if trademark_id not in current
        or row["changed_at"] >= current[trademark_id]["exported_at"]
    }


def _histories_by_id(register):
    versions = [
        row | {"doc": None} if row["change_kind"] == "REMOVE" else row
        for row in register.changes
    ]
    return group_by_key((row["id"], row) for row in versions)


def current_family_snapshot(register):
    return _to_stored_records(register.current().values())


def merge_changes_into_family(register):
    return _to_stored_records(
        (register.current() | _applicable_changes(register)).values()
    )


def append_with_schema_evolution(register):
    n_rows = Counter(record.table for _, record in register.records())
    months_by_column = group_by_key(
        ((record.table, name), row["exported_at"].date().replace(day=1))
        for row, record in register.records()
        for name in record.content
    )
    return [
        (*key, min(months), max(months), len(months), n_rows[key[0]])
        for key, months in months_by_column.items()
    ]


def record_level_diff(register):
    current = register.current()
    for trademark_id, change in _applicable_changes(register).items():
        old, new = (
            {(r.table, r.pointer): r.json for r in extract_records(row)}
            for row in (current.get(trademark_id), change)
        )
        for key in old | new:
            if old.get(key) != new.get(key):
                action = (
                    "insert"
                    if key not in old
                    else "delete" if key not in new else "update"
                )
                yield trademark_id, *key, action, old.get(key), new.get(key)


def field_change_log(register):
    for trademark_id, history in _histories_by_id(register).items():
        for pair in pairwise(history):
            old, new = (
                {
                    model.pointer(steps): model.text(v)
                    for steps, v in model.walk(row["doc"])
                }
                for row in pair
            )
            for pointer in old | new:
                if old.get(pointer) != new.get(pointer):
                    yield pair[1]["change_id"], trademark_id, pointer, old.get(
                        pointer
                    ), new.get(pointer)


def assignee_history(register):
    for trademark_id, history in _histories_by_id(register).items():
        start_by_owner = {}
        for change in history:
            owner_ids = {
                model.string(entry, "ans_id")
                for entry in model.elements(change["doc"], "assignee")
            } - {None}
            for owner_id in start_by_owner.keys() - owner_ids:
                start_change = start_by_owner.pop(owner_id)
                interval = start_change["changed_at"], change["changed_at"]
                yield trademark_id, owner_id, start_change["change_id"], change[
                    "change_id"
                ], *interval
            start_by_owner = dict.fromkeys(owner_ids, change) | start_by_owner
        for owner_id, start_change in start_by_owner.items():
            yield trademark_id, owner_id, start_change["change_id"], None, start_change[
                "changed_at"
            ], None


def compact_family(register):
    latest_rows = (register.current() | _applicable_changes(register)).values()
    return [
        (r.table, row["id"], row.get("change_id"), r.json)
        for row in latest_rows
        for r in extract_records(row)
    ]
