from flatkin.queries.register import OWNERS
from tests import model


def unwrap_plain_documents(register):
    return [
        (row["line_id"], row["id"], model.canonical(row["doc"]))
        for row in register.right()
    ]


def extract_named_list(register):
    return [
        (row["line_id"], row["id"], position, model.canonical(element))
        for row in register.right("ans_lines")
        for position, element in enumerate(model.elements(row["doc"], "ncl"))
        if isinstance(element, dict)
    ]


def extract_named_map(register):
    for row in register.right("ans_lines"):
        address = row["doc"].get("address")
        yield row["line_id"], row["id"], (
            model.canonical(address) if isinstance(address, dict) else ""
        )


def _to_foreign_key(value):
    return value.get("uuid") if isinstance(value, dict) else value


def lists_to_keys(register):
    for row in register.right("ans_lines"):
        lists = {
            name: value for name, value in row["doc"].items() if isinstance(value, list)
        }
        replaced = {
            name: list(map(_to_foreign_key, value)) for name, value in lists.items()
        }
        n_replaced = sum(
            isinstance(element, dict) for value in lists.values() for element in value
        )
        yield row["line_id"], model.canonical(row["doc"] | replaced), n_replaced


def maps_to_keys(register):
    for row in register.right("ans_lines"):
        address_replaced = {
            name: _to_foreign_key(value) if name == "address" else value
            for name, value in row["doc"].items()
        }
        all_replaced = {
            name: _to_foreign_key(value) for name, value in row["doc"].items()
        }
        yield row["line_id"], model.canonical(address_replaced), model.canonical(
            all_replaced
        )


def array_text_to_rows(register):
    for row in register.rows("archive_records"):
        value = model.parse(row["raw_json"])
        for position, element in (
            [(None, value)]
            if isinstance(value, dict)
            else enumerate(model.elements(value))
        ):
            yield row["record_id"], row["child_table"], position, model.canonical(
                element
            )


def _filter_fields(fields, key_columns):
    filtered = {}
    for name, value in fields.items():
        if name in key_columns or value is None or value == []:
            continue
        if isinstance(value, list):
            value = [
                _filter_element(element, key_columns | {f"{name}_row"})
                for element in value
            ]
        filtered[name] = (
            _filter_fields(value, key_columns) if isinstance(value, dict) else value
        )
    return filtered


def _filter_element(value, key_columns):
    if model.kind(value) in model.SCALARS:
        return value
    filtered = _filter_fields(
        value if isinstance(value, dict) else {"elem": value}, key_columns
    )
    if len(filtered) == 1:
        [(name, field_value)] = filtered.items()
        if name == (
            "elem"
            if isinstance(field_value, list)
            else f"{model.kind(field_value)}_field"
        ):
            return field_value
    return filtered


def renest_documents(register):
    for owner_id, row in register.current("ans_lines").items():
        document = _filter_fields(row["doc"], {"ans_id"}) | {"ans_id": owner_id}
        yield owner_id, model.canonical(document), len(model.records(row, OWNERS))


def tag_plain_documents(register):
    def add_type_tags(value):
        match model.kind(value):
            case "map":
                return {
                    "m": {name: add_type_tags(child) for name, child in value.items()}
                }
            case "list":
                return {"l": list(map(add_type_tags, value))}
            case "number":
                return {"n": value.plain}
            case "null":
                return {"null": True}
        return {"s" if isinstance(value, str) else "bool": value}

    for table, id_field in {
        "ans_lines": "ans_id",
        "dossier_lines": "dossier_id",
    }.items():
        for key, row in register.current(table).items():
            yield table, key, model.canonical(
                add_type_tags(row["doc"] | {id_field: key})["m"]
            )
