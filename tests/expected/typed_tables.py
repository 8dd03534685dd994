from tests import model
from tests.model import bigint, to_decimal, elements, field, string


def _get_keyed_documents(register):
    return [((row["line_id"], row["id"]), row["doc"]) for row in register.right()]


def _get_value_if_type(value, kind):
    return value if model.kind(value) == kind else None


def typed_root_table(register):
    for keys, doc in _get_keyed_documents(register):
        strings = [string(doc, name) for name in ("country", "mark_name", "status")]
        decimals = to_decimal(doc.get("fee"), 18, 2), to_decimal(
            doc.get("image_no"), 38, 0
        )
        numbers = bigint(doc.get("application_date")), *decimals
        yield *keys, *strings, *numbers, _get_value_if_type(
            doc.get("figurative"), "boolean"
        )


def typed_map_child(register):
    for keys, doc in _get_keyed_documents(register):
        source = doc.get("trademark_source_id")
        if isinstance(source, dict):
            yield *keys, string(source, "registry"), string(source, "serial"), bigint(
                source.get("batch")
            )


def typed_list_child(register):
    for keys, doc in _get_keyed_documents(register):
        for index, entry in enumerate(elements(doc, "assignee")):
            yield *keys, index, string(entry, "ans_id"), string(
                entry, "name"
            ), to_decimal(field(entry, "share"), 9, 2)


def typed_scalar_list(register):
    for keys, doc in _get_keyed_documents(register):
        for name in ("keywords", "colors", "renewal_years"):
            for index, element in enumerate(elements(doc, name)):
                yield *keys, name, index, _get_value_if_type(
                    element, "string"
                ), to_decimal(element, 38, 10)


def typed_nested_list(register):
    for keys, doc in _get_keyed_documents(register):
        for outer_index, entry in enumerate(elements(doc, "ncl")):
            for inner_index, item in enumerate(elements(entry, "goods")):
                yield *keys, outer_index, inner_index, _get_value_if_type(
                    item, "string"
                )


def typed_map_in_list(register):
    for keys, doc in _get_keyed_documents(register):
        for index, entry in enumerate(elements(doc, "assignee")):
            if isinstance(field(entry, "address"), dict):
                yield *keys, index, *[
                    string(entry, "address", name)
                    for name in ("city", "country", "postcode")
                ]


def typed_list_of_lists(register):
    for keys, doc in _get_keyed_documents(register):
        for outer_index, points in enumerate(elements(doc, "outline")):
            for inner_index, point in enumerate(elements(points)):
                yield *keys, outer_index, inner_index, bigint(point)
