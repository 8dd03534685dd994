"""DuckDB's SQL for the tables of :mod:`flatkin.queries.typed_tables`."""

from flatkin.queries.register_sql import (
    documents,
    cast_exact,
    explode_list,
    field,
    payload,
    string,
    top,
)

_MARKS_SQL = documents("trademark_lines")
_ASSIGNEES = explode_list(_MARKS_SQL, top("assignee"), "assignee_row")

TYPED_ROOT_TABLE = f"""
    SELECT line_id, doc_id AS trademark_id,
           {string(top("country"))} AS country,
           {string(top("mark_name"))} AS mark_name,
           {string(top("status"))} AS status,
           {cast_exact(top("application_date"), "BIGINT")} AS application_date,
           {cast_exact(top("fee"), "DECIMAL(18,2)")} AS fee,
           {cast_exact(top("image_no"), "DECIMAL(38,0)")} AS image_no,
           CASE {payload(top("figurative"), "bool")}::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END
               AS figurative
    FROM {_MARKS_SQL}
"""

TYPED_MAP_CHILD = f"""
    SELECT line_id, doc_id AS trademark_id,
           {string(field("source", "registry"))} AS registry,
           {string(field("source", "serial"))} AS serial,
           {cast_exact(field("source", "batch"), "BIGINT")} AS batch
    FROM (SELECT *, {top("trademark_source_id")} AS source FROM {_MARKS_SQL})
    WHERE json_type({payload("source", "m")}) = 'OBJECT'
"""

TYPED_LIST_CHILD = f"""
    SELECT line_id, doc_id AS trademark_id, assignee_row,
           {string(field("element", "ans_id"))} AS ans_id,
           {string(field("element", "name"))} AS name,
           {cast_exact(field("element", "share"), "DECIMAL(9,2)")} AS share
    FROM {_ASSIGNEES}
"""

TYPED_NESTED_LIST = f"""
    SELECT line_id, doc_id AS trademark_id, ncl_row, goods_row,
           CASE WHEN json_keys(good)[1] IN ('s', 'b') THEN {string("good")} END AS string_field
    FROM {explode_list(explode_list(_MARKS_SQL, top("ncl"), "ncl_row"), field("element", "goods"), "goods_row", "good")}
"""

TYPED_MAP_IN_LIST = f"""
    SELECT line_id, doc_id AS trademark_id, assignee_row,
           {string(field("address", "city"))} AS city,
           {string(field("address", "country"))} AS country,
           {string(field("address", "postcode"))} AS postcode
    FROM (SELECT *, {field("element", "address")} AS address FROM {_ASSIGNEES})
    WHERE json_type({payload("address", "m")}) = 'OBJECT'
"""

TYPED_LIST_OF_LISTS = f"""
    SELECT line_id, doc_id AS trademark_id, outline_row, elem_row, {cast_exact("point", "BIGINT")} AS number_field
    FROM {explode_list(explode_list(_MARKS_SQL, top("outline"), "outline_row"), "element", "elem_row", "point")}
"""
