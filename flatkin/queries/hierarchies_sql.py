"""DuckDB's recursive SQL for the chains and networks of :mod:`flatkin.queries.hierarchies`."""

from flatkin.queries.register_sql import (
    current,
    select_distinct_list_values,
    plain_string,
    string,
    top,
)

OWNER_GROUP_ROOTS = f"""
    WITH RECURSIVE
    owners AS (SELECT doc_id AS ans_id, {plain_string(top("parent_id"))} AS parent_id FROM {current("ans_lines")}),
    reached AS (
        SELECT ans_id, ans_id AS top_id, 0 AS depth, if(parent_id IS NULL, 'top', 'dangling') AS outcome
        FROM owners WHERE parent_id IS NULL OR parent_id NOT IN (SELECT ans_id FROM owners)
        UNION ALL
        SELECT owners.ans_id, top_id, depth + 1, outcome FROM owners JOIN reached ON owners.parent_id = reached.ans_id
    )
    SELECT ans_id, top_id, depth, coalesce(outcome, 'cycle') AS outcome,
           nullif(count(top_id) OVER (PARTITION BY top_id), 0) AS group_size
    FROM owners LEFT JOIN reached USING (ans_id)
"""

RELATED_MARK_FAMILIES = f"""
    WITH RECURSIVE marks AS {current("trademark_lines")},
    refs AS (FROM {select_distinct_list_values("marks", "related", "ref_id")} WHERE ref_id IN (SELECT doc_id FROM marks)),
    links AS (SELECT doc_id, ref_id FROM refs UNION SELECT ref_id, doc_id FROM refs),
    reached AS (
        SELECT doc_id, doc_id AS origin FROM marks
        UNION
        SELECT ref_id, origin FROM reached JOIN links USING (doc_id) WHERE origin < ref_id
    ),
    members AS (SELECT doc_id, min(origin) AS family_id FROM reached GROUP BY doc_id)
    SELECT doc_id AS trademark_id, family_id, count(*) OVER kin AS family_size,
           (count(DISTINCT {string(top("country"))}) OVER kin)::INT AS n_countries
    FROM members JOIN marks USING (doc_id)
    WINDOW kin AS (PARTITION BY family_id)
"""
