"""DuckDB's SQL for the checks in :mod:`flatkin.queries.quality` that need no descent."""

from flatkin.queries.register import LINE_TABLES, TRADEMARKS
from flatkin.queries.register_sql import (
    current,
    explode_list,
    field,
    judged,
    string,
    top,
)
from flatkin.sources.lines import LINE_STATES

_STATE_COUNTS_SQL = ", ".join(
    f"count(*) FILTER (line_state = '{state}') AS n_{state}" for state in LINE_STATES
)

LINE_STATE_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS source_table, file_name, count(*) AS n_lines, {_STATE_COUNTS_SQL} "
    f"FROM {judged(table, feed)} GROUP BY file_name"
    for table, feed in LINE_TABLES.items()
)

QUARANTINE_WRONG_LINES = rf"""
    SELECT line_id, file_name, raw_line,
           CASE WHEN length(raw_line) < 36 THEN 'too_short'
                WHEN doc IS NULL THEN 'not_object' ELSE 'no_id' END AS reason,
           regexp_extract_all(raw_line, '"trademark_id":\{{"s":"([^"]*)"', 1)[1] AS id_hint
    FROM {judged("trademark_lines", TRADEMARKS)}
    WHERE line_state = 'wrong'
"""

_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT doc_id, '/{name}/*/{key}' AS path, {string(field('element', key))} AS ref_text "
    f"FROM {explode_list('marks', top(name))}"
    for name, key in {
        "assignee": "ans_id",
        "related": "ref_id",
        "ncl": "code",
        "uscl": "code",
        "vcl": "code",
    }.items()
)

UNRESOLVED_REFERENCES = f"""
    WITH marks AS {current("trademark_lines")}, uses AS ({_REFERENCES_SQL}), targets AS (
        SELECT '/assignee/*/ans_id' AS path, doc_id AS ref_text FROM {current("ans_lines")}
        UNION ALL SELECT '/related/*/ref_id', doc_id FROM marks
        UNION ALL SELECT '/' || scheme || '/*/code', code FROM class_codes
    )
    SELECT path, ref_text, count(*) AS n_uses, count(DISTINCT doc_id) AS n_trademarks, min(doc_id) AS first_trademark_id
    FROM uses ANTI JOIN targets USING (path, ref_text)
    WHERE ref_text IS NOT NULL
    GROUP BY path, ref_text
"""
