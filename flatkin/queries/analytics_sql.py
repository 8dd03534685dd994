"""DuckDB's SQL for the reports of :mod:`flatkin.queries.analytics`."""

from flatkin.queries.register_sql import (
    current,
    elements,
    cast_exact,
    explode_list,
    field,
    select_distinct_list_values,
    plain_string,
    string,
    top,
)

_MARKS_CTE = f"""marks AS (SELECT doc_id, doc, {string(top("country"))} AS country FROM {current("trademark_lines")})"""
_NCL_CTE = f"""ncl AS {select_distinct_list_values("marks", "ncl", "code")}"""

TRADEMARK_SUMMARY = f"""
    WITH {_MARKS_CTE}, {_NCL_CTE},
    codes AS (SELECT doc_id, string_agg(code, ',' ORDER BY code) AS codes FROM ncl GROUP BY doc_id),
    goods AS (
        SELECT doc_id, sum(len({elements(field("element", "goods"))})) AS n
        FROM {explode_list("marks", top("ncl"))} GROUP BY doc_id
    )
    SELECT doc_id AS trademark_id, country,
           {string(top("mark_name"))} AS mark_name,
           {string(field(top("trademark_source_id"), "serial"))} AS serial,
           {string(field("assignees[1]", "name"))} AS first_assignee,
           {string(field(field("assignees[1]", "address"), "city"))} AS first_city,
           len(assignees)::INT AS n_assignees,
           len({elements(top("representative"))})::INT AS n_representatives,
           coalesce(goods.n, 0)::INT AS n_goods,
           coalesce(codes.codes, '') AS ncl_codes
    FROM (SELECT *, {elements(top("assignee"))} AS assignees FROM marks)
    LEFT JOIN codes USING (doc_id) LEFT JOIN goods USING (doc_id)
"""

OWNER_PORTFOLIO = f"""
    WITH {_MARKS_CTE}, {_NCL_CTE},
    owners AS (SELECT doc_id AS ans_id, {plain_string(top("name"))} AS name FROM {current("ans_lines")})
    SELECT ans_id, name, count(DISTINCT doc_id) AS n_trademarks,
           count(DISTINCT doc_id) FILTER ({string(top("status"))} = 'registered') AS n_registered,
           count(DISTINCT country)::INT AS n_countries, count(DISTINCT code)::INT AS n_classes
    FROM owners LEFT JOIN {select_distinct_list_values("marks", "assignee", "ans_id")} USING (ans_id)
    LEFT JOIN marks USING (doc_id) LEFT JOIN ncl USING (doc_id)
    GROUP BY ans_id, name
"""

CLASS_FILING_TOTALS = f"""
    WITH {_MARKS_CTE}, {_NCL_CTE},
    dated AS (
        SELECT doc_id, country, {cast_exact(top("application_date"), "BIGINT")} AS filed,
               CASE WHEN filed BETWEEN 10000000 AND 99999999
                    THEN year(try_strptime(filed::VARCHAR, '%Y%m%d'))::INT END AS filing_year
        FROM marks
    )
    SELECT (3 - grouping(country) - grouping(code) - grouping(filing_year))::INT AS level,
           country, code AS ncl_code, filing_year, count(DISTINCT doc_id) AS n_trademarks
    FROM dated LEFT JOIN ncl USING (doc_id)
    GROUP BY ROLLUP (country, code, filing_year)
    HAVING count(*) > 0
"""

CLASS_CONCORDANCE = f"""
    WITH {_MARKS_CTE}, {_NCL_CTE}, uscl AS {select_distinct_list_values("marks", "uscl", "code")},
    shared AS (SELECT doc_id, uscl.code AS uscl_code, ncl.code AS ncl_code FROM uscl JOIN ncl USING (doc_id)),
    pairs AS (SELECT uscl_code, ncl_code, count(*) AS n_trademarks FROM shared GROUP BY ALL),
    totals AS (SELECT uscl_code, count(DISTINCT doc_id) AS total FROM shared GROUP BY ALL)
    SELECT uscl_code, ncl_code, n_trademarks, n_trademarks / total AS share,
           row_number() OVER (PARTITION BY uscl_code ORDER BY n_trademarks DESC, ncl_code) = 1 AS is_best
    FROM pairs JOIN totals USING (uscl_code)
"""

TOP_REPRESENTATIVES_PER_COUNTRY = f"""
    WITH {_MARKS_CTE},
    totals AS (
        SELECT country, {string(field("element", "licence"))} AS licence,
               count(DISTINCT doc_id) AS n_trademarks, min({string(field("element", "name"))}) AS name
        FROM {explode_list("marks", top("representative"))} GROUP BY ALL
    )
    SELECT country, row_number() OVER (PARTITION BY country ORDER BY n_trademarks DESC, licence)::INT AS place,
           licence, n_trademarks, name
    FROM totals WHERE country IS NOT NULL AND licence IS NOT NULL
    QUALIFY place <= 5
"""
