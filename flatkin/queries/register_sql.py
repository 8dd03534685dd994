"""DuckDB SQL for the register's lines and documents, used to cross-check queries against a second engine.

DuckDB keeps the first occurrence of a duplicate JSON key and parses unquoted decimals as doubles, so the SQL in the
``*_sql`` modules is only valid for feeds where the keys it reads are unique and unquoted numbers fit in a double.
"""

from flatkin.feed import Feed
from flatkin.queries.register import LINE_TABLES

_NUMBER_PATTERN = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?"
_STRING_PATTERN = r'"([^"\\]|\\.)*"'


def payload(value: str, tag: str) -> str:
    """Return SQL that extracts a tagged value's payload if ``tag`` is its only key."""
    return f"(CASE WHEN len(json_keys({value})) = 1 THEN {value} -> '{tag}' END)"


def field(value: str, name: str) -> str:
    """Return SQL that extracts a field from a tagged map."""
    return f"({payload(value, 'm')} -> '{name}')"


def elements(value: str) -> str:
    """Return SQL that extracts the elements of a tagged list, or an empty list for other types."""
    return f"coalesce(json_extract({payload(value, 'l')}, '$[*]'), [])"


def number(value: str) -> str:
    """Return SQL that extracts a tagged number as a string."""
    return f"""nullif(regexp_extract({value}, '^{{"n":"?({_NUMBER_PATTERN})"?}}$', 1), '')"""


def cast_exact(value: str, data_type: str) -> str:
    """Return SQL that casts a tagged number to ``data_type``, yielding null if the cast is lossy."""
    text = number(value)
    return f"(CASE WHEN try_cast({text} AS {data_type})::VARCHAR::DOUBLE = {text}::DOUBLE THEN {text}::{data_type} END)"


def string(value: str) -> str:
    """Return SQL that extracts a tagged scalar as a string."""
    scalar_pattern = rf'\{{"([sb]":{_STRING_PATTERN}|n":({_NUMBER_PATTERN}|"{_NUMBER_PATTERN}")|bool":(true|false))\}}'
    return f"(CASE WHEN regexp_full_match({value}, '{scalar_pattern}') THEN ({value} ->> '$.*')[1] END)"


def plain_string(value: str) -> str:
    """Return SQL that extracts an untagged scalar as a string."""
    return f"(CASE WHEN json_type({value}) NOT IN ('OBJECT', 'ARRAY') THEN {value} ->> '$' END)"


def judged(table: str, feed: Feed) -> str:
    """Return SQL that parses and validates a table's lines, adding ``doc``, ``doc_id`` and ``line_state``.

    DuckDB accepts trailing commas and NaN, so these are rejected explicitly.
    """
    prefix = feed.envelope.prefix
    suffix = feed.envelope.suffix
    raw_id = f"(doc -> '{feed.id_field}')"
    if feed.tagged:
        doc_id = f"CASE WHEN json_type({payload(raw_id, 's')}) = 'VARCHAR' THEN {raw_id} ->> 's' END"
    else:
        doc_id = f"CASE WHEN json_type({raw_id}) <> 'BOOLEAN' THEN {plain_string(raw_id)} END"
    return rf"""(
        WITH cores AS (
            SELECT *, substr(raw_line, {prefix + 1}, greatest(length(raw_line) - {prefix + suffix}, 0)) AS core
            FROM {table}
        ), parsed AS (
            SELECT *, CASE WHEN json_valid(core) AND regexp_matches(core, '^\s*\{{')
                            AND NOT regexp_matches(regexp_replace(core, '{_STRING_PATTERN}', '0', 'g'), '(?i),\s*[]}}]|nan|inf')
                           THEN core::JSON END AS doc
            FROM cores
        )
        SELECT *, {doc_id} AS doc_id,
               CASE WHEN doc_id IS NOT NULL THEN 'right'
                    WHEN regexp_matches(raw_line, '[^\x00-\x20]') THEN 'wrong' ELSE 'blank' END AS line_state
        FROM parsed
    )"""


def documents(table: str) -> str:
    """Return SQL that selects the valid documents from a line table."""
    lines = judged(table, LINE_TABLES[table])
    return f"(SELECT line_id, exported_at, doc_id, doc FROM {lines} WHERE doc_id IS NOT NULL)"


def current(table: str) -> str:
    """Return SQL that selects the latest version of each document in a line table."""
    return f"(SELECT DISTINCT ON (doc_id) * FROM {documents(table)} ORDER BY exported_at DESC, line_id DESC)"


def top(name: str) -> str:
    """Return SQL that extracts a top-level field from ``doc``."""
    return f"(doc -> '{name}')"


def explode_list(
    relation: str,
    value: str,
    position_alias: str = "position",
    element_alias: str = "element",
) -> str:
    """Return SQL that explodes a tagged list into one row per element, with its zero-based position."""
    return f"""(
        SELECT * EXCLUDE (cells), (generate_subscripts(cells, 1) - 1)::INT AS "{position_alias}", unnest(cells) AS {element_alias}
        FROM (SELECT *, {elements(value)} AS cells FROM {relation})
    )"""


def select_distinct_list_values(relation: str, list_name: str, field_name: str) -> str:
    """Return SQL that selects, per ``doc_id``, the distinct non-null values of a field in a top-level list."""
    select_clause = f"SELECT DISTINCT doc_id, {string(field('element', field_name))} AS {field_name}"
    return f"(FROM ({select_clause} FROM {explode_list(relation, top(list_name))}) WHERE {field_name} IS NOT NULL)"
