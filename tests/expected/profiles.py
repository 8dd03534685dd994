from collections import Counter
from itertools import product

from flatkin.queries.register import LINE_TABLES
from tests import model
from tests.expected import group_by_key


def collect_column_values(register):
    """Return the string values of each non-key column, grouped by (table, column)."""
    return group_by_key(
        ((record.table, name), model.text(value))
        for _, record in register.records()
        for name, value in record.own.items()
    )


def column_profile(register):
    n_records = Counter(record.table for _, record in register.records())
    for (table, name), values in collect_column_values(register).items():
        counts = Counter(values)
        lengths = list(map(len, values))
        most_common = min(counts.items(), key=lambda item: (-item[1], item[0]))
        yield table, name, n_records[table], len(values), len(counts), min(
            lengths
        ), max(lengths), *most_common


def list_length_profile(register):
    lengths_by_path = group_by_key(
        (model.path(steps), (len(value), row["line_id"]))
        for row in register.right()
        for steps, value in model.walk(row["doc"])
        if isinstance(value, list)
    )
    for path, occurrences in lengths_by_path.items():
        lengths = sorted(length for length, _ in occurrences)
        quantiles = [
            lengths[-(-len(lengths) * percentile // 100) - 1] for percentile in (50, 99)
        ]
        longest_list_line_id = min(
            line_id for length, line_id in occurrences if length == lengths[-1]
        )
        yield path, len(lengths), lengths.count(0), sum(lengths), *quantiles, lengths[
            -1
        ], longest_list_line_id


def find_candidate_keys(register, min_distinct):
    """Return value counts for columns with ``min_distinct`` or more distinct values, and which are candidate keys."""
    records = [
        record
        for table, feed in LINE_TABLES.items()
        for row in register.current(table).values()
        for record in model.records(row, feed)
    ]
    n_records = Counter(record.table for record in records)
    column_values = group_by_key(
        ((r.table, name), r.texts[name])
        for r in records
        for name in (r.own if r.steps else r.content)
    )
    value_counts = {
        column: Counter(values)
        for column, values in column_values.items()
        if len(set(values)) >= min_distinct
    }
    return value_counts, {
        column
        for column, counts in value_counts.items()
        if len(counts) == n_records[column[0]]
    }


def discover_foreign_keys(register, min_distinct=10, min_match_ratio=0.8):
    value_counts, candidate_keys = find_candidate_keys(register, min_distinct)
    for (column, counts), key in product(value_counts.items(), candidate_keys):
        matched = counts.keys() & value_counts[key].keys()
        if column != key and len(matched) / len(counts) >= min_match_ratio:
            yield *column, *key, len(counts), len(matched), counts.total() - sum(
                map(counts.get, matched)
            )
