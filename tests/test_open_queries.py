"""Invariant and error-bound tests for queries with no exact expected output, such as generated keys and estimates."""

import re
from collections import Counter
from math import sqrt

from flatkin.queries import nested, normalizing, profiles, shape
from flatkin.queries.register import TRADEMARKS
from flatkin.sinks.text import read_json
from tests import model
from tests.expected import group_by_key
from tests.expected.profiles import (
    find_candidate_keys,
    discover_foreign_keys,
    collect_column_values,
)
from tests.support import assert_same_rows, collect_rows


def assert_unique_hex_keys(keys):
    assert len(set(keys)) == len(keys)
    assert all(re.fullmatch("[0-9a-f]{32}", key) for key in keys)


def with_rowid(value, rowid):
    if isinstance(value, dict):
        return {
            name: with_rowid(child, rowid)
            for name, child in value.items()
            if name != "uuid"
        } | {"rowid": rowid}
    return (
        [with_rowid(child, rowid) for child in value]
        if isinstance(value, list)
        else value
    )


def add_rowids_without_uuids(doc):
    return {
        name: with_rowid(value, model.string(doc, "country"))
        for name, value in doc.items()
    }


def test_nested_maps_get_rowids_and_unique_uuids(spark, register):
    lines_by_id = {row["line_id"]: row for row in register.right()}
    all_uuids = []
    rows = nested.unwrap_stamped_documents(spark, register.folder).collect()
    assert sorted(row.line_id for row in rows) == sorted(lines_by_id)
    for row in rows:
        line, doc = lines_by_id[row.line_id], model.parse(row.stamped)
        assert (row.trademark_id, row.stamped) == (line["id"], model.canonical(doc))
        uuids = [
            value.pop("uuid")
            for path, value in list(model.walk(doc))
            if path and isinstance(value, dict)
        ]
        assert (
            row.without_uuids
            == model.canonical(doc)
            == model.canonical(add_rowids_without_uuids(line["doc"]))
        )
        assert row.n_uuids == len(uuids)
        all_uuids += uuids
    assert_unique_hex_keys(all_uuids)


def test_split_entities_are_referenced_by_main_entity_set(spark, register):
    expected = []
    for row in register.right():
        doc = add_rowids_without_uuids(row["doc"])
        entries = [
            (name, *entry)
            for name in nested.ENTITY_LISTS
            for entry in enumerate(model.elements(doc, name))
        ]
        for name, position, value in [
            *entries,
            ("trademark_source_id", 0, doc.get("trademark_source_id")),
        ]:
            if isinstance(value, dict):
                expected.append(
                    (row["line_id"], row["id"], name, position, model.canonical(value))
                )
    entities_df = nested.split_entities(spark, register.folder)
    assert_same_rows(entities_df.drop("uuid"), expected)
    assert_unique_hex_keys([row.uuid for row in entities_df.collect()])


def test_shared_entities_are_deduplicated_with_unique_keys(spark, register):
    references = group_by_key(
        (model.canonical(entry), doc_id)
        for doc_id, row in register.current().items()
        for entry in model.elements(row["doc"], "representative")
        if isinstance(entry, dict)
    )
    entities_df = nested.shared_entity_table(spark, register.folder)
    assert_same_rows(
        entities_df.drop("entity_key"),
        [(text, len(ids), len(set(ids))) for text, ids in references.items()],
    )
    assert len({row.entity_key for row in entities_df.collect()} - {None}) == len(
        references
    )


def test_adjacency_keys_link_each_record_to_its_parent(spark, register, tmp_path):
    expected = [
        (
            row["line_id"],
            record.pointer,
            record.table,
            model.pointer(record.parent),
            model.canonical(record.own),
        )
        for row in register.right()
        for record in model.records(row, TRADEMARKS, keyed=False)[1:]
    ]
    records_df = normalizing.normalize_adjacency_keys(
        spark, register.folder, output=str(tmp_path / "out")
    )
    assert_same_rows(records_df.drop("row_id", "pid"), expected)
    rows = records_df.collect()
    assert_unique_hex_keys([row.row_id for row in rows])
    keys = {(row["line_id"], ""): row["id"] for row in register.right()}
    keys |= {(row.line_id, row.pointer): row.row_id for row in rows}
    assert all(row.pid == keys[row.line_id, row.parent_pointer] for row in rows)

    roots = [
        ("trademark", model.records(row, TRADEMARKS, keyed=False)[0].own)
        for row in register.right()
    ]
    children = [
        (
            row.table_name,
            model.parse(row.fields) | {"row_id": row.row_id, "pid": row.pid},
        )
        for row in rows
    ]
    written = [
        (table, model.parse(line))
        for table, line in read_json(spark, str(tmp_path / "out")).collect()
    ]
    actual_counts, expected_counts = (
        Counter((t, model.canonical(fields)) for t, fields in records)
        for records in (written, roots + children)
    )
    assert actual_counts == expected_counts


def test_depth_limited_output_matches_returned_records(spark, built_register, tmp_path):
    records_df = normalizing.normalize_to_depth(
        spark, built_register.folder, output=str(tmp_path / "out")
    )
    assert_same_rows(
        read_json(spark, str(tmp_path / "out")),
        collect_rows(records_df.select("table_name", "record")),
    )


def test_candidate_keys_are_written_and_thresholds_are_configurable(
    spark, built_register, without_broadcasts, tmp_path
):
    foreign_keys_df = profiles.discover_foreign_keys(
        spark, built_register.folder, 2, 0.5, str(tmp_path / "keys")
    )
    assert_same_rows(foreign_keys_df, discover_foreign_keys(built_register, 2, 0.5))
    candidate_keys_df = spark.read.parquet(str(tmp_path / "keys")).drop("n_records")
    assert_same_rows(candidate_keys_df, find_candidate_keys(built_register, 2)[1])


def test_table_files_are_balanced(spark, register):
    rows = normalizing.balanced_table_files(spark, register.folder).collect()
    assert {row.table_name: row.n_records for row in rows} == Counter(
        record.table for _, record in register.records()
    )
    assert all(
        1 <= row.n_files <= 8 and row.largest_file <= 1.25 * row.n_records / 8 + 100
        for row in rows
    )


def test_approx_cardinalities_are_within_tolerance(spark, register):
    records = [record for _, record in register.records()]
    by_column = group_by_key(
        ((record.table, name), text)
        for record in records
        for name, text in record.texts.items()
    )
    rows = profiles.approx_column_cardinality(spark, register.folder).collect()
    assert {row[:2]: row.n_values for row in rows} == {
        column: len(values) for column, values in by_column.items()
    }
    for row in rows:
        exact = len(set(by_column[row[:2]]))
        assert row.approx_distinct >= 1 and abs(row.approx_distinct - exact) <= max(
            0.05 * exact, 2
        )


def test_approx_record_size_quantiles_are_within_tolerance(spark, register):
    by_table = group_by_key(
        (record.table, len(record.json.encode())) for _, record in register.records()
    )
    rows = profiles.approx_record_size_quantiles(spark, register.folder).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (name, len(s), sum(s), max(s)) for name, s in by_table.items()
    )
    for row in rows:
        sizes = by_table[row.table_name]
        for percentile, estimate in zip((50, 90, 99), row[4:]):
            assert estimate in sizes
            assert 100 * sum(size <= estimate for size in sizes) >= (
                percentile - 0.5
            ) * len(sizes)
            assert 100 * sum(size < estimate for size in sizes) <= (
                percentile + 0.5
            ) * len(sizes)


def test_approx_frequent_values_are_within_tolerance(spark, register):
    counts = {
        column: Counter(values)
        for column, values in collect_column_values(register).items()
    }
    rows = profiles.approx_frequent_values(spark, register.folder).collect()
    frequent = {
        (*column, text)
        for column, c in counts.items()
        for text, n in c.most_common(20)
        if 20 * n >= c.total()
    }
    assert frequent <= {row[:3] for row in rows}
    for row in rows:
        exact = counts[row[:2]][row.value_text]
        assert row.n_values == counts[row[:2]].total()
        assert (
            exact >= 0.04 * row.n_values
            and abs(row.approx_count - exact) <= 0.01 * row.n_values
        )


def test_sampled_schema_is_deterministic_and_within_tolerance(spark, register):
    exact = Counter(
        pair for row in register.right() for pair in model.layout(row["doc"])
    )
    sample = collect_rows(shape.sampled_schema_discovery(spark, register.folder))
    assert (
        {pair for pair, n in exact.items() if n >= 200}
        <= {row[:2] for row in sample}
        <= set(exact)
    )
    assert all(
        row[3] == 10 * row[2]
        and abs(row[3] - exact[row[:2]]) <= 20 * sqrt(exact[row[:2]])
        for row in sample
    )
    assert_same_rows(shape.sampled_schema_discovery(spark, register.folder), sample)
    full_schema_df = shape.sampled_schema_discovery(
        spark, register.folder, probability=1
    )
    assert_same_rows(full_schema_df, [(*pair, n, n) for pair, n in exact.items()])
