"""Tests for model row coverage, invariants and accuracy on held-out data."""

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flatkin import Feed, parse_documents
from flatkin.learning.codes import predict_codes
from flatkin.learning.linking import link_mentions
from flatkin.operators.drift import detect_renamed_fields
from flatkin.queries import models, shape
from flatkin.workspace import stage
from tests import model
from tests.expected import group_by_key
from tests.support import Register, assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def larger_register():
    return Register(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def assign_split(label, row):
    return "unlabelled" if label is None else "train" if row["line_id"] % 5 else "test"


def compute_squared_distances(layouts):
    centroid = {
        path: n / len(layouts)
        for path, n in Counter(
            path for paths in layouts.values() for path in paths
        ).items()
    }
    return {
        doc_id: sum(
            ((path in layouts[doc_id]) - mean) ** 2 for path, mean in centroid.items()
        )
        for doc_id in layouts
    }


def check_clusters(spark, register, folder):
    """Validate the layout clusters and return the ratio of within-cluster to total sum of squares."""
    current = register.current()
    layouts = {
        doc_id: frozenset(path for path, _ in model.layout(row["doc"]))
        for doc_id, row in current.items()
    }
    rows = models.cluster_document_layouts(
        spark, register.folder, output=str(folder / "out")
    ).collect()
    profiles = spark.read.parquet(str(folder / "out")).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (doc_id, len(paths)) for doc_id, paths in layouts.items()
    )
    assert len({(layouts[row.trademark_id], row.cluster_id) for row in rows}) == len(
        set(layouts.values())
    )
    for cluster_id, members in group_by_key(
        (row.cluster_id, row) for row in rows
    ).items():
        assert 0 <= cluster_id < 8
        expected = compute_squared_distances(
            {row.trademark_id: layouts[row.trademark_id] for row in members}
        )
        assert {row.trademark_id: row.distance for row in members} == pytest.approx(
            expected, abs=1e-8
        )
        path_counts = Counter(
            path for row in members for path in layouts[row.trademark_id]
        )
        path_frequencies = {
            row.path: row.share for row in profiles if row.cluster_id == cluster_id
        }
        assert path_frequencies == pytest.approx(
            {path: n / len(members) for path, n in path_counts.items()}
        )
    return sum(row.distance for row in rows) / (
        sum(compute_squared_distances(layouts).values()) or 1
    )


def check_report(folder, rows):
    """Validate the metrics in accuracy.json against the test split and return its rows."""
    test_rows = [row for row in rows if row.split == "test"]
    outcomes = Counter(
        predicted and predicted == label for *_, label, _, predicted in test_rows
    )
    accuracy, error_rate = (
        outcomes[outcome] / len(test_rows) if test_rows else None
        for outcome in (True, False)
    )
    metrics = json.loads((folder / "accuracy.json").read_text())
    assert metrics == pytest.approx(
        {"n_test": len(test_rows), "right_share": accuracy, "wrong_share": error_rate}
    )
    return test_rows


def check_codes(spark, register, folder):
    """Validate the class code predictions and return the rows in the test split."""
    valid_codes = {
        row["code"] for row in register.rows("class_codes") if row["scheme"] == "ncl"
    }
    expected, goods = [], {}
    for doc_id, row in register.current().items():
        for position, entry in enumerate(model.elements(row["doc"], "ncl")):
            goods[doc_id, position] = tuple(
                item for item in model.elements(entry, "goods") if isinstance(item, str)
            )
            label = (
                model.string(entry, "code")
                if model.string(entry, "code") in valid_codes
                else None
            )
            if goods[doc_id, position]:
                expected.append((doc_id, position, label, assign_split(label, row)))
    predictions_df = models.predict_missing_class_codes(
        spark, register.folder, str(folder)
    )
    assert_same_rows(predictions_df.drop("predicted_code"), expected)
    rows = predictions_df.collect()
    assert {row.predicted_code for row in rows} <= (
        {row.known_code for row in rows if row.split == "train"} or {None}
    )
    assert len({(goods[row[:2]], row.predicted_code) for row in rows}) == len(
        {goods[row[:2]] for row in rows}
    )
    return check_report(folder, rows)


def check_links(spark, register, folder):
    """Validate the assignee-to-owner links and return the rows in the test split."""
    owners = register.current("ans_lines")
    expected = []
    for doc_id, row in register.current().items():
        for position, entry in enumerate(model.elements(row["doc"], "assignee")):
            label = (
                model.string(entry, "ans_id")
                if model.string(entry, "ans_id") in owners
                else None
            )
            if model.string(entry, "name") is not None:
                expected.append((doc_id, position, label, assign_split(label, row)))
    linked_df = models.link_assignees_to_owners(spark, register.folder, str(folder))
    assert_same_rows(linked_df.drop("predicted_id"), expected)
    rows = linked_df.collect()
    assert {row.predicted_id for row in rows} <= {None, *owners}
    return check_report(folder, rows)


@pytest.mark.parametrize("check", [check_clusters, check_codes, check_links])
def test_models_handle_edge_case_rows(spark, built_register, tmp_path, check):
    check(spark, built_register, tmp_path)


def test_clusters_explain_at_least_25_percent_of_variance(
    spark, larger_register, tmp_path
):
    assert check_clusters(spark, larger_register, tmp_path) <= 0.75


def test_clusters_are_independent_of_join_strategy(spark, built_register, request):
    baseline = collect_rows(
        models.cluster_document_layouts(spark, built_register.folder).drop("distance")
    )
    request.getfixturevalue("without_broadcasts")
    assert_same_rows(
        models.cluster_document_layouts(spark, built_register.folder).drop("distance"),
        baseline,
    )


def test_class_code_predictions_meet_accuracy_threshold_on_test_split(
    spark, larger_register, tmp_path
):
    rows = check_codes(spark, larger_register, tmp_path)
    assert (
        sum(row.predicted_code == row.known_code for row in rows) >= 0.6 * len(rows) > 0
    )


def test_owner_links_meet_accuracy_thresholds_on_test_split(
    spark, larger_register, tmp_path
):
    rows = check_links(spark, larger_register, tmp_path)
    assert sum(row.predicted_id == row.known_id for row in rows) >= 0.9 * len(rows) > 0
    assert sum(
        row.predicted_id not in (None, row.known_id) for row in rows
    ) <= 0.03 * len(rows)


def test_detects_field_rename_from_remark_to_note(spark, larger_register):
    suggestions_df = shape.suggest_renamed_fields(spark, larger_register.folder)
    assert collect_rows(suggestions_df.select("old_path", "new_path")) == [
        ("/remark", "/note")
    ]


def test_detects_rename_of_sparse_field(spark):
    id_col, feed = F.col("id"), Feed("t", "id")
    week = (id_col % 20).cast("int")
    is_rare = id_col < 200
    field_name = F.when(~is_rare, "other").when(week < 10, "remark").otherwise("note")
    lines_df = spark.range(60_200).select(
        id_col.alias("line_id"),
        F.date_add(F.lit("2024-01-01"), 7 * week).alias("sent"),
        F.format_string(
            '{"id":"%d","%s":"seen by clerk %d"}', id_col, field_name, id_col % 7
        ).alias("raw_line"),
    )
    renames_df = detect_renamed_fields(parse_documents(lines_df, feed), feed, "sent")
    assert collect_rows(renames_df.select("old_path", "new_path")) == [
        ("/remark", "/note")
    ]


def test_linking_disambiguates_identical_names_and_tolerates_deletion_in_long_name(
    spark,
):
    base_ddl = "name string, city string, postcode string, country string"
    long_name = "".join(map(str, range(100)))
    same_name_owners = [
        ("Acme Tools", None, None, "XA", "1"),
        ("Acme Tools", None, None, "XB", "2"),
    ]
    owners = [*same_name_owners, (long_name, None, None, None, "3")]
    mentions = [
        *same_name_owners,
        (long_name[:7] + long_name[8:], None, None, None, "3"),
    ]
    test_df = spark.createDataFrame(mentions, f"{base_ddl}, label string").withColumn(
        "split", F.lit("test")
    )
    linked_df = link_mentions(
        stage(test_df), spark.createDataFrame(owners, f"{base_ddl}, party_id string")
    )
    assert_same_rows(linked_df.select("label", "predicted"), ["11", "22", "33"])


def test_staged_data_does_not_duplicate_name_per_blocking_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("flatkin.workspace.shared_folder", lambda _: str(tmp_path))
    attribute_exprs = [
        "sha2(string(id), 512) AS name",
        "'Town' AS city",
        "'1' AS postcode",
        "'XA' AS country",
    ]
    owners_df = spark.range(50).selectExpr(*attribute_exprs, "string(id) AS party_id")
    mentions_df = owners_df.withColumnRenamed("party_id", "label").withColumn(
        "split", F.lit("test")
    )
    assert (
        link_mentions(stage(mentions_df), owners_df).where("label = predicted").count()
        == 50
    )
    staged_text = str(
        [pq.read_table(file).to_pylist() for file in tmp_path.rglob("part-*.parquet")]
    )
    assert staged_text.count(owners_df.first().name) < 20


def test_code_prediction_uses_rare_terms_in_large_vocabulary(spark):
    common_terms = F.array(
        F.array_join(F.sequence(F.lit(1), F.lit(300_000)).cast("array<string>"), " ")
    )
    is_rare = F.col("id") == 0
    rare_terms = F.lit(["zithers", "lutes", "harps", "oboes", "tubas"])
    train_df = spark.range(3).select(
        F.when(is_rare, F.concat(common_terms, rare_terms))
        .otherwise(common_terms)
        .alias("texts"),
        F.when(is_rare, "music").otherwise("numbers").alias("label"),
        F.lit("train").alias("split"),
    )
    input_df = train_df.union(
        spark.range(1).select(rare_terms, F.lit(None), F.lit("unlabelled"))
    )
    assert (
        predict_codes(stage(input_df)).where("split = 'unlabelled'").first().predicted
        == "music"
    )
